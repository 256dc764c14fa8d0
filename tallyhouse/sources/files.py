"""Listing files through the file system that Spark itself reads, without starting a job."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import SparkSession


class FileStatus(NamedTuple):
    path: str
    size: int
    changed: int


def _folder(spark: SparkSession, path: str):
    hadoop = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop, hadoop.getFileSystem(spark._jsc.hadoopConfiguration())


def files_below(spark: SparkSession, path: str) -> list[FileStatus]:
    """Every file of a folder and its subfolders, or the file itself."""
    hadoop, system = _folder(spark, path)
    found, more = [], system.listFiles(hadoop, True)
    while more.hasNext():
        status = more.next()
        found.append(FileStatus(status.getPath().toString(), status.getLen(), status.getModificationTime()))
    return sorted(found)


def subfolders(spark: SparkSession, path: str) -> list[str]:
    """The names of the folders directly inside a folder."""
    hadoop, system = _folder(spark, path)
    return sorted(s.getPath().getName() for s in system.listStatus(hadoop) if s.isDirectory())
