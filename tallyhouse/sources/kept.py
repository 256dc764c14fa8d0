"""Results that later runs start from, such as trained models, found again by name.

Each run stores its result in a new folder and notes that folder under the
name; the newest note counts, so nothing is overwritten.
"""

from __future__ import annotations

import zlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.session import scratch_root


def kept_name(kind: str, data_dir: str) -> str:
    """The name of what is kept of one ``kind`` for a data folder."""
    return f"{kind}-{zlib.crc32(data_dir.rstrip('/').encode()):08x}"


def _notes(spark: SparkSession, name: str) -> str:
    return f"{scratch_root(spark)}/kept/{name}"


def keep(spark: SparkSession, name: str, path: str) -> None:
    """Let ``path`` be what ``name`` stands for from now on."""
    note: DataFrame = spark.range(1).select(F.lit(path).alias("path"), F.current_timestamp().alias("kept_at"))
    note.write.mode("append").parquet(_notes(spark, name))


def kept(spark: SparkSession, name: str) -> str | None:
    """The folder last kept under ``name``, or None."""
    try:
        return spark.read.parquet(_notes(spark, name)).agg(F.max_by("path", "kept_at")).first()[0]
    except Exception as exc:
        if "PATH_NOT_FOUND" not in str(exc) and "does not exist" not in str(exc):
            raise
        return None
