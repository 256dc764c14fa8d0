"""Warehouse storage: layers of Parquet tables whose versions are published as a whole.

Plain Parquet folders are not transactional.  So every change writes new
folders only and is published by one commit, which names all folders that make
up the tables of the new version.  Readers use the newest commit: they never see
half a change, and a failed write or check leaves the layer as it was.  Folders
that a change doesn't touch are named again, not copied.  One writer per
warehouse is assumed.

A large table can be divided into parts, such as sale months.  A change then
rewrites only the parts that lose or get rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.schemas import AUDIT_LOG_SCHEMA
from tallyhouse.sources.files import subfolders

_COMMIT_SCHEMA = "version long, table string, part string, folder string"
_PART = "part"
# Each task writes its rows of every part as they come: rows are neither shuffled
# nor sorted to divide a table, unless a task meets very many parts.  Code of
# more than 8000 bytes is never compiled by the JVM, so Spark must split it.
WRITE_CONF = {"spark.sql.maxConcurrentOutputFileWriters": "64", "spark.sql.codegen.hugeMethodLimit": "8000"}

Check = Callable[[dict[str, DataFrame]], None]
# The folders of each table, with the part that each one holds.
Folders = dict[str, list[tuple[str, str]]]


@contextmanager
def settings(spark: SparkSession, conf: dict[str, str]) -> Iterator[None]:
    """Session settings that hold inside the block only."""
    before = {key: spark.conf.get(key, None) for key in conf}
    try:
        for key, value in conf.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


class Change(NamedTuple):
    """``rows`` that take the place of those whose ``key`` columns are among ``gone``."""

    rows: DataFrame
    gone: DataFrame
    key: list[str]


class Warehouse:
    """Versioned layers ('staging', 'nds', 'dds') under one root folder.

    ``parts`` maps the name of each divided table to the SQL expression that
    tells a row's part.
    """

    def __init__(self, spark: SparkSession, root: str, parts: Mapping[str, str] | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.parts = dict(parts or {})
        self._layers: dict[str, tuple[int, Folders]] = {}

    def _commit_log(self, layer: str) -> str:
        return f"{self.root}/{layer}/commits"

    def _committed(self, layer: str) -> tuple[int, Folders]:
        if layer not in self._layers:
            try:
                log = self.spark.read.schema(_COMMIT_SCHEMA).parquet(self._commit_log(layer))
                rows = log.groupBy("version").agg(F.collect_list(F.struct("table", "part", "folder"))).orderBy(F.desc("version")).first()
            except Exception as exc:
                if "PATH_NOT_FOUND" not in str(exc) and "does not exist" not in str(exc):
                    raise
                rows = None
            folders: Folders = {}
            for table, part, folder in rows[1] if rows else []:
                folders.setdefault(table, []).append((part, folder))
            self._layers[layer] = (rows[0] if rows else 0, folders)
        return self._layers[layer]

    def _commit(self, layer: str, version: int, folders: Folders) -> None:
        rows = [(version, table, part, folder) for table, own in folders.items() for part, folder in own]
        # One file, so that the commit appears as a whole.
        self.spark.createDataFrame(rows, _COMMIT_SCHEMA).coalesce(1).write.mode("append").parquet(self._commit_log(layer))
        self._layers[layer] = (version, folders)

    def version(self, layer: str) -> int:
        """Newest committed version of a layer, 0 when none."""
        return self._committed(layer)[0]

    def read(self, layer: str, name: str) -> DataFrame:
        version, folders = self._committed(layer)
        if version == 0:
            raise LookupError(f"layer {layer} has no committed version")
        return self.spark.read.parquet(*[folder for _, folder in folders[name]])

    def copy(self, root: str) -> Warehouse:
        """A warehouse of its own under ``root`` that starts with the tables of this one, sharing their files."""
        other = Warehouse(self.spark, root, self.parts)
        for layer in ("staging", "nds", "dds"):
            version, folders = self._committed(layer)
            if version:
                other._commit(layer, version, dict(folders))
        return other

    def _part(self, name: str) -> Column:
        return F.coalesce(F.expr(self.parts.get(name, "''")).cast("string"), F.lit("none"))

    def _write(self, layer: str, name: str, version: int, rows: DataFrame) -> list[tuple[str, str]]:
        path = f"{self.root}/{layer}/v{version:06d}/{name}"
        if name not in self.parts:
            rows.write.mode("errorifexists").parquet(path)
            return [("", path)]
        rows.withColumn(_PART, self._part(name)).write.mode("errorifexists").partitionBy(_PART).parquet(path)
        found = [(folder.partition("=")[2], f"{path}/{folder}") for folder in subfolders(self.spark, path)]
        if not found:  # no rows and so no parts: an empty file keeps the columns
            self.spark.createDataFrame([], rows.schema).write.mode("append").parquet(path)
        return found or [("", path)]

    def _write_all(self, layer: str, version: int, tables: Mapping[str, DataFrame]) -> Folders:
        with settings(self.spark, WRITE_CONF):
            # The tables are independent writes: submit them together so the
            # cluster runs their jobs side by side.
            with ThreadPoolExecutor(max_workers=max(1, len(tables))) as pool:
                futures = {name: pool.submit(self._write, layer, name, version, rows) for name, rows in tables.items()}
                return {name: f.result() for name, f in futures.items()}

    def replace_layer(self, layer: str, tables: Mapping[str, DataFrame], validate: Check | None = None) -> dict[str, DataFrame]:
        """Write every table of a layer, validate what was written, then publish the tables together."""
        version = self.version(layer) + 1
        folders = self._write_all(layer, version, tables)
        written = {name: self.spark.read.parquet(*[folder for _, folder in own]) for name, own in folders.items()}
        if validate is not None:
            validate(written)
        self._commit(layer, version, folders)
        return written

    def change(self, layer: str, added: Mapping[str, DataFrame], changed: Mapping[str, Change] | None = None, validate: Check | None = None) -> None:
        """Add rows to tables and change rows, all of it or nothing.

        Files of untouched parts stay.  ``validate`` gets the tables as they will be.
        """
        version, before = self._committed(layer)
        version, after = version + 1, {name: list(own) for name, own in before.items()}
        written = dict(added)
        for name, change in (changed or {}).items():
            part = self._part(name).alias(_PART)
            ids = change.gone.select(*change.key).distinct()
            held = self.read(layer, name).select(*change.key, part).join(ids, change.key, "left_semi").select(_PART)
            touched = {row[0] for row in held.union(change.rows.select(part)).distinct().collect()}  # one row a part
            old = [folder for own, folder in before[name] if own in touched]
            after[name] = [(own, folder) for own, folder in before[name] if own not in touched]
            kept = self.spark.read.parquet(*old).join(ids, change.key, "left_anti") if old else None
            written[name] = change.rows if kept is None else kept.select(*change.rows.columns).unionByName(change.rows)
        for name, new in self._write_all(layer, version, written).items():
            after[name] += new
        if validate is not None:
            validate({name: self.spark.read.parquet(*[folder for _, folder in own]) for name, own in after.items()})
        self._commit(layer, version, after)

    # The audit log outlives layer refreshes, so it is a plain appended table.
    @property
    def audit_log_path(self) -> str:
        return f"{self.root}/audit/data_quality_log"

    def reset_audit_log(self) -> None:
        self.spark.createDataFrame([], AUDIT_LOG_SCHEMA).write.mode("overwrite").parquet(self.audit_log_path)

    def read_audit_log(self) -> DataFrame:
        try:
            return self.spark.read.schema(AUDIT_LOG_SCHEMA).parquet(self.audit_log_path)
        except Exception as exc:
            if "PATH_NOT_FOUND" not in str(exc) and "does not exist" not in str(exc):
                raise
            return self.spark.createDataFrame([], AUDIT_LOG_SCHEMA)

    def append_audit_rows(self, rows: DataFrame) -> None:
        rows.select(*AUDIT_LOG_SCHEMA.fieldNames()).write.mode("append").parquet(self.audit_log_path)
