"""Sources of delivered sales extracts: the delivery tables and raw CSV files."""

from __future__ import annotations

import hashlib
import sys

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.functions.parsing import null_if_missing
from tallyhouse.schemas import DELIVERY_COLUMNS, EXTRACT_COLUMNS
from tallyhouse.session import scratch_path
from tallyhouse.sources.files import files_below

# Functions of this module run inside Python workers; ship them by value so
# executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

DELIVERY_TABLES = ("extract_rows", "correction_rows")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One Parquet table of a data folder, ``{data_dir}/{name}.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def read_deliveries(spark: SparkSession, data_dir: str, name: str = "extract_rows") -> DataFrame:
    """Delivered extract lines: 3 delivery columns and the 17 extract cells as text."""
    return read_table(spark, data_dir, name).select(*DELIVERY_COLUMNS, *EXTRACT_COLUMNS)


def bind_by_position(table: DataFrame) -> DataFrame:
    """A delivery table with its 3 delivery columns by name and the 17 others, whatever they are called, by position."""
    cells = [c for c in table.columns if c not in DELIVERY_COLUMNS]
    bound = rename_by_position(table.select(*cells)).columns
    return table.select(*DELIVERY_COLUMNS, *[F.col(c).alias(name) for c, name in zip(cells, bound)])


def table_state(spark: SparkSession, data_dir: str, name: str) -> str:
    """A digest of the names, sizes and times of a table's files, which changes when the table does."""
    files = files_below(spark, f"{data_dir.rstrip('/')}/{name}.parquet")
    return hashlib.sha256(repr(files).encode()).hexdigest()


def read_csv_deliveries(spark: SparkSession, path: str) -> DataFrame:
    """CSV files as a delivery table: the cells with each record's file, place and the file's time.

    ``line_no`` rises with the records of a file and is unique, but has gaps.
    The files are parsed once, into a table in the scratch folder, as a load reads
    its lines several times.
    """
    table = scratch_path(spark, "csv-deliveries")
    read_sales_csv(spark, path, with_delivery=True).write.parquet(table)
    return spark.read.parquet(table)


def distinct_lines(lines: DataFrame) -> DataFrame:
    """One row per delivered (file_name, line_no).

    A line delivered twice is an exact copy of the whole row, so a plain
    distinct removes the copies.  It runs as a hash aggregation that combines
    copies map-side, so even a line repeated a great many times costs one row
    per task in the shuffle.
    """
    return lines.distinct()


class ExtractFileError(ValueError):
    """A delivered file does not have the 17 columns of the extract."""


def rename_by_position(df: DataFrame, names: list[str] = EXTRACT_COLUMNS) -> DataFrame:
    """Name columns by position, whatever they were called; any other column count fails."""
    if len(df.columns) != len(names):
        raise ExtractFileError(f"expected {len(names)} columns, got {len(df.columns)}")
    return df.toDF(*names)


def _field_count(line):
    # Commas outside double-quoted fields, plus one.
    unquoted = F.regexp_replace(line, r'"([^"]|"")*"', "")
    return F.length(unquoted) - F.length(F.regexp_replace(unquoted, ",", "")) + 1


def _numbered_records(batches):
    """Tell for every line which record of its file it belongs to.

    Each batch has the columns file, start (of the piece of the file that was
    read together), opened (how many lines with an odd number of quotes the
    file has before that piece), odd (whether this line has), received_at and
    line.  Lines of a piece come in order.  A record goes on as long as the
    quotes so far are odd.
    """
    import numpy as np
    import pyarrow as pa

    piece, place, toggled = None, 0, 0
    for batch in batches:
        file, start, opened, odd = (batch.column(i).to_numpy(zero_copy_only=False) for i in range(4))
        line_no, before = np.empty(len(batch), np.int64), np.empty(len(batch), np.int64)
        edges = np.flatnonzero((start[1:] != start[:-1]) | (file[1:] != file[:-1])) + 1
        for at, end in zip([0, *edges], [*edges, len(batch)]):
            if at == end:
                continue
            if piece != (file[at], start[at]):
                piece, place, toggled = (file[at], start[at]), 0, opened[at]
            own = odd[at:end]
            before[at:end] = toggled + np.cumsum(own) - own
            line_no[at:end] = start[at] + place + np.arange(end - at)
            place, toggled = place + end - at, before[end - 1] + odd[end - 1]
        # Records of one line have no number; the n-th record of several lines has the number n.
        opens = (before % 2 == 0) & odd
        record = pa.array((before + 1) // 2 + opens, mask=(before % 2 == 0) & ~odd)
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(line_no), record, batch.column(4), batch.column(5)], ["file", "line_no", "record", "received_at", "line"]
        )


def csv_records(spark: SparkSession, path: str) -> DataFrame:
    """The records of CSV files: (file, line_no, received_at, text), header and empty lines left out.

    Files are read as plain lines, in pieces that go to different tasks, however
    large a file is.  Quotes are counted for each piece first, so a task knows
    whether its piece begins inside a quoted cell.  Only lines of records with
    line breaks in a cell move between tasks, to be put together.
    """
    lines = spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("start"),
        (F.regexp_count("value", F.lit('"')) % 2 == 1).alias("odd"),
        F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("received_at"), F.col("value").alias("line"),
    )
    pieces = lines.groupBy("file", "start").agg(F.count_if("odd").alias("_odd"))
    before = Window.partitionBy("file").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    opened = pieces.select("file", "start", "_odd", F.coalesce(F.sum("_odd").over(before), F.lit(0)).alias("opened"))
    unclosed = F.raise_error(F.concat(F.lit("a quoted cell is never closed in "), "file"))
    last = F.row_number().over(Window.partitionBy("file").orderBy(F.desc("start"))) == 1
    opened = opened.withColumn("opened", F.when(last & ((F.col("opened") + F.col("_odd")) % 2 == 1), unclosed.cast("bigint")).otherwise(F.col("opened")))
    # One row for each piece of a file, so at most one for each task.
    placed = lines.join(F.broadcast(opened.drop("_odd")), ["file", "start"]).select("file", "start", "opened", "odd", "received_at", "line")
    numbered = placed.mapInArrow(_numbered_records, "file string, line_no long, record long, received_at timestamp_ntz, line string")
    alone = numbered.where("record IS NULL").select("file", "line_no", "received_at", F.col("line").alias("text"))
    parts = F.sort_array(F.collect_list(F.struct("line_no", "line")))
    joined = numbered.where("record IS NOT NULL").groupBy("file", "record", "received_at").agg(parts.alias("_parts")).select(
        "file", F.col("_parts")[0]["line_no"].alias("line_no"), "received_at", F.array_join(F.transform("_parts", lambda p: p["line"]), "\n").alias("text")
    )
    text = F.regexp_replace("text", "\r$", "")
    return alone.unionByName(joined).where("line_no > 0").select("file", "line_no", "received_at", text.alias("text")).where("text <> ''")


def _open(path: str):
    """Open a file Spark listed (local, HDFS or object store) for reading."""
    import pyarrow.fs as pafs

    if path.startswith("file:") and not path.startswith("file://"):
        path = "file://" + path[len("file:"):]
    fs, inner = pafs.FileSystem.from_uri(path)
    return fs.open_input_stream(inner)


def _headers(batches):
    """(file, header) for each path: reads a file only up to the first line break outside quotes."""
    import pandas as pd

    for pdf in batches:
        headers = []
        for path in pdf["path"]:
            head, end = b"", -1
            with _open(path) as stream:
                while end < 0 and (chunk := stream.read(65536)):
                    head += chunk
                    end = head.find(b"\n")
                    while end >= 0 and head.count(b'"', 0, end) % 2:
                        end = head.find(b"\n", end + 1)
            headers.append(head[: end if end >= 0 else None].rstrip(b"\r").decode("utf-8", "replace"))
        yield pd.DataFrame({"file": pdf["path"], "header": headers})


def header_widths(spark: SparkSession, path: str) -> DataFrame:
    """(file, columns) of each CSV file's header line.

    Only the file listing is scanned (the binary-file source reads no content
    when its content column is not selected); each task then reads its files
    up to the end of their headers, so the check costs one small read per file.
    """
    files = spark.read.format("binaryFile").load(path).select("path")
    headers = files.mapInPandas(_headers, "file string, header string")
    return headers.select("file", _field_count(F.col("header")).alias("columns"))


def read_sales_csv(spark: SparkSession, path: str, check_header: bool = True, with_delivery: bool = False) -> DataFrame:
    """Read comma-separated extract files with a fixed all-text schema.

    Columns are bound by position whatever the header says; empty fields and
    the missing-value tokens become null and all other text is kept exactly.
    A short line is padded with nulls (and so later dropped as incomplete); a
    line with more than 17 fields fails the read instead of losing its extra
    fields.  A file whose header does not have 17 columns fails the read, and so
    does one whose last quoted cell is never closed.  A quoted cell may hold line
    breaks.  Large files are read by many tasks.
    """
    if check_header:
        bad = header_widths(spark, path).where(F.col("columns") != len(EXTRACT_COLUMNS))
        offending = bad.limit(5).collect()
        if offending:
            names = ", ".join(f"{r['file']} ({r['columns']} columns)" for r in offending)
            raise ExtractFileError(f"header must have {len(EXTRACT_COLUMNS)} columns: {names}")
    schema = ", ".join(f"`{c}` string" for c in [*EXTRACT_COLUMNS, "_corrupt_record"])
    options = {
        "mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_corrupt_record", "quote": '"', "escape": '"', "multiLine": "true",
        "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false", "maxCharsPerColumn": "-1",
    }
    # As a generator's output the cells are parsed once; filters on them would otherwise repeat the parsing for each cell.
    cells_of = F.inline(F.array(F.from_csv("text", schema, options)))
    raw = csv_records(spark, path).select(F.col("file").alias("file_name"), "line_no", "received_at", cells_of)
    too_long = F.col("_corrupt_record").isNotNull() & (_field_count(F.col("_corrupt_record")) > len(EXTRACT_COLUMNS))
    message = F.concat(F.lit(f"line with more than {len(EXTRACT_COLUMNS)} fields: "), F.col("_corrupt_record"))
    first, *rest = EXTRACT_COLUMNS
    guarded = F.when(too_long, F.raise_error(message)).otherwise(null_if_missing(F.col(first)))
    cells = [guarded.alias(first), *[null_if_missing(F.col(c)).alias(c) for c in rest]]
    return raw.select(*(DELIVERY_COLUMNS if with_delivery else []), *cells)
