"""Streaming alerts for invoice ids reused on a different line.

The place of every complete line is kept beside the stream's checkpoint, one
folder a micro-batch.  An invoice's alert names its two earliest distinct lines
in the order (received_at, file_name, line_no).  It is emitted by the
micro-batch that brings the second line, and again only if an earlier line turns
up later; the sink keeps the latest row per invoice, so each invoice has one
alert, also across restarts from the checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.functions.parsing import missing_count
from tallyhouse.operators.cleaning import split_by_reuse
from tallyhouse.schemas import EXTRACT_COLUMNS
from tallyhouse.streaming.changelog import latest, read_log, write_batch


def new_alerts(seen: DataFrame, batch_id: int) -> DataFrame:
    """Alerts of the invoices whose two earliest lines changed with the micro-batch ``batch_id``.

    ``seen`` has the lines (invoice_id, file_name, line_no, received_at, batch) up to that batch.
    """
    _, again = split_by_reuse(seen, seen)
    lines = again.groupBy("invoice_id", "file_name", "line_no").agg(
        F.min("received_at").alias("received_at"), F.min("batch").alias("batch")
    )
    order = Window.partitionBy("invoice_id").orderBy("received_at", "file_name", "line_no")
    earliest = lines.withColumn("_rank", F.row_number().over(order)).where("_rank <= 2")
    line = F.struct("received_at", "file_name", "line_no")
    pairs = earliest.groupBy("invoice_id").agg(
        F.min(line).alias("one"), F.max(line).alias("two"), F.max("_rank").alias("_lines"), F.max("batch").alias("_batch")
    )
    return pairs.where((F.col("_lines") == 2) & (F.col("_batch") == batch_id)).select(
        "invoice_id",
        F.col("one.file_name").alias("first_file"),
        F.col("one.line_no").alias("first_line"),
        F.col("two.file_name").alias("second_file"),
        F.col("two.line_no").alias("second_line"),
        F.col("two.received_at").alias("alerted_at"),
    )


def start_alert_stream(lines: DataFrame, root: str, checkpoint: str, available_now: bool = True):
    complete = lines.where(missing_count(EXTRACT_COLUMNS) == 0).select(
        "invoice_id", "file_name", F.col("line_no").cast("bigint").alias("line_no"), "received_at"
    )
    places = f"{checkpoint}/seen"

    def sink(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, places, batch_id)
        seen = read_log(batch.sparkSession, places).where(F.col("batch") <= batch_id)
        write_batch(new_alerts(seen, batch_id), root, batch_id)

    writer = complete.writeStream.option("checkpointLocation", checkpoint).foreachBatch(sink)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def current_alerts(spark: SparkSession, root: str) -> DataFrame:
    log = read_log(spark, root)
    payload = ["first_file", "first_line", "second_file", "second_line", "alerted_at"]
    return latest(log, ["invoice_id"], F.col("batch"), payload)
