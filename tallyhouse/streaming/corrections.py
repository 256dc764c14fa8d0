"""Streaming merge of correction deliveries into the staging.

Every valid correction line is appended to a log.  The current staging is the
stored clean staging merged with that log as the batch job merges it: the
latest version by arrival time, file name and line wins.  So an older
correction arriving after a newer one never wins, a replayed batch changes
nothing, and the result does not depend on how the stream was cut into batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators.cleaning import valid_lines
from tallyhouse.operators.corrections import merge_corrections
from tallyhouse.schemas import STAGING_COLUMNS
from tallyhouse.streaming.changelog import read_log, write_batch


def write_base(staging: DataFrame, root: str) -> None:
    """Store the clean staging that the corrections apply to."""
    staging.select(*STAGING_COLUMNS).write.mode("overwrite").parquet(f"{root}/base")


def start_corrections_stream(lines: DataFrame, root: str, checkpoint: str, available_now: bool = True):
    """Append each micro-batch's valid correction versions to ``{root}/versions``."""

    def sink(batch: DataFrame, batch_id: int) -> None:
        write_batch(valid_lines(batch), f"{root}/versions", batch_id)

    writer = lines.writeStream.option("checkpointLocation", checkpoint).foreachBatch(sink)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def current_staging(spark: SparkSession, root: str) -> DataFrame:
    """Latest version of every invoice: base staging merged with all corrections so far."""
    base = spark.read.parquet(f"{root}/base")
    try:
        versions = read_log(spark, f"{root}/versions").drop("batch")
    except Exception as exc:
        if "PATH_NOT_FOUND" not in str(exc) and "does not exist" not in str(exc):
            raise
        return base
    return merge_corrections(base, versions)
