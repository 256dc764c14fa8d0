"""Change logs written by streaming micro-batches.

Each micro-batch writes its changes into its own ``batch=<id>`` folder with
overwrite, so a batch replayed after a failure replaces its earlier attempt
instead of adding to it; together with the stream checkpoint this makes every
sink exactly-once.  The current table is read by keeping the latest change per
key (merge on read), so writes cost only the batch, never the whole table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.sources.store import WRITE_CONF, settings


def write_batch(df: DataFrame, root: str, batch_id: int) -> None:
    with settings(df.sparkSession, WRITE_CONF):
        df.write.mode("overwrite").parquet(f"{root}/batch={batch_id}")


def read_log(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.option("basePath", root).parquet(f"{root}/batch=*")


def latest(log: DataFrame, key: list[str], order: Column, payload: list[str]) -> DataFrame:
    """The payload of the change with the largest ``order`` per key.

    Grouped aggregation with partial combining, so a key changed in many
    batches still costs one row per task in the shuffle.
    """
    row = F.struct(*[F.col(c) for c in payload])
    return log.groupBy(*key).agg(F.max_by(row, order).alias("_row")).select(*key, "_row.*")
