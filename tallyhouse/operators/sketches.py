"""Approximate summaries that keep a fixed-size state per group.

HyperLogLog++ distinct counts and Greenwald-Khanna quantiles are built-in
aggregates with partial aggregation: each task keeps one small sketch per group
and the sketches are merged after the shuffle, so memory does not grow with
the rows of a group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def approx_distinct_by_month(lines: DataFrame, relative_sd: float = 0.01) -> DataFrame:
    """(year, month, lines, est_invoices) over lines with a parsed ``sale_date``."""
    d = F.col("sale_date")
    return lines.groupBy(F.year(d).cast("int").alias("year"), F.month(d).cast("int").alias("month")).agg(
        F.count(F.lit(1)).cast("bigint").alias("lines"),
        F.approx_count_distinct("invoice_id", relative_sd).cast("bigint").alias("est_invoices"),
    )


def approx_quantiles(df: DataFrame, key: str, value: str, accuracy: int = 10000) -> DataFrame:
    """(key, n, p50, p90, p99); each quantile's rank error is at most n / accuracy."""
    q = F.percentile_approx(value, [0.5, 0.9, 0.99], accuracy)
    agg = df.groupBy(key).agg(F.count(F.lit(1)).cast("bigint").alias("n"), q.alias("_q"))
    return agg.select(
        key,
        "n",
        F.col("_q")[0].cast("decimal(10,2)").alias("p50"),
        F.col("_q")[1].cast("decimal(10,2)").alias("p90"),
        F.col("_q")[2].cast("decimal(10,2)").alias("p99"),
    )


def frequent_items(df: DataFrame, keys: list[str], min_share: float = 0.01) -> DataFrame:
    """Key tuples holding at least ``min_share`` of all rows, with their counts.

    Counts are exact: a hash aggregation with map-side combining, whose state
    per task is bounded by the distinct keys it sees and spills to disk beyond
    memory.  The total comes from the same per-key counts.
    """
    counts = df.groupBy(*keys).agg(F.count(F.lit(1)).cast("bigint").alias("est_sales"))
    total = counts.agg(F.sum("est_sales")).first()[0] or 0
    return counts.where(F.col("est_sales") >= F.lit(min_share * total))
