"""One spelling for each value, so that reports don't split 'member' from ' Member'."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.session import scratch_root

SPELLED_COLUMNS = ["branch", "city", "customer_type", "gender", "product_line", "payment_method"]


def respellings(staging: DataFrame) -> DataFrame:
    """The spellings to replace: (column_name, text, spelling).

    Texts that are equal without spaces at both ends and in lower case are
    spellings of one value.  Most sales decide which one stays; on a tie, the
    first in code point order.
    """
    # Sales are counted by all columns together first, so that each is read once.
    counted = staging.groupBy(*SPELLED_COLUMNS).agg(F.count(F.lit(1)).alias("_sales"))
    cells = F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("text")) for c in SPELLED_COLUMNS]))
    votes = counted.select("_sales", cells).groupBy("column_name", "text").agg(F.sum("_sales").alias("_votes"))
    most_used = Window.partitionBy("column_name", F.lower(F.trim("text"))).orderBy(F.desc("_votes"), "text")
    return votes.select("column_name", "text", F.first("text").over(most_used).alias("spelling")).where("text <> spelling")


def standardize_spellings(staging: DataFrame) -> DataFrame:
    """``staging`` with every spelling replaced by the one most used for its value; applied again, it changes nothing."""
    scratch_root(staging.sparkSession)
    found = respellings(staging).checkpoint()
    columns = staging.columns
    for (name,) in found.select("column_name").distinct().collect():  # at most the six columns
        own = found.where(F.col("column_name") == name).select(F.col("text").alias(name), "spelling")
        staging = staging.join(own, name, "left").withColumn(name, F.coalesce("spelling", name)).drop("spelling")
    return staging.select(*columns)
