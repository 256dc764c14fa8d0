"""Keys and constraints: surrogate ids, key and foreign-key checks, type conformance.

Parquet tables enforce no keys, so each constraint is a DataFrame operator.
Checks return the violating rows; ``require_empty`` turns them into a failure.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.session import scratch_root, shuffle_partitions


class ConstraintViolation(RuntimeError):
    """A key, width or range rule of the warehouse is broken."""


def surrogate_keys(df: DataFrame, id_col: str, order_cols: list[str], partitions: int | None = None) -> DataFrame:
    """Number rows 1, 2, ... without gaps in ascending ``order_cols`` order.

    ``order_cols`` must be unique in ``df``.  Rows are range-partitioned on the
    order and checkpointed so the sampled range bounds are fixed; each row's id
    is its rank inside its partition plus the row count of all earlier
    partitions.  Nothing is gathered into one task except one count per
    partition, so this scales to dimensions of any size, and the ids do not
    depend on how the input was split.
    """
    spark = df.sparkSession
    scratch_root(spark)
    n = partitions or shuffle_partitions(spark)
    ranged = (
        df.repartitionByRange(n, *order_cols)
        .withColumn("_part", F.spark_partition_id())
        .checkpoint(eager=True)
    )
    counts = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows"))
    # At most one row per partition: a bounded table, safe to broadcast.
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset"))
    local = F.row_number().over(Window.partitionBy("_part").orderBy(*order_cols))
    numbered = ranged.withColumn("_local", local).join(F.broadcast(offsets), "_part")
    return numbered.select(
        (F.col("_offset") + F.col("_local")).cast("bigint").alias(id_col),
        *[c for c in df.columns],
    )


def new_members(known: DataFrame, seen: DataFrame, id_col: str, order_cols: list[str]) -> DataFrame:
    """The ``seen`` natural keys that ``known`` lacks, numbered after its largest id in ``order_cols`` order.

    Ids that were given once never change, so whatever refers to them stays right.
    """
    last = known.agg(F.coalesce(F.max(id_col), F.lit(0))).first()[0]
    new = surrogate_keys(seen.join(known.select(*order_cols), order_cols, "left_anti"), id_col, order_cols)
    return new.withColumn(id_col, F.col(id_col) + F.lit(last).cast("bigint"))


def key_violations(df: DataFrame, keys: list[str], primary: bool = True) -> DataFrame:
    """Key tuples that break a key: (keys..., rows).

    A primary key must be unique and not null; a unique key must be unique, and
    tuples holding a null are exempt.
    """
    has_null = F.greatest(*[F.col(k).isNull() for k in keys]) if len(keys) > 1 else F.col(keys[0]).isNull()
    grouped = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("rows"))
    if primary:
        return grouped.where((F.col("rows") > 1) | has_null)
    return grouped.where((F.col("rows") > 1) & ~has_null)


def orphan_rows(child: DataFrame, parent: DataFrame, key: str, parent_key: str | None = None) -> DataFrame:
    """Child rows whose non-null ``key`` matches no parent row."""
    pk = parent_key or key
    parents = parent.select(F.col(pk).alias(key)).distinct()
    return child.where(F.col(key).isNotNull()).join(parents, key, "left_anti")


def require_empty(violations: DataFrame, message: str) -> None:
    """Raise ConstraintViolation when ``violations`` has any row."""
    sample = violations.limit(3).collect()
    if sample:
        raise ConstraintViolation(f"{message}: {[r.asDict() for r in sample]}")


def conform_text(c: Column | str, name: str, limit: int) -> Column:
    """The text, failing the job when it is longer than ``limit`` (never cut)."""
    c = F.col(c) if isinstance(c, str) else c
    msg = F.concat(F.lit(f"{name} longer than {limit} characters: "), c)
    return F.when(F.length(c) > limit, F.raise_error(msg)).otherwise(c)


def conform_decimal(c: Column | str, name: str, precision: int, scale: int) -> Column:
    """Rounded half away from zero to decimal(precision, scale), failing on overflow."""
    c = F.col(c) if isinstance(c, str) else c
    fitted = c.try_cast(f"decimal({precision},{scale})")
    msg = F.concat(F.lit(f"{name} does not fit decimal({precision},{scale}): "), c.cast("string"))
    return F.when(c.isNotNull() & fitted.isNull(), F.raise_error(msg)).otherwise(fitted)
