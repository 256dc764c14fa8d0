"""Mixing document sources to target weights over the course of training.

Each source has a weight for every phase of training.  Its weights, integrated
over time, give its share of all words and how its demand for words builds up.
A source's documents stand in a fixed random order; the words before a
document are the cumulative demand at which it is due, and inverting the
demand curve gives its position in training.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.llm.common import free_name, saved
from tallyhouse.operators.keys import surrogate_keys

WORD = r"[^\x20\x09-\x0D]+"
# Weight of a source in the first, middle and last third of training; sources
# take these rows in turn, in the order of their names.  The means are 3, 1, 2.
SCHEDULE = [[4.5, 3.0, 1.5], [0.5, 1.0, 1.5], [2.0, 2.0, 2.0]]


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, share: float = 1.5, most: float = 2.0, schedule: list[list[float]] = SCHEDULE) -> DataFrame:
    """Add rates (weights by phase) and target to each source (source, source_size, source_docs).

    All targets add up to ``share`` of all words, split by mean weight; none
    exceeds ``most`` times its source, and what that cuts off is shared among
    the others by weight again.  Only totals reach the driver.
    """
    named = surrogate_keys(sizes.where("source IS NOT NULL"), "_rank", ["source"])
    last = named.agg(F.coalesce(F.max("_rank"), F.lit(0)) + 1).first()[0]
    ranked = named.unionByName(sizes.where("source IS NULL").withColumn("_rank", F.lit(last).cast("long")))
    rows = F.array(*[F.array(*[F.lit(float(w)) for w in row]) for row in schedule])
    rated = ranked.withColumn("rates", F.element_at(rows, ((F.col("_rank") - 1) % len(schedule) + 1).cast("int")))
    weight = F.aggregate("rates", F.lit(0.0), lambda a, x: a + x) / F.size("rates")
    table = saved(rated.withColumn("weight", weight).drop("_rank"), "sources")
    limit = F.col("source_size") * F.lit(float(most))
    budget = share * (table.agg(F.sum("source_size")).first()[0] or 0)
    level, before = 0.0, -1.0
    while level != before:  # each turn caps at least one more source, or is the last
        full = limit <= F.col("weight") * level
        capped, open_weight = table.agg(F.sum(F.when(full, limit)), F.sum(F.when(~full, F.col("weight")))).first()
        before, level = level, (budget - (capped or 0.0)) / open_weight if open_weight else level
    return table.withColumn("target", F.least(limit, F.col("weight") * level))


def mix_sources(docs: DataFrame, rows_per_bucket: int = 50_000, key: str = "doc_id", **rules) -> DataFrame:
    """For each row of ``docs`` (doc_id, text, source): ``key``, size, source_size, target, taken and when it is trained on.

    ``taken`` counts the words the mix reads, over up to two passes; the pass
    in which a source reaches its target stops inside a document.  ``first_at``
    and ``second_at`` (0 to 1) place the passes in training and are null for
    passes that do not happen.  Texts without words take no part.  ``key`` is
    the column by which the rows are told apart.
    """
    slim = saved(docs.select(F.col(key).alias("_row"), "doc_id", "source", word_count(F.col("text")).alias("size")), "sizes")
    by_source = slim.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("source_docs"))
    targets = source_targets(by_source, **rules)
    # Running sums within a source come from the sums of its buckets, so a
    # source that holds a large part of all rows is spread over many tasks.
    name = F.concat(F.when(F.col("source").isNull(), "-").otherwise("+"), F.coalesce("source", F.lit("")))
    order = F.when(F.col("doc_id").isNull(), F.xxhash64("_row", "size")).otherwise(F.xxhash64("doc_id", "size"))
    placed = (
        slim.withColumn("_key", name)
        .join(targets.select(name.alias("_key"), "source_size", "source_docs", "target", "rates"), "_key")
        .withColumn("_order", order)
        .withColumn("_bucket", F.pmod("_order", F.ceil(F.col("source_docs") / rows_per_bucket)))
    )
    sums = placed.groupBy("_key", "_bucket").agg(F.sum("size").alias("_sum"))
    earlier = Window.partitionBy("_key").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    sums = sums.select("_key", "_bucket", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_offset"))
    inside = Window.partitionBy("_key", "_bucket").orderBy("_order", "_row").rowsBetween(Window.unboundedPreceding, -1)
    due = placed.withColumn("_before", F.coalesce(F.sum("size").over(inside), F.lit(0))).join(sums, ["_key", "_bucket"])
    due = due.withColumn("_before", F.col("_before") + F.col("_offset"))

    def words(start: Column) -> Column:
        return (F.floor(F.least(start + F.col("size"), "target")) - F.floor(F.least(start, "target"))).cast("long")

    first, second = F.col("_before"), F.col("_before") + F.col("source_size")
    return due.select(
        F.col("_row").alias(key), "size", "source_size", "target", (words(first) + words(second)).alias("taken"),
        F.when(words(first) > 0, position(first / F.col("target"))).alias("first_at"),
        F.when(words(second) > 0, position(second / F.col("target"))).alias("second_at"),
    )


def position(demand: Column, phases: int = len(SCHEDULE[0])) -> Column:
    """The time (0 to 1) by which a source's integrated weights reach the share ``demand`` of their total."""
    total = F.aggregate("rates", F.lit(0.0), lambda a, x: a + x)
    done, at = F.lit(0.0), F.lit(1.0)
    steps = []
    for p in range(phases):
        rate = F.element_at("rates", p + 1) / total
        steps.append((done + rate, (p + (demand - done) / rate) / phases))
        done = done + rate
    for until, when in reversed(steps):
        at = F.when(demand < until, when).otherwise(at)
    return at


def training_order(docs: DataFrame, mixed: DataFrame, key: str = "doc_id") -> DataFrame:
    """The documents in the order of training, one row for each pass over a document, sorted by ``position``.

    ``docs`` keeps its columns; pass, words (how many the pass reads) and
    position are added under free names.  ``key`` joins ``mixed`` to ``docs``: a
    column without nulls or repeated values.
    """
    pass_, words, at = (free_name(docs, c) for c in ("pass", "words", "position"))
    first = F.least("taken", "size")
    passes = mixed.select(
        key,
        F.explode(F.array(
            F.struct(F.lit(1).alias(pass_), first.alias(words), F.col("first_at").alias(at)),
            F.struct(F.lit(2).alias(pass_), (F.col("taken") - first).alias(words), F.col("second_at").alias(at)),
        )).alias("_pass"),
    ).where(F.col(f"_pass.{at}").isNotNull())
    return docs.join(passes.select(key, "_pass.*"), key).select(*docs.columns, pass_, words, at).orderBy(at, key)


def training_mix(docs: DataFrame, **rules) -> DataFrame:
    """``docs`` mixed and in training order, also where a doc_id is missing or repeated: rows are numbered for the mix."""
    key = free_name(docs, "row")
    numbered = saved(docs.withColumn(key, F.monotonically_increasing_id()), "numbered")  # saved, so that the numbers stay
    return training_order(numbered, mix_sources(numbered, key=key, **rules), key).drop(key)
