"""Drawing documents that resemble a target collection, by importance.

Words and runs of words are counted by hash bucket, in all documents and in the
target texts.  A bucket that is likelier in the target than in the documents
has a positive gain; an array of all gains turns a document's buckets into its
weight.  The highest weights after adding Gumbel noise are a draw without
replacement in proportion to importance.

To find and rank them, documents are sorted in parallel by regular sampling:
each task sorts its own run and reports every so many-th row.  These rows,
sorted, give the limits between segments; each segment is merged in one task,
and the row counts of the segments before it complete its ranks.  Segments that
lie wholly below the draw are never moved.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from tallyhouse.llm.common import saved
from tallyhouse.session import shuffle_partitions

# ASCII letters become small, digits and all other bytes from 128 stay, the rest separates words.
FOLD = bytes(b if b > 127 or chr(b).isdigit() else ord(chr(b).lower()) if chr(b).isalpha() else 32 for b in range(256))
REPORTS = 1_000_000  # rows that all runs report together, at most


def feature_buckets(text: bytes | None, runs: int, buckets: int) -> np.ndarray:
    """The bucket of every run of 1 to ``runs`` consecutive words, repeats included."""
    words = text.translate(FOLD).split() if text else []
    found = list(map(zlib.crc32, words))
    for n in range(2, runs + 1):
        found += [zlib.crc32(b" ".join(words[i : i + n])) for i in range(len(words) - n + 1)]
    return np.array(found, np.uint32) % np.uint32(buckets)


def bucket_totals(texts: DataFrame, runs: int, buckets: int) -> np.ndarray:
    """How many features of all ``texts`` (text) fall into each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for text in batch.column(0):
                total += np.bincount(feature_buckets(text.as_py(), runs, buckets), minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    rows = texts.select(F.col("text").cast("binary")).mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n"))
    out = np.zeros(buckets, np.int64)
    for bucket, n in rows.collect():  # one row a bucket at most
        out[bucket] = n
    return out


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """A thousand times the logarithm of how much likelier each bucket is in the target, rounded down."""
    n, s, t = len(source), source.astype(float), target.astype(float)
    return np.floor(1000 * np.log((t + 1) * (s.sum() + n) / ((s + 1) * (t.sum() + n)))).astype(np.int64)


def noise(doc_id: Column, seed: int) -> Column:
    """A thousandfold Gumbel variate, rounded down, that depends on nothing but the id and ``seed``."""
    digits = F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), doc_id.cast("string")).cast("binary"), 256), 1, 8)
    uniform = (F.conv(digits, 16, 10).cast("double") + 0.5) / 4294967296.0
    return F.floor(-1000 * F.log(-F.log(uniform)))


def segment_limits(rows: DataFrame, total: int, segments: int) -> tuple[np.ndarray, np.ndarray]:
    """Scores and ids of the rows at which ``rows`` (score, doc_id), sorted, are cut into about equal segments."""
    runs = max(1, rows.select(F.spark_partition_id()).distinct().count())
    step = max(1, total // min(segments * runs, REPORTS))

    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        skip = step // 2
        for batch in batches:
            yield batch.take(pa.array(np.arange(skip, len(batch), step)))
            skip = (skip - len(batch)) % step if skip < len(batch) else skip - len(batch)

    sampled = rows.sortWithinPartitions(F.desc("score"), "doc_id").mapInArrow(report, rows.schema).toArrow()
    score, doc_id = (sampled[c].to_numpy() for c in ("score", "doc_id"))
    order = np.lexsort((doc_id, -score))
    at = order[(np.arange(1, segments) * len(order)) // segments] if len(order) else order
    return score[at], doc_id[at]


def segment_of(score: Column, doc_id: Column, limits: tuple[np.ndarray, np.ndarray]) -> Column:
    """The number of limits that come before a row, found by binary search."""
    limit_score, limit_id = limits

    @arrow_udf("int")
    def search(scores: pa.Array, ids: pa.Array) -> pa.Array:
        s, i = scores.to_numpy(zero_copy_only=False), ids.to_numpy(zero_copy_only=False)
        low, high = np.zeros(len(s), np.int64), np.full(len(s), len(limit_score))
        while (low < high).any():
            mid = np.minimum((low + high) // 2, len(limit_score) - 1)
            after = (limit_score[mid] > s) | ((limit_score[mid] == s) & (limit_id[mid] <= i))
            low, high = np.where((low < high) & after, mid + 1, low), np.where((low < high) & ~after, mid, high)
        return pa.array(low, pa.int32())

    return search(score, doc_id)


def ranked(rows: DataFrame, most: int, total: int) -> DataFrame:
    """``rows``, a saved table, plus rank: 1, 2, 3 ... by falling score, then doc_id, up to ``most``; null beyond.

    Only the ``total`` rows with ``eligible`` are ranked.
    """
    segments = shuffle_partitions(rows.sparkSession)
    open_rows = rows.where("eligible")
    limits = segment_limits(open_rows.select("score", "doc_id"), total, segments)
    placed = saved(open_rows.withColumn("_segment", segment_of(F.col("score"), F.col("doc_id"), limits)), "segments")
    before, offsets = 0, []
    for segment, n in sorted(placed.groupBy("_segment").count().collect()):  # one number a segment
        if before < most:
            offsets.append((segment, before))
        before += n
    reached = F.col("_segment") <= (offsets[-1][0] if offsets else -1)
    inside = Window.partitionBy("_segment").orderBy(F.desc("score"), "doc_id")
    start = F.create_map(*[F.lit(x) for pair in offsets for x in pair])[F.col("_segment")] if offsets else F.lit(0)
    rank = F.row_number().over(inside) + start
    top = placed.where(reached).withColumn("rank", rank.cast("long")).withColumn("rank", F.when(F.col("rank") <= most, F.col("rank")))
    rest = placed.where(~reached).unionByName(rows.where("NOT eligible"), allowMissingColumns=True)
    return top.drop("_segment").unionByName(rest.drop("_segment").withColumn("rank", F.lit(None).cast("long")))


def importance_resample(
    docs: DataFrame, target: DataFrame, percent: int = 10, runs: int = 2, buckets: int = 10_000, least_words: int = 20, seed: int = 1
) -> DataFrame:
    """Draw ``percent`` of the ``docs`` (doc_id, text) that have ``least_words`` words, by resemblance to ``target`` (text).

    Returns for each row doc_id, n_features, weight, score and rank, which is
    null for documents that aren't drawn.  Features are runs of up to ``runs``
    words.  Missing texts have none and weigh 0; equal scores go to the smaller
    doc_id; rows without doc_id have no score and are never drawn.
    """
    gains = bucket_gains(bucket_totals(docs, runs, buckets), bucket_totals(target, runs, buckets))

    @arrow_udf("words long, features long, weight long")
    def weigh(texts: pa.Array) -> pa.Array:
        out = np.zeros((3, len(texts)), np.int64)
        for i, text in enumerate(texts):
            found = feature_buckets(text.as_py(), runs, buckets)
            # A text of w words has w + (w - 1) + ... features.
            words = len(found) if runs == 1 else len((text.as_py() or b"").translate(FOLD).split())
            out[:, i] = words, len(found), gains[found].sum()
        return pa.StructArray.from_arrays([pa.array(x) for x in out], ["words", "features", "weight"])

    weighed = docs.select(F.col("doc_id").cast("long").alias("doc_id"), weigh(F.col("text").cast("binary")).alias("_found"))
    scored = saved(
        weighed.select(
            "doc_id", F.col("_found.features").alias("n_features"), F.col("_found.weight").alias("weight"),
            (F.col("_found.weight") + noise(F.col("doc_id"), seed)).alias("score"),
            ((F.col("_found.words") >= least_words) & F.col("doc_id").isNotNull()).alias("eligible"),
        ),
        "scored",
    )
    total = scored.where("eligible").count()
    return ranked(scored, percent * total // 100, total).select("doc_id", "n_features", "weight", "score", "rank")
