"""Exact top-k search by inner product, pruned with multi-resolution segment statistics.

Every vector is summarised by the mean and the deviation of its segments, at a
few resolutions.  For a segment of length m, |q - x|^2 is at least
m (mean difference)^2 + m (deviation difference)^2.  Since the inner product is
(|q|^2 + |x|^2 - |q - x|^2) / 2, each lower bound on the distance is an upper
bound on the score.  Pairs are tested from coarse to fine, and only the
survivors are computed exactly, so the result is exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.llm.common import saved

SEGMENTS = (1, 4, 16)
TILE = 2048


def integer_vectors(rows: DataFrame) -> DataFrame:
    """Components scaled to floor(256 x); vectors that are null or hold nulls, NaN or infinities are left out."""
    known = rows.where(
        F.col("vec_id").isNotNull() & F.col("embedding").isNotNull()
        & F.forall("embedding", lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)) & ~F.isnan(x))
    )
    return known.select("vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * 256).cast("double")).alias("v"))


def summaries(x: np.ndarray, segments: int) -> np.ndarray:
    """Means and deviations of each vector's segments, scaled so that their dot product bounds the inner product."""
    parts = np.array_split(x, min(segments, max(x.shape[1], 1)), axis=1)
    scale = [np.sqrt(p.shape[1]) for p in parts]
    return np.column_stack([p.mean(1) * s for p, s in zip(parts, scale)] + [p.std(1) * s for p, s in zip(parts, scale)])


def survivors(queries: list[np.ndarray], rows: list[np.ndarray], least: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (query, row) whose score may reach the query's ``least``; the lists hold summaries, coarse to fine."""
    bound = queries[0] @ rows[0].T
    slack = 1e-9 * (1 + np.abs(bound).max(initial=0)) + 1e-6
    q, r = np.nonzero(bound >= least[:, None] - slack)
    for a, b in zip(queries[1:], rows[1:]):
        if len(q) > 0.2 * bound.size:  # dense: one product is cheaper than pair by pair
            fits = (a @ b.T)[q, r] >= least[q] - slack
        else:
            fits = np.einsum("ij,ij->i", a[q], b[r]) >= least[q] - slack
        q, r = q[fits], r[fits]
    return q, r


def keep_best(q: np.ndarray, ids: np.ndarray, score: np.ndarray, k: int) -> np.ndarray:
    """Positions of each query's ``k`` highest scores, ties to the smaller id."""
    order = np.lexsort((ids, -score, q))
    first = np.concatenate([[True], q[order][1:] != q[order][:-1]]) if len(order) else np.empty(0, bool)
    start = np.maximum.accumulate(np.where(first, np.arange(len(order)), 0))
    return order[np.arange(len(order)) - start < k]


def search_block(vectors: DataFrame, ids: np.ndarray, queries: np.ndarray, k: int) -> DataFrame:
    """Each task's own best ``k`` rows of ``vectors`` for a block of queries of one length: (query_id, vec_id, score)."""
    shared = vectors.sparkSession.sparkContext.broadcast((ids, queries))

    def search(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        query_ids, wanted = shared.value
        coarse = [summaries(wanted, s) for s in SEGMENTS]
        q, found, score = np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0)
        least = np.full(len(wanted), -np.inf)
        for frame in frames:
            for at in range(0, len(frame), TILE):
                part = frame.iloc[at : at + TILE]
                rows, row_ids = np.stack(part["v"].to_numpy()), part["vec_id"].to_numpy()
                a, b = survivors(coarse, [summaries(rows, s) for s in SEGMENTS], least)
                other = query_ids[a] != row_ids[b]
                a, b = a[other], b[other]
                if len(a) > 0.2 * len(wanted) * len(rows):
                    exact = (wanted @ rows.T)[a, b]
                else:
                    exact = np.concatenate([np.einsum("ij,ij->i", wanted[a[i : i + 65536]], rows[b[i : i + 65536]]) for i in range(0, len(a), 65536)] or [np.empty(0)])
                good = exact >= least[a]
                q, found, score = np.append(q, a[good]), np.append(found, row_ids[b[good]]), np.append(score, exact[good])
                kept = keep_best(q, found, score, k)
                q, found, score = q[kept], found[kept], score[kept]
                full = np.bincount(q, minlength=len(wanted)) >= k
                worst = np.full(len(wanted), np.inf)
                np.minimum.at(worst, q, score)
                least = np.where(full, worst, -np.inf)
        yield pd.DataFrame({"query_id": query_ids[q], "vec_id": found, "score": score.astype(np.int64)})

    length = F.size("v") == queries.shape[1]
    return vectors.where(length).mapInPandas(search, "query_id long, vec_id long, score long")


def top_k(rows: DataFrame, every: int = 50, k: int = 5, block: int = 8192) -> DataFrame:
    """The ``k`` best other rows for each row whose vec_id is divisible by ``every``: query_id, rank, vec_id, score.

    Rows are (vec_id, embedding).  Queries are taken in blocks of about
    ``block`` vectors, each searched against all rows of the same length; the
    best of each task are then merged.  Scores are exact while they stay below
    2^53.  Ties go to the smaller vec_id.
    """
    vectors = saved(integer_vectors(rows), "vectors")
    asked = vectors.where(F.col("vec_id") % every == 0)
    lengths = asked.groupBy(F.size("v").alias("n")).count().collect()  # vector lengths, a handful
    blocks = []
    for n, count in lengths:
        parts = -(-count // block)
        for part in range(parts):
            own = asked.where((F.size("v") == n) & (F.pmod(F.xxhash64("vec_id"), F.lit(parts)) == part)).toPandas()
            if len(own):
                blocks.append(search_block(vectors, own["vec_id"].to_numpy(), np.stack(own["v"].to_numpy()).reshape(len(own), n), k))
    if not blocks:
        return rows.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    merged = reduce(DataFrame.unionByName, blocks).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return merged.select("query_id", "rank", "vec_id", "score")
