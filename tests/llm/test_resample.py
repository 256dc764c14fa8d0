"""Importance resampling against a plain version, and its parallel sort on ties."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from tallyhouse.llm.resample import importance_resample, ranked

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def plain(docs, target, runs, buckets, least, percent, seed):
    def features(text):
        words = WORD.findall("".join(c.lower() if c.isascii() else c for c in text or ""))
        grams = [" ".join(words[i : i + n]) for n in range(1, runs + 1) for i in range(len(words) - n + 1)]
        return len(words), [zlib.crc32(g.encode()) % buckets for g in grams]

    found = [(i, *features(t)) for i, t in docs]
    s = Counter(b for *_, own in found for b in own)
    t = Counter(b for text in target for b in features(text)[1])
    gain = [math.floor(1000 * math.log((t[b] + 1) * (s.total() + buckets) / ((s[b] + 1) * (t.total() + buckets)))) for b in range(buckets)]
    rows = []
    for i, words, own in found:
        weight, score = sum(gain[b] for b in own), None
        if i is not None:
            h = int(hashlib.sha256(f"{seed}:{i}".encode()).hexdigest()[:8], 16)
            score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))
        rows.append([i, words, len(own), weight, score, None])
    drawn = sorted((r for r in rows if r[1] >= least and r[0] is not None), key=lambda r: (-r[4], r[0]))
    for n, r in enumerate(drawn[: percent * len(drawn) // 100]):
        r[5] = n + 1
    return Counter((r[0], *r[2:]) for r in rows)


def test_draw_equals_a_plain_version(spark):
    r = random.Random(9)
    words = ["Alpha", "beta", "GAMMA", "Éclair", "été", "x1", "42", "delta", "omega"]
    docs = [(i, r.choice([" ", "-", "\n"]).join(r.choices(words, k=r.randrange(0, 60)))) for i in range(500)]
    docs += [(1000, None), (1001, ""), (1002, " .,; "), (None, "beta " * 30), (7, docs[7][1]), (1003, "omega " * 100_000)]
    target = ["omega x1 été", "Omega omega", None]
    table = spark.createDataFrame([(i, t, 0.0) for i, t in docs], "doc_id long, text string, score double")
    benchmark = spark.createDataFrame([(t,) for t in target], "text string")
    for runs in (1, 3):
        found = importance_resample(table.repartition(5), benchmark, percent=30, runs=runs, buckets=97, seed=4)
        assert found.columns == ["doc_id", "n_features", "weight", "score", "rank"]
        assert Counter(tuple(x) for x in found.collect()) == plain(docs, target, runs, 97, 20, 30, 4)
    assert importance_resample(table.limit(0), benchmark).count() == 0
    assert {x["rank"] for x in importance_resample(table, benchmark, percent=0).collect()} == {None}


def test_ranks_are_exact_where_most_scores_are_equal(spark, scratch):
    score = np.random.default_rng(1).integers(0, 4, 3000)
    rows = spark.createDataFrame([(i, int(s), i % 10 > 0) for i, s in enumerate(score)], "doc_id long, score long, eligible boolean")
    rows.repartition(7).write.parquet(f"{scratch}/rows")
    found = {r["doc_id"]: r["rank"] for r in ranked(spark.read.parquet(f"{scratch}/rows"), 2000, 2700).collect()}
    order = sorted((i for i in range(3000) if i % 10), key=lambda i: (-score[i], i))
    assert found == {**dict.fromkeys(range(3000)), **{i: n + 1 for n, i in enumerate(order[:2000])}}
    assert ranked(spark.read.parquet(f"{scratch}/rows"), 0, 2700).where(F.col("rank").isNotNull()).count() == 0
