"""The prefix trie of conversations against a plain version, in blocks of any size."""

import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest

from tallyhouse.llm.trie import extents, prefix_trie

ROWS = "conv_id long, turns array<struct<role: string, text: string>>, depth string"


def plain(conversations):
    known = [(c, tuple((r or "", t or "") for r, t in turns or [])) for c, turns in conversations if c is not None]
    members, children = defaultdict(list), defaultdict(list)
    for c, turns in known:
        for d in range(len(turns) + 1):
            members[turns[:d]].append((c, len(turns)))
    for path in members:
        if path:
            children[path[:-1]].append(path)
    leaves, saved, rows = {}, {}, []
    for path in sorted(members, key=len, reverse=True):
        words = len(path[-1][1].split()) if path else 0
        leaves[path] = sum(leaves[p] for p in children[path]) or 1
        saved[path] = (len(members[path]) - 1) * words + sum(saved[p] for p in children[path])
        ends = ",".join(str(c) for c, n in sorted(members[path]) if n == len(path))
        parent = min(members[path[:-1]])[0] if path else None
        digest = hashlib.sha256(ends.encode()).hexdigest()
        rows.append((min(members[path])[0], len(path), parent, len(members[path]), len(children[path]), leaves[path], saved[path], digest))
    return sorted(rows, key=str)


# Made-up turns; a third of the conversations are equal, others begin alike.
def conversations():
    r = random.Random(11)
    hot = [("user", "one two"), ("assistant", "three"), ("user", None)]
    rows = [(i, hot) for i in range(100, 160)]
    for i in range(100):
        rows.append((i, hot[: r.randrange(4)] + [(r.choice(["user", "assistant", None]), r.choice(["a b", "", "c"])) for _ in range(r.randrange(5))]))
    return [*rows, (200, None), (201, []), (None, hot), (202, [("user", f"word {i}") for i in range(300)]), (203, [("user", "é " * 100_000)]), (5, rows[65][1])]


@pytest.mark.parametrize("block", [1, 7, 10_000])
def test_nodes_equal_a_plain_version(spark, block):
    rows = conversations()
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", block)
    try:
        found = prefix_trie(spark.createDataFrame([(c, t, "x") for c, t in rows], ROWS)).collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert sorted((tuple(r) for r in found), key=str) == plain(rows)


def test_no_conversations_have_no_root(spark):
    assert prefix_trie(spark.createDataFrame([], ROWS)).count() == 0


def test_extents_reach_as_far_as_rows_agree():
    shared = np.random.default_rng(3).integers(0, 4, 50)
    row, depth = np.repeat(np.arange(50), 5), np.tile(np.arange(5), 50)
    for r, d, low, high in zip(row, depth, *extents(shared, row, depth)):
        assert all(shared[low + 1 : high + 1] >= d)
        assert (low == 0 or shared[low] < d) and (high == 49 or shared[high + 1] < d)
