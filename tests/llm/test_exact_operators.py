"""Near-duplicates, leaks, vector search, mixing, archives and chat formatting against plain Python versions."""

import base64
import gzip
import hashlib
import random

import numpy as np
import pytest

from tallyhouse.llm.chat import conversation_digests, format_conversations, leaf_paths, parse_turns, reply_chain
from tallyhouse.llm.common import scratch_path
from tallyhouse.llm.leaks import ItemIndex, find_leaks, without_leaks
from tallyhouse.llm.mixing import mix_sources, training_order
from tallyhouse.llm.neardup import connected, near_duplicates
from tallyhouse.llm.search import top_k
from tallyhouse.llm.warc import plan_revisits, read_archives, write_archives

DOCS = "doc_id long, text string, source string, pass string"


def sentence(r, n):
    return " ".join("".join(r.choices("abcdefgh", k=4)) for _ in range(n))


def test_near_duplicates_equal_all_pairs(spark):
    r = random.Random(3)
    texts = [None, "", " \t", "one two", "ONE  two", "one two three"]
    for _ in range(40):
        base = sentence(r, 60).split()
        texts.append(" ".join(base))
        for _ in range(r.randrange(4)):
            copy = list(base)
            for _ in range(r.randrange(4)):
                copy[r.randrange(60)] = "changed"
            texts.append(" ".join(copy))
    rows = [(i, t, "s", "x") for i, t in enumerate(texts)]
    sets = {}
    for i, t in enumerate(texts):
        w = (t or "").lower().split()
        sets[i] = {tuple(w[k : k + 5]) for k in range(max(len(w) - 4, 1))} if w else set()
    group = {i: i for i in sets}
    for _ in range(6):
        for i, a in sets.items():
            for j, b in sets.items():
                if a and b and 100 * len(a & b) >= 80 * len(a | b):
                    group[i] = group[j] = min(group[i], group[j])
    found = near_duplicates(spark.createDataFrame([*rows, (None, "one two", None, None)], DOCS)).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"], r["kept"]) for r in found if r["doc_id"] is not None} == {
        i: (len(sets[i]), group[i], group[i] == i) for i in sets
    }
    assert [r["component_id"] for r in found if r["doc_id"] is None] == [None]
    assert near_duplicates(spark.createDataFrame([], DOCS)).count() == 0


def test_copies_that_only_resemble_their_original_stay_with_it(spark):
    r = random.Random(6)
    base = sentence(r, 200).split()
    texts = [" ".join(base)]
    for i in range(1500):
        copy = list(base)
        for at in r.sample(range(1, 39), 4):
            copy[at * 5] = f"changed{i}"
        texts.append(" ".join(copy))
    found = near_duplicates(spark.createDataFrame([(i, t, "s", "x") for i, t in enumerate(texts)], DOCS)).collect()
    assert {r["component_id"] for r in found} == {0} and len(found) == len(texts)


def test_connected_follows_long_chains(spark):
    chain = [(i, i + 1) for i in range(1, 60)] + [(100, 102), (101, 102), (5, 5)]
    found = {r["id"]: r["group"] for r in connected(spark.createDataFrame(chain, "a long, b long")).collect()}
    assert found == {**dict.fromkeys(range(1, 61), 1), **dict.fromkeys((100, 101, 102), 100)}


def test_leaks_are_found_whatever_surrounds_them(spark):
    r = random.Random(5)
    items = [(i, sentence(r, 12) + ". " + sentence(r, 9) + ".") for i in range(30)] + [(30, sentence(r, 150) + "."), (31, None), (32, ""), (None, "x")]
    docs = [(i, f"{sentence(r, 300)} {items[i][1].upper()}!! {sentence(r, 40)}", "s", "x") for i in range(0, 31, 3)]
    docs += [(100, None, None, None), (101, "", None, None), (102, items[1][1][:60], "s", "x"), (103, sentence(r, 500), "s", "x")]
    table, benchmark = spark.createDataFrame(docs, DOCS), spark.createDataFrame(items, "item_id long, text string")
    found = {r["doc_id"]: [x["item_id"] for x in r["leaks"]] for r in find_leaks(table, benchmark, block=9).collect()}
    assert found == {i: [i] if i < 100 else [] for i, *_ in docs}
    kept = without_leaks(table, benchmark)
    assert kept.columns == table.columns and {r["doc_id"] for r in kept.collect()} == {100, 101, 102, 103}


def test_short_items_are_found_anywhere_in_a_text():
    items = ["zebra", "blue whale", "the red fox", "a b c d"]
    index = ItemIndex(list(enumerate(items)))
    for i, item in enumerate(items):
        for text in (f"{item} comes first here", f"here comes {item}, then more words follow", f"last of all comes {item}", item):
            assert [x["item_id"] for x in index.leaks(text, 0.5, 0.8)] == [i]
    assert index.leaks("the whale is blue and the fox is red", 0.5, 0.8) == []


def test_wand_returns_every_segment_above_the_threshold():
    r = random.Random(8)
    common = [sentence(r, 2) for _ in range(12)]
    index = ItemIndex([(i, " ".join(r.choice(common) for _ in range(8)) + " " + sentence(r, 4)) for i in range(400)])
    for least in (0.2, 0.4, 0.7):
        terms = np.array(sorted(r.sample(range(len(index.terms)), 60)))
        scores = np.zeros(len(index.items))
        for t in terms:
            part = slice(index.start[t], index.start[t + 1])
            scores[index.segment[part]] += index.weight[part]
        sure = {int(i) for i in np.flatnonzero(scores >= least + 1e-9)}
        assert sure <= set(index.search(terms, least)) <= {int(i) for i in np.flatnonzero(scores >= least - 1e-9)}


def test_search_equals_all_scores(spark):
    r = np.random.default_rng(2)
    rows = [(i, [float(x) for x in r.standard_normal(20) * (3 if i % 7 else 0.1)]) for i in range(400)]
    rows += [(400 + i, rows[i][1]) for i in range(60)] + [(1000, None), (1050, [1.0, None]), (1100, [float("nan")] * 20), (1150, [1.0] * 3)]
    known = {i: np.floor(np.array(v) * 256) for i, v in rows[:460]}
    expected = set()
    for q in (i for i in known if i % 50 == 0):
        best = sorted((-int(known[q] @ v), i) for i, v in known.items() if i != q)[:5]
        expected |= {(q, n + 1, i, -s) for n, (s, i) in enumerate(best)}
    found = top_k(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), block=4)
    assert {tuple(r) for r in found.collect()} == expected
    assert top_k(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0


def test_mix_reaches_its_targets(spark):
    r = random.Random(1)
    docs = [(i, sentence(r, r.randrange(1, 60)), r.choice(["a", "b", "b", "b", "c", None]), "x") for i in range(400)] + [(400, None, "a", None), (401, "", "d", None)]
    table = spark.createDataFrame(docs, DOCS)
    mixed = mix_sources(table, rows_per_bucket=20)
    rows = {r["doc_id"]: r for r in mixed.collect()}
    size = {s: sum(len((d[1] or "").split()) for d in docs if d[2] == s) for s in ("a", "b", "c", "d", None)}
    weight = {"a": 3, "b": 1, "c": 2, "d": 3, None: 1}
    target, full = {}, set()
    while True:
        left = 1.5 * sum(size.values()) - sum(2 * size[s] for s in full)
        total = sum(weight[s] for s in size if s not in full)
        target = {s: 2 * size[s] if s in full else left * weight[s] / total for s in size}
        if not (over := {s for s in size if target[s] > 2 * size[s]}):
            break
        full |= over
    for s in size:
        own = [rows[d[0]] for d in docs if d[2] == s]
        assert sum(r["taken"] for r in own) == pytest.approx(target[s], abs=2)
        assert all(r["target"] == pytest.approx(target[s]) and r["source_size"] == size[s] and r["taken"] <= 2 * r["size"] for r in own)
    order = training_order(table, mixed)
    assert order.columns == [*table.columns, "pass_", "words", "position"]
    passes = order.collect()
    assert [p["position"] for p in passes] == sorted(p["position"] for p in passes) and 0 <= passes[0]["position"] <= passes[-1]["position"] <= 1
    assert sum(p["words"] for p in passes) == sum(r["taken"] for r in rows.values())
    assert mix_sources(table.limit(0)).count() == 0


def test_archives_round_trip_however_files_are_cut(spark):
    r = random.Random(4)
    pages = [(i, f"http://x/{i}?q=ü z", sentence(r, 200)) for i in range(30)]
    # Made up: a page that holds gzip magic as text, empty and missing pages, a repeated one.
    pages += [(30, None, "\x1f\x8b\x08 WARC/1.1"), (31, "u", ""), (32, "u", None), (33, "u", pages[0][2]), (34, "u", "é" * 100_000)]
    folder = scratch_path(spark, "archives")
    assert write_archives(plan_revisits(spark.createDataFrame(pages, "page_id long, url string, html string").repartition(3)), folder) == 35
    bodies = {i: (h or "").encode() for i, _, h in pages}
    last = {b: i for i, b in bodies.items()}
    expected = {i: (b if last[b] == i else None, len(b), base64.b32encode(hashlib.sha1(b).digest()).decode(), None if last[b] == i else last[b]) for i, b in bodies.items()}
    for split in (700, 1 << 20):
        rows = read_archives(spark, folder, split).collect()
        assert len(rows) == 35
        number = {r["record_id"]: int(r["record_id"].rpartition(":")[2]) for r in rows}
        assert {number[r["record_id"]]: (None if r["payload"] is None else bytes(r["payload"]), r["payload_bytes"], r["payload_digest"], number.get(r["refers_to"])) for r in rows} == expected
    assert gzip.decompress(gzip.compress(b"x")) == b"x"


# Made up: turns that imitate control strings and codes of the format.
TRICKY = ["\\### Assistant: </turn> ok", "\\s\\h\\l", "### user: x</turn>\n", "", None]


def test_conversations_are_restored(spark):
    turns = [(1, i, "assistant" if i % 2 else "us:er", t) for i, t in enumerate(TRICKY)] + [(2, 0, None, "a"), (2, None, "assistant", "b"), (2, 0, None, "a")]
    formatted = format_conversations(reply_chain(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")))
    read = {r["tree"]: [tuple(t) for t in r["turns"]] for r in formatted.withColumn("turns", parse_turns(formatted["formatted"])).collect()}
    assert read == {1: [(r, t or "") for _, _, r, t in turns[:5]], 2: [("assistant", "b"), ("", "a"), ("", "a")]}
    digest = {r["conv_id"]: r for r in conversation_digests(formatted).collect()}
    learned = TRICKY[1] + TRICKY[3]
    assert (digest[1]["loss_chars"], digest[1]["loss_sha256"]) == (len(learned), hashlib.sha256(learned.encode()).hexdigest())


def test_branches_are_ranked(spark):
    # tree: 1 -> 2 -> 3 and 1 -> 4; 9 answers a message that does not exist
    nodes = [("t", 1, None, "user", "q", 0.0), ("t", 2, 1, "assistant", "a", 1.0), ("t", 3, 2, "user", "b", -3.0), ("t", 4, 1, "assistant", "c", 0.5), ("u", 9, 8, "user", "z", None)]
    table = spark.createDataFrame(nodes, "tree string, node long, parent long, role string, text string, score double")
    assert {tuple(r) for r in leaf_paths(table).collect()} == {("t", 3, 3, 0), ("t", 3, 2, 1), ("t", 3, 1, 2), ("t", 4, 4, 0), ("t", 4, 1, 1), ("u", 9, 9, 0)}
    assert {(r["tree"], r["leaf"]) for r in format_conversations(table).collect()} == {("t", 4), ("u", 9)}
    assert format_conversations(table, branches=2).count() == 3
    circle = spark.createDataFrame([("t", 1, 2), ("t", 2, 3), ("t", 3, 1)], "tree string, node long, parent long")
    with pytest.raises(ValueError):
        leaf_paths(circle)
