"""Benchmark decontamination: find test items inside training documents.

The test items are held in a BM25 inverted index whose terms are pairs of
neighbouring words.  Every passage of every document is a query; block-max WAND
skips items whose upper bounds cannot reach the threshold.  Retrieved items are
verified: most five-word shingles of both their question and their answer must
occur in the document.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from tallyhouse.llm.common import free_name
from tallyhouse.llm.words import PUNCTUATION, shingles, word_hashes

SEGMENT = 48
SHINGLE = 5
BLOCK = 64
SLOTS = 1 << 18
SENTENCE_END = re.compile(r"(?<=[.?!:])\s+|\n+")
LEAKS = "array<struct<item_id:bigint,score:double,question_overlap:double,answer_overlap:double>>"


def plain_words(text: str) -> np.ndarray:
    """Hashes of the words, whatever their case and the punctuation around them."""
    return word_hashes(text.lower(), PUNCTUATION)


def question_and_answer(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Shingles of an item's question and of its answer, the last sentence; a single sentence is cut at two thirds."""
    parts = [p for p in SENTENCE_END.split(text) if p.strip()]
    words = plain_words(text)
    cut = len(words) - len(plain_words(parts[-1])) if len(parts) > 1 else 0
    if cut < SHINGLE or len(words) - cut < SHINGLE:
        cut = max(2 * len(words) // 3, 1)
    # A part of fewer than five words takes the words before or after it along.
    return np.unique(shingles(words[: max(cut, SHINGLE)], SHINGLE)), np.unique(shingles(words[min(cut, max(len(words) - SHINGLE, 0)) :], SHINGLE))


class ItemIndex:
    """BM25 postings of test items, cut into segments of ``SEGMENT`` words.

    Weights are divided by what a segment scores with its own text, so scores
    run from 0 to 1 and one threshold suits items of any length.
    """

    def __init__(self, items: list[tuple[int, str]], k1: float = 1.2, b: float = 0.75):
        self.items, self.parts, segments = [], [], []
        self.short = set()  # lengths of the items that are shorter than a shingle
        for item_id, text in items:
            words = plain_words(text)
            if not len(words):
                continue
            if len(words) < SHINGLE:
                self.short.add(len(words))
            self.parts.append(question_and_answer(text))
            for at in range(0, max(len(words) - SEGMENT // 3, 1), SEGMENT):
                segments.append(shingles(words[at : at + SEGMENT], 2))
                self.items.append(len(self.parts) - 1)
            self.parts[-1] = (item_id, *self.parts[-1])
        counts = [np.unique(s, return_counts=True) for s in segments]
        term = np.concatenate([c[0] for c in counts] or [np.empty(0, np.uint64)])
        tf = np.concatenate([c[1] for c in counts] or [np.empty(0)])
        segment = np.repeat(np.arange(len(segments)), [len(c[0]) for c in counts])
        sizes = np.array([len(s) for s in segments])
        self.terms, place, df = np.unique(term, return_inverse=True, return_counts=True)
        idf = np.log(1 + (len(segments) - df + 0.5) / (df + 0.5))
        norm = k1 * (1 - b + b * sizes / max(sizes.mean() if len(sizes) else 1, 1))
        weight = idf[place] * tf * (k1 + 1) / (tf + norm[segment])
        weight /= np.bincount(segment, weight, len(segments))[segment]
        order = np.lexsort((segment, place))
        self.segment, self.weight = segment[order], weight[order]
        self.start = np.concatenate([[0], np.cumsum(df)])
        self.most = np.maximum.reduceat(self.weight, self.start[:-1]) if len(df) else np.empty(0)
        self.block_most = [
            np.maximum.reduceat(self.weight[s:e], np.arange(0, e - s, BLOCK)) for s, e in zip(self.start, self.start[1:])
        ]
        self.slot = np.zeros(SLOTS, bool)
        self.slot[(self.terms % np.uint64(SLOTS)).astype(np.int64)] = True

    def find_terms(self, pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where in ``pairs`` a term of the index stands, and which."""
        at = np.flatnonzero(self.slot[(pairs % np.uint64(SLOTS)).astype(np.int64)])
        term = np.minimum(np.searchsorted(self.terms, pairs[at]), len(self.terms) - 1)
        same = self.terms[term] == pairs[at]
        return at[same], term[same]

    def search(self, terms: np.ndarray, least: float) -> dict[int, float]:
        """Segments that score at least ``least`` for a passage with these distinct terms, by block-max WAND."""
        found: dict[int, float] = {}
        # A cursor: the segment it stands at, its posting, its term.
        cursors = [[int(self.segment[self.start[t]]), int(self.start[t]), int(t)] for t in terms]
        while cursors:
            cursors.sort()
            bound, pivot = 0.0, -1
            for i, (_, _, t) in enumerate(cursors):
                bound += self.most[t]
                if bound >= least:
                    pivot = i
                    break
            if pivot < 0:
                break
            goal = cursors[pivot][0]
            while pivot + 1 < len(cursors) and cursors[pivot + 1][0] == goal:
                pivot += 1
            lead = cursors[: pivot + 1]
            for c in lead:
                self._advance(c, goal)
            blocks = [(c[1] - self.start[c[2]]) // BLOCK for c in lead if c[1] < self.start[c[2] + 1]]
            live = [c for c in lead if c[1] < self.start[c[2] + 1]]
            if sum(self.block_most[c[2]][b] for c, b in zip(live, blocks)) >= least:
                score = sum(self.weight[c[1]] for c in live if c[0] == goal)
                if score >= least:
                    found[goal] = float(score)
                following = goal + 1
            else:  # no segment in these blocks can reach the threshold
                ends = [int(self.segment[min(self.start[c[2]] + (b + 1) * BLOCK, self.start[c[2] + 1]) - 1]) + 1 for c, b in zip(live, blocks)]
                following = min(ends + [c[0] for c in cursors[pivot + 1 : pivot + 2]])
                following = max(following, goal + 1)
            for c in live:
                self._advance(c, following)
            cursors = [c for c in cursors if c[1] < self.start[c[2] + 1]]
        return found

    def _advance(self, cursor: list[int], goal: int) -> None:
        """Move a cursor to its first posting at or after segment ``goal``."""
        if cursor[0] >= goal:
            return
        end = self.start[cursor[2] + 1]
        cursor[1] += int(np.searchsorted(self.segment[cursor[1] : end], goal))
        if cursor[1] < end:
            cursor[0] = int(self.segment[cursor[1]])

    def leaks(self, text: str | None, least: float, overlap: float) -> list[dict]:
        """Items that ``text`` holds."""
        if not text or not len(self.terms):
            return []
        words = plain_words(text)
        at, term = self.find_terms(shingles(words, 2))
        if 1 in self.short:  # the term of a one-word item is that word
            single, word = self.find_terms(shingles(words, 1))
            order = np.argsort(np.concatenate([at, single]), kind="stable")
            at, term = np.concatenate([at, single])[order], np.concatenate([term, word])[order]
        if self.most[np.unique(term)].sum() < least:
            return []
        best: dict[int, float] = {}
        # Passages of two segments' length, each starting half its length after the last.
        starts = np.unique(np.concatenate([at // SEGMENT, at // SEGMENT - 1]).clip(0))
        first, last = np.searchsorted(at, starts * SEGMENT), np.searchsorted(at, (starts + 2) * SEGMENT)
        bound = np.concatenate([[0.0], np.cumsum(self.most[term])])
        likely = bound[last] - bound[first] >= least - 1e-9
        for lo, hi in zip(first[likely], last[likely]):
            terms = np.unique(term[lo:hi])
            if self.most[terms].sum() >= least:
                for segment, score in self.search(terms, least).items():
                    item = self.items[segment]
                    best[item] = max(score, best.get(item, 0.0))
        if not best:
            return []
        present = np.unique(np.concatenate([shingles(words, n) for n in (SHINGLE, *self.short) if n <= len(words) or n == SHINGLE]))
        out = []
        for item, score in sorted(best.items()):
            item_id, question, answer = self.parts[item]
            share = [float(np.isin(part, present).mean()) for part in (question, answer)]
            if min(share) >= overlap:
                out.append({"item_id": item_id, "score": score, "question_overlap": share[0], "answer_overlap": share[1]})
        return out


def item_blocks(benchmark: DataFrame, block: int) -> Iterator[list[tuple[int, str]]]:
    """The test items (item_id, text) in blocks of about ``block`` rows."""
    rows = benchmark.where("item_id IS NOT NULL AND text IS NOT NULL").select(F.col("item_id").cast("long"), "text")
    parts = -(-rows.count() // block)
    for part in range(parts):
        yield [tuple(r) for r in rows.where(F.pmod(F.xxhash64("item_id"), F.lit(parts)) == part).orderBy("item_id", "text").collect()]


def leak_search(shared: Broadcast, least: float, overlap: float):
    """A column function from texts to the items of one index that they hold."""

    @pandas_udf(LEAKS)
    def search(texts: pd.Series) -> pd.Series:
        index = ItemIndex([])
        vars(index).update(shared.value)
        return pd.Series([index.leaks(t, least, overlap) for t in texts])

    return search


def find_leaks(docs: DataFrame, benchmark: DataFrame, name: str = "leaks", least: float = 0.5, overlap: float = 0.8, block: int = 20_000) -> DataFrame:
    """``docs`` plus an array ``name`` of the test items each whole text holds, with score and overlaps.

    ``benchmark`` is (item_id, text); items without words are never found.  A
    missing or empty text holds nothing.  The index of one block of items at a
    time is sent to the tasks.
    """
    found = F.array().cast(LEAKS)
    for items in item_blocks(benchmark, block):
        search = leak_search(docs.sparkSession.sparkContext.broadcast(vars(ItemIndex(items))), least, overlap)
        found = F.concat(found, search("text"))
    return docs.withColumn(name, found)


def without_leaks(docs: DataFrame, benchmark: DataFrame, **limits) -> DataFrame:
    """The documents that hold no test item, with their own columns."""
    name = free_name(docs, "leaks")
    return find_leaks(docs, benchmark, name, **limits).where(F.size(name) == 0).drop(name)
