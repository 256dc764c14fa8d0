"""Byte-level BPE encoding and decoding.

Spark splits texts into words.  Each task hands its distinct words to DuckDB,
one row per token and position, where a recursive query joins neighbouring
tokens with the merge table and contracts each word's pair of lowest rank, the
leftmost first, until no pair of any word can be merged.  Decoding joins token
ids with the vocabulary and strings their bytes together in order.

The vocabulary is a file with one token per line, in base64, and its rank,
which is also its id.  Characters that Java's Unicode tables don't know yet are
taken for signs, not letters.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
WORDS_AT_ONCE, TOKENS_AT_ONCE = 50_000, 1_000_000
CACHED = 500_000

# A pair is looked up by both ids in one number.  ``settled`` pairs can be
# merged wherever a word has them, as that never makes a pair of lower rank.
CONTRACT = """
WITH RECURSIVE tokens(word, place, id, open) AS (
  SELECT word, place, id, true FROM start
  UNION ALL
  (WITH pairs AS (
     SELECT word, place, id, lead(place) OVER w AS after, lead(id) OVER w AS next, lead(word) OVER w AS other, row_number() OVER w AS nth
     FROM tokens WHERE open WINDOW w AS (ORDER BY place)),
   ranked AS (
     SELECT word, place, after, nth, merged, settled
     FROM pairs JOIN merges ON pair = id::BIGINT << 32 | next WHERE word = other),
   lowest AS (
     SELECT word, min(merged::BIGINT << 1 | settled::INT) >> 1 AS merged, min(merged::BIGINT << 1 | settled::INT) & 1 AS everywhere,
            arg_min(place, merged::BIGINT << 32 | place) AS leftmost
     FROM ranked GROUP BY word),
   found AS (
     SELECT place, after, merged, everywhere, leftmost, nth - row_number() OVER (ORDER BY place) AS run
     FROM ranked JOIN lowest USING (word, merged)),
   taken AS (  -- of overlapping pairs every second one
     SELECT place, after, merged FROM found
     QUALIFY CASE WHEN everywhere = 1 THEN row_number() OVER (PARTITION BY run ORDER BY place) % 2 = 1 ELSE place = leftmost END)
   SELECT t.word, t.place, coalesce(h.merged, t.id), l.merged IS NOT NULL
   FROM tokens t LEFT JOIN lowest l USING (word) LEFT JOIN taken h ON t.place = h.place ANTI JOIN taken g ON t.place = g.after
   WHERE open)
)
SELECT word, id FROM tokens WHERE NOT open ORDER BY place
"""

JOIN_UP = "SELECT text, string_agg(piece, '' ORDER BY place) AS joined FROM ids JOIN vocabulary USING (id) GROUP BY text"


class Vocabulary(NamedTuple):
    tokens: pa.Table  # id, token, piece: the token's bytes as characters 0 to 255
    merges: pa.Table  # pair, merged, settled
    digest: str


def load_vocabulary(path: str) -> Vocabulary:
    """The vocabulary in the file ``path`` and every pair of tokens that makes up another one."""
    with open(path, "rb") as file:
        data = file.read()
    ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, data.splitlines())}
    pairs = [(t[:i], t[i:], rank) for t, rank in ranks.items() for i in range(1, len(t)) if t[:i] in ranks and t[i:] in ranks]
    halves: dict[bytes, list[tuple[bytes, bytes]]] = {}
    for left, right, _ in pairs:
        halves.setdefault(left + right, []).append((left, right))
    never = len(data)
    unsettled = set()
    for left, right, rank in pairs:
        # A new token can join its neighbour at a lower rank only if its near half could not.
        if rank < ranks[right]:
            unsettled |= {(a, b) for a, b in halves.get(right, []) if ranks.get(left + a, never) >= ranks[right]}
        if rank < ranks[left]:
            unsettled |= {(a, b) for a, b in halves.get(left, []) if ranks.get(b + right, never) >= ranks[left]}
    merges = pa.table({
        "pair": pa.array([ranks[a] << 32 | ranks[b] for a, b, _ in pairs], pa.int64()),
        "merged": pa.array([rank for *_, rank in pairs], pa.int32()),
        "settled": pa.array([(a, b) not in unsettled for a, b, _ in pairs], pa.bool_()),
    })
    tokens = pa.table({
        "id": pa.array(ranks.values(), pa.int32()),
        "token": pa.array(ranks, pa.binary()),
        "piece": pa.array([t.decode("latin-1") for t in ranks], pa.string()),
    })
    return Vocabulary(tokens, merges, hashlib.sha256(data).hexdigest())


def slices(sizes: np.ndarray, most: int) -> Iterator[tuple[int, int]]:
    """Runs (first, last) of neighbours whose ``sizes`` add up to ``most`` at the most; a larger one stands alone."""
    until, first = np.concatenate([[0], np.cumsum(sizes)]), 0
    while first < len(sizes):
        last = max(first + 1, int(np.searchsorted(until, until[first] + most, side="right")) - 1)
        yield first, last
        first = last


def lengths(lists: pa.ListArray) -> np.ndarray:
    return pc.list_value_length(lists).fill_null(0).to_numpy(zero_copy_only=False)


class Contractor:
    """A DuckDB database with one vocabulary, and the words that this process has encoded lately."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self.tokens = vocabulary.tokens
        self.db = duckdb.connect(":memory:", config={"threads": "1", "memory_limit": "400MB", "temp_directory": ""})
        for name in ("merges", "tokens"):
            self.db.register("given", getattr(vocabulary, name))
            self.db.execute(f"CREATE TABLE {'vocabulary' if name == 'tokens' else name} AS SELECT * FROM given")
            self.db.unregister("given")
        self.byte_ids = np.full(256, -1, np.int32)
        for i, token in zip(self.tokens["id"].to_pylist(), self.tokens["token"].to_pylist()):
            if len(token) == 1:
                self.byte_ids[token[0]] = i
        self.forget()

    def forget(self) -> None:
        self.words = pa.array([], pa.string())
        self.sizes, self.ids = np.empty(0, np.int64), np.empty(0, np.int32)

    def query(self, sql: str, **tables: pa.Table) -> pa.Table:
        for name, table in tables.items():
            self.db.register(name, table)
        found = self.db.sql(sql).to_arrow_table()
        for name in tables:
            self.db.unregister(name)
        return found

    def contract(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """How many tokens each word has, and the ids of all, in order.  A word that is a token itself is not taken apart."""
        whole = pc.index_in(words.cast(pa.binary()), value_set=self.tokens["token"].combine_chunks())
        parts = words.filter(pc.is_null(whole)).cast(pa.binary())
        sizes = pc.binary_length(parts).to_numpy(zero_copy_only=False)
        data = np.frombuffer(b"".join(parts.to_pylist()), np.uint8)
        at = np.flatnonzero(pc.is_null(whole).to_numpy(zero_copy_only=False))
        start = {"word": np.repeat(at.astype(np.int32), sizes), "place": np.arange(len(data), dtype=np.int32), "id": self.byte_ids[data]}
        found = self.query(CONTRACT, start=pa.table(start))
        once = np.flatnonzero(pc.is_valid(whole).to_numpy(zero_copy_only=False))
        word = np.concatenate([found["word"].to_numpy(), once])
        ids = np.concatenate([found["id"].to_numpy(), self.tokens["id"].take(whole.drop_null()).to_numpy()])
        return np.bincount(word, minlength=len(words)), ids[np.argsort(word, kind="stable")].astype(np.int32)

    def encode(self, texts: pa.ListArray) -> pa.ListArray:
        """The token ids of each text, given as its list of words."""
        done = [self.encode_part(texts[first:last]) for first, last in slices(lengths(texts), TOKENS_AT_ONCE)]
        return pa.concat_arrays(done or [pa.array([], pa.list_(pa.int32()))])

    def encode_part(self, texts: pa.ListArray) -> pa.ListArray:
        words = texts.flatten().dictionary_encode()
        new = words.dictionary.filter(pc.is_null(pc.index_in(words.dictionary, value_set=self.words)))
        if len(self.words) + len(new) > CACHED:
            self.forget()
            new = words.dictionary
        done = [self.contract(new.slice(i, WORDS_AT_ONCE)) for i in range(0, len(new), WORDS_AT_ONCE)]
        self.words = pa.concat_arrays([self.words, new])
        self.sizes = np.concatenate([self.sizes, *(sizes for sizes, _ in done)])
        self.ids = np.concatenate([self.ids, *(ids for _, ids in done)])
        known = pc.index_in(words.dictionary, value_set=self.words).to_numpy(zero_copy_only=False)
        at = known[words.indices.to_numpy(zero_copy_only=False)]
        sizes, ends = self.sizes[at], np.concatenate([[0], np.cumsum(self.sizes)])
        until = np.concatenate([[0], np.cumsum(sizes)])
        ids = self.ids[np.repeat(ends[at] - until[:-1], sizes) + np.arange(until[-1])]
        per_text = np.concatenate([[0], np.cumsum(lengths(texts))])
        return pa.ListArray.from_arrays(pa.array(until[per_text], pa.int32()), pa.array(ids, pa.int32()))

    def decode(self, texts: pa.ListArray) -> pa.Array:
        """The bytes that each list of token ids stands for."""
        out = [b""] * len(texts)
        for first, last in slices(lengths(texts), TOKENS_AT_ONCE):
            part = texts[first:last]
            ids, sizes = part.flatten(), lengths(part)
            unknown = pc.is_null(pc.index_in(ids, value_set=self.tokens["id"].combine_chunks()))
            if pc.any(unknown).as_py():
                raise ValueError(f"not in the vocabulary: {ids.filter(unknown)[0]}")
            rows = {"text": np.repeat(np.arange(first, last, dtype=np.int32), sizes), "place": np.arange(len(ids), dtype=np.int32), "id": ids}
            found = self.query(JOIN_UP, ids=pa.table(rows))
            for text, joined in zip(found["text"].to_pylist(), found["joined"].to_pylist()):
                out[text] = joined.encode("latin-1")
        return pa.array(out, pa.binary())


_contractors: dict[str, Contractor] = {}


def contractor(vocabulary: Vocabulary) -> Contractor:
    """This process's database for ``vocabulary``; it serves one task after another."""
    if vocabulary.digest not in _contractors:
        _contractors.clear()
        _contractors[vocabulary.digest] = Contractor(vocabulary)
    return _contractors[vocabulary.digest]


def token_codec(spark: SparkSession, vocabulary: Vocabulary, words: str = WORDS) -> tuple:
    """Two functions of a column: whole texts to arrays of token ids, and such arrays to bytes.

    A missing text counts as empty and has no tokens.  Control strings inside a
    text are ordinary text.  ``words`` is the pattern whose matches are encoded
    separately; an id outside the vocabulary fails the job when decoded.
    """
    shared = spark.sparkContext.broadcast(tuple(vocabulary))

    @arrow_udf("array<int>")
    def encode_words(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in texts:
            yield contractor(Vocabulary(*shared.value)).encode(batch)

    @arrow_udf("binary")
    def decode_ids(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in texts:
            yield contractor(Vocabulary(*shared.value)).decode(batch)

    def encode(text: Column) -> Column:
        return encode_words(F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(f"(?U){words}"), F.lit(0)))

    return encode, decode_ids
