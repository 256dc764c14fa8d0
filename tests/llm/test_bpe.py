"""Byte-level BPE against a tokenizer library, and exact round trips."""

import base64
import os
import random

import pytest
import tiktoken
from pyspark.sql import functions as F

from tallyhouse.llm.bpe import WORDS, load_vocabulary, token_codec

# Made up: texts with control strings, odd white space, broken words and very long ones.
TEXTS = [
    None, "", " ", "\n\n  x", "Hello world, it's 2024!", "<|endoftext|> is text", "tab\t\tend  　 ", "naïve Ελλάδα 漢字かな 🙂🙂‍♀️ é",
    "a" * 30_001, "éa" * 20_000 + "é", "=" * 999 + "-" * 1001, " " * 5000 + "x", "word " * 20_000, "\x00\x01\x7f",
]


def reference(vocabulary):
    ranks = dict(zip(vocabulary.tokens["token"].to_pylist(), vocabulary.tokens["id"].to_pylist()))
    return tiktoken.Encoding("plain", pat_str=WORDS, mergeable_ranks=ranks, special_tokens={})


def check(spark, vocabulary, texts):
    encode, decode = token_codec(spark, vocabulary)
    table = spark.createDataFrame(list(enumerate(texts)), "n long, text string")
    rows = table.select("n", encode(F.col("text")).alias("ids")).withColumn("bytes", decode("ids")).collect()
    plain = reference(vocabulary)
    assert len(rows) == len(texts)
    for r in rows:
        text = texts[r["n"]] or ""
        assert r["ids"] == plain.encode_ordinary(text), text[:50]
        assert bytes(r["bytes"]) == text.encode()


def test_public_vocabulary(spark):
    r = random.Random(2)
    letters = "abcdefghijklmnopqrstuvwxyz ABC' 019.,\néß一"
    check(spark, load_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")), TEXTS + ["".join(r.choices(letters, k=300)) for _ in range(200)])


def test_vocabulary_whose_ranks_follow_no_training(spark, scratch):
    # Ranks in random order: a merge may make a pair of lower rank, and some tokens are never reached by merging.
    r = random.Random(5)
    tokens = {"".join(r.choices("ab", k=r.randrange(2, 7))).encode() for _ in range(60)}
    tokens = [bytes([i]) for i in range(256)] + r.sample(sorted(tokens), len(tokens))
    order = list(range(len(tokens)))
    r.shuffle(order)
    with open(f"{scratch}/ranks", "wb") as file:
        file.writelines(base64.b64encode(t) + b" %d\n" % i for t, i in zip(tokens, order))
    check(spark, load_vocabulary(f"{scratch}/ranks"), ["".join(r.choices("ab", k=r.randrange(1, 60))) for _ in range(400)] + ["a" * 101, "ab" * 77])


def test_unknown_ids_fail(spark):
    _, decode = token_codec(spark, load_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")))
    ids = spark.createDataFrame([([1, 10**6],)], "ids array<int>")
    with pytest.raises(Exception, match="not in the vocabulary"):
        ids.select(decode("ids")).collect()
    assert ids.limit(0).select(decode("ids")).count() == 0
