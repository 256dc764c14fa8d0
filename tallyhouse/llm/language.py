"""Language identification by character n-grams.

A sparse multinomial logistic regression on TF-IDF weighted character 1-, 2-
and 3-grams (hashed into a fixed number of buckets), trained with
follow-the-regularised-leader and elastic-net penalties.  A temperature fitted
on sampled documents kept out of training turns its scores into probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from tallyhouse.llm.common import sample_by_label

BUCKETS = 1 << 15
UNDETERMINED = "und"


class LanguageModel(NamedTuple):
    languages: list[str]
    idf: np.ndarray
    weights: np.ndarray
    bias: np.ndarray
    temperature: float


def ngram_counts(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of the character 1- to 3-grams of the lower-cased text, and how often each occurs."""
    c = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), np.uint32)
    two = c[:-1] * np.uint32(0x01000193) ^ c[1:]
    three = two[:-1] * np.uint32(0x01000193) ^ c[2:]
    grams = np.concatenate([c, two * np.uint32(3), three * np.uint32(7)]) * np.uint32(0x9E3779B1)
    counts = np.bincount(grams >> np.uint32(17), minlength=BUCKETS)
    used = np.flatnonzero(counts)
    return used, counts[used]


def tfidf(text: str, idf: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    used, counts = ngram_counts(text)
    value = (1 + np.log(counts)) * idf[used]
    return used, value / max(np.sqrt(value @ value), 1e-12)


def document_frequencies(docs: DataFrame) -> tuple[np.ndarray, int]:
    """In how many of all ``docs`` each bucket occurs, and how many documents have a text."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS + 1, np.int64)
        for batch in batches:
            for text in batch.column(0):
                if text := text.as_py():
                    total[ngram_counts(text)[0]] += 1
                    total[BUCKETS] += 1
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "docs"])

    rows = docs.select("text").mapInArrow(count, "bucket long, docs long").groupBy("bucket").agg(F.sum("docs"))
    found = np.zeros(BUCKETS + 1, np.int64)
    for bucket, n in rows.collect():  # one row a bucket at most
        found[bucket] = n
    return found[:BUCKETS], int(found[BUCKETS])


def train_ftrl(
    rows: list[tuple[np.ndarray, np.ndarray]],
    y: np.ndarray,
    classes: int,
    epochs: int = 4,
    alpha: float = 0.5,
    beta: float = 1.0,
    l1: float = 0.02,
    l2: float = 0.01,
) -> tuple[np.ndarray, np.ndarray]:
    """Weights and biases after ``epochs`` passes; l1 keeps most weights at zero, l2 keeps the rest small."""
    z, n = np.zeros((BUCKETS + 1, classes)), np.zeros((BUCKETS + 1, classes))

    def weights(at: np.ndarray | slice) -> np.ndarray:
        zs = z[at]
        return np.where(np.abs(zs) > l1, (np.sign(zs) * l1 - zs) / ((beta + np.sqrt(n[at])) / alpha + l2), 0.0)

    order = np.random.default_rng(7)
    for _ in range(epochs):
        for i in order.permutation(len(rows)):
            at, value = np.append(rows[i][0], BUCKETS), np.append(rows[i][1], 1.0)
            w = weights(at)
            p = np.exp(value @ w - (value @ w).max())
            p /= p.sum()
            p[y[i]] -= 1
            g = np.outer(value, p)
            seen = n[at]
            z[at] += g - (np.sqrt(seen + g * g) - np.sqrt(seen)) / alpha * w
            n[at] = seen + g * g
    w = weights(slice(None))
    return w[:BUCKETS], w[BUCKETS]


def fit_temperature(scores: np.ndarray, y: np.ndarray) -> float:
    """The divisor of the scores under which the true languages are likeliest."""

    def loss(t: float) -> float:
        s = scores / t
        top = s.max(1)
        return float(np.mean(top + np.log(np.exp(s - top[:, None]).sum(1)) - s[np.arange(len(y)), y]))

    return min(np.geomspace(0.05, 5, 120), key=loss) if len(y) else 1.0


def train_language_model(docs: DataFrame, per_language: int = 600) -> LanguageModel:
    """Learn from ``docs`` (doc_id, text, lang); rows without text or language are ignored.

    N-gram statistics cover every row; the weights are fitted on up to
    ``per_language`` documents of each language.
    """
    known = docs.where(F.col("text").isNotNull() & F.col("lang").isNotNull())
    found, total = document_frequencies(known)
    idf = np.log((1 + total) / (1 + found)) + 1

    def vectors(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = [tfidf(t, idf) for t in frame["text"]]
            yield pd.DataFrame({"label": frame["label"], "at": [r[0] for r in rows], "value": [r[1] for r in rows]})

    chosen = sample_by_label(known.select("doc_id", "text"), known.select("doc_id", F.col("lang").alias("label")), per_language)
    sample = chosen.orderBy("doc_id").select("text", "label").mapInPandas(
        vectors, "label string, at array<int>, value array<double>"
    ).toPandas()
    languages = sorted(set(sample["label"]))
    if not languages:
        return LanguageModel([UNDETERMINED], idf, np.zeros((BUCKETS, 1)), np.zeros(1), 1.0)
    y = sample["label"].map({name: i for i, name in enumerate(languages)}).to_numpy()
    rows = [(np.asarray(a), np.asarray(v)) for a, v in zip(sample["at"], sample["value"])]
    kept = np.arange(len(rows)) % 5 == 4
    fit = np.flatnonzero(~kept)
    weights, bias = train_ftrl([rows[i] for i in fit], y[fit], len(languages))
    scores = np.array([rows[i][1] @ weights[rows[i][0]] + bias for i in np.flatnonzero(kept)]).reshape(-1, len(languages))
    return LanguageModel(languages, idf, weights, bias, fit_temperature(scores, y[kept]))


def predict_language(docs: DataFrame, model: LanguageModel, name: str = "language") -> DataFrame:
    """``docs`` plus a struct ``name`` (lang_pred, score) from each whole text.

    A missing text and one without any letter are ``und`` with score 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tuple(model))

    @pandas_udf("lang_pred string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        m = LanguageModel(*shared.value)
        out = []
        for text in texts:
            if not any(map(str.isalpha, text or "")):
                out.append((UNDETERMINED, 0.0))
                continue
            at, value = tfidf(text, m.idf)
            s = (value @ m.weights[at] + m.bias) / m.temperature
            best = int(s.argmax())
            out.append((m.languages[best], float(1 / np.exp(s - s[best]).sum())))
        return pd.DataFrame(out, columns=["lang_pred", "score"])

    return docs.withColumn(name, predict("text"))
