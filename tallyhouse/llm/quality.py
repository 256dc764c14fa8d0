"""Document quality by co-training two classifiers with different views of a page.

One view is the text content (how its characters and words follow one
another), the other the page's metadata (source, language, length and layout).
Over a few rounds each view labels the unlabelled pages it is sure of, and the
other view learns from them.  Both are then calibrated on labelled pages kept
aside and combined to score every document.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from tallyhouse.llm.common import fit_logistic, logit, sample_by_label, sigmoid

SHAPES = 512
NAMES = 64
WORD = re.compile(r"\S+")
# Signs keep their identity; letters fold to a or A, digits to 0.
SHAPE_OF = np.array([32 if chr(i).isspace() else 97 if chr(i).islower() else 65 if chr(i).isupper() else 48 if chr(i).isdigit() else i for i in range(0x250)], np.uint32)


class QualityModel(NamedTuple):
    content: np.ndarray
    metadata: np.ndarray
    combined: np.ndarray


def content_view(text: str | None) -> np.ndarray:
    """Shares of character-shape 1- to 3-grams (hashed), and how much of the text repeats itself."""
    text = text or ""
    out = np.zeros(SHAPES + 3)
    chars = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    if not len(chars):
        return out
    c = np.where(chars < len(SHAPE_OF), SHAPE_OF[np.minimum(chars, len(SHAPE_OF) - 1)], 97)
    two = c[:-1] * np.uint32(0x01000193) ^ c[1:]
    grams = np.concatenate([c, two * np.uint32(3), (two[:-1] * np.uint32(0x01000193) ^ c[2:]) * np.uint32(7)])
    counts = np.bincount(grams * np.uint32(0x9E3779B1) >> np.uint32(23), minlength=SHAPES)
    out[:SHAPES] = np.sqrt(counts / len(chars))
    words = text.split()
    out[SHAPES] = 1 - len(set(words)) / max(len(words), 1)
    out[SHAPES + 1] = sum(a == b for a, b in zip(words, words[1:])) / max(len(words), 1)
    out[SHAPES + 2] = 1.0
    return out


def metadata_view(source: str | None, lang: str | None, text: str | None) -> np.ndarray:
    """Hashed source and language names, and the page's length and layout."""
    text = text or ""
    out = np.zeros(2 * NAMES + 6)
    for at, name in enumerate((source, lang)):
        if isinstance(name, str):
            out[at * NAMES + zlib.crc32(name.encode("utf-8", "surrogatepass")) % NAMES] = 1.0
    size, lines, gaps = len(text), text.count("\n") + 1, text.count(" ") + 1
    out[2 * NAMES :] = [np.log1p(size) / 10, np.log1p(lines) / 5, np.log1p(size / lines) / 10, size / (lines + gaps) / 10, gaps / (size + 1), float(not size)]
    return out


def _views(frame: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    rows = frame[["source", "lang", "text"]].itertuples(index=False)
    return np.stack([content_view(t) for t in frame["text"]]), np.stack([metadata_view(s, n, t) for s, n, t in rows])


def co_train(
    views: list[np.ndarray], y: np.ndarray, pool: list[np.ndarray], rounds: int = 3, sure: float = 0.97, weight: np.ndarray | None = None
) -> list[np.ndarray]:
    """A classifier for each view; y is 1 for good pages, ``pool`` holds the same views of unlabelled pages."""
    weight = np.ones(len(y)) if weight is None else weight
    given = [(np.empty(0, int), np.empty(0))] * 2
    models = []
    for _ in range(rounds + 1):
        models = []
        for v in (0, 1):
            at, label = given[1 - v]
            x = np.concatenate([views[v], pool[v][at]])
            models.append(fit_logistic(x, np.concatenate([y, label]), 0.3, np.concatenate([weight, np.full(len(at), 0.3)])))
        if len(pool[0]):
            chance = [sigmoid(logit(pool[v], models[v])) for v in (0, 1)]
            picked = [np.flatnonzero(np.maximum(p, 1 - p) >= sure) for p in chance]
            given = [(at, (p[at] > 0.5).astype(float)) for at, p in zip(picked, chance)]
    return models


def train_quality_model(docs: DataFrame, labels: DataFrame, per_label: int = 1000) -> QualityModel | None:
    """Fit on up to ``per_label`` documents of each label and as many unlabelled ones; None without two labels.

    ``labels`` is (doc_id, quality), 1 for pages worth keeping.
    """
    known = labels.where(F.col("quality").isin(0, 1)).groupBy("doc_id").agg(F.max("quality").alias("label"))
    totals = {label: n for label, n in known.groupBy("label").count().collect()}
    if len(totals) < 2:
        return None
    rest = docs.select("doc_id").join(known, "doc_id", "left_anti").withColumn("label", F.lit(-1))

    def views(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            if len(frame):
                content, metadata = _views(frame)
                yield pd.DataFrame({"label": frame["label"], "content": list(content), "metadata": list(metadata)})

    sample = sample_by_label(docs.select("doc_id", "text", "source", "lang"), known.unionByName(rest), per_label)
    seen = sample.orderBy("doc_id").mapInPandas(views, "label int, content array<double>, metadata array<double>").toPandas()
    label = seen["label"].to_numpy()
    if not {0, 1} <= set(label):
        return None
    both = [np.stack(seen[c].to_numpy()) for c in ("content", "metadata")]
    labelled, pool = np.flatnonzero(label >= 0), np.flatnonzero(label < 0)
    # Weights undo the equal sampling of rare and common labels.
    weight = np.array([totals[k] / max((label == k).sum(), 1) for k in (0, 1)])[label[labelled]]
    weight /= weight.mean()
    aside = np.arange(len(labelled)) % 4 == 3
    fit, hold = labelled[~aside], labelled[aside]
    models = co_train([v[fit] for v in both], label[fit].astype(float), [v[pool] for v in both], weight=weight[~aside])
    scores = np.column_stack([logit(v[hold], m) for v, m in zip(both, models)])
    return QualityModel(models[0], models[1], fit_logistic(scores, label[hold].astype(float), 0.1, weight[aside]))


def score_quality(docs: DataFrame, model: QualityModel | None, name: str = "quality_score") -> DataFrame:
    """``docs`` plus ``name``: the probability (0 to 1) that the page is worth keeping.

    Without a model (no page of both labels to learn from) every page scores 1.
    """
    if model is None:
        return docs.withColumn(name, F.lit(1.0))

    @pandas_udf("double")
    def score(text: pd.Series, source: pd.Series, lang: pd.Series) -> pd.Series:
        out = np.empty(len(text))
        for i, row in enumerate(zip(source, lang, text)):
            views = np.array([logit(content_view(row[2]), model.content), logit(metadata_view(*row), model.metadata)])
            out[i] = sigmoid(logit(views, model.combined))
        return pd.Series(out)

    return docs.withColumn(name, score("text", F.col("source").cast("string"), F.col("lang").cast("string")))
