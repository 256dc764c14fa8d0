"""Toxicity of texts by a subsequence string kernel on sentences.

Passages of one or two words are compared by the character triples they
share in order, also with characters in between, which count less the wider the
gap.  So an insult stays close to its gapped, lengthened and inflected forms.
A support vector machine separates toxic sentences from clean ones, seen
through their kernel values with a set of landmark passages (Nystroem's
method).  A sentence is as toxic as its most toxic passage, so a long sentence
does not hide an insult.

Labels are given for documents, not for sentences: in a toxic document, the
sentences that count as toxic are at first those with passages typical of toxic
documents, later those that the machine finds toxic.  A document's score
follows from its most toxic sentences.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from tallyhouse.llm.common import fit_logistic, logit, sample_by_label, sigmoid

FEATURES = 1 << 16
DECAY, GAPS = 0.6, 3
RUN = 2  # words in the longest passage
STEM = 4  # letters that inflected forms of a word share
LONGEST = 24
GROUP = 1 << 15  # characters handled together
SPACE, DROPPED = 32, 0
BASE, SPREAD = 0x10001, 0x9E3779B97F4A7C15
SHAPE = [(i, j, DECAY ** (i + j - 2)) for i in range(1, GAPS + 1) for j in range(1, GAPS + 1)]


class ToxicityModel(NamedTuple):
    weights: np.ndarray
    bias: float
    document: np.ndarray


class Words(NamedTuple):
    """Words of some texts: the characters of all, and for each word where it starts and ends, its sentence and its text."""

    chars: np.ndarray
    start: np.ndarray
    end: np.ndarray
    sentence: np.ndarray
    text: np.ndarray


@cache
def folding() -> np.ndarray:
    """What each character becomes: letters turn to lower case, white space to a space, and signs and digits are dropped."""
    def fold(char: str) -> int:
        if char.isspace() or char in "。！？":
            return SPACE
        return ord(char.lower()[0]) if char.isalpha() else DROPPED

    return np.array([fold(chr(i)) for i in range(1 << 16)], np.uint32)


def split_words(texts: list[str | None]) -> Words:
    """The words of ``texts``, letters only.

    Letters spelled one by one are put together, and words of more than LONGEST
    letters are cut into pieces of half that.  Sentences end at a line's end or
    at a full stop, question or exclamation mark before white space.
    """
    joined = "\n".join(["", *(t or "" for t in texts), ""])
    raw = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32)
    text = np.repeat(np.arange(-1, len(texts) + 1), [1, *(len(t or "") + 1 for t in texts), 0])
    chars = np.where(raw < 1 << 16, folding()[np.minimum(raw, 0xFFFF)], raw)
    blank = chars == SPACE
    ends = np.isin(raw, [ord(x) for x in ".!?"])
    ends[:-1] &= blank[1:]
    sentence = np.cumsum(ends | np.isin(raw, [ord(x) for x in "\n。！？"]))
    kept = np.flatnonzero(chars != DROPPED)
    kept = kept[~(blank[kept] & np.concatenate([[False], blank[kept][:-1]]))]
    edges = np.flatnonzero(blank[kept])
    single = np.diff(edges) == 2
    inner = edges[1:-1][single[:-1] & single[1:]]
    inner = inner[sentence[kept[inner - 1]] == sentence[kept[inner + 1]]]
    if len(inner):
        kept = np.delete(kept, inner)
        edges = np.flatnonzero(blank[kept])
    start, end = edges[:-1] + 1, edges[1:]
    if len(start) and (end - start).max() > LONGEST:
        half = LONGEST // 2
        pieces = np.where(end - start > LONGEST, -(-(end - start) // half), 1)
        first = np.repeat(np.cumsum(pieces) - pieces, pieces)
        start = np.repeat(start, pieces) + (np.arange(pieces.sum()) - first) * half
        end = np.minimum(np.repeat(end, pieces), np.where(np.repeat(pieces, pieces) > 1, start + half, len(kept)))
    return Words(chars[kept], start, end, sentence[kept[start]], text[kept[start]])


def length_norm(sizes: np.ndarray) -> np.ndarray:
    """What the triples of a passage of so many characters are divided by: the root of their squared weights."""
    return np.sqrt(sum(np.maximum(sizes - i - j, 0) * w * w for i, j, w in SHAPE))


@cache
def norms() -> np.ndarray:
    """``length_norm`` of all passages that ``passages_from`` can give."""
    return length_norm(np.arange(RUN * (LONGEST + 2) + 3))


def subsequences(passages: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each passage's weighted character triples: passage number, feature, value.

    A triple's weight falls by DECAY for every character it skips; up to two are
    skipped between neighbours.  The ends of a passage count as spaces.
    """
    marked = [f" {p} " for p in passages]
    sizes = np.array([len(p) for p in marked])
    c = np.frombuffer("".join(marked).encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    passage = np.repeat(np.arange(len(passages)), sizes)
    left = np.repeat(np.cumsum(sizes), sizes) - np.arange(len(c)) - 1
    keys, values = [], []
    for i, j, weight in SHAPE:
        at = np.flatnonzero(left >= i + j)
        code = ((c[at] * np.uint64(BASE) + c[at + i]) * np.uint64(BASE) + c[at + i + j]) * np.uint64(SPREAD)
        keys.append(passage[at] * FEATURES + (code >> np.uint64(48)).astype(np.int64))
        values.append(np.full(len(at), weight))
    key, value = np.concatenate(keys), np.concatenate(values)
    order = np.argsort(key, kind="stable")
    passage, feature = key[order] // FEATURES, key[order] % FEATURES
    return passage, feature, value[order] / length_norm(sizes)[passage]


def kernel(passages: list[str], landmarks: list[str], block: int = 512) -> np.ndarray:
    """Kernel values of each passage with each landmark, computed for ``block`` passages at a time."""
    mark, feature, value = subsequences(landmarks)
    used, feature = np.unique(feature, return_inverse=True)
    known = np.bincount(feature * len(landmarks) + mark, value, len(used) * len(landmarks)).reshape(len(used), len(landmarks)).astype(np.float32)
    place = np.full(FEATURES, -1)
    place[used] = np.arange(len(used))
    out = np.zeros((len(passages), len(landmarks)))
    for at in range(0, len(passages), block):
        own = passages[at : at + block]
        passage, feature, value = subsequences(own)
        shared = place[feature] >= 0
        cell = passage[shared] * len(used) + place[feature[shared]]
        out[at : at + block] = np.bincount(cell, value[shared], len(own) * len(used)).reshape(len(own), -1).astype(np.float32) @ known
    return out


def train_svm(x: np.ndarray, y: np.ndarray, weight: np.ndarray, c: float = 1.0) -> np.ndarray:
    """Weights (the last one is the bias) of a linear support vector machine with squared hinge loss; y is 1 or -1."""
    x = np.column_stack([x, np.ones(len(x))])
    w = np.zeros(x.shape[1])
    for _ in range(40):
        inside = y * (x @ w) < 1
        near = x[inside] * (c * weight[inside])[:, None]
        new = np.linalg.solve(near.T @ x[inside] + np.eye(len(w)), near.T @ y[inside])
        if np.abs(new - w).max() < 1e-6:
            break
        w = new
    return w


def passages_from(words: Words) -> Iterator[tuple[int, np.ndarray]]:
    """For each passage length in words, the words that start such a passage inside one sentence."""
    for size in range(1, RUN + 1):
        last = len(words.start) - size + 1
        if last > 0:
            yield size, np.flatnonzero(words.sentence[:last] == words.sentence[size - 1 :])


def passage_scores(words: Words, weights: np.ndarray, bias: float) -> tuple[np.ndarray, np.ndarray]:
    """The score of the most toxic passage that starts at each word, and its length in words.

    The machine is linear in the triples, so running sums of their weights give
    the score of every passage.
    """
    c = words.chars.astype(np.uint64)
    one, two, three = (c * np.uint64(SPREAD * BASE**k % (1 << 64)) for k in (2, 1, 0))
    sums = np.zeros((2 * GAPS + 1, len(c) + 1))  # by the characters from a triple's first to its last
    for i, j, weight in SHAPE:
        n = len(c) - i - j
        if n > 0:
            feature = one[:n] + two[i : i + n]
            feature += three[i + j :]
            feature >>= np.uint64(48)
            sums[i + j, 1 : n + 1] += (weights * np.float32(weight)).take(feature.view(np.int64))
    np.cumsum(sums[2:], axis=1, out=sums[2:])
    best, length = np.full(len(words.start), -np.inf), np.ones(len(words.start), int)
    for size, at in passages_from(words):
        first, end = words.start[at] - 1, words.end[at + size - 1] + 1
        total = sum(sums[r][np.maximum(end - r, first)] - sums[r][first] for r in range(2, 2 * GAPS + 1))
        score = total / norms()[end - first] + bias
        better = score > best[at]
        best[at[better]], length[at[better]] = score[better], size
    return best, length


def sentence_starts(words: Words) -> np.ndarray:
    """The first word of each sentence."""
    return np.flatnonzero(np.concatenate([[True], words.sentence[1:] != words.sentence[:-1]])[: len(words.start)])


def first_of_each(values: np.ndarray) -> np.ndarray:
    """For each of some sorted values, where its equals begin."""
    new = np.concatenate([[True], values[1:] != values[:-1]])[: len(values)]
    return np.maximum.accumulate(np.where(new, np.arange(len(values)), 0))


def top_passages(words: Words, score: np.ndarray) -> np.ndarray:
    """The word at which each sentence's highest ``score`` stands."""
    starts = sentence_starts(words)
    order = np.lexsort((-score, words.sentence))
    return order[starts]


def passage_text(words: Words, at: int, size: int) -> str:
    return words.chars[words.start[at] : words.end[at + size - 1]].tobytes().decode("utf-32-le", "surrogatepass")


def document_features(words: Words, scores: np.ndarray, texts: int) -> np.ndarray:
    """For each text, the scores of its three most toxic sentences and how many are above zero."""
    out = np.full((texts, 4), -2.0)
    out[:, 3] = 0
    if not len(words.start):
        return out
    starts = sentence_starts(words)
    best, text = np.maximum(np.maximum.reduceat(scores, starts), -2.0), words.text[starts]
    order = np.lexsort((-best, text))
    text, best = text[order], best[order]
    rank = np.arange(len(text)) - first_of_each(text)
    top = rank < 3
    out[text[top], rank[top]] = best[top]
    out[:, 3] = np.log1p(np.bincount(text, best > 0, texts))
    return out


def grouped(texts: list[str | None]) -> Iterator[tuple[int, int]]:
    """Ranges of neighbouring texts of about GROUP characters together; a longer text stands alone."""
    first, size = 0, 0
    for i, text in enumerate(texts):
        size += len(text or "") + 1
        if size > GROUP and i > first:
            yield first, i
            first, size = i, len(text or "") + 1
    if first < len(texts):
        yield first, len(texts)


def passage_hashes(words: Words) -> list[tuple[int, np.ndarray, np.ndarray]]:
    """For each passage length, where the passages start and a hash of each; length 0 stands for the first letters of a word."""
    if not len(words.start):
        return []
    sizes = words.end - words.start
    first = np.repeat(np.cumsum(sizes) - sizes, sizes)
    offset = np.arange(sizes.sum()) - first
    power = np.multiply.accumulate(np.full(LONGEST + 1, SPREAD, np.uint64))
    letter = words.chars[np.repeat(words.start, sizes) + offset].astype(np.uint64) * power[offset]
    word = np.add.reduceat(letter, np.cumsum(sizes) - sizes)
    inflected = np.flatnonzero(sizes > STEM)
    stem = np.add.reduceat(np.where(offset < STEM, letter, np.uint64(0)), np.cumsum(sizes) - sizes)[inflected]
    out = [(0, inflected, stem * np.uint64(BASE))]
    for size, at in passages_from(words):
        code = np.zeros(len(at), np.uint64)
        for k in range(size):
            code = (code ^ (code >> np.uint64(29))) * np.uint64(SPREAD) + word[at + k]
        out.append((size, at, code))
    return out


def typical_passages(groups: list[Words], toxic: np.ndarray, most: int = 3000) -> tuple[Counter, Counter]:
    """Passages most typical of toxic documents (from up to five sentences of each), and the ``most`` common ones of clean documents.

    Both count the documents that hold a passage.
    """
    hashes = [passage_hashes(w) for w in groups]

    def count(kind: int) -> tuple[np.ndarray, np.ndarray]:
        found = [np.zeros(1, np.uint64)]
        for words, passages in zip(groups, hashes):
            for _, at, code in passages:
                own = toxic[words.text[at]] == kind
                order = np.lexsort((code[own], words.text[at][own]))
                code, text = code[own][order], words.text[at][own][order]
                found.append(code[np.concatenate([[True], (code[1:] != code[:-1]) | (text[1:] != text[:-1])])[: len(code)]])
        return np.unique(np.concatenate(found), return_counts=True)

    def look_up(code: np.ndarray, known: np.ndarray, n: np.ndarray) -> np.ndarray:
        at = np.minimum(np.searchsorted(known, code), len(known) - 1)
        return np.where(known[at] == code, n[at], 0)

    bad, good = count(1), count(0)
    sizes = [(toxic == k).sum() + 1 for k in (0, 1)]
    often = np.sort(good[1])[-most:][0]
    found, common = Counter(), Counter()
    for words, passages in zip(groups, hashes):
        lean, length = np.full(len(words.start), -np.inf), np.ones(len(words.start), int)
        for size, at, code in passages:
            n, clean, kind = look_up(code, *bad), look_up(code, *good), toxic[words.text[at]]
            value = np.log((n + 0.1) / sizes[1]) - np.log((clean + 0.5) / sizes[0])
            value = np.where((n > 1) & (value > 1) & (kind == 1), value + 0.5 * np.log(n + 1), -np.inf)
            better = value > lean[at] + 0.1
            lean[at[better]], length[at[better]] = value[better], max(size, 1)
            if size:
                usual = np.flatnonzero((kind == 0) & (clean >= often))
                usual = usual[np.unique(code[usual], return_index=True)[1]]
                common.update({passage_text(words, at[k], size): int(clean[k]) for k in usual if passage_text(words, at[k], size) not in common})
        top = top_passages(words, lean)
        top = top[np.isfinite(lean[top])]
        top = top[np.lexsort((-lean[top], words.text[top]))]
        found.update(passage_text(words, k, length[k]) for k in top[np.arange(len(top)) - first_of_each(words.text[top]) < 5])
    return found, Counter(dict(common.most_common(most)))


def fit_machine(groups: list[Words], toxic: np.ndarray, landmarks: int = 400, rounds: int = 4, hard: int = 3000) -> tuple[np.ndarray, float] | None:
    """Weights of the triples and the bias, learned from the sentences of documents marked 1 (toxic) or 0 (clean); others are left out.

    In every round each sentence is represented by its most toxic passage.  The
    machine learns from the ``hard`` clean sentences that it finds most toxic,
    from the sentences of toxic documents that it finds toxic, and from the most
    toxic sentence of every toxic document.
    """
    bad, good = typical_passages(groups, toxic)
    for turn in range(rounds):
        guilty = [p for p, _ in bad.most_common(2000) if p not in good]
        if not guilty or not good:
            return None
        harmless = list(good)
        marks = guilty[: landmarks // 2] + [p for p, _ in good.most_common(landmarks // 4)] + harmless[-landmarks // 4 :]
        marks = list(dict.fromkeys(marks))
        value, vector = np.linalg.eigh(kernel(marks, marks))
        used = value > 1e-4 * value.max()
        whiten = vector[:, used] / np.sqrt(value[used])
        x = kernel(guilty + harmless, marks) @ whiten
        y = np.repeat([1.0, -1.0], [len(guilty), len(harmless)])
        w = train_svm(x, y, np.sqrt([bad[p] for p in guilty] + [good[p] for p in harmless]))
        mark, feature, amount = subsequences(marks)
        weights, bias = np.bincount(feature, amount * (whiten @ w[:-1])[mark], FEATURES), float(w[-1])
        if turn == rounds - 1:
            break
        mistaken, seen = [], set()
        for words in groups:
            score, length = passage_scores(words, weights, bias)
            top = top_passages(words, score)
            top = top[np.lexsort((-score[top], words.text[top]))]
            text = words.text[top]
            first = np.concatenate([[True], text[1:] != text[:-1]])[: len(text)]
            mistaken += [(score[k], passage_text(words, k, length[k])) for k in top[(toxic[text] == 0) & (score[top] > -0.5)]]
            seen.update((words.text[k], passage_text(words, k, length[k])) for k in top[(toxic[text] == 1) & (first | (score[top] > 0))])
        worst = dict.fromkeys(p for _, p in sorted(mistaken, reverse=True))
        often = Counter(p for _, p in mistaken)
        good.update({p: often[p] for p in list(worst)[:hard] if p not in good})
        bad = Counter(p for _, p in sorted(seen))
    return weights.astype(np.float32), bias


def fit_toxicity(label: np.ndarray, texts: list[str | None], weight: np.ndarray) -> ToxicityModel | None:
    """Learn from documents labelled 1 (toxic) or 0.

    A machine that never saw a third of them shows how sentence scores turn into
    probabilities; the one that is kept learns from all.
    """
    groups = []
    for first, end in grouped(texts):
        words = split_words(texts[first:end])
        groups.append(words._replace(text=words.text + first))
    aside = np.arange(len(label)) % 3 == 2
    trial, final = fit_machine(groups, np.where(aside, -1, label)), fit_machine(groups, label)
    if trial is None or final is None:
        return None
    features = np.full((len(label), 4), -2.0)
    features[:, 3] = 0
    for words in groups:
        if len(words.start):
            own = np.unique(words.text)
            features[own] = document_features(words, passage_scores(words, *trial)[0], len(label))[own]
    return ToxicityModel(*final, fit_logistic(features[aside], label[aside].astype(float), 0.05, weight[aside]))


def train_toxicity_model(docs: DataFrame, labels: DataFrame, per_label: int = 1000) -> ToxicityModel | None:
    """Fit on up to ``per_label`` documents of each label; None if there is nothing to tell the labels apart by.

    ``labels`` is (doc_id, toxic), 1 for toxic documents.
    """
    known = labels.where(F.col("toxic").isin(0, 1)).groupBy("doc_id").agg(F.max("toxic").alias("label"))
    totals = {label: n for label, n in known.groupBy("label").count().collect()}
    sample = sample_by_label(docs.select("doc_id", "text"), known, per_label).orderBy("doc_id", "text")
    seen = [(row["label"], row["text"]) for row in sample.select("label", "text").toLocalIterator()]
    label = np.array([row[0] for row in seen], int)
    if min((label == 0).sum(), (label == 1).sum()) < 3:
        return None
    # Weights undo the equal sampling of rare and common labels.
    weight = np.array([totals[k] / (label == k).sum() for k in (0, 1)])[label]
    return fit_toxicity(label, [row[1] for row in seen], weight / weight.mean())


def text_scores(texts: list[str | None], model: ToxicityModel) -> np.ndarray:
    """How likely each text is toxic."""
    out = np.empty(len(texts))
    for first, end in grouped(texts):
        words = split_words(texts[first:end])
        features = document_features(words, passage_scores(words, model.weights, model.bias)[0], end - first)
        out[first:end] = sigmoid(logit(features, model.document))
    return out


def score_toxicity(docs: DataFrame, model: ToxicityModel | None, name: str = "toxicity") -> DataFrame:
    """``docs`` plus ``name``: how likely (0 to 1) each whole text is toxic; missing and empty texts have no toxic sentence.

    Without a model (no label to learn from) every document scores 0.
    """
    if model is None:
        return docs.withColumn(name, F.lit(0.0))
    shared = docs.sparkSession.sparkContext.broadcast(tuple(model))

    @pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(text_scores([t or None for t in texts], ToxicityModel(*shared.value)))

    return docs.withColumn(name, score("text"))
