"""Hashes of the words of a text and of runs of neighbouring words, computed on whole arrays.

Words are the runs of characters other than the space and the control
characters 9 to 13; A-Z are folded to a-z and nothing else is changed.
"""

from __future__ import annotations

import numpy as np

BASE = 0x9E3779B97F4A7C15 | 1
INVERSE = pow(BASE, -1, 1 << 64)
SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
# Also separates words at ASCII control characters and punctuation.
PUNCTUATION = np.array([i < 128 and not chr(i).isalnum() for i in range(256)])
_POWERS = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _powers(n: int) -> list[np.ndarray]:
    """Powers of the base and of its inverse modulo 2^64, for exponents below ``n`` at least."""
    if len(_POWERS[0]) < n:
        for i, base in enumerate((BASE, INVERSE)):
            row = np.full(max(n, 1 << 16), base, np.uint64)
            row[0] = 1
            _POWERS[i] = np.multiply.accumulate(row)
    return _POWERS


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over the whole range."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def word_spans(data: np.ndarray, between: np.ndarray = SPACE) -> tuple[np.ndarray, np.ndarray]:
    """Where each word of a text, given as bytes, starts and ends; ``between`` marks the bytes that separate words."""
    inside = np.concatenate([[False], ~between[data], [False]])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    return edges[::2], edges[1::2]


def prefix_sums(data: np.ndarray) -> np.ndarray:
    """Running sums of a polynomial in the bytes ``data``, from which ``span_hashes`` are taken."""
    return np.concatenate([np.zeros(1, np.uint64), np.cumsum((data + np.uint64(1)) * _powers(len(data))[0][: len(data)])])


def span_hashes(sums: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """One 64-bit hash for each span of bytes, as the difference of two ``prefix_sums``, so no word is handled on its own."""
    return mix((sums[end] - sums[start]) * _powers(len(sums))[1][start])


def word_hashes(text: str | None, between: np.ndarray = SPACE) -> np.ndarray:
    """One 64-bit hash for each word, in order, with A-Z folded to a-z; ``between`` marks the bytes that separate words."""
    if not text:
        return np.empty(0, np.uint64)
    data = np.frombuffer(text.encode("utf-8", "surrogatepass").lower(), np.uint8)
    return span_hashes(prefix_sums(data), *word_spans(data, between))


def shingles(words: np.ndarray, k: int) -> np.ndarray:
    """Hashes of every run of ``k`` neighbouring words; a shorter text is one run, an empty one has none."""
    if not len(words):
        return words
    k = min(k, len(words))
    n = len(words) - k + 1
    out = np.full(n, k, np.uint64)
    for j in range(k):
        out = mix(out * np.uint64(BASE) + words[j : j + n])
    return out
