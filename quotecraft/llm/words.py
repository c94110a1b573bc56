"""Words and word shingles of whole texts as 64-bit hashes, computed for many texts at once."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

SHINGLE_WORDS = 5
BLANK = 32
# Texts are hashed together up to this many bytes, which keeps the arrays in cache.
BLOCK_BYTES = 1 << 20


# Thai to Lao, Burmese, Khmer, Japanese kana and Chinese are written without blanks between words; each character counts as one.
UNSPACED = r"([\u0E00-\u0EFF\u1000-\u109F\u1780-\u17FF\u3040-\u30FF\u3400-\u4DBF\u4E00-\u9FFF\uF900-\uFAFF\x{20000}-\x{3FFFF}])"


def normal_text(text: Column) -> Column:
    """Lower-case words of letters and digits with one blank between them; a null text is empty."""
    lower = F.lower(F.coalesce(text, F.lit("")))
    # One range is quickly looked through, and most texts have nothing in it.
    spaced = F.when(lower.rlike(r"[\u0E00-\x{3FFFF}]"), F.regexp_replace(lower, UNSPACED, " $1 ")).otherwise(lower)
    return F.trim(F.regexp_replace(spaced, r"[^\p{L}\p{N}]+", " "))


def mix(x: np.ndarray, seed: int = 0) -> np.ndarray:
    """Scramble 64-bit integers; every seed gives another order."""
    x = (x ^ np.uint64(seed * 0x9E3779B97F4A7C15 & 0xFFFFFFFFFFFFFFFF)) * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(29)
    return x * np.uint64(0x94D049BB133111EB)


def blocks(texts: Sequence[str], size: int = BLOCK_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of neighbouring texts of about ``size`` characters; a longer text stands alone."""
    start = held = 0
    for i, text in enumerate(texts):
        if held and held + len(text) > size:
            yield start, i
            start, held = i, 0
        held += len(text) + 1
    if start < len(texts):
        yield start, len(texts)


def word_hashes(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of normal texts, and the number of words in each text."""
    counts = np.array([t.count(" ") + 1 if t else 0 for t in texts], "int64")
    raw = np.frombuffer(" ".join(t for t in texts if t).encode("utf-8", "replace"), np.uint8)
    if not len(raw):
        return np.zeros(0, "uint64"), counts
    starts = np.append(0, np.flatnonzero(raw == BLANK) + 1)
    lengths = np.diff(np.append(starts, len(raw) + 1))
    place = np.arange(len(raw)) - np.repeat(starts, lengths)[:len(raw)]
    powers = np.cumprod(np.full(int(lengths.max()), 0x100000001B3, "uint64"))
    values = raw.astype("uint64")
    values[starts[1:] - 1] = 0
    return mix(np.add.reduceat(values * powers[place], starts)), counts


def sequences(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of normal texts in order, and where each text's words start and end."""
    words, counts = word_hashes(texts)
    return words, np.append(0, np.cumsum(counts))


def shingles(texts: Sequence[str], size: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words in text order, and where each text's runs start and end.

    A text of fewer words is one run; a text without words has none.
    """
    words, counts = word_hashes(texts)
    ends = np.cumsum(counts)
    until = np.repeat(ends, counts)
    at = np.arange(len(words))
    padded = np.append(words, np.zeros(size, "uint64"))
    runs = np.zeros(len(words), "uint64")
    for k in range(size):
        runs = runs * np.uint64(0x9E3779B97F4A7C15) + np.where(at + k < until, padded[k:k + len(words)], np.uint64(0))
    keep = (at + size <= until) | (at == np.repeat(ends - counts, counts))
    kept = np.where(counts > 0, np.maximum(counts - size + 1, 1), 0)
    return mix(runs[keep]), np.append(0, np.cumsum(kept))
