"""Words, word hashes and word shingles of whole texts, for use inside tasks.

A word is a run of anything but the ASCII white-space characters space, tab,
line feed, vertical tab, form feed and carriage return; A-Z count as a-z.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

# Odd multipliers that give every place in a shingle its own weight.
_PLACES = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9,
                    0xD6E8FEB86659FD93, 0xA0761D6478BD642F, 0xE7037ED1A0B428DB,
                    0x8EBC6AF09C88C6E3, 0x589965CC75374CC3], dtype=np.uint64)


class WordHashes(dict):
    """64-bit hash of every word seen, emptied when it holds ``limit`` words."""

    def __init__(self, limit: int = 500_000):
        super().__init__()
        self.limit = limit

    def __missing__(self, word: bytes) -> int:
        if len(self) >= self.limit:
            self.clear()
        value = self[word] = xxh3_64_intdigest(word)
        return value

    def of(self, text: str | None) -> np.ndarray:
        """The hashes of the words of ``text``, in order."""
        words = (text or "").encode("utf-8", "replace").lower().split()
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (a finalizer of xor-shifts and products)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def windows(hashes: np.ndarray, places: Sequence[int]) -> np.ndarray:
    """For each start, one hash of the words at the offsets ``places``."""
    count = len(hashes) - max(places)
    if count <= 0:
        return np.zeros(0, np.uint64)
    total = np.zeros(count, np.uint64)
    for rank, place in enumerate(places):
        weight = _PLACES[rank % len(_PLACES)] + np.uint64(2 * (rank // len(_PLACES)))
        total += hashes[place:place + count] * weight
    return mixed(total)


def shingles(hashes: np.ndarray, size: int) -> np.ndarray:
    """The set of ``size``-word shingles, sorted.  A shorter text counts as one
    shingle; no words give the empty set."""
    if not len(hashes):
        return np.zeros(0, np.uint64)
    return np.unique(windows(hashes, range(min(size, len(hashes)))))


def word_count(text: Column) -> Column:
    """Number of words of a text column, 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def small(df: DataFrame, row_bytes: int, limit_bytes: int = 64 << 20) -> DataFrame:
    """``df`` with a broadcast hint if it is known to fit ``limit_bytes``; a
    larger one is left for Spark to shuffle.  Counts the rows of ``df``."""
    return F.broadcast(df) if df.count() * row_bytes <= limit_bytes else df
