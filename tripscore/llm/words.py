"""Texts and their words in numpy: bounded slices of a batch, remembered word hashes, word shingles."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

#: Odd multipliers, one for each place in a shingle, so that word order counts.
_PLACES = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9,
                    0x27D4EB2F165667C5, 0x85EBCA77C2B2AE63], dtype=np.uint64)


def text_slices(batches: Iterator[pa.RecordBatch], column: str = "text",
                most_bytes: int = 4_000_000) -> Iterator[pa.RecordBatch]:
    """Cut batches so that the texts of one slice take about ``most_bytes``; a longer text comes alone."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        part = np.cumsum(sizes.astype(np.int64)) // most_bytes
        starts = np.flatnonzero(np.r_[True, part[1:] != part[:-1]])
        for start, end in zip(starts, np.r_[starts[1:], len(sizes)]):
            yield batch.slice(start, end - start)


class Remembered(dict):
    """Results of a function of one value, so that frequent words are worked out once.

    Once there are ``limit`` results, they are set aside as the older ones and the former older ones are
    forgotten; an older result that is asked for again comes back.  So at most twice ``limit`` are held.
    """

    def __init__(self, function, limit: int = 150_000):
        super().__init__()
        self.function, self.limit, self.older = function, limit, {}

    def __missing__(self, value):
        result = self.older.get(value)
        if result is None:
            result = self.function(value)
        if len(self) >= self.limit:
            self.older = dict(self)
            self.clear()
        self[value] = result
        return result


class WordHashes(Remembered):
    """64-bit hash of each word."""

    def __init__(self):
        super().__init__(xxhash.xxh3_64_intdigest)

    def of(self, words) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def shingles(hashes: np.ndarray, width: int = 5) -> np.ndarray:
    """Hashes of all runs of ``width`` words; a shorter non-empty text is one shingle."""
    if len(hashes) == 0:
        return hashes
    width = min(width, len(hashes))
    count = len(hashes) - width + 1
    total = np.zeros(count, dtype=np.uint64)
    for place in range(width):
        total += hashes[place:place + count] * _PLACES[place % len(_PLACES)]
    return mixed(total)
