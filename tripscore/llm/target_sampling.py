"""Importance resampling towards a target: draw the documents whose word n-grams look most like those of given texts."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from itertools import chain
from zlib import crc32

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from tripscore.llm.groups import stored
from tripscore.llm.numbering import number_rows
from tripscore.llm.words import text_slices

#: Bytes of UTF-8 text: A-Z become a-z; digits, a-z and all bytes beyond ASCII stay; the others become blanks.
_WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


def words(text: bytes | None) -> list[bytes]:
    return text.translate(_WORD_BYTES).split() if text else []


def ngram_checksums(found: list[bytes], longest: int) -> Iterator[int]:
    """CRC-32 of every run of 1 to ``longest`` words joined by single blanks.

    The checksum of a run is the seed for the run that has one word more.
    """
    runs = list(map(crc32, found))
    yield from runs
    spaced = [b" " + word for word in found[1:]]
    for start in range(longest - 1):
        runs = list(map(crc32, spaced[start:], runs))
        yield from runs


def bucket_counts(texts: DataFrame, buckets: int, longest: int) -> list[int]:
    """How many n-grams of all texts fall into each bucket."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = Counter()
        for batch in text_slices(batches, most_bytes=1_000_000):
            texts = batch.column("text").cast(pa.binary()).to_pylist()
            checksums = Counter(chain.from_iterable(ngram_checksums(words(text), longest) for text in texts))
            for checksum, times in checksums.items():
                total[checksum % buckets] += times
        yield pa.RecordBatch.from_arrays([pa.array(total.keys(), pa.int64()), pa.array(total.values(), pa.int64())], ["bucket", "times"])

    counts = [0] * buckets
    for row in texts.select("text").mapInArrow(count, "bucket long, times long").groupBy("bucket").agg(F.sum("times").alias("times")).collect():
        counts[row["bucket"]] = row["times"]
    return counts


def gains(every: list[int], target: list[int]) -> list[int]:
    """For each bucket, 1000 times the log of its share in the target over its share in all texts, rounded down.

    One is added to each count, so that no share is 0.
    """
    in_all, in_target = float(sum(every) + len(every)), float(sum(target) + len(target))
    return [math.floor(1000 * math.log((t + 1) * in_all / ((s + 1) * in_target))) for s, t in zip(every, target)]


def sample_towards(docs: DataFrame, target: DataFrame, percent: int = 25, longest: int = 2, buckets: int = 10_000,
                   min_words: int = 20, seed: int = 7) -> DataFrame:
    """Draw ``percent`` % of the documents without replacement, those like the ``target`` texts more often.

    Runs of 1 to ``longest`` words are counted by checksum in ``buckets`` buckets, over all documents and all target texts.
    A document's ``weight`` is the mean gain of its runs (``gains``), rounded down.  Weight plus seeded Gumbel noise is its
    ``score``; of the documents with ``min_words`` words or more, the highest scores are drawn, ties by smaller doc_id.

    Returns one row per row of ``docs``: ``doc_id``, ``n_features`` (its runs), ``weight``, ``score`` and ``rank``
    (from 1 among those drawn, else null).  A text that is null or without words has no runs and weight 0.  Repeated rows are documents of
    their own.  A row without doc_id has no score and is never drawn.  Without target texts, all gains follow from the
    documents alone.
    """
    gain = gains(bucket_counts(docs, buckets, longest), bucket_counts(target, buckets, longest))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            sizes, counts, weights = [], [], []
            for text in batch.column("text").cast(pa.binary()).to_pylist():
                found = words(text)
                own = [gain[checksum % buckets] for checksum in ngram_checksums(found, longest)]
                sizes.append(len(found))
                counts.append(len(own))
                weights.append(sum(own) // len(own) if own else 0)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *(pa.array(x, pa.int64()) for x in (sizes, counts, weights))],
                                             ["doc_id", "n_words", "n_features", "weight"])

    drawn = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.col("doc_id").cast("string")), 256), 1, 8), 16, 10).cast("double")
    noise = F.floor(-1000 * F.log(-F.log((drawn + 0.5) / 2.0**32)))
    # the range partitions of the ranking read the weights twice
    weighed = stored(docs.select("doc_id", "text").mapInArrow(weigh, "doc_id long, n_words long, n_features long, weight long"), "weights")
    may_be_drawn = F.coalesce((F.col("n_words") >= min_words) & F.col("doc_id").isNotNull(), F.lit(False))
    placed = number_rows(weighed.withColumns({"score": F.col("weight") + noise, "_out": ~may_be_drawn}),
                         ["_out", F.desc("score"), "doc_id"], "_at")
    size = placed.where("not _out").count() * percent // 100
    return placed.select("doc_id", "n_features", "weight", "score", F.when(F.col("_at") < size, F.col("_at") + 1).alias("rank"))
