"""Quality by importance resampling: keep the documents that look most like a set of good ones."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from tripscore.llm.groups import sample_by_hash, stored
from tripscore.llm.words import WordHashes, mixed, text_slices
from tripscore.llm.numbering import number_rows

#: Words and pairs of neighbouring words are counted in 2**BITS buckets.
BITS = 14


def features(hashes: np.ndarray) -> np.ndarray:
    """The buckets of all words and of all pairs of neighbouring words."""
    pairs = hashes[:-1] * np.uint64(0x9E3779B97F4A7C15) + hashes[1:] * np.uint64(0xC2B2AE3D27D4EB4F)
    return (mixed(np.concatenate([hashes, pairs])) >> np.uint64(64 - BITS)).astype(np.int64)


def log_ratios(docs: DataFrame, good_ids: DataFrame, most: int = 20_000) -> np.ndarray:
    """log(share among the good texts / share among all texts) of each bucket.

    All documents are counted.  The good ones are those of ``good_ids`` (doc_id), or ``most`` of them
    picked by hash if there are more; that bound lets them be broadcast.
    """
    good_ids = good_ids.select("doc_id").distinct()
    picked = sample_by_hash(good_ids, "doc_id", most, good_ids.count()).withColumn("good", F.lit(True))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, every, good = WordHashes(), np.zeros(2**BITS, np.int64), np.zeros(2**BITS, np.int64)
        for batch in text_slices(batches):
            for text, is_good in zip(batch.column("text").to_pylist(), batch.column("good").to_pylist()):
                counts = np.bincount(features(hashes.of((text or "").split())), minlength=2**BITS)
                every += counts
                if is_good:
                    good += counts
        used = np.flatnonzero(every)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(every[used]), pa.array(good[used])], ["bucket", "every", "good"])

    counted = docs.join(F.broadcast(picked), "doc_id", "left").select("text", "good").mapInArrow(
        count, "bucket long, every long, good long").groupBy("bucket").agg(F.sum("every").alias("every"), F.sum("good").alias("good"))
    every, good = np.ones(2**BITS), np.ones(2**BITS)
    for row in counted.collect():
        every[row["bucket"]] += row["every"]
        good[row["bucket"]] += row["good"]
    return np.log(good / good.sum()) - np.log(every / every.sum())


def resample(docs: DataFrame, good_ids: DataFrame, share: float, seed: int = 7) -> DataFrame:
    """Sample ``share`` of the documents without replacement, in proportion to their importance weight.

    A document's weight is the probability of its words and word pairs in a model of the good texts
    over that in a model of all texts.  Gumbel top-k: log weight plus seeded Gumbel noise ranks the
    documents, and the first ``share`` of them is the sample.

    Returns one row per row of ``docs``: doc_id, log_weight, rank (from 1) and selected.  A text without words has log
    weight 0, ranks after all others and is never selected.  Repeated rows are ranked next to each other, as they draw the same noise.
    Rows without doc_id draw one noise, too, and are ranked like others.  Without good documents all log weights are
    alike and the sample is uniform.
    """
    ratios = log_ratios(docs, good_ids)

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in text_slices(batches):
            words = [hashes.of((text or "").split()) for text in batch.column("text").to_pylist()]
            weights = [float(ratios[features(own)].sum()) for own in words]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(weights, pa.float64()), pa.array([len(own) == 0 for own in words])],
                                             ["doc_id", "log_weight", "empty"])

    # the range partitions of the ranking read the weights twice
    weighed = stored(docs.select("doc_id", "text").mapInArrow(weigh, "doc_id long, log_weight double, empty boolean"), "weights")
    chance = (F.shiftrightunsigned(F.xxhash64("doc_id", F.lit(seed)), 11) + 0.5) / 2.0**53
    ranked = number_rows(weighed.withColumn("drawn", F.col("log_weight") - F.log(-F.log(chance))), ["empty", F.desc("drawn"), "doc_id"], "rank")
    total = ranked.agg(F.count("*").alias("total"))
    return ranked.select("doc_id", "log_weight", (F.col("rank") + 1).alias("rank"),
                         (~F.col("empty") & (F.col("rank") < F.round(total.scalar() * share))).alias("selected"))
