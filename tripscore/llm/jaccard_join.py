"""Near-duplicate documents: a Jaccard similarity join on word shingles by chosen paths."""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, functions as F

from tripscore.llm.groups import block_pairs, connected_components, local_components, stored, whole_groups
from tripscore.llm.words import WordHashes, shingles, text_slices

#: Tokens in a document's sketch, each the first of its shingles in one random order.
SKETCH = 64
#: A sketch that agrees this far below the wanted similarity still leads to an exact comparison.
SLACK = 0.2
#: How often a bucket that stays large is split.
SPLITS = 6


def jaccard_groups(docs: DataFrame, similarity: float = 0.8, width: int = 5, recall: float = 0.99,
                   bucket_rows: int = 100, block_rows: int = 200) -> DataFrame:
    """Link documents whose sets of ``width``-word shingles have a Jaccard similarity of ``similarity`` or more.

    Chosen-path join: in every run, documents are split again and again by a sampled token, which two
    documents share with a chance equal to their similarity, until a bucket holds at most ``bucket_rows``
    texts; these are then compared with each other.  Runs are repeated until a pair of the wanted
    similarity is found with probability ``recall`` even if it is split SPLITS times.  The sketches only gather
    candidates: documents that are connected by them are compared on all their shingles.

    Returns one row per document: ``doc_id``; ``copy_id``, the smallest doc_id with the same text, and
    ``copies``, how many have it; ``n_links``, how many different texts it is similar enough to; and
    ``group_id``, the smallest doc_id that it is connected to through copies and links.  Words are
    separated by white space and compared in lower case; a text of fewer than ``width`` words is one
    shingle.  Null and empty texts have no words: they count as copies of nothing and link to nothing.
    Repeated rows count once; a row without doc_id is reported but gives no group its name.
    """
    sketched = stored(_sketches(docs, width), "sketches")
    texts = sketched.where("key is not null and doc_id is not null").groupBy("key").agg(
        F.min(F.struct("doc_id", "sketch")).alias("first"), F.count_distinct("doc_id").alias("copies"))
    texts = stored(texts.select("key", F.col("first.doc_id").alias("copy_id"), "copies", "first.sketch"), "texts")
    runs = math.ceil(math.log(1 - recall) / math.log(1 - similarity ** SPLITS))
    near = connected_components(_candidates(texts, runs, similarity - SLACK, bucket_rows))
    links = stored(_compare(docs, near, similarity, width, block_rows), "links")
    groups = connected_components(links.select(F.col("copy_id").alias("a"), F.col("leader").alias("b")))
    counts = links.groupBy("copy_id").agg(F.sum("n_links").alias("n_links"))
    of_text = (texts.drop("sketch").join(counts, "copy_id", "left")
               .join(groups.withColumnRenamed("node", "copy_id"), "copy_id", "left"))
    return (sketched.select("doc_id", "key").distinct().join(of_text, "key", "left")
            .select("doc_id", F.coalesce("copy_id", "doc_id").alias("copy_id"), F.coalesce("copies", F.lit(1)).alias("copies"),
                    F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component", "copy_id", "doc_id").alias("group_id")))


def keep_one_of_each_group(docs: DataFrame, **settings) -> DataFrame:
    """The documents without near duplicates: of each group only the one with the smallest doc_id stays."""
    dropped = jaccard_groups(docs, **settings).where("doc_id <> group_id").select("doc_id")
    return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)


def _sketches(docs: DataFrame, width: int) -> DataFrame:
    """doc_id, a 128-bit key of the text (null without words) and its sketch of 32-bit tokens."""
    orders = np.random.default_rng(5).integers(1, 2**63, SKETCH, dtype=np.uint64) | np.uint64(1)

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in text_slices(batches):
            keys, sets = [], []
            for text in batch.column("text").to_pylist():
                found = shingles(hashes.of(text.lower().split()), width) if text else np.empty(0, np.uint64)
                keys.append(xxhash.xxh3_128_digest(text) if len(found) else None)
                if len(found):
                    sets.append(found)
            tokens = np.empty((len(sets), SKETCH), dtype=np.uint32)
            if sets:
                flat = np.concatenate(sets)
                starts = np.r_[0, np.cumsum([len(s) for s in sets])[:-1]]
                for i, order in enumerate(orders):
                    tokens[:, i] = np.minimum.reduceat(flat * order >> np.uint64(32), starts)
            rows = iter(tokens)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(keys, pa.binary()),
                 pa.array([k and next(rows).tobytes() for k in keys], pa.binary())], ["doc_id", "key", "sketch"])

    return docs.select("doc_id", "text").mapInArrow(sketch, "doc_id long, key binary, sketch binary")


def _candidates(texts: DataFrame, runs: int, least: float, bucket_rows: int, depth: int = SPLITS) -> DataFrame:
    """Pairs (a, b) that connect all texts which meet in a small bucket and have similar sketches.

    A bucket that is still large after ``depth`` splits holds texts that agree in all the tokens drawn; they
    are taken to belong together and left to the exact comparison.
    """
    def next_path(path):
        place = F.pmod(path, F.lit(SKETCH)).cast("int") * 4 + 1
        return F.xxhash64(path, F.substring("sketch", place, F.lit(4)))

    sketches = texts.select("copy_id", "sketch")
    rows = (sketches.withColumn("run", F.explode(F.sequence(F.lit(1), F.lit(runs))))
            .select("copy_id", next_path(F.xxhash64("run")).alias("path")))
    buckets = []
    for level in range(depth):
        shared = rows.groupBy("path").count().where("count > 1")
        rows = rows.join(shared, "path")
        rows = stored(rows if level else rows.join(sketches, "copy_id"), "buckets")
        buckets.append(rows.where(F.col("count") <= bucket_rows).select("path", "copy_id", "sketch"))
        rows = rows.where(F.col("count") > bucket_rows)
        if rows.isEmpty():
            break
        if level < depth - 1:
            rows = rows.select("copy_id", "sketch", next_path(F.col("path")).alias("path"))
    links = _compare_sketches(reduce(DataFrame.union, buckets), least)
    first = rows.groupBy("path").agg(F.min("copy_id").alias("b"))
    return links.union(rows.join(first, "path").select(F.col("copy_id").alias("a"), "b"))


def _compare_sketches(buckets: DataFrame, least: float) -> DataFrame:
    def compare(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame, bounds in whole_groups(frames, ["path"]):
            sketches = np.frombuffer(b"".join(frame["sketch"]), np.uint32).reshape(len(frame), -1)
            ids, leaders = frame["copy_id"].to_numpy(), np.arange(len(frame))
            for start, end in zip(bounds[:-1], bounds[1:]):
                own = sketches[start:end]
                if end - start == 2:
                    if np.count_nonzero(own[0] == own[1]) >= least * SKETCH:
                        leaders[start + 1] = start
                else:
                    leaders[start:end] = start + local_components(
                        np.stack([np.count_nonzero(own == row, axis=1) for row in own]) >= least * SKETCH)
            pairs = pd.DataFrame({"a": ids, "b": ids[leaders]})
            yield pairs[pairs["a"] != pairs["b"]].drop_duplicates()

    return buckets.select("path", "copy_id", "sketch").repartition("path").sortWithinPartitions("path").mapInPandas(
        compare, "a long, b long")


def _compare(docs: DataFrame, near: DataFrame, similarity: float, width: int, block_rows: int) -> DataFrame:
    """Exact links between the texts of each component of ``near``: counts per text, and a leader that connects."""
    members = near.select(F.col("node").alias("copy_id"), "component")
    # candidates grow with the corpus, so they are never broadcast
    texts = docs.select(F.col("doc_id").alias("copy_id"), "text").join(members.hint("merge"), "copy_id").dropDuplicates(["copy_id"])

    def compare(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashes = WordHashes()
        for frame, bounds in whole_groups(frames, ["component", "low", "high"]):
            for start, end in zip(bounds[:-1], bounds[1:]):
                pair = frame.iloc[start:end]
                sets = [np.unique(shingles(hashes.of(text.lower().split()), width)) for text in pair["text"]]
                own, ids = pair["own"].to_numpy(), pair["copy_id"].to_numpy()
                shared, sizes = common_counts(sets), np.array([len(s) for s in sets])
                linked = shared >= similarity * (sizes[:, None] + sizes - shared) - 1e-9
                np.fill_diagonal(linked, False)
                if pair["low"].iat[0] != pair["high"].iat[0]:
                    linked &= own[:, None] != own
                counts = linked.sum(axis=1)
                if counts.any():
                    yield pd.DataFrame({"copy_id": ids, "n_links": counts, "leader": ids[local_components(linked)]})[counts > 0]

    return block_pairs(texts, "component", "copy_id", block_rows).mapInPandas(
        compare, "copy_id long, n_links long, leader long")


def common_counts(sets: list[np.ndarray], columns: int = 4096) -> np.ndarray:
    """How many values each two of the sorted sets share, by products of 0/1 matrices of ``columns`` values."""
    values = np.concatenate(sets)
    owners = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    order = np.argsort(values, kind="stable")
    values, owners = values[order], owners[order]
    codes = np.cumsum(np.r_[False, values[1:] != values[:-1]]) if len(values) else np.empty(0, np.int64)
    often = np.bincount(codes)[codes] > 1 if len(codes) else np.empty(0, bool)
    codes, owners = np.unique(codes[often], return_inverse=True)[1], owners[often]
    total = np.zeros((len(sets), len(sets)), dtype=np.float32)
    for first in range(0, int(codes[-1]) + 1 if len(codes) else 0, columns):
        start, end = np.searchsorted(codes, [first, first + columns])
        part = np.zeros((len(sets), columns), dtype=np.float32)
        part[owners[start:end], codes[start:end] - first] = 1
        total += part @ part.T
    total[np.diag_indices(len(sets))] = [len(s) for s in sets]
    return total
