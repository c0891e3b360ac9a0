"""Near-duplicate vectors: sign hashing by random hyperplanes, exact cosines, connected components."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, functions as F

from tripscore.llm.groups import block_pairs, connected_components, links_of_near_sketches, local_components, stored, whole_groups

#: Hyperplanes; a vector's sketch has one bit for each, telling on which side it lies.
PLANES = 128
#: Vectors that have a direction: not null or empty, all components finite, not all zero.
HAS_DIRECTION = ("size(embedding) > 0 and forall(embedding, x -> x is not null and abs(x) < double('infinity'))"
                 " and exists(embedding, x -> x <> 0)")


def cosine_groups(vectors: DataFrame, similarity: float = 0.95, tables: int = 20, key_bits: int = 16,
                  block_rows: int = 1000) -> DataFrame:
    """Link vectors (vec_id, embedding) whose cosine in double precision is ``similarity`` or more.

    In each of ``tables`` hash tables a vector's key is ``key_bits`` bits of its sketch, which two vectors at
    cosine 0.95 share with a chance of 0.18; so 98 in 100 such pairs meet in a table at least, and nearly all
    closer ones.  Vectors that meet and differ in few bits of their sketches are candidates; all vectors that
    candidates connect are compared by their exact cosines, in blocks.  Take about log2(vectors / 1000) key bits and, for the
    same recall, more tables if there are more than some hundred million vectors.

    Returns one row per row of ``vectors``: ``vec_id``; ``n_links``, the other vectors linked directly;
    ``component_id``, the smallest vec_id reachable by links, itself included; and ``kept``, whether that is
    the vector itself.  Vectors without a direction (null, empty, zero, or with null or non-finite
    components) link with nothing, and vectors of different lengths don't link with each other.  Rows that repeat a vector under
    the same vec_id count once.  A row without vec_id links with nothing and is kept.
    """
    vectors = vectors.select("vec_id", "embedding", *_content())
    usable = vectors.where(HAS_DIRECTION).where("vec_id is not null")
    different = stored(_sketches(usable).groupBy("one", "two").agg(
        F.min(F.struct("vec_id", "sketch")).alias("first"), F.count_distinct("vec_id").alias("copies")).select(
        "one", "two", F.col("first.vec_id").alias("id"), "first.sketch", "copies"), "vectors")
    near = connected_components(_candidates(different, similarity, tables, key_bits, block_rows))
    links = stored(_compare(usable, different, near, similarity, block_rows), "links")
    groups = connected_components(links.select(F.col("id").alias("a"), F.col("leader").alias("b")))
    counts = links.groupBy("id").agg(F.sum("n_links").alias("n_links"))
    found = (different.join(counts, "id", "left").join(groups.withColumnRenamed("node", "id"), "id", "left")
             .select("one", "two", (F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1).alias("links"),
                     F.coalesce("component", "id").alias("component")))
    rows = vectors.select("vec_id", *(F.when(F.expr(HAS_DIRECTION) & F.col("vec_id").isNotNull(), F.col(c)).alias(c) for c in ("one", "two")))
    component = F.coalesce("component", "vec_id")
    return rows.join(found, ["one", "two"], "left").select(
        "vec_id", F.coalesce("links", F.lit(0)).alias("n_links"), component.alias("component_id"),
        F.col("vec_id").eqNullSafe(component).alias("kept"))


def _content() -> list:
    """128 bits that tell different vectors apart, in two columns."""
    return [F.xxhash64("embedding").alias("one"), F.xxhash64(F.lit(1), "embedding").alias("two")]


def directions(vectors: np.ndarray) -> np.ndarray:
    """Rows scaled to length 1, without overflow or underflow on the way."""
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def _sketches(vectors: DataFrame, seed: int = 13) -> DataFrame:
    """vec_id, the content columns and the sketch."""
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        planes: dict[int, np.ndarray] = {}
        for batch in batches:
            sizes = pc.list_value_length(batch.column("embedding"))
            for size in pc.unique(sizes).to_pylist():
                part = batch.filter(pc.equal(sizes, size))
                if size not in planes:
                    planes[size] = np.random.default_rng([seed, size]).normal(size=(size, PLANES))
                values = part.column("embedding").flatten().to_numpy(zero_copy_only=False).astype(float).reshape(-1, size)
                bits = np.packbits(directions(values) @ planes[size] > 0, axis=1)
                yield pa.RecordBatch.from_arrays([*(part.column(c) for c in ("vec_id", "one", "two")),
                                                  pa.array([row.tobytes() for row in bits], pa.binary())], ["vec_id", "one", "two", "sketch"])

    return vectors.mapInArrow(sketch, "vec_id long, one long, two long, sketch binary")


def _candidates(vectors: DataFrame, similarity: float, tables: int, key_bits: int, block_rows: int) -> DataFrame:
    """Pairs (a, b) that connect all vectors which share a bucket and differ in few bits."""
    rng = np.random.default_rng(17)
    chosen = [rng.permutation(PLANES)[:key_bits] for _ in range(tables)]
    share = math.acos(similarity) / math.pi  # of the planes that separate two vectors, on average
    most = PLANES * share + 3 * math.sqrt(PLANES * share * (1 - share))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                bits = np.unpackbits(np.frombuffer(b"".join(batch.column("sketch").to_pylist()), np.uint8).reshape(-1, PLANES // 8), axis=1)
                for table, places in enumerate(chosen):
                    keys = bits[:, places] @ (1 << np.arange(key_bits, dtype=np.int64)) + (table << key_bits)
                    yield pa.RecordBatch.from_arrays([pa.array(keys), batch.column("id"), batch.column("sketch")], ["bucket", "id", "sketch"])

    dealt = vectors.select("id", "sketch").mapInArrow(deal, "bucket long, id long, sketch binary")
    return links_of_near_sketches(dealt, most, block_rows=block_rows)


def _compare(vectors: DataFrame, different: DataFrame, near: DataFrame, similarity: float, block_rows: int) -> DataFrame:
    """Exact links within each component of ``near``: how many vectors each links with, and a leader that connects."""
    members = different.select("one", "two", "id", "copies").join(near.withColumnRenamed("node", "id"), "id")
    # the members grow with the table, so they are never broadcast
    rows = (vectors.join(members.hint("merge"), ["one", "two"]).where("vec_id = id")
            .select("id", "copies", "component", "embedding").dropDuplicates(["id"]))

    def compare(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame, bounds in whole_groups(frames, ["component", "low", "high"]):
            for start, end in zip(bounds[:-1], bounds[1:]):
                part = frame.iloc[start:end]
                sizes, own, ids = part["embedding"].map(len).to_numpy(), part["own"].to_numpy(), part["id"].to_numpy()
                values = np.zeros((len(part), sizes.max()))
                for row, vector in zip(values, part["embedding"]):
                    row[:len(vector)] = vector
                values = directions(values)
                linked = (values @ values.T >= similarity) & (sizes[:, None] == sizes)
                np.fill_diagonal(linked, False)
                if part["low"].iat[0] != part["high"].iat[0]:
                    linked &= own[:, None] != own
                if linked.any():
                    counts = linked @ part["copies"].to_numpy()
                    yield pd.DataFrame({"id": ids, "n_links": counts, "leader": ids[local_components(linked)]})[counts > 0]

    return block_pairs(rows, "component", "id", block_rows).mapInPandas(compare, "id long, n_links long, leader long")
