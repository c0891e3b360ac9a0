"""A manifest of hash trees over a dataset, with a proof for every row, by time-forward processing."""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F, types as T

from tripscore.llm.groups import stored
from tripscore.llm.numbering import number_rows

#: Children of a node, levels that a task works through, and so the neighbouring nodes that it reads at a time.
ARITY, LEVELS = 8, 4
BLOCK = ARITY ** LEVELS
PROOF = T.ArrayType(T.StructType([T.StructField("left", T.StringType()), T.StructField("right", T.StringType())]))


def leaf_digest(*values: Column) -> Column:
    """SHA-256 over the values, each written as its length in bytes, a colon and itself, or as a dash if null."""
    texts = [value.cast("string") for value in values]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def folded(leaf: Column, proof: Column) -> Column:
    """The root that follows from a leaf and its proof."""
    return F.aggregate(proof, leaf, lambda digest, level: F.sha2(F.concat(level["left"], digest, level["right"]), 256))


def proof_text(proof: Column) -> Column:
    """The digests of a proof, from the leaf's neighbours up to the root's children, left to right."""
    return F.array_join(F.transform(proof, lambda level: F.concat(level["left"], level["right"])), "")


def manifest(leaves: DataFrame, order: str = "doc_id", group: str = "lang") -> DataFrame:
    """Hash the leaves of each group into a tree and the trees into one root; return the proof of every leaf.

    ``leaves`` has a digest ``leaf`` in each row.  Within a group, leaves stand in ascending ``order``, null first.  While
    several nodes remain, every run of eight neighbours (fewer at the end) becomes the digest of their digests.
    The last one is the group's ``subroot``.  Subroots in ascending ``group``, null first, give ``root`` in the same way.

    Adds ``subroot``, ``root`` and ``proof``: for each level, from the leaf up, the digests to the left and to the
    right in its run.  Every row is a leaf, repeated ones too (ordered by digest); no rows give no rows.

    Nodes are labelled by tree, level and place, and digests reach their parents in the order of these labels: within a block
    of 4096 neighbours through a priority queue, beyond it through sorted shuffles, which keep on disk what is still
    to be delivered.  A reversed sweep then hands each node the end of its descendants' proofs, down to the leaves.
    """
    columns = leaves.columns
    # the range partitions of the numbering read the digests twice
    placed = number_rows(stored(leaves, "leaves"), [F.asc_nulls_first(group), F.asc_nulls_first(order), F.asc("leaf")], "_at")
    trees = stored(placed.groupBy(F.col(group).alias("_group")).agg(F.min("_at").alias("_tree"), F.count("*").alias("_size")), "trees")
    nodes = placed.join(trees, placed[group].eqNullSafe(trees["_group"])).withColumn("_place", F.col("_at") - F.col("_tree"))
    layers = _sweep_up(nodes.drop("_at", "_group"), trees.agg(F.max("_size")).first()[0] or 0)
    subroots = stored(layers[-1].select("_tree", F.col("leaf").alias("subroot")), "subroots")
    count = subroots.count()
    tops = number_rows(subroots, ["_tree"], "_at").select(
        F.col("_tree").alias("_below"), F.col("subroot").alias("leaf"), F.lit(0).cast("long").alias("_tree"),
        F.lit(count).cast("long").alias("_size"), F.col("_at").alias("_place"))
    top_layers = _sweep_up(tops, count)
    root = top_layers[-1].agg(F.first("leaf")).first()[0]
    at_root = leaves.sparkSession.createDataFrame([(0, [])], T.StructType([T.StructField("_tree", T.LongType()), T.StructField("proof", PROOF)]))
    above = stored(_sweep_down(top_layers, at_root).select(F.col("_below").alias("_tree"), "proof"), "subroot-proofs")
    found = _sweep_down([layers[0].join(subroots, "_tree"), *layers[1:]], above)
    return found.select(*columns, "subroot", F.lit(root).cast("string").alias("root"), "proof")


def _sweep_up(nodes: DataFrame, most: int) -> list[DataFrame]:
    """The nodes (_tree, _size, _place, leaf) of every fourth level; in the last layer, each tree has one node."""
    layers = [nodes]
    while most > 1:
        blocks = _in_blocks(layers[-1].select("_tree", "_size", "_place", "leaf"))
        layers.append(stored(blocks.mapInArrow(_heads, "_tree long, _size long, _place long, leaf string"), "nodes"))
        most = -(-most // BLOCK)
    return layers


def _sweep_down(layers: list[DataFrame], above: DataFrame) -> DataFrame:
    """The nodes of the first layer with their proofs, given those (_tree, proof) of the trees' roots."""
    if len(layers) == 1:
        return layers[0].join(above, "_tree")
    found = above.withColumn("_place", F.lit(0).cast("long"))
    for nodes in reversed(layers[:-1]):
        schema = T.StructType([*nodes.schema.fields, T.StructField("proof", PROOF)])
        # a block's message stands before its nodes
        messages = found.select("_tree", "proof", (F.col("_tree") + F.col("_place")).alias("_block"), F.lit(-1).cast("long").alias("_place"))
        found = _in_blocks(nodes, messages).mapInArrow(_deliver, schema)
    return found


def _in_blocks(nodes: DataFrame, messages: DataFrame | None = None) -> DataFrame:
    """The nodes dealt to tasks in blocks of neighbours, in order; a tree's first number tells its blocks from those of others."""
    rows = nodes.withColumn("_block", F.col("_tree") + F.floor(F.col("_place") / BLOCK))
    if messages is not None:
        rows = rows.unionByName(messages, allowMissingColumns=True)
    return rows.repartition("_block").sortWithinPartitions("_block", "_place")


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """One table for each block of the sorted rows."""
    rest = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        rest = table if rest is None else pa.concat_tables([rest, table])
        blocks = rest.column("_block").to_numpy()
        starts = [0, *(np.flatnonzero(blocks[1:] != blocks[:-1]) + 1).tolist()]
        for start, end in zip(starts[:-1], starts[1:]):
            yield rest.slice(start, end - start)
        rest = rest.slice(starts[-1])
    if rest is not None and rest.num_rows:
        yield rest


def height(size: int) -> int:
    """Levels above the leaves of a tree."""
    levels = 0
    while size > 1:
        size, levels = -(-size // ARITY), levels + 1
    return levels


def forward(digests: list[str], levels: int) -> tuple[str, dict[tuple[int, int], list[str]]]:
    """The digest ``levels`` above a block, and the digests that reach each node (level, place) on the way, in that order."""
    queue = [(1, place // ARITY, place, digest) for place, digest in enumerate(digests)]  # sorted, so a heap
    runs = {}
    while queue[0][0] <= levels:
        level, place = label = queue[0][:2]
        runs[label] = run = []
        while queue and queue[0][:2] == label:
            run.append(heappop(queue)[3])
        heappush(queue, (level + 1, place // ARITY, place, sha256("".join(run).encode()).hexdigest()))
    return queue[0][3], runs


def backward(runs: dict[tuple[int, int], list[str]], levels: int, above: list[tuple[str, str]]) -> list[list[tuple[str, str]]]:
    """The proofs of a block's nodes, given that of the node ``levels`` above it."""
    proofs = {(levels, 0): above}
    for (level, place), run in reversed(runs.items()):
        rest = proofs.pop((level, place))
        for i in range(len(run)):
            proofs[level - 1, place * ARITY + i] = [("".join(run[:i]), "".join(run[i + 1:])), *rest]
    return [proofs[label] for label in sorted(proofs)]


def _heads(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in _blocks(batches):
        tree, size, place = (block.column(name)[0].as_py() for name in ("_tree", "_size", "_place"))
        digest, _ = forward(block.column("leaf").to_pylist(), min(LEVELS, height(size)))
        yield pa.RecordBatch.from_pylist([{"_tree": tree, "_size": -(-size // BLOCK), "_place": place // BLOCK, "leaf": digest}])


def _deliver(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in _blocks(batches):
        above = [(level["left"], level["right"]) for level in block.column("proof")[0].as_py()]
        nodes = block.slice(1)
        levels = min(LEVELS, height(nodes.column("_size")[0].as_py()))
        proofs = backward(forward(nodes.column("leaf").to_pylist(), levels)[1], levels, above)
        sides = [pa.array([level[side] for proof in proofs for level in proof], pa.string()) for side in (0, 1)]
        offsets = pa.array(np.r_[0, np.cumsum([len(proof) for proof in proofs])], pa.int32())
        proof = pa.ListArray.from_arrays(offsets, pa.StructArray.from_arrays(sides, ["left", "right"]))
        yield from nodes.drop_columns(["_block", "proof"]).append_column("proof", proof).combine_chunks().to_batches()
