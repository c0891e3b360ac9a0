"""Place documents in shards by a weighted hash tree of regions, racks and shards."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, functions as F

from tripscore.llm.numbering import number_rows

#: region -> rack -> shard number -> weight
Tree = Mapping[str, Mapping[str, Mapping[int, float]]]


def even_tree(shards: int, racks: int = 2, per_rack: int = 2) -> Tree:
    """``shards`` shards of weight 1, ``per_rack`` to a rack and ``racks`` racks to a region."""
    tree: dict = {}
    for shard in range(shards):
        rack = shard // per_rack
        tree.setdefault(f"region{rack // racks}", {}).setdefault(f"rack{rack}", {})[shard] = 1.0
    return tree


def weight(node) -> float:
    return sum(map(weight, node.values())) if isinstance(node, Mapping) else float(node)


def shard_of(key: Column, tree: Tree) -> Column:
    """The shard that ``key`` falls to: at each level, the child with the highest weighted draw.

    A child's draw is ln(u) / weight, with u in (0, 1) from a hash of the key and the child's name, so a
    child wins in proportion to its weight and its draws don't depend on its siblings.  If a weight
    changes, keys move only into or out of the subtrees that hold it, and, below them, between
    children of nodes whose weights changed.  A new shard in a region of its own only takes keys in.
    """
    def descend(node, path: str) -> Column:
        if not isinstance(node, Mapping):
            return F.lit(int(path.rpartition("/")[2]))
        children = {str(name): child for name, child in node.items() if weight(child) > 0}
        if len(children) == 1:
            return descend(*((child, f"{path}/{name}") for name, child in children.items()).__next__())
        draws = F.array(*[F.struct((F.log((F.shiftrightunsigned(F.xxhash64(key, F.lit(f"{path}/{name}")), 11) + 0.5) / 2.0**53)
                                    / weight(child)).alias("draw"), F.lit(name).alias("name"))
                          for name, child in children.items()])
        chosen, result = F.array_max(draws)["name"], None
        for name, child in children.items():
            below = descend(child, f"{path}/{name}")
            result = F.when(chosen == name, below) if result is None else result.when(chosen == name, below)
        return result

    if not weight(tree) > 0:
        raise ValueError("the tree has no shard with a weight above 0")
    return descend(tree, "")


def place_documents(docs: DataFrame, tree: Tree, grown: Tree | None = None) -> DataFrame:
    """doc_id, size, text_crc32, shard, slot and, for a second tree, grown_shard of each document.

    ``size`` is the text's UTF-8 bytes plus 1; a null text has none.  ``slot`` numbers the rows of a
    shard from 0 in the order of doc_id, without gaps.  Only doc_id decides the shard: repeated rows go
    together, each with a slot of its own, and rows without doc_id share a shard.
    """
    placed = docs.select(
        "doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"), shard_of(F.col("doc_id"), tree).alias("shard"),
        (shard_of(F.col("doc_id"), grown) if grown else F.lit(None).cast("int")).alias("grown_shard"))
    numbered = number_rows(placed, ["shard", "doc_id", "text_crc32"])
    first = numbered.groupBy("shard").agg(F.min("position").alias("first"))
    return numbered.join(F.broadcast(first), "shard").select(
        "doc_id", "size", "text_crc32", "shard", (F.col("position") - F.col("first")).alias("slot"), "grown_shard")
