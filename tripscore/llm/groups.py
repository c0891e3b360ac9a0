"""Work on groups of rows of any size: stored steps, whole groups in a stream, pairs of blocks, components."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F

from tripscore.session import work_path


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared work folder and read it back, so that a lost executor costs no earlier step."""
    path = work_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def sample_by_hash(rows: DataFrame, column: str, most: int, total: int) -> DataFrame:
    """``most`` of the ``total`` rows, or all if there are fewer, picked by a hash of ``column``.

    Rows are thinned out by their hash first, so that tasks send about three times ``most`` rows to be sorted.
    """
    share = min(1.0, 3 * most / max(1, total))
    kept = rows.where(F.pmod(F.xxhash64(column), F.lit(2**31)) <= int(share * 2**31))
    return kept.orderBy(F.xxhash64(column), column).limit(most)


def whole_groups(frames: Iterator[pd.DataFrame], keys: list[str]) -> Iterator[tuple[pd.DataFrame, np.ndarray]]:
    """From frames sorted by ``keys``, yield frames that hold whole groups, with the bounds of each group."""
    rest = None
    for frame in frames:
        if frame.empty:
            continue
        if rest is not None:
            frame = pd.concat([rest, frame], ignore_index=True)
        starts = _starts(frame, keys)
        if starts[-1]:
            yield frame.iloc[:starts[-1]], starts
        rest = frame.iloc[starts[-1]:]
    if rest is not None:
        yield rest, np.array([0, len(rest)])


def _starts(frame: pd.DataFrame, keys: list[str]) -> np.ndarray:
    changed = np.zeros(len(frame), dtype=bool)
    changed[0] = True
    for key in keys:
        values = frame[key].to_numpy()
        changed[1:] |= values[1:] != values[:-1]
    return np.flatnonzero(changed)


def local_components(linked: np.ndarray) -> np.ndarray:
    """For a symmetric matrix of links, the smallest row number that each row is connected to."""
    linked = linked | np.eye(len(linked), dtype=bool)
    labels = np.arange(len(linked))
    while True:
        lower = np.where(linked, labels, len(labels)).min(axis=1)
        lower = lower[lower]
        if (lower == labels).all():
            return labels
        labels = lower


def block_pairs(rows: DataFrame, group: str, member: str, block_rows: int, size: Column | None = None) -> DataFrame:
    """Deal each group into blocks of about ``block_rows`` members and send every pair of blocks to one place.

    Adds ``own`` (the member's block) and ``low`` <= ``high`` (the pair).  A group of n members takes
    n * blocks rows, so two members meet exactly once (in their shared block: where low = high) and
    no task holds more than two blocks of a group.  Groups are counted unless the rows tell their ``size``.
    """
    if size is None:
        rows = rows.join(rows.groupBy(group).agg(F.ceil(F.count("*") / block_rows).cast("int").alias("blocks")), group)
    else:
        rows = rows.withColumn("blocks", F.ceil(size / block_rows).cast("int"))
    dealt = (rows
             .withColumn("own", F.pmod(F.xxhash64(member), F.col("blocks")).cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .withColumns({"low": F.least("own", "other"), "high": F.greatest("own", "other")})
             .drop("blocks", "other"))
    return dealt.repartition(group, "low", "high").sortWithinPartitions(group, "low", "high")


def in_meetings(rows: DataFrame, group: str, member: str, block_rows: int) -> DataFrame:
    """Like ``block_pairs``, with one number ``meeting`` for each pair of blocks in place of the group, its blocks and its ``size``."""
    blocks = F.ceil(F.col("size") / block_rows).cast("int")
    own, other = F.pmod(F.xxhash64(member), "blocks").cast("int"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    return (rows.withColumn("blocks", blocks).withColumn("other", other)
            .withColumn("meeting", F.xxhash64(group, F.least(own, "other"), F.greatest(own, "other")))
            .drop(group, "size", "blocks", "other").repartition("meeting"))


def with_slot_sizes(rows: DataFrame, group: str, block_rows: int, slots: int = 1 << 18) -> DataFrame:
    """Add a ``size`` that is at least that of the row's group if the group is large, and 1 for most others.

    Groups are counted by hash in ``slots`` slots, so that the table of full ones can be broadcast whatever the number of groups.
    """
    slot = F.pmod(F.xxhash64(group), F.lit(slots))
    sizes = rows.groupBy(slot.alias("slot")).agg(F.count("*").alias("size"))
    usual = sizes.agg(F.sum("size") / slots).scalar()
    full = F.broadcast(sizes.where(F.col("size") > block_rows + 2 * usual))
    return rows.withColumn("slot", slot).join(full, "slot", "left").drop("slot").withColumn("size", F.coalesce("size", F.lit(1)))


def differing(one: np.ndarray, other: np.ndarray, width: int = 1) -> np.ndarray:
    """In how many places of ``width`` bits (1 or 4) sketches differ; their last axis holds whole numbers of 64 bits."""
    bits = one ^ other
    if width == 4:
        bits = bits | bits >> np.uint64(1)
        bits = (bits | bits >> np.uint64(2)) & np.uint64(0x1111111111111111)
    return np.bitwise_count(bits).sum(axis=-1)


def links_of_near_sketches(rows: DataFrame, most: float, width: int = 1, block_rows: int = 1000, slots: int = 1 << 18) -> DataFrame:
    """Pairs (a, b) that connect all members (id) of each ``bucket`` whose sketches differ in ``most`` places at most.

    ``sketch`` is a binary of 8 bytes or a multiple, in places of ``width`` bits.  Large buckets are compared in pairs of blocks.  Buckets are counted by
    hash in ``slots`` slots, so that the table of full ones is small enough to be broadcast whatever the number of buckets;
    a bucket that shares its slot with others is at worst cut into more blocks than it needs.
    """
    slot = F.pmod(F.xxhash64("bucket"), F.lit(slots))
    sizes = rows.groupBy(slot.alias("slot")).agg(F.count("*").alias("size"))
    usual = sizes.agg(F.sum("size") / slots).scalar()
    full = sizes.where(F.col("size") > block_rows + 2 * usual)

    def compare(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame, bounds in whole_groups(frames, ["bucket", "low", "high"]):
            sketches = np.frombuffer(b"".join(frame["sketch"]), np.uint64).reshape(len(frame), -1)
            ids, own = frame["id"].to_numpy(), frame["own"].to_numpy()
            across = (frame["low"] != frame["high"]).to_numpy()
            ends = np.repeat(bounds[1:], np.diff(bounds))
            places, ones, others = np.arange(len(frame)), [], []
            for step in range(1, int(np.diff(bounds).max())):
                places = places[places + step < ends[places]]
                near = places[(differing(sketches[places], sketches[places + step], width) <= most) & (~across[places] | (own[places] != own[places + step]))]
                ones.append(near)
                others.append(near + step)
            if ones:
                leaders = ids[leading(len(ids), np.concatenate(ones), np.concatenate(others))]
                yield pd.DataFrame({"a": ids, "b": leaders})[ids != leaders].drop_duplicates()

    sized = rows.withColumn("slot", slot).join(F.broadcast(full), "slot", "left").drop("slot")
    return block_pairs(sized, "bucket", "id", block_rows, F.coalesce("size", F.lit(1))).drop("size").mapInPandas(compare, "a long, b long")


def leading(count: int, ones: np.ndarray, others: np.ndarray) -> np.ndarray:
    """For rows 0 to ``count`` - 1 with links between ``ones`` and ``others``, the smallest row that each is connected to."""
    leaders = np.arange(count)
    while True:
        before, least = leaders.copy(), np.minimum(leaders[ones], leaders[others])
        np.minimum.at(leaders, before[ones], least)
        np.minimum.at(leaders, before[others], least)
        leaders = leaders[leaders]
        if (leaders == before).all():
            return leaders


def connected_components(edges: DataFrame) -> DataFrame:
    """Smallest node that each node of ``edges`` (a, b) is connected to, as (node, component).

    Alternates two steps until nothing changes: every node sends its smallest neighbour to its larger
    neighbours, then to its smaller ones.  Each step is a grouped minimum and a join, both of which
    Spark combines before the shuffle or splits when one node has very many neighbours; the number of
    rounds grows with the logarithm of the longest path.
    """
    edges = stored(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .distinct(), "edges")
    content = lambda pairs: pairs.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
    before = content(edges)
    while True:
        both = edges.union(edges.select("b", "a"))
        lowest = both.groupBy("a").agg(F.min("b").alias("least"))
        edges = (both.where("b > a").join(lowest, "a")
                 .select(F.col("b").alias("a"), F.least("a", "least").alias("b"))
                 .distinct())
        lowest = edges.groupBy("a").agg(F.min("b").alias("least"))
        edges = stored(edges.join(lowest, "a").where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
                       .union(lowest.select("a", F.col("least").alias("b"))).distinct(), "edges")
        now = content(edges)
        if now == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                edges.select(F.col("b"), F.col("b")).distinct())
        before = now
