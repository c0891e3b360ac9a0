"""Reproducible stratified train / valid / test split of labelled trips.

Strata are ten quantile bins of the score: a row's stratum is
floor(10 * (r - 1) / N), where r - 1 counts the labelled rows with a smaller
score, so ties share a stratum.  The score takes at most 199 values, so the
score histogram that fixes the strata is a bounded table and is broadcast
(and its running counts are taken in one small sorted task).
Inside a stratum rows are ordered by a seeded hash of (vehicle_id, trip_id)
and cut at exact shares, using the distributed global rank rather than one
window task per stratum.  The assignment depends only on the seed and the
row keys, never on partitioning or input order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripscore.operators.ranking import global_rank
from tripscore.schemas import LABEL, TRIP_KEYS

SPLITS = ("train", "valid", "test")
DEFAULT_SEED = 3451


def score_histogram(df: DataFrame, label: str = LABEL, bins: int = 10) -> DataFrame:
    """One row per label value: rows holding it and its stratum (NULL label: NULL stratum)."""
    counts = df.groupBy(label).agg(F.count(F.lit(1)).alias("trips"))
    labelled = F.col(label).isNotNull()
    # At most one row per score value: the window below sorts a tiny table.
    before = Window.partitionBy(labelled).orderBy(label).rowsBetween(Window.unboundedPreceding, -1)
    total = Window.partitionBy(labelled)
    smaller = F.coalesce(F.sum("trips").over(before), F.lit(0))
    n = F.sum("trips").over(total)
    stratum = F.when(labelled, F.floor(F.lit(bins) * smaller / n).cast("int"))
    return counts.select(label, F.col("trips").cast("long"), stratum.alias("stratum"))


def _train_cut(n):
    return F.floor((F.lit(6) * n + F.lit(9)) / F.lit(10))  # ceil(0.6 n), exactly


def _valid_cut(n):
    return F.floor((F.lit(8) * n + F.lit(9)) / F.lit(10))  # ceil(0.8 n), exactly


def stratified_split(df: DataFrame, label: str = LABEL, seed: int = DEFAULT_SEED,
                     keys: list[str] | None = None) -> DataFrame:
    """All labelled rows of ``df`` with ``stratum`` and ``split`` columns added.

    Within a stratum of n rows, exactly ceil(0.6 n) are train,
    ceil(0.8 n) - ceil(0.6 n) valid and the rest test.
    """
    key_cols = TRIP_KEYS if keys is None else keys
    labelled = df.where(F.col(label).isNotNull())
    hist = score_histogram(labelled, label).select(label, "stratum")
    # The aggressiveness score takes at most 199 values, so its histogram is
    # a bounded broadcast; any other label is left to the planner's size check.
    with_stratum = labelled.join(F.broadcast(hist) if label == LABEL else hist, on=label, how="inner")
    hashed = with_stratum.withColumn("_h", F.xxhash64(F.lit(int(seed)), *[F.col(k) for k in key_cols]))
    # Rows of one trip that differ elsewhere are ordered by their other
    # columns, so every run assigns them the same way.
    rest = [c for c in hashed.columns if c not in ("stratum", "_h", *key_cols)]
    ranked = global_rank(hashed, ["stratum", "_h", *key_cols, *rest], rank_col="_r", count_col="_all")
    sizes = (score_histogram(labelled, label).groupBy("stratum").agg(F.sum("trips").alias("_n")))
    before = Window.orderBy("stratum").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("stratum", "_n", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    # Bounded broadcast: at most ten strata.
    placed = ranked.join(F.broadcast(offsets), on="stratum", how="inner")
    r = F.col("_r") - F.col("_off")
    split = (F.when(r <= _train_cut(F.col("_n")), F.lit("train"))
              .when(r <= _valid_cut(F.col("_n")), F.lit("valid"))
              .otherwise(F.lit("test")))
    return placed.withColumn("split", split).drop("_h", "_r", "_all", "_n", "_off")


def split_assignment(df: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """Keys, score, stratum and split of every labelled row."""
    return stratified_split(df, seed=seed).select(*TRIP_KEYS, LABEL, "stratum", "split")


def split_counts(split: DataFrame) -> DataFrame:
    """Rows per non-empty stratum and split, three rows per stratum, zeros included."""
    per = split.groupBy("stratum").agg(*[
        F.count_if(F.col("split") == s).alias(s) for s in SPLITS
    ])
    rows = F.array(*[F.struct(F.lit(s).alias("split"), F.col(s).cast("long").alias("rows")) for s in SPLITS])
    return per.select("stratum", F.inline(rows)).select(F.col("stratum").cast("int"), "split", "rows")


def select_split(split: DataFrame, name: str) -> DataFrame:
    """Rows of one named split; an empty split keeps the schema."""
    if name not in SPLITS:
        raise ValueError(f"unknown split '{name}'; expected one of {', '.join(SPLITS)}")
    return split.where(F.col("split") == F.lit(name))
