"""Why a trip got its score: how much each feature raised or lowered the prediction."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from math import factorial

import numpy as np
import pandas as pd
from pyspark.ml import PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripscore.plans.model import MISSING_HIGH, MISSING_LOW

#: A line of the printed trees: its depth, then a condition, a leaf's value or the weight of the tree that follows.
_LINE = re.compile(r"^( *)(?:(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)|Predict: (\S+)|Tree \d+ \(weight (\S+)\):)")


@dataclass
class Leaves:
    """The leaves of all trees, those with equal conditions as one: the value they add, and what they ask of up to ``depth`` features.

    ``above`` and ``upto`` hold the bounds on both slots of a feature (its value, with a missing one very low or very high).
    """

    values: np.ndarray    # leaf
    features: np.ndarray  # leaf, condition
    above: np.ndarray     # slot, leaf, condition
    upto: np.ndarray      # slot, leaf, condition

    def met(self, values: np.ndarray) -> np.ndarray:
        """For rows of feature values (NaN: missing), which conditions of which leaves they meet."""
        result = True
        for slot, missing in enumerate((MISSING_LOW, MISSING_HIGH)):
            given = np.where(np.isnan(values), missing, values)[:, self.features]
            result = result & (given > self.above[slot]) & (given <= self.upto[slot])
        return result


def leaves(booster: GBTRegressionModel) -> Leaves:
    """Read the trees of a fitted booster whose features take two slots each."""
    merged, path, weight = defaultdict(float), [], 1.0
    for line in booster.toDebugString.splitlines():
        if not (found := _LINE.match(line)):
            continue
        indent, slot, side, threshold, value, tree_weight = found.groups()
        if tree_weight:
            weight, path, root = float(tree_weight), [], None
            continue
        root = len(indent) if root is None else root
        path = path[:len(indent) - root]
        if slot:
            path.append((int(slot), side, float(threshold)))
        else:
            merged[tuple(sorted(path))] += weight * float(value)
    asked = [sorted({slot // 2 for slot, _, _ in conditions}) for conditions in merged]
    shape = len(merged), max([1, *map(len, asked)])
    # a condition that isn't needed has no bounds, so that every row meets it
    table = Leaves(np.array(list(merged.values())), np.zeros(shape, int), np.full((2, *shape), -np.inf), np.full((2, *shape), np.inf))
    for leaf, (conditions, features) in enumerate(zip(merged, asked)):
        table.features[leaf, :len(features)] = features
        for slot, side, threshold in conditions:
            at = slot % 2, leaf, features.index(slot // 2)
            if side == ">":
                table.above[at] = max(table.above[at], threshold)
            else:
                table.upto[at] = min(table.upto[at], threshold)
    return table


def contributions(table: Leaves, values: np.ndarray) -> np.ndarray:
    """Shapley values of each row's features against a row in which all are missing.

    A leaf is reached by some mixtures of the two rows: those that take the features in ``ours`` from the row and those in
    ``theirs`` from the empty one.  How often that happens over all orders of filling in follows from their numbers alone.
    """
    depth = table.features.shape[1]
    gain = np.array([[factorial(max(a - 1, 0)) * factorial(b) / factorial(a + b) for b in range(depth + 1)] for a in range(depth + 1)])
    here, empty = table.met(values), table.met(np.full((1, values.shape[1]), np.nan))
    ours, theirs = here & ~empty, ~here & empty
    a, b = ours.sum(axis=2), theirs.sum(axis=2)
    value = np.where((here | empty).all(axis=2), table.values, 0.0)
    parts = ours * (value * gain[a, b])[:, :, None] - theirs * (value * gain[b, a])[:, :, None]
    result = np.zeros(values.shape)
    for feature in np.unique(table.features):
        result[:, feature] = parts[:, table.features == feature].sum(axis=1)
    return result


def explain(model: PipelineModel, rows: DataFrame, keep: list[str], slice_rows: int = 100) -> DataFrame:
    """``keep``, ``prediction``, ``base``, ``contributions`` and ``main_reason`` for each row of features.

    ``base`` is the prediction when every feature is missing (null, NaN or 0).  A feature's contribution is the mean change of the
    prediction when its value is filled in, over all orders of filling in the features; base and contributions add up to the
    prediction.  ``main_reason`` is the feature with the highest contribution, the first of equals, null if none is above 0.
    """
    booster = next(stage for stage in model.stages if isinstance(stage, GBTRegressionModel))
    slots = next(stage for stage in model.stages if isinstance(stage, VectorAssembler)).getInputCols()
    features = [slot.removesuffix("__lo") for slot in slots[::2]]
    table = leaves(booster)
    base = float(table.values[table.met(np.full((1, len(features)), np.nan))[0].all(axis=1)].sum())

    @F.pandas_udf("array<double>")
    def shares(batches: Iterator[pd.DataFrame]) -> Iterator[pd.Series]:
        for batch in batches:
            values = batch.to_numpy(dtype=float, na_value=np.nan)
            values[values == 0] = np.nan
            yield pd.Series([list(row) for start in range(0, len(values), slice_rows) for row in contributions(table, values[start:start + slice_rows])], dtype=object)

    highest = F.array_max("contributions")
    return (model.transform(rows)
            .select(*keep, F.col("prediction").cast("double"), F.lit(base).alias("base"),
                    shares(F.struct(*[F.col(f).cast("double").alias(f) for f in features])).alias("contributions"))
            .withColumn("main_reason", F.when(highest > 0, F.element_at(F.array(*map(F.lit, features)), F.array_position("contributions", highest).cast("int")))))
