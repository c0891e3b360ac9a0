"""Explained predictions equal the mean over all orders of filling in the features, on rows made up for the tests."""

import random
from itertools import permutations

import pytest

from tripscore.plans import jobs, model as M
from tripscore.plans.explain import explain
from tripscore.schemas import FEATURES

NAMES = ["a", "b", "c", "unused"]
ROWS = [(1, 5.0, 2.0, 7.0, 1.0), (2, 1.0, None, 9.0, 1.0), (3, 0.0, float("nan"), None, None), (4, -3.0, 8.0, 0.0, 1.0), (5, 9.0, 9.5, 1.0, 1.0), (5, 9.0, 9.5, 1.0, 1.0)]
SCHEMA = "id int, a double, b double, c double, unused double"


@pytest.fixture(scope="module")
def fitted(spark):
    draw = random.Random(5)
    some = lambda: draw.choice([None, *[draw.uniform(-5, 10) for _ in range(4)]])
    rows = [(i, some(), some(), some(), 1.0) for i in range(300)]
    label = lambda a, b, c: (a or -4.0) * (2 if (b or 9.0) > 4 else -1) + (c or 3.0)
    train = spark.createDataFrame([(*r, label(*r[1:4])) for r in rows], SCHEMA + ", y double")
    return M.fit(train, NAMES, M.BoostParams(rounds=12, learning_rate=0.3, min_rows_per_leaf=4), label="y").pipeline


def test_contributions_equal_all_orders(spark, fitted):
    got = explain(fitted, spark.createDataFrame(ROWS, SCHEMA), ["id"]).collect()
    assert len(got) == len(ROWS)
    mixtures = [(i, mask, *[v if mask >> k & 1 else None for k, v in enumerate(row[1:])]) for i, row in enumerate(ROWS) for mask in range(16)]
    table = spark.createDataFrame(mixtures, "row int, mask int, a double, b double, c double, unused double")
    predicted = {(r["row"], r["mask"]): r["prediction"] for r in fitted.transform(table).collect()}
    for i, (row, explained) in enumerate(zip(ROWS, sorted(got, key=lambda r: r["id"]))):
        expected = [0.0] * 4
        for order in permutations(range(4)):
            mask = 0
            for k in order:
                expected[k] += (predicted[i, mask | 1 << k] - predicted[i, mask]) / 24
                mask |= 1 << k
        assert explained["contributions"] == pytest.approx(expected, abs=1e-9)
        assert explained["base"] == pytest.approx(predicted[i, 0])
        assert explained["base"] + sum(explained["contributions"]) == pytest.approx(explained["prediction"])
        assert explained["contributions"][3] == 0
        best = max(explained["contributions"])
        assert explained["main_reason"] == (NAMES[explained["contributions"].index(best)] if best > 0 else None)


def test_empty_rows(spark, fitted):
    assert explain(fitted, spark.createDataFrame([], SCHEMA), ["id"]).count() == 0


def test_every_stored_trip_is_explained(spark, sf0001, tmp_path):
    _, split = jobs.training_frames(spark, sf0001)
    model = M.fit(split, FEATURES, M.BoostParams(rounds=5))
    model.pipeline.write().save(str(tmp_path / "model"))
    explained = jobs.explained_scores(spark, sf0001, model_path=str(tmp_path / "model"))
    assert explained.count() == jobs.scoring_features_table(spark, sf0001).count()
    assert explained.where("abs(base + aggregate(contributions, 0D, (x, y) -> x + y) - prediction) > 1e-6").count() == 0
