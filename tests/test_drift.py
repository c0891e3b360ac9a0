import datetime as dt

import numpy as np
import pytest

from tripscore.operators.drift import feature_drift, score_drift

FEATURES = ["a", "b", "c"]


def table(spark, rows):
    return spark.createDataFrame(rows, "a double, b double, c double")


def distance(one, other):
    clean = [np.array([round(x, 6) for x in side if x]) for side in (one, other)]
    points = np.unique(np.concatenate(clean))
    return max(abs((clean[0] <= x).mean() - (clean[1] <= x).mean()) for x in points)


def test_distance_equals_brute_force_and_is_symmetric(spark):
    rng = np.random.default_rng(5)
    one = [tuple(float(x) for x in row) for row in rng.integers(-4, 5, (300, 3)) / 3]
    other = [tuple(float(x) for x in row) for row in rng.normal(size=(170, 3))] + one[:20]
    for left, right in ((one, other), (other, one)):
        got = {r["feature"]: r for r in feature_drift(table(spark, left), table(spark, right).repartition(5), FEATURES).collect()}
        for i, f in enumerate(FEATURES):
            assert got[f]["distance"] == pytest.approx(distance([r[i] for r in left], [r[i] for r in right]), abs=1e-12)
            assert (got[f]["trip_rows"], got[f]["request_rows"]) == (len(left), len(right))
            assert got[f]["trip_missing"] == pytest.approx(sum(r[i] == 0 for r in left) / len(left))


def test_missing_values_and_empty_sides(spark):
    some = [(1.0, 0.0, float("nan")), (2.0, None, 5.0)]
    got = {r["feature"]: tuple(r)[1:] for r in feature_drift(table(spark, some), table(spark, [(2.0, 1.0, 9.0), (3.0, 1.0, -0.0)]), FEATURES).collect()}
    assert got == {"a": (2, 2, 0.0, 0.0, 0.5), "b": (2, 2, 1.0, 0.0, None), "c": (2, 2, 0.5, 0.5, 1.0)}
    assert [tuple(r)[1:] for r in feature_drift(table(spark, some), table(spark, []), ["a"]).collect()] == [(2, 0, 0.0, None, None)]
    assert [tuple(r)[1:] for r in feature_drift(table(spark, []), table(spark, []), ["a"]).collect()] == [(0, 0, None, None, None)]


def test_predictions_fall_into_strata(spark):
    monday, next_monday = dt.date(2024, 1, 1), dt.date(2024, 1, 8)
    labelled = spark.createDataFrame([(2, 0, "train"), (9, 0, "test"), (10, 3, "train"), (11, 3, "train"), (40, 7, "valid")], "label int, stratum int, split string")
    predictions = spark.createDataFrame([(monday, 1.0), (monday, 9.9), (monday, 10.0), (next_monday, 99.0)], "arrival_week date, prediction double")
    got = sorted(tuple(r) for r in score_drift(predictions, labelled, "label").collect())
    assert got == [(monday, 0, 2, 2, 3, 2 / 3, 1, 1 / 3), (monday, 3, 10, 1, 3, 1 / 3, 2, 2 / 3), (monday, 7, 40, 0, 3, 0.0, 0, 0.0),
                   (next_monday, 0, 2, 0, 1, 0.0, 1, 1 / 3), (next_monday, 3, 10, 0, 1, 0.0, 2, 2 / 3), (next_monday, 7, 40, 1, 1, 1.0, 0, 0.0)]
    assert score_drift(predictions, labelled.limit(0), "label").collect() == []
