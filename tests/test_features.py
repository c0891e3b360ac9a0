import warnings

import pytest

from tripscore.operators.features import (
    coerce_numeric,
    encode_label_mapping,
    select_features,
    zero_as_missing,
)
from tripscore.operators.metrics import pearson_correlation, rmse


def test_zero_as_missing(spark):
    df = spark.createDataFrame([(0.0,), (-2.0,), (None,), (5.0,), (-0.0,)], "max_iat DOUBLE")
    got = [r[0] for r in zero_as_missing(df, ["max_iat"]).collect()]
    assert got == [None, -2.0, None, 5.0, None]


def test_encode_label_first_appearance(spark):
    df = spark.createDataFrame([(1, "b"), (2, "a"), (3, "b"), (4, "c")], "t INT, label STRING")
    got = {r["label"]: r["code"] for r in encode_label_mapping(df, "label", ["t"]).collect()}
    assert got == {"b": 0, "a": 1, "c": 2}


def test_select_features_checks_names(spark):
    df = spark.createDataFrame([(1, "t", 1.0, 2.0, 3)], "vehicle_id BIGINT, trip_id STRING, x DOUBLE, y DOUBLE, score INT")
    with pytest.raises(ValueError, match="nope"):
        select_features(df, "nope")
    with pytest.raises(ValueError, match="zz"):
        select_features(df, "score", ["x", "zz"])
    with warnings.catch_warnings(record=True) as caught:
        warnings.simplefilter("always")
        out, feats = select_features(df, "score", ["y", "score", "x"])
    assert feats == ["y", "x"] and caught
    assert out.columns == ["vehicle_id", "trip_id", "y", "x", "score"]
    out, feats = select_features(df, "score")
    assert feats == ["x", "y"]


def test_coerce_numeric(spark):
    df = spark.createDataFrame([(True, "b", 1), (False, "a", 2), (None, "b", 3)], "flag BOOLEAN, kind STRING, n INT")
    got = coerce_numeric(df, ["flag", "kind", "n"]).orderBy("n").collect()
    assert [(r["flag"], r["kind"], r["n"]) for r in got] == [(1.0, 2.0, 1.0), (0.0, 1.0, 2.0), (None, 2.0, 3.0)]


def test_pearson_and_rmse(spark):
    df = spark.createDataFrame([(1.0, 1.0), (2.0, 3.0), (3.0, 2.0), (4.0, 6.0), (None, 1.0)], "a DOUBLE, p DOUBLE")
    r = pearson_correlation(df, "a", "p").first()
    assert r["n_pairs"] == 4 and r["pearson_r"] == pytest.approx(0.836660, abs=1e-6)
    assert rmse(df, "a", "p").first()["rmse"] == pytest.approx(1.224745, abs=1e-6)
    const = spark.createDataFrame([(1.0, 2.0), (2.0, 2.0)], "a DOUBLE, p DOUBLE")
    assert pearson_correlation(const, "a", "p").first()["pearson_r"] is None
    one = spark.createDataFrame([(1.0, 2.0)], "a DOUBLE, p DOUBLE")
    assert pearson_correlation(one, "a", "p").first()["pearson_r"] is None
    none = spark.createDataFrame([], "a DOUBLE, p DOUBLE")
    assert rmse(none, "a", "p").first()["rmse"] is None
