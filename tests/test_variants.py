"""Models with weather features or a text target, retraining and importance, with few boosting rounds."""

import datetime as dt
import math

import pytest
from pyspark.ml.feature import StringIndexerModel
from pyspark.sql import functions as F

from tripscore.plans import jobs, model as M, variants
from tripscore.plans.promotion import retrain_and_promote
from tripscore.plans.registry import load, load_label_mapping, promoted_path, registry
from tripscore.plans.training import run_metrics_table, training_frames
from tripscore.schemas import FEATURES, LABEL, TRIP_KEYS

FEW = M.BoostParams(rounds=12, learning_rate=0.2)


def test_weather_model_keeps_its_codes(spark, sf001, tmp_path):
    found = variants.train_with_weather(spark, sf001, "w1", str(tmp_path), FEW).toPandas()
    train = sorted(set(found[found["split"] == "train"]["conditions"].dropna()))
    codes = dict(zip(train, range(1, 99)))
    for text, code in zip(found["conditions"], found["conditions_code"]):
        assert (None if math.isnan(code) else code) == codes.get(text)
    assert found["prediction"].map(math.isfinite).all() and len(found) == training_frames(spark, sf001)[1].count()
    path = registry(spark, str(tmp_path), "aggressiveness_with_weather").first()["model_path"]
    weather = variants.trip_weather(spark, sf001)
    rows = variants.with_weather(training_frames(spark, sf001)[1], weather)
    again = load(spark.newSession(), path).transform(rows).select(*TRIP_KEYS, "conditions_code", "prediction").toPandas()
    assert sorted(again["prediction"]) == sorted(found["prediction"])
    assert {r["split"] for r in run_metrics_table(spark, f"{tmp_path}/aggressiveness_with_weather/_metrics").collect()} == {"train", "valid", "test", "all"}


def test_text_levels_follow_code_points_and_unseen_text_has_none(spark):
    texts = ["b", "", "Ä", "a", " a", "￿", "😀", None]  # made up for the test
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    stages = variants.text_codes(df, "t", "code")
    assert isinstance(stages[0], StringIndexerModel)
    seen = M.PipelineModel(stages).transform(df.union(spark.createDataFrame([("new",)], "t string"))).collect()
    assert {r["t"]: r["code"] for r in seen} == {"": 1, " a": 2, "a": 3, "b": 4, "Ä": 5, "￿": 6, "😀": 7, None: None, "new": None}
    assert [r["code"] for r in M.PipelineModel(variants.text_codes(df.limit(0), "t", "code")).transform(df).collect()] == [None] * 8


def test_nearest_label_takes_the_lower_one_on_a_tie(spark):
    df = spark.createDataFrame([(x,) for x in (-3.0, 0.5, 0.51, 1.5, 9.0)], "prediction double")
    got = M.PipelineModel(variants.nearest_label(["x", "y", "z"])).transform(df).collect()
    assert [r["predicted_label"] for r in got] == ["x", "x", "y", "y", "z"]


def test_text_target_survives_a_reload(spark, sf001, tmp_path):
    rows = variants.with_start(training_frames(spark, sf001)[1], spark, sf001).withColumn(
        "grade", F.when((F.col("split") == "test") & (F.col(LABEL) > 150), "only in test").when(F.col(LABEL) > 100, "high").otherwise("low"))
    found = variants.train_text_target(rows, "grade", ["min_time", *TRIP_KEYS], model_root=str(tmp_path), params=FEW).toPandas()
    train = found[found["split"] == "train"].sort_values(["min_time", *TRIP_KEYS])
    codes = {label: i for i, label in enumerate(dict.fromkeys(train["grade"]))}
    assert all((None if math.isnan(c) else c) == codes.get(g) for g, c in zip(found["grade"], found["code"]))
    assert "only in test" in set(found["grade"]) - set(found["predicted_label"])
    path = registry(spark, str(tmp_path), "text_target").first()["model_path"]
    assert {r["label"]: r["code"] for r in load_label_mapping(spark, path).collect()} == codes
    again = load(spark.newSession(), path).transform(rows).select(*TRIP_KEYS, "predicted_label").toPandas()
    key = lambda df: sorted(map(tuple, df[[*TRIP_KEYS, "predicted_label"]].to_numpy().tolist()))
    assert key(again) == key(found)


def test_retraining_promotes_one_model_and_keeps_the_others(spark, sf001, tmp_path):
    run = lambda run_id, **more: retrain_and_promote(spark, sf001, model_root=str(tmp_path), run_id=run_id, params=FEW, **more).collect()
    first = run("one")
    assert [r["model"] for r in first] == ["current", "new"] and first[0]["n_pairs"] == first[1]["n_pairs"] > 0
    assert [r["promoted"] for r in first] == ([False, True] if first[1]["rmse"] < first[0]["rmse"] else [True, False])
    versions = registry(spark, str(tmp_path), "aggressiveness").collect()
    promoted = promoted_path(spark, str(tmp_path), "aggressiveness")
    assert promoted == next(v["model_path"] for v in versions if v["run_id"] == ("one-new" if first[1]["promoted"] else "one-current"))
    scores = jobs.scored_trips(spark, sf001, model_root=str(tmp_path))
    assert sorted(r["prediction"] for r in scores.collect()) == sorted(
        r["prediction"] for r in jobs.scored_trips(spark, sf001, model_path=promoted).collect())
    only = run("two", cutoff=dt.datetime(2020, 1, 1))
    assert [(r["model"], r["promoted"]) for r in only] == [("new", True)]
    assert promoted_path(spark, str(tmp_path), "aggressiveness").endswith("/3")
    assert registry(spark, str(tmp_path), "aggressiveness").count() == 3
    late = run("three", cutoff=dt.datetime(2030, 1, 1))
    assert [(r["model"], r["n_pairs"], r["promoted"]) for r in late] == [("current", 0, True), ("new", 0, False)]


def test_early_stopped_fit_equals_the_first_rounds_of_the_full_one(spark, sf001):
    _, split = training_frames(spark, sf001)
    train, valid = (split.where(F.col("split") == part) for part in ("train", "valid"))
    full = M.fit(train, params=FEW)
    best, _, _ = M.patience_stop(M.rmse_per_round(full, valid), 2)
    stopped = M.fit_early_stopped(train, valid, params=FEW, patience=2, first_try=2)
    assert stopped.booster.getNumTrees == best
    assert stopped.booster.toDebugString.split("\n", 1)[1] in full.booster.toDebugString
    assert M.fit_early_stopped(train, valid.limit(0), params=FEW).booster.getNumTrees == 12
