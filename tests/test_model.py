import math

import pytest
from pyspark.sql import functions as F

from tripscore.operators.features import scoring_features
from tripscore.operators.telemetry import trip_summary
from tripscore.plans import model as M
from tripscore.plans.jobs import early_stopping_table
from tripscore.plans.registry import ModelNotFoundError, load, registry, save_versioned
from tripscore.plans.tables import Sources
from tripscore.plans.training import fitted_model, training_frames, training_job
from tripscore.schemas import LABEL

# A short boost keeps these mechanism tests quick; the production default is
# 1000 rounds at learning rate 0.01.
QUICK = M.BoostParams(rounds=20, learning_rate=0.2)


@pytest.fixture(scope="module")
def frames(spark, sf001):
    return training_frames(spark, sf001)


@pytest.fixture(scope="module")
def quick_model(frames):
    _, split = frames
    return M.fit(split.where(F.col("split") == "train"), params=QUICK)


def test_predictions_finite_and_beat_mean(frames, quick_model):
    _, split = frames
    train = split.where(F.col("split") == "train")
    preds = M.predict(quick_model, train, keep=[LABEL]).toPandas()
    assert preds["prediction"].map(math.isfinite).all()
    mean = preds[LABEL].mean()
    rmse = ((preds["prediction"] - preds[LABEL]) ** 2).mean() ** 0.5
    base = ((mean - preds[LABEL]) ** 2).mean() ** 0.5
    assert rmse < base


def test_missing_features_are_scored(spark, quick_model):
    cols = M.FEATURES
    rows = [tuple([None] * len(cols)), tuple([0.0] * len(cols)), tuple([float("nan")] * len(cols))]
    df = spark.createDataFrame([(1, f"t{i}", *r) for i, r in enumerate(rows)],
                               "vehicle_id BIGINT, trip_id STRING, " + ", ".join(f"{c} DOUBLE" for c in cols))
    preds = [r["prediction"] for r in M.predict(quick_model, df).collect()]
    assert len(preds) == 3 and all(math.isfinite(p) for p in preds)
    assert preds[0] == preds[1] == preds[2]


def test_reload_scores_identically(spark, frames, quick_model, tmp_path):
    table, _ = frames
    path = save_versioned(spark, quick_model, str(tmp_path / "models"), "m", run_id="r1")
    second = save_versioned(spark, quick_model, str(tmp_path / "models"), "m", run_id="r2")
    assert path.endswith("/m/1") and second.endswith("/m/2")
    assert registry(spark, str(tmp_path / "models"), "m").count() == 2
    keyed = table.withColumn("_row", F.monotonically_increasing_id()).checkpoint()
    before = {r["_row"]: r["prediction"] for r in M.predict(quick_model, keyed, keep=["_row"]).collect()}
    loaded = load(spark.newSession(), path)
    after = {r["_row"]: r["prediction"] for r in loaded.transform(keyed).select("_row", "prediction").collect()}
    assert before == after


def test_loading_missing_model_names_path(spark, tmp_path):
    with pytest.raises(ModelNotFoundError, match="nowhere"):
        load(spark, str(tmp_path / "nowhere"))


def test_first_rounds_match_curve(frames, quick_model):
    _, split = frames
    train = split.where(F.col("split") == "train")
    curve = M.learning_curve(quick_model, train, split.where(F.col("split") == "valid")).orderBy("round").collect()
    assert [r["round"] for r in curve] == list(range(1, 21))
    assert curve[-1]["train_rmse"] < curve[0]["train_rmse"]
    cut = M.first_rounds(quick_model, train, 7)
    assert cut.booster.getNumTrees == 7
    p = M.predict(cut, train, keep=[LABEL]).toPandas()
    rmse = ((p["prediction"] - p[LABEL]) ** 2).mean() ** 0.5
    assert rmse == pytest.approx(curve[6]["train_rmse"], rel=1e-9)
    assert cut.booster.trees[6].toDebugString.split("\n", 1)[1] == \
        quick_model.booster.trees[6].toDebugString.split("\n", 1)[1]
    full = M.predict(M.first_rounds(quick_model, train, 20), train, keep=[LABEL]).toPandas()
    assert ((full["prediction"] - full[LABEL]) ** 2).mean() ** 0.5 == pytest.approx(curve[-1]["train_rmse"], rel=1e-9)


def test_model_depends_on_the_rows_alone(frames, quick_model):
    """Neither the order nor the partitions of the training rows matter."""
    _, split = frames
    train = split.where(F.col("split") == "train")
    again = M.fit(train.repartition(7).sortWithinPartitions(F.desc("trip_id")), params=QUICK)
    assert again.booster.toDebugString.split("\n", 1)[1] == quick_model.booster.toDebugString.split("\n", 1)[1]


def test_small_training_tables_take_few_tasks():
    assert [M.training_tasks(rows) for rows in (0, 12_000, 120_000, 720_000, 20_000_000)] == [1, 1, 8, 12, 200]


def test_first_rounds_are_not_fitted_again(frames, quick_model, monkeypatch):
    monkeypatch.setattr(M, "fit", None)
    cut = M.first_rounds(quick_model, frames[1], 3)
    assert [t.toDebugString for t in cut.booster.trees] == [t.toDebugString for t in quick_model.booster.trees[:3]]
    assert cut.booster.treeWeights == quick_model.booster.treeWeights[:3]


def test_nodes_see_the_wanted_share_of_features():
    assert M.slots_per_node(10, 0.8076) == 11
    assert M.slots_per_node(10, 1.0) == 20


def test_early_stopping_saves_the_model_it_keeps(spark, sf001, tmp_path):
    row = early_stopping_table(spark, sf001, patience=3, model_root=str(tmp_path), params=QUICK).first()
    saved = registry(spark, str(tmp_path), "early_stopped").collect()
    assert len(saved) == 1
    assert load(spark, saved[0]["model_path"]).stages[-1].getNumTrees == row["best_round"]


def test_training_job_fits_anew(spark, sf001, tmp_path):
    few = M.BoostParams(rounds=2)
    earlier = fitted_model(spark, sf001, params=few)
    row = training_job(spark, sf001, "monday", str(tmp_path), params=few).first()
    assert row["run_id"] == "monday" and row["n_train"] > row["n_test"] > 0
    assert fitted_model(spark, sf001, params=few) is not earlier


def test_patience_rule():
    assert M.patience_stop([5, 4, 3, 2, 1], 2) == (5, 5, 1)
    assert M.patience_stop([5, 4, 4.5, 4.2, 4.1, 3.9, 4.0, 4.0], 2) == (2, 4, 4)
    assert M.patience_stop([5, 4, 4.5, 3.9, 4.0, 4.0, 3.0], 2) == (4, 6, 3.9)
    assert M.patience_stop([3, 4, 5, 6], 2) == (1, 3, 3)
    assert M.patience_stop([3, 4, 5, 6], None) == (1, 4, 3)


def test_scoring_features_have_no_zero(spark, sf001):
    src = Sources(spark, sf001)
    feats = scoring_features(trip_summary(src.trip(), src.drive(), src.accel()))
    zero = F.lit(False)
    for c in M.FEATURES:
        zero = zero | (F.col(c) == 0)
    assert feats.where(zero).count() == 0


def test_label_mapping_is_stored_with_the_model(spark, quick_model, tmp_path):
    from tripscore.plans.registry import load_label_mapping

    mapping = spark.createDataFrame([("b", 0), ("a", 1)], "label STRING, code INT")
    path = save_versioned(spark, quick_model, str(tmp_path / "models"), "m", label_mapping=mapping)
    assert sorted(tuple(r) for r in load_label_mapping(spark, path).collect()) == [("a", 1), ("b", 0)]
    assert load(spark, path) is not None


def test_metrics_rerun_replaces_rows(spark, tmp_path):
    from tripscore.operators.metrics import metrics_by_split
    from tripscore.plans.training import append_run_metrics, run_metrics_table

    # Made-up actual and predicted scores per split.
    rows = [(float(i), float(i) + (i % 3), s) for i, s in enumerate(["train", "valid", "test"] * 10)]
    df = spark.createDataFrame(rows, "a DOUBLE, p DOUBLE, split STRING")
    table = str(tmp_path / "metrics")
    append_run_metrics(metrics_by_split(df, "a", "p", "r1"), table)
    append_run_metrics(metrics_by_split(df, "a", "p", "r1"), table)
    append_run_metrics(metrics_by_split(df, "a", "p", "r2"), table)
    got = run_metrics_table(spark, table)
    assert got.where("run_id = 'r1'").count() == 12 and got.count() == 24
    n = {r["split"]: r["value"] for r in got.where("run_id = 'r1' AND metric = 'n_pairs'").collect()}
    assert n["all"] == n["train"] + n["valid"] + n["test"] == 30


def test_model_without_strict_rate_ignores_it(spark, frames):
    from tripscore.schemas import BRAKES10, SENSOR_FEATURES

    _, split = frames
    model = M.fit(split.where(F.col("split") == "train"), features=SENSOR_FEATURES, params=QUICK)
    test = split.where(F.col("split") == "test")
    a = M.predict(model, test).collect()
    b = M.predict(model, test.withColumn(BRAKES10, F.lit(12345.0))).collect()
    assert a == b


def test_scoring_an_unknown_trip_is_empty(spark, sf001, quick_model, tmp_path):
    from tripscore.plans.jobs import scored_single_trip

    path = save_versioned(spark, quick_model, str(tmp_path / "models"), "m")
    out = scored_single_trip(spark, sf001, model_path=path, vehicle_id=1, trip_id="no-such-trip")
    assert out.count() == 0 and out.columns == ["vehicle_id", "trip_id", "prediction"]
