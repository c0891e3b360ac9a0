"""Retraining: fit a model on all trips, compare it with the current one on trips new to both, promote the better one."""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripscore.operators.features import aggressiveness, training_table
from tripscore.operators.metrics import regression_metrics
from tripscore.operators.splits import stratified_split
from tripscore.operators.telemetry import trip_summary
from tripscore.plans import model as M
from tripscore.plans.registry import promote, save_versioned
from tripscore.plans.summary import default_cutoff
from tripscore.plans.tables import Sources
from tripscore.plans.training import append_run_metrics, training_frames
from tripscore.schemas import LABEL, TRIP_KEYS
from tripscore.session import work_path

RESULT = "model STRING, rounds INT, n_pairs BIGINT, pearson_r DOUBLE, rmse DOUBLE, promoted BOOLEAN"


def retrain_and_promote(spark: SparkSession, data_dir: str, cutoff: dt.datetime | None = None, patience: int | None = 10,
                        model_root: str | None = None, name: str = "aggressiveness", run_id: str = "retrain-1",
                        params: M.BoostParams | None = None) -> DataFrame:
    """One row per model, ``current`` (samples received by ``cutoff``) and ``new`` (all samples), and which one is promoted.

    Both stop early by their own valid rows and are judged on the new fit's test rows of trips that no sample received by ``cutoff``
    belongs to.  The new model is promoted if its RMSE is lower; without such rows the current one stays.  If no labelled trip had
    arrived by ``cutoff``, there is no current model and the new one is promoted.  No labelled trips at all give no rows.

    Every run saves its models as versions of their own under ``model_root/name``, appends their results to the metrics
    table there and records the promoted version; ``plans.registry.promoted_path`` names it to scoring jobs.
    """
    root, src = model_root or work_path(spark, "models"), Sources(spark, data_dir)
    early = {side: df.where(F.col("received_at") <= F.lit(cutoff or default_cutoff()).cast("timestamp_ntz"))
             for side, df in (("trip", src.trip()), ("drive", src.drive()))}
    known = training_table(aggressiveness(trip_summary(early["trip"], early["drive"], src.accel())))
    splits = {"current": stratified_split(known).checkpoint(eager=True), "new": training_frames(spark, data_dir)[1]}
    seen = early["trip"].select(*TRIP_KEYS).union(early["drive"].select(*TRIP_KEYS)).distinct()
    judged = splits["new"].where(F.col("split") == "test").join(seen, TRIP_KEYS, "left_anti").checkpoint(eager=True)
    splits = {which: split for which, split in splits.items() if not split.isEmpty()}

    def fit(split: DataFrame) -> M.TrainedModel:
        train, valid = (split.where(F.col("split") == part) for part in ("train", "valid"))
        return M.fit_early_stopped(train, valid, params=params, patience=patience)

    results = {}
    with ThreadPoolExecutor(2) as pool:  # boosting runs many short jobs, so two fits at once take little longer than one
        models = [(which, pool.submit(inheritable_thread_target(spark)(fit), split)) for which, split in splits.items()]
        for which, fitted in models:
            model = fitted.result()
            path = save_versioned(spark, model, root, name, run_id=f"{run_id}-{which}")
            metrics = regression_metrics(M.predict(model, judged, keep=[LABEL]), LABEL, "prediction").first()
            results[which] = {"path": path, "rounds": model.booster.getNumTrees, **metrics.asDict()}
    if not results:
        return spark.createDataFrame([], RESULT)
    old, new = results.get("current"), results.get("new")
    better = not old or (new is not None and new["n_pairs"] > 0 and new["rmse"] < old["rmse"])
    promoted = "new" if better else "current"
    promote(spark, root, name, results[promoted]["path"])
    metric_rows = [(f"{run_id}-{which}", "new trips", metric, None if found[metric] is None else float(found[metric]))
                   for which, found in results.items() for metric in ("n_pairs", "pearson_r", "rmse")]
    append_run_metrics(spark.createDataFrame(metric_rows, "run_id STRING, split STRING, metric STRING, value DOUBLE"), f"{root}/{name}/_metrics")
    return spark.createDataFrame([(which, found["rounds"], found["n_pairs"], found["pearson_r"], found["rmse"], which == promoted)
                                  for which, found in results.items()], RESULT)
