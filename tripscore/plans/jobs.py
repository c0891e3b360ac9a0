"""Jobs over a data folder: each takes (spark, data_dir) plus optional parameters.

``data_dir`` holds one Parquet file per source (``trip``, ``drive``,
``accel``, ``weather``, ``score_requests``).  Jobs that must leave a table
behind (summaries, quarantines, scores, models) write it to a new folder on
the shared checkpoint storage and return the written table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripscore.operators import audit, drift
from tripscore.operators.features import (
    assemble_features,
    coerce_numeric,
    feature_missing_counts,
    rate_per_hour,
    scoring_features,
    select_features,
    trip_aggressiveness,
    trip_duration,
    with_duration,
    with_rates,
    zero_as_missing,
)
from tripscore.operators.ranking import approx_quantiles, percentile_buckets
from tripscore.operators.splits import score_histogram, select_split, split_counts
from tripscore.operators.telemetry import (
    filter_trip,
    filter_vehicle,
    join_telemetry,
    moving_trips,
    summary_of_aggregates,
    trip_aggregates,
    trip_summary,
)
from tripscore.plans import model as M
from tripscore.plans.explain import explain
from tripscore.plans.importance import feature_importance
from tripscore.plans.registry import load, promoted_path, save_versioned
from tripscore.plans.scoring import json_responses, score_features, score_summary
from tripscore.plans.summary import summary_job, summary_sql_job
from tripscore.plans.tables import Sources
from tripscore.plans.training import (
    append_run_metrics,
    data_state,
    report_curve,
    fitted_model,
    known_aggregates,
    train_and_evaluate,
    training_frames,
    training_table_frame,
    training_job,
)
from tripscore.plans.variants import trip_weather, with_weather
from tripscore.operators.metrics import regression_metrics
from tripscore.schemas import (
    BRAKES3,
    BRAKES10,
    COUNT_COLUMNS,
    FEATURES,
    LABEL,
    SENSOR_FEATURES,
    TRIP_KEYS,
    WEATHER_COLUMNS,
)
from tripscore.session import checkpoint_dir, work_path
from tripscore.sources.requests import parse_json_requests, rejected_requests
from tripscore.sources.sinks import write_json_lines, write_table

BUSIEST_VEHICLE = 4821907


def _summary(spark: SparkSession, data_dir: str, **filters) -> DataFrame:
    """Trip summary of the folder, optionally filtered by vehicle and trip."""
    src = Sources(spark, data_dir)
    return trip_summary(src.trip(), src.drive(), src.accel(), **filters)


def _summary_to_score(spark: SparkSession, data_dir: str, vehicle_id: int | None = None, trip_id: str | None = None) -> DataFrame:
    """As ``_summary``, but without pairing the samples again if the model was trained on them in this application."""
    return summary_of_aggregates(known_aggregates(spark, data_dir, vehicle_id, trip_id), Sources(spark, data_dir).accel())


# --- summaries -------------------------------------------------------------

def trip_summary_table(spark: SparkSession, data_dir: str, output_path: str | None = None,
                       accel_path: str | None = None) -> DataFrame:
    """The trip summary, written as a table (brake counts optionally from a CSV export)."""
    return summary_job(spark, data_dir, output_path or work_path(spark, "trip_summary"), accel_path=accel_path)


def telemetry_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every exact-time pair of a speed and an engine sample (n x m rows for a repeated key)."""
    src = Sources(spark, data_dir)
    return join_telemetry(src.trip(), src.drive())


def trip_aggregates_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The eleven per-trip aggregates over paired samples, parked trips included."""
    src = Sources(spark, data_dir)
    return trip_aggregates(src.trip(), src.drive())


def moving_trip_aggregates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-trip aggregates of trips whose top paired speed is above zero."""
    src = Sources(spark, data_dir)
    return moving_trips(trip_aggregates(src.trip(), src.drive()))


def vehicle_summary(spark: SparkSession, data_dir: str, vehicle_id: int = BUSIEST_VEHICLE) -> DataFrame:
    """Summary rows of one vehicle (default: the busiest device)."""
    return filter_vehicle(_summary(spark, data_dir), vehicle_id)


def first_summary_key(spark: SparkSession, data_dir: str) -> tuple[int | None, str | None]:
    """The smallest (trip_id, vehicle_id) of the summary: a stable example trip."""
    row = _summary_to_score(spark, data_dir).agg(F.min(F.struct("trip_id", "vehicle_id")).alias("k")).first()
    if row is None or row["k"] is None:
        return None, None
    return row["k"]["vehicle_id"], row["k"]["trip_id"]


def trip_id_summary(spark: SparkSession, data_dir: str, trip_id: str | None = None,
                    vehicle_id: int | None = None) -> DataFrame:
    """Summary rows of one trip id (default: the smallest summarised trip id)."""
    if trip_id is None:
        _, trip_id = first_summary_key(spark, data_dir)
    return filter_trip(_summary(spark, data_dir), trip_id if trip_id is not None else "", vehicle_id)


def trip_summary_from_sql(spark: SparkSession, data_dir: str, vehicle_id: int | None = None,
                          trip_id: str | None = None) -> DataFrame:
    """The summary from one SQL statement over the registered tables; ids are bound values."""
    return summary_sql_job(spark, data_dir, vehicle_id, trip_id)


def zero_duration_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary rows whose first and last paired sample share a time: no rate, bucket or score."""
    s = _summary(spark, data_dir)
    return s.where(F.col("min_time") == F.col("max_time")).select(*TRIP_KEYS, "min_time", BRAKES10, BRAKES3)


# --- features and labels ---------------------------------------------------

def trip_duration_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Duration in hours of every summary row."""
    return trip_duration(_summary(spark, data_dir))


def rate_per_hour_table(spark: SparkSession, data_dir: str, columns: list[str] | None = None) -> DataFrame:
    """The chosen count columns (default all eight) per hour of driving, per summary row."""
    cols = COUNT_COLUMNS if columns is None else columns
    summary = _summary(spark, data_dir, counts=cols)
    return rate_per_hour(with_duration(summary), cols).select(*TRIP_KEYS, "duration_h", *cols)


def trip_aggressiveness_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Duration, hourly brake rates, exact percentile buckets and the score per summary row."""
    return trip_aggressiveness(_summary(spark, data_dir))


def approx_aggressiveness_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """As trip_aggressiveness_table with sampled bucket boundaries: within one bucket, no full sort."""
    return trip_aggressiveness(_summary(spark, data_dir), exact=False).select(
        *TRIP_KEYS, "rate10", "rate3", "bucket10", "bucket3", LABEL)


def rate_percentile_buckets(spark: SparkSession, data_dir: str, rate: str = "rate10", k: int = 100) -> DataFrame:
    """Exact equal-count buckets of one brake rate over all trips, ties broken by vehicle and trip."""
    if rate not in ("rate10", "rate3"):
        raise ValueError(f"unknown rate '{rate}'; expected rate10 or rate3")
    rated = with_rates(_summary(spark, data_dir)).select(*TRIP_KEYS, F.col(rate).alias("value"))
    return percentile_buckets(rated, "value", "bucket", TRIP_KEYS, k).select(*TRIP_KEYS, "value", "bucket")


def rate_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate 1st..99th percentile cut points of both brake rates, in one pass."""
    rated = with_rates(_summary(spark, data_dir))
    return approx_quantiles(rated, ["rate10", "rate3"])


def trip_features_table(spark: SparkSession, data_dir: str, output_path: str | None = None) -> DataFrame:
    """The training table, written as a table."""
    table = training_table_frame(spark, data_dir)
    return write_table(table, output_path or work_path(spark, "trip_features"))


def scoring_features_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten model features per summary row, zero as missing, without ranking."""
    return scoring_features(_summary(spark, data_dir))


def request_features_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten model features per JSON request record, zero as missing."""
    return request_features(parse_json_requests(Sources(spark, data_dir).score_requests()))


def request_features(records: DataFrame) -> DataFrame:
    """Ten model features per parsed request record (zero as missing)."""
    rated = with_duration(records).withColumn(
        BRAKES10, F.when(F.col("duration_h") > 0, F.col(BRAKES10) / F.col("duration_h")))
    return zero_as_missing(rated.select("request_id", "pos", *FEATURES))


def zero_as_missing_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The training table with feature values equal to zero replaced by NULL."""
    return zero_as_missing(training_table_frame(spark, data_dir))


def feature_missing_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per model feature: labelled rows, NULL rows and zero rows."""
    return feature_missing_counts(training_table_frame(spark, data_dir))


def assembled_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled rows with the score as DOUBLE and the ordered feature array."""
    return assemble_features(training_table_frame(spark, data_dir))


def selected_features(spark: SparkSession, data_dir: str, target: str = LABEL,
                      features: list[str] | None = None) -> DataFrame:
    """The training table reduced to keys, the checked features and the target."""
    selected, _ = select_features(training_table_frame(spark, data_dir), target, features)
    return selected


def coerced_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training rows and the weather at departure with every feature converted to a number.

    ``has_weather`` is logical and ``conditions`` is text, so these two get codes.
    """
    table = with_weather(training_table_frame(spark, data_dir), trip_weather(spark, data_dir))
    selected, feats = select_features(table, features=[*FEATURES, "has_weather", *WEATHER_COLUMNS])
    return coerce_numeric(selected, feats)


def aggressiveness_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips per score value with the split stratum of each value."""
    scored = trip_aggressiveness(_summary(spark, data_dir))
    return score_histogram(scored).select(LABEL, "trips", "stratum")


def vehicle_aggressiveness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per vehicle: summarised and scored trips, mean and highest score."""
    scored = trip_aggressiveness(_summary(spark, data_dir))
    return scored.groupBy("vehicle_id").agg(
        F.count(F.lit(1)).cast("long").alias("trips"),
        F.count(LABEL).cast("long").alias("scored_trips"),
        F.avg(LABEL).cast("double").alias("avg_score"),
        F.max(LABEL).cast("int").alias("max_score"),
    )


# --- split -----------------------------------------------------------------

def stratified_split_table(spark: SparkSession, data_dir: str, seed: int = 3451) -> DataFrame:
    """Stratum and train/valid/test assignment of every labelled trip."""
    _, split = training_frames(spark, data_dir, seed)
    return split.select(*TRIP_KEYS, LABEL, "stratum", "split")


def split_count_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per stratum and split, zeros included."""
    _, split = training_frames(spark, data_dir)
    return split_counts(split)


def split_rows(spark: SparkSession, data_dir: str, name: str = "train") -> DataFrame:
    """Training rows of one named split (train, valid or test)."""
    _, split = training_frames(spark, data_dir)
    return select_split(split, name).select(*TRIP_KEYS, *FEATURES, LABEL, "split")


# --- sources ---------------------------------------------------------------

def scan_parquet_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and NULL-key rows of trip, drive and weather read with declared schemas."""
    src = Sources(spark, data_dir)
    keys = ["vehicle_id", "trip_id", "datetime"]
    return (audit.source_key_counts(src.trip(), "trip", keys)
            .unionByName(audit.source_key_counts(src.drive(), "drive", keys))
            .unionByName(audit.source_key_counts(src.weather(), "weather", ["obs_id"])))


def parsed_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed trip-summary records of every accepted scoring request, in payload order."""
    return parse_json_requests(Sources(spark, data_dir).score_requests())


def quarantined_requests(spark: SparkSession, data_dir: str, output_path: str | None = None) -> DataFrame:
    """Rejected requests, written to a quarantine table."""
    rejects = rejected_requests(Sources(spark, data_dir).score_requests())
    return write_table(rejects, output_path or work_path(spark, "rejected_requests"))


# --- audits ----------------------------------------------------------------

def telemetry_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, exact repeats and NULL trip ids of trip, drive and accel."""
    src = Sources(spark, data_dir)
    return audit.telemetry_quality_report(src.trip(), src.drive(), src.accel())


def late_sample_trips(spark: SparkSession, data_dir: str, lateness_seconds: float = 3600.0) -> DataFrame:
    """Trips with speed samples received more than ``lateness_seconds`` after their time."""
    return audit.late_samples(Sources(spark, data_dir).trip(), lateness_seconds)


def invalid_trip_id_table(spark: SparkSession, data_dir: str, quarantine_path: str | None = None) -> DataFrame:
    """Offending trip ids per table; their rows are written to a quarantine folder."""
    src = Sources(spark, data_dir)
    tables = {"trip": src.trip(), "drive": src.drive(), "accel": src.accel()}
    base = quarantine_path or work_path(spark, "invalid_trip_ids")
    for name, df in tables.items():
        tables[name] = write_table(audit.invalid_trip_id_rows(df), f"{base}/{name}")
    return audit.invalid_trip_ids(tables)


def unpaired_sample_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per vehicle and trip: samples on each side and how many found no exact-time partner."""
    src = Sources(spark, data_dir)
    return audit.unpaired_samples(src.trip(), src.drive())


def trips_without_brake_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Moving trips the summary drops for lack of an exact brake-count id."""
    src = Sources(spark, data_dir)
    return audit.trips_without_brake_counts(moving_trips(trip_aggregates(src.trip(), src.drive())), src.accel())


def orphan_brake_count_table(spark: SparkSession, data_dir: str, quarantine_path: str | None = None) -> DataFrame:
    """Orphan brake-count rows with a reason, written to a quarantine table."""
    src = Sources(spark, data_dir)
    checkpoint_dir(spark)
    trips = trip_aggregates(src.trip(), src.drive()).select("trip_id", "max_velocity").checkpoint()  # used twice
    orphans = audit.orphan_brake_counts(src.accel(), trips)
    return write_table(orphans, quarantine_path or work_path(spark, "orphan_brake_counts"))


def duplicate_station_hour_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weather station hours reported more than once, with the spread of the readings."""
    return audit.duplicate_station_hours(Sources(spark, data_dir).weather())


def shared_trip_id_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trip ids that occur under two or more vehicles."""
    return audit.shared_trip_ids(Sources(spark, data_dir).trip())


# --- model -----------------------------------------------------------------

_SHARED_MODELS: dict[tuple, str] = {}


def shared_model_path(spark: SparkSession, data_dir: str) -> str:
    """Path of a saved model trained on ``data_dir`` (saved once per application)."""
    key = (spark.sparkContext.applicationId, data_dir, data_state(spark, data_dir))
    if key not in _SHARED_MODELS:
        model = fitted_model(spark, data_dir)
        _SHARED_MODELS[key] = save_versioned(spark, model, work_path(spark, "models"), "aggressiveness")
    return _SHARED_MODELS[key]


def test_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """train_and_evaluate: held-out predictions of the full model."""
    _, report = train_and_evaluate(spark, data_dir)
    return report.test_predictions.select(*TRIP_KEYS, LABEL, "prediction")


def test_predictions_without_leak(spark: SparkSession, data_dir: str) -> DataFrame:
    """As test_predictions, without the strict brake rate among the features."""
    _, report = train_and_evaluate(spark, data_dir, features=SENSOR_FEATURES)
    return report.test_predictions.select(*TRIP_KEYS, LABEL, "prediction")


def labelled_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """train_gbt: the model's prediction for every labelled row, with its split."""
    _, split = training_frames(spark, data_dir)
    model = fitted_model(spark, data_dir)
    return M.predict(model, split, keep=[*TRIP_KEYS, "split", LABEL]).select(
        *TRIP_KEYS, "split", LABEL, "prediction")


def learning_curve_table(spark: SparkSession, data_dir: str, report_every: int = 50) -> DataFrame:
    """Train and valid RMSE per boosting round (logged every ``report_every`` rounds)."""
    _, split = training_frames(spark, data_dir)
    model = fitted_model(spark, data_dir)
    curve = M.learning_curve(model, split.where(F.col("split") == "train"), split.where(F.col("split") == "valid"))
    report_curve(curve, report_every)
    return curve


def early_stopping_table(spark: SparkSession, data_dir: str, patience: int | None = 10,
                         model_root: str | None = None, params: M.BoostParams | None = None) -> DataFrame:
    """Best and stopping round under the patience rule, with the best valid RMSE.

    The kept model has the first ``best_round`` rounds of the full fit and is saved as a new version.
    """
    _, split = training_frames(spark, data_dir)
    train = split.where(F.col("split") == "train")
    model = fitted_model(spark, data_dir, params=params)
    curve = M.learning_curve(model, train, split.where(F.col("split") == "valid"))
    valid = [r["valid_rmse"] for r in curve.orderBy("round").collect()]  # one value per round
    best, stopped, best_rmse = M.patience_stop(valid, patience)
    save_versioned(spark, M.first_rounds(model, train, best), model_root or work_path(spark, "models"), "early_stopped")
    return spark.createDataFrame([(best, stopped, best_rmse)],
                                 "best_round INT, stopped_round INT, best_valid_rmse DOUBLE")


def training_run(spark: SparkSession, data_dir: str, run_id: str = "run-1",
                 model_root: str | None = None, model_name: str = "aggressiveness") -> DataFrame:
    """Raw tables to a saved, versioned model and a metrics record (one summary row)."""
    return training_job(spark, data_dir, run_id, model_root or work_path(spark, "models"), model_name)


def saved_model_entry(spark: SparkSession, data_dir: str, model_root: str | None = None) -> DataFrame:
    """save_model: save the fitted model as a new version; its registry entry."""
    model = fitted_model(spark, data_dir)
    root = model_root or work_path(spark, "models")
    path = save_versioned(spark, model, root, "aggressiveness")
    from tripscore.plans.registry import registry
    return registry(spark, root, "aggressiveness").where(F.col("model_path") == path)


def reload_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """load_model: predictions before saving and after loading in a new session."""
    model = fitted_model(spark, data_dir)
    path = save_versioned(spark, model, work_path(spark, "models"), "aggressiveness")
    table = training_table_frame(spark, data_dir)
    keyed = table.withColumn("_row", F.monotonically_increasing_id()).checkpoint(eager=True)
    before = M.predict(model, keyed, keep=[*TRIP_KEYS, "_row"]).withColumnRenamed("prediction", "prediction_before")
    fresh = spark.newSession()
    loaded = load(fresh, path)
    after = loaded.transform(keyed).select("_row", F.col("prediction").cast("double").alias("prediction_after"))
    return before.join(after, on="_row", how="inner").select(*TRIP_KEYS, "prediction_before", "prediction_after")


def scored_trips(spark: SparkSession, data_dir: str, model_path: str | None = None,
                 output_path: str | None = None, vehicle_id: int | None = None,
                 trip_id: str | None = None, model_root: str | None = None, model_name: str = "aggressiveness") -> DataFrame:
    """Predictions for stored trips (optionally one vehicle / trip), written as a table.

    The model is that at ``model_path``, or else the version of ``model_name`` last promoted under ``model_root``.
    """
    if model_path is None and model_root is not None:
        model_path = promoted_path(spark, model_root, model_name)
    model = load(spark, model_path or shared_model_path(spark, data_dir))
    scores = score_summary(model, _summary_to_score(spark, data_dir, vehicle_id, trip_id))
    return write_table(scores, output_path or work_path(spark, "scores"))


def explained_scores(spark: SparkSession, data_dir: str, model_path: str | None = None, output_path: str | None = None) -> DataFrame:
    """Each stored trip's prediction with what every feature adds to it, written as a table."""
    model = load(spark, model_path or shared_model_path(spark, data_dir))
    return write_table(explain(model, scoring_features(_summary_to_score(spark, data_dir)), TRIP_KEYS), output_path or work_path(spark, "explained-scores"))


def feature_importance_table(spark: SparkSession, data_dir: str, shuffles: int = 5, seed: int = 3451,
                             params: M.BoostParams | None = None) -> DataFrame:
    """How much each of the ten features lowers the fitted model's RMSE on the test rows."""
    _, split = training_frames(spark, data_dir)
    return feature_importance(fitted_model(spark, data_dir, params=params), select_split(split, "test"), FEATURES, shuffles, seed)


def request_feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each feature's distribution in received requests is from that in the labelled trips."""
    trips = training_table_frame(spark, data_dir).where(F.col(LABEL).isNotNull())
    return drift.feature_drift(trips, request_features_table(spark, data_dir), FEATURES)


def trip_score_drift(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Predictions per week of arrival (of a trip's last sample) and stratum of the training labels."""
    model, src = load(spark, model_path or shared_model_path(spark, data_dir)), Sources(spark, data_dir)
    arrivals = src.trip().select(*TRIP_KEYS, "received_at").union(src.drive().select(*TRIP_KEYS, "received_at")).groupBy(*TRIP_KEYS).agg(
        F.trunc(F.max("received_at").cast("date"), "week").alias("arrival_week"))
    scores = score_summary(model, _summary_to_score(spark, data_dir)).join(arrivals, TRIP_KEYS)
    return drift.score_drift(scores, training_frames(spark, data_dir)[1], LABEL)


def scored_vehicle_trips(spark: SparkSession, data_dir: str, model_path: str | None = None,
                         vehicle_id: int = BUSIEST_VEHICLE) -> DataFrame:
    """Predictions for the stored trips of one vehicle (default: the busiest device)."""
    model = load(spark, model_path or shared_model_path(spark, data_dir))
    return score_summary(model, _summary_to_score(spark, data_dir, vehicle_id))


def scored_single_trip(spark: SparkSession, data_dir: str, model_path: str | None = None,
                       vehicle_id: int | None = None, trip_id: str | None = None) -> DataFrame:
    """Predictions for one stored trip (default: the smallest summarised trip key)."""
    if (vehicle_id is None) != (trip_id is None):
        raise ValueError("name a trip by both vehicle_id and trip_id")
    model = load(spark, model_path or shared_model_path(spark, data_dir))
    if vehicle_id is None:
        vehicle_id, trip_id = first_summary_key(spark, data_dir)
    return score_summary(model, _summary_to_score(spark, data_dir, vehicle_id, trip_id if trip_id is not None else ""))


def answered_requests(spark: SparkSession, data_dir: str, model_path: str | None = None,
                      output_path: str | None = None) -> DataFrame:
    """score_json_requests: one JSON array of predictions per accepted request.

    Payloads are parsed once; the classified requests are kept for the two
    outputs.  Rejected requests go to ``output_path/rejected``; responses are
    written as JSON lines to ``output_path/responses``.
    """
    from tripscore.sources.requests import classify_requests

    model = load(spark, model_path or shared_model_path(spark, data_dir))
    base = output_path or work_path(spark, "responses")
    classified = classify_requests(Sources(spark, data_dir).score_requests()).persist()
    try:
        write_json_lines(answer_classified(model, classified), f"{base}/responses")
        (classified.where(F.col("_records").isNull())
                   .select("request_id", "received_at", "payload", "reason")
                   .write.mode("errorifexists").parquet(f"{base}/rejected"))
    finally:
        classified.unpersist()
    return spark.read.schema("request_id BIGINT, n_records INT, response STRING").json(f"{base}/responses")


def answer_classified(model, classified: DataFrame) -> DataFrame:
    """Responses for classified requests: parse, derive features, predict, serialise."""
    from tripscore.sources.requests import records_of

    records = records_of(classified, keep_empty=True)
    preds = score_features(model, request_features(records), keep=["request_id", "pos"])
    return json_responses(preds)


def answer_requests(model, requests: DataFrame) -> DataFrame:
    """Responses for a frame of raw requests (batch or micro-batch)."""
    from tripscore.sources.requests import classify_requests

    return answer_classified(model, classify_requests(requests))


def saved_model_evaluation(spark: SparkSession, data_dir: str, model_path: str | None = None,
                           split: str = "all", metrics_path: str | None = None,
                           run_id: str = "evaluation") -> DataFrame:
    """Pearson r and RMSE of a saved model on current labelled trips; appended to metrics."""
    if split not in ("train", "valid", "test", "all"):
        raise ValueError(f"unknown split '{split}'")
    model = load(spark, model_path or shared_model_path(spark, data_dir))
    _, labelled = training_frames(spark, data_dir)
    rows = labelled if split == "all" else labelled.where(F.col("split") == split)
    # A labelled row's features are exactly its scoring features (zero as
    # missing), so each row is scored from its own values; no key join.
    scored = model.transform(zero_as_missing(rows)).select(LABEL, F.col("prediction").cast("double"))
    result = regression_metrics(scored, LABEL, "prediction")
    long = result.select(
        F.lit(run_id).alias("run_id"), F.lit(split).alias("split"),
        F.inline(F.array(
            F.struct(F.lit("n_pairs").alias("metric"), F.col("n_pairs").cast("double").alias("value")),
            F.struct(F.lit("pearson_r").alias("metric"), F.col("pearson_r").alias("value")),
            F.struct(F.lit("rmse").alias("metric"), F.col("rmse").alias("value")))))
    append_run_metrics(long, metrics_path or work_path(spark, "run_metrics"))
    return result
