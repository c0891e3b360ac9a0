"""Training jobs: split, fit, diagnose, evaluate, save.

A fitted model is kept per Spark application, data folder, feature list and
booster settings, so several jobs in one application (evaluate, score,
curve) share one fit instead of repeating a 1000-round boost.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripscore.operators.features import aggressiveness, training_table
from tripscore.operators.metrics import metrics_by_split, regression_metrics
from tripscore.operators.splits import DEFAULT_SEED, stratified_split
from tripscore.operators.telemetry import id_filter, summary_of_aggregates, trip_aggregates
from tripscore.plans import model as M
from tripscore.plans.registry import save_versioned
from tripscore.plans.tables import Sources
from tripscore.schemas import FEATURES, LABEL, TRIP_KEYS
from tripscore.sources.sinks import replace_partitions

log = logging.getLogger(__name__)

_FITS: dict[tuple, M.TrainedModel] = {}
_AGGREGATES: dict[tuple, DataFrame] = {}
_TABLES: dict[tuple, DataFrame] = {}
_SPLITS: dict[tuple, DataFrame] = {}


def data_state(spark: SparkSession, data_dir: str) -> tuple:
    """Changes when a file of the training sources is added, removed or rewritten; reads no file's content."""
    files = [f"{data_dir}/{name}.parquet" for name in ("trip", "drive", "accel")]
    listed = spark.read.format("binaryFile").load(files).select("path", "modificationTime", "length")
    return tuple(listed.agg(F.count("*"), F.sum("length"), F.sum(F.xxhash64("path", "modificationTime").cast("decimal(38,0)"))).first())


def training_table_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """The training table of ``data_dir``, checkpointed once per application and state of its files."""
    key = (spark.sparkContext.applicationId, data_dir, data_state(spark, data_dir))
    if key not in _TABLES:
        src = Sources(spark, data_dir)
        # Scoring and weather need the same aggregates: stored, so that the samples are paired once.
        _AGGREGATES[key] = trip_aggregates(src.trip(), src.drive()).checkpoint(eager=True)
        table = training_table(aggressiveness(summary_of_aggregates(_AGGREGATES[key], src.accel())))
        _TABLES[key] = table.checkpoint(eager=True)
    return _TABLES[key]


def known_aggregates(spark: SparkSession, data_dir: str, vehicle_id: int | None = None, trip_id: str | None = None) -> DataFrame:
    """Trip aggregates, optionally of one vehicle or trip: those that training has stored in this application, else from the samples."""
    key = (spark.sparkContext.applicationId, data_dir, data_state(spark, data_dir))
    if key in _AGGREGATES:
        return id_filter(_AGGREGATES[key], vehicle_id, trip_id)
    src = Sources(spark, data_dir)
    return trip_aggregates(*(id_filter(samples, vehicle_id, trip_id) for samples in (src.trip(), src.drive())))


def training_frames(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED) -> tuple[DataFrame, DataFrame]:
    """(training table, labelled rows with stratum and split), materialised once.

    Both are checkpointed to the shared checkpoint folder, so later jobs read
    fixed rows and a lost executor does not re-run the ranking.
    """
    table = training_table_frame(spark, data_dir)
    key = (spark.sparkContext.applicationId, data_dir, data_state(spark, data_dir), seed)
    if key not in _SPLITS:
        _SPLITS[key] = stratified_split(table, seed=seed).checkpoint(eager=True)
    return table, _SPLITS[key]


def fitted_model(spark: SparkSession, data_dir: str, features: list[str] | None = None,
                 params: M.BoostParams | None = None, refit: bool = False) -> M.TrainedModel:
    """The model fitted on the train split of ``data_dir``: shared within an application unless ``refit``."""
    feats = tuple(FEATURES if features is None else features)
    p = params or M.BoostParams()
    key = (spark.sparkContext.applicationId, data_dir, data_state(spark, data_dir), feats, repr(p))
    if refit or key not in _FITS:
        _, split = training_frames(spark, data_dir, p.seed)
        train = split.where(F.col("split") == "train")
        _FITS[key] = M.fit(train, list(feats), p)
    return _FITS[key]


def report_curve(curve: DataFrame, every: int = 50) -> None:
    """Log train and valid RMSE at round 1 and every ``every`` rounds."""
    for row in curve.where((F.col("round") % every == 0) | (F.col("round") == 1)).orderBy("round").collect():
        log.info("round %d train-rmse %s valid-rmse %s", row["round"], row["train_rmse"], row["valid_rmse"])


@dataclass
class EvaluationReport:
    """What a training run reports besides its model."""

    test_predictions: DataFrame
    curve: DataFrame
    test_metrics: dict


def train_and_evaluate(spark: SparkSession, data_dir: str, features: list[str] | None = None,
                       params: M.BoostParams | None = None, report_every: int = 50, refit: bool = False,
                       ) -> tuple[M.TrainedModel, EvaluationReport]:
    """Fit on train, log train/valid RMSE per round, evaluate on test."""
    p = params or M.BoostParams()
    _, split = training_frames(spark, data_dir, p.seed)
    model = fitted_model(spark, data_dir, features, p, refit)
    curve = M.learning_curve(model, split.where(F.col("split") == "train"),
                             split.where(F.col("split") == "valid"))
    report_curve(curve, report_every)
    test = split.where(F.col("split") == "test")
    preds = M.predict(model, test, keep=[*TRIP_KEYS, LABEL])
    metrics = regression_metrics(preds, LABEL, "prediction").first().asDict()
    log.info("test pairs %s pearson-r %s rmse %s", metrics["n_pairs"], metrics["pearson_r"], metrics["rmse"])
    return model, EvaluationReport(preds, curve, metrics)


def append_run_metrics(metrics: DataFrame, table_path: str) -> None:
    """Append metric rows (run_id, split, metric, value) to the metrics table.

    The table is partitioned by run and split, so writing a run again
    replaces exactly the rows of the splits it reports.
    """
    replace_partitions(metrics.select("run_id", "split", "metric", "value"), table_path, ["run_id", "split"])


def run_metrics_table(spark: SparkSession, table_path: str) -> DataFrame:
    """The metrics table at ``table_path``."""
    return spark.read.schema("run_id string, split string, metric string, value double").parquet(table_path)


def training_job(spark: SparkSession, data_dir: str, run_id: str, model_root: str,
                 model_name: str = "aggressiveness", params: M.BoostParams | None = None) -> DataFrame:
    """Raw tables to a newly fitted, saved, versioned model and a metrics record; one summary row."""
    p = params or M.BoostParams()
    model, report = train_and_evaluate(spark, data_dir, params=p, refit=True)
    path = save_versioned(spark, model, model_root, model_name, run_id=run_id)
    _, split = training_frames(spark, data_dir, p.seed)
    scored = M.predict(model, split, keep=[*TRIP_KEYS, LABEL, "split"])
    metrics = metrics_by_split(scored, LABEL, "prediction", run_id)
    append_run_metrics(metrics, f"{model_root.rstrip('/')}/{model_name}/_metrics")
    sizes = split.groupBy().agg(*[F.count_if(F.col("split") == s).cast("long").alias(f"n_{s}")
                                  for s in ("train", "valid", "test")])
    tm = report.test_metrics
    return sizes.select(
        F.lit(run_id).alias("run_id"), F.lit(path).alias("model_path"),
        "n_train", "n_valid", "n_test",
        F.lit(tm["pearson_r"]).cast("double").alias("test_pearson_r"),
        F.lit(tm["rmse"]).cast("double").alias("test_rmse"),
    )
