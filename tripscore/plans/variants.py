"""Training with other inputs than the ten features and the score: weather features, text targets."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripscore.operators.features import apply_label_mapping, encode_label_mapping
from tripscore.operators.metrics import metrics_by_split
from tripscore.operators.telemetry import moving_trips
from tripscore.operators.weather import weather_at_departure
from tripscore.plans import model as M
from tripscore.plans.encoding import logical_code, nearest_label, text_codes
from tripscore.plans.registry import load, save_versioned
from tripscore.plans.tables import Sources
from tripscore.plans.training import append_run_metrics, known_aggregates, training_frames
from tripscore.schemas import FEATURES, LABEL, TRIP_KEYS, WEATHER_COLUMNS
from tripscore.session import work_path
from tripscore.sources.sinks import write_table

log = logging.getLogger(__name__)

#: The ten features, then what the weather adds to them.
WITH_WEATHER = [*FEATURES, "temperature_c", "precipitation_mm", "wind_kph", "has_weather_code", "conditions_code"]


def trip_weather(spark: SparkSession, data_dir: str, hours: float = 6.0, output_path: str | None = None) -> DataFrame:
    """Each moving trip with the weather at its departure, written as a table; logs how many trips had which outcome."""
    src = Sources(spark, data_dir)
    trips = moving_trips(known_aggregates(spark, data_dir))
    found = write_table(weather_at_departure(trips, src.trip_station(), src.weather(), hours), output_path or work_path(spark, "trip_weather"))
    for row in found.groupBy("outcome").count().orderBy("outcome").collect():
        log.info("weather at departure: %s, %d trips", row["outcome"], row["count"])
    return found


def with_weather(trips: DataFrame, weather: DataFrame) -> DataFrame:
    """Rows of trips with the weather columns and ``has_weather``, true where an observation was found."""
    found = weather.select(*TRIP_KEYS, (F.col("outcome") == "matched").alias("has_weather"), *WEATHER_COLUMNS)
    return trips.join(found, TRIP_KEYS, "left")


def train_with_weather(spark: SparkSession, data_dir: str, run_id: str = "weather-1", model_root: str | None = None,
                       params: M.BoostParams | None = None, hours: float = 6.0) -> DataFrame:
    """Fit, evaluate and save a model that also knows the weather; the prediction for every labelled row.

    Text levels of ``conditions`` come from the train rows and are stages of the model.  The saved model makes the
    predictions, so the codes are those that later scoring uses.  Test metrics go to the metrics table.
    """
    root = model_root or work_path(spark, "models")
    _, split = training_frames(spark, data_dir)
    rows = with_weather(split, trip_weather(spark, data_dir, hours)).checkpoint(eager=True)
    train = rows.where(F.col("split") == "train")
    stages = [logical_code("has_weather", "has_weather_code"), *text_codes(train, "conditions", "conditions_code")]
    path = save_versioned(spark, M.fit(train, WITH_WEATHER, params, before=stages), root, "aggressiveness_with_weather", run_id=run_id)
    scored = load(spark, path).transform(rows).select(
        *TRIP_KEYS, LABEL, "split", "conditions", "conditions_code", F.col("prediction").cast("double"))
    scored = write_table(scored, work_path(spark, "scores_with_weather"))
    append_run_metrics(metrics_by_split(scored, LABEL, "prediction", run_id), f"{root}/aggressiveness_with_weather/_metrics")
    return scored


def train_text_target(rows: DataFrame, label: str, order: list[str], run_id: str = "text-1", model_root: str | None = None,
                      params: M.BoostParams | None = None, name: str = "text_target") -> DataFrame:
    """Fit and save a model of the text column ``label``; ``rows`` with code, prediction and predicted_label.

    ``rows`` has the ten features and ``split``.  The labels of the train rows are numbered from 0 by first appearance in ``order``;
    a label that they lack has a NULL code.  The codes are saved in the model's version, and the model itself
    turns a prediction into the label with the nearest code.
    """
    spark = rows.sparkSession
    train = rows.where(F.col("split") == "train")
    codes = encode_label_mapping(train, label, order).checkpoint(eager=True)
    labels = [r["label"] for r in codes.orderBy("code").collect()]
    coded = apply_label_mapping(rows, codes, label, "code").checkpoint(eager=True)
    model = M.fit(coded.where(F.col("split") == "train"), FEATURES, params, label="code", after=nearest_label(labels))
    path = save_versioned(spark, model, model_root or work_path(spark, "models"), name, run_id=run_id, label_mapping=codes)
    return load(spark, path).transform(coded).select(*rows.columns, "code", F.col("prediction").cast("double"), "predicted_label")


def with_start(trips: DataFrame, spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of trips with the time of their first paired sample, ``min_time``."""
    return trips.join(known_aggregates(spark, data_dir).select(*TRIP_KEYS, "min_time"), TRIP_KEYS)
