"""Versioned model storage on shared storage.

Models live at ``root/name/version``.  A small Parquet registry table at
``root/name/_registry`` records each saved version with its run id, feature
order and missing-value rule; the next version is one past the highest
recorded, so a new save never touches earlier models.
"""

from __future__ import annotations

import datetime as _dt
import json

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripscore.sources.sinks import has_data
from tripscore.plans.model import MISSING_HIGH, MISSING_LOW, TrainedModel

REGISTRY_SCHEMA = ("version INT, model_path STRING, run_id STRING, features STRING, "
                   "missing_rule STRING, saved_at TIMESTAMP_NTZ")


class ModelNotFoundError(FileNotFoundError):
    """No loadable model at the given path."""


def _registry_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}/_registry"


def _next_version(spark: SparkSession, root: str, name: str) -> int:
    """One above the registered versions and above any folder that an unfinished save has left."""
    top = registry(spark, root, name).agg(F.max("version")).first()[0] if has_data(spark, _registry_path(root, name)) else None
    version = 1 if top is None else int(top) + 1
    while has_data(spark, f"{root.rstrip('/')}/{name}/{version}/metadata", "text"):
        version += 1
    return version


def save_versioned(spark: SparkSession, model: TrainedModel, root: str, name: str,
                   run_id: str | None = None, label_mapping: DataFrame | None = None) -> str:
    """Save ``model`` as the next version under ``root/name``; return its path.

    A text target's label mapping (label, code), when given, is stored in
    the same version folder so scoring decodes with the codes it was fitted
    with.
    """
    version = _next_version(spark, root, name)
    path = f"{root.rstrip('/')}/{name}/{version}"
    model.pipeline.write().save(path)
    if label_mapping is not None:
        label_mapping.select("label", "code").write.parquet(f"{path}/label_mapping")
    rule = f"feature == 0 or NULL or NaN is missing; slots {MISSING_LOW:g} and {MISSING_HIGH:g}"
    entry = spark.createDataFrame(
        [(version, path, run_id, json.dumps(model.features), rule, _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None))],
        REGISTRY_SCHEMA)
    entry.write.mode("append").parquet(_registry_path(root, name))
    return path


def load(spark: SparkSession, path: str) -> PipelineModel:
    """Load a saved pipeline; a path without a model raises ModelNotFoundError naming it."""
    try:
        return PipelineModel.read().session(spark).load(path)
    except Exception as exc:  # the reader's own error does not always name the path
        raise ModelNotFoundError(f"no saved model at '{path}'") from exc


def promote(spark: SparkSession, root: str, name: str, model_path: str) -> None:
    """Record ``model_path`` as the version under ``root/name`` that scoring loads from now on; earlier records stay."""
    promoted = f"{root.rstrip('/')}/{name}/_promoted"
    number = spark.read.parquet(promoted).agg(F.max("number")).first()[0] + 1 if has_data(spark, promoted) else 1
    entry = spark.createDataFrame([(number, model_path, _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None))],
                                  "number INT, model_path STRING, promoted_at TIMESTAMP_NTZ")
    entry.coalesce(1).write.mode("append").parquet(promoted)


def promoted_path(spark: SparkSession, root: str, name: str) -> str:
    """Path of the version that was promoted last."""
    promoted = f"{root.rstrip('/')}/{name}/_promoted"
    if not has_data(spark, promoted):
        raise ModelNotFoundError(f"no promoted model under '{root}/{name}'")
    return spark.read.parquet(promoted).agg(F.max_by("model_path", "number")).first()[0]


def load_label_mapping(spark: SparkSession, path: str) -> DataFrame:
    """The label mapping stored with the model at ``path``."""
    return spark.read.parquet(f"{path.rstrip('/')}/label_mapping")


def registry(spark: SparkSession, root: str, name: str):
    """The registry table of saved versions under ``root/name``."""
    return spark.read.schema(REGISTRY_SCHEMA).parquet(_registry_path(root, name))
