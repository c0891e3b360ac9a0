"""Keeping the trip summary (and trip scores) current as late samples arrive.

Layout under one table folder:

* ``samples/trip`` and ``samples/drive``: every sample merged so far,
  partitioned by ``bucket`` (a hash of vehicle and trip) and ``batch`` (the
  received_at window or stream batch that brought it);
* ``summary``: the trip summary, partitioned by ``bucket``;
* ``windows``: one row per processed window.

A merge writes the window's samples with dynamic partition overwrite keyed by
(bucket, batch), so re-running a window rewrites the same partitions.  The
trips that received samples are recomputed from their buckets of the store
only (partition pruning), which pairs a late sample with partners merged
long before, and their summary rows replace the old ones in the affected
bucket partitions.  Adding samples can only add pairs, so a trip already in
the summary never drops out of it.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripscore.operators.telemetry import trip_summary
from tripscore.plans.registry import load
from tripscore.operators.features import scoring_features
from tripscore.plans.tables import Sources
from tripscore.schemas import DRIVE_SCHEMA, SUMMARY_COLUMNS, TRIP_KEYS, TRIP_SCHEMA
from tripscore.session import work_path
from tripscore.sources.sinks import has_data, replace_partitions

DEFAULT_BUCKETS = 64


def bucket_of(buckets: int):
    """Hash bucket of (vehicle_id, trip_id) among ``buckets``."""
    return F.pmod(F.xxhash64(F.col("vehicle_id"), F.col("trip_id")), F.lit(buckets)).cast("int")


class SummaryStore:
    """A trip summary table with its sample store, merged window by window."""

    def __init__(self, spark: SparkSession, path: str, accel: DataFrame, buckets: int = DEFAULT_BUCKETS):
        self.spark = spark
        self.path = path.rstrip("/")
        self.accel = accel
        self.buckets = buckets

    # paths
    def _samples(self, side: str) -> str:
        return f"{self.path}/samples/{side}"

    @property
    def summary_path(self) -> str:
        return f"{self.path}/summary"

    @property
    def windows_path(self) -> str:
        return f"{self.path}/windows"

    def _exists(self, path: str) -> bool:
        return has_data(self.spark, path)

    def summary(self) -> DataFrame:
        if not self._exists(self.summary_path):
            return self.spark.createDataFrame([], trip_summary_schema(self.spark, self.accel))
        return self.spark.read.parquet(self.summary_path).select(*SUMMARY_COLUMNS)

    def merge(self, trip: DataFrame, drive: DataFrame, batch: str,
              window: tuple[_dt.datetime | None, _dt.datetime | None] = (None, None)) -> DataFrame:
        """Merge new samples; returns the recomputed summary rows of changed trips."""
        b = bucket_of(self.buckets)
        new_trip = trip.where(F.col("trip_id").isNotNull()).withColumn("bucket", b).withColumn("batch", F.lit(batch))
        new_drive = drive.where(F.col("trip_id").isNotNull()).withColumn("bucket", b).withColumn("batch", F.lit(batch))
        replace_partitions(new_trip, self._samples("trip"), ["bucket", "batch"])
        replace_partitions(new_drive, self._samples("drive"), ["bucket", "batch"])

        stored_trip, stored_drive = (
            self.spark.read.parquet(self._samples(side)) if self._exists(self._samples(side))
            else self.spark.createDataFrame([], schema).withColumn("bucket", F.lit(0)).withColumn("batch", F.lit(""))
            for side, schema in (("trip", TRIP_SCHEMA), ("drive", DRIVE_SCHEMA)))
        this_batch = F.col("batch") == F.lit(batch)
        changed = (stored_trip.where(this_batch).select(*TRIP_KEYS, "bucket")
                   .unionByName(stored_drive.where(this_batch).select(*TRIP_KEYS, "bucket"))
                   .distinct()).checkpoint(eager=True)
        touched = [r["bucket"] for r in changed.select("bucket").distinct().collect()]  # at most `buckets` values
        if not touched:
            self._record(batch, window)
            return self.spark.createDataFrame([], self.summary().schema)

        in_touched = F.col("bucket").isin(touched)
        keys = changed.select(*TRIP_KEYS)
        trip_rows = stored_trip.where(in_touched).join(keys, TRIP_KEYS, "left_semi").select(*TRIP_SCHEMA.fieldNames())
        drive_rows = stored_drive.where(in_touched).join(keys, TRIP_KEYS, "left_semi").select(*DRIVE_SCHEMA.fieldNames())
        fresh = trip_summary(trip_rows, drive_rows, self.accel).checkpoint(eager=True)

        kept = (self.spark.read.parquet(self.summary_path).where(in_touched)
                .join(keys, TRIP_KEYS, "left_anti").select(*SUMMARY_COLUMNS)
                if self._exists(self.summary_path) else fresh.limit(0))
        content = kept.unionByName(fresh).withColumn("bucket", b).checkpoint(eager=True)
        replace_partitions(content, self.summary_path, ["bucket"])
        self._record(batch, window)
        return fresh

    def _record(self, batch: str, window) -> None:
        row = self.spark.createDataFrame(
            [(batch, window[0], window[1], _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None))],
            "batch STRING, received_after TIMESTAMP_NTZ, received_until TIMESTAMP_NTZ, processed_at TIMESTAMP_NTZ")
        replace_partitions(row, self.windows_path, ["batch"])

    def windows(self) -> DataFrame:
        return self.spark.read.parquet(self.windows_path)


def trip_summary_schema(spark: SparkSession, accel: DataFrame):
    """Schema of the trip summary for the given brake-count table."""
    empty = spark.createDataFrame([], TRIP_SCHEMA)
    empty_drive = spark.createDataFrame([], DRIVE_SCHEMA)
    return trip_summary(empty, empty_drive, accel.limit(0)).schema


def window_rows(df: DataFrame, after: _dt.datetime | None, until: _dt.datetime | None) -> DataFrame:
    """Rows received in (after, until]; an open end is unbounded."""
    cond = F.lit(True)
    if after is not None:
        cond = cond & (F.col("received_at") > F.lit(after).cast("timestamp_ntz"))
    if until is not None:
        cond = cond & (F.col("received_at") <= F.lit(until).cast("timestamp_ntz"))
    return df.where(cond)


def _batch_id(after, until) -> str:
    def fmt(t):
        return "start" if t is None else t.strftime("%Y%m%dT%H%M%S%f")
    return f"{fmt(after)}--{fmt(until)}"


def merge_window(store: SummaryStore, trip: DataFrame, drive: DataFrame,
                 after: _dt.datetime | None, until: _dt.datetime | None) -> DataFrame:
    """Merge the samples received in (after, until] into the store."""
    return store.merge(window_rows(trip, after, until), window_rows(drive, after, until),
                       _batch_id(after, until), (after, until))


def latest_received(trip: DataFrame, drive: DataFrame) -> _dt.datetime:
    """The latest received_at of the speed and engine samples."""
    row = trip.select("received_at").unionByName(drive.select("received_at")).agg(F.max("received_at")).first()
    return row[0]


def summary_upsert(spark: SparkSession, data_dir: str, cutoff: _dt.datetime | None = None,
                   until: _dt.datetime | None = None, table_path: str | None = None,
                   buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Build the summary from samples received by ``cutoff``, then merge up to ``until``."""
    src = Sources(spark, data_dir)
    trip, drive = src.trip(), src.drive()
    t0 = cutoff or _dt.datetime(2024, 3, 1)
    t1 = until or latest_received(trip, drive)
    store = SummaryStore(spark, table_path or work_path(spark, "summary_store"), src.accel(), buckets)
    merge_window(store, trip, drive, None, t0)
    merge_window(store, trip, drive, t0, t1)
    return store.summary()


class ScoreStore:
    """A table of trip predictions keyed by (vehicle_id, trip_id), by bucket."""

    def __init__(self, spark: SparkSession, path: str, model: PipelineModel, buckets: int = DEFAULT_BUCKETS):
        self.spark, self.path, self.model, self.buckets = spark, path.rstrip("/"), model, buckets

    def upsert(self, changed_summary: DataFrame) -> None:
        """Re-score changed trips and replace their rows in their buckets."""
        b = bucket_of(self.buckets)
        feats = scoring_features(changed_summary).withColumn("bucket", b)
        stage = f"{self.path}-staging/{uuid.uuid4().hex}"
        (self.model.transform(feats)
             .select(*TRIP_KEYS, F.col("prediction").cast("double"), "bucket")
             .write.parquet(stage))
        fresh = self.spark.read.parquet(stage)
        touched = [r["bucket"] for r in fresh.select("bucket").distinct().collect()]  # at most `buckets`
        if not touched:
            return
        keys = fresh.select(*TRIP_KEYS).distinct()
        old = fresh.limit(0)
        if has_data(self.spark, self.path):
            old = (self.spark.read.parquet(self.path).where(F.col("bucket").isin(touched))
                   .join(keys, TRIP_KEYS, "left_anti"))
        content = old.select(*fresh.columns).unionByName(fresh).checkpoint(eager=True)
        replace_partitions(content, self.path, ["bucket"])

    def scores(self) -> DataFrame:
        return self.spark.read.parquet(self.path).select(*TRIP_KEYS, "prediction")


def incremental_scores(spark: SparkSession, data_dir: str, model_path: str | None = None,
                       cutoff: _dt.datetime | None = None, until: _dt.datetime | None = None,
                       buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Summary and scores built up to ``cutoff``, then only changed trips re-scored."""
    from tripscore.plans.jobs import shared_model_path

    model = load(spark, model_path or shared_model_path(spark, data_dir))
    src = Sources(spark, data_dir)
    trip, drive = src.trip(), src.drive()
    t0 = cutoff or _dt.datetime(2024, 3, 1)
    t1 = until or latest_received(trip, drive)
    base = work_path(spark, "score_store")
    store = SummaryStore(spark, f"{base}/summary_store", src.accel(), buckets)
    scores = ScoreStore(spark, f"{base}/scores", model, buckets)
    scores.upsert(merge_window(store, trip, drive, None, t0))
    scores.upsert(merge_window(store, trip, drive, t0, t1))
    return scores.scores()
