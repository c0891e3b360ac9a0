"""Trip summaries maintained from speed and engine sample streams.

Both sample streams are read from file sources and unioned into one stream
of tagged samples.  Each micro-batch is merged into a ``SummaryStore``:
its samples are appended to the bucketed sample store under the batch id,
and the trips it touches are recomputed from their buckets and replaced in
the summary table.  No watermark is used, because a sample must update its
trip however late it arrives; the sample store, not streaming state, holds
the partners a late sample pairs with.  Re-running a batch after a failure
rewrites the same partitions, so a restart from the checkpoint neither
loses nor double counts samples.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripscore.plans.upsert import DEFAULT_BUCKETS, SummaryStore
from tripscore.schemas import DRIVE_SCHEMA, ENGINE_COLUMNS, SAMPLE_KEYS, TRIP_SCHEMA


def _tagged(df: DataFrame, side: str) -> DataFrame:
    null_d = F.lit(None).cast("double")
    if side == "trip":
        values = [F.col("velocity")] + [null_d.alias(c) for c in ENGINE_COLUMNS]
    else:
        values = [null_d.alias("velocity")] + [F.col(c) for c in ENGINE_COLUMNS]
    return df.select(F.lit(side).alias("side"), *SAMPLE_KEYS, *values, "received_at")


def run_summary_stream(spark: SparkSession, trip_dir: str, drive_dir: str, accel: DataFrame,
                       table_path: str, checkpoint_location: str, files_per_batch: int | None = None,
                       buckets: int = DEFAULT_BUCKETS, available_now: bool = True) -> SummaryStore:
    """Consume the sample files under ``trip_dir`` and ``drive_dir`` into the store.

    With ``available_now`` the query processes everything present and stops;
    otherwise it keeps running and the caller owns the returned query via
    ``spark.streams``.
    """
    def reader(schema):
        r = spark.readStream.schema(schema)
        if files_per_batch:
            r = r.option("maxFilesPerTrigger", files_per_batch)
        return r

    trip = _tagged(reader(TRIP_SCHEMA).parquet(trip_dir), "trip")
    drive = _tagged(reader(DRIVE_SCHEMA).parquet(drive_dir), "drive")
    store = SummaryStore(spark, table_path, accel, buckets)

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        rows = batch.persist()
        trip_rows = rows.where(F.col("side") == "trip").select(*TRIP_SCHEMA.fieldNames())
        drive_rows = rows.where(F.col("side") == "drive").select(*DRIVE_SCHEMA.fieldNames())
        store.merge(trip_rows, drive_rows, f"stream-{batch_id:09d}")
        rows.unpersist()

    writer = (trip.unionByName(drive).writeStream
              .foreachBatch(merge_batch)
              .option("checkpointLocation", checkpoint_location))
    writer = writer.trigger(availableNow=True) if available_now else writer
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return store
