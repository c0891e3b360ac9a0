"""Answering scoring requests as they arrive.

Requests are read from a file stream and de-duplicated on request_id with
streaming state, so a request delivered again in a later batch is answered
once; that set of answered ids is the only state kept.  Each micro-batch is
parsed, scored with a model loaded once when the query starts, and written
under its batch id (responses and rejects separately), so a batch re-run
after a restart replaces its own output instead of adding to it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripscore.plans.jobs import answer_classified
from tripscore.plans.registry import load
from tripscore.schemas import SCORE_REQUESTS_SCHEMA
from tripscore.sources.requests import classify_requests
from tripscore.sources.sinks import replace_partitions

RESPONSE_SCHEMA = "request_id BIGINT, n_records INT, response STRING"


def run_request_stream(spark: SparkSession, source_dir: str, model_path: str, output_path: str,
                       checkpoint_location: str, files_per_batch: int | None = None,
                       available_now: bool = True) -> None:
    """Answer the requests arriving under ``source_dir`` until none are left."""
    model = load(spark, model_path)
    reader = spark.readStream.schema(SCORE_REQUESTS_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    requests = reader.parquet(source_dir).dropDuplicates(["request_id"])
    out = output_path.rstrip("/")

    def answer_batch(batch: DataFrame, batch_id: int) -> None:
        classified = classify_requests(batch).persist()
        tag = F.lit(int(batch_id)).cast("long").alias("batch")
        replace_partitions(answer_classified(model, classified).select("*", tag), f"{out}/responses", ["batch"])
        rejects = (classified.where(F.col("_records").isNull())
                             .select("request_id", "received_at", "payload", "reason", tag))
        replace_partitions(rejects, f"{out}/rejected", ["batch"])
        classified.unpersist()

    writer = (requests.writeStream.foreachBatch(answer_batch)
              .option("checkpointLocation", checkpoint_location))
    writer = writer.trigger(availableNow=True) if available_now else writer
    query = writer.start()
    if available_now:
        query.awaitTermination()


def responses(spark: SparkSession, output_path: str) -> DataFrame:
    """All responses written by the request stream."""
    return spark.read.schema(RESPONSE_SCHEMA + ", batch BIGINT").parquet(
        f"{output_path.rstrip('/')}/responses").select("request_id", "n_records", "response")


def rejects(spark: SparkSession, output_path: str) -> DataFrame:
    """All rejected requests written by the request stream."""
    return spark.read.parquet(f"{output_path.rstrip('/')}/rejected").drop("batch")
