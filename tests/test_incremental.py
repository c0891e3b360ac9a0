import datetime as dt
import os

from pyspark.sql import functions as F

from tests.frames import assert_same_rows
from tripscore.operators.telemetry import trip_summary
from tripscore.plans import model as M
from tripscore.plans.registry import save_versioned
from tripscore.plans.tables import Sources
from tripscore.plans.training import training_frames
from tripscore.plans.upsert import SummaryStore, merge_window
from tripscore.streaming.requests_stream import responses, run_request_stream


def multiset(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_upsert_is_idempotent_and_records_windows(spark, sf001, tmp_path):
    src = Sources(spark, sf001)
    trip, drive = src.trip(), src.drive()
    store = SummaryStore(spark, str(tmp_path / "store"), src.accel(), buckets=8)
    t0, t1 = dt.datetime(2024, 2, 1), dt.datetime(2024, 3, 1)
    merge_window(store, trip, drive, None, t0)
    merge_window(store, trip, drive, t0, t1)
    first = multiset(store.summary())
    merge_window(store, trip, drive, t0, t1)
    assert multiset(store.summary()) == first
    received = F.col("received_at") <= F.lit(t1)
    expected = trip_summary(trip.where(received), drive.where(received), src.accel())
    assert_same_rows(store.summary(), expected.toPandas())
    assert store.windows().count() == 2


def _feed(df, folder, cut):
    """Write rows received before ``cut`` and after it as separate files (made-up arrival split)."""
    early, late = df.where(F.col("received_at") < F.lit(cut)), df.where(F.col("received_at") >= F.lit(cut))
    early.coalesce(1).write.parquet(f"{folder}/0001")
    return late


def test_request_stream_answers_each_request_once(spark, sf0001, tmp_path):
    table, split = training_frames(spark, sf0001)
    model = M.fit(split.where(F.col("split") == "train"), params=M.BoostParams(rounds=5, learning_rate=0.3))
    path = save_versioned(spark, model, str(tmp_path / "models"), "m")
    requests = Sources(spark, sf0001).score_requests()
    base = str(tmp_path)
    requests.coalesce(1).write.parquet(f"{base}/feed/0001")
    run_request_stream(spark, f"{base}/feed/*", path, f"{base}/out", f"{base}/ckpt")
    # The same requests delivered again in a later file are not answered twice.
    requests.coalesce(1).write.parquet(f"{base}/feed/0002")
    run_request_stream(spark, f"{base}/feed/*", path, f"{base}/out", f"{base}/ckpt")
    got = responses(spark, f"{base}/out")
    assert got.count() == got.select("request_id").distinct().count()
    from tripscore.plans.jobs import answer_requests

    assert multiset(got) == multiset(answer_requests(model.pipeline, requests))
