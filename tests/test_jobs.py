"""Laws of the jobs whose output is not fixed exactly, on the sf0.01 tables."""

import pandas as pd
from pyspark.sql import functions as F

from tripscore.plans import jobs


def test_approx_buckets_within_one_of_exact(spark, sf001):
    exact = jobs.trip_aggressiveness_table(spark, sf001).toPandas()
    approx = jobs.approx_aggressiveness_table(spark, sf001).toPandas()
    assert len(exact) == len(approx)
    for b in ("bucket10", "bucket3"):
        e = exact.groupby(["vehicle_id", "trip_id"])[b].apply(lambda s: sorted(s.fillna(-1)))
        a = approx.groupby(["vehicle_id", "trip_id"])[b].apply(lambda s: sorted(s.fillna(-1)))
        for k in e.index:
            assert all(abs(x - y) <= 1 and ((x == -1) == (y == -1)) for x, y in zip(e[k], a[k]))
    for rate, b in (("rate10", "bucket10"), ("rate3", "bucket3")):
        ordered = approx.dropna(subset=[rate]).sort_values([rate, "vehicle_id", "trip_id"])
        assert ordered[b].is_monotonic_increasing


def test_rate_quantiles_rank_bound(spark, sf001):
    q = jobs.rate_quantiles(spark, sf001).toPandas()
    assert len(q) == 198
    exact = jobs.trip_aggressiveness_table(spark, sf001).toPandas()
    for rate in ("rate10", "rate3"):
        values = exact[rate].dropna().sort_values().reset_index(drop=True)
        n = len(values)
        part = q[q["rate"] == rate].sort_values("pct")
        assert part["value"].is_monotonic_increasing
        for pct, v in zip(part["pct"], part["value"]):
            lo, hi = int((pct / 100 - 0.01) * n) - 1, int((pct / 100 + 0.01) * n) + 1
            ranks = values.index[values == v] + 1
            assert ((ranks >= lo) & (ranks <= hi)).any()


def test_split_counts_do_not_depend_on_seed(spark, sf001):
    a = jobs.split_count_table(spark, sf001).toPandas().sort_values(["stratum", "split"]).reset_index(drop=True)
    from tripscore.operators.splits import split_counts, stratified_split
    from tripscore.plans.training import training_frames

    table, _ = training_frames(spark, sf001)
    b = split_counts(stratified_split(table, seed=99)).toPandas().sort_values(["stratum", "split"]).reset_index(drop=True)
    pd.testing.assert_frame_equal(a, b)


def test_sql_form_with_bound_filters(spark, sf001):
    summary = jobs.trip_summary_table(spark, sf001)
    v, t = jobs.first_summary_key(spark, sf001)
    both = jobs.trip_summary_from_sql(spark, sf001, vehicle_id=v, trip_id=t).collect()
    assert both and all(r["vehicle_id"] == v and r["trip_id"] == t for r in both)
    assert len(both) == summary.where((F.col("vehicle_id") == v) & (F.col("trip_id") == t)).count()
    by_vehicle = jobs.trip_summary_from_sql(spark, sf001, vehicle_id=4821907).count()
    assert by_vehicle == jobs.vehicle_summary(spark, sf001).count()


def test_unknown_ids_give_empty_results_with_schema(spark, sf001):
    none = jobs.trip_id_summary(spark, sf001, trip_id="x' OR '1'='1")
    assert none.count() == 0 and "ft_sum_hard_brakes_3_flg_val" in none.columns
    assert jobs.vehicle_summary(spark, sf001, vehicle_id=1).count() == 0


def test_stratified_split_covers_labelled_rows(spark, sf001):
    split = jobs.stratified_split_table(spark, sf001)
    table = jobs.trip_features_table(spark, sf001)
    assert split.count() == table.where(F.col("aggressiveness_score").isNotNull()).count()
    parts = [jobs.split_rows(spark, sf001, s).count() for s in ("train", "valid", "test")]
    assert sum(parts) == split.count()


def test_request_features_by_hand(spark, sf001):
    parsed = jobs.parsed_requests(spark, sf001).toPandas()
    feats = jobs.request_features_table(spark, sf001).toPandas().set_index(["request_id", "pos"])
    assert len(feats) == len(parsed)
    for rec in parsed.to_dict("records"):
        row = feats.loc[(rec["request_id"], rec["pos"])]
        lo, hi, count = rec["min_time"], rec["max_time"], rec["ft_sum_hard_brakes_10_flg_val"]
        hours = None if pd.isna(lo) or pd.isna(hi) else (hi - lo).total_seconds() / 3600
        rate = count / hours if hours and hours > 0 and not pd.isna(count) else None
        rate = None if rate == 0 else rate
        got = row["ft_sum_hard_brakes_10_flg_val"]
        assert (rate is None and pd.isna(got)) or abs(got - rate) <= 1e-9 * max(1.0, abs(rate))
        for c in ("max_velocity", "avg_velocity", "max_iat", "min_iat"):
            v = rec[c]
            want = None if pd.isna(v) or v == 0 else v
            assert (want is None and pd.isna(row[c])) or row[c] == want


def test_audits_read_each_sample_table_once(spark, sf0001, tmp_path, monkeypatch):
    counted = jobs.invalid_trip_id_table(spark, sf0001, quarantine_path=str(tmp_path / "ids"))
    assert counted.inputFiles() and all(str(tmp_path) in file for file in counted.inputFiles())  # not the samples again
    written = []
    monkeypatch.setattr(jobs, "write_table", lambda df, path: written.append(df) or df)
    jobs.orphan_brake_count_table(spark, sf0001)
    assert {file.rsplit("/", 1)[-1] for file in written[0].inputFiles()} == {"accel.parquet"}  # trips come from the checkpoint


def test_scoring_pairs_the_samples_only_once(spark, sf001, tmp_path, monkeypatch):
    """Trips are scored from the aggregates that training has stored, with the same result as from the samples."""
    from tripscore.plans import model as M, training
    from tripscore.plans.registry import save_versioned

    model = training.fitted_model(spark, sf001, params=M.BoostParams(rounds=2))
    path = save_versioned(spark, model, str(tmp_path / "models"), "m")
    rows = lambda df: sorted(map(tuple, df.collect()))
    with monkeypatch.context() as patched:
        patched.setattr(training, "trip_aggregates", None)
        patched.setattr(jobs, "trip_summary", None)
        stored = [rows(jobs.scored_trips(spark, sf001, path)), rows(jobs.scored_vehicle_trips(spark, sf001, path)),
                  rows(jobs.scored_single_trip(spark, sf001, path))]
    monkeypatch.setattr(training, "_AGGREGATES", {})
    assert stored == [rows(jobs.scored_trips(spark, sf001, path)), rows(jobs.scored_vehicle_trips(spark, sf001, path)),
                      rows(jobs.scored_single_trip(spark, sf001, path))]
    assert len(stored[0]) > len(stored[1]) > 0 and len(stored[2]) > 0
