"""Run a job from the command line.

    python -m tripscore list
    python -m tripscore trip_aggressiveness /data/telemetry --output /data/out/aggressiveness
    python -m tripscore training_job /data/telemetry --param run_id=2024-04-01 --param model_root=/models

Without ``--output`` the first rows are printed; with it the result is
written as Parquet.  ``--param name=value`` passes job parameters (numbers
are converted).  The session comes from ``spark-submit`` settings when run
that way, or a local one otherwise.
"""

from __future__ import annotations

import argparse
import inspect

from tripscore.plans import cleaning, jobs, upsert

JOBS = {
    "trip_summary": jobs.trip_summary_table,
    "trip_aggregates": jobs.trip_aggregates_table,
    "trip_aggressiveness": jobs.trip_aggressiveness_table,
    "approx_aggressiveness": jobs.approx_aggressiveness_table,
    "rate_quantiles": jobs.rate_quantiles,
    "trip_features": jobs.trip_features_table,
    "scoring_features": jobs.scoring_features_table,
    "stratified_split": jobs.stratified_split_table,
    "vehicle_aggressiveness": jobs.vehicle_aggressiveness,
    "telemetry_quality": jobs.telemetry_quality,
    "late_samples": jobs.late_sample_trips,
    "invalid_trip_ids": jobs.invalid_trip_id_table,
    "unpaired_samples": jobs.unpaired_sample_table,
    "trips_without_brake_counts": jobs.trips_without_brake_counts,
    "orphan_brake_counts": jobs.orphan_brake_count_table,
    "shared_trip_ids": jobs.shared_trip_id_table,
    "duplicate_station_hours": jobs.duplicate_station_hour_table,
    "clean_telemetry": cleaning.cleaned_telemetry,
    "sampled_brake_counts": cleaning.sampled_brake_counts,
    "parse_requests": jobs.parsed_requests,
    "rejected_requests": jobs.quarantined_requests,
    "training_job": jobs.training_run,
    "learning_curve": jobs.learning_curve_table,
    "early_stopping": jobs.early_stopping_table,
    "evaluate_model": jobs.saved_model_evaluation,
    "score_trips": jobs.scored_trips,
    "explain_scores": jobs.explained_scores,
    "score_requests": jobs.answered_requests,
    "summary_upsert": upsert.summary_upsert,
    "incremental_scores": upsert.incremental_scores,
}


def _value(job, name: str, text: str):
    """``text`` as the type that the job declares for the parameter; ids given as text stay text."""
    declared = inspect.signature(job).parameters
    if name not in declared:
        raise SystemExit(f"the job has no parameter '{name}'")
    kind = str(declared[name].annotation)
    return int(text) if "int" in kind else float(text) if "float" in kind else text


def main(argv: list[str] | None = None) -> None:
    """Parse the command line and run one job."""
    parser = argparse.ArgumentParser(prog="tripscore", description="Run a trip scoring job.")
    parser.add_argument("job", help="job name, or 'list'")
    parser.add_argument("data_dir", nargs="?", help="folder with trip, drive, accel, ... Parquet files")
    parser.add_argument("--output", help="write the result here as Parquet")
    parser.add_argument("--param", action="append", default=[], help="job parameter name=value")
    parser.add_argument("--master", default=None, help="Spark master when not run by spark-submit")
    args = parser.parse_args(argv)
    if args.job == "list":
        print("\n".join(sorted(JOBS)))
        return
    if args.job not in JOBS or not args.data_dir:
        parser.error(f"unknown job '{args.job}' or missing data_dir; try 'list'")
    from pyspark.sql import SparkSession

    from tripscore.session import build_session, configure

    active = SparkSession.getActiveSession()
    spark = active if active is not None else build_session(args.master or "local[*]")
    configure(spark)
    params = dict(p.split("=", 1) for p in args.param)
    result = JOBS[args.job](spark, args.data_dir, **{k: _value(JOBS[args.job], k, v) for k, v in params.items()})
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        result.show(20, truncate=False)


if __name__ == "__main__":
    main()
