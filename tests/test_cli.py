from tripscore.__main__ import main


def test_cli_writes_job_output(spark, sf0001, tmp_path):
    out = str(tmp_path / "quality")
    main(["telemetry_quality", sf0001, "--output", out])
    rows = {r["table_name"]: r["rows"] for r in spark.read.parquet(out).collect()}
    assert set(rows) == {"trip", "drive", "accel"} and rows["trip"] > 0


def test_cli_passes_parameters(spark, sf0001, tmp_path, capsys):
    main(["late_samples", sf0001, "--param", "lateness_seconds=86400"])
    assert "late_rows" in capsys.readouterr().out


def test_cli_lists_jobs(capsys):
    main(["list"])
    assert "trip_aggressiveness" in capsys.readouterr().out.split()
