"""The command line runs any job by name."""

from metricwatch.__main__ import job_table, main


def test_every_job_is_reachable():
    names = set(job_table())
    assert {"monitor_cycle", "alert_replay", "stream_alerts", "feed_scan", "event_quality_report"} <= names
    assert len(names) >= 60 and not any(n.startswith("_") for n in names)


def test_runs_a_job_to_parquet(spark, sf0001, tmp_path):
    out = str(tmp_path / "daily")
    assert main(["daily_ctr", "--tables", sf0001, "--as-of", "2026-11-12T17:20:00", "--output", out]) == 0
    assert spark.read.parquet(out).count() == 8
