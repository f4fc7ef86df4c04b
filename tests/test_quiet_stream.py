"""Alarms for silent series, also across a stop of the stream."""

from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from metricwatch.config import VALID_TO
from metricwatch.plans.store import MonitorStore
from metricwatch.session import STATE_PROVIDER
from metricwatch.sources.tables import SCHEMAS, read_table
from metricwatch.sqlref import reference_sql
from metricwatch.streaming import jobs
from tests.helpers import normalized
from tests.test_reference_sql import duck


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_a_stopped_stream_goes_on_without_gaps_or_repeats(spark, data_dir, tmp_path, folder):
    source, tables, store, clock = str(data_dir / folder), str(tmp_path / "t"), str(tmp_path / "s"), str(tmp_path / "clock")
    spark.createDataFrame([], "time timestamp").write.parquet(clock)
    for name in ("monitor_slices", "alert_routes"):
        read_table(spark, source, name).write.parquet(f"{tables}/{name}.parquet")

    def arrive(condition):
        for name in ("feed_actions", "message_actions"):
            read_table(spark, source, name).where(condition).coalesce(1).write.mode("append").parquet(f"{tables}/{name}.parquet")

    run = lambda: jobs.stream_quiet_series(spark, tables, store_dir=store, clock_dir=clock).collect()
    arrive(F.col("time") < "2026-11-14T10:07:00")
    first = run()
    arrive(F.col("time") >= "2026-11-14T10:07:00")
    spark.createDataFrame([(VALID_TO + timedelta(days=4, minutes=15),)], "time timestamp").write.mode("append").parquet(clock)
    got = run()
    assert 0 < len(first) < len(got)
    assert normalized(got) == normalized(duck(source).execute(reference_sql("streaming/stream_quiet_series.sql")).fetchall())
    assert normalized(run()) == normalized(got)
    records = MonitorStore(spark, store).outbox().collect()
    assert {(r.dataset, r.metric, r.dimension, r.slice, r.bucket) for r in records} == {r[:5] for r in got}
    assert len(records) == len(got) and {r.channel for r in records} == {"chat"}


def _silent_tables(spark, tables):
    rows = {"monitor_slices": [("feed", "user", "os", "iOS")], "alert_routes": [("feed", "chat", "room", None, None, None)]}
    for name in ("feed_actions", "message_actions", "monitor_slices", "alert_routes"):
        spark.createDataFrame(rows.get(name, []), SCHEMAS[name]).write.parquet(f"{tables}/{name}.parquet")
    spark.createDataFrame([(VALID_TO + timedelta(days=5),)], "time timestamp").write.parquet(f"{tables}/clock")


def test_a_series_without_events_is_one_silence(spark, tmp_path):
    tables = str(tmp_path)
    _silent_tables(spark, tables)
    got = jobs.stream_quiet_series(spark, tables, clock_dir=f"{tables}/clock", quiet=8).collect()
    assert [(r.slice, r.silent_from.day, r.alarm_at.hour, r.last_value) for r in got] == [("iOS", 2, 2, None)]


def test_alarms_work_in_a_session_with_the_default_state_store(spark, tmp_path):
    tables, provider = str(tmp_path), spark.conf.get(STATE_PROVIDER)
    default = "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"
    _silent_tables(spark, tables)
    spark.conf.set(STATE_PROVIDER, default)
    try:
        assert jobs.stream_quiet_series(spark, tables, clock_dir=f"{tables}/clock").count() == 1
        assert spark.conf.get(STATE_PROVIDER) == default
    finally:
        spark.conf.set(STATE_PROVIDER, provider)
