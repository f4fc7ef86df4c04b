"""Streams equal batch on closed buckets, also after a restart."""

from datetime import date, timedelta
from pathlib import Path

import pytest

from metricwatch.config import VALID_TO
from metricwatch.plans import history
from metricwatch.plans.store import MonitorStore
from metricwatch.sources.tables import SCHEMAS, Tables
from metricwatch.streaming import alert_stream, series_stream
from metricwatch.streaming import jobs as sjobs
from tests.helpers import normalized


@pytest.fixture(scope="module")
def clock_dir(spark, tmp_path_factory):
    d = str(tmp_path_factory.mktemp("clock") / "ticks")
    spark.createDataFrame([(VALID_TO + timedelta(days=4, minutes=15),)], "time timestamp").write.parquet(d)
    return d


def test_stream_series_equals_history_and_restarts(spark, sf0001, clock_dir, tmp_path):
    store = str(tmp_path / "s")
    got = sjobs.stream_metric_series(spark, sf0001, store_dir=store, clock_dir=clock_dir).collect()
    t = Tables(spark, sf0001)
    want = history.series_history(t.feed, t.message, t.slices, "2026-11-02", "2026-11-29").collect()
    assert normalized(got) == normalized(want)
    again = sjobs.stream_metric_series(spark, sf0001, store_dir=store, clock_dir=clock_dir).collect()
    assert len(again) == len(got)


def test_stream_without_clock_holds_back_open_windows(spark, sf0001, tmp_path):
    got = sjobs.stream_daily_ctr(spark, sf0001, store_dir=str(tmp_path / "c")).collect()
    assert 0 < len(got) < 28


def test_stream_daily_ctr(spark, sf0001, clock_dir, tmp_path):
    got = sjobs.stream_daily_ctr(spark, sf0001, store_dir=str(tmp_path / "c"), clock_dir=clock_dir).collect()
    want = history.daily_ctr_range(Tables(spark, sf0001).feed, "2026-11-02", "2026-11-29").collect()
    assert normalized(got) == normalized(want)


def test_stream_alerts_equal_replay(spark, sf0001, clock_dir, tmp_path):
    store = str(tmp_path / "a")
    got = sjobs.stream_alerts(spark, sf0001, store_dir=store, clock_dir=clock_dir).collect()
    t = Tables(spark, sf0001)
    want = history.alert_replay(t.feed, t.message, t.slices, "2026-11-02", "2026-11-29", with_ctr=False).collect()
    assert normalized(got) == normalized(want)
    outbox = spark.read.parquet(f"{store}/outbox")
    assert outbox.count() == 3 * sum(r.is_alert for r in want)

    # compacting leaves one file per day and the same rows
    days = [date(2026, 11, 5), date(2026, 11, 6)]
    before_outbox = normalized(outbox.collect())
    alert_stream.compact_stream_store(spark, MonitorStore(spark, store), days)
    for table in ("series_history", "stream_verdicts", "outbox"):
        for d in days:
            assert len(list(Path(store, table, f"day={d}").glob("*.parquet"))) == 1
    assert normalized(alert_stream.stream_verdicts(spark, MonitorStore(spark, store)).collect()) == normalized(want)
    assert normalized(spark.read.parquet(f"{store}/outbox").collect()) == before_outbox


def test_stream_approx_users(spark, sf0001, clock_dir, tmp_path):
    got = sjobs.stream_approx_active_users(spark, sf0001, store_dir=str(tmp_path / "u"), clock_dir=clock_dir)
    t = Tables(spark, sf0001)
    exact = {(r.dimension, r.slice, r.bucket): r.value for r in
             history.series_history(t.feed, t.message, t.slices, "2026-11-02", "2026-11-29")
             .where("dataset = 'feed' and metric = 'user'").collect()}
    rows = got.collect()
    assert len(rows) == len(exact)
    for r in rows:
        e = exact[(r.dimension, r.slice, r.bucket)]
        assert abs(r.users_approx - e) <= (0.05 * e if e >= 100 else 5)


def test_the_state_of_distinct_users_is_not_a_row_for_each(spark, tmp_path):
    feed, clock = str(tmp_path / "feed"), str(tmp_path / "ticks")
    spark.range(5000).selectExpr("timestamp'2026-11-10 00:05:00' time", "id user_id", "id post_id", "'view' action", "'iOS' os",
                                 "'Russia' country", "'' city", "'ads' source").write.parquet(feed)
    spark.createDataFrame([(VALID_TO,)], "time timestamp").write.parquet(clock)
    slices = spark.createDataFrame([("feed", "user", "os", "iOS")], SCHEMAS["monitor_slices"])
    stream = lambda path, schema: spark.readStream.schema(schema).parquet(path)
    points = series_stream.feed_stream_series(stream(feed, SCHEMAS["feed_actions"]), slices, clock=stream(clock, "time timestamp"))
    query = series_stream.write_append(points, str(tmp_path / "points"), str(tmp_path / "checkpoint"))
    query.awaitTermination()
    assert [r.value for r in spark.read.parquet(str(tmp_path / "points")).collect()] == [5000]
    assert max(op["numRowsUpdated"] for p in query.recentProgress for op in p["stateOperators"]) <= series_stream.USER_SHARES


def test_an_event_enters_one_set_of_users_for_all_its_slices(spark, tmp_path):
    feed, clock = str(tmp_path / "feed"), str(tmp_path / "ticks")
    # every user comes twice, from two systems, and a row without a user counts for nobody
    spark.range(4001).selectExpr("timestamp'2026-11-10 00:05:00' time", "if(id = 4000, null, id % 2000) user_id", "id post_id", "'like' action",
                                 "if(id < 2000, 'iOS', 'Android') os", "'Russia' country", "'' city", "'ads' source").write.parquet(feed)
    spark.createDataFrame([(VALID_TO,)], "time timestamp").write.parquet(clock)
    slices = spark.createDataFrame([("feed", metric, *pair) for metric in ("user", "like") for pair in
                                    (("os", "iOS"), ("country", "Russia"), ("source", "ads"))], SCHEMAS["monitor_slices"])
    stream = lambda path, schema: spark.readStream.schema(schema).parquet(path)
    points = series_stream.feed_stream_series(stream(feed, SCHEMAS["feed_actions"]), slices, clock=stream(clock, "time timestamp"))
    query = series_stream.write_append(points, str(tmp_path / "points"), str(tmp_path / "checkpoint"))
    query.awaitTermination()
    got = {(r.metric, r.slice): r.value for r in spark.read.parquet(str(tmp_path / "points")).collect()}
    assert got == {("user", "iOS"): 2000, ("user", "Russia"): 2000, ("user", "ads"): 2000,
                   ("like", "iOS"): 2000, ("like", "Russia"): 4000, ("like", "ads"): 4000}
    assert max(op["numRowsUpdated"] for p in query.recentProgress for op in p["stateOperators"]) <= series_stream.USER_SHARES
