"""Jobs that keep results answer only for what they were asked, also without data or in a reused store."""

from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from metricwatch import jobs
from metricwatch.functions.timecols import bucket_start, utc_day
from metricwatch.plans import history

SLICES = [("feed", "view", "os", "iOS"), ("feed", "like", "os", "iOS")]


def at(text):
    return datetime.fromisoformat(text).replace(tzinfo=timezone.utc)


@pytest.fixture()
def tables(spark, tmp_path):
    def make(feed, slices=SLICES):
        """Made-up events: (time, action)."""
        events = [(at(t), 1, 1, a, "iOS", "Russia", "X", "ads") for t, a in feed]
        columns = "time timestamp, user_id long, post_id long, action string, os string, country string, city string, source string"
        spark.createDataFrame(events, columns).write.mode("overwrite").parquet(f"{tmp_path}/feed_actions.parquet")
        spark.createDataFrame([], columns.replace("post_id", "reciever_id").replace("action string, ", "")).write.mode("overwrite").parquet(
            f"{tmp_path}/message_actions.parquet")
        spark.createDataFrame(slices, "dataset string, metric string, dimension string, slice string").write.mode("overwrite").parquet(
            f"{tmp_path}/monitor_slices.parquet")
        spark.createDataFrame([("ctr", "log", None, None, None, None)], "dataset string, channel string, chat_ref string, mention string, "
                              "dashboard_caption string, dashboard_url string").write.mode("overwrite").parquet(f"{tmp_path}/alert_routes.parquet")
        return str(tmp_path)
    return make


def test_ctr_alert_is_delivered_once_when_yesterday_had_no_events(spark, tables, tmp_path):
    feed = []
    for day, likes in zip(range(5, 12), (2, 2, 2, 2, 2, 2, 9)):  # the last of these days, the 11th, stands out
        feed += [(f"2026-11-{day:02d}T10:00:00", "view")] * 10 + [(f"2026-11-{day:02d}T10:00:00", "like")] * likes
    folder, store = tables(feed), f"{tmp_path}/store"
    as_of = at("2026-11-13T09:00:00")
    assert jobs.ctr_alert(spark, folder, as_of).count() == 1
    assert [r.dataset for r in jobs.monitor_cycle(spark, folder, as_of, store).collect()] == ["feed"]
    assert jobs.monitor_cycle(spark, folder, as_of, store).count() == 0
    assert jobs.ctr_monitor(spark, folder, as_of).count() == 1


def test_a_reused_store_answers_for_the_asked_days(spark, tables, tmp_path):
    feed = [(f"2026-11-{d:02d}T10:{m:02d}:00", "view") for d in (10, 11, 12) for m in (0, 20, 40)]
    folder, store = tables(feed), f"{tmp_path}/store"
    for job in (jobs.alert_replay, jobs.daily_ctr_history):
        whole = job(spark, folder, "2026-11-10", "2026-11-12", store).count()
        assert 0 < job(spark, folder, "2026-11-11", "2026-11-11", store).count() < whole
        assert job(spark, folder, "2026-12-01", "2026-12-02", store).count() == 0
    assert jobs.feed_event_ingest(spark, folder, store_dir=store).count() == 9
    assert jobs.feed_event_ingest(spark, folder, valid_from=at("2026-11-12T00:00:00"), store_dir=store).count() == 3
    tables(feed[:3])
    assert jobs.daily_ctr_history(spark, folder, "2026-11-10", "2026-11-12", store).count() == 1


def test_ingest_replaces_exactly_its_time_range(spark, tables, tmp_path):
    store = f"{tmp_path}/store"
    feed = [(f"2026-11-{d:02d}T{h:02d}:00:00", "view") for d in (10, 11) for h in (6, 18)]
    ingest = lambda rows, *span: sorted(r.time.strftime("%d %H") for r in jobs.feed_event_ingest(spark, tables(rows), *map(at, span), store_dir=store).collect())
    month = ("2026-11-02T00:00:00", "2026-11-30T00:00:00")
    assert ingest(feed, *month) == ["10 06", "10 18", "11 06", "11 18"]
    # the 10th has lost its rows
    assert ingest(feed[2:], *month) == ["11 06", "11 18"]
    # only rows from noon to noon are replaced
    assert ingest(feed[:2], "2026-11-10T12:00:00", "2026-11-11T12:00:00") == ["10 18"]
    kept = spark.read.parquet(f"{store}/clean/feed_actions").where("time IS NOT NULL").collect()
    assert sorted(r.time.strftime("%d %H") for r in kept) == ["10 18", "11 18"]


def test_no_events(spark, tables, tmp_path):
    folder = tables([])
    assert jobs.series_bands(spark, folder, at("2026-11-12T00:05:00")).collect() == []
    assert jobs.feed_event_ingest(spark, folder).collect() == []


def test_quality_report_forgets_failures_that_are_gone(spark, tables, tmp_path):
    store = f"{tmp_path}/store"
    late = [("2027-11-10T10:00:00", "view"), ("2026-11-10T10:00:00", "view")]
    out_of_range = lambda rows: {r.rows for r in rows.collect() if r.check == "time_out_of_range" and r.table_name == "feed_actions"}
    assert out_of_range(jobs.event_quality_report(spark, tables(late), store_dir=store)) == {1}
    clean = jobs.event_quality_report(spark, tables(late[1:]), store_dir=store)
    assert out_of_range(clean) == {0} and clean.count() > 10


def test_far_future_times_round_down(spark):
    row = spark.sql("SELECT timestamp'2500-01-01 00:14:59.999999Z' AS a, timestamp'2500-01-01 23:59:59.999999Z' AS b")
    got = row.select(F.unix_micros(bucket_start("a")) - F.unix_micros(F.lit(at("2500-01-01T00:00:00"))), utc_day("b").cast("string")).first()
    assert tuple(got) == (0, "2500-01-01")


def test_a_day_ago_is_24_hours_across_a_clock_change(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Europe/Berlin")
    try:
        points = spark.createDataFrame([("feed", "view", "os", "iOS", at(f"2026-10-{d}T12:00:00"), v) for d, v in ((24, 4.0), (25, 2.0))],
                                       "dataset string, metric string, dimension string, slice string, bucket timestamp, value double")
        got = history.day_ago_deviation(points, "2026-10-25", "2026-10-25").collect()
        assert [r.day_ago_value for r in got] == [4.0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
