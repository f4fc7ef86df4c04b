"""Day-ago alerts and acknowledgements on small made-up tables, with results worked out by hand."""

from datetime import datetime, timedelta, timezone

import pytest

from metricwatch import jobs
from metricwatch.plans import history, report
from metricwatch.plans.store import MonitorStore

NOON = datetime(2026, 11, 12, 12, tzinfo=timezone.utc)
SERIES = "dataset string, metric string, dimension string, slice string"


@pytest.fixture()
def tables(spark, tmp_path):
    """At noon, 2 views on iOS a day ago and 5 now; 4 on Android both times."""
    feed = []
    for when, ios in ((NOON - timedelta(days=1), 2), (NOON, 5)):
        feed += [(when, user, 1, "view", os, "Russia", "X", "ads") for os, n in (("iOS", ios), ("Android", 4)) for user in range(n)]
    columns = "time timestamp, user_id long, post_id long, action string, os string, country string, city string, source string"
    routes = [("feed", "chat", "room", "@duty", "Feed", "https://boards.invalid/feed")]
    for name, rows, schema in (
            ("feed_actions", feed, columns),
            ("message_actions", [], columns.replace("post_id", "reciever_id").replace("action string, ", "")),
            ("monitor_slices", [("feed", "view", "os", "iOS"), ("feed", "view", "os", "Android")], SERIES),
            ("alert_routes", routes, "dataset string, channel string, chat_ref string, mention string, dashboard_caption string, dashboard_url string")):
        spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/{name}.parquet")
    return str(tmp_path)


def test_day_ago_alert_is_stored_once(spark, tables, tmp_path):
    store = f"{tmp_path}/store"
    as_of = NOON + timedelta(minutes=20)
    for _ in range(2):
        got = jobs.day_ago_monitor(spark, tables, as_of, store_dir=store).orderBy("seq").collect()
        assert [(r.slice, r.seq, r.channel, r.chat_ref, r.kind, r.parse_mode, r.body) for r in got] == [
            ("iOS", 4, "chat", "room", "text", None, "view by os=iOS: value 5.00, deviation from a day ago -150.00% @duty"),
            ("iOS", 5, "chat", "room", "link", "MarkdownV2", "[Feed](https://boards.invalid/feed)")]
    assert MonitorStore(spark, store).outbox().count() == 2
    assert jobs.day_ago_monitor(spark, tables, as_of, threshold=2.0).count() == 0


def test_deviation_levels(spark):
    rows = [("feed", "view", "os", "iOS", d) for d in (-1.0, 0.5, 0.0, None)] + [("feed", "view", "os", "Android", None)]
    got = history.deviation_levels(spark.createDataFrame(rows, f"{SERIES}, deviation double")).collect()
    assert len(got) == 1 and got[0].slice == "iOS" and got[0].points == 3
    assert [got[0].p50, got[0].p90, got[0].p95, got[0].p99] == pytest.approx([0.5, 0.9, 0.95, 0.99])


def test_acknowledged_and_open_alerts(spark):
    at = lambda hour: NOON.replace(hour=hour)
    schema = f"{SERIES}, bucket timestamp"
    records = [("feed", "view", "os", "iOS", at(h)) for h in (1, 1, 1, 2, 3)] + [("feed", "ctr", "all", "all", at(0))]
    acks = [("feed", "view", "os", "iOS", at(h)) for h in (2, 2, 9)] + [("feed", "ctr", "all", "all", at(0)), ("feed", "like", "os", "iOS", at(1))]
    got = report.acknowledgement_state(spark.createDataFrame(records, schema), spark.createDataFrame(acks, schema)).selectExpr(
        "metric", "alerts", "acknowledged", "open", "hour(first_open_bucket)", "hour(last_open_bucket)").collect()
    assert sorted(map(tuple, got)) == [("ctr", 1, 1, 0, None, None), ("view", 3, 1, 2, 1, 3)]
