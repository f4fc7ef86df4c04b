"""Event-level cases on small made-up tables, odd rows included."""

from datetime import datetime, timezone

import pytest

from metricwatch.operators import scan, series
from metricwatch.plans import coverage, monitors
from tests.helpers import FEED_SCHEMA, MESSAGE_SCHEMA

UTC = timezone.utc
SLICES = [
    ("feed", m, d, s) for m in ("user", "like", "view")
    for d, vals in (("os", ("Android", "iOS")), ("country", ("Russia", "Ukraine")), ("source", ("ads", "organic")))
    for s in vals
] + [("message", m, d, s) for m in ("user", "mess") for d, s in (("os", "Android"), ("os", "iOS"), ("country", "Russia"))]


def ts(h, m, s=0, us=0, day=12):
    return datetime(2026, 11, day, h, m, s, us, tzinfo=UTC)


@pytest.fixture(scope="module")
def slices(spark):
    # a repeated configuration row must not double anything
    return spark.createDataFrame(SLICES + SLICES[:1], "dataset string, metric string, dimension string, slice string")


def feed(spark, rows):
    return spark.createDataFrame(rows, FEED_SCHEMA)


def test_closed_bucket_boundary(spark):
    rows = [(ts(12, 14, 59, 999999), 1, 1, "view", "iOS", "Russia", "c", "ads"),
            (ts(12, 15), 1, 1, "view", "iOS", "Russia", "c", "ads"),
            (ts(0, 0), 2, 1, "view", "iOS", "Russia", "c", "ads"),
            (ts(23, 59, day=11), 3, 1, "view", "iOS", "Russia", "c", "ads")]
    got = scan.feed_scan(feed(spark, rows), ts(12, 20)).collect()
    assert sorted((r.bucket.hour, r.bucket.minute, r.hm) for r in got) == [(0, 0, "00:00"), (12, 0, "12:00")]


def test_midnight_run_is_empty(spark, slices):
    rows = [(ts(0, 5), 1, 1, "view", "iOS", "Russia", "c", "ads")]
    assert scan.closed_buckets_today(feed(spark, rows), ts(0, 10)).count() == 0
    assert monitors.feed_verdicts(feed(spark, rows), slices, ts(0, 10)).count() == 0


def test_trailing_days_keeps_eight(spark):
    rows = [(ts(10, 0, day=d), 1, 1, "view", "iOS", "Russia", "c", "ads") for d in (3, 4, 11, 12)]
    got = sorted(r.day.day for r in scan.trailing_days(feed(spark, rows), ts(9, 0)).collect())
    assert got == [4, 11]


def test_users_likes_views(spark, slices):
    rows = [(ts(10, 1), 7, 1, "view", "iOS", "Russia", "c", "ads")] * 3 + [
        (ts(10, 2), 7, 1, "like", "iOS", "Russia", "c", "ads"),
        (ts(10, 5), 6, 2, "View", "iOS", "Ukraine", "c", "ads"),         # counts as a user, not a view
        (ts(10, 3), None, 1, "like", "iOS", "Russia", "c", "ads"),      # unknown user
        (ts(10, 4), 8, 1, "LIKE", "ios", "Russia ", "c", "Ads"),        # variant spellings
        (ts(10, 20), 9, 1, "view", "Android", None, "c", "organic")]    # views only, no country
    got = {(r.metric, r.dimension, r.slice, r.bucket.minute): r.value
           for r in monitors.feed_series_at(feed(spark, rows), slices, ts(11, 0)).collect()}
    assert got[("user", "os", "iOS", 0)] == 2          # 7 and 6; 8 is on 'ios', not iOS
    assert got[("view", "os", "iOS", 0)] == 3
    assert got[("like", "os", "iOS", 0)] == 1          # NULL user and 'LIKE' not counted
    assert got[("user", "country", "Russia", 0)] == 1  # 'Russia ' is not Russia
    assert ("like", "os", "Android", 15) not in got    # a views-only bucket has no like point
    assert got[("view", "source", "organic", 15)] == 1  # counts for source although country is NULL
    assert not any(k[1] == "country" and k[3] == 15 for k in got)


def test_like_point_with_zero_value(spark, slices):
    rows = [(ts(10, 1), None, 1, "like", "iOS", "Russia", "c", "ads")]
    got = {(r.metric, r.dimension, r.slice): r.value
           for r in monitors.feed_series_at(feed(spark, rows), slices, ts(11, 0)).collect()}
    assert got[("like", "os", "iOS")] == 0 and got[("user", "os", "iOS")] == 0 and ("view", "os", "iOS") not in got


def test_messages_and_distinct_senders(spark, slices):
    rows = [(ts(10, 1), 5, 6, "iOS", "Russia", "c", "ads")] * 3 + [(ts(10, 2), 4, None, "iOS", "Belarus", "c", "ads")]
    msgs = spark.createDataFrame(rows, MESSAGE_SCHEMA)
    got = {(r.metric, r.slice): r.value for r in monitors.message_series_at(msgs, slices, ts(11, 0)).collect()}
    assert got[("user", "iOS")] == 4 and got[("mess", "iOS")] == 3 and got[("user", "Russia")] == 3
    distinct = {(r.metric, r.slice): r.value
                for r in monitors.message_series_at(msgs, slices, ts(11, 0), distinct_senders=True).collect()}
    assert distinct[("user", "iOS")] == 2 and distinct[("user", "Russia")] == 1


def test_ctr_without_views_is_null(spark):
    rows = [(ts(10, 0, day=11), 1, 1, "like", "iOS", "Russia", "c", "ads"),
            (ts(10, 0, day=10), 1, 1, "view", "iOS", "Russia", "c", "ads"),
            (ts(10, 0, day=10), 1, 1, "like", "iOS", "Russia", "c", "ads")]
    got = {r.day.day: r.ctr for r in monitors.daily_ctr_at(feed(spark, rows), ts(9, 0)).collect()}
    assert got == {11: None, 10: 1.0}
    assert monitors.ctr_verdict(feed(spark, rows), ts(9, 0)).first().is_alert == 0


def test_bucket_of_far_times(spark):
    rows = [(datetime(1970, 1, 1, tzinfo=UTC), 1, 1, "view", None, None, None, None),
            (datetime(2027, 9, 29, 10, 56, 3, tzinfo=UTC), 1, 1, "view", None, None, None, None)]
    got = sorted(r.bucket for r in scan.bucket_15m(feed(spark, rows)).collect())
    assert [(b.hour, b.minute, b.second) for b in got] == [(0, 0, 0), (10, 45, 0)]


def test_coverage_and_stale(spark, slices):
    rows = [(ts(9, 0), 1, 1, "view", "iOS", "Russia", "c", "ads")]
    pts = monitors.feed_series_at(feed(spark, rows), slices, ts(10, 5))
    gaps = {(r.metric, r.slice): r for r in coverage.series_gap_report(pts, slices, ts(10, 5)).collect()}
    assert gaps[("view", "iOS")].points == 1 and gaps[("view", "iOS")].missing == 39
    assert gaps[("view", "Android")].points == 0 and gaps[("view", "Android")].first_bucket is None
    stale = {(r.metric, r.slice): r.silent_buckets for r in coverage.stale_series(pts, slices, ts(10, 5)).collect()}
    assert stale[("view", "iOS")] == 3 and stale[("view", "Android")] == 40


def test_action_slice_series(spark):
    rows = [(ts(10, 1), 1, 1, "like", "iOS", "Russia", "c", "ads"),
            (ts(10, 2), None, 1, "like", "iOS", "Russia", "c", "ads"),
            (ts(10, 3), 1, 1, "like", " iOS", "Russia", "c", "ads")]
    got = series.action_slice_series(scan.closed_buckets_today(feed(spark, rows), ts(11, 0)), "like", "os", "iOS")
    assert [r.value for r in got.collect()] == [1.0]


def test_users_are_counted_once_per_slice_without_grouping_by_user(spark):
    at, later = ts(12, 0), ts(12, 20)
    feed = spark.createDataFrame([
        (at, 1, 1, "view", "iOS", "Russia", None, "ads"), (at, 1, 2, "like", "iOS", "Belarus", None, "ads"),
        (at, 1, 2, "like", "Android", "Russia", None, "ads"), (at, 2, 1, "view", "iOS", None, None, "ads"),
        (at, None, 1, "view", "iOS", "Russia", None, "ads"), (later, 1, 1, "view", "iOS", "Russia", None, "ads"),
    ], FEED_SCHEMA)
    slices = spark.createDataFrame([("feed", "user", "os", "iOS"), ("feed", "user", "os", "Android"), ("feed", "user", "country", "Russia")],
                                   "dataset string, metric string, dimension string, slice string")
    got = series.feed_series(feed, slices)
    assert {(r.slice, r.bucket.minute): r.value for r in got.collect()} == {
        ("iOS", 0): 2, ("Android", 0): 1, ("Russia", 0): 1, ("iOS", 15): 1, ("Russia", 15): 1}
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert not [line for line in plan.splitlines() if "Aggregate(keys=" in line and "user_id" in line.split("functions=")[0]]


def test_first_rows_of_all_dimensions_take_one_sort(spark, capsys):
    rows = spark.createDataFrame([(1, 0, "a", "x"), (1, 0, "b", "x"), (1, 0, "a", None), (2, 0, "a", "x"), (1, 1, "a", "x")],
                                 "user_id long, bucket long, os string, source string")
    marked = series.with_first_rows(rows, ["os", "source"])
    marked.explain()
    assert capsys.readouterr().out.count("Sort [") == 1
    firsts = {d: sorted((r.user_id, r.bucket, r[d]) for r in marked.collect() if r[d] and r[f"first_{d}"]) for d in ("os", "source")}
    assert firsts == {"os": [(1, 0, "a"), (1, 0, "b"), (1, 1, "a"), (2, 0, "a")], "source": [(1, 0, "x"), (1, 1, "x"), (2, 0, "x")]}
