"""Alert text, links, chart labels and the backfill chart bands."""

from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from metricwatch.config import KEY
from metricwatch.operators import band
from metricwatch.plans import backfill, report
from tests.helpers import SERIES_SCHEMA

VERDICT_SCHEMA = ("dataset string, metric string, dimension string, slice string, bucket timestamp, value double, "
                  "prev_value double, low double, up double, deviation double, is_alert int")
# routes as configured for a deployment; the addresses are made up for the test
ROUTES = [("feed", "chat", "room-1", "@watch", "Feed board", "https://board.invalid/feed"),
          ("message", "chat", "room-1", "@watch", "Messenger board", "https://board.invalid/msg"),
          ("ctr", "log", None, None, None, None)]
ROUTES_SCHEMA = ("dataset string, channel string, chat_ref string, mention string, dashboard_caption string, "
                 "dashboard_url string")
T0 = datetime(2026, 11, 10, 17, 0)


@pytest.fixture(scope="module")
def routes(spark):
    return spark.createDataFrame(ROUTES, ROUTES_SCHEMA)


def alerts(spark, rows):
    return spark.createDataFrame(rows, VERDICT_SCHEMA)


def test_text_formats(spark, routes):
    rows = [("feed", "like", "os", "iOS", T0, 90.0, 80.0, 0.0, 1.0, 1 - 90 / 80, 1),
            ("message", "mess", "country", "Russia", T0, 31.0, 32.0, 0.0, 1.0, 1 - 31 / 32, 1),
            ("feed", "view", "source", "ads", T0, 4.0, None, 0.0, 1.0, None, 1),
            ("feed", "ctr", "all", "all", datetime(2026, 11, 9), 0.125, 0.25, 0.2, 0.3, 0.5, 1)]
    got = {r.metric: r.text for r in report.alert_text(alerts(spark, rows), routes).collect()}
    assert got["like"] == "like by os=iOS: value 90.00, deviation from previous -12.50% @watch"
    assert got["mess"] == "mess by country=Russia: value 31.00, deviation from previous 3.12% @watch"
    assert got["view"] == "view by source=ads: value 4.00, deviation from previous nan% @watch"
    assert got["ctr"] == "ctr: value 0.12, deviation from previous 50.00%"


def test_link_and_records(spark, routes):
    rows = [("message", "user", "os", "iOS", T0, 5.0, 1.0, 1.0, 2.0, -4.0, 1)]
    a = alerts(spark, rows)
    link = report.dashboard_link(a, routes).first()
    assert link.link == "[Messenger board](https://board.invalid/msg)" and link.parse_mode == "MarkdownV2"
    charts = spark.createDataFrame([("message", "user", "os", "iOS")], "dataset string, metric string, "
                                   "dimension string, slice string").withColumn("points", F.array())
    recs = report.intraday_outbox_records(a, charts, routes).orderBy("seq").collect()
    assert [(r.seq, r.kind, r.parse_mode, r.channel, r.chat_ref) for r in recs] == [
        (1, "text", None, "chat", "room-1"), (2, "link", "MarkdownV2", "chat", "room-1"),
        (3, "chart", None, "chat", "room-1")]


def test_chart_labels_and_order(spark):
    pts = [("feed", "like", "os", "iOS", T0 + timedelta(minutes=15 * i), float(v), None, None, None, None, 0)
           for i, v in enumerate([3, 1, 2])]
    banded = alerts(spark, list(reversed(pts)))
    al = banded.limit(1)
    ch = report.chart_points(banded, al).first()
    assert ch.title == "like by os=iOS"
    assert [p.label for p in ch.points] == ["10-11, 17:00", "10-11, 17:15", "10-11, 17:30"]
    assert [p.value for p in ch.points] == [3.0, 1.0, 2.0]


def test_backfill_chart_is_band_of_prefix(spark):
    """The chart of an alert shows the centred band computed on the series
    up to the alert, never using later points."""
    vals = [10, 20, 30, 40, 50, 35, 80, 90, 20, 60, 61, 62]
    rows = [("feed", "user", "os", "iOS", T0.replace(hour=0) + timedelta(minutes=15 * i), float(v))
            for i, v in enumerate(vals)]
    hist = spark.createDataFrame(rows, SERIES_SCHEMA)
    charts = {r.bucket: r.points for r in backfill.prefix_charts(hist).collect()}
    for t in range(len(vals)):
        prefix = spark.createDataFrame(rows[: t + 1], SERIES_SCHEMA)
        want = band.band(prefix).orderBy("bucket").collect()
        got = charts[rows[t][4]]
        assert [p.bucket for p in got] == [w.bucket for w in want]
        for p, w in zip(got, want):
            assert (p.low is None) == (w.low is None) and (p.low is None or abs(p.low - w.low) < 1e-9)
            assert (p.up is None) == (w.up is None) and (p.up is None or abs(p.up - w.up) < 1e-9)
    assert set(KEY) <= set(hist.columns)
