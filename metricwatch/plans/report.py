"""Alert rendering: text, dashboard link, chart data and outbox records.

Everything here works on verdict rows (at most one per series) and on the
banded points of alerting series, so it is small next to the event scans.
Configuration tables (routes) are joined with a size-checked broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metricwatch.config import KEY
from metricwatch.functions.joins import bounded_broadcast
from metricwatch.functions.text import daily_alert_text, day_ago_alert_text, intraday_alert_text, markdown_link, silence_text
from metricwatch.functions.timecols import chart_label

OUTBOX_COLUMNS = [*KEY, "bucket", "seq", "channel", "chat_ref", "kind", "parse_mode", "body"]
OUTBOX_KEY = [*KEY, "bucket", "seq"]
LAST_BAND_SEQ = 3  # text, link and chart of a band alert; other kinds of alert follow


def _is_daily() -> F.Column:
    """The daily CTR series is the only one with metric 'ctr'."""
    return F.col("metric") == "ctr"


def _route(alerts: DataFrame, routes: DataFrame) -> DataFrame:
    """Attach the route of each alert: the daily series goes to route 'ctr'."""
    r = bounded_broadcast(routes.select(F.col("dataset").alias("route"), "channel", "chat_ref", "mention",
                                        "dashboard_caption", "dashboard_url"), source=routes)
    keyed = alerts.withColumn("route", F.when(_is_daily(), F.lit("ctr")).otherwise(F.col("dataset")))
    return keyed.join(r, "route", "left").drop("route")


def _text() -> F.Column:
    """Message of a routed alert: intraday form with the dataset's mention, or
    the daily CTR form without a slice and without a mention."""
    return F.when(_is_daily(), daily_alert_text(F.col("metric"), F.col("value"), F.col("deviation"))).otherwise(
        intraday_alert_text(F.col("metric"), F.col("dimension"), F.col("slice"), F.col("value"),
                            F.col("deviation"), F.col("mention")))


def _link() -> F.Column:
    return markdown_link(F.col("dashboard_caption"), F.col("dashboard_url"))


def _record(seq: int, kind: str, body: F.Column) -> F.Column:
    parse_mode = F.lit("MarkdownV2") if kind == "link" else F.lit(None).cast("string")
    return F.struct(F.lit(seq).alias("seq"), F.lit(kind).alias("kind"), parse_mode.alias("parse_mode"), body.alias("body"))


def alert_text(alerts: DataFrame, routes: DataFrame) -> DataFrame:
    """One message per alert."""
    return _route(alerts, routes).select(*KEY, "bucket", _text().alias("text"))


def dashboard_link(alerts: DataFrame, routes: DataFrame) -> DataFrame:
    return _route(alerts, routes).select(*KEY, "bucket", _link().alias("link"), F.lit("MarkdownV2").alias("parse_mode"))


def chart_title() -> F.Column:
    return F.when(_is_daily(), F.col("metric")).otherwise(
        F.concat(F.col("metric"), F.lit(" by "), F.col("dimension"), F.lit("="), F.col("slice")))


def chart_points(banded: DataFrame, alerts: DataFrame) -> DataFrame:
    """Whole-series chart data for each alerting series: points sorted by bucket,
    each with label, value and the centred band."""
    pts = banded.join(alerts.select(*KEY), list(KEY), "left_semi")
    point = F.struct(F.col("bucket"), chart_label("bucket", _is_daily()).alias("label"),
                     F.col("value"), F.col("low"), F.col("up"))
    return (pts.groupBy(*KEY).agg(F.array_sort(F.collect_list(point)).alias("points"))
            .select(*KEY, chart_title().alias("title"), "points"))


def intraday_outbox_records(alerts: DataFrame, charts: DataFrame, routes: DataFrame,
                            chart_keys: tuple[str, ...] = KEY) -> DataFrame:
    """Three records per intraday alert: text, MarkdownV2 link, chart JSON.

    ``charts`` holds ``points`` per ``chart_keys``: per series for a run, per
    (series, bucket) for a backfill where each alert has its own chart."""
    chart = charts.select(*chart_keys, F.to_json("points", {"ignoreNullFields": "false"}).alias("chart"))
    parts = _route(alerts.where(~_is_daily()), routes).join(chart, list(chart_keys), "left")
    recs = F.array(_record(1, "text", _text()), _record(2, "link", _link()), _record(3, "chart", F.col("chart")))
    return parts.select(*KEY, "bucket", "channel", "chat_ref", F.inline(recs)).select(*OUTBOX_COLUMNS)


def day_ago_records(alerts: DataFrame, routes: DataFrame) -> DataFrame:
    """Two records per day-ago alert, text and link.  They are numbered after
    the three of a band alert, which the same point may have as well."""
    text = day_ago_alert_text(F.col("metric"), F.col("dimension"), F.col("slice"), F.col("value"), F.col("deviation"), F.col("mention"))
    recs = F.array(_record(4, "text", text), _record(5, "link", _link()))
    return _route(alerts, routes).select(*KEY, "bucket", "channel", "chat_ref", F.inline(recs)).select(*OUTBOX_COLUMNS)


def silence_records(alarms: DataFrame, routes: DataFrame) -> DataFrame:
    """One text per silence, under the bucket it begins with."""
    text = silence_text(F.col("metric"), F.col("dimension"), F.col("slice"), chart_label("silent_from", False), F.col("last_value"), F.col("mention"))
    return _route(alarms, routes).select(*KEY, F.col("silent_from").alias("bucket"), "channel", "chat_ref",
                                         F.inline(F.array(_record(6, "text", text)))).select(*OUTBOX_COLUMNS)


def acknowledgement_state(records: DataFrame, acks: DataFrame) -> DataFrame:
    """Open and acknowledged alerts of every series with outbox records.

    An alert is a series and a bucket, whatever its number of records; one
    acknowledgement or more of exactly that alert settles it."""
    alert = [*KEY, "bucket"]
    settled = acks.select(*alert).distinct().withColumn("settled", F.lit(True))
    state = records.select(*alert).distinct().join(settled, alert, "left")
    is_open = F.col("settled").isNull()
    return state.groupBy(*KEY).agg(
        F.count(F.lit(1)).alias("alerts"), F.count_if(~is_open).alias("acknowledged"), F.count_if(is_open).alias("open"),
        F.min(F.when(is_open, F.col("bucket"))).alias("first_open_bucket"),
        F.max(F.when(is_open, F.col("bucket"))).alias("last_open_bucket"))


def ctr_log_records(alerts: DataFrame, routes: DataFrame) -> DataFrame:
    """One log record per daily CTR alert."""
    daily = alerts.where(_is_daily())
    routed = _route(daily, routes)
    text = daily_alert_text(F.col("metric"), F.col("value"), F.col("deviation"))
    return routed.select(*KEY, "bucket", F.lit(1).alias("seq"), "channel", "chat_ref",
                         F.lit("text").alias("kind"), F.lit(None).cast("string").alias("parse_mode"),
                         text.alias("body"))
