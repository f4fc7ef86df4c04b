"""Runnable jobs: one function per query, each taking ``(spark, tables_dir)``.

``tables_dir`` holds ``feed_actions``, ``message_actions``, ``monitor_slices``
and ``alert_routes`` as Parquet.  Every other argument has a default: run
times default to ``DEFAULT_AS_OF`` and day ranges to the whole span of the
event tables.  Jobs that keep state (outbox, history, snapshots, stream
checkpoints) write below ``store_dir``; when it is not given they use a fresh
folder under the session's ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metricwatch.config import DEFAULT_BAND, END_DAY, FEED_DIMENSIONS, KEY, START_DAY, VALID_FROM, VALID_TO, BandParams
from metricwatch.functions.timecols import as_day, as_utc, day_range, floor_bucket, in_range
from metricwatch.operators import band, scan, series
from metricwatch.plans import audience, backfill, coverage, drilldown, history, late, levels, monitors, report
from metricwatch.plans.run import run_checks
from metricwatch.plans.store import MonitorStore, overwrite_partitions, path_exists
from metricwatch.session import materialize, run_dir
from metricwatch.sources import ingest
from metricwatch.sources.tables import Tables, read_table

# Run time used when a job is given none: mid-span of the sample month, at a
# moment when every check has something to say.
DEFAULT_AS_OF = datetime.fromisoformat("2026-11-12T17:20:00+00:00")

# Days refreshed by the history merge job when none are given: the last three
# days of the span, where late rows land.
DEFAULT_MERGE_DAYS = (date(2026, 11, 27), date(2026, 11, 29))

# Relative day-over-day change that raises an alert in the day-ago check.
DEFAULT_DAY_AGO_THRESHOLD = 0.5

# Grid of the band parameter sweep.
SWEEP_WINDOWS = (3, 4, 5, 6, 8)
SWEEP_WIDTHS = (1.5, 2.0, 3.0, 4.0)


def _store(spark: SparkSession, job: str, store_dir: str | None) -> MonitorStore:
    """The job's state folder: the given one, or a fresh one under the shared folder."""
    return MonitorStore(spark, store_dir or run_dir(spark, job))


# ---------------------------------------------------------------- scans ----
def feed_scan(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Today's closed-bucket feed events with bucket, day and 'HH:mm'."""
    return scan.feed_scan(Tables(spark, tables_dir).feed, as_of)


def message_scan(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return scan.message_scan(Tables(spark, tables_dir).message, as_of)


def closed_buckets_today(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return scan.closed_buckets_today(Tables(spark, tables_dir).feed, as_of)


def trailing_days(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return scan.trailing_days(Tables(spark, tables_dir).feed, as_of)


def slice_filter(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Today's closed-bucket feed events, once per monitored slice they fall in."""
    t = Tables(spark, tables_dir)
    rows = scan.closed_buckets_today(t.feed, as_of)
    return (series.slice_rows(rows, t.slices, "feed", FEED_DIMENSIONS, ["time", "user_id", "action"])
            .select("dimension", "slice", "time", "user_id", "action"))


def action_slice_series(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF, action: str = "like",
                        dimension: str = "os", slice_value: str = "iOS") -> DataFrame:
    rows = scan.closed_buckets_today(Tables(spark, tables_dir).feed, as_of)
    return series.action_slice_series(rows, action, dimension, slice_value)


def bucket_15m(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scan.bucket_15m(Tables(spark, tables_dir).feed)


def event_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return scan.event_date(t.feed, t.message)


def time_of_day_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scan.time_of_day_label(Tables(spark, tables_dir).feed)


# --------------------------------------------------------------- series ----
def feed_metric_series(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    t = Tables(spark, tables_dir)
    return monitors.feed_series_at(t.feed, t.slices, as_of)


def message_metric_series(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    t = Tables(spark, tables_dir)
    return monitors.message_series_at(t.message, t.slices, as_of)


def feed_active_users(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    t = Tables(spark, tables_dir)
    return series.active_users(scan.closed_buckets_today(t.feed, as_of), t.slices)


def feed_action_counts(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    t = Tables(spark, tables_dir)
    return series.action_counts(scan.closed_buckets_today(t.feed, as_of), t.slices)


def message_counts(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    t = Tables(spark, tables_dir)
    agg = series.message_slice_aggregates(scan.closed_buckets_today(t.message, as_of), t.slices)
    return agg.select("dimension", "slice", "bucket", "senders", "receivers")


def message_active_senders(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    t = Tables(spark, tables_dir)
    agg = series.message_slice_aggregates(scan.closed_buckets_today(t.message, as_of), t.slices,
                                          distinct_senders=True)
    return agg.select("dimension", "slice", "bucket", "senders")


def daily_views_likes(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return monitors.daily_ctr_at(Tables(spark, tables_dir).feed, as_of).select("day", "views", "likes")


def daily_ctr(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return monitors.daily_ctr_at(Tables(spark, tables_dir).feed, as_of)


def daily_ctr_history(spark: SparkSession, tables_dir: str, start_day=START_DAY, end_day=END_DAY,
                      store_dir: str | None = None) -> DataFrame:
    """Daily views, likes and CTR per day, stored partitioned by day."""
    store = _store(spark, "daily_ctr_history", store_dir)
    daily = history.daily_ctr_range(Tables(spark, tables_dir).feed, start_day, end_day)
    path = store.path("daily_ctr")
    overwrite_partitions(history.with_day_markers(daily, start_day, end_day), path, ["day"], cluster=True)
    stored = spark.read.schema(daily.schema).parquet(path).where(F.col("views").isNotNull())
    return stored.where(F.col("day").between(as_day(start_day), as_day(end_day))).select("day", "views", "likes", "ctr")


def series_gap_report(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    t = Tables(spark, tables_dir)
    return coverage.series_gap_report(monitors.intraday_series_at(t.feed, t.message, t.slices, as_of), t.slices, as_of)


def stale_series(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    t = Tables(spark, tables_dir)
    return coverage.stale_series(monitors.intraday_series_at(t.feed, t.message, t.slices, as_of), t.slices, as_of)


def approx_active_users(spark: SparkSession, tables_dir: str, start_day=START_DAY, end_day=END_DAY) -> DataFrame:
    t = Tables(spark, tables_dir)
    lo, hi = day_range(start_day, end_day)
    return series.approx_daily_users(t.feed.where(in_range("time", lo, hi)), t.slices)


# ----------------------------------------------------------------- band ----
def _today(spark: SparkSession, tables_dir: str, as_of) -> DataFrame:
    t = Tables(spark, tables_dir)
    return monitors.intraday_series_at(t.feed, t.message, t.slices, as_of)


def previous_value(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return band.with_previous_value(_today(spark, tables_dir, as_of)).select(*KEY, "bucket", "value", "prev_value")


def rolling_quartiles(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    q = band.with_rolling_quartiles(_today(spark, tables_dir, as_of), DEFAULT_BAND)
    return q.select(*KEY, "bucket", "value", "q25", "q75")


def iqr_fences(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    q = band.with_iqr_fences(band.with_rolling_quartiles(_today(spark, tables_dir, as_of)))
    return q.select(*KEY, "bucket", "value", "q25", "q75", "iqr", "raw_low", "raw_up")


def smoothed_band(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return band.band(_today(spark, tables_dir, as_of)).select(*KEY, "bucket", "value", "low", "up")


def series_bands(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF, store_dir: str | None = None) -> DataFrame:
    """The banded table of today's series, written to the store."""
    t = Tables(spark, tables_dir)
    bands = monitors.series_bands_at(t.feed, t.message, t.slices, as_of)
    path = _store(spark, "series_bands", store_dir).path("bands")
    label = as_utc(as_of).strftime("%Y-%m-%dT%H:%M:%S")
    tagged = bands.withColumn("as_of", F.lit(label))
    overwrite_partitions(tagged, path, ["as_of"], cluster=True)
    return spark.read.schema(tagged.schema).parquet(path).where(F.col("as_of") == label).select(*bands.columns)


def deviation_from_previous(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    d = band.with_deviation(_today(spark, tables_dir, as_of))
    return d.select(*KEY, "bucket", "value", "prev_value", "deviation")


def series_order(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return band.with_series_order(_today(spark, tables_dir, as_of))


def latest_point(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    b = band.band(_today(spark, tables_dir, as_of))
    return band.latest_rows(b).select(*KEY, "bucket", "value", "low", "up")


def band_breach(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    b = band.band(_today(spark, tables_dir, as_of))
    return b.select(*KEY, "bucket", "value", "low", "up",
                    band.breach(F.col("value"), F.col("low"), F.col("up")).alias("breach"))


def iqr_detector(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF, n: int = 5, a: float = 3.0) -> DataFrame:
    return band.detect(_today(spark, tables_dir, as_of), BandParams(n=n, a=a))


# ------------------------------------------------------------- monitors ----
def feed_alerts(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    t = Tables(spark, tables_dir)
    return monitors.alerts_only(monitors.feed_verdicts(t.feed, t.slices, as_of))


def message_alerts(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    t = Tables(spark, tables_dir)
    return monitors.alerts_only(monitors.message_verdicts(t.message, t.slices, as_of))


def message_sender_alerts(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    t = Tables(spark, tables_dir)
    return monitors.alerts_only(monitors.message_verdicts(t.message, t.slices, as_of, distinct_senders=True))


def ctr_alert(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return monitors.alerts_only(monitors.ctr_verdict(Tables(spark, tables_dir).feed, as_of))


def monitor_snapshot(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    t = Tables(spark, tables_dir)
    return monitors.snapshot(t.feed, t.message, t.slices, as_of)


def slice_contribution(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """For every series alerting at as_of, how each value of the table's other
    dimensions contributed to the change from the previous point."""
    t = Tables(spark, tables_dir)
    return drilldown.slice_contribution_at(t.feed, t.message, t.slices, as_of)


def feed_monitor(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF, store_dir: str | None = None) -> DataFrame:
    """Feed check at as_of; alerts go to the outbox, verdicts are returned."""
    store = _store(spark, "feed_monitor", store_dir)
    return run_checks(Tables(spark, tables_dir), as_of, ("feed",), store).verdicts


def message_monitor(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF,
                    store_dir: str | None = None) -> DataFrame:
    store = _store(spark, "message_monitor", store_dir)
    return run_checks(Tables(spark, tables_dir), as_of, ("message",), store).verdicts


def ctr_monitor(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF, store_dir: str | None = None) -> DataFrame:
    store = _store(spark, "ctr_monitor", store_dir)
    return run_checks(Tables(spark, tables_dir), as_of, ("ctr",), store).verdicts


def monitor_cycle(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF, store_dir: str | None = None) -> DataFrame:
    """The 15-minute run: all checks, snapshot written, new outbox records returned."""
    store = _store(spark, "monitor_cycle", store_dir)
    return run_checks(Tables(spark, tables_dir), as_of, store=store, write_snapshot=True).delivered


def alert_outbox(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF, store_dir: str | None = None) -> DataFrame:
    """All intraday outbox records for as_of (new ones are appended)."""
    store = _store(spark, "alert_outbox", store_dir)
    res = run_checks(Tables(spark, tables_dir), as_of, ("feed", "message"), store)
    return res.records


def ctr_alert_log(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF, store_dir: str | None = None) -> DataFrame:
    store = _store(spark, "ctr_alert_log", store_dir)
    return run_checks(Tables(spark, tables_dir), as_of, ("ctr",), store).records


def alert_chart_data(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    res = run_checks(Tables(spark, tables_dir), as_of)
    return report.chart_points(res.banded, res.alerts)


def alert_text(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    t = Tables(spark, tables_dir)
    alerts = monitors.alerts_only(monitors.snapshot(t.feed, t.message, t.slices, as_of))
    return report.alert_text(alerts, t.routes)


def dashboard_link(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    t = Tables(spark, tables_dir)
    alerts = monitors.alerts_only(band.detect(monitors.intraday_series_at(t.feed, t.message, t.slices, as_of)))
    return report.dashboard_link(alerts, t.routes)


# -------------------------------------------------------------- history ----
def series_history_build(spark: SparkSession, tables_dir: str, start_day=START_DAY, end_day=END_DAY,
                         store_dir: str | None = None) -> DataFrame:
    """History of every monitored intraday series, stored partitioned by day."""
    t = Tables(spark, tables_dir)
    store = _store(spark, "series_history", store_dir)
    hist = history.series_history(t.feed, t.message, t.slices, start_day, end_day)
    overwrite_partitions(history.with_day_markers(hist, start_day, end_day), store.history_path, ["day"],
                         cluster=True)
    lo, hi = day_range(start_day, end_day)
    stored = history.without_markers(spark.read.parquet(store.history_path))
    return stored.where(in_range("bucket", lo, hi)).select(*hist.columns)


def series_history_merge(spark: SparkSession, tables_dir: str, start_day=DEFAULT_MERGE_DAYS[0],
                         end_day=DEFAULT_MERGE_DAYS[1], store_dir: str | None = None,
                         history_start=START_DAY, history_end=END_DAY) -> DataFrame:
    """Recompute the chosen days from all rows now present and replace them
    in the stored history (built first when the store has none).  Every
    refreshed day's partition is replaced, also when the day lost all its
    points; other days are not touched."""
    t = Tables(spark, tables_dir)
    store = _store(spark, "series_history", store_dir)
    if not path_exists(spark, store.history_path):
        base = history.series_history(t.feed, t.message, t.slices, history_start, history_end)
        overwrite_partitions(history.with_day_markers(base, history_start, history_end), store.history_path,
                             ["day"], cluster=True)
    fresh = history.series_history(t.feed, t.message, t.slices, start_day, end_day)
    overwrite_partitions(history.with_day_markers(fresh, start_day, end_day), store.history_path, ["day"],
                         cluster=True)
    lo, hi = day_range(start_day, end_day)
    stored = history.without_markers(spark.read.parquet(store.history_path))
    return stored.where(in_range("bucket", lo, hi)).select(*fresh.columns)


def alert_replay(spark: SparkSession, tables_dir: str, start_day=START_DAY, end_day=END_DAY,
                 store_dir: str | None = None) -> DataFrame:
    """Every point's verdict as the runs would have judged it; stored by day."""
    t = Tables(spark, tables_dir)
    store = _store(spark, "alert_replay", store_dir)
    replay = history.alert_replay(t.feed, t.message, t.slices, start_day, end_day)
    path = store.path("replay_verdicts")
    dated = history.with_day_markers(replay, start_day, end_day)
    overwrite_partitions(dated, path, ["day"], cluster=True)
    lo, hi = day_range(start_day, end_day)
    stored = history.without_markers(spark.read.schema(dated.schema).parquet(path))
    return stored.where(in_range("bucket", lo, hi)).select(*band.VERDICT_COLUMNS)


def late_alert_audit(spark: SparkSession, tables_dir: str, start_day=START_DAY, end_day=END_DAY) -> DataFrame:
    """Alerts that the runs missed or raised wrongly because events came after their bucket had closed."""
    t = Tables(spark, tables_dir)
    late_feed, late_message = (read_table(spark, tables_dir, f"{name}_late_arrivals") for name in ("feed", "message"))
    return late.late_alert_audit(t.feed, t.message, late_feed, late_message, t.slices, start_day, end_day)


def alert_episodes(spark: SparkSession, tables_dir: str, start_day=START_DAY, end_day=END_DAY) -> DataFrame:
    t = Tables(spark, tables_dir)
    return history.alert_episodes(history.alert_replay(t.feed, t.message, t.slices, start_day, end_day))


def alert_incidents(spark: SparkSession, tables_dir: str, start_day=START_DAY, end_day=END_DAY) -> DataFrame:
    """Alerts of all intraday series that overlap in time, joined into incidents."""
    t = Tables(spark, tables_dir)
    replay = materialize(history.alert_replay(t.feed, t.message, t.slices, start_day, end_day, with_ctr=False))
    return history.alert_incidents(history.alert_episodes(replay), replay, read_table(spark, tables_dir, "alert_acks"))


def crossed_slice_search(spark: SparkSession, tables_dir: str, start_day=START_DAY, end_day=END_DAY, min_share: float = 0.8) -> DataFrame:
    """Where to look for the cause of each past alert: the narrowest slices that explain its change."""
    t = Tables(spark, tables_dir)
    replay = history.alert_replay(t.feed, t.message, t.slices, start_day, end_day, with_ctr=False)
    return drilldown.crossed_slice_search(t.feed, t.message, replay, start_day, end_day, min_share)


def level_shifts(spark: SparkSession, tables_dir: str, start_day=START_DAY, end_day=END_DAY) -> DataFrame:
    """Days on which a monitored series moved to a lasting new level."""
    t = Tables(spark, tables_dir)
    points = history.series_history(t.feed, t.message, t.slices, start_day, end_day)
    ctr = history.daily_ctr_range(t.feed, start_day, end_day)
    return levels.level_shifts(levels.daily_levels(points, ctr, start_day, end_day))


def detection_drill(spark: SparkSession, tables_dir: str, start_day=START_DAY, end_day=END_DAY, factors=(0.5, 2.0)) -> DataFrame:
    """How often the monitor would notice a sudden halving or doubling, per series and hour of day."""
    t = Tables(spark, tables_dir)
    return history.detection_drill(history.alert_replay(t.feed, t.message, t.slices, start_day, end_day, with_ctr=False), factors)


def alert_daily_summary(spark: SparkSession, tables_dir: str, start_day=START_DAY, end_day=END_DAY) -> DataFrame:
    t = Tables(spark, tables_dir)
    return history.alert_daily_summary(history.alert_replay(t.feed, t.message, t.slices, start_day, end_day))


def day_ago_deviation(spark: SparkSession, tables_dir: str, start_day=START_DAY, end_day=END_DAY) -> DataFrame:
    t = Tables(spark, tables_dir)
    s = as_day(start_day)
    hist = history.series_history(t.feed, t.message, t.slices, s - timedelta(days=1), end_day)
    return history.day_ago_deviation(hist, s, end_day)


def day_ago_alerts(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF,
                   threshold: float = DEFAULT_DAY_AGO_THRESHOLD) -> DataFrame:
    """Series whose last closed bucket moved more than ``threshold`` against
    the same bucket a day earlier."""
    t = Tables(spark, tables_dir)
    b = floor_bucket(as_utc(as_of)) - timedelta(minutes=15)
    pair = in_range("time", b, b + timedelta(minutes=15)) | in_range("time", b - timedelta(days=1), b - timedelta(hours=23, minutes=45))
    hist = series.feed_series(t.feed.where(pair), t.slices).unionByName(series.message_series(t.message.where(pair), t.slices))
    dev = history.day_ago_deviation(hist, b.date(), b.date()).where(
        (F.col("bucket") == F.lit(b)) & F.col("day_ago_value").isNotNull())
    alert = F.when(F.abs(F.col("deviation")) > F.lit(float(threshold)), 1).otherwise(0).cast("int")
    return dev.select(*KEY, "bucket", "value", "day_ago_value", "deviation", alert.alias("is_alert"))


def day_ago_monitor(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF, threshold: float = DEFAULT_DAY_AGO_THRESHOLD,
                    store_dir: str | None = None) -> DataFrame:
    """Outbox records of the day-ago alerts at as_of (new ones are appended)."""
    store = _store(spark, "day_ago_monitor", store_dir)
    alerts = monitors.alerts_only(materialize(day_ago_alerts(spark, tables_dir, as_of, threshold)))
    records = report.day_ago_records(alerts, Tables(spark, tables_dir).routes)
    store.deliver(records, days=[(floor_bucket(as_utc(as_of)) - timedelta(minutes=15)).date()])
    return records


def day_ago_threshold_levels(spark: SparkSession, tables_dir: str, start_day=START_DAY, end_day=END_DAY) -> DataFrame:
    """Usual size of each series' day-over-day deviation, to agree on a threshold."""
    return history.deviation_levels(day_ago_deviation(spark, tables_dir, start_day, end_day))


def band_parameter_sweep(spark: SparkSession, tables_dir: str, start_day=START_DAY, end_day=END_DAY) -> DataFrame:
    t = Tables(spark, tables_dir)
    hist = materialize(history.series_history(t.feed, t.message, t.slices, start_day, end_day))
    return history.parameter_sweep(hist, SWEEP_WINDOWS, SWEEP_WIDTHS)


def monitor_backfill(spark: SparkSession, tables_dir: str, start_day=START_DAY, end_day=END_DAY,
                     store_dir: str | None = None) -> DataFrame:
    store = _store(spark, "monitor_backfill", store_dir)
    return backfill.run_backfill(Tables(spark, tables_dir), store, start_day, end_day)


def alert_ack_state(spark: SparkSession, tables_dir: str, start_day=START_DAY, end_day=END_DAY,
                    store_dir: str | None = None) -> DataFrame:
    """Open and acknowledged alerts per series among all that the range's runs deliver."""
    records = monitor_backfill(spark, tables_dir, start_day, end_day, store_dir)
    return report.acknowledgement_state(records, read_table(spark, tables_dir, "alert_acks"))


# ------------------------------------------------------------- audience ----
def user_sessions(spark: SparkSession, tables_dir: str, valid_from=VALID_FROM, valid_to=VALID_TO) -> DataFrame:
    """Sessions that start in each bucket and slice, with their events and length."""
    t = Tables(spark, tables_dir)
    return audience.user_sessions(t.feed, t.message, t.slices, valid_from, valid_to)


def rolling_hour_users(spark: SparkSession, tables_dir: str, start_day=START_DAY, end_day=END_DAY) -> DataFrame:
    t = Tables(spark, tables_dir)
    return audience.rolling_hour_users(t.feed, t.slices, start_day, end_day)


def user_retention(spark: SparkSession, tables_dir: str, start_day=START_DAY, end_day=END_DAY) -> DataFrame:
    """How many of a day's users come back on each later day, per monitored slice."""
    t = Tables(spark, tables_dir)
    return audience.user_retention(t.feed, t.slices, start_day, end_day)


def trending_posts(spark: SparkSession, tables_dir: str, start_day=START_DAY, end_day=END_DAY, k: int = 10) -> DataFrame:
    return audience.trending_posts(Tables(spark, tables_dir).feed, start_day, end_day, k)


def message_after_view(spark: SparkSession, tables_dir: str, valid_from=VALID_FROM, valid_to=VALID_TO) -> DataFrame:
    t = Tables(spark, tables_dir)
    return audience.message_after_view(t.message, t.feed, valid_from, valid_to)


# ------------------------------------------------------ ingest, quality ----
def _ingest(spark: SparkSession, tables_dir: str, name: str, valid_from, valid_to, store_dir) -> DataFrame:
    store = _store(spark, f"{name}_ingest", store_dir)
    return ingest.ingest_events(spark, read_table(spark, tables_dir, name), store.path(f"clean/{name}"),
                                store.path(f"quarantine/{name}"), valid_from, valid_to)


def feed_event_ingest(spark: SparkSession, tables_dir: str, valid_from=VALID_FROM, valid_to=VALID_TO,
                      store_dir: str | None = None) -> DataFrame:
    return _ingest(spark, tables_dir, "feed_actions", valid_from, valid_to, store_dir)


def message_event_ingest(spark: SparkSession, tables_dir: str, valid_from=VALID_FROM, valid_to=VALID_TO,
                         store_dir: str | None = None) -> DataFrame:
    return _ingest(spark, tables_dir, "message_actions", valid_from, valid_to, store_dir)


def event_quality_report(spark: SparkSession, tables_dir: str, valid_from=VALID_FROM, valid_to=VALID_TO,
                         store_dir: str | None = None) -> DataFrame:
    """Failing-row counts per check; failing rows are written to quarantine
    first and the counts are read from it."""
    store = _store(spark, "event_quality", store_dir)
    tables = {name: read_table(spark, tables_dir, name) for name in ("feed_actions", "message_actions")}
    for name, events in tables.items():
        ingest.quarantine_failures(events, name, store.path("quarantine"), valid_from, valid_to)
    return ingest.report_from_quarantine(spark, tables, spark.read.schema(ingest.QUARANTINE_COUNTS).parquet(store.path("quarantine")))
