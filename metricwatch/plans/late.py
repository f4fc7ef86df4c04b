"""What runs could see: alerts that they missed or raised wrongly for want of late events.

A run judges the day so far from the events received by then.  The table of late
arrivals tells when each late event came.  Events have no id, so copies of
identical rows are counted: of ``m`` copies, the k-th is hidden until the k-th
latest of the arrivals that equal it.

Every copy gets the first run that sees it.  From then on all metrics are sums over
runs (a distinct user counts from the first run that sees any event of theirs), so the
events are read and shuffled once, and each run's view of a series is put together from sums.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from metricwatch.config import BUCKET_SECONDS, DEFAULT_BAND, FEED_DIMENSIONS, KEY, MESSAGE_DIMENSIONS, BandParams
from metricwatch.functions.timecols import bucket_start, day_range, in_range, utc_day
from metricwatch.operators import band, series
from metricwatch.plans import history
from metricwatch.session import materialize

SLICE = ["bucket", "dimension", "slice"]
POINT_PARTITIONS = 32  # sums of slices and runs, whose number doesn't grow with the events


def _row_hashes(columns: list[str]) -> list[Column]:
    """128 bits that name a whole row; nulls are marked, as a hash passes over them."""
    marked = [part for c in columns for part in (F.col(c), F.col(c).isNull())]
    return [F.xxhash64(F.lit(seed), *marked).alias(name) for seed, name in ((1, "a"), (2, "b"))]


def copies_by_first_run(events: DataFrame, late: DataFrame, keep: list[str]) -> DataFrame:
    """``bucket``, ``keep`` and ``seen_from`` (seconds; 0: in time) of every event row.

    Rows are dealt out by user and bucket, which brings identical rows together as
    well as all that a user did there: distinct users need no other shuffle.
    Identical rows meet on a hash, so free texts and columns that aren't kept stay out.
    """
    row = _row_hashes(events.columns)
    first_run = F.unix_seconds(bucket_start("received_at")) + BUCKET_SECONDS
    rows = events.select(bucket_start("time").alias("bucket"), *keep, *row, F.lit(None).cast("long").alias("seen_from"))
    both = rows.unionByName(late.select(bucket_start("time").alias("bucket"), *keep, *row, first_run.alias("seen_from")))
    latest_first = Window.partitionBy("user_id", "bucket", "a", "b").orderBy(F.desc_nulls_last("seen_from"))
    there = F.count_if(F.col("seen_from").isNull()).over(latest_first.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    told = both.repartition("user_id", "bucket").select("*", there.alias("there"), F.row_number().over(latest_first).alias("nth"))
    # each arrival stands for one event row, the latest arrivals first; one that equals no event row hides nothing
    return told.where("nth <= there").select("bucket", *keep, F.coalesce("seen_from", F.lit(0)).alias("seen_from"))


def _points_by_run(sums: DataFrame, dataset: str, metrics: list[tuple[str, Column, Column]], slices: DataFrame) -> DataFrame:
    """Series rows with ``seen_from``, whose ``value`` is what that run adds to the point."""
    at = F.struct("bucket", "seen_from").alias("at")
    return series._unpivot(sums.select("*", at), dataset, metrics, slices, time_col="at").select(*KEY, "bucket.bucket", "bucket.seen_from", "value")


def feed_points_by_run(feed: DataFrame, late: DataFrame, slices: DataFrame) -> DataFrame:
    seen = copies_by_first_run(feed, late, ["user_id", "action", *FEED_DIMENSIONS])
    rows = series.slice_rows(series.mark_first_rows(seen, FEED_DIMENSIONS, order="seen_from"), slices, "feed", FEED_DIMENSIONS,
                             ["bucket", "user_id", "action", "seen_from", *[f"first_{d}" for d in FEED_DIMENSIONS]])
    is_like, is_view = (F.col("action") == action for action in ("like", "view"))
    sums = rows.groupBy(*SLICE, "seen_from").agg(
        F.count(F.when(series.is_first_in_slice(FEED_DIMENSIONS), F.col("user_id"))).alias("users"),
        F.count(F.when(is_like, F.col("user_id"))).alias("likes"), F.count(F.when(is_view, F.col("user_id"))).alias("views"),
        F.max(is_like).alias("has_likes"), F.max(is_view).alias("has_views"))
    return _points_by_run(sums, "feed", [("user", F.col("users"), F.lit(True)), ("like", F.col("likes"), F.col("has_likes")),
                                         ("view", F.col("views"), F.col("has_views"))], slices)


def message_points_by_run(message: DataFrame, late: DataFrame, slices: DataFrame) -> DataFrame:
    seen = copies_by_first_run(message, late, ["user_id", "reciever_id", *MESSAGE_DIMENSIONS])
    rows = series.slice_rows(seen, slices, "message", MESSAGE_DIMENSIONS, ["bucket", "user_id", "reciever_id", "seen_from"])
    sums = rows.groupBy(*SLICE, "seen_from").agg(F.count("user_id").alias("senders"), F.count("reciever_id").alias("receivers"))
    return _points_by_run(sums, "message", [("user", F.col("senders"), F.lit(True)), ("mess", F.col("receivers"), F.lit(True))], slices)


def audit(points: DataFrame, params: BandParams = DEFAULT_BAND) -> DataFrame:
    """Points whose verdict at their own run differs from the one on all events.

    ``points`` has ``KEY``, ``bucket``, ``seen_from`` and ``value``.  A run's view joins
    the sums of one series and day, whose number doesn't grow with the events.
    """
    day_key = [*KEY, "day"]
    points = points.withColumn("day", utc_day("bucket"))
    whole = history.intraday_replay(points.groupBy(*KEY, "bucket").agg(F.sum("value").alias("value")), params).select(
        *KEY, "bucket", F.col("value").alias("full_value"), F.col("is_alert").alias("full_alert"))

    # runs that some event of the same day was hidden from; all others agree with the whole
    own_run = F.unix_seconds("bucket") + BUCKET_SECONDS
    midnight = F.unix_date("day").cast("long") * 86400
    last = F.least(F.col("seen_from") - 2 * BUCKET_SECONDS, midnight + 86400 - BUCKET_SECONDS)
    blind = points.where(F.col("seen_from") > own_run).select(
        *day_key, F.explode(F.sequence(F.unix_seconds("bucket"), last, F.lit(BUCKET_SECONDS).cast("long"))).alias("at")).distinct()
    blind = blind.join(whole.select(*KEY, F.unix_seconds("bucket").alias("at")), [*KEY, "at"], "left_semi")

    view = blind.join(points, day_key).where((F.unix_seconds("bucket") <= F.col("at")) & (F.col("seen_from") <= F.col("at") + BUCKET_SECONDS))
    view = view.groupBy(*KEY, "at", "bucket").agg(F.sum("value").alias("value"))
    # the newest point's band depends on this many points
    from_newest = F.row_number().over(Window.partitionBy(*KEY, "at").orderBy(F.desc("bucket")))
    view = view.withColumn("from_newest", from_newest).where(F.col("from_newest") <= params.n + params.lag + 1)
    seen = band.replay_verdicts(view, params, [*KEY, "at"]).where(F.unix_seconds("bucket") == F.col("at")).select(
        *KEY, "at", F.col("value").alias("seen_value"), F.col("is_alert").alias("seen_alert"))

    both = whole.withColumn("at", F.unix_seconds("bucket")).join(blind.drop("day").join(seen, [*KEY, "at"], "left"), [*KEY, "at"])
    both = both.withColumn("seen_alert", F.coalesce("seen_alert", F.lit(0)))
    outcome = F.when(F.col("full_alert") == 1, "missed").otherwise("false")
    return both.where("full_alert <> seen_alert").select(*KEY, "bucket", "full_value", "seen_value", "full_alert", "seen_alert", outcome.alias("outcome"))


def late_alert_audit(feed: DataFrame, message: DataFrame, late_feed: DataFrame, late_message: DataFrame, slices: DataFrame,
                     start_day: date | str, end_day: date | str, params: BandParams = DEFAULT_BAND) -> DataFrame:
    """Alerts of the given days that runs missed, or raised though all events together don't."""
    days = in_range("time", *day_range(start_day, end_day))
    points = feed_points_by_run(feed.where(days), late_feed.where(days), slices).unionByName(
        message_points_by_run(message.where(days), late_message.where(days), slices))
    return audit(materialize(points.repartition(POINT_PARTITIONS, *KEY, "bucket")), params)
