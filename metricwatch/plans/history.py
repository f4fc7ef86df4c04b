"""Series history over whole days, and what it feeds: historical replay,
day-over-day comparison, alert episodes and the band parameter sweep.

History is the long series table for whole UTC days, partitioned by ``day``
when stored.  Intraday history restarts at midnight, so every window here is
partitioned by series *and* day: a day of one series (at most 96 points) is
the unit of work, and a month of history spreads over days x series tasks.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from metricwatch.config import DEFAULT_BAND, KEY, BandParams
from metricwatch.functions.timecols import as_day, day_range, in_range, utc_day
from metricwatch.operators import band, series
from metricwatch.plans.store import with_day_markers

DAY_KEY = [*KEY, "day"]


def series_history(feed: DataFrame, message: DataFrame, slices: DataFrame, start_day: date | str,
                   end_day: date | str, distinct_senders: bool = False) -> DataFrame:
    """Points of every monitored intraday series for the whole days in range."""
    lo, hi = day_range(start_day, end_day)
    f = series.feed_series(feed.where(in_range("time", lo, hi)), slices)
    m = series.message_series(message.where(in_range("time", lo, hi)), slices, distinct_senders)
    return f.unionByName(m)


def with_day(points: DataFrame) -> DataFrame:
    return points.withColumn("day", utc_day("bucket"))


def without_markers(stored: DataFrame) -> DataFrame:
    return stored.where(F.col("bucket").isNotNull())


def daily_ctr_range(feed: DataFrame, start_day: date | str, end_day: date | str) -> DataFrame:
    """views, likes, ctr per UTC day in the range; times outside are ignored."""
    lo, hi = day_range(start_day, end_day)
    return series.daily_ctr(feed.select("time", "action").where(in_range("time", lo, hi)))


def intraday_replay(history: DataFrame, params: BandParams = DEFAULT_BAND) -> DataFrame:
    """Each intraday point judged when it was the newest: quartiles from the
    same day's earlier points, trailing smoothing, no look-ahead."""
    return band.replay_verdicts(with_day(history), params, DAY_KEY).drop("day")


def ctr_replay(daily: DataFrame, start_day: date | str, end_day: date | str, lookback: int = 8,
               params: BandParams = DEFAULT_BAND) -> DataFrame:
    """Daily CTR verdict of each day D in range, judged on the days D-7 .. D.

    Each daily row is copied to the ``lookback`` anchor days whose window it
    lies in (a fixed fan-out), and each anchor's window is judged like the
    daily check; the anchor's own row carries the verdict.
    """
    s, e = as_day(start_day), as_day(end_day)
    anchored = (daily.withColumn("anchor", F.explode(F.sequence(F.col("day"), F.date_add("day", lookback - 1))))
                .where((F.col("anchor") >= F.lit(s)) & (F.col("anchor") <= F.lit(e))))
    pts = anchored.select(F.lit("feed").alias("dataset"), F.lit("ctr").alias("metric"), F.lit("all").alias("dimension"),
                      F.lit("all").alias("slice"),
                      F.timestamp_seconds(F.unix_date("day").cast("long") * 86400).alias("bucket"),
                      F.col("ctr").cast("double").alias("value"), "anchor", "day")
    judged = band.latest_rows(band.verdicts(pts, params, [*KEY, "anchor"]), [*KEY, "anchor"])
    return judged.where(F.col("day") == F.col("anchor")).select(*band.VERDICT_COLUMNS)


def alert_replay(feed: DataFrame, message: DataFrame, slices: DataFrame, start_day: date | str,
                 end_day: date | str, params: BandParams = DEFAULT_BAND, with_ctr: bool = True) -> DataFrame:
    intraday = intraday_replay(series_history(feed, message, slices, start_day, end_day), params)
    if not with_ctr:
        return intraday
    s = as_day(start_day)
    daily = daily_ctr_range(feed, s - timedelta(days=7), end_day)
    return intraday.unionByName(ctr_replay(daily, start_day, end_day, params=params))


def alert_episodes(replay: DataFrame) -> DataFrame:
    """Maximal runs of consecutive alerting points per series (gaps and islands)."""
    part = [*KEY, "day_group"]
    r = replay.withColumn("day_group", F.when(F.col("metric") == "ctr", F.lit(None).cast("date"))
                          .otherwise(utc_day("bucket")))
    w_all = Window.partitionBy(*part).orderBy("bucket")
    w_flag = Window.partitionBy(*part, "is_alert").orderBy("bucket")
    islands = (r.withColumn("_grp", F.row_number().over(w_all) - F.row_number().over(w_flag))
               .where(F.col("is_alert") == 1))
    return (islands.groupBy(*part, "_grp").agg(
        F.min("bucket").alias("start_bucket"), F.max("bucket").alias("end_bucket"),
        F.count(F.lit(1)).alias("points"), F.min("value").alias("min_value"), F.max("value").alias("max_value"))
        .select(*KEY, "start_bucket", "end_bucket", "points", "min_value", "max_value"))


def alert_daily_summary(replay: DataFrame) -> DataFrame:
    judged = F.col("low").isNotNull() & F.col("up").isNotNull()
    alerting_series = F.when(F.col("is_alert") == 1, F.concat_ws("\u0001", "dimension", "slice"))
    return (replay.groupBy(utc_day("bucket").alias("day"), "dataset", "metric").agg(
        F.count(F.lit(1)).alias("points"),
        F.count_if(judged).alias("judged"),
        F.count_if(F.col("is_alert") == 1).alias("alerts"),
        F.count_distinct(alerting_series).alias("series_alerting")))


def day_ago_deviation(history: DataFrame, start_day: date | str, end_day: date | str) -> DataFrame:
    """Each point against the same series' point exactly 24 hours earlier.

    Points are partitioned by series and time of day, so the previous row of
    a partition is the latest earlier day with a point in the same slot; it
    counts only when it is exactly one day older (series have gaps, so this is
    not the 96th earlier point).  One window pass, no self-join."""
    s, e = as_day(start_day), as_day(end_day)
    lo, hi = day_range(s, e)
    slot = F.pmod(F.unix_seconds("bucket"), F.lit(86400))
    w = Window.partitionBy(*KEY, slot).orderBy("bucket")
    prev_bucket = F.lag("bucket").over(w)
    day_ago = F.when(F.unix_seconds(prev_bucket) == F.unix_seconds("bucket") - 86400, F.lag("value").over(w))
    out = history.select(*KEY, "bucket", "value", day_ago.alias("day_ago_value"))
    return (out.where(in_range("bucket", lo, hi))
            .withColumn("deviation", band.deviation(F.col("value"), F.col("day_ago_value"))))


def deviation_levels(deviations: DataFrame) -> DataFrame:
    """How large each series' day-over-day deviations are: exact quantiles of
    their absolute values, to choose an alert threshold from."""
    size = F.abs("deviation")
    levels = {"p50": 0.5, "p90": 0.9, "p95": 0.95, "p99": 0.99}
    found = deviations.where(F.col("deviation").isNotNull()).groupBy(*KEY).agg(
        F.count(F.lit(1)).alias("points"), F.percentile(size, F.array(*map(F.lit, levels.values()))).alias("q"))
    return found.select(*KEY, "points", *[F.col("q")[i].alias(name) for i, name in enumerate(levels)])


def parameter_sweep(history: DataFrame, windows: Sequence[int], widths: Sequence[float]) -> DataFrame:
    """Replay alert counts for every (n, a) of a grid.

    Quartiles depend on n only, so there is one window pass per n; the a grid
    is exploded afterwards and smoothed per (series, day, a)."""
    pts = with_day(history)
    out = None
    for n in windows:
        p = BandParams(n=n)
        q = band.with_rolling_quartiles(pts, p, DAY_KEY)
        q = q.withColumn("a", F.explode(F.array(*[F.lit(float(a)) for a in widths])))
        iqr = F.col("q75") - F.col("q25")
        f = (q.withColumn("raw_low", F.col("q25") - F.col("a") * iqr)
             .withColumn("raw_up", F.col("q75") + F.col("a") * iqr))
        frame = Window.partitionBy(*DAY_KEY, "a").orderBy("bucket").rowsBetween(-p.lag, 0)
        b = f.withColumn("low", F.avg("raw_low").over(frame)).withColumn("up", F.avg("raw_up").over(frame))
        counts = b.groupBy("dataset", "metric", "a").agg(
            F.count_if(F.col("low").isNotNull() & F.col("up").isNotNull()).alias("judged"),
            F.count_if((F.col("value") < F.col("low")) | (F.col("value") > F.col("up"))).alias("alerts"))
        counts = counts.select("dataset", "metric", F.lit(n).cast("int").alias("n"), "a", "judged", "alerts")
        out = counts if out is None else out.unionByName(counts)
    return out


def alert_incidents(episodes: DataFrame, replay: DataFrame, acks: DataFrame) -> DataFrame:
    """Episodes of any intraday series that share a bucket, directly or through others, as one incident each.

    An intraday episode lies within one day, so days are judged apart: an
    incident ends where no episode that began before is still running.
    """
    by_start = Window.partitionBy("day").orderBy("start_bucket", "end_bucket")
    running_to = F.max("end_bucket").over(by_start.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.when(F.col("start_bucket") <= running_to, 0).otherwise(1)
    rows = episodes.where(F.col("metric") != "ctr").withColumn("day", utc_day("start_bucket")).withColumn("opens", opens)
    numbered = rows.withColumn("incident", F.sum("opens").over(by_start.rowsBetween(Window.unboundedPreceding, 0)))
    incidents = numbered.groupBy("day", "incident").agg(
        F.min("start_bucket").alias("start_bucket"), F.max("end_bucket").alias("end_bucket"), F.count(F.lit(1)).alias("episodes"),
        F.count_distinct(F.struct(*KEY)).alias("series"), F.sum("points").alias("alerts"))
    alerts = replay.where((F.col("is_alert") == 1) & (F.col("metric") != "ctr")).select(*KEY, "bucket")
    acked = acks.groupBy(*KEY, "bucket").agg(F.min("acked_at").alias("acked_at")).join(alerts, [*KEY, "bucket"], "left_semi")
    acked = acked.groupBy("bucket").agg(F.min("acked_at").alias("acked_at")).withColumn("day", utc_day("bucket"))
    within = F.col("bucket").between(F.col("start_bucket"), F.col("end_bucket"))
    return (incidents.join(acked, (incidents["day"] == acked["day"]) & within, "left")
            .groupBy("start_bucket", "end_bucket", "episodes", "series", "alerts").agg(F.min("acked_at").alias("first_acked_at")))


def detection_drill(replay: DataFrame, factors: Sequence[float]) -> DataFrame:
    """How often each series would alert, per UTC hour, if a single calm point had been ``factor`` times as high.

    Bands depend on earlier points only, so the changed value meets the band that the point had."""
    calm = replay.where(F.col("low").isNotNull() & F.col("up").isNotNull() & (F.col("is_alert") == 0))
    hour = F.floor(F.pmod(F.unix_seconds("bucket"), F.lit(86400)) / 3600).cast("int").alias("hour")
    supposed = calm.select(*KEY, hour, "value", "low", "up", F.explode(F.array(*[F.lit(float(f)) for f in factors])).alias("factor"))
    changed = F.col("factor") * F.col("value")
    return supposed.groupBy(*KEY, "hour", "factor").agg(
        F.count(F.lit(1)).alias("points"), F.count_if((changed < F.col("low")) | (changed > F.col("up"))).alias("noticed"))
