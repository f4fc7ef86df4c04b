"""How the audience behaves: sessions, rolling reach, return visits, trending posts, and what people did before they wrote."""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from metricwatch.config import BUCKET_SECONDS, FEED_DIMENSIONS
from metricwatch.functions.joins import bounded_broadcast
from metricwatch.functions.timecols import as_day, as_utc, bucket_start, day_range, in_range, utc_day
from metricwatch.operators import series
from metricwatch.operators.asof import last_before
from metricwatch.session import materialize

SESSION_GAP_SECONDS = 30 * 60
BEFORE_MESSAGE_SECONDS = 30 * 60
SKETCH_BITS = 14  # 2^14 registers: a standard error of 0.8 %
HOUR_BUCKETS = 4


def active_rows(feed: DataFrame, message: DataFrame) -> DataFrame:
    """Everything that known users did, in feed and messenger."""
    columns = ["time", "user_id", *FEED_DIMENSIONS]
    return feed.select(*columns).unionByName(message.select(*columns)).where(F.col("user_id").isNotNull())


def sliced_rows(events: DataFrame, slices: DataFrame, keep: list[str]) -> DataFrame:
    """Events per monitored feed slice, among them the slice ``all`` of everything if it is monitored."""
    return series.slice_rows(events.withColumn("all", F.lit("all")), slices, "feed", [*FEED_DIMENSIONS, "all"], keep)


def by_session_start(dealt: DataFrame, slices: DataFrame) -> DataFrame:
    """Sessions of each slice, summed over those that start in the same bucket: a user's events, each less than 30 minutes after the one before.

    Events come dealt out by user, before they are copied to their slices.  Each
    copy finds the start of its session and the pause since the one before; a
    session is as long as its pauses, so sessions are summed without being put
    together first, and one sort is all that a task keeps in memory.
    """
    by_time = Window.partitionBy("user_id", "dimension", "slice").orderBy("time")
    pause = F.unix_micros("time") - F.unix_micros(F.lag("time").over(by_time))
    events = sliced_rows(dealt, slices, ["time", "user_id"]).withColumn("pause", pause)
    events = events.withColumn("pause", F.when(F.col("pause") < SESSION_GAP_SECONDS * 1_000_000, F.col("pause")))
    begins = F.col("pause").isNull()
    start = F.last(F.when(begins, F.col("time")), ignorenulls=True).over(by_time.rowsBetween(Window.unboundedPreceding, 0))
    return events.withColumn("start", start).groupBy("dimension", "slice", bucket_start("start").alias("bucket")).agg(
        F.count_if(begins).alias("sessions"), F.count(F.lit(1)).alias("events"), (F.coalesce(F.sum("pause"), F.lit(0)) / 1e6).alias("seconds"))


def user_sessions(feed: DataFrame, message: DataFrame, slices: DataFrame, valid_from: datetime | str, valid_to: datetime | str) -> DataFrame:
    """Sessions of known users over feed and messenger together, per slice and bucket in which they start."""
    rows = active_rows(feed, message).where(in_range("time", as_utc(valid_from), as_utc(valid_to)))
    return by_session_start(rows.repartition("user_id"), slices)


def rolling_hour_users(feed: DataFrame, slices: DataFrame, start_day: date | str, end_day: date | str) -> DataFrame:
    """Approximate distinct users of the hour that ends with each bucket, per slice.

    Each event enters one sketch, that of its bucket; an hour merges four of them.
    """
    lo, hi = day_range(start_day, end_day)
    hour = timedelta(seconds=BUCKET_SECONDS * (HOUR_BUCKETS - 1))
    rows = feed.where(in_range("time", lo - hour, hi)).withColumn("bucket", bucket_start("time"))
    sliced = series.slice_rows(rows, slices, "feed", FEED_DIMENSIONS, ["bucket", "user_id"], metrics=["user"])
    sketches = sliced.groupBy("dimension", "slice", "bucket").agg(F.hll_sketch_agg("user_id", F.lit(SKETCH_BITS)).alias("users"))
    hours = F.explode(F.array(*[F.timestamp_seconds(F.unix_seconds("bucket") + i * BUCKET_SECONDS) for i in range(HOUR_BUCKETS)]))
    merged = sketches.select("dimension", "slice", hours.alias("bucket"), "users").where(in_range("bucket", lo, hi))
    return merged.groupBy("dimension", "slice", "bucket").agg(F.hll_sketch_estimate(F.hll_union_agg("users")).alias("users_approx"))


def user_retention(feed: DataFrame, slices: DataFrame, start_day: date | str, end_day: date | str) -> DataFrame:
    """How many users of a slice and day are active again, in whatever slice, on each later day of the range.

    Repeated visits are combined before any shuffle, so a user has one row per
    slice and day there, and meets one list of all days on which they came.
    """
    lo, hi = day_range(start_day, end_day)
    rows = feed.where(in_range("time", lo, hi) & F.col("user_id").isNotNull()).withColumn("day", utc_day("time"))
    visits = sliced_rows(rows, slices, ["user_id", "day"]).distinct()
    came = rows.select("user_id", "day").distinct().groupBy("user_id").agg(F.collect_list("day").alias("days"))
    # the day itself counts as 0 days later, which gives the number of its users
    seen = F.explode(F.filter(F.transform("days", lambda day: F.date_diff(day, F.col("day"))), lambda later: later >= 0))
    counts = visits.join(came, "user_id").select("dimension", "slice", "day", seen.alias("days_later")).groupBy(
        "dimension", "slice", "day", "days_later").agg(F.count(F.lit(1)).alias("users"))
    by_day = counts.groupBy("dimension", "slice", "day").agg(
        F.map_from_entries(F.collect_list(F.struct("days_later", "users"))).alias("users"))
    users = lambda later: F.coalesce(F.try_element_at("users", later), F.lit(0).cast("long"))
    last = F.lit(as_day(end_day))
    return by_day.where(F.col("day") < last).select(
        "*", F.explode(F.sequence(F.lit(1), F.date_diff(last, F.col("day")))).alias("days_later")).select(
        "dimension", "slice", "day", "days_later", users(F.lit(0)).alias("users"), users(F.col("days_later")).alias("returned"))


def users_by_post(feed: DataFrame) -> DataFrame:
    """Distinct users of each post and bucket.

    Events are dealt out by user as well, so a viral post spreads over many tasks;
    they are sorted there, so that no task holds a table of users."""
    event = ["bucket", "post_id", "user_id"]
    nth = F.row_number().over(Window.partitionBy(*event).orderBy("user_id"))
    dealt = feed.select(bucket_start("time").alias("bucket"), "post_id", "user_id").repartition(*event)
    return dealt.withColumn("nth", nth).groupBy("bucket", "post_id").agg(F.count_if(F.col("nth") == 1).alias("users"))


def trending_posts(feed: DataFrame, start_day: date | str, end_day: date | str, k: int) -> DataFrame:
    """The posts with the most users in each bucket, and how many ranks they rose since the bucket before.

    A rank depends on the number of users alone, so ranks come from a stored table with
    one row per bucket and number of users.  A post's buckets stand side by side in one
    sort, which tells its users in the bucket before.
    """
    lo, hi = day_range(start_day, end_day)
    posts = users_by_post(feed.where(in_range("time", lo - timedelta(seconds=BUCKET_SECONDS), hi) & F.col("user_id").isNotNull()))
    above = Window.partitionBy("bucket").orderBy(F.desc("users")).rowsBetween(Window.unboundedPreceding, -1)
    ranks = materialize(posts.groupBy("bucket", "users").agg(F.count(F.lit(1)).alias("posts")).select(
        "bucket", "users", (F.coalesce(F.sum("posts").over(above), F.lit(0)) + 1).cast("int").alias("rank")))
    by_time = Window.partitionBy("post_id").orderBy("bucket")
    follows = F.unix_seconds(F.lag("bucket").over(by_time)) == F.unix_seconds("bucket") - BUCKET_SECONDS
    prev_users = F.when(follows & F.col("post_id").isNotNull(), F.lag("users").over(by_time))
    top = posts.withColumn("prev_users", prev_users).join(
        bounded_broadcast(ranks.where((F.col("rank") <= k) & in_range("bucket", lo, hi))), ["bucket", "users"])
    before = ranks.select(F.timestamp_seconds(F.unix_seconds("bucket") + BUCKET_SECONDS).alias("bucket"), F.col("users").alias("prev_users"), F.col("rank").alias("prev_rank"))
    return top.join(before, ["bucket", "prev_users"], "left").select(
        "bucket", "post_id", "users", "rank", "prev_rank", (F.col("prev_rank") - F.col("rank")).alias("rise"))


def message_after_view(message: DataFrame, feed: DataFrame, valid_from: datetime | str, valid_to: datetime | str) -> DataFrame:
    """Each message with the last feed action of its sender in the half hour before."""
    valid = in_range("time", as_utc(valid_from), as_utc(valid_to))
    sent = message.where(valid).select("time", "user_id", "reciever_id")
    found = last_before(sent, feed.where(valid), "user_id", BEFORE_MESSAGE_SECONDS, ["post_id", "action"])
    return found.select("time", "user_id", "reciever_id", F.col("found.time").alias("action_time"), "found.post_id", "found.action")
