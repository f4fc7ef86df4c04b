"""Sliced metric series.

One pass per event table: each event is fanned out to the (dimension, slice)
pairs it belongs to (one per dimension, never crossed), kept only where the
pair is monitored, and aggregated once per (bucket, dimension, slice) for all
metrics together.  For exact distinct users the events are dealt out by user
and bucket, which spreads a hot slice over many tasks.  The result is unpivoted into the long series
table ``(dataset, metric, dimension, slice, bucket, value)``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from metricwatch.config import FEED_DIMENSIONS, MESSAGE_DIMENSIONS
from metricwatch.functions.joins import bounded_broadcast
from metricwatch.functions.timecols import bucket_start, day_start, utc_day

SERIES_COLUMNS = ["dataset", "metric", "dimension", "slice", "bucket", "value"]


def monitored_pairs(slices: DataFrame, dataset: str, metrics: Sequence[str] | None = None) -> DataFrame:
    """(dimension, slice) pairs monitored for ``dataset`` (and metrics).

    Used as the build side of semi-joins, where repeated rows change
    nothing, so no de-duplicating shuffle is spent on them."""
    s = slices.where(F.col("dataset") == dataset)
    if metrics is not None:
        s = s.where(F.col("metric").isin(list(metrics)))
    return s.select("dimension", "slice")


def monitored_series(slices: DataFrame, dataset: str) -> DataFrame:
    """(metric, dimension, slice) series monitored for ``dataset``; semi-join build side."""
    return slices.where(F.col("dataset") == dataset).select("metric", "dimension", "slice")


def slice_rows(events: DataFrame, slices: DataFrame, dataset: str, dimensions: Sequence[str],
               keep: Sequence[str], metrics: Sequence[str] | None = None) -> DataFrame:
    """One row per event and monitored slice it falls in.

    A value matches a slice only when equal to it exactly; NULL matches none,
    and an event with an unlisted country still counts for its os and source.
    """
    pairs = F.array(*[F.struct(F.lit(d).alias("dimension"), F.col(d).alias("slice")) for d in dimensions])
    fanned = events.select(*keep, F.inline(pairs)).where(F.col("slice").isNotNull())
    pairs_df = bounded_broadcast(monitored_pairs(slices, dataset, metrics), source=slices)
    return fanned.join(pairs_df, ["dimension", "slice"], "left_semi")


def _unpivot(agg: DataFrame, dataset: str, metrics: Sequence[tuple[str, Column, Column]],
             slices: DataFrame, time_col: str = "bucket") -> DataFrame:
    """(keys, m1, m2, ...) -> long series, keeping only points that exist and
    series that are monitored."""
    arr = F.array(*[F.struct(F.lit(name).alias("metric"), value.cast("double").alias("value"),
                             exists.alias("exists")) for name, value, exists in metrics])
    long = agg.select(time_col, "dimension", "slice", F.inline(arr)).where(F.col("exists"))
    wanted = bounded_broadcast(monitored_series(slices, dataset), source=slices)
    long = long.join(wanted, ["metric", "dimension", "slice"], "left_semi")
    return long.select(F.lit(dataset).alias("dataset"), "metric", "dimension", "slice",
                       F.col(time_col).alias("bucket"), "value")


def mark_first_rows(dealt: DataFrame, columns: Sequence[str], order: str = "bucket") -> DataFrame:
    """``first_<column>``: whether a row is the first, by ``order``, of its user,
    bucket and value.  Rows come dealt out by user and bucket.  The values that a
    user had in earlier rows of the bucket are few, so one sort serves all columns."""
    earlier = Window.partitionBy("user_id", "bucket").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    marked = dealt.withColumns({f"first_{c}": F.collect_set(c).over(earlier) for c in columns})
    return marked.withColumns({f"first_{c}": ~F.array_contains(f"first_{c}", F.col(c)) for c in columns})


def with_first_rows(rows: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """Rows dealt out by user and bucket, and marked with :func:`mark_first_rows`.

    Each distinct user of a slice has one first row, so they are counted without
    a table of all users in a task's memory."""
    return mark_first_rows(rows.repartition("user_id", "bucket"), dimensions)


def is_first_in_slice(dimensions: Sequence[str]) -> Column:
    """Whether a row copied to its slices is marked as first in the slice's dimension."""
    return F.coalesce(*[F.when(F.col("dimension") == d, F.col(f"first_{d}")) for d in dimensions])


def feed_slice_aggregates(feed_rows: DataFrame, slices: DataFrame, time_col: Column | None = None) -> DataFrame:
    """Per (bucket, dimension, slice): distinct users, likes, views and whether
    any like or view row exists.  ``feed_rows`` is already time-filtered."""
    bucket = bucket_start("time") if time_col is None else time_col
    rows = feed_rows.select(bucket.alias("bucket"), "user_id", "action", *FEED_DIMENSIONS)
    rows = slice_rows(with_first_rows(rows, FEED_DIMENSIONS), slices, "feed", FEED_DIMENSIONS,
                      ["bucket", "user_id", "action", *[f"first_{d}" for d in FEED_DIMENSIONS]])
    is_like = F.col("action") == "like"
    is_view = F.col("action") == "view"
    return rows.groupBy("bucket", "dimension", "slice").agg(
        F.count(F.when(is_first_in_slice(FEED_DIMENSIONS), F.col("user_id"))).alias("users"),
        F.count(F.when(is_like, F.col("user_id"))).alias("likes"),
        F.count(F.when(is_view, F.col("user_id"))).alias("views"),
        F.max(is_like).alias("has_like"),
        F.max(is_view).alias("has_view"),
    )


def feed_series(feed_rows: DataFrame, slices: DataFrame) -> DataFrame:
    """Long feed series: user (distinct users, all actions), like, view."""
    agg = feed_slice_aggregates(feed_rows, slices)
    return _unpivot(agg, "feed", [
        ("user", F.col("users"), F.lit(True)),
        ("like", F.col("likes"), F.col("has_like")),
        ("view", F.col("views"), F.col("has_view")),
    ], slices)


def message_slice_aggregates(message_rows: DataFrame, slices: DataFrame, distinct_senders: bool = False) -> DataFrame:
    """Per (bucket, dimension, slice): messages with a known sender (or
    distinct senders) and messages with a known receiver."""
    rows = slice_rows(message_rows.withColumn("bucket", bucket_start("time")), slices, "message",
                      MESSAGE_DIMENSIONS, ["bucket", "user_id", "reciever_id"])
    senders = F.count_distinct("user_id") if distinct_senders else F.count("user_id")
    return rows.groupBy("bucket", "dimension", "slice").agg(
        senders.alias("senders"), F.count("reciever_id").alias("receivers"))


def message_series(message_rows: DataFrame, slices: DataFrame, distinct_senders: bool = False) -> DataFrame:
    """Long message series: user (messages with a sender) and mess (with a receiver)."""
    agg = message_slice_aggregates(message_rows, slices, distinct_senders)
    return _unpivot(agg, "message", [
        ("user", F.col("senders"), F.lit(True)),
        ("mess", F.col("receivers"), F.lit(True)),
    ], slices)


def active_users(feed_rows: DataFrame, slices: DataFrame) -> DataFrame:
    """Exact distinct users per (dimension, slice, bucket) for slices monitored by 'user'."""
    rows = slice_rows(feed_rows.withColumn("bucket", bucket_start("time")), slices, "feed", FEED_DIMENSIONS,
                      ["bucket", "user_id"], metrics=["user"])
    return rows.groupBy("dimension", "slice", "bucket").agg(F.count_distinct("user_id").alias("users"))


def action_counts(feed_rows: DataFrame, slices: DataFrame) -> DataFrame:
    """Likes and views (non-NULL user ids) per (action, dimension, slice, bucket)."""
    rows = feed_rows.where(F.col("action").isin("like", "view"))
    rows = slice_rows(rows.withColumn("bucket", bucket_start("time")), slices, "feed", FEED_DIMENSIONS,
                      ["bucket", "user_id", "action"], metrics=["like", "view"])
    counts = rows.groupBy("action", "dimension", "slice", "bucket").agg(F.count("user_id").alias("events"))
    wanted = bounded_broadcast(monitored_series(slices, "feed").withColumnRenamed("metric", "action"), source=slices)
    return counts.join(wanted, ["action", "dimension", "slice"], "left_semi")


def approx_daily_users(feed_rows: DataFrame, slices: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct users per (day, dimension, slice):
    fixed-size state per group, so a hot slice costs no more memory than a
    quiet one."""
    rows = slice_rows(feed_rows.withColumn("day", utc_day("time")), slices, "feed", FEED_DIMENSIONS,
                      ["day", "user_id"], metrics=["user"])
    return rows.groupBy("day", "dimension", "slice").agg(
        F.approx_count_distinct("user_id", rsd).alias("users_approx"))


def action_slice_series(feed_rows: DataFrame, action: str, dimension: str, slice_value: str) -> DataFrame:
    """(bucket, value) of one action in one slice."""
    if dimension not in FEED_DIMENSIONS:
        raise ValueError(f"unknown feed dimension {dimension!r}")
    rows = feed_rows.where((F.col("action") == action) & (F.col(dimension) == slice_value))
    return (rows.groupBy(bucket_start("time").alias("bucket"))
            .agg(F.count("user_id").cast("double").alias("value")))


def daily_views_likes(feed_rows: DataFrame) -> DataFrame:
    """Views and likes per UTC day; every row counts, exact action spelling."""
    return feed_rows.groupBy(utc_day("time").alias("day")).agg(
        F.count_if(F.col("action") == "view").alias("views"),
        F.count_if(F.col("action") == "like").alias("likes"))


def with_ctr(daily: DataFrame) -> DataFrame:
    """ctr = likes / views, NULL when there are no views."""
    return daily.withColumn("ctr", F.try_divide(F.col("likes").cast("double"), F.col("views").cast("double")))


def daily_ctr(feed_rows: DataFrame) -> DataFrame:
    return with_ctr(daily_views_likes(feed_rows))


def ctr_series(ctr: DataFrame) -> DataFrame:
    """Daily CTR as a long series: (feed, ctr, all, all), bucket = day's midnight."""
    return ctr.select(F.lit("feed").alias("dataset"), F.lit("ctr").alias("metric"), F.lit("all").alias("dimension"),
                      F.lit("all").alias("slice"), day_start("day").alias("bucket"),
                      F.col("ctr").cast("double").alias("value"))
