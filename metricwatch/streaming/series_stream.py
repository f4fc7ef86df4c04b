"""Streaming sliced series, daily CTR and approximate active users.

Events are read as streams in arrival order.  Rows with implausible times
are dropped *before* the watermark so a broken clock far in the future
cannot close every window early.  Each 15-minute window is emitted once, in
append mode, when the watermark (newest event time minus ``delay``) passes
its end.

Exact distinct users are two chained aggregations: first per (window, share
of the users), whose state is one set of users with the values they had in all
dimensions, then per (window, slice).  An event enters one set however many
slices it falls in, and the store holds a few sets for each window instead of a
row for each user.  Likes and views are counted in the second one.  Approximate
users keep one fixed-size HyperLogLog++ sketch per (window, slice).

An optional ``clock`` stream of ``time`` rows advances event time without
being counted; a bounded replay uses it to close the last windows.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metricwatch.config import (FEED_DIMENSIONS, MESSAGE_DIMENSIONS, STREAM_DELAY, VALID_FROM, VALID_TO)
from metricwatch.functions.joins import bounded_broadcast
from metricwatch.functions.timecols import as_utc, in_range, utc_day
from metricwatch.operators import series as ops

WINDOW = "15 minutes"
USER_SHARES = 16  # sets that the users of one window are divided into


def timed(events: DataFrame, valid_from: datetime | str, valid_to: datetime | str, delay: str,
          clock: DataFrame | None = None) -> DataFrame:
    """Plausible rows (and clock ticks) with a watermark on ``time``; a
    ``_tick`` column marks clock rows, which must be dropped before counting."""
    rows = events.where(in_range("time", as_utc(valid_from), as_utc(valid_to))).withColumn("_tick", F.lit(False))
    if clock is not None:
        ticks = clock.select("time")
        for c in events.columns:
            if c != "time":
                ticks = ticks.withColumn(c, F.lit(None).cast(events.schema[c].dataType))
        rows = rows.unionByName(ticks.withColumn("_tick", F.lit(True)))
    return rows.withWatermark("time", delay)


def _counted(rows: DataFrame) -> DataFrame:
    """Drop clock rows after the watermark has seen them.  The predicate
    reads the event-time column, so the optimizer cannot push it below the
    watermark (which would hide the ticks from it)."""
    keep = F.when(F.col("_tick"), F.col("time").isNull()).otherwise(F.lit(True))
    return rows.where(keep).drop("_tick")


def _closed_window_start(c: str = "window") -> Column:
    return F.col(f"{c}.start")


def _monitored_values(rows: DataFrame, slices: DataFrame, dataset: str, dimensions: Sequence[str]) -> DataFrame:
    """``rows`` with NULL for every value of a dimension that isn't monitored."""
    pairs = ops.monitored_pairs(slices, dataset)
    for d in dimensions:
        wanted = bounded_broadcast(pairs.where(F.col("dimension") == d).select(F.col("slice").alias("_value")).distinct(), source=slices)
        rows = rows.join(wanted, F.col(d) == F.col("_value"), "left").drop(d).withColumnRenamed("_value", d)
    return rows


def _users_by_value(dimension: str) -> Column:
    """Distinct users of each value of ``dimension`` in the set ``seen``."""
    values = F.array_distinct(F.transform("seen", lambda x: x[dimension]))
    users = lambda value: F.array_distinct(F.transform(F.filter("seen", lambda x: x[dimension] == value), lambda x: x["user_id"]))
    return F.transform(F.filter(values, lambda v: v.isNotNull()), lambda v: F.struct(
        F.lit(dimension).alias("dimension"), v.alias("slice"), F.size(F.filter(users(v), lambda u: u.isNotNull())).alias("users")))


def feed_stream_series(feed: DataFrame, slices: DataFrame, valid_from=VALID_FROM, valid_to=VALID_TO,
                       delay: str = STREAM_DELAY, clock: DataFrame | None = None) -> DataFrame:
    rows = _counted(timed(feed, valid_from, valid_to, delay, clock))
    share = F.pmod(F.xxhash64("user_id"), F.lit(USER_SHARES)).alias("share")
    per_share = _monitored_values(rows, slices, "feed", FEED_DIMENSIONS).groupBy(F.window("time", WINDOW), share).agg(
        F.collect_set(F.struct("user_id", *FEED_DIMENSIONS)).alias("seen"))
    users = per_share.select(F.window_time("window").alias("time"), F.inline(F.concat(*map(_users_by_value, FEED_DIMENSIONS))))

    is_like = F.col("action") == "like"
    is_view = F.col("action") == "view"
    actions = ops.slice_rows(rows, slices, "feed", FEED_DIMENSIONS, ["time", "user_id", "action"])
    per_slice = users.unionByName(actions, allowMissingColumns=True).groupBy(F.window("time", WINDOW), "dimension", "slice").agg(
        F.sum("users").alias("users"),
        F.count(F.when(is_like, F.col("user_id"))).alias("likes"),
        F.count(F.when(is_view, F.col("user_id"))).alias("views"),
        F.max(is_like).alias("has_like"), F.max(is_view).alias("has_view"))
    per_slice = per_slice.withColumn("bucket", _closed_window_start())
    return ops._unpivot(per_slice, "feed", [
        ("user", F.col("users"), F.lit(True)),
        ("like", F.col("likes"), F.col("has_like")),
        ("view", F.col("views"), F.col("has_view")),
    ], slices)


def message_stream_series(message: DataFrame, slices: DataFrame, valid_from=VALID_FROM, valid_to=VALID_TO,
                          delay: str = STREAM_DELAY, clock: DataFrame | None = None) -> DataFrame:
    rows = _counted(timed(message, valid_from, valid_to, delay, clock))
    sliced = ops.slice_rows(rows, slices, "message", MESSAGE_DIMENSIONS, ["time", "user_id", "reciever_id"])
    agg = sliced.groupBy(F.window("time", WINDOW), "dimension", "slice").agg(
        F.count("user_id").alias("senders"), F.count("reciever_id").alias("receivers"))
    agg = agg.withColumn("bucket", _closed_window_start())
    return ops._unpivot(agg, "message", [
        ("user", F.col("senders"), F.lit(True)),
        ("mess", F.col("receivers"), F.lit(True)),
    ], slices)


def daily_ctr_stream(feed: DataFrame, valid_from=VALID_FROM, valid_to=VALID_TO, delay: str = STREAM_DELAY,
                     clock: DataFrame | None = None) -> DataFrame:
    rows = _counted(timed(feed.select("time", "action"), valid_from, valid_to, delay, clock))
    agg = rows.groupBy(F.window("time", "1 day")).agg(
        F.count_if(F.col("action") == "view").alias("views"),
        F.count_if(F.col("action") == "like").alias("likes"))
    return ops.with_ctr(agg.select(utc_day(F.col("window.start")).alias("day"), "views", "likes"))


def approx_users_stream(feed: DataFrame, slices: DataFrame, valid_from=VALID_FROM, valid_to=VALID_TO,
                        delay: str = STREAM_DELAY, clock: DataFrame | None = None, rsd: float = 0.01) -> DataFrame:
    rows = _counted(timed(feed, valid_from, valid_to, delay, clock))
    sliced = ops.slice_rows(rows, slices, "feed", FEED_DIMENSIONS, ["time", "user_id"], metrics=["user"])
    agg = sliced.groupBy(F.window("time", WINDOW), "dimension", "slice").agg(
        F.approx_count_distinct("user_id", rsd).alias("users_approx"))
    return agg.select("dimension", "slice", _closed_window_start().alias("bucket"), "users_approx")


def write_append(stream: DataFrame, path: str, checkpoint: str, partition_cols: Sequence[str] = (),
                 available_now: bool = True):
    """Append to a Parquet folder with exactly-once file commits; a restart
    from ``checkpoint`` continues without duplicates or gaps."""
    w = stream.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint)
    if partition_cols:
        w = w.partitionBy(*partition_cols)
    if available_now:
        w = w.trigger(availableNow=True)
    return w.start(path)
