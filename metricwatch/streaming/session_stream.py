"""Streaming user sessions.

A slice's session lies within a session of all the user's events, so a user's
events are kept once, whatever the number of slices.  Each micro-batch
(``foreachBatch``) joins the events kept so far, sums the sessions that no event
can prolong any more, and keeps the events of the others for the next batch.
Both tables are written by batch, so a batch that is tried again replaces what
its first try has written.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from metricwatch.config import FEED_DIMENSIONS, STREAM_DELAY, VALID_FROM, VALID_TO
from metricwatch.functions.joins import bounded_broadcast
from metricwatch.plans import audience
from metricwatch.plans.store import MonitorStore, overwrite_partitions
from metricwatch.streaming.series_stream import timed

OPEN_SCHEMA = "time timestamp, user_id long, os string, country string, source string, turn int"
ENDED_SCHEMA = "dimension string, slice string, bucket timestamp, sessions long, events long, seconds double, batch long"
_GAP = audience.SESSION_GAP_SECONDS * 1_000_000


def _settled_until(rows: DataFrame, delay: str) -> int | None:
    """Microsecond before which no event counts any more after ``rows``."""
    return rows.agg(F.unix_micros(F.max("time") - F.expr(f"INTERVAL '{delay}'"))).first()[0]


def with_session_end(rows: DataFrame) -> DataFrame:
    """Events dealt out by user, with the last event's time of their session over all slices."""
    latest_first = Window.partitionBy("user_id").orderBy(F.desc("time"))
    pause = F.unix_micros(F.lag("time").over(latest_first)) - F.unix_micros("time")
    rows = rows.repartition("user_id").withColumn("is_last", F.coalesce(pause >= _GAP, F.lit(True)))
    end = F.last(F.when(F.col("is_last"), F.col("time")), ignorenulls=True)
    return rows.withColumn("end", end.over(latest_first.rowsBetween(Window.unboundedPreceding, 0))).drop("is_last")


def settle_batch(batch: DataFrame, batch_id: int, slices: DataFrame, store: MonitorStore, delay: str) -> None:
    """Store the sums of all sessions that have ended, and the events of those that have not.

    Open events take turns between two partitions, one read and one written.
    The newest event is always among them and tells how far time has come.
    """
    kept = store.read_or_empty(store.path("open_events"), OPEN_SCHEMA).where(F.col("turn") == (batch_id + 1) % 2).drop("turn")
    before = _settled_until(kept, delay)
    if before is not None:
        batch = batch.where(F.col("time") >= F.timestamp_micros(F.lit(before)))
    rows = kept.unionByName(batch)
    until = _settled_until(rows, delay)
    if until is None:
        return
    ended = lambda c: F.col(c) <= F.timestamp_micros(F.lit(until - _GAP))
    recent = rows.where(~ended("time")).select(F.col("user_id").alias("recent")).distinct()
    of_recent = rows.join(bounded_broadcast(recent), F.col("user_id").eqNullSafe(F.col("recent")), "left_semi")
    still_open = with_session_end(of_recent).where(~ended("end")).drop("end")
    overwrite_partitions(still_open.withColumn("turn", F.lit(batch_id % 2)), store.path("open_events"), ["turn"])
    # clock rows have no user
    done = with_session_end(rows.where(F.col("user_id").isNotNull())).where(ended("end"))
    sums = audience.by_session_start(done, slices).withColumn("batch", F.lit(batch_id).cast("long"))
    overwrite_partitions(sums, store.path("sessions"), ["batch"], cluster=True)


def start_session_stream(feed: DataFrame, message: DataFrame, slices: DataFrame, store: MonitorStore, valid_from: datetime | str = VALID_FROM,
                         valid_to: datetime | str = VALID_TO, delay: str = STREAM_DELAY, clock: DataFrame | None = None, available_now: bool = True):
    """Start summing sessions over feed and message event streams."""
    rows = timed(audience.active_rows(feed, message), valid_from, valid_to, delay, clock).select("time", "user_id", *FEED_DIMENSIONS)
    w = (rows.writeStream.option("checkpointLocation", store.path("_checkpoints/sessions"))
         .foreachBatch(lambda df, batch_id: settle_batch(df, batch_id, slices, store, delay)))
    if available_now:
        w = w.trigger(availableNow=True)
    return w.start()


def stored_sessions(spark: SparkSession, store: MonitorStore) -> DataFrame:
    """Ended sessions per slice and bucket in which they started."""
    return store.read_or_empty(store.path("sessions"), ENDED_SCHEMA).groupBy("dimension", "slice", "bucket").agg(
        *[F.sum(c).alias(c) for c in ("sessions", "events", "seconds")])
