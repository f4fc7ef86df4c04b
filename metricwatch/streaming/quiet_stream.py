"""Alarms for monitored series that fall silent.

The band checks judge the last point of a series, so they never notice that
points stop coming.  Here each series keeps its last point as state and an
event-time timer at the moment when ``quiet`` buckets have passed without
another one.  A timer fires only after all windows before it have closed, so
late events within the delay don't cause false alarms.  Every monitored series
begins with a timer, also one that never gets a point.
"""

from __future__ import annotations

from collections.abc import Iterator
from datetime import datetime
from typing import Any

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from metricwatch.config import BUCKET_SECONDS, KEY, STREAM_DELAY, VALID_FROM, VALID_TO
from metricwatch.functions.timecols import as_utc, utc_day
from metricwatch.plans import report
from metricwatch.plans.store import MonitorStore
from metricwatch.session import rocksdb_state
from metricwatch.streaming import series_stream as ss
from metricwatch.streaming.alert_stream import _append_new

QUIET_BUCKETS = 4

ALARM_SCHEMA = "dataset string, metric string, dimension string, slice string, silent_from timestamp, alarm_at timestamp, last_value double, day date"
_FOUND = "dataset string, metric string, dimension string, slice string, silent_from long, last_value double"


class SilenceProcessor(StatefulProcessor):
    """State of a series: since when it has no point (epoch seconds), the value before that, and whether that was reported."""

    def __init__(self, quiet: int, valid_to: int):
        self.quiet_seconds, self.valid_to = quiet * BUCKET_SECONDS, valid_to

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.state = handle.getValueState("silence", "silent_from long, last_value double, reported boolean")

    def _wait(self, silent_from: int, value: float | None) -> None:
        for timer in list(self.handle.listTimers()):
            self.handle.deleteTimer(timer)
        self.state.update((silent_from, value, False))
        if silent_from + self.quiet_seconds <= self.valid_to:
            self.handle.registerTimer((silent_from + self.quiet_seconds) * 1000)

    def handleInitialState(self, key: Any, initialState: pd.DataFrame, timerValues: Any) -> None:
        self._wait(int(initialState["silent_from"].iloc[0]), None)

    def handleInputRows(self, key: Any, rows: Iterator[pd.DataFrame], timerValues: Any) -> Iterator[pd.DataFrame]:
        # at most one row for each bucket that closed since the last batch
        points = pd.concat(list(rows)).sort_values("at")
        silent_from, value, reported = self.state.get()
        found = []
        for at, new_value in zip(points["at"].tolist(), points["value"].tolist()):
            if at - silent_from >= self.quiet_seconds and not reported:
                found.append((*key, silent_from, value))
            silent_from, value, reported = at + BUCKET_SECONDS, new_value, False
        self._wait(silent_from, value)
        yield _frame(found)

    def handleExpiredTimer(self, key: Any, timerValues: Any, expiredTimerInfo: Any) -> Iterator[pd.DataFrame]:
        silent_from, value, _ = self.state.get()
        self.state.update((silent_from, value, True))
        yield _frame([(*key, silent_from, value)])

    def close(self) -> None:
        pass


def _frame(found: list[tuple]) -> pd.DataFrame:
    return pd.DataFrame(found, columns=[*KEY, "silent_from", "last_value"]).astype({"silent_from": "int64", "last_value": "float64"})


def silences(points: DataFrame, slices: DataFrame, valid_from: datetime | str, valid_to: datetime | str, quiet: int) -> DataFrame:
    """One row per silence of ``quiet`` buckets or more, from a stream of closed points."""
    begin, end = (int(as_utc(t).timestamp()) for t in (valid_from, valid_to))
    monitored = slices.where(F.col("metric") != "ctr").select(*KEY).distinct().withColumn("silent_from", F.lit(begin))
    found = points.select(*KEY, F.unix_seconds("bucket").alias("at"), "value").groupBy(*KEY).transformWithStateInPandas(
        SilenceProcessor(quiet, end), _FOUND, "Append", "EventTime", initialState=monitored.groupBy(*KEY))
    value = F.when(~F.isnan("last_value"), F.col("last_value"))
    return found.select(*KEY, F.timestamp_seconds("silent_from").alias("silent_from"),
                        F.timestamp_seconds(F.col("silent_from") + quiet * BUCKET_SECONDS).alias("alarm_at"), value.alias("last_value"))


def deliver_batch(batch: DataFrame, store: MonitorStore, routes: DataFrame) -> None:
    """Append the batch's alarms and their outbox records, skipping those that an interrupted try has written."""
    alarms = batch.withColumn("day", utc_day("silent_from")).persist()
    try:
        days = [r.day for r in alarms.select("day").distinct().collect()]
        if days:
            _append_new(batch.sparkSession, alarms, store.path("silences"), ALARM_SCHEMA, days, [*KEY, "silent_from"])
            store.deliver(report.silence_records(alarms, routes), days=days)
    finally:
        alarms.unpersist()


def start_quiet_stream(feed: DataFrame, message: DataFrame, slices: DataFrame, routes: DataFrame, store: MonitorStore,
                       valid_from: datetime | str = VALID_FROM, valid_to: datetime | str = VALID_TO, delay: str = STREAM_DELAY,
                       quiet: int = QUIET_BUCKETS, feed_clock: DataFrame | None = None, message_clock: DataFrame | None = None,
                       available_now: bool = True):
    """Start the alarm over feed and message event streams."""
    points = ss.feed_stream_series(feed, slices, valid_from, valid_to, delay, feed_clock).unionByName(
        ss.message_stream_series(message, slices, valid_from, valid_to, delay, message_clock))
    w = (silences(points, slices, valid_from, valid_to, quiet).writeStream.outputMode("append")
         .option("checkpointLocation", store.path("_checkpoints/silences"))
         .foreachBatch(lambda df, _batch_id: deliver_batch(df, store, routes)))
    if available_now:
        w = w.trigger(availableNow=True)
    with rocksdb_state(feed.sparkSession):
        return w.start()


def stored_silences(spark: SparkSession, store: MonitorStore) -> DataFrame:
    return store.read_or_empty(store.path("silences"), ALARM_SCHEMA).drop("day")
