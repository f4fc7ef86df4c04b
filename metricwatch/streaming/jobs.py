"""Streaming jobs over a folder of tables, run until the input is consumed.

Each job starts its query with an available-now trigger, waits for it, and
returns the sink table.  The state (sink, checkpoint) lives under
``store_dir``, so running the job again resumes where it stopped.

``clock_dir`` optionally names a folder of ``time`` rows streamed alongside
the events; they only advance event time.  Over a finished, bounded input the
last windows close only once event time passes their end plus the delay, and
clock rows provide exactly that.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from metricwatch.config import STREAM_DELAY, VALID_FROM, VALID_TO
from metricwatch.plans.store import MonitorStore
from metricwatch.session import run_dir
from metricwatch.sources.tables import Tables, read_stream
from metricwatch.streaming import alert_stream, quiet_stream, session_stream
from metricwatch.streaming import series_stream as ss


def _clock(spark: SparkSession, clock_dir: str | None) -> DataFrame | None:
    if clock_dir is None:
        return None
    return spark.readStream.schema("time timestamp").parquet(clock_dir)


def _store(spark: SparkSession, job: str, store_dir: str | None) -> MonitorStore:
    return MonitorStore(spark, store_dir or run_dir(spark, job))


def _run(spark: SparkSession, stream: DataFrame, store: MonitorStore, name: str) -> DataFrame:
    return _run_all(spark, {name: stream}, store)[name]


def _run_all(spark: SparkSession, streams: dict[str, DataFrame], store: MonitorStore) -> dict[str, DataFrame]:
    """Start every stream, wait for all of them, return their sink tables."""
    queries = {name: ss.write_append(s, store.path(name), store.path(f"_checkpoints/{name}"))
               for name, s in streams.items()}
    for q in queries.values():
        q.awaitTermination()
    return {name: spark.read.parquet(store.path(name)).select(*s.columns) for name, s in streams.items()}


def stream_metric_series(spark: SparkSession, tables_dir: str, valid_from=VALID_FROM, valid_to=VALID_TO,
                         delay: str = STREAM_DELAY, store_dir: str | None = None,
                         clock_dir: str | None = None) -> DataFrame:
    """Every closed 15-minute bucket of every monitored feed and message series."""
    t = Tables(spark, tables_dir)
    store = _store(spark, "stream_metric_series", store_dir)
    feed = ss.feed_stream_series(read_stream(spark, tables_dir, "feed_actions"), t.slices, valid_from, valid_to,
                                 delay, _clock(spark, clock_dir))
    message = ss.message_stream_series(read_stream(spark, tables_dir, "message_actions"), t.slices, valid_from,
                                       valid_to, delay, _clock(spark, clock_dir))
    out = _run_all(spark, {"feed_series": feed, "message_series": message}, store)
    return out["feed_series"].unionByName(out["message_series"])


def stream_daily_ctr(spark: SparkSession, tables_dir: str, valid_from=VALID_FROM, valid_to=VALID_TO,
                     delay: str = STREAM_DELAY, store_dir: str | None = None,
                     clock_dir: str | None = None) -> DataFrame:
    store = _store(spark, "stream_daily_ctr", store_dir)
    s = ss.daily_ctr_stream(read_stream(spark, tables_dir, "feed_actions"), valid_from, valid_to, delay,
                            _clock(spark, clock_dir))
    return _run(spark, s, store, "daily_ctr")


def stream_approx_active_users(spark: SparkSession, tables_dir: str, valid_from=VALID_FROM, valid_to=VALID_TO,
                               delay: str = STREAM_DELAY, store_dir: str | None = None,
                               clock_dir: str | None = None) -> DataFrame:
    t = Tables(spark, tables_dir)
    store = _store(spark, "stream_approx_active_users", store_dir)
    s = ss.approx_users_stream(read_stream(spark, tables_dir, "feed_actions"), t.slices, valid_from, valid_to,
                               delay, _clock(spark, clock_dir))
    return _run(spark, s, store, "approx_users")


def stream_alerts(spark: SparkSession, tables_dir: str, valid_from=VALID_FROM, valid_to=VALID_TO,
                  delay: str = STREAM_DELAY, store_dir: str | None = None, clock_dir: str | None = None) -> DataFrame:
    """Verdict of every closed bucket of every intraday series, judged as it
    arrived; alerting points are delivered to the outbox once."""
    t = Tables(spark, tables_dir)
    store = _store(spark, "stream_alerts", store_dir)
    q = alert_stream.start_alert_stream(
        spark, read_stream(spark, tables_dir, "feed_actions"), read_stream(spark, tables_dir, "message_actions"),
        t.slices, t.routes, store, valid_from, valid_to, delay, _clock(spark, clock_dir), _clock(spark, clock_dir))
    q.awaitTermination()
    return alert_stream.stream_verdicts(spark, store)


def stream_quiet_series(spark: SparkSession, tables_dir: str, valid_from=VALID_FROM, valid_to=VALID_TO,
                        delay: str = STREAM_DELAY, quiet: int = quiet_stream.QUIET_BUCKETS, store_dir: str | None = None,
                        clock_dir: str | None = None) -> DataFrame:
    """Every silence of a monitored series; its alarm is delivered to the outbox once."""
    t = Tables(spark, tables_dir)
    store = _store(spark, "stream_quiet_series", store_dir)
    q = quiet_stream.start_quiet_stream(
        read_stream(spark, tables_dir, "feed_actions"), read_stream(spark, tables_dir, "message_actions"), t.slices, t.routes,
        store, valid_from, valid_to, delay, quiet, _clock(spark, clock_dir), _clock(spark, clock_dir))
    q.awaitTermination()
    return quiet_stream.stored_silences(spark, store)


def stream_user_sessions(spark: SparkSession, tables_dir: str, valid_from=VALID_FROM, valid_to=VALID_TO,
                         delay: str = STREAM_DELAY, store_dir: str | None = None, clock_dir: str | None = None) -> DataFrame:
    """Sessions as they end, summed per slice and bucket in which they started."""
    store = _store(spark, "stream_user_sessions", store_dir)
    feed, message = (read_stream(spark, tables_dir, name) for name in ("feed_actions", "message_actions"))
    q = session_stream.start_session_stream(feed, message, Tables(spark, tables_dir).slices, store, valid_from, valid_to, delay, _clock(spark, clock_dir))
    q.awaitTermination()
    return session_stream.stored_sessions(spark, store)
