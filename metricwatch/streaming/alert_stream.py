"""Streaming monitor: judge each newly closed bucket against its history.

The sliced series stream emits every (series, bucket) once its window has
closed.  Each micro-batch (``foreachBatch``):

1. appends its points to the series history table (partitioned by day),
   skipping points already there, so a retried batch adds nothing twice;
2. reads back only the days the batch touches and judges the batch's points
   as the replay does (same day's earlier points, trailing smoothing);
3. appends their verdicts, and outbox records for the alerting ones, again
   skipping keys already written.

Points of a series-day arrive in bucket order across batches (a window
closes only after all earlier ones), so history is complete when a point is
judged.  The stream checkpoint makes a restarted query resume after the last
committed batch.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metricwatch.config import DEFAULT_BAND, KEY, STREAM_DELAY, VALID_FROM, VALID_TO, BandParams
from metricwatch.functions.timecols import utc_day
from metricwatch.operators import band
from metricwatch.plans import backfill, history, report
from metricwatch.plans.report import OUTBOX_KEY
from metricwatch.plans.store import OUTBOX_SCHEMA, MonitorStore
from metricwatch.streaming import series_stream as ss

HISTORY_SCHEMA = "dataset string, metric string, dimension string, slice string, bucket timestamp, value double, day date"
VERDICT_SCHEMA = ("dataset string, metric string, dimension string, slice string, bucket timestamp, value double, "
                  "prev_value double, low double, up double, deviation double, is_alert int, day date")


def _append_new(spark: SparkSession, rows: DataFrame, path: str, schema: str, days: list, key: list[str]) -> None:
    """Append rows whose key is absent among the given days of the table, as one file a day."""
    existing = (MonitorStore(spark, path).read_or_empty(path, schema)
                .where(F.col("day").isin(days)).select(*key))
    rows.join(existing, key, "left_anti").repartition("day").write.mode("append").partitionBy("day").parquet(path)


def judge_batch(batch: DataFrame, store: MonitorStore, routes: DataFrame, params: BandParams = DEFAULT_BAND) -> None:
    spark = batch.sparkSession
    pts = batch.select(*KEY, "bucket", "value").withColumn("day", utc_day("bucket")).persist()
    try:
        days = [r.day for r in pts.select("day").distinct().collect()]
        if not days:
            return
        key = [*KEY, "bucket"]
        _append_new(spark, pts, store.history_path, HISTORY_SCHEMA, days, key)
        hist = (spark.read.schema(HISTORY_SCHEMA).parquet(store.history_path)
                .where(F.col("day").isin(days)).drop("day"))
        judged = history.intraday_replay(hist, params).join(pts.select(*key), key, "left_semi")
        judged = judged.withColumn("day", utc_day("bucket")).persist()
        _append_new(spark, judged, store.path("stream_verdicts"), VERDICT_SCHEMA, days, key)
        alerts = judged.where(F.col("is_alert") == 1).drop("day")
        charts = backfill.prefix_charts(hist, params).join(alerts.select(*key), key, "left_semi")
        store.deliver(report.intraday_outbox_records(alerts, charts, routes, chart_keys=tuple(key)), days=days)
        judged.unpersist()
    finally:
        pts.unpersist()


def start_alert_stream(spark: SparkSession, feed: DataFrame, message: DataFrame, slices: DataFrame,
                       routes: DataFrame, store: MonitorStore, valid_from: datetime | str = VALID_FROM,
                       valid_to: datetime | str = VALID_TO, delay: str = STREAM_DELAY,
                       feed_clock: DataFrame | None = None, message_clock: DataFrame | None = None,
                       params: BandParams = DEFAULT_BAND, available_now: bool = True):
    """Start the streaming monitor over feed and message event streams."""
    points = ss.feed_stream_series(feed, slices, valid_from, valid_to, delay, feed_clock).unionByName(
        ss.message_stream_series(message, slices, valid_from, valid_to, delay, message_clock))
    w = (points.writeStream.outputMode("append").option("checkpointLocation", store.path("_checkpoints/alerts"))
         .foreachBatch(lambda df, _batch_id: judge_batch(df, store, routes, params)))
    if available_now:
        w = w.trigger(availableNow=True)
    return w.start()


def stream_verdicts(spark: SparkSession, store: MonitorStore) -> DataFrame:
    return (store.read_or_empty(store.path("stream_verdicts"), VERDICT_SCHEMA)
            .select(*band.VERDICT_COLUMNS))


def compact_stream_store(spark: SparkSession, store: MonitorStore, days: list) -> None:
    """Compact the days of the streaming monitor's history, verdict and outbox
    tables, which every micro-batch appends a few small files to."""
    store.compact(store.history_path, HISTORY_SCHEMA, [*KEY, "bucket"], days)
    store.compact(store.path("stream_verdicts"), VERDICT_SCHEMA, [*KEY, "bucket"], days)
    store.compact(store.outbox_path, OUTBOX_SCHEMA, OUTBOX_KEY, days)
