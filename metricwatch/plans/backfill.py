"""Backfill: what the 15-minute runs would have delivered over past days.

Each point is judged once, as it was when it was newest (the replay), so a
quiet slice's stale breach yields one set of records, not one per later run.
A chart shows the series up to the alert with the band the run would have
plotted: centred where the later points existed, truncated at the alert.

Days are processed in chunks; after each chunk its records are appended to
the outbox (idempotently) and the days are marked complete, so a stopped
backfill resumes at the first incomplete day.
"""

from __future__ import annotations

import uuid
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from metricwatch.config import DEFAULT_BAND, KEY, BandParams
from metricwatch.functions.timecols import as_day, chart_label
from metricwatch.operators import band
from metricwatch.plans import history, report
from metricwatch.plans.store import MonitorStore
from metricwatch.session import materialize
from metricwatch.sources.tables import Tables

PROGRESS_SCHEMA = "day date, run_id string"


def prefix_charts(hist: DataFrame, params: BandParams = DEFAULT_BAND) -> DataFrame:
    """Per intraday point: the chart of its day's series up to that point.

    The point k rows before the newest one is smoothed over t-k-lag ..
    t-k+min(k, lead), i.e. the centred window cut at the newest point; older
    points keep the full centred window.  Built with window functions over one
    series-day (at most 96 points), never by joining points to points.
    """
    pts = history.with_day(hist)
    part = history.DAY_KEY
    fences = band.with_iqr_fences(band.with_rolling_quartiles(pts, params, part), params)
    w = Window.partitionBy(*part).orderBy("bucket")
    for k in range(params.lead + 1):
        frame = w.rowsBetween(-params.lag, k)
        fences = (fences.withColumn(f"_low{k}", F.avg("raw_low").over(frame))
                  .withColumn(f"_up{k}", F.avg("raw_up").over(frame)))

    def point(k: int) -> Column:
        return F.struct(F.col("bucket"), chart_label("bucket", False).alias("label"), F.col("value"),
                        F.col(f"_low{k}").alias("low"), F.col(f"_up{k}").alias("up"))

    full = fences.withColumn("_pt_full", point(params.lead))
    for k in range(params.lead + 1):
        full = full.withColumn(f"_pt{k}", point(k))
    older = F.collect_list("_pt_full").over(w.rowsBetween(Window.unboundedPreceding, -(params.lead + 1)))
    recent = F.array(*[F.lag(f"_pt{k}", k).over(w) for k in range(params.lead, -1, -1)])
    chart = F.concat(older, F.filter(recent, lambda x: x.isNotNull()))
    return full.select(*KEY, "bucket", chart.alias("points"))


def backfill_records(tables: Tables, start_day: date, end_day: date, params: BandParams = DEFAULT_BAND) -> DataFrame:
    hist = materialize(history.series_history(tables.feed, tables.message, tables.slices, start_day, end_day))
    replay = history.intraday_replay(hist, params)
    daily = history.daily_ctr_range(tables.feed, start_day - timedelta(days=7), end_day)
    replay = replay.unionByName(history.ctr_replay(daily, start_day, end_day, params=params))
    alerts = replay.where(F.col("is_alert") == 1)
    charts = prefix_charts(hist, params).join(alerts.select(*KEY, "bucket"), [*KEY, "bucket"], "left_semi")
    intraday = report.intraday_outbox_records(alerts, charts, tables.routes, chart_keys=(*KEY, "bucket"))
    return intraday.unionByName(report.ctr_log_records(alerts, tables.routes))


def run_backfill(tables: Tables, store: MonitorStore, start_day: date | str, end_day: date | str,
                 chunk_days: int = 7, params: BandParams = DEFAULT_BAND) -> DataFrame:
    """Deliver the records of every day in range, resuming after a stop."""
    s, e = as_day(start_day), as_day(end_day)
    progress_path = store.path("backfill_progress")
    done = {r.day for r in store.read_or_empty(progress_path, PROGRESS_SCHEMA)
            .where((F.col("day") >= F.lit(s)) & (F.col("day") <= F.lit(e))).select("day").distinct().collect()}
    day = s
    while day <= e:
        if day in done:
            day += timedelta(days=1)
            continue
        last = min(e, day + timedelta(days=chunk_days - 1))
        while last > day and any(day + timedelta(days=i) in done for i in range(1, (last - day).days + 1)):
            last -= timedelta(days=1)
        chunk = [day + timedelta(days=i) for i in range((last - day).days + 1)]
        store.deliver(backfill_records(tables, day, last, params), days=chunk)
        run_id = uuid.uuid4().hex
        tables.spark.createDataFrame([(d, run_id) for d in chunk], PROGRESS_SCHEMA).write.mode("append").parquet(progress_path)
        day = last + timedelta(days=1)
    # other jobs deliver to the same outbox under higher numbers
    return (store.outbox().where(F.col("day").between(s, e) & (F.col("seq") <= report.LAST_BAND_SEQ))
            .select(*report.OUTBOX_COLUMNS))
