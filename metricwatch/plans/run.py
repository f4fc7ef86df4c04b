"""One monitoring run at ``as_of``: series -> band -> verdicts -> outbox.

The banded series of a run is tiny (at most 96 points per series), so it is
checkpointed to shared storage once; snapshot, charts and outbox records are
then built from it without rescanning the event tables.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import DataFrame

from metricwatch.config import CTR_LOOKBACK_DAYS, DEFAULT_BAND, BandParams
from metricwatch.functions.timecols import as_utc
from metricwatch.operators import band
from metricwatch.plans import monitors, report
from metricwatch.plans.store import MonitorStore
from metricwatch.session import materialize
from metricwatch.sources.tables import Tables

ALL_CHECKS = ("feed", "message", "ctr")


@dataclass
class RunResult:
    banded: DataFrame      # every point of every judged series, centred band
    verdicts: DataFrame    # one row per series: its last point
    alerts: DataFrame      # verdicts with is_alert = 1
    records: DataFrame     # every outbox record the alerts call for
    delivered: DataFrame | None  # records this run added to the outbox


def judged_series(tables: Tables, as_of: datetime | str, checks: Sequence[str] = ALL_CHECKS,
                  distinct_senders: bool = False) -> DataFrame | None:
    parts = []
    if "feed" in checks:
        parts.append(monitors.feed_series_at(tables.feed, tables.slices, as_of))
    if "message" in checks:
        parts.append(monitors.message_series_at(tables.message, tables.slices, as_of, distinct_senders))
    if "ctr" in checks:
        parts.append(monitors.ctr_series_at(tables.feed, as_of))
    out = None
    for p in parts:
        out = p if out is None else out.unionByName(p)
    return out


def run_checks(tables: Tables, as_of: datetime | str, checks: Sequence[str] = ALL_CHECKS,
               store: MonitorStore | None = None, params: BandParams = DEFAULT_BAND,
               write_snapshot: bool = False) -> RunResult:
    """Judge the chosen checks at as_of and, given a store, deliver new alerts."""
    s = judged_series(tables, as_of, checks)
    banded = materialize(band.verdicts(s, params))
    verdicts = band.latest_rows(banded).select(*band.VERDICT_COLUMNS)
    alerts = monitors.alerts_only(verdicts)
    charts = report.chart_points(banded, alerts)
    records = report.intraday_outbox_records(alerts, charts, tables.routes).unionByName(
        report.ctr_log_records(alerts, tables.routes))
    delivered = None
    if store is not None:
        if write_snapshot:
            store.write_snapshot(verdicts, as_utc(as_of).strftime("%Y-%m-%dT%H:%M:%S"))
        # the newest daily point may be as old as the daily series reaches back
        today = as_utc(as_of).date()
        delivered = store.deliver(records, days=[today - timedelta(days=d) for d in range(CTR_LOOKBACK_DAYS + 1)])
    return RunResult(banded, verdicts, alerts, records, delivered)
