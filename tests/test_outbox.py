"""Delivery is idempotent: reruns, restarts and overlapping backfills add nothing twice."""

import pytest
from pyspark.sql import functions as F

from metricwatch import jobs
from metricwatch.plans import history
from metricwatch.plans.report import OUTBOX_KEY
from metricwatch.plans.store import MonitorStore
from metricwatch.sources.tables import Tables


def test_cycle_rerun_delivers_nothing(spark, sf001, tmp_path):
    store = str(tmp_path / "store")
    first = jobs.monitor_cycle(spark, sf001, store_dir=store).collect()
    assert len(first) > 0
    kinds = {(r.dataset, r.metric, r.dimension, r.slice): [] for r in first}
    for r in sorted(first, key=lambda r: r.seq):
        kinds[(r.dataset, r.metric, r.dimension, r.slice)].append(r.kind)
    for key, ks in kinds.items():
        assert ks == (["text"] if key[1] == "ctr" else ["text", "link", "chart"])
    assert jobs.monitor_cycle(spark, sf001, store_dir=store).count() == 0
    out = MonitorStore(spark, store).outbox()
    assert out.count() == len(first) == out.select(*OUTBOX_KEY).distinct().count()
    assert spark.read.parquet(f"{store}/verdict_snapshots").count() == 37


def test_outbox_returns_full_set_but_stores_once(spark, sf001, tmp_path):
    store = str(tmp_path / "store")
    a = jobs.alert_outbox(spark, sf001, store_dir=store).count()
    b = jobs.alert_outbox(spark, sf001, store_dir=store).count()
    assert a == b > 0 and MonitorStore(spark, store).outbox().count() == a


def test_ctr_log_once_per_day(spark, sf001, tmp_path):
    store = str(tmp_path / "store")
    jobs.ctr_alert_log(spark, sf001, store_dir=store).collect()
    later = jobs.DEFAULT_AS_OF.replace(hour=20)
    rows = jobs.ctr_alert_log(spark, sf001, as_of=later, store_dir=store).collect()
    assert len(rows) == 1 and rows[0].channel == "log" and rows[0].body.startswith("ctr: value ")
    assert MonitorStore(spark, store).outbox().count() == 1


def test_backfill_resumes_without_duplicates(spark, sf001, tmp_path):
    store = str(tmp_path / "store")
    days = ("2026-11-10", "2026-11-12")
    jobs.monitor_backfill(spark, sf001, "2026-11-10", "2026-11-10", store_dir=store).collect()
    resumed = jobs.monitor_backfill(spark, sf001, *days, store_dir=store)
    fresh = jobs.monitor_backfill(spark, sf001, *days, store_dir=str(tmp_path / "fresh"))
    assert sorted(map(tuple, resumed.collect())) == sorted(map(tuple, fresh.collect()))
    t = Tables(spark, sf001)
    alerts = history.alert_replay(t.feed, t.message, t.slices, *days).where("is_alert = 1")
    n_intraday = alerts.where(F.col("metric") != "ctr").count()
    n_ctr = alerts.where(F.col("metric") == "ctr").count()
    assert fresh.count() == 3 * n_intraday + n_ctr
    assert fresh.select(*OUTBOX_KEY).distinct().count() == fresh.count()


def test_backfill_leaves_out_what_other_jobs_delivered(spark, sf001, tmp_path):
    store = str(tmp_path / "store")
    day = jobs.DEFAULT_AS_OF.date()
    assert jobs.day_ago_monitor(spark, sf001, store_dir=store).count() > 0
    shared = jobs.monitor_backfill(spark, sf001, day, day, store_dir=store).collect()
    fresh = jobs.monitor_backfill(spark, sf001, day, day, store_dir=str(tmp_path / "fresh")).collect()
    assert sorted(map(tuple, shared)) == sorted(map(tuple, fresh))


@pytest.mark.parametrize("job", ["feed_event_ingest", "message_event_ingest"])
def test_ingest_rerun_replaces_days(spark, sf0001, tmp_path, job):
    store = str(tmp_path / "store")
    n1 = getattr(jobs, job)(spark, sf0001, store_dir=store).count()
    n2 = getattr(jobs, job)(spark, sf0001, store_dir=store).count()
    assert n1 == n2 > 0


def test_history_merge_replaces_only_refreshed_days(spark, sf0001, tmp_path):
    from metricwatch.plans import history as hist_mod
    store = str(tmp_path / "h")
    full = jobs.series_history_build(spark, sf0001, store_dir=store)
    n_full = full.count()
    n_other = full.where(F.to_date("bucket") != "2026-11-20").count()
    n_refreshed = full.where(F.to_date("bucket").isin("2026-11-20", "2026-11-21")).count()
    # refresh two days from a copy of the feed table without the first of them
    t = Tables(spark, sf0001)
    fresh = hist_mod.series_history(t.feed.where("time >= '2026-11-21'"), t.message.where("time >= '2026-11-21'"),
                                    t.slices, "2026-11-20", "2026-11-21")
    from metricwatch.plans.store import overwrite_partitions
    overwrite_partitions(hist_mod.with_day_markers(fresh, "2026-11-20", "2026-11-21"), f"{store}/series_history",
                         ["day"], cluster=True)
    stored = hist_mod.without_markers(spark.read.parquet(f"{store}/series_history"))
    day20 = stored.where(F.to_date("bucket") == "2026-11-20").count()
    assert day20 == 0
    assert stored.count() == n_other < n_full
    again = jobs.series_history_merge(spark, sf0001, "2026-11-20", "2026-11-21", store_dir=store)
    assert again.count() == n_refreshed
    assert hist_mod.without_markers(spark.read.parquet(f"{store}/series_history")).count() == n_full
