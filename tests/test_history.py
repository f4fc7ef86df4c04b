"""Replay, sweep, approximate counts and quality report against brute force."""

from datetime import datetime, timedelta, timezone

from pyspark.sql import functions as F

from metricwatch import jobs
from metricwatch.config import KEY, BandParams
from metricwatch.operators import band
from metricwatch.plans import history, monitors
from metricwatch.sources import ingest
from metricwatch.sources.tables import Tables
from tests.helpers import normalized


def test_replay_equals_snapshot_of_each_prefix(spark, sf001):
    """A replayed point's verdict is the snapshot verdict at bucket + 15 min."""
    t = Tables(spark, sf001)
    replay = history.intraday_replay(history.series_history(t.feed, t.message, t.slices, "2026-11-12", "2026-11-12"))
    # the 23:45 bucket is judged only by replay: a run at 00:00 sees the next, empty day
    for hh, mm in ((1, 30), (9, 15), (17, 0), (23, 30)):
        b = datetime(2026, 11, 12, hh, mm, tzinfo=timezone.utc)
        snap = monitors.intraday_series_at(t.feed, t.message, t.slices, b + timedelta(minutes=15))
        latest = band.detect(snap).where(F.col("bucket") == F.lit(b))
        want = replay.where(F.col("bucket") == F.lit(b))
        assert normalized(want.collect()) == normalized(latest.collect())


def test_ctr_replay_equals_daily_check(spark, sf001):
    t = Tables(spark, sf001)
    r = history.alert_replay(t.feed, t.message, t.slices, "2026-11-10", "2026-11-14").where("metric = 'ctr'")
    for d in range(10, 15):
        as_of = datetime(2026, 11, d + 1, 12, 0, tzinfo=timezone.utc)
        want = monitors.ctr_verdict(t.feed, as_of).collect()
        got = r.where(F.to_date("bucket") == F.lit(f"2026-11-{d}")).collect()
        assert normalized(got) == normalized(want)


def test_sweep_matches_direct_replay(spark, sf0001):
    t = Tables(spark, sf0001)
    hist = history.series_history(t.feed, t.message, t.slices, "2026-11-02", "2026-11-29")
    sweep = {(r.dataset, r.metric, r.n, r.a): (r.judged, r.alerts)
             for r in history.parameter_sweep(hist, [4, 5], [2.0, 3.0]).collect()}
    for n, a in ((4, 2.0), (5, 3.0)):
        v = band.replay_verdicts(history.with_day(hist), BandParams(n=n, a=a), history.DAY_KEY)
        direct = v.groupBy("dataset", "metric").agg(
            F.count_if(F.col("low").isNotNull() & F.col("up").isNotNull()).alias("judged"),
            F.sum("is_alert").alias("alerts")).collect()
        for r in direct:
            assert sweep[(r.dataset, r.metric, n, a)] == (r.judged, r.alerts)


def test_approx_users_within_tolerance(spark, sf001):
    approx = jobs.approx_active_users(spark, sf001)
    t = Tables(spark, sf001)
    exact = (jobs.series.slice_rows(t.feed.where("time >= '2026-11-02' and time < '2026-11-30'"), t.slices, "feed",
                                    ("os", "country", "source"), ["time", "user_id"], metrics=["user"])
             .groupBy(F.to_date("time").alias("day"), "dimension", "slice")
             .agg(F.count_distinct("user_id").alias("exact")))
    joined = exact.join(approx, ["day", "dimension", "slice"], "full").collect()
    assert joined
    for r in joined:
        assert r.exact is not None and r.users_approx is not None
        tol = 0.05 * r.exact if r.exact >= 100 else 5
        assert abs(r.users_approx - r.exact) <= tol


def test_quality_report_brute_force(spark, data_dir):
    odd = str(data_dir / "odd")
    rep = {(r.table_name, r.check): r.rows for r in jobs.event_quality_report(spark, odd).collect()}
    pdf = spark.read.parquet(f"{odd}/feed_actions.parquet").toPandas()
    assert rep[("feed_actions", "total")] == len(pdf)
    assert rep[("feed_actions", "null_os")] == pdf.os.isna().sum()
    assert rep[("feed_actions", "nonstandard_os")] == (pdf.os.notna() & ~pdf.os.isin(["Android", "iOS"])).sum()
    assert rep[("feed_actions", "unknown_action")] == (~pdf.action.isin(["view", "like"])).sum()
    assert rep[("feed_actions", "repeated_row")] == len(pdf) - len(pdf.drop_duplicates())
    assert set(c for t, c in rep if t == "message_actions") >= {"null_reciever_id", "repeated_row"}


def test_day_ago_alerts_threshold(spark, sf001):
    rows = jobs.day_ago_alerts(spark, sf001, threshold=0.5).collect()
    assert rows
    for r in rows:
        assert r.is_alert == (1 if r.deviation is not None and abs(r.deviation) > 0.5 else 0)
        assert r.bucket == datetime(2026, 11, 12, 17, 0) or r.bucket.replace(tzinfo=None) == datetime(2026, 11, 12, 17, 0)
    assert set(KEY) <= set(rows[0].asDict())


def test_rows_are_rebalanced_before_copies_are_combined(spark, capsys):
    rows = spark.createDataFrame([(1, "a")] * 5 + [(1, None)] * 2 + [(2, "a")], "user_id long, os string")
    copies = ingest.count_copies(rows)
    copies.explain()
    plan = capsys.readouterr().out
    # from the top: counts, their shuffle, parts of counts, and below them the rows
    assert plan.index("ENSURE_REQUIREMENTS") < plan.index("partial_count") < plan.index("REBALANCE_PARTITIONS_BY_COL")
    assert {tuple(r) for r in copies.collect()} == {(1, "a", 5), (1, None, 2), (2, "a", 1)}
