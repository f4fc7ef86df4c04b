"""Physical plans: filters reach the scan, columns are pruned, no Python in the hot path."""

from metricwatch import jobs
from metricwatch.sources.tables import Tables
from metricwatch.plans import monitors


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_feed_series_plan(spark, sf001):
    t = Tables(spark, sf001)
    p = plan_text(monitors.feed_series_at(t.feed, t.slices, jobs.DEFAULT_AS_OF))
    assert "PushedFilters: [IsNotNull(time), GreaterThanOrEqual(time" in p
    assert "post_id" not in p.split("ReadSchema")[1].split("\n")[0]
    assert "city" not in p
    assert "BatchEvalPython" not in p and "ArrowEvalPython" not in p
    assert "BroadcastHashJoin" in p


def test_snapshot_scans_each_table_once_per_check(spark, sf001):
    p = plan_text(jobs.monitor_snapshot(spark, sf001))
    assert p.count("feed_actions.parquet") <= 2   # today's buckets and the trailing CTR days
    assert p.count("message_actions.parquet") == 1
    assert "Python" not in p
