"""Alert drill-down by the other dimensions, checked against a brute-force
recount of the raw events in pandas."""

from datetime import datetime, timezone

import pandas as pd
import pytest

from metricwatch import jobs
from metricwatch.functions.timecols import bucket_start, closed_window
from metricwatch.plans import drilldown
from tests.helpers import FEED_SCHEMA, norm

DIMS = {"feed": ["os", "country", "source"], "message": ["os", "country"]}


def _measure(dataset: str, metric: str, rows: pd.DataFrame) -> float:
    if dataset == "feed":
        if metric == "user":
            return float(rows["user_id"].dropna().nunique())
        return float(rows.loc[rows["action"] == metric, "user_id"].notna().sum())
    col = "user_id" if metric == "user" else "reciever_id"
    return float(rows[col].notna().sum())


def brute_force(spark, tables_dir: str, as_of=jobs.DEFAULT_AS_OF):
    lo, hi = closed_window(as_of)
    lo, hi = lo.replace(tzinfo=None), hi.replace(tzinfo=None)
    events = {}
    for dataset, table in (("feed", "feed_actions"), ("message", "message_actions")):
        pdf = spark.read.parquet(f"{tables_dir}/{table}.parquet").toPandas()
        pdf = pdf[(pdf["time"] >= lo) & (pdf["time"] < hi)].copy()
        pdf["bucket"] = pdf["time"].dt.floor("15min")
        events[dataset] = pdf
    series = pd.concat([jobs.feed_metric_series(spark, tables_dir, as_of).toPandas(),
                        jobs.message_metric_series(spark, tables_dir, as_of).toPandas()])
    alerts = pd.concat([jobs.feed_alerts(spark, tables_dir, as_of).toPandas(),
                        jobs.message_alerts(spark, tables_dir, as_of).toPandas()])
    expected = set()
    for a in alerts.itertuples():
        s = series[(series["dataset"] == a.dataset) & (series["metric"] == a.metric)
                   & (series["dimension"] == a.dimension) & (series["slice"] == a.slice)
                   & (series["bucket"] < a.bucket)]
        if s.empty:
            continue
        prev = s["bucket"].max()
        ev = events[a.dataset]
        ev = ev[ev[a.dimension] == a.slice]
        for other in DIMS[a.dataset]:
            if other == a.dimension:
                continue
            cur_rows, prev_rows = ev[ev["bucket"] == a.bucket], ev[ev["bucket"] == prev]
            values = set(cur_rows[other].tolist()) | set(prev_rows[other].tolist())
            for v in values:
                def part(rows, v=v):
                    return _measure(a.dataset, a.metric, rows[rows[other].isna()] if v is None or v != v
                                    else rows[rows[other] == v])
                cur, before = part(cur_rows), part(prev_rows)
                if cur == 0 and before == 0:
                    continue
                change = a.value - a.prev_value
                share = (cur - before) / change if change != 0 else None
                expected.add(tuple(norm(x) for x in (
                    a.dataset, a.metric, a.dimension, a.slice, a.bucket, prev, other,
                    None if v is None or v != v else v, cur, before, cur - before, change, share)))
    return expected


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_matches_brute_force(spark, data_dir, folder):
    tables = str(data_dir / folder)
    got = {tuple(norm(x) for x in r) for r in jobs.slice_contribution(spark, tables).toPandas()
           .astype(object).where(lambda d: d.notna(), None).itertuples(index=False)}
    expected = brute_force(spark, tables)
    assert expected and got == expected


def test_counts_add_up_to_the_change(spark, sf001):
    pdf = jobs.slice_contribution(spark, sf001).toPandas()
    assert len(pdf) > 0
    counts = pdf[~((pdf["dataset"] == "feed") & (pdf["metric"] == "user"))]
    sums = counts.groupby(["dataset", "metric", "dimension", "slice", "other_dimension"]).agg(
        parts=("part_change", "sum"), total=("series_change", "first"))
    assert (sums["parts"] - sums["total"]).abs().max() < 1e-9


UTC = timezone.utc


def ts(h, m):
    return datetime(2026, 11, 12, h, m, tzinfo=UTC)


def test_distinct_users_and_missing_values(spark):
    # made-up events: user 1 shows two os values in one bucket, one row has no country
    feed = spark.createDataFrame([
        (ts(10, 1), 1, 1, "view", "iOS", "Russia", "c", "ads"),
        (ts(10, 2), 1, 1, "view", "Android", "Russia", "c", "ads"),
        (ts(10, 20), 2, 1, "view", "iOS", None, "c", "ads"),
        (ts(10, 21), 3, 1, "like", "iOS", "Russia", "c", "ads"),
    ], FEED_SCHEMA)
    alerts = spark.createDataFrame([
        ("feed", "user", "source", "ads", ts(10, 15), ts(10, 0), 2.0, 1.0),
        ("feed", "view", "source", "ads", ts(10, 15), ts(10, 0), 1.0, 2.0),
    ], "dataset string, metric string, dimension string, slice string, bucket timestamp, "
       "prev_bucket timestamp, value double, prev_value double")
    slices = spark.createDataFrame([("feed", m, "source", "ads") for m in ("user", "view")],
                                   "dataset string, metric string, dimension string, slice string")
    rows = feed.withColumn("bucket", bucket_start("time"))
    got = {(r.metric, r.other_dimension, r.other_value): (r.part_value, r.part_prev_value, r.share)
           for r in drilldown.contribution(rows, alerts, slices, "feed", DIMS["feed"],
                                           drilldown._feed_measures()).collect()}
    assert got[("user", "os", "iOS")] == (2.0, 1.0, 1.0)
    assert got[("user", "os", "Android")] == (0.0, 1.0, -1.0)
    assert got[("user", "country", None)] == (1.0, 0.0, 1.0)
    assert got[("user", "country", "Russia")] == (1.0, 1.0, 0.0)
    assert got[("view", "country", "Russia")] == (0.0, 2.0, 2.0)
    assert got[("view", "country", None)] == (1.0, 0.0, -1.0)
    assert ("view", "os", "Android") in got and ("like", "os", "iOS") not in got


def test_users_of_any_crossed_slice_add_up_over_cells(spark):
    # made-up events: user 1 shows two os values and comes twice with one of them
    seen = [(1, "iOS", "Russia"), (1, "iOS", "Russia"), (1, "Android", "Russia"), (2, "iOS", None), (None, "iOS", "Russia")]
    rows = spark.createDataFrame([(0, user, "view", os, country, "ads") for user, os, country in seen],
                                 "bucket int, user_id long, action string, os string, country string, source string")
    cells = drilldown._feed_cells(rows).collect()
    assert len(cells) == 3
    users = {}
    for i, chosen in enumerate(drilldown._choices(["os", "country", "source"])):
        for cell in cells:
            key = tuple(cell[d] for d in chosen)
            users[chosen, key] = users.get((chosen, key), 0) + cell.m_user[i]
    assert users[("os",), ("iOS",)] == 2 and users[("os",), ("Android",)] == 1
    assert users[("country",), ("Russia",)] == 1 and users[("source",), ("ads",)] == 2
    assert users[("os", "source"), ("iOS", "ads")] == 2 and users[("os", "country", "source"), ("iOS", "Russia", "ads")] == 1
