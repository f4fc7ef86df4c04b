"""Sessions, as-of joins and rolling users."""

from collections import defaultdict
from datetime import timedelta

import duckdb
import pytest

from metricwatch import jobs
from metricwatch.config import VALID_TO
from metricwatch.operators.asof import last_before
from metricwatch.plans import audience
from metricwatch.plans.store import MonitorStore
from metricwatch.sources.tables import SCHEMAS
from metricwatch.streaming import jobs as stream_jobs
from metricwatch.streaming import session_stream
from tests.helpers import BASE, normalized


def test_as_of_join_at_its_edges(spark):
    minute = lambda m: BASE + timedelta(minutes=m)
    rows = spark.createDataFrame([(minute(m), k, m) for k, m in (("a", 30), ("a", 61), ("a", 90), ("b", 5), (None, 30))] + [(minute(30), "a", 30)], "time timestamp, k string, m int")
    seen = [(0, "a", "x"), (30, "a", "z"), (30, "a", "y"), (30, "a", "y"), (60, "a", "x"), (6, "b", "x"), (29, None, "x")]
    earlier = spark.createDataFrame([(minute(m), k, v) for m, k, v in seen], "time timestamp, k string, v string")
    got = last_before(rows, earlier, "k", 1800, ["v"]).collect()
    found = sorted((r.k or "", r.m, r.found and ((r.found.time - BASE).seconds // 60, r.found.v)) for r in got)
    assert found == [("", 30, None), ("a", 30, (30, "y")), ("a", 30, (30, "y")), ("a", 61, (60, "x")), ("a", 90, (60, "x")), ("b", 5, None)]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_streamed_sessions_equal_batch(spark, data_dir, tmp_path, folder):
    tables, store, clock = str(data_dir / folder), str(tmp_path / "s"), str(tmp_path / "clock")
    spark.createDataFrame([(VALID_TO + timedelta(days=5),)], "time timestamp").write.parquet(clock)
    run = lambda: normalized(stream_jobs.stream_user_sessions(spark, tables, store_dir=store, clock_dir=clock).collect())
    got = run()
    assert len(got) > 1000 and got == normalized(jobs.user_sessions(spark, tables).collect())
    assert run() == got


def test_a_pause_of_30_minutes_ends_a_session(spark, tmp_path):
    tables, start = str(tmp_path), BASE.replace(tzinfo=VALID_TO.tzinfo)
    made_up = {
        "feed_actions": [(start + timedelta(seconds=s), 1, 7, "view", "iOS", None, None, None) for s in (0, 1800, 3599.5)],
        "monitor_slices": [("feed", "ctr", "all", "all")],
    }
    for name in ("feed_actions", "message_actions", "monitor_slices"):
        spark.createDataFrame(made_up.get(name, []), SCHEMAS[name]).write.parquet(f"{tables}/{name}.parquet")
    spark.createDataFrame([(VALID_TO + timedelta(days=5),)], "time timestamp").write.parquet(f"{tables}/clock")
    batch = jobs.user_sessions(spark, tables).collect()
    assert sorted((r.sessions, r.events, r.seconds) for r in batch) == [(1, 1, 0.0), (1, 2, 1799.5)]
    assert normalized(stream_jobs.stream_user_sessions(spark, tables, clock_dir=f"{tables}/clock").collect()) == normalized(batch)


def test_a_session_goes_on_over_batches_of_a_stream(spark, tmp_path):
    store, start = MonitorStore(spark, str(tmp_path / "s")), BASE
    slices = spark.createDataFrame([("feed", "ctr", "all", "all"), ("feed", "user", "os", "iOS")], SCHEMAS["monitor_slices"])
    # made-up events: minute, user, os; a row without a user only tells the time
    batches = [[(0, 1, "iOS"), (5, 2, "iOS")], [(20, 1, None), (45, 1, "iOS")], [(150, None, None)], [(50, 1, "iOS"), (151, 2, "iOS")], [(400, None, None)]]
    sums = []
    for i, rows in enumerate(batches):
        batch = spark.createDataFrame([(start + timedelta(minutes=m), u, os, None, None) for m, u, os in rows],
                                      "time timestamp, user_id long, os string, country string, source string")
        for _ in range(2):  # a batch that is tried again adds nothing
            session_stream.settle_batch(batch, i, slices, store, "1 hour")
        sums.append(sorted((r.dimension, r.sessions, r.events, r.seconds) for r in session_stream.stored_sessions(spark, store).collect()))
    early = [("all", 2, 4, 2700.0), ("os", 1, 1, 0.0), ("os", 2, 2, 0.0)]
    assert sums == [[], [], early, early, sorted([*early, ("all", 1, 1, 0.0), ("os", 1, 1, 0.0)])]


def test_events_are_dealt_out_before_they_are_copied_to_slices(spark, sf0001, capsys):
    jobs.user_sessions(spark, sf0001).explain()
    plan = capsys.readouterr().out
    # from the top: sums are shuffled, then sorted copies, and below them the events
    assert plan.count("Sort [") == 1 and plan.index("Sort [") < plan.index("Generate ") < plan.index("REPARTITION_BY_COL")


def test_rolling_users_are_close_to_exact(spark, sf001):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    exact = defaultdict(set)
    for bucket, user, *values in con.execute(
            f"SELECT time_bucket(INTERVAL 15 MINUTE, time AT TIME ZONE 'UTC'), user_id, os, country, source FROM '{sf001}/feed_actions.parquet' "
            "WHERE time >= '2026-11-08 23:15:00+00' AND time < '2026-11-11 00:00:00+00'").fetchall():
        for dimension, value in zip(("os", "country", "source"), values):
            for i in range(4):
                exact[dimension, value, bucket + timedelta(minutes=15 * i)].add(user)
    monitored = set(con.execute(f"SELECT dimension, slice FROM '{sf001}/monitor_slices.parquet' WHERE dataset = 'feed' AND metric = 'user'").fetchall())
    exact = {k: len(v - {None}) for k, v in exact.items() if k[:2] in monitored and k[2].day in (9, 10)}
    got = {(r.dimension, r.slice, r.bucket): r.users_approx for r in jobs.rolling_hour_users(spark, sf001, "2026-11-09", "2026-11-10").collect()}
    assert got.keys() == exact.keys()
    assert all(abs(got[k] - n) <= (0.05 * n if n >= 100 else 5) for k, n in exact.items())


def test_users_of_posts_are_counted_without_a_table_of_users(spark, capsys):
    # made-up events: minute, user, post
    rows = [(0, 1, 7), (1, 1, 7), (2, 2, 7), (3, 1, 8), (16, 1, 7)]
    feed = spark.createDataFrame([(BASE + timedelta(minutes=m), u, p) for m, u, p in rows], "time timestamp, user_id long, post_id long")
    posts = audience.users_by_post(feed)
    posts.explain()
    plan = capsys.readouterr().out
    assert not [line for line in plan.splitlines() if "Aggregate(keys=" in line and "user_id" in line.split("functions=")[0]]
    assert sorted((r.bucket.minute, r.post_id, r.users) for r in posts.collect()) == [(0, 7, 2), (0, 8, 1), (15, 7, 1)]
