"""The audit of late events against a recount that gives each run only the rows it could see."""

from collections import Counter, defaultdict
from datetime import datetime, timedelta, timezone

import duckdb
import numpy as np
import pytest

from metricwatch import jobs
from metricwatch.config import FEED_DIMENSIONS, MESSAGE_DIMENSIONS
from metricwatch.plans import late
from metricwatch.sources.tables import SCHEMAS, Tables, read_table
from tests.helpers import normalized

QUARTER = timedelta(minutes=15)
DAY = datetime(2026, 11, 11, tzinfo=timezone.utc)
DATASETS = {"feed": FEED_DIMENSIONS, "message": MESSAGE_DIMENSIONS}


def load(folder, name):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    rows = con.execute(f"SELECT * FROM '{folder}/{name}.parquet'")
    names = [c[0] for c in rows.description]
    return [dict(zip(names, (v.replace(tzinfo=timezone.utc) if isinstance(v, datetime) else v for v in r))) for r in rows.fetchall()]


def values(rows, dataset, slices):
    """(metric, dimension, slice) -> bucket -> value."""
    groups = defaultdict(list)
    for row, copies in rows:
        bucket = row["time"] - (row["time"] - DAY) % QUARTER
        for d in DATASETS[dataset]:
            groups[d, row[d], bucket] += [row] * copies
    out = defaultdict(dict)
    for (d, value, bucket), found in groups.items():
        known = [r for r in found if r["user_id"] is not None]
        if dataset == "feed":
            out["user", d, value][bucket] = len({r["user_id"] for r in known})
            for action in ("like", "view"):
                if any(r["action"] == action for r in found):
                    out[action, d, value][bucket] = sum(r["action"] == action for r in known)
        else:
            out["user", d, value][bucket] = len(known)
            out["mess", d, value][bucket] = sum(r["reciever_id"] is not None for r in found)
    return {k: v for k, v in out.items() if (dataset, *k) in slices}


def alerts(points, bucket):
    """Whether the newest point leaves its band: quartiles of five points, fences three ranges out, the mean of three."""
    x = [points[b] for b in sorted(points) if b <= bucket]
    low, up = [], []
    for t in range(max(5, len(x) - 3), len(x)):
        a, b = np.quantile(x[t - 5:t], [0.25, 0.75])
        low.append(a - 3 * (b - a))
        up.append(b + 3 * (b - a))
    return int(bool(low) and not np.mean(low) <= x[-1] <= np.mean(up))


def expected(folder, day):
    slices = {tuple(r.values()) for r in load(folder, "monitor_slices")}
    today = lambda rows: [r for r in rows if day <= r["time"] < day + timedelta(days=1)]
    out = []
    for dataset in DATASETS:
        key = lambda r: tuple((c, v) for c, v in r.items() if c != "received_at")
        events = Counter(map(key, today(load(folder, f"{dataset}_actions"))))
        late = [(key(r), r["received_at"]) for r in today(load(folder, f"{dataset}_late_arrivals"))]
        whole = values([(dict(r), n) for r, n in events.items()], dataset, slices)
        for bucket in (day + i * QUARTER for i in range(96)):
            seen = Counter(events)
            seen.subtract(r for r, at in late if at >= bucket + QUARTER)
            view = values([(dict(r), n) for r, n in seen.items() if n > 0 and dict(r)["time"] < bucket + QUARTER], dataset, slices)
            for series, points in whole.items():
                if bucket not in points:
                    continue
                full, now = alerts(points, bucket), view.get(series, {})
                live = alerts(now, bucket) if bucket in now else 0
                if full != live:
                    out.append((dataset, *series, bucket, float(points[bucket]), float(now[bucket]) if bucket in now else None,
                                full, live, "missed" if full else "false"))
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_same_alerts_as_runs_on_what_they_could_see(spark, data_dir, folder):
    tables = str(data_dir / folder)
    got = jobs.late_alert_audit(spark, tables, DAY.date(), DAY.date()).collect()
    wanted = expected(tables, DAY)
    assert {r[-1] for r in wanted} == {"missed", "false"}
    assert normalized(got) == normalized(wanted)


def test_events_are_shuffled_once(spark, sf0001, capsys):
    t = Tables(spark, sf0001)
    late.feed_points_by_run(t.feed, read_table(spark, sf0001, "feed_late_arrivals"), t.slices).explain()
    # the events, then their sums
    assert capsys.readouterr().out.count("Exchange hashpartitioning") == 2


def test_the_latest_arrivals_stand_for_copies_of_a_row(spark):
    # made-up events: three copies of one row, one of another
    row = lambda minute: (DAY + timedelta(minutes=minute), 1, 7, "view", "iOS", None, None, None)
    events = spark.createDataFrame([row(0)] * 3 + [row(1)], SCHEMAS["feed_actions"])
    received = [(20, 0), (50, 0), (20, 1), (35, 1), (20, 2)]
    arrivals = spark.createDataFrame([(DAY + timedelta(minutes=at), *row(minute)) for at, minute in received], SCHEMAS["feed_late_arrivals"])
    got = late.copies_by_first_run(events, arrivals, ["user_id"]).collect()
    quarter = lambda n: int(DAY.timestamp()) + n * 900
    assert sorted(r.seen_from for r in got) == [0, quarter(2), quarter(3), quarter(4)]
