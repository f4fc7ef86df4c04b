"""Lasting level shifts against a search through all divisions."""

import math
import random
from datetime import date, timedelta
from itertools import combinations

import pytest

from metricwatch import jobs
from metricwatch.plans.levels import LEAST_DAYS, level_shifts
from tests.helpers import norm

FIRST = date(2026, 11, 2)


def all_divisions(values):
    """Cheapest cost and the day numbers on which its stretches begin."""
    n = len(values)
    price = math.log(n) * sum((b - a) ** 2 for a, b in zip(values, values[1:])) / (n - 1)
    found = []
    for k in range(n // LEAST_DAYS):
        for cuts in combinations(range(LEAST_DAYS, n - LEAST_DAYS + 1), k):
            edges = [0, *cuts, n]
            parts = [values[a:b] for a, b in zip(edges, edges[1:])]
            if all(len(p) >= LEAST_DAYS for p in parts):
                cost = sum(sum((x - sum(p) / len(p)) ** 2 for x in p) for p in parts)
                found.append((cost + price * len(parts), len(parts), cuts))
    return min(found)[2] if found and price else ()


def shifts_of(spark, series):
    rows = [("feed", "view", "os", name, FIRST + timedelta(days=i), float(x)) for name, xs in series.items() for i, x in enumerate(xs)]
    levels = spark.createDataFrame(rows, "dataset string, metric string, dimension string, slice string, day date, level double")
    return {(r.slice, (r.day - FIRST).days): (norm(r.level_before), norm(r.level_after)) for r in level_shifts(levels).collect()}


def test_a_doubled_level_is_found(spark):
    series = {"step": [10] * 7 + [20] * 7, "short": [10] * 7 + [20] * 6, "flat": [5] * 28, "none": [0] * 28, "spike": [10] * 14 + [90] + [10] * 13}
    assert shifts_of(spark, series) == {("step", 7): (10.0, 20.0)}


def test_equals_the_best_of_all_divisions(spark):
    rng = random.Random(5)
    series = {}
    for i in range(40):
        level, xs = 100, []
        for _ in range(rng.randint(1, 4)):
            xs += [level + rng.gauss(0, 6) for _ in range(rng.randint(4, 11))]
            level += rng.choice([-25, -10, 10, 30])
        series[str(i)] = xs
        series[f"{i} scaled"] = [x * 1e-5 for x in xs]
    got = shifts_of(spark, series)
    expected = {(name, cut) for name, xs in series.items() for cut in all_divisions(xs)}
    assert got.keys() == expected and len(expected) > 20


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_levels_come_from_whole_days(spark, data_dir, folder):
    tables = str(data_dir / folder)
    days = {}
    for r in jobs.series_history_build(spark, tables).collect():
        xs = days.setdefault((r.dataset, r.metric, r.dimension, r.slice), [0.0] * 28)
        xs[(r.bucket.date() - FIRST).days] += r.value
    days["feed", "ctr", "all", "all"] = [r.ctr for r in sorted(jobs.daily_ctr_history(spark, tables).collect(), key=lambda r: r.day) if r.ctr is not None]
    got = {(*r[:4], (r.day - FIRST).days) for r in jobs.level_shifts(spark, tables).collect()}
    assert got == {(*key, cut) for key, xs in days.items() for cut in all_divisions(xs)}
