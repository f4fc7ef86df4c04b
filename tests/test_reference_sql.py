"""Each query that can be stated as one SQL statement is compared with its
reference SQL (the ``.sql`` file beside its code), run in DuckDB over the
same tables."""

from pathlib import Path

import duckdb
import pytest

import metricwatch
from metricwatch import jobs
from metricwatch.sqlref import reference_sql
from metricwatch.streaming import jobs as stream_jobs
from tests.helpers import normalized

PKG = Path(metricwatch.__file__).resolve().parent
SQL_FILES = {p.stem: str(p.relative_to(PKG)) for p in PKG.rglob("*.sql") if not p.stem.endswith("_cte")}
BATCH = sorted(n for n in SQL_FILES if hasattr(jobs, n))
HEAVY = ["monitor_snapshot", "alert_replay", "alert_text", "series_bands", "day_ago_deviation", "slice_contribution"]


def duck(tables_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in ("feed_actions", "message_actions", "monitor_slices", "alert_routes", "alert_acks"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{tables_dir}/{t}.parquet'")
    return con


@pytest.fixture(scope="module")
def con_small(sf0001):
    return duck(sf0001)


@pytest.fixture(scope="module")
def con_mid(sf001):
    return duck(sf001)


@pytest.mark.parametrize("name", BATCH)
def test_matches_reference_sql(spark, sf0001, con_small, name):
    expected = con_small.execute(reference_sql(SQL_FILES[name])).fetchall()
    got = getattr(jobs, name)(spark, sf0001).collect()
    assert normalized(got) == normalized(expected)


@pytest.fixture(scope="module")
def con_odd(data_dir):
    return duck(str(data_dir / "odd"))


@pytest.mark.parametrize("name", BATCH)
def test_matches_reference_sql_on_odd_rows(spark, data_dir, con_odd, name):
    expected = con_odd.execute(reference_sql(SQL_FILES[name])).fetchall()
    got = getattr(jobs, name)(spark, str(data_dir / "odd")).collect()
    assert normalized(got) == normalized(expected)


def test_every_sql_file_has_a_job():
    for name in SQL_FILES:
        assert hasattr(jobs, name) or hasattr(stream_jobs, name), name
