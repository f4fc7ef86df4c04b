"""Rolling IQR band and verdicts on hand-made series."""

from fractions import Fraction

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from metricwatch.config import BandParams
from metricwatch.operators import band
from tests.helpers import SERIES_SCHEMA, series_rows

# value lists in time order, with the expected low, up and verdict of the last point
GOLDEN = {
    "G1": ([10, 20, 30, 40, 50, 35, 80, 90], Fraction(-50, 3), Fraction(265, 3), 1),
    "G2": ([100, 102, 101, 103, 102, 101, 102, 50], 98, 105, 1),
    "G3": ([100, 102, 101, 103, 102, 101, 102, 105], 98, 105, 0),
    "G4": ([5, 5, 5, 5, 5, 6], 5, 5, 1),
    "G5": ([1, 1, 1, 1, 1000], None, None, 0),
    "G6": ([10, 20, 30, 40, 50, 35, None, 90], -20, 85, 1),
    "G7": ([5, 5, 5, 5, 5, 6, 50, 50], 4, Fraction(19, 3), 1),
}


def _close(a, b):
    if b is None:
        return a is None
    return a is not None and abs(a - float(b)) < 1e-9


@pytest.fixture(scope="module")
def golden_verdicts(spark):
    rows = [r for name, (vals, *_rest) in GOLDEN.items() for r in series_rows(name, vals)]
    df = spark.createDataFrame(rows, SERIES_SCHEMA)
    return {r.metric: r for r in band.detect(df).collect()}


@pytest.mark.parametrize("name", sorted(GOLDEN))
def test_golden_vectors(golden_verdicts, name):
    _, low, up, alert = GOLDEN[name]
    r = golden_verdicts[name]
    assert _close(r.low, low) and _close(r.up, up) and r.is_alert == alert


def test_even_window_interpolates(spark):
    df = spark.createDataFrame(series_rows("G8", [10, 20, 30, 40, 50, 60, 200]), SERIES_SCHEMA)
    r = band.detect(df, BandParams(n=4)).first()
    assert (r.low, r.up, r.is_alert) == (-17.5, 87.5, 1)


def test_full_bands_of_g1(spark):
    df = spark.createDataFrame(series_rows("G1", GOLDEN["G1"][0]), SERIES_SCHEMA)
    rows = band.band(df).orderBy("bucket").collect()
    assert [r.q25 for r in rows[5:]] == [20, 30, 35]
    assert [r.q75 for r in rows[5:]] == [40, 40, 50]
    assert [r.raw_up for r in rows[5:]] == [100, 70, 95]
    assert _close(rows[3].up, 100) and _close(rows[4].up, 85) and _close(rows[4].low, -20)
    assert all(r.q25 is None for r in rows[:5])


def test_replay_has_no_look_ahead(spark):
    # G7: the 6 breaches when it is the newest point, but lies inside the centred band
    df = spark.createDataFrame(series_rows("G7", GOLDEN["G7"][0]), SERIES_SCHEMA)
    replay = {r.value: r for r in band.replay_verdicts(df).where("value = 6").collect()}
    centred = band.verdicts(df).where("value = 6").first()
    assert replay[6.0].is_alert == 1 and centred.is_alert == 0


def test_deviation_sign_and_zero(spark):
    df = spark.createDataFrame(series_rows("d", [80, 60, 0, 5]) + series_rows("e", [80, 90]), SERIES_SCHEMA)
    got = {(r.metric, r.value): r.deviation for r in band.with_deviation(df).collect()}
    assert got[("d", 60.0)] == 0.25 and got[("e", 90.0)] == -0.125
    assert got[("d", 5.0)] is None and got[("d", 80.0)] is None


def test_series_never_mix(spark):
    a = series_rows("a", [1, 1, 1, 1, 1, 1])
    b = series_rows("b", [100, 200, 300, 400, 500, 600])
    df = spark.createDataFrame(a + b, SERIES_SCHEMA)
    got = {r.metric: r for r in band.detect(df).collect()}
    assert got["a"].low == 1 and got["a"].up == 1 and got["a"].is_alert == 0


values = st.lists(st.integers(min_value=0, max_value=50), min_size=1, max_size=14)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(vals=values, shift=st.integers(min_value=0, max_value=5))
def test_properties(spark, vals, shift):
    """Input order does not matter, low <= up, and only the last 8 points
    decide a verdict."""
    rows = series_rows("p", vals)
    df = spark.createDataFrame(list(reversed(rows)), SERIES_SCHEMA).repartition(3)
    v = band.detect(df).first()
    if v.low is not None:
        assert v.low <= v.up
    prefix = series_rows("p", [7] * shift + vals[-8:]) if len(vals) >= 8 else rows
    w = band.detect(spark.createDataFrame(prefix, SERIES_SCHEMA)).first()
    assert (v.low, v.up, v.is_alert) == (w.low, w.up, w.is_alert)
