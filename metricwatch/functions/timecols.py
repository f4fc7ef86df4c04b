"""Time-zone independent time expressions.

All arithmetic works on epoch microseconds, so results are UTC whatever the
session time zone is.  Bounds of a run are computed once in Python and enter
plans as literals, which lets Catalyst push them into the Parquet scan.
"""

from __future__ import annotations

from datetime import date, datetime, time, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

from metricwatch.config import BUCKET_SECONDS

_DAY_SECONDS = 86400


def as_utc(ts: datetime | str) -> datetime:
    """Parse or normalise a run time to an aware UTC datetime."""
    if isinstance(ts, str):
        ts = datetime.fromisoformat(ts)
    if ts.tzinfo is None:
        return ts.replace(tzinfo=timezone.utc)
    return ts.astimezone(timezone.utc)


def as_day(d: date | str) -> date:
    if isinstance(d, str):
        return date.fromisoformat(d)
    if isinstance(d, datetime):
        return as_utc(d).date()
    return d


def midnight(d: date) -> datetime:
    return datetime.combine(d, time(0), tzinfo=timezone.utc)


def floor_bucket(ts: datetime, seconds: int = BUCKET_SECONDS) -> datetime:
    ts = as_utc(ts)
    epoch = int(ts.timestamp() // seconds) * seconds
    return datetime.fromtimestamp(epoch, tz=timezone.utc)


def closed_window(as_of: datetime | str) -> tuple[datetime, datetime]:
    """[UTC midnight of as_of, as_of floored to a bucket): closed buckets today."""
    as_of = as_utc(as_of)
    return midnight(as_of.date()), floor_bucket(as_of)


def trailing_window(as_of: datetime | str, days: int) -> tuple[datetime, datetime]:
    """[midnight of d - days, midnight of d) for d = UTC date of as_of."""
    d = as_utc(as_of).date()
    return midnight(d - timedelta(days=days)), midnight(d)


def day_range(start_day: date | str, end_day: date | str) -> tuple[datetime, datetime]:
    """[midnight of start_day, midnight after end_day)."""
    return midnight(as_day(start_day)), midnight(as_day(end_day) + timedelta(days=1))


def in_range(col: str | Column, lo: datetime, hi: datetime) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return (c >= F.lit(lo)) & (c < F.lit(hi))


def bucket_start(col: str | Column, seconds: int = BUCKET_SECONDS) -> Column:
    """Start of the bucket holding ``col``: floor of epoch microseconds."""
    c = F.col(col) if isinstance(col, str) else col
    step = seconds * 1_000_000
    micros = F.unix_micros(c)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(step)))


def utc_day(col: str | Column) -> Column:
    """UTC calendar date of a timestamp."""
    c = F.col(col) if isinstance(col, str) else col
    day = _DAY_SECONDS * 1_000_000
    micros = F.unix_micros(c)
    # a whole number of days divides exactly; other far-future times would round
    return F.date_from_unix_date(((micros - F.pmod(micros, F.lit(day))) / day).cast("int"))


def day_start(col: str | Column) -> Column:
    """UTC midnight of a date, as a timestamp."""
    c = F.col(col) if isinstance(col, str) else col
    return F.timestamp_seconds(F.unix_date(c).cast("long") * _DAY_SECONDS)


def _two_digits(c: Column) -> Column:
    return F.lpad(c.cast("string"), 2, "0")


def hour_minute_label(col: str | Column) -> Column:
    """'HH:mm' of a timestamp in UTC, 24-hour, zero padded."""
    c = F.col(col) if isinstance(col, str) else col
    sec = F.pmod(F.unix_seconds(c), F.lit(_DAY_SECONDS))
    return F.concat(_two_digits(F.floor(sec / 3600)), F.lit(":"), _two_digits(F.floor(F.pmod(sec, F.lit(3600)) / 60)))


def day_month_label(col: str | Column) -> Column:
    """'dd-MM' of a timestamp's UTC date."""
    d = utc_day(col)
    return F.concat(_two_digits(F.dayofmonth(d)), F.lit("-"), _two_digits(F.month(d)))


def chart_label(col: str | Column, daily: Column | bool) -> Column:
    """Axis label of a chart point: 'dd-MM, HH:mm' intraday, 'dd-MM' daily."""
    intraday = F.concat(day_month_label(col), F.lit(", "), hour_minute_label(col))
    if isinstance(daily, bool):
        return day_month_label(col) if daily else intraday
    return F.when(daily, day_month_label(col)).otherwise(intraday)
