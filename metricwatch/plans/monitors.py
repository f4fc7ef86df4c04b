"""The three checks of one monitoring run, composed from the operators.

A run at ``as_of`` reads today's closed buckets of both event tables and the
eight complete days before today for the daily click-through rate.  All
series are banded and judged in one window pass.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metricwatch.config import CTR_LOOKBACK_DAYS, DEFAULT_BAND, KEY, BandParams
from metricwatch.functions.timecols import in_range, trailing_window
from metricwatch.operators import band, scan, series


def feed_series_at(feed: DataFrame, slices: DataFrame, as_of: datetime | str) -> DataFrame:
    return series.feed_series(scan.closed_buckets_today(feed, as_of), slices)


def message_series_at(message: DataFrame, slices: DataFrame, as_of: datetime | str,
                      distinct_senders: bool = False) -> DataFrame:
    return series.message_series(scan.closed_buckets_today(message, as_of), slices, distinct_senders)


def intraday_series_at(feed: DataFrame, message: DataFrame, slices: DataFrame, as_of: datetime | str,
                       distinct_senders: bool = False) -> DataFrame:
    return feed_series_at(feed, slices, as_of).unionByName(
        message_series_at(message, slices, as_of, distinct_senders))


def daily_ctr_at(feed: DataFrame, as_of: datetime | str, days: int = CTR_LOOKBACK_DAYS) -> DataFrame:
    """views, likes, ctr for the ``days`` complete UTC days before as_of's day."""
    lo, hi = trailing_window(as_of, days)
    return series.daily_ctr(feed.select("time", "action").where(in_range("time", lo, hi)))


def ctr_series_at(feed: DataFrame, as_of: datetime | str) -> DataFrame:
    return series.ctr_series(daily_ctr_at(feed, as_of))


def snapshot(feed: DataFrame, message: DataFrame, slices: DataFrame, as_of: datetime | str,
             params: BandParams = DEFAULT_BAND) -> DataFrame:
    """Verdict of every monitored series and of the daily CTR at as_of, alerting or not."""
    all_series = intraday_series_at(feed, message, slices, as_of).unionByName(ctr_series_at(feed, as_of))
    return band.detect(all_series, params)


def alerts_only(verdicts: DataFrame) -> DataFrame:
    return verdicts.where(F.col("is_alert") == 1)


def feed_verdicts(feed: DataFrame, slices: DataFrame, as_of: datetime | str,
                  params: BandParams = DEFAULT_BAND) -> DataFrame:
    return band.detect(feed_series_at(feed, slices, as_of), params)


def message_verdicts(message: DataFrame, slices: DataFrame, as_of: datetime | str,
                     params: BandParams = DEFAULT_BAND, distinct_senders: bool = False) -> DataFrame:
    return band.detect(message_series_at(message, slices, as_of, distinct_senders), params)


def ctr_verdict(feed: DataFrame, as_of: datetime | str, params: BandParams = DEFAULT_BAND) -> DataFrame:
    return band.detect(ctr_series_at(feed, as_of), params)


def series_bands_at(feed: DataFrame, message: DataFrame, slices: DataFrame, as_of: datetime | str,
                    params: BandParams = DEFAULT_BAND) -> DataFrame:
    """Centred bands of every intraday series of as_of's day."""
    return band.band(intraday_series_at(feed, message, slices, as_of), params).select(
        *KEY, "bucket", "value", "q25", "q75", "iqr", "raw_low", "raw_up", "low", "up")
