"""Time filters and per-event projections.

Every filter is a literal range on the raw ``time`` column, so Catalyst
pushes it into the Parquet scan (and prunes day partitions of an ingested
table); derived columns are computed after the filter.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metricwatch.config import CTR_LOOKBACK_DAYS
from metricwatch.functions.timecols import (bucket_start, closed_window, hour_minute_label, in_range,
                                            trailing_window, utc_day)


def closed_buckets_today(events: DataFrame, as_of: datetime | str) -> DataFrame:
    """Events of as_of's UTC day whose 15-minute bucket has closed."""
    lo, hi = closed_window(as_of)
    return events.where(in_range("time", lo, hi))


def trailing_days(events: DataFrame, as_of: datetime | str, days: int = CTR_LOOKBACK_DAYS) -> DataFrame:
    """Events of the ``days`` complete UTC days before as_of's day, with ``day``."""
    lo, hi = trailing_window(as_of, days)
    rows = events.where(in_range("time", lo, hi))
    return rows.select(utc_day("time").alias("day"), *rows.columns)


def with_bucket(events: DataFrame) -> DataFrame:
    return events.withColumn("bucket", bucket_start("time"))


def feed_scan(feed: DataFrame, as_of: datetime | str) -> DataFrame:
    """Today's closed-bucket feed events with bucket, day and 'HH:mm' label."""
    rows = closed_buckets_today(feed, as_of).withColumn("bucket", bucket_start("time"))
    return rows.select("bucket", utc_day("time").alias("day"), hour_minute_label("bucket").alias("hm"),
                       "user_id", "action", "os", "country", "source")


def message_scan(message: DataFrame, as_of: datetime | str) -> DataFrame:
    """Today's closed-bucket messages with bucket and day."""
    rows = closed_buckets_today(message, as_of)
    return rows.select(bucket_start("time").alias("bucket"), utc_day("time").alias("day"),
                       "user_id", "reciever_id", "os", "country")


def bucket_15m(events: DataFrame) -> DataFrame:
    return events.select("time", bucket_start("time").alias("bucket"))


def time_of_day_label(events: DataFrame) -> DataFrame:
    b = bucket_start("time")
    return events.select("time", b.alias("bucket"), hour_minute_label(b).alias("hm"))


def event_date(feed: DataFrame, message: DataFrame) -> DataFrame:
    """UTC calendar day of every feed and message event."""
    def one(df: DataFrame, name: str) -> DataFrame:
        return df.select(F.lit(name).alias("dataset"), "time", utc_day("time").alias("day"))
    return one(feed, "feed").unionByName(one(message, "message"))
