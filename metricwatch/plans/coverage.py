"""Coverage of today's intraday series: points present, gaps, quiet series."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metricwatch.config import BUCKET_SECONDS, KEY
from metricwatch.functions.timecols import closed_window


def _closed_buckets(as_of: datetime | str) -> tuple[int, datetime]:
    lo, hi = closed_window(as_of)
    return int((hi - lo).total_seconds() // BUCKET_SECONDS), hi


def _per_series(points: DataFrame, slices: DataFrame) -> DataFrame:
    """Every monitored intraday series (ctr excluded) with its point count
    and first/last bucket; series without points keep NULLs."""
    wanted = slices.where(F.col("metric") != "ctr").select(*KEY).distinct()
    agg = points.groupBy(*KEY).agg(F.count(F.lit(1)).alias("points"), F.min("bucket").alias("first_bucket"),
                                   F.max("bucket").alias("last_bucket"))
    return wanted.join(agg, list(KEY), "left")


def series_gap_report(points: DataFrame, slices: DataFrame, as_of: datetime | str) -> DataFrame:
    closed, _ = _closed_buckets(as_of)
    cov = _per_series(points, slices)
    n = F.coalesce(F.col("points"), F.lit(0)).cast("long")
    return cov.select(*KEY, n.alias("points"), (F.lit(closed) - n).cast("long").alias("missing"),
                      "first_bucket", "last_bucket")


def stale_series(points: DataFrame, slices: DataFrame, as_of: datetime | str) -> DataFrame:
    closed, hi = _closed_buckets(as_of)
    cov = _per_series(points, slices)
    after = ((F.lit(hi).cast("long") - F.col("last_bucket").cast("long")) / BUCKET_SECONDS - 1).cast("long")
    silent = F.when(F.col("last_bucket").isNull(), F.lit(closed).cast("long")).otherwise(after)
    return (cov.select(*KEY, "last_bucket", silent.alias("silent_buckets"))
            .where(F.col("silent_buckets") >= 1))
