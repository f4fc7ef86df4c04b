"""Rolling interquartile-range band and verdicts over long series.

A series is one window partition (``KEY``, optionally plus a day) ordered by
bucket; positions count points, so empty buckets are skipped, not filled.
For the point at position t, with window n and factor a:

* q25, q75: quantiles 0.25 / 0.75 of the values at t-n .. t-1, linearly
  interpolated, NULL unless all n exist and are non-NULL;
* raw_low = q25 - a*iqr, raw_up = q75 + a*iqr with iqr = q75 - q25;
* low, up: mean of the non-NULL raw fences at t - n//2 .. t + (n-1)//2
  (centred, for plots and the latest point) or t - n//2 .. t (trailing:
  the band a point had when it was the newest, used by replay);
* breach: value strictly outside [low, up]; a NULL never breaches.

All series are banded in one pass of window functions; the windows see only
aggregated points (at most 96 per series and day), never events.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from metricwatch.config import DEFAULT_BAND, KEY, BandParams

VERDICT_COLUMNS = ["dataset", "metric", "dimension", "slice", "bucket", "value", "prev_value", "low", "up",
                   "deviation", "is_alert"]


def _ordered(partition: Sequence[str]) -> Window:
    return Window.partitionBy(*partition).orderBy("bucket")


def with_previous_value(series: DataFrame, partition: Sequence[str] = KEY) -> DataFrame:
    return series.withColumn("prev_value", F.lag("value").over(_ordered(partition)))


def deviation(value: Column, prev_value: Column) -> Column:
    """1 - value / prev_value: positive for a drop; NULL when prev is NULL or 0."""
    return F.lit(1.0) - F.try_divide(value, prev_value)


def with_deviation(series: DataFrame, partition: Sequence[str] = KEY) -> DataFrame:
    prev = F.lag("value").over(_ordered(partition))
    return series.withColumns({"prev_value": prev, "deviation": deviation(F.col("value"), prev)})


def with_series_order(series: DataFrame, partition: Sequence[str] = KEY) -> DataFrame:
    return (series.withColumn("pos", F.row_number().over(_ordered(partition)))
            .withColumn("n_points", F.count(F.lit(1)).over(Window.partitionBy(*partition)).cast("int")))


def with_rolling_quartiles(series: DataFrame, params: BandParams = DEFAULT_BAND,
                           partition: Sequence[str] = KEY) -> DataFrame:
    frame = _ordered(partition).rowsBetween(-params.n, -1)
    full = F.count("value").over(frame) == params.n
    q = F.percentile("value", F.array(F.lit(0.25), F.lit(0.75))).over(frame)
    return (series.withColumn("_q", F.when(full, q))
            .withColumns({"q25": F.col("_q")[0], "q75": F.col("_q")[1]}).drop("_q"))


def with_iqr_fences(quartiles: DataFrame, params: BandParams = DEFAULT_BAND) -> DataFrame:
    iqr = F.col("q75") - F.col("q25")
    a = F.lit(float(params.a))
    return quartiles.withColumns({"iqr": iqr, "raw_low": F.col("q25") - a * iqr, "raw_up": F.col("q75") + a * iqr})


def with_smoothed_band(fences: DataFrame, params: BandParams = DEFAULT_BAND, partition: Sequence[str] = KEY,
                       centred: bool = True) -> DataFrame:
    frame = _ordered(partition).rowsBetween(-params.lag, params.lead if centred else 0)
    return fences.withColumns({"low": F.avg("raw_low").over(frame), "up": F.avg("raw_up").over(frame)})


def breach(value: Column, low: Column, up: Column) -> Column:
    return F.when((value < low) | (value > up), F.lit(1)).otherwise(F.lit(0)).cast("int")


def band(series: DataFrame, params: BandParams = DEFAULT_BAND, partition: Sequence[str] = KEY,
         centred: bool = True) -> DataFrame:
    """Series plus q25, q75, iqr, raw_low, raw_up, low, up."""
    quart = with_rolling_quartiles(series, params, partition)
    return with_smoothed_band(with_iqr_fences(quart, params), params, partition, centred)


def verdicts(series: DataFrame, params: BandParams = DEFAULT_BAND, partition: Sequence[str] = KEY,
             centred: bool = True) -> DataFrame:
    """Every point with prev_value, band, deviation and is_alert."""
    prev = F.lag("value").over(_ordered(partition))
    return band(series, params, partition, centred).withColumns({
        "prev_value": prev,
        "deviation": deviation(F.col("value"), prev),
        "is_alert": breach(F.col("value"), F.col("low"), F.col("up")),
    })


def latest_rows(df: DataFrame, partition: Sequence[str] = KEY) -> DataFrame:
    """The row with the greatest bucket of each series (after all windows)."""
    nxt = F.lead("bucket").over(_ordered(partition))
    return df.withColumn("_next", nxt).where(F.col("_next").isNull()).drop("_next")


def detect(series: DataFrame, params: BandParams = DEFAULT_BAND, partition: Sequence[str] = KEY) -> DataFrame:
    """Verdict for the last point of every series: the band is computed over
    the whole series first, so the last point's band uses the points before it."""
    return latest_rows(verdicts(series, params, partition), partition).select(*VERDICT_COLUMNS)


def replay_verdicts(series: DataFrame, params: BandParams = DEFAULT_BAND,
                    partition: Sequence[str] = KEY) -> DataFrame:
    """Every point judged as it was when it was the newest point: trailing
    smoothing, no look-ahead."""
    return verdicts(series, params, partition, centred=False).select(*VERDICT_COLUMNS, *[
        c for c in partition if c not in KEY])
