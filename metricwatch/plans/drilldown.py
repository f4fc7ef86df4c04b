"""Drill-down of an alert: which values of the other dimensions moved it.

When the series (metric, dimension, slice) alerts at bucket t, the change
value(t) - value(previous point) is split by every other dimension of the
same table: for each other dimension and each of its values (NULL kept as its
own value), the metric is recomputed over the slice's events with that value
in bucket t and in the previous point's bucket.  ``part_change`` is the
difference and ``share`` is ``part_change / series_change``.  For counts the
shares over one other dimension add up to 1; distinct users do not add up,
since a user can show two values of a dimension in one bucket.

Plan: the alerts (at most one per monitored series) are the broadcast side of
one join with the events of their two buckets; events are fanned out to their
other-dimension values only after that join, and the metric is aggregated per
(slice, bucket, other value), exact distinct users through Spark's two-phase
distinct aggregation, so a hot slice is spread by user.  Only aggregated rows
meet the alert table a second time.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date, datetime, timedelta
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from metricwatch.config import BUCKET_SECONDS, DEFAULT_BAND, FEED_DIMENSIONS, KEY, MESSAGE_DIMENSIONS, BandParams
from metricwatch.functions.joins import bounded_broadcast
from metricwatch.functions.timecols import bucket_start, day_range, in_range, utc_day
from metricwatch.operators import band, scan, series
from metricwatch.session import materialize

CONTRIBUTION_COLUMNS = ["dataset", "metric", "dimension", "slice", "bucket", "prev_bucket", "other_dimension",
                        "other_value", "part_value", "part_prev_value", "part_change", "series_change", "share"]
CONTRIBUTION_SCHEMA = ("dataset string, metric string, dimension string, slice string, bucket timestamp, "
                       "prev_bucket timestamp, other_dimension string, other_value string, part_value double, "
                       "part_prev_value double, part_change double, series_change double, share double")


def _feed_measures() -> dict[str, Column]:
    """Feed metrics exactly as the series count them."""
    return {
        "user": F.count_distinct("user_id"),
        "like": F.count(F.when(F.col("action") == "like", F.col("user_id"))),
        "view": F.count(F.when(F.col("action") == "view", F.col("user_id"))),
    }


def _message_measures() -> dict[str, Column]:
    """Message metrics exactly as the series count them."""
    return {"user": F.count("user_id"), "mess": F.count("reciever_id")}


def alerts_with_previous_bucket(series_today: DataFrame, params: BandParams = DEFAULT_BAND) -> DataFrame:
    """Alerting last points with the bucket of the point before them."""
    prev_bucket = F.lag("bucket").over(Window.partitionBy(*KEY).orderBy("bucket"))
    judged = band.latest_rows(band.verdicts(series_today.withColumn("prev_bucket", prev_bucket), params))
    return (judged.where((F.col("is_alert") == 1) & F.col("prev_bucket").isNotNull())
            .select(*KEY, "bucket", "prev_bucket", "value", "prev_value"))


def _at_both_buckets(parts: DataFrame, alerts: DataFrame, measures: Mapping[str, Column], part: Sequence[str],
                     source: DataFrame | None = None) -> DataFrame:
    """``part_value`` and ``part_prev_value``: the alert's metric over each part
    of its slice, in its own bucket and in that of the point before."""
    picked = F.lit(None).cast("double")
    for name in measures:
        picked = F.when(F.col("metric") == name, F.col(f"m_{name}").cast("double")).otherwise(picked)
    roles = alerts.select("*", F.explode(F.array(
        F.struct(F.col("bucket").alias("at"), F.lit(True).alias("is_current")),
        F.struct(F.col("prev_bucket").alias("at"), F.lit(False).alias("is_current")))).alias("r"))
    roles = bounded_broadcast(roles.select("*", "r.*").drop("r"), source=source)
    joined = parts.withColumnRenamed("bucket", "at").join(roles, ["dimension", "slice", "at"])
    return joined.groupBy(*KEY, "bucket", "prev_bucket", "value", "prev_value", *part).agg(
        F.coalesce(F.sum(F.when(F.col("is_current"), picked)), F.lit(0.0)).alias("part_value"),
        F.coalesce(F.sum(F.when(~F.col("is_current"), picked)), F.lit(0.0)).alias("part_prev_value"))


def contribution(rows: DataFrame, alerts: DataFrame, slices: DataFrame, dataset: str,
                 dimensions: Sequence[str], measures: Mapping[str, Column]) -> DataFrame:
    """Split each alert of ``dataset`` by the other dimensions' values.

    ``rows`` are the dataset's events of as_of's day with a ``bucket`` column;
    ``alerts`` come from :func:`alerts_with_previous_bucket`.
    """
    alerts = alerts.where(F.col("dataset") == dataset)
    # One row per (dimension, slice, bucket) an alert needs, whatever the metric:
    # the events are joined once even when several metrics of a slice alert.
    needed = (alerts.select("dimension", "slice", F.explode(F.array("bucket", "prev_bucket")).alias("bucket"))
              .distinct())
    # Alerts are at most one per monitored series, so no more than the slice table's rows.
    needed = bounded_broadcast(needed, source=slices)

    pairs = F.array(*[F.struct(F.lit(d).alias("dimension"), F.col(d).alias("slice")) for d in dimensions])
    others = F.array(*[F.struct(F.lit(d).alias("other_dimension"), F.col(d).cast("string").alias("other_value"))
                       for d in dimensions])
    fanned = (rows.select("bucket", "user_id", *[c for c in ("action", "reciever_id") if c in rows.columns],
                          *dimensions, F.inline(pairs))
              .where(F.col("slice").isNotNull())
              .join(needed, ["dimension", "slice", "bucket"], "left_semi")
              .select("*", F.inline(others))
              .where(F.col("other_dimension") != F.col("dimension")))
    parts = fanned.groupBy("dimension", "slice", "bucket", "other_dimension", "other_value").agg(
        *[m.alias(f"m_{name}") for name, m in measures.items()])

    out = _at_both_buckets(parts, alerts, measures, ["other_dimension", "other_value"], source=slices)
    out = out.where((F.col("part_value") != 0) | (F.col("part_prev_value") != 0))
    change = F.col("value") - F.col("prev_value")
    return out.withColumns({
        "part_change": F.col("part_value") - F.col("part_prev_value"),
        "series_change": change,
        "share": F.when(change != 0, (F.col("part_value") - F.col("part_prev_value")) / change),
    }).select(*CONTRIBUTION_COLUMNS)


def slice_contribution_at(feed: DataFrame, message: DataFrame, slices: DataFrame, as_of: datetime | str,
                          params: BandParams = DEFAULT_BAND) -> DataFrame:
    """Contribution rows for every feed and message alert at as_of.

    The alerts are judged once and kept in the checkpoint folder; the second
    read of the events is limited to the time span of the alert buckets
    (a literal range, pushed into the Parquet scan), not the whole day.
    """
    feed_today = scan.closed_buckets_today(feed, as_of)
    message_today = scan.closed_buckets_today(message, as_of)
    alerts = materialize(alerts_with_previous_bucket(
        series.feed_series(feed_today, slices).unionByName(series.message_series(message_today, slices)), params))
    span = alerts.agg(F.min("prev_bucket").alias("lo"), F.max("bucket").alias("hi")).first()
    if span.lo is None:
        return alerts.sparkSession.createDataFrame([], CONTRIBUTION_SCHEMA)
    lo, hi = span.lo, span.hi + timedelta(seconds=BUCKET_SECONDS)

    def alert_rows(today: DataFrame) -> DataFrame:
        return today.where(in_range("time", lo, hi)).withColumn("bucket", bucket_start("time"))

    return contribution(alert_rows(feed_today), alerts, slices, "feed", FEED_DIMENSIONS,
                        _feed_measures()).unionByName(
        contribution(alert_rows(message_today), alerts, slices, "message", MESSAGE_DIMENSIONS,
                     _message_measures()))


def _choices(dimensions: Sequence[str]) -> list[tuple[str, ...]]:
    """Every combination of one dimension or more."""
    return [chosen for n in range(1, len(dimensions) + 1) for chosen in combinations(dimensions, n)]


def _crossed_values(dimensions: Sequence[str]) -> Column:
    """Every choice of a row's values that holds its own slice: the chosen
    values, NULL for the others, how many they are, and the choice's number.
    NULL is no value."""
    choices = []
    for i, chosen in enumerate(_choices(dimensions)):
        values = [(F.col(d) if d in chosen else F.lit(None)).cast("string").alias(d) for d in dimensions]
        known = F.col("dimension").isin(*chosen)
        for d in chosen:
            known &= F.col(d).isNotNull()
        choices.append(F.when(known, F.struct(*values, F.lit(len(chosen)).alias("n_values"), F.lit(i).alias("choice"))))
    return F.inline(F.array_compact(F.array(*choices)))


def _feed_cells(events: DataFrame) -> DataFrame:
    """Feed metrics of each bucket and combination of all dimensions' values.

    A user may show several values in a bucket, so distinct users don't add up
    over these cells.  ``m_user`` therefore has a number for each choice of
    dimensions: of rows that are the first of their user with the chosen values.
    Those do add up, to the users of any such values."""
    names = {f"choice_{i}": chosen for i, chosen in enumerate(_choices(FEED_DIMENSIONS))}
    dealt = events.select("bucket", "user_id", "action", *FEED_DIMENSIONS).repartition("user_id", "bucket")
    marked = series.mark_first_rows(dealt.withColumns({name: F.struct(*chosen) for name, chosen in names.items()}), list(names))
    counts = {name: m for name, m in _feed_measures().items() if name != "user"}
    return marked.groupBy("bucket", *FEED_DIMENSIONS).agg(
        *[m.alias(f"m_{name}") for name, m in counts.items()],
        *[F.count(F.when(F.col(f"first_{name}"), F.col("user_id"))).alias(name) for name in names]).select(
        "bucket", *FEED_DIMENSIONS, *[f"m_{name}" for name in counts], F.array(*names).alias("m_user"))


def _message_cells(events: DataFrame) -> DataFrame:
    """Message metrics of each bucket and combination of all dimensions' values."""
    return events.groupBy("bucket", *FEED_DIMENSIONS).agg(*[m.alias(f"m_{name}") for name, m in _message_measures().items()])


def _explaining_slices(events: DataFrame, alerts: DataFrame, dataset: str, min_share: float) -> DataFrame:
    alerts = alerts.where(F.col("dataset") == dataset)
    needed = materialize(alerts.select("dimension", "slice", F.explode(F.array("bucket", "prev_bucket")).alias("bucket")).distinct())
    rows = events.withColumn("bucket", bucket_start("time")).join(
        bounded_broadcast(needed.select("bucket").distinct()), "bucket", "left_semi")
    measures, cells = (_feed_measures(), _feed_cells(rows)) if dataset == "feed" else (_message_measures(), _message_cells(rows))
    pairs = F.array(*[F.struct(F.lit(d).alias("dimension"), F.col(d).alias("slice")) for d in FEED_DIMENSIONS])
    crossed = cells.select("*", F.inline(pairs)).join(bounded_broadcast(needed), ["dimension", "slice", "bucket"], "left_semi").select(
        "dimension", "slice", "bucket", *[f"m_{name}" for name in measures], _crossed_values(FEED_DIMENSIONS))
    if dataset == "feed":
        crossed = crossed.withColumn("m_user", F.get("m_user", F.col("choice")))
    parts = crossed.groupBy("dimension", "slice", "bucket", *FEED_DIMENSIONS).agg(
        *[F.sum(f"m_{name}").alias(f"m_{name}") for name in measures])
    change = (F.col("part_value") - F.col("part_prev_value")) / (F.col("value") - F.col("prev_value"))
    found = _at_both_buckets(parts, alerts, measures, FEED_DIMENSIONS).withColumn("share", change)
    return found.where(F.col("share") >= min_share).select(*KEY, "bucket", *FEED_DIMENSIONS, "share")


def crossed_slice_search(feed: DataFrame, message: DataFrame, replay: DataFrame, start_day: date | str, end_day: date | str,
                         min_share: float) -> DataFrame:
    """For every intraday alert of a replay, the narrowest combinations of os,
    country and source that account for at least ``min_share`` of its change.

    Events of the alerts' buckets are counted once per combination of all three
    values; only these counts, whose number doesn't grow with the events, are
    crossed.  A combination
    goes if it is part of a longer one that explains the alert as well: each
    found one also names all its parts, and what is named so is not the narrowest.
    """
    by_day = Window.partitionBy(*KEY, utc_day("bucket")).orderBy("bucket")
    moved = (F.col("is_alert") == 1) & (F.col("value") != F.col("prev_value")) & (F.col("metric") != "ctr")
    alerts = materialize(replay.withColumn("prev_bucket", F.lag("bucket").over(by_day)).where(moved).select(
        *KEY, "bucket", "prev_bucket", "value", "prev_value"))
    within = in_range("time", *day_range(start_day, end_day))
    found = _explaining_slices(feed.where(within), alerts, "feed", min_share).unionByName(
        _explaining_slices(message.where(within), alerts, "message", min_share))
    n_values = sum(F.col(d).isNotNull().cast("int") for d in FEED_DIMENSIONS)
    named = found.withColumn("n_found", n_values).select(*KEY, "bucket", "share", "n_found", _crossed_values(FEED_DIMENSIONS))
    itself = F.col("n_values") == F.col("n_found")
    return named.groupBy(*KEY, "bucket", *FEED_DIMENSIONS).agg(
        F.max(F.when(itself, F.col("share"))).alias("share"), F.every(itself).alias("narrowest")).where("narrowest").drop("narrowest")
