"""Days on which a series moved to a lasting new level.

The days of a series are divided into stretches, each as close to its own mean
as possible, with a price for every stretch so that noise opens none.  The best
division of the first ``i`` days follows from those of fewer days, which are
carried along the series as an array.  Running sums give the cost of a stretch.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from metricwatch.config import KEY
from metricwatch.functions.timecols import as_day, utc_day
from metricwatch.operators import series

LEAST_DAYS = 7  # of a stretch: a whole week, so that weekends open none
COST_DIGITS = 9  # equal costs must not differ by the rounding of sums


def daily_levels(history: DataFrame, ctr: DataFrame, start_day: date | str, end_day: date | str) -> DataFrame:
    """``level`` of every series and day: the sum of a day's points, 0 without any, and the daily click-through rate where there is one."""
    sums = history.groupBy(*KEY, utc_day("bucket").alias("day")).agg(F.sum("value").alias("level"))
    by_day = sums.groupBy(*KEY).agg(F.map_from_entries(F.collect_list(F.struct("day", "level"))).alias("levels"))
    days = F.explode(F.sequence(F.lit(as_day(start_day)), F.lit(as_day(end_day))))
    intraday = by_day.select(*KEY, "levels", days.alias("day")).select(
        *KEY, "day", F.coalesce(F.try_element_at("levels", F.col("day")), F.lit(0.0)).alias("level"))
    rates = series.ctr_series(ctr).where(F.col("value").isNotNull())
    return intraday.unionByName(rates.select(*KEY, utc_day("bucket").alias("day"), F.col("value").alias("level")))


def _running_sums(levels: DataFrame) -> DataFrame:
    """Per series, ``sums`` over its first 0, 1, 2, ... days: of the level, and of its scaled form and that form's square.

    Levels are scaled so that a stretch has the price 1.  A series that never changes is left out.
    """
    whole, by_day = Window.partitionBy(*KEY), Window.partitionBy(*KEY).orderBy("day")
    so_far = by_day.rowsBetween(Window.unboundedPreceding, 0)
    steps = levels.withColumn("step", F.col("level") - F.lag("level").over(by_day))
    priced = steps.withColumn("price", F.ln(F.count(F.lit(1)).over(whole)) * F.avg(F.col("step") * F.col("step")).over(whole))
    scaled = priced.where(F.col("price") > 0).withColumn(
        "scaled", (F.col("level") - F.first("level").over(so_far)) / F.sqrt("price"))
    total = lambda value: F.sum(value).over(so_far)
    rows = scaled.select(*KEY, F.struct("day", total("level").alias("level"), total("scaled").alias("scaled"),
                                        total(F.col("scaled") * F.col("scaled")).alias("squares")).alias("sums"))
    nothing = F.struct(F.lit(None).cast("date").alias("day"), *[F.lit(0.0).alias(c) for c in ("level", "scaled", "squares")])
    return rows.groupBy(*KEY).agg(F.concat(F.array(nothing), F.sort_array(F.collect_list("sums"))).alias("sums"))


def _best_starts(sums: Column) -> Column:
    """Where the stretches of the cheapest division begin, as numbers of days before them; on a tie, of the one with fewest."""
    def division(cost: Column, stretches: Column, starts: Column) -> Column:
        return F.struct(cost.alias("cost"), stretches.alias("stretches"), starts.alias("starts"))

    def with_day(best: Column, i: Column) -> Column:
        def last_from(j: Column) -> Column:
            before, a, b = F.get(best, j), F.get(sums, j), F.get(sums, i)
            total = b["scaled"] - a["scaled"]
            cost = before["cost"] + b["squares"] - a["squares"] - total * total / (i - j) + 1
            return F.when(before.isNotNull(), division(
                F.round(cost, COST_DIGITS), before["stretches"] + 1, F.concat(before["starts"], F.array(j))))
        return F.concat(best, F.array(F.array_min(F.transform(F.sequence(F.lit(0), i - LEAST_DAYS), last_from))))

    nothing = division(F.lit(0.0), F.lit(0), F.array().cast("array<int>"))
    too_short = F.array_repeat(F.when(F.lit(False), nothing), LEAST_DAYS - 1)
    best = F.aggregate(F.sequence(F.lit(LEAST_DAYS), F.size(sums) - 1), F.concat(F.array(nothing), too_short), with_day)
    return F.element_at(best, -1)["starts"]


def level_shifts(levels: DataFrame) -> DataFrame:
    """First day of every stretch but a series' first, with the mean level before and after."""
    found = _running_sums(levels).where(F.size("sums") > 2 * LEAST_DAYS).withColumn("starts", _best_starts(F.col("sums")))
    ends = found.withColumn("edges", F.concat("starts", F.array(F.size("sums") - 1))).where(F.size("starts") > 1)
    shifts = ends.select(*KEY, "sums", "edges", F.explode(F.sequence(F.lit(1), F.size("starts") - 1)).alias("i"))
    before, start, end = (F.get("edges", F.col("i") + k) for k in (-1, 0, 1))
    mean = lambda a, b: (F.get("sums", b)["level"] - F.get("sums", a)["level"]) / (b - a)
    return shifts.select(*KEY, F.get("sums", start + 1)["day"].alias("day"), mean(before, start).alias("level_before"),
                         mean(start, end).alias("level_after"))
