"""As-of join: each row with the last earlier row of the same key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def last_before(rows: DataFrame, earlier: DataFrame, key: str, within_seconds: int, ties: Sequence[str], time_col: str = "time") -> DataFrame:
    """``rows`` with ``found``, the latest row of ``earlier`` with the same ``key`` at most ``within_seconds`` before, or NULL.

    Of several rows with that time, the first by ``ties`` is taken.  ``earlier``
    has ``key``, ``time_col`` and ``ties``.  A NULL key finds nothing.

    Time is cut into blocks of that length, so a partner lies in the row's own
    block or in the one before.  Each earlier row stands in its block and the
    next, and one window per key and block finds the partner: a key that is active
    all the time spreads over as many tasks as there are blocks.
    """
    length = within_seconds * 1_000_000
    micros = F.unix_micros(time_col)
    block = F.floor(micros / length)
    left = rows.where(F.col(key).isNotNull()).select(F.col(key).alias("_key"), block.alias("_block"), micros.alias("_at"), F.struct(*rows.columns).alias("_row"))
    right = earlier.where(F.col(key).isNotNull()).select(
        F.col(key).alias("_key"), F.explode(F.array(block, block + 1)).alias("_block"), micros.alias("_at"), F.struct(time_col, *ties).alias("_found"))
    # at equal times the preferred partner comes last, just before the rows that look for one
    by_time = [F.col("_at"), F.col("_row").isNotNull(), *[F.col(f"_found.{c}").desc_nulls_first() for c in ties]]
    so_far = Window.partitionBy("_key", "_block").orderBy(*by_time).rowsBetween(Window.unboundedPreceding, 0)
    both = left.unionByName(right, allowMissingColumns=True).withColumn("_last", F.last("_found", ignorenulls=True).over(so_far))
    near = F.unix_micros(f"_last.{time_col}") >= F.col("_at") - length
    matched = both.where(F.col("_row").isNotNull()).select("_row.*", F.when(near, F.col("_last")).alias("found"))
    nobody = rows.where(F.col(key).isNull()).select("*", F.lit(None).cast(matched.schema["found"].dataType).alias("found"))
    return matched.unionByName(nobody)
