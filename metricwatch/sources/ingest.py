"""Loading raw events into clean, day-partitioned tables, and validating them.

Raw events arrive unordered, with repeats, NULLs, variant spellings and
broken device clocks.  Ingest keeps every row whose time is plausible (the
monitors count repeats and odd spellings exactly as the source does) and
sets the rest aside in a quarantine table; the clean table is partitioned by
UTC day so later time filters prune whole partitions.
"""

from __future__ import annotations

from datetime import datetime, time, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from metricwatch.config import VALID_FROM, VALID_TO
from metricwatch.functions.timecols import as_utc, in_range, utc_day
from metricwatch.plans.store import overwrite_partitions, path_exists, with_day_markers
from metricwatch.session import materialize


def split_by_time(events: DataFrame, valid_from: datetime | str = VALID_FROM,
                  valid_to: datetime | str = VALID_TO) -> tuple[DataFrame, DataFrame]:
    """(rows with valid_from <= time < valid_to plus ``day``, all other rows)."""
    ok = in_range("time", as_utc(valid_from), as_utc(valid_to))
    clean = events.where(ok)
    clean = clean.select(utc_day("time").alias("day"), *events.columns)
    rejected = events.where(~ok | F.col("time").isNull())
    return clean, rejected


def ingest_events(spark: SparkSession, events: DataFrame, clean_path: str, quarantine_path: str,
                  valid_from: datetime | str = VALID_FROM, valid_to: datetime | str = VALID_TO) -> DataFrame:
    """Write the clean day-partitioned table and the quarantine; return the
    clean table as stored.

    A rerun replaces exactly the rows of its time range: a marker row without a
    time makes each day of the range replace its partition, also a day that
    lost all its rows, and the rest of a day that the range cuts is kept.
    Readers drop the markers by their filter on ``time``.
    """
    clean, rejected = split_by_time(events, valid_from, valid_to)
    lo, hi = as_utc(valid_from), as_utc(valid_to)
    last = (hi - timedelta(microseconds=1)).date()
    cut = {day for day, at in ((lo.date(), lo), (last, hi)) if at.time() != time(0)}
    fresh = with_day_markers(clean, lo.date(), last, time_col="time")
    if cut and path_exists(spark, clean_path):
        rest = spark.read.schema(clean.schema).parquet(clean_path).where(F.col("day").isin(sorted(cut)) & ~in_range("time", lo, hi))
        fresh = fresh.unionByName(materialize(rest))
    overwrite_partitions(fresh, clean_path, ["day"])
    overwrite_partitions(rejected.withColumn("reason", F.lit("time_out_of_range")), quarantine_path, ["reason"])
    stored = spark.read.schema(clean.schema).parquet(clean_path).select(*clean.columns)
    return stored.where(in_range("time", as_utc(valid_from), as_utc(valid_to)))


# what the quality report needs of the quarantine
QUARANTINE_COUNTS = "failing_rows long, table_name string, check string"

STANDARD_OS = ("Android", "iOS")
STANDARD_SOURCE = ("ads", "organic")
STANDARD_ACTION = ("view", "like")


def _checks(table: str, valid_from: datetime, valid_to: datetime) -> list[tuple[str, Column]]:
    """(check name, failing-row predicate) for one event table."""
    t = F.col("time")
    checks: list[tuple[str, Column]] = [
        ("time_out_of_range", t.isNull() | (t < F.lit(valid_from)) | (t >= F.lit(valid_to))),
        ("null_user_id", F.col("user_id").isNull()),
    ]
    if table == "message_actions":
        checks.append(("null_reciever_id", F.col("reciever_id").isNull()))
    checks += [
        ("null_os", F.col("os").isNull()),
        ("null_country", F.col("country").isNull()),
        ("null_source", F.col("source").isNull()),
        ("nonstandard_os", F.col("os").isNotNull() & ~F.col("os").isin(*STANDARD_OS)),
        ("nonstandard_source", F.col("source").isNotNull() & ~F.col("source").isin(*STANDARD_SOURCE)),
    ]
    if table == "feed_actions":
        checks.append(("unknown_action", F.col("action").isNull() | ~F.col("action").isin(*STANDARD_ACTION)))
    return checks


def check_names(table: str) -> list[str]:
    """Every check reported for ``table``, in report order."""
    return ["total"] + [n for n, _ in _checks(table, VALID_FROM, VALID_TO)] + ["repeated_row"]


def report_from_quarantine(spark: SparkSession, tables: dict[str, DataFrame], quarantine: DataFrame) -> DataFrame:
    """(table_name, check, rows) from the written quarantine, whose
    ``failing_rows`` summed per check gives every check's total without
    another pass over the events.  Checks nobody failed report 0."""
    counts = quarantine.groupBy("table_name", "check").agg(F.sum("failing_rows").alias("rows"))
    totals = None
    for name, events in tables.items():
        t = events.agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("table_name"), F.lit("total").alias("check"), "rows")
        totals = t if totals is None else totals.unionByName(t)
    wanted = spark.createDataFrame([(t, c) for t in tables for c in check_names(t) if c != "total"],
                                   "table_name string, check string")
    failing = wanted.join(counts, ["table_name", "check"], "left").select(
        "table_name", "check", F.coalesce(F.col("rows"), F.lit(0)).cast("long").alias("rows"))
    return totals.unionByName(failing)


def count_copies(events: DataFrame) -> DataFrame:
    """Each distinct row with its number of ``copies``.

    Copies are combined before they meet, so that no task gets all of a group
    which holds a large share of the table.  Nearly all rows are distinct, though,
    and a task that combines them keeps them in memory: rows are rebalanced first,
    into parts whose size doesn't depend on the files."""
    spread = events.withColumn("row_hash", F.hash(*events.columns)).hint("rebalance", "row_hash")
    return spread.groupBy(*events.columns).agg(F.count(F.lit(1)).alias("copies"))


def quarantine_failures(events: DataFrame, table: str, path: str, valid_from: datetime | str = VALID_FROM,
                        valid_to: datetime | str = VALID_TO) -> None:
    """Write each failing row once per failed check (``failing_rows`` 1),
    partitioned by check.  A repeated row is written once, with its number of
    extra copies as ``failing_rows``."""
    checks = _checks(table, as_utc(valid_from), as_utc(valid_to))
    failed = F.filter(F.array(*[F.when(pred, F.lit(name)) for name, pred in checks]), lambda x: x.isNotNull())
    rows = events.select(*events.columns, F.explode(failed).alias("check"), F.lit(1).cast("long").alias("failing_rows"))
    groups = count_copies(events).where(F.col("copies") > 1)
    extra = groups.select(*events.columns, F.lit("repeated_row").alias("check"),
                          (F.col("copies") - 1).alias("failing_rows"))
    # an empty entry for every check replaces its partition when nothing fails it any more
    names = events.sparkSession.createDataFrame([(n, 0) for n in check_names(table)[1:]], "check string, failing_rows long")
    none = names.select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in events.schema], "check", "failing_rows")
    overwrite_partitions(rows.unionByName(extra).unionByName(none).withColumn("table_name", F.lit(table)), path,
                         ["table_name", "check"])
