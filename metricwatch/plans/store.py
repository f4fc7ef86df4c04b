"""Durable state of the monitor: outbox, verdict snapshots, series history.

All tables are Parquet folders under one root on shared storage.  Writes are
idempotent: the outbox appends only records whose key is absent (a rerun or
a restart after a partial write adds nothing twice), and day- or
run-partitioned tables are replaced partition by partition.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metricwatch.functions.timecols import as_day, utc_day
from metricwatch.plans.report import OUTBOX_COLUMNS, OUTBOX_KEY
from metricwatch.session import materialize

OUTBOX_SCHEMA = ("dataset string, metric string, dimension string, slice string, bucket timestamp, seq int, "
                 "channel string, chat_ref string, kind string, parse_mode string, body string, "
                 "run_id string, day date")


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p)


def overwrite_partitions(df: DataFrame, path: str, partition_cols: Sequence[str], cluster: bool = False) -> None:
    """Replace exactly the partitions present in ``df`` (dynamic overwrite).

    ``cluster`` gathers each partition value into one task first, giving one
    file per partition; use it only for aggregated outputs (series, verdicts),
    whose partitions are small whatever the event volume.  Event-level tables
    are rebalanced: small partitions get one file, large ones are split over
    several tasks."""
    df = df.repartition(*partition_cols) if cluster else df.hint("rebalance", *partition_cols)
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .option("maxRecordsPerFile", 5_000_000).partitionBy(*partition_cols).parquet(path))


def with_day_markers(rows: DataFrame, start_day: date | str, end_day: date | str, time_col: str = "bucket") -> DataFrame:
    """Day-tagged rows plus one marker row (all NULL but the day) for every day of the range.

    Written with dynamic partition overwrite, the markers make every day of
    the range replace its stored partition, also a day that no longer has any
    row; readers drop them by their missing time."""
    s, e = as_day(start_day), as_day(end_day)
    days = rows.sparkSession.range(max(0, (e - s).days + 1)).select(F.date_add(F.lit(s), F.col("id").cast("int")).alias("day"))
    markers = days.select(*[F.lit(None).cast(rows.schema[c].dataType).alias(c) for c in rows.columns if c != "day"], "day")
    return (rows if "day" in rows.columns else rows.withColumn("day", utc_day(time_col))).unionByName(markers)


class MonitorStore:
    """Folder layout of the monitor's state tables."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @property
    def outbox_path(self) -> str:
        return f"{self.root}/outbox"

    @property
    def snapshot_path(self) -> str:
        return f"{self.root}/verdict_snapshots"

    @property
    def history_path(self) -> str:
        return f"{self.root}/series_history"

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def read_or_empty(self, path: str, schema: str) -> DataFrame:
        if path_exists(self.spark, path):
            return self.spark.read.schema(schema).parquet(path)
        return self.spark.createDataFrame([], schema)

    # -- outbox --------------------------------------------------------------
    def outbox(self) -> DataFrame:
        return self.read_or_empty(self.outbox_path, OUTBOX_SCHEMA)

    def deliver(self, records: DataFrame, days: Sequence | None = None) -> DataFrame:
        """Append records whose key is not yet in the outbox; return them.

        The outbox is partitioned by day.  ``days`` (the UTC days the records
        can fall on, when the caller knows them) prunes both the read of
        existing keys and the read-back to those partitions, so a run's cost
        does not grow with the outbox's age; without it the days are taken
        from the records by a semi-join.  The returned frame reads back this
        call's own files, so it stays the same however often it is evaluated.
        """
        run_id = uuid.uuid4().hex
        cand = records.select(*OUTBOX_COLUMNS).withColumn("day", utc_day("bucket"))
        out = self.outbox()
        if days is not None:
            in_days = F.col("day").isin(list(days))
            cand = cand.where(in_days)
            existing = out.where(in_days).select(*OUTBOX_KEY)
        else:
            existing = out.join(cand.select("day").distinct(), "day", "left_semi").select(*OUTBOX_KEY)
        new = cand.join(existing, OUTBOX_KEY, "left_anti").withColumn("run_id", F.lit(run_id))
        new.repartition("day").write.mode("append").partitionBy("day").parquet(self.outbox_path)
        written = self.spark.read.schema(OUTBOX_SCHEMA).parquet(self.outbox_path)
        if days is not None:
            written = written.where(F.col("day").isin(list(days)))
        return written.where(F.col("run_id") == run_id).select(*OUTBOX_COLUMNS)

    # -- snapshots -------------------------------------------------------------
    def write_snapshot(self, verdicts: DataFrame, as_of_label: str) -> None:
        overwrite_partitions(verdicts.withColumn("as_of", F.lit(as_of_label)), self.snapshot_path, ["as_of"],
                             cluster=True)

    # -- maintenance -----------------------------------------------------------
    def compact(self, path: str, schema: str, key: Sequence[str], days: Sequence) -> DataFrame:
        """Rewrite the given day partitions of a day-partitioned table as one
        file per day with one row per key; return the rewritten days.

        Appending writers (one micro-batch, one file set) leave many small
        files; readers then pay per file.  When two rows share a key the
        smallest by its other columns is kept, so the result does not depend
        on file order.  The compacted rows go to the checkpoint folder first,
        so the overwrite does not read the partitions it replaces.
        """
        days = list(days)
        table = self.spark.read.schema(schema).parquet(path).where(F.col("day").isin(days))
        others = [c for c in table.columns if c not in key and c != "day"]
        kept = (table.groupBy(*key, "day").agg(F.min(F.struct(*others)).alias("_kept"))
                .select(*key, "_kept.*", "day").select(*table.columns))
        kept = materialize(kept)
        overwrite_partitions(kept, path, ["day"], cluster=True)
        return self.spark.read.schema(schema).parquet(path).where(F.col("day").isin(days))
