"""Declared schemas and readers.

Tables are read with their declared schema (never inferred), so a batch or a
stream sees the same types, and timestamps are UTC instants.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

FEED_SCHEMA = T.StructType([
    T.StructField("time", T.TimestampType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("post_id", T.LongType()),
    T.StructField("action", T.StringType()),
    T.StructField("os", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("source", T.StringType()),
])

MESSAGE_SCHEMA = T.StructType([
    T.StructField("time", T.TimestampType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("reciever_id", T.LongType()),
    T.StructField("os", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("source", T.StringType()),
])

SLICES_SCHEMA = T.StructType([
    T.StructField("dataset", T.StringType()),
    T.StructField("metric", T.StringType()),
    T.StructField("dimension", T.StringType()),
    T.StructField("slice", T.StringType()),
])

ROUTES_SCHEMA = T.StructType([
    T.StructField("dataset", T.StringType()),
    T.StructField("channel", T.StringType()),
    T.StructField("chat_ref", T.StringType()),
    T.StructField("mention", T.StringType()),
    T.StructField("dashboard_caption", T.StringType()),
    T.StructField("dashboard_url", T.StringType()),
])

ACKS_SCHEMA = T.StructType([
    T.StructField("ack_id", T.LongType()),
    T.StructField("dataset", T.StringType()),
    T.StructField("metric", T.StringType()),
    T.StructField("dimension", T.StringType()),
    T.StructField("slice", T.StringType()),
    T.StructField("bucket", T.TimestampType()),
    T.StructField("acked_at", T.TimestampType()),
    T.StructField("acked_by", T.StringType()),
])

# An event row with the time when the event store received it.
RECEIVED_AT = T.StructField("received_at", T.TimestampType())

SCHEMAS = {
    "feed_actions": FEED_SCHEMA,
    "message_actions": MESSAGE_SCHEMA,
    "monitor_slices": SLICES_SCHEMA,
    "alert_routes": ROUTES_SCHEMA,
    "alert_acks": ACKS_SCHEMA,
    "feed_late_arrivals": T.StructType([RECEIVED_AT, *FEED_SCHEMA]),
    "message_late_arrivals": T.StructType([RECEIVED_AT, *MESSAGE_SCHEMA]),
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(p).isDirectory()


def read_stream(spark: SparkSession, tables_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream a table's files in arrival order.  A table stored as a single
    file is streamed from its folder with a file-name filter."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    path = table_path(tables_dir, name)
    if _is_dir(spark, path):
        return reader.parquet(path)
    parent, _, file_name = path.rpartition("/")
    return reader.option("pathGlobFilter", file_name).parquet(parent)


class Tables:
    """The four inputs of the monitor, read lazily from one folder.

    Each table is one DataFrame object per instance, so size checks on the
    configuration tables run once per job."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.dir = tables_dir

    @cached_property
    def feed(self) -> DataFrame:
        return read_table(self.spark, self.dir, "feed_actions")

    @cached_property
    def message(self) -> DataFrame:
        return read_table(self.spark, self.dir, "message_actions")

    @cached_property
    def slices(self) -> DataFrame:
        return read_table(self.spark, self.dir, "monitor_slices")

    @cached_property
    def routes(self) -> DataFrame:
        return read_table(self.spark, self.dir, "alert_routes")
