"""Reading corpus tables and keeping intermediate tables in the shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metricwatch.session import run_dir


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once below ``spark.checkpoint.dir`` and read it back.

    Later passes read the files instead of computing ``df`` again, and the
    loss of an executor costs nothing that was written.
    """
    path = run_dir(df.sparkSession, name)
    df.write.parquet(path)
    found = df.sparkSession.read.schema(df.schema).parquet(path)
    found._stored_in = path
    return found


def discard(stored_table: DataFrame) -> None:
    """Delete the files of a table that ``stored`` has returned, once everything made from it is stored as well."""
    spark = stored_table.sparkSession
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(stored_table._stored_in)
    path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def keyed(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``key``, ``id`` and ``text`` of every row.

    The key is a hash of id and text, never null.  Only rows that agree in both
    share it, so ids that are null or occur twice can't mix up two texts.
    """
    return docs.select(F.xxhash64(docs[id_col], docs[text_col]).alias("key"), docs[id_col].alias("id"), docs[text_col].alias("text"))
