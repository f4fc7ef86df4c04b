"""Numbering the rows of groups of any size, one of which may hold most of a table."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from metricwatch.llm import tables


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace the last column, a group's hash, by the row's number within its group in this partition."""
    last, count = None, 0
    for batch in batches:
        if not len(batch):
            continue
        group = np.asarray(batch.column(batch.num_columns - 1))
        begins = np.flatnonzero(np.concatenate([[True], group[1:] != group[:-1]]))
        place = np.arange(len(group)) - np.repeat(begins, np.diff(np.append(begins, len(group))))
        if last == group[0]:
            place[:begins[1] if len(begins) > 1 else len(group)] += count
        last, count = group[-1], int(place[-1]) + 1
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(place)], [*batch.schema.names, "place"])


def numbered(rows: DataFrame, group: str, order: list[str]) -> DataFrame:
    """``rows`` with ``place``, from 0 on in each ``group`` by ``order`` (nulls first); null is a group too.

    A window would gather a whole group in one task.  Here the rows are sorted
    into ranges over all tasks and counted there; a group that goes on from one
    range to the next starts with the count so far.  There are fewer such
    counts than ranges, so they can be broadcast.  The result is written to the shared folder.
    """
    by = [F.col(c).asc_nulls_first() for c in [group, *order]]
    ranges = rows.repartitionByRange(*by).sortWithinPartitions(*by).select(
        "*", F.spark_partition_id().alias("range"), F.xxhash64(F.lit(0), group).alias("group_hash"))
    schema = StructType([*rows.schema.fields, StructField("range", IntegerType()), StructField("group_hash", LongType()), StructField("place", LongType())])
    placed = tables.stored(ranges.mapInArrow(_counted, schema), "places")
    counts = placed.groupBy("group_hash", "range").agg(F.count("*").alias("n"))
    earlier = F.sum("n").over(Window.partitionBy("group_hash").orderBy("range").rowsBetween(Window.unboundedPreceding, -1))
    carried = counts.select("group_hash", "range", earlier.alias("earlier")).where("earlier > 0")
    return placed.join(F.broadcast(carried), ["group_hash", "range"], "left").select(
        *[placed[c] for c in rows.columns], (F.col("place") + F.coalesce("earlier", F.lit(0))).alias("place"))
