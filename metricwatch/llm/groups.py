"""Connected components of a graph held in a Spark table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metricwatch.llm import tables


def _star(edges: DataFrame, large: bool) -> DataFrame:
    """One step of the alternating star algorithm.

    Every node finds its smallest neighbour (itself included) and hangs its
    larger neighbours (``large``), or its smaller ones and itself, below it.
    """
    around = edges.select("a", "b").union(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))) if large else \
        edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = around.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    hung = around.join(least, "a")
    if large:
        moved = hung.where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    else:
        moved = hung.select(F.col("b").alias("a"), F.col("m").alias("b")).union(least.select("a", F.col("m").alias("b")))
    return moved.where("a <> b").distinct()


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node of its component, for every node with an edge to another.

    ``edges`` has two bigint columns ``a`` and ``b``; edges may repeat or point
    to their own node.  The number of passes grows with the logarithm of the
    longest chain.  Each pass is written to the shared folder, and all but the
    last two are deleted again.
    """
    edges = tables.stored(edges.where("a <> b").select("a", "b").distinct(), "links")
    before, last = None, None
    while True:
        state = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == before or state[0] == 0:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        if last is not None:
            tables.discard(last)
        before, last = state, edges
        edges = tables.stored(_star(_star(edges, large=True), large=False), "links")
