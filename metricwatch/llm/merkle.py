"""Merkle manifest of a dataset: one digest for all rows, and a proof of each row against it.

The rows of a tree are numbered, and every ``FAN_OUT`` consecutive nodes of a level
are a run.  In the window of a run, fixed-offset lag and lead columns supply the
siblings of each node, and the run's first row hashes them all to the parent.
The roots of all trees are the leaves of a last tree.

Siblings stay in a table per level, each an eighth of the one below.  They are
joined from the top down, so that wide rows are shuffled only for the small levels.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from metricwatch.llm import tables
from metricwatch.llm.places import numbered

FAN_OUT = 8
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


def leaf_digest(fields: list[Column]) -> Column:
    """SHA-256, as hex, of all fields: each its length in bytes, a colon and its value, or ``-`` if null."""
    part = lambda value: F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-"))
    return F.sha2(F.concat(*[part(f.cast("string")) for f in fields]), 256)


def _with_siblings(nodes: DataFrame) -> DataFrame:
    """``nodes`` (``tree``, ``place``, ``digest``) with their ``run``, the joined digests ``before`` and ``after`` them in it, and whether each is ``alone`` in its tree."""
    slot, run = F.col("place") % FAN_OUT, Window.partitionBy("tree", "run").orderBy("place")
    # a lag beyond the run's first slot, or a lead beyond its last row, is null and adds nothing
    before = [F.when(slot >= i, F.lag("digest", i).over(run)) for i in range(FAN_OUT - 1, 0, -1)]
    after = [F.when(slot + i < FAN_OUT, F.lead("digest", i).over(run)) for i in range(1, FAN_OUT)]
    told = nodes.withColumn("run", F.floor(F.col("place") / FAN_OUT)).select("*", F.concat_ws("", *before).alias("before"), F.concat_ws("", *after).alias("after"))
    return told.withColumn("alone", (F.col("place") == 0) & (F.col("after") == ""))


def _climbed(leaves: DataFrame) -> tuple[DataFrame, list[DataFrame]]:
    """``tree`` and ``top`` of every tree, and the nodes with siblings of each level above the leaves."""
    level, levels, tops = _with_siblings(leaves), [], []
    left = leaves.agg(F.max("place")).first()[0]
    while True:
        tops.append(level.where("alone").select("tree", F.col("digest").alias("top")))
        if not left:
            break
        parents = level.where((F.col("place") % FAN_OUT == 0) & ~F.col("alone")).select(
            "tree", F.col("run").alias("place"), F.sha2(F.concat("digest", "after"), 256).alias("digest"))
        level = tables.stored(_with_siblings(parents), "manifest-level")
        levels.append(level)
        left //= FAN_OUT
    top = tops[0]
    for more in tops[1:]:
        top = top.union(more)
    return top, levels


def _steps_down(levels: list[DataFrame], above: DataFrame) -> DataFrame:
    """``tree``, ``run``, ``top``, ``root`` and ``steps`` for every run of leaves: the siblings to fold in above it.

    ``above`` has ``tree``, ``top``, ``root`` and the steps from a tree's top to the root.
    """
    whole = above.withColumn("run", F.lit(0).cast("long")).select("tree", "run", "top", "root", "steps")
    known = whole
    for level in reversed(levels):
        nodes = level.join(known, ["tree", "run"]).select(
            "tree", F.col("place").alias("run"), "top", "root",
            F.when(F.col("alone"), F.col("steps")).otherwise(F.concat(F.array(F.struct("before", "after")), "steps")).alias("steps"))
        # a tree that ends below this level hangs on its top alone
        known = nodes.union(whole.join(level.where("place = 0").select("tree"), "tree", "left_anti"))
    return known


def _roots(tops: DataFrame) -> DataFrame:
    """``tree``, ``top``, ``root`` and ``steps`` of every tree, from one more tree over all tops in the order of ``tree``."""
    placed = tables.stored(numbered(tops.select(F.lit(0).alias("all"), F.col("tree").alias("of"), F.col("top").alias("digest")), "all", ["of"]), "manifest-tops")
    leaves = placed.select(F.col("all").alias("tree"), "place", "digest", "of")
    root, levels = _climbed(leaves)
    none = F.array().cast("array<struct<before: string, after: string>>")
    return _joined(leaves, levels, root.select("tree", "top", F.col("top").alias("root"), none.alias("steps"))).select(
        F.col("of").alias("tree"), F.col("digest").alias("top"), "root", "steps")


def _joined(leaves: DataFrame, levels: list[DataFrame], above: DataFrame) -> DataFrame:
    """``leaves`` with ``top``, ``root`` and all their ``steps`` to the root."""
    found = _with_siblings(leaves).join(_steps_down(levels, above), ["tree", "run"])
    own = F.concat(F.array(F.struct("before", "after")), "steps")
    return found.withColumn("steps", F.when(F.col("alone"), F.col("steps")).otherwise(own))


def prove(rows: DataFrame, published: list[Column], received: list[Column], tree_by: str = "lang", order_by: str = "doc_id") -> DataFrame:
    """Check every row's fields as ``received`` against the manifest of the fields as ``published``.

    Returns ``order_by``, ``leaf`` (the digest of the published fields), ``subroot``
    (of the row's tree), ``root`` (of all), ``proof_sha256`` (of the siblings from
    leaf to root), ``folded_root`` (from the received fields and those siblings) and
    ``verified``, whether it equals the root.

    Rows with the same ``tree_by`` form a tree, by ``order_by`` and then by digest;
    nulls come first and are a value like any other.  A row that is there twice
    is two leaves.  Other columns are ignored.  An empty table gives no rows.
    """
    name = F.col(tree_by).cast("string")
    tree = F.struct(name.isNotNull().alias("named"), F.coalesce(name, F.lit("")).alias("name"))
    digests = rows.select(tree.alias("tree"), F.col(order_by).alias("id"), leaf_digest(published).alias("digest"), leaf_digest(received).alias("received"))
    leaves = tables.stored(numbered(digests, "tree", ["id", "digest", "received"]), "manifest-leaves")
    tops, levels = _climbed(leaves)
    proved = _joined(leaves, levels, tables.stored(_roots(tops), "manifest-roots"))
    folded = F.aggregate("steps", F.col("received"), lambda digest, step: F.sha2(F.concat(step.before, digest, step.after), 256))
    siblings = F.array_join(F.transform("steps", lambda step: F.concat(step.before, step.after)), "")
    return proved.select(F.col("id").alias(order_by), F.col("digest").alias("leaf"), F.col("top").alias("subroot"), "root",
                         F.sha2(siblings, 256).alias("proof_sha256"), folded.alias("folded_root")).withColumn("verified", F.col("folded_root") == F.col("root"))
