"""Training texts from logged conversations, without logs that a longer one repeats.

A chat log often holds the same conversation several times, as it stood after
each answer.  A rolling hash over a conversation's turns names each of its
prefixes; a conversation whose whole hash is a proper prefix of another one is
dropped by an anti-join, and the rest are rendered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from metricwatch.llm import tables

OPEN, CLOSE = "<|", "|>"


def _hashed_turns(turns: DataFrame) -> DataFrame:
    """Every turn with its place in the conversation and the hash of all turns up to it."""
    by_turn = Window.partitionBy("conv").orderBy(F.col("turn").asc_nulls_last(), "role", "text")
    placed = turns.distinct().withColumn("place", F.row_number().over(by_turn))
    so_far = Window.partitionBy("conv").orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
    hashes = [F.bit_xor(F.xxhash64(F.lit(seed), "place", F.coalesce("role", F.lit("\0")), F.coalesce("text", F.lit("\0")))).over(so_far) for seed in (1, 2)]
    return placed.withColumn("h1", hashes[0]).withColumn("h2", hashes[1])


def maximal_conversations(turns: DataFrame) -> DataFrame:
    """``conv`` of the conversations that are no prefix of another; of equal ones, the smallest."""
    hashed = tables.stored(_hashed_turns(turns).select("conv", "place", "h1", "h2"), "prefixes")
    whole = hashed.groupBy("conv").agg(F.max(F.struct("place", "h1", "h2")).alias("end")).select("conv", "end.*")
    prefixes = hashed.join(whole.select(F.col("conv").alias("of"), F.col("place").alias("length")), F.col("conv") == F.col("of"))
    shorter = prefixes.where("place < length").select("place", "h1", "h2").distinct()
    return whole.join(shorter, ["place", "h1", "h2"], "left_anti").groupBy("place", "h1", "h2").agg(F.min("conv").alias("conv")).select("conv")


def render_conversations(turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                         text_col: str = "text") -> DataFrame:
    """One training text per maximal conversation.

    Returns the conversation's id, ``n_turns`` and ``rendered``: for each turn the
    role in markers, the text and an end marker.  Markers inside a text are split
    by a space, so that a text can't pretend to be a turn.  Turns are ordered by
    number, then role and text; a turn that is there twice counts once.  A null
    role is rendered as ``unknown`` and a null text as empty.  A turn without a
    conversation id is a conversation of its own; it goes if one with an id
    begins with it.  Other columns are ignored.
    """
    conv, turn, role, text = turns[conv_col], turns[turn_col], turns[role_col], turns[text_col]
    alone = F.when(conv.isNull(), F.xxhash64(turn.isNull(), turn, role.isNull(), role, text))  # a hash leaves out nulls
    # conversations with an id are the smaller ones
    named = F.struct(conv.isNull().alias("no_id"), conv.alias("id"), alone.alias("alone"))
    rows = turns.select(named.alias("conv"), turn.alias("turn"), role.alias("role"), text.alias("text"))
    kept = maximal_conversations(rows).select(F.col("conv").alias("of"))
    safe = F.replace(F.replace(F.coalesce("text", F.lit("")), F.lit(OPEN), F.lit("< |")), F.lit(CLOSE), F.lit("| >"))
    line = F.concat(F.lit(OPEN), F.coalesce("role", F.lit("unknown")), F.lit(f"{CLOSE}\n"), safe, F.lit(f"\n{OPEN}end{CLOSE}\n"))
    number = F.coalesce(F.col("turn"), F.lit(2**63 - 1)).alias("turn")
    own = rows.distinct().join(kept, F.col("conv") == F.col("of"), "left_semi")
    told = own.groupBy("conv").agg(F.array_sort(F.collect_list(F.struct(number, "role", "text", line.alias("line")))).alias("turns"))
    return told.select(F.col("conv.id").alias(conv_col), F.size("turns").cast("long").alias("n_turns"),
                       F.array_join(F.transform("turns", lambda t: t.line), "").alias("rendered"))


def rendered_conversations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every maximal logged conversation as a training text."""
    return render_conversations(tables.read(spark, tables_dir, "conversations"))
