"""Trie of all conversations by their turns, with totals of each subtree.

The trie is built as a van Emde Boas tree is laid out.  Every sequence is cut at
half the depth, and a hash of its upper half names the cut prefix.  The upper
halves form one trie, and the lower halves a forest with a trie below each name;
both are cut in the same way, in the same pass, until one turn is left.  By
then every prefix has been named once, after as many passes as the depth has bits.

Totals go the other way: pass by pass, those of the lower tries are grafted on
to all nodes above them in the upper trie.

A sequence longer than ``PIECE`` turns is kept in pieces, so that a row stays
small; the names of whole pieces are found in the same way, with pieces for turns.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metricwatch.llm import tables
from metricwatch.llm.places import numbered

PIECE = 1 << 10
IDS_TOGETHER_BITS = 12
NODE = ["depth", "a", "b"]  # a prefix is named by its length and two hashes


def _hashes(*of: Column) -> list[Column]:
    return [F.xxhash64(F.lit(seed), *of).alias(name) for seed, name in ((1, "a"), (2, "b"))]


def _cut(half: int) -> Column:
    """The row's sequence, or its upper and lower half if it reaches the depth of the cut."""
    upper = F.slice("turns", 1, half)
    above = F.struct("depth", "a", "b", "size", upper.alias("turns"))
    below = F.struct((F.col("depth") + half).alias("depth"), *_hashes(F.col("a"), F.col("b"), upper),
                     F.element_at(upper, -1)["size"].alias("size"), F.slice("turns", half + 1, half).alias("turns"))
    return F.when(F.size("turns") >= half, F.array(above, below)).otherwise(F.array(above))


def _prefixes(turns: DataFrame, convs: DataFrame) -> DataFrame:
    """``conv``, ``depth``, ``a``, ``b``, the last turn's ``size`` and ``more`` (whether a turn follows) for every prefix of every conversation.

    ``turns`` has ``conv``, ``place`` (from 0 on, without gaps), ``a``, ``b`` and ``size``.
    """
    longest = turns.agg(F.max("place")).first()[0]
    height = 1 << min(PIECE, (longest or 0) + 1).bit_length()
    in_order = F.array_sort(F.collect_list(F.struct("place", "a", "b", "size")))
    pieces = turns.groupBy("conv", F.floor(F.col("place") / PIECE).alias("piece")).agg(
        F.transform(in_order, lambda t: F.struct(t.a.alias("a"), t.b.alias("b"), t["size"].alias("size"))).alias("turns"))
    if (longest or 0) + 1 < PIECE:
        zero = F.lit(0).cast("long")
        starts = convs.select("conv", *[zero.alias(c) for c in ("piece", "a", "b", "size")])
    else:
        height = PIECE
        pieces = tables.stored(pieces, "trie-pieces")
        whole = pieces.where(F.size("turns") == PIECE).select(
            "conv", F.col("piece").alias("place"), *_hashes(F.col("turns")), F.element_at("turns", -1)["size"].alias("size"))
        starts = _prefixes(whole, convs).select("conv", F.col("depth").alias("piece"), "a", "b", "size")
    none = F.array().cast(pieces.schema["turns"].dataType)
    rows = starts.join(pieces, ["conv", "piece"], "left").select(
        "conv", (F.col("piece") * PIECE).alias("depth"), "a", "b", "size", F.coalesce("turns", none).alias("turns"))
    while height > 1:
        height //= 2
        rows = rows.select("conv", F.explode(_cut(height)).alias("part")).select("conv", "part.*")
    return rows.select("conv", *NODE, "size", (F.size("turns") > 0).alias("more"))


def _grafted(nodes: DataFrame, paths: DataFrame) -> DataFrame:
    """``NODE``, ``n_leaves`` and ``saved`` of every node's whole subtree, from each node's own."""
    deepest = nodes.agg(F.max("depth")).first()[0] or 0
    path = paths.select("conv", *NODE)
    half = 1
    while half <= deepest:
        # the tops of the lower tries of this height, and all nodes above them in their upper trie
        tops = nodes.where(F.col("depth") % (2 * half) == half).select(
            "conv", "n_leaves", "saved", F.explode(F.sequence(F.col("depth") - half, F.col("depth") - 1)).alias("depth"))
        grafts = tops.join(path, ["conv", "depth"]).select(*NODE, F.lit(None).cast(nodes.schema["conv"].dataType).alias("conv"), "n_leaves", "saved")
        nodes = tables.stored(nodes.select(grafts.columns).union(grafts).groupBy(*NODE).agg(
            F.max("conv").alias("conv"), F.sum("n_leaves").alias("n_leaves"), F.sum("saved").alias("saved")), "trie-totals")
        half *= 2
    return nodes.select(*NODE, "n_leaves", "saved")


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each node's joined lists, which come in order; only the open digest is kept."""
    node, digest = None, None
    for batch in batches:
        done = []
        for *at, ids in zip(*[c.to_pylist() for c in batch.columns]):
            if at != node:
                if node is not None:
                    done.append((*node, digest.hexdigest()))
                node, digest = at, hashlib.sha256(ids.encode())
            else:
                digest.update(f",{ids}".encode())
        if done:
            yield _rows(done)
    if node is not None:
        yield _rows([(*node, digest.hexdigest())])


def _rows(done: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([*(pa.array(c, pa.int64()) for c in list(zip(*done))[:-1]), pa.array([r[-1] for r in done])], [*NODE, "ends_sha256"])


def _ends(paths: DataFrame) -> DataFrame:
    """A digest of the ids, in order, of the conversations that end at each node.

    A digest must read its input in order, so one task reads all ids of a node,
    but as a stream of lists of up to 4,096 ids that were joined before.
    """
    near = F.shiftright("conv", IDS_TOGETHER_BITS).alias("near")
    lists = paths.where(~F.col("more")).groupBy(*NODE, near).agg(F.array_join(F.transform(F.array_sort(F.collect_list("conv")), lambda c: c.cast("string")), ",").alias("ids"))
    return lists.repartition(*NODE).sortWithinPartitions(*NODE, "near").select(*NODE, "ids").mapInArrow(
        _digests, "depth long, a long, b long, ends_sha256 string")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, conv_col: str = "conv_id", turn_col: str = "turn",
                role_col: str = "role", text_col: str = "text") -> DataFrame:
    """One row for each distinct sequence of first turns, the empty one included.

    Returns ``conv_id`` (the smallest conversation that starts with it), ``depth`` (its
    number of turns), ``parent_conv_id`` (``conv_id`` of the node one turn shorter, null
    for the root), ``n_convs`` (conversations that start with it), ``n_children``,
    ``n_leaves`` (childless nodes of its subtree, itself included), ``saved_tokens``
    (UTF-8 bytes of text that a cache of prefixes saves in its subtree: those of each
    node's last text, once for every conversation but the first) and ``ends_sha256``
    (of the ids, ascending and joined by commas, of the conversations that end there).

    Conversation ids are integers.  Turns are ordered by ``turn_col``, null first,
    and those with equal numbers by a hash of role and text; repeated rows are turns of their own.
    A null role or text is empty.  Turns without a conversation id are left out.
    ``conversations`` may name more ids in ``conv_col``, of conversations without a
    turn; they end at the root.  Without any conversation there is no row.
    """
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in (role_col, text_col))
    short = turns.where(F.col(conv_col).isNotNull()).select(
        F.col(conv_col).cast("long").alias("conv"), F.col(turn_col).alias("turn"), *_hashes(role, text), F.octet_length(text).cast("long").alias("size"))
    short = tables.stored(numbered(short, "conv", ["turn", "a", "b"]).drop("turn"), "trie-turns")
    convs = short.select("conv")
    if conversations is not None:
        convs = convs.union(conversations.select(F.col(conv_col).cast("long")).where(F.col(conv_col).isNotNull()))
    paths = tables.stored(_prefixes(short, convs.distinct()), "trie-paths")

    nodes = tables.stored(paths.groupBy(*NODE).agg(
        F.min("conv").alias("conv"), F.count("*").alias("n_convs"), F.max("size").alias("size"), F.bool_or("more").alias("more")), "trie-nodes")
    own = nodes.select(*NODE, "conv", F.when(F.col("more"), 0).otherwise(1).cast("long").alias("n_leaves"), ((F.col("n_convs") - 1) * F.col("size")).alias("saved"))
    totals = _grafted(own, paths)

    # a node's parent lies one turn up the path of any of its conversations
    up = nodes.select("conv", F.col("depth").alias("own_depth"), (F.col("depth") - 1).alias("depth"), F.col("a").alias("own_a"), F.col("b").alias("own_b"))
    links = tables.stored(up.join(paths.select("conv", *NODE), ["conv", "depth"]), "trie-links")
    children = links.groupBy(*NODE).agg(F.count("*").alias("n_children"))
    parents = links.drop("conv").join(nodes.select(*NODE, F.col("conv").alias("parent_conv_id")), NODE).select(
        F.col("own_depth").alias("depth"), F.col("own_a").alias("a"), F.col("own_b").alias("b"), "parent_conv_id")
    found = nodes.join(totals, NODE).join(parents, NODE, "left").join(children, NODE, "left").join(_ends(paths), NODE, "left")
    return found.select(
        F.col("conv").alias("conv_id"), "depth", "parent_conv_id", "n_convs", F.coalesce("n_children", F.lit(0)).cast("long").alias("n_children"),
        "n_leaves", F.col("saved").alias("saved_tokens"), F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))
