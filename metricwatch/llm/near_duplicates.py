"""Near-duplicate documents by Jaccard similarity of word n-grams, exact.

A document is the set of its distinct word n-grams.  Two documents are linked
when ``100 * intersection >= percent * union``.

1. Documents with equal sets form a class; one of each class goes on.
2. Two linked sets share one of their smallest hashes (the prefix, whose
   length follows from the threshold), so candidates meet in groups by prefix
   hash.  Groups with the same members are kept once.
3. In a group, a signature tree finds who may be linked: each node holds the OR
   of its members' token bitmaps and their range of sizes, and a dual traversal
   drops node pairs whose largest possible overlap is too small.  What is left
   joins documents into families, as edges that connect, not as all pairs.
   Large groups are split into parts, and each two parts are traversed.
4. Short bitmaps can't tell long documents apart, so each family is traversed
   again with longer ones and falls into smaller families.
5. Each document of a family fetches its whole set once, and the family runs the
   same traversal with exact intersections.
6. Connected components over links and classes give the result.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metricwatch.llm import hashing, tables
from metricwatch.llm.groups import components

WORDS = 5
PERCENT = 80
BITMAP_BITS = 1 << 10  # in groups, which a document may share thousands of
WIDE_BITS = 1 << 14  # in families, of which each document has one
BLOCK_DOCS = 2048
FAN_OUT = 8
PAIRS_AT_ONCE = 1 << 12
MATRIX_BITS = 1 << 29
TOKENS_AT_ONCE = 1 << 20
PAIR_WORDS = 1 << 20
EDGES = pa.schema([("a", pa.int64()), ("b", pa.int64())])


def shingle_sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """Sorted distinct hashes of the word n-grams of each text, A-Z in lower case.

    A text with fewer words than ``size`` has its whole sequence as one n-gram.
    """
    words = hashing.words(texts, fold=hashing.LOWER)
    by_size = {n: hashing.windows(words.hash, n) for n in range(1, size + 1)}
    for a, b in zip(words.first[:-1].tolist(), words.first[1:].tolist()):
        n = min(size, b - a)
        yield np.unique(by_size[n][a:b - n + 1]) if n else np.zeros(0, np.uint64)


def _bitmaps(sets: list[np.ndarray], width: int = BITMAP_BITS) -> np.ndarray:
    out = np.zeros((len(sets), width // 8), np.uint8)
    for row, tokens in zip(out, sets):
        bits = np.zeros(width, bool)
        bits[(tokens >> np.uint64(20)) % np.uint64(width)] = True
        row[:] = np.packbits(bits)
    return out


def _sketches(size: int, percent: int):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in hashing.portions(batches, 2):
            sets = list(shingle_sets(part.column(2), size))
            n = np.array([len(s) for s in sets], np.int64)
            prefixes = [s[:len(s) - -(-percent * len(s) // 100) + 1] for s in sets]
            yield pa.RecordBatch.from_arrays([
                part.column(0), part.column(1), pa.array(n),
                pa.array([int(s.sum().view(np.int64)) for s in sets], pa.int64()),
                pa.array([int(hashing.mix(s).sum().view(np.int64)) for s in sets], pa.int64()),
                pa.array([p.view(np.int64) for p in prefixes], pa.list_(pa.int64())),
                pa.array([b.tobytes() for b in _bitmaps(sets)], pa.binary()),
            ], ["key", "id", "n", "sum1", "sum2", "prefix", "bits"])
    return rows


def _of_sets(size: int, name: str, value: Callable[[np.ndarray], bytes]):
    """``key``, size and a value of the n-gram set of each text."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in hashing.portions(batches, 1):
            sets = list(shingle_sets(part.column(1), size))
            yield pa.RecordBatch.from_arrays(
                [part.column(0), pa.array([len(s) for s in sets], pa.int64()), pa.array([value(s) for s in sets], pa.binary())], ["key", "n", name])
    return rows


def _tree(n: np.ndarray, bits: np.ndarray) -> list[tuple[np.ndarray, ...]]:
    """Levels from the members up to one root: OR-combined bits, smallest and largest size, most tokens hidden by shared bits."""
    hidden = n - np.bitwise_count(bits).sum(1).astype(np.int64)
    levels = [(bits, n, n, hidden)]
    while len(levels[-1][0]) > 1:
        bits, least, most, hidden = levels[-1]
        at = np.arange(0, len(bits), FAN_OUT)
        levels.append((np.bitwise_or.reduceat(bits, at), np.minimum.reduceat(least, at), np.maximum.reduceat(most, at), np.maximum.reduceat(hidden, at)))
    return levels


def _possible(level: tuple[np.ndarray, ...], a: np.ndarray, b: np.ndarray, percent: int) -> np.ndarray:
    """Whether some member below node ``a`` and some below ``b`` may be linked."""
    bits, least, most, hidden = level
    ok = (100 * most[a] >= percent * least[b]) & (100 * most[b] >= percent * least[a])
    at = np.flatnonzero(ok)
    a, b = a[at], b[at]
    overlap = np.bitwise_count(bits[a] & bits[b]).sum(1).astype(np.int64) + np.minimum(hidden[a], hidden[b])
    ok[at] = (100 + percent) * overlap >= percent * (least[a] + least[b])
    return ok


def possible_pairs(n: np.ndarray, bits: np.ndarray, percent: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of members that the dual traversal of their signature tree can't rule out, in portions."""
    levels = _tree(n, bits)
    todo = [(len(levels) - 1, np.zeros(1, np.int64), np.zeros(1, np.int64))]
    while todo:
        depth, a, b = todo.pop()
        if len(a) > PAIRS_AT_ONCE:
            todo += [(depth, a[i:i + PAIRS_AT_ONCE], b[i:i + PAIRS_AT_ONCE]) for i in range(0, len(a), PAIRS_AT_ONCE)]
            continue
        ok = _possible(levels[depth], a, b, percent)
        a, b = a[ok], b[ok]
        if not depth:
            yield a, b
        elif len(a):
            child = np.arange(FAN_OUT)
            a, b = (np.broadcast_to(x, (len(a), FAN_OUT, FAN_OUT)).ravel() for x in
                    ((a[:, None] * FAN_OUT + child)[:, :, None], (b[:, None] * FAN_OUT + child)[:, None, :]))
            size = len(levels[depth - 1][0])
            ok = (a < size) & (b < size) & (a < b if depth == 1 else a <= b)
            todo.append((depth - 1, a[ok], b[ok]))


def _by_group(batches: Iterator[pa.RecordBatch], work: Callable[[pa.Table], pa.Table | None], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Apply ``work`` to each group of rows that agree in the first column; the rows come sorted by it."""
    held: list[pa.RecordBatch] = []
    done: list[pa.Table] = []

    def finish():
        if held and (out := work(pa.Table.from_batches(held))) is not None:
            done.append(out)
        held.clear()

    for batch in batches:
        if not len(batch):
            continue
        group = np.asarray(batch.column(0))
        edges = [0, *(np.flatnonzero(group[1:] != group[:-1]) + 1).tolist(), len(group)]
        if held and held[-1].column(0)[-1].as_py() != int(group[0]):
            finish()
        for a, b in zip(edges, edges[1:]):
            if a:
                finish()
            held.append(batch.slice(a, b - a))
        if done:
            yield from pa.concat_tables(done).cast(schema).combine_chunks().to_batches()
            done.clear()
    finish()
    if done:
        yield from pa.concat_tables(done).cast(schema).combine_chunks().to_batches()


def _as_words(column: pa.ChunkedArray) -> np.ndarray:
    """Bitmaps as rows of 64-bit words."""
    return np.frombuffer(b"".join(column.to_pylist()), np.uint64).reshape(len(column), -1)


def _join(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Smallest member of each component after the pairs are added."""
    while len(a):
        low, high = np.minimum(root[a], root[b]), np.maximum(root[a], root[b])
        apart = low != high
        a, b = a[apart], b[apart]
        np.minimum.at(root, high[apart], low[apart])
        while (root[root] != root).any():
            root = root[root]
    return root


def _related(percent: int):
    """Edges that join the members of a group which the signature tree can't tell apart."""
    def work(group: pa.Table) -> pa.Table | None:
        if len(group) < 2:
            return None
        n = np.asarray(group["n"])
        order = np.argsort(n, kind="stable")
        root = np.arange(len(n))
        for a, b in possible_pairs(n[order], _as_words(group["bits"])[order], percent):
            root = _join(root, a, b)
        keys = np.asarray(group["key"])[order]
        joined = np.flatnonzero(root != np.arange(len(n)))
        return pa.table({"a": keys[joined], "b": keys[root[joined]]}, EDGES) if len(joined) else None

    return lambda batches: _by_group(batches, work, EDGES)


def _shared_tokens(sets: list[np.ndarray]) -> np.ndarray:
    """The tokens that stand in several of the sorted sets, sorted; found by ranges of tokens to bound memory."""
    parts = 1 + sum(map(len, sets)) // TOKENS_AT_ONCE
    edges = np.array([2**64 * i // parts for i in range(1, parts)], np.uint64)
    cuts = [[0, *np.searchsorted(s, edges).tolist(), len(s)] for s in sets]
    shared = []
    for i in range(parts):
        tokens = np.sort(np.concatenate([s[c[i]:c[i + 1]] for s, c in zip(sets, cuts)]))
        shared.append(np.unique(tokens[1:][tokens[1:] == tokens[:-1]]))
    return np.concatenate(shared)


def _overlaps(sets: list[np.ndarray]) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """A function that gives the size of the intersection for pairs of sets."""
    # only n-grams that several members have can count
    shared = _shared_tokens(sets)
    width = -(-max(1, len(shared)) // 64) * 64
    if len(sets) * width > MATRIX_BITS:
        return lambda a, b: np.array([len(np.intersect1d(sets[i], sets[j], assume_unique=True)) for i, j in zip(a.tolist(), b.tolist())], np.int64)
    member = np.zeros((len(sets), width // 8), np.uint8)
    for row, tokens in zip(member, sets if len(shared) else ()):
        at = np.minimum(np.searchsorted(shared, tokens), len(shared) - 1)
        bits = np.zeros(width, bool)
        bits[at[shared[at] == tokens]] = True
        row[:] = np.packbits(bits)
    member = member.view(np.uint64)
    step = max(1, PAIR_WORDS // member.shape[1])
    return lambda a, b: np.concatenate([np.zeros(0, np.int64), *(
        np.bitwise_count(member[a[i:i + step]] & member[b[i:i + step]]).sum(1).astype(np.int64) for i in range(0, len(a), step))])


def exact_links(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set, the first one of those that links of the given similarity connect it with."""
    n = np.array([len(s) for s in sets])
    order = np.argsort(n, kind="stable")
    n, sets = n[order], [sets[i] for i in order]
    overlap = _overlaps(sets)
    root = np.arange(len(sets))
    for a, b in possible_pairs(n, _bitmaps(sets, WIDE_BITS).view(np.uint64), percent):
        for i in range(0, len(a), 1024):
            x, y = a[i:i + 1024], b[i:i + 1024]
            apart = root[x] != root[y]  # pairs already connected need no check
            x, y = x[apart], y[apart]
            common = overlap(x, y)
            linked = 100 * common >= percent * (n[x] + n[y] - common)
            root = _join(root, x[linked], y[linked])
    out = np.empty(len(sets), np.int64)
    out[order] = order[root]
    return out


def _linked(percent: int):
    def work(group: pa.Table) -> pa.Table | None:
        if len(group) < 2:
            return None
        keys = np.asarray(group["key"])
        sets = [np.frombuffer(t.as_buffer(), np.uint64) for chunk in group["tokens"].chunks for t in chunk]
        root = exact_links(sets, percent)
        joined = np.flatnonzero(root != np.arange(len(keys)))
        return pa.table({"a": keys[joined], "b": keys[root[joined]]}, EDGES) if len(joined) else None

    return lambda batches: _by_group(batches, work, EDGES)


def _distinct_groups(members: DataFrame, group: str) -> DataFrame:
    """One of all groups with the same two members or more, and its size."""
    sizes = members.groupBy(group).agg(F.count("*").alias("size"), F.bit_xor(F.xxhash64("key")).alias("who"),
                                       F.min("key").alias("least")).where("size > 1")
    return sizes.groupBy("size", "who", "least").agg(F.min(group).alias(group)).select(group, "size")


def _blocks(members: DataFrame, group: str) -> DataFrame:
    """Members of each group by block; a group of more than ``BLOCK_DOCS`` gives one block for each two of its parts."""
    parts = F.ceil(F.col("size") / BLOCK_DOCS).cast("int")
    own = F.pmod(F.xxhash64("key", F.lit(1)), parts).cast("int")
    others = F.when(parts == 1, F.array(F.lit(0))).otherwise(F.array_remove(F.sequence(F.lit(0), parts - 1), own))
    dealt = members.select(group, "key", own.alias("own"), F.explode(others).alias("other"))
    return dealt.select(F.xxhash64(group, F.least("own", "other"), F.greatest("own", "other")).alias("block"), "key")


def _families(related: DataFrame) -> DataFrame:
    """``family``, ``key`` and the family's ``size`` for every document that an edge joins to another."""
    found = components(related)
    members = found.select(F.col("root").alias("family"), F.col("node").alias("key")).union(
        found.select(F.col("root").alias("family"), F.col("root").alias("key"))).distinct()
    return tables.stored(members.join(members.groupBy("family").agg(F.count("*").alias("size")), "family"), "families")


def _within_blocks(rows: DataFrame, work) -> DataFrame:
    """The edges that ``work`` finds in each block of ``rows``."""
    return rows.repartition("block").sortWithinPartitions("block").mapInArrow(work, "a long, b long")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", size: int = WORDS,
                    percent: int = PERCENT) -> DataFrame:
    """The near-duplicate component of every document.

    Returns one row per row of ``docs``: the id, ``n_shingles`` (distinct word
    n-grams), ``component_id`` (the smallest id reachable by links, its own
    included) and ``row_key`` (a hash of id and text).  Words are separated by
    ASCII white space.  Null, empty and blank texts have no n-grams and are
    linked with nothing.  Null ids count last: a component with only null ids
    has a null ``component_id``.  Other columns are ignored.
    """
    id_type = docs.schema[id_col].dataType.simpleString()
    sketches = tables.stored(tables.keyed(docs, id_col, text_col).mapInArrow(
        _sketches(size, percent), f"key long, id {id_type}, n long, sum1 long, sum2 long, prefix array<long>, bits binary"), "sketches")
    filled = sketches.where("n > 0")
    classes = filled.groupBy("n", "sum1", "sum2").agg(F.min("key").alias("key"))
    # a row that is there twice would count as two members of a group
    chosen = classes.select("key").join(filled.select("key", "n", "prefix"), "key").dropDuplicates(["key"])

    tokens = chosen.select(F.explode("prefix").alias("token"), "key")
    # most n-grams stand in one document only: a bare count drops them before anything wider is shuffled
    shared = tokens.groupBy("token").agg(F.count("*").alias("n")).where("n > 1").select("token")
    tokens = tables.stored(tokens.join(shared, "token"), "shared-tokens")
    groups = _distinct_groups(tokens, "token")
    members = tokens.join(groups, "token")
    signed = _blocks(members, "token").join(sketches.select("key", "n", "bits"), "key").select("block", "key", "n", "bits")
    families = _families(_within_blocks(signed, _related(percent)))
    tables.discard(tokens)

    texts = docs.select(F.xxhash64(docs[id_col], docs[text_col]).alias("key"), docs[text_col].alias("text"))
    wide = texts.join(families.select("key"), "key", "left_semi").mapInArrow(
        _of_sets(size, "bits", lambda s: _bitmaps([s], WIDE_BITS).tobytes()), "key long, n long, bits binary")
    families = _families(_within_blocks(_blocks(families, "family").join(wide, "key").select("block", "key", "n", "bits"), _related(percent)))
    sets = texts.join(families.select("key"), "key", "left_semi").mapInArrow(
        _of_sets(size, "tokens", lambda s: s.tobytes()), "key long, n long, tokens binary")
    links = _within_blocks(_blocks(families, "family").join(sets, "key").select("block", "key", "tokens"), _linked(percent))
    roots = components(links)

    labels = classes.join(roots, classes.key == roots.node, "left").select(
        "n", "sum1", "sum2", F.coalesce("root", "key").alias("label"))
    rows = sketches.select("key", "id", "n", "sum1", "sum2")
    found = rows.where("n > 0").join(labels, ["n", "sum1", "sum2"]).select("key", "id", "n", "label")
    least = found.groupBy("label").agg(F.min("id").alias("component"))
    full = found.join(least, "label").select("key", "id", "n", "component")
    return full.union(rows.where("n = 0").select("key", "id", "n", F.col("id").alias("component"))).select(
        F.col("id").alias(id_col), F.col("n").alias("n_shingles"), F.col("component").alias("component_id"), F.col("key").alias("row_key"))


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", size: int = WORDS,
                         percent: int = PERCENT) -> DataFrame:
    """``docs`` with one document of each near-duplicate component: the one with the smallest id.

    Rows that agree in id and text all stay if theirs is the smallest id.
    """
    found = near_duplicates(docs, id_col, text_col, size, percent)
    gone = found.where(~F.col(id_col).eqNullSafe(F.col("component_id"))).select("row_key").distinct()
    return docs.join(gone, F.xxhash64(docs[id_col], docs[text_col]) == gone.row_key, "left_anti")


def document_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Components of documents that share 85 % or more of their four-word shingles."""
    return near_duplicates(tables.read(spark, tables_dir, "documents"), size=4, percent=85).select("doc_id", "n_shingles", "component_id")
