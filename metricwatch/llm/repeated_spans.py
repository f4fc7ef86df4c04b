"""Removal of passages that occur more than once in the corpus.

Every run of ``size`` consecutive words (a window) is hashed by Rabin-Karp and
counted over all documents.  A window found twice or more, in one document or
in several, is repeated; the repeated windows of a document merge into maximal
intervals, and the words in them are removed from every copy.

Most windows occur once, and shuffling all of them would move many times the
corpus.  So each window is first represented by its anchor, the smallest hash
of the short runs of words in it.  Equal windows have equal anchors at equal
distances, so a window whose anchor occurs at one place only can't be repeated.
Only windows with a repeated anchor are hashed whole and counted, which loses
none and shuffles a small part.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metricwatch.functions.joins import bounded_broadcast
from metricwatch.llm import hashing, tables

WINDOW_WORDS = 35
ANCHOR_WORDS = 8


def _extreme(x: np.ndarray, width: int, pick) -> np.ndarray:
    """Smallest or largest value in every run of ``width`` values."""
    done = 1
    while done < width:
        step = min(done, width - done)
        x = pick(x[:-step], x[step:])
        done += step
    return x


def _anchors(words: hashing.Words, size: int, short: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash of each short run, each window's smallest one, and which windows lie in one text."""
    runs = hashing.windows(words.hash, short)
    return runs, _extreme(runs, size - short + 1, np.minimum), hashing.inside_one_text(words.first, size)


def _anchor_rows(size: int, short: int):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in hashing.portions(batches, 1):
            words = hashing.words(batch.column(1))
            if len(words.hash) < size:
                continue
            runs, least, whole = _anchors(words, size, short)
            width = size - short + 1
            # a short run is an anchor if it is the smallest of some window around it
            held = np.where(whole, least, np.uint64(0))
            padded = np.concatenate([np.zeros(width - 1, np.uint64), held, np.zeros(width - 1, np.uint64)])
            at = np.flatnonzero(_extreme(padded, width, np.maximum) == runs)
            doc = np.searchsorted(words.first, at, "right") - 1
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(doc)), pa.array(runs[at].view(np.int64)),
                 pa.array((at - words.first[doc]).astype(np.int32))], ["key", "anchor", "at"])
    return rows


def _window_rows(size: int, short: int):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in hashing.portions(batches, 1):
            words = hashing.words(batch.column(1))
            if len(words.hash) < size:
                continue
            runs, least, whole = _anchors(words, size, short)
            marks = batch.column(2)
            per_doc = np.diff(np.asarray(marks.offsets))
            at = np.asarray(marks.flatten()) + np.repeat(words.first[:-1], per_doc)
            suspect = np.zeros(len(whole), bool)
            for back in range(size - short + 1):
                i = at - back
                ok = (i >= 0) & (i < len(whole))
                i = i[ok]
                suspect[i[least[i] == runs[at[ok]]]] = True
            i = np.flatnonzero(suspect & whole)
            doc = np.searchsorted(words.first, i, "right") - 1
            hashes = hashing.windows(words.hash, size)[i]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(doc)), pa.array(hashes.view(np.int64)),
                 pa.array((i - words.first[doc]).astype(np.int32))], ["key", "window", "at"])
    return rows


def _cut(size: int):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in hashing.portions(batches, 1):
            words = hashing.words(batch.column(1))
            starts = batch.column(2).fill_null(pa.scalar([], batch.schema.field(2).type))
            per_doc = np.diff(np.asarray(starts.offsets))
            at = np.asarray(starts.flatten()) + np.repeat(words.first[:-1], per_doc)
            change = np.zeros(len(words.hash) + 1, np.int32)
            np.add.at(change, at, 1)
            np.add.at(change, at + size, -1)
            covered = np.cumsum(change[:-1]) > 0
            length = np.diff(words.first)
            covered |= np.repeat(np.asarray(batch.column(3)) & (length >= size), length)
            raw = words.data.tobytes()
            texts, spans, n_words, n_removed = [], [], [], []
            for a, b in zip(words.first[:-1].tolist(), words.first[1:].tolist()):
                gone = covered[a:b]
                kept = a + np.flatnonzero(~gone)
                edges = np.flatnonzero(np.diff(np.concatenate([[False], gone, [False]]).astype(np.int8)))
                texts.append(b" ".join([raw[s:e] for s, e in zip(words.start[kept].tolist(), words.end[kept].tolist())]).decode())
                spans.append([{"first_word": int(s), "end_word": int(e)} for s, e in edges.reshape(-1, 2)])
                n_words.append(b - a)
                n_removed.append(b - a - len(kept))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()), pa.array(texts, pa.string()),
                 pa.array(spans, pa.list_(pa.struct([("first_word", pa.int32()), ("end_word", pa.int32())])))],
                ["id", "n_words", "n_removed", "kept_text", "removed"])
    return rows


def remove_repeated_spans(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          size: int = WINDOW_WORDS) -> DataFrame:
    """Each document without the passages that the corpus holds more than once.

    Returns one row per row of ``docs``: the id, ``n_words``, ``n_removed``,
    ``kept_text`` (the kept words joined by one space) and ``removed`` (the
    maximal word intervals cut out).  Words are separated by ASCII white space
    and compared unchanged.  Ids may be null or occur in several rows; a row that
    is there twice counts as two documents.  Other columns are ignored.  A null text has no words; a text with fewer words than
    a window only loses words if ``size`` is that small.  Every copy of a
    repeated passage goes, the first one too.
    """
    short = min(ANCHOR_WORDS, size)
    base = tables.keyed(docs, id_col, text_col).withColumn("copy_of", F.xxhash64("text", F.lit(1)))
    # all windows of a text that is there twice are repeated: one copy is enough to compare with other texts
    copies = base.groupBy("copy_of").agg(F.min("key").alias("chosen"), F.count("*").alias("n")).where("n > 1").drop("n")
    copied = tables.stored(base.select("key", "copy_of").join(tables.stored(copies, "copied-texts"), "copy_of").select(
        "key", (F.col("key") != F.col("chosen")).alias("extra")).distinct(), "copies")
    texts = base.select("key", "text")
    anchors = texts.mapInArrow(_anchor_rows(size, short), "key long, anchor long, at int").join(
        bounded_broadcast(copied.where("extra")), "key", "left_anti")
    anchors = tables.stored(anchors, "anchors")
    shared = tables.stored(anchors.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1").select("anchor"), "shared-anchors")
    marks = anchors.join(shared, "anchor").groupBy("key").agg(F.collect_set("at").alias("marks"))
    suspects = texts.join(marks, "key").select("key", "text", "marks")
    found = tables.stored(suspects.mapInArrow(_window_rows(size, short), "key long, window long, at int"), "windows")
    repeated = tables.stored(found.groupBy("window").agg(F.count("*").alias("n")).where("n > 1").select("window"), "repeated-windows")
    starts = found.join(repeated, "window").groupBy("key").agg(F.collect_set("at").alias("starts"))
    cut = base.join(starts, "key", "left").join(bounded_broadcast(copied), "key", "left").select(
        "id", "text", "starts", F.col("extra").isNotNull().alias("copied"))
    id_type = docs.schema[id_col].dataType.simpleString()
    return cut.mapInArrow(_cut(size), f"id {id_type}, n_words long, n_removed long, kept_text string, "
                          "removed array<struct<first_word: int, end_word: int>>").withColumnRenamed("id", id_col)


def repeated_span_digest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word counts and the hash of what is left of every document once passages of 35 words or more that repeat are cut."""
    kept = remove_repeated_spans(tables.read(spark, tables_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept_text"), 256).alias("kept_sha256"), "removed")
