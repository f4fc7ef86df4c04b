"""Finds passages of benchmark items in documents, with a few edits allowed.

Items are cut into overlapping probes: long ones, which leave room for more
edits in one place, and short ones close together, so that short passages hold
one too.  A probe of m characters that occurs in
a text with at most k edits shares at least ``m + 1 - q * (k + 1)`` q-grams with
it, on diagonals (text position minus probe position) no more than k apart.  So
shared q-grams are counted in overlapping bands of diagonals, bands that reach
the bound are kept, and a banded alignment decides.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from metricwatch.llm import hashing, tables

GRAM = 12
PROBE_CHARS = 100
PROBES = ((PROBE_CHARS, 50), (50, 10))  # characters of a probe, and how far apart they begin
LEAST_CHARS = 40
EDIT_PERCENT = 5
ITEM_CHARS_AT_ONCE = 1 << 19
NO_CHAR = 0x110000  # greater than any character
FILTER_BITS = 22


def _characters(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Code points of all texts, A-Z in lower case, one ``NO_CHAR`` after each text; where each text begins."""
    codes = np.frombuffer("".join([t + "\0" for t in texts]).encode("utf-32-le"), np.uint32).astype(np.int64)
    first = np.concatenate([[0], np.cumsum([len(t) + 1 for t in texts])]).astype(np.int64)
    codes[first[1:] - 1] = NO_CHAR
    codes[(codes >= 65) & (codes <= 90)] += 32
    return codes, first


def _grams(codes: np.ndarray) -> np.ndarray:
    return hashing.windows(hashing.mix(codes.astype(np.uint64) + np.uint64(1)), GRAM)


class Probes:
    """Probes of some benchmark items and the positions of their q-grams."""

    def __init__(self, items: list[tuple[object, str]]):
        self.item, texts = [], []
        for item, text in items:
            parts = set()
            for chars, stride in PROBES:
                last = max(0, len(text) - chars)
                parts |= {(at, min(len(text), at + chars)) for at in (*range(0, last, stride), last)}
            for begin, end in sorted(parts):
                self.item.append(item)
                texts.append(text[begin:end])
        codes, first = _characters(texts)
        self.length = np.diff(first) - 1
        self.edits = np.minimum(self.length * EDIT_PERCENT // 100, self.length // GRAM - 1)
        self.least = self.length + 1 - GRAM * (self.edits + 1)
        self.codes = np.full((len(texts), PROBE_CHARS), NO_CHAR + 1, np.int32)
        self.codes[np.arange(PROBE_CHARS) < self.length[:, None]] = codes[codes != NO_CHAR]
        grams = _grams(codes)
        at = np.arange(len(grams))
        probe = np.searchsorted(first, at, "right") - 1
        whole = at + GRAM < first[probe + 1]
        order = np.argsort(grams[whole], kind="stable")
        self.probe, self.offset = probe[whole][order], (at - first[probe])[whole][order]
        self.grams, self.start = np.unique(grams[whole][order], return_index=True)
        self.count = np.diff(np.append(self.start, len(order)))
        self.maybe = np.zeros(1 << FILTER_BITS, bool)
        self.maybe[self.grams >> np.uint64(64 - FILTER_BITS)] = True

    def regions(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Probes, and the bands of diagonals where they share enough q-grams with the text."""
        grams = _grams(codes)
        at = np.flatnonzero(self.maybe[grams >> np.uint64(64 - FILTER_BITS)])
        slot = np.minimum(np.searchsorted(self.grams, grams[at]), len(self.grams) - 1)
        hit = self.grams[slot] == grams[at]
        at, slot = at[hit], slot[hit]
        posting = hashing.ranges(self.start[slot], self.count[slot])
        probe = self.probe[posting]
        diagonal = np.repeat(at, self.count[slot]) - self.offset[posting] + PROBE_CHARS
        band = diagonal // (self.edits[probe] + 1)
        keys, shared = np.unique(np.concatenate([probe << 40 | band, probe << 40 | np.maximum(band - 1, 0)]), return_counts=True)
        keys = keys[shared >= self.least[keys >> 40]]
        return keys >> 40, keys & ((1 << 40) - 1)

    def align(self, codes: np.ndarray, probe: np.ndarray, band: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Fewest edits that turn each probe into some stretch of the text in its band, and where the stretch ends."""
        edits, length = self.edits[probe], self.length[probe]
        base = band * (edits + 1) - PROBE_CHARS - edits
        width = int(4 * edits.max() + 3)
        x = np.arange(width)
        cost = np.zeros((len(probe), width), np.int64)
        best, end = np.full(len(probe), 10**9), np.zeros(len(probe), np.int64)
        for i in range(1, int(length.max()) + 1):
            at = i - 1 + base[:, None] + x
            text = np.where((at >= 0) & (at < len(codes)), codes[np.clip(at, 0, len(codes) - 1)], NO_CHAR)
            step = cost + (text != self.codes[probe, i - 1][:, None])
            step[:, :-1] = np.minimum(step[:, :-1], cost[:, 1:] + 1)
            cost = np.minimum.accumulate(step - x, axis=1) + x
            done = np.flatnonzero(length == i)
            least = cost[done].argmin(1)
            best[done] = cost[done, least]
            end[done] = i + base[done] + least
        return best, end

    def find(self, texts: list[str]) -> list[list[dict]]:
        """For each text, the items found in it with the stretch of characters."""
        out: list[list[dict]] = [[] for _ in texts]
        codes, first = _characters(texts)
        if len(codes) < GRAM or not len(self.grams):
            return out
        probe, band = self.regions(codes)
        for i in range(0, len(probe), 4096):
            p = probe[i:i + 4096]
            cost, end = self.align(codes, p, band[i:i + 4096])
            ok = np.flatnonzero(cost <= self.edits[p])
            doc = np.searchsorted(first, end[ok] - 1, "right") - 1
            for d, j in zip(doc.tolist(), ok.tolist()):
                stop = int(end[j] - first[d])
                out[d].append({"item_id": self.item[p[j]], "start": max(0, stop - int(self.length[p[j]])), "end": stop})
        return [_merged(found) for found in out]


def _merged(found: list[dict]) -> list[dict]:
    """Overlapping stretches of the same item as one."""
    out: list[dict] = []
    for x in sorted(found, key=lambda x: (str(x["item_id"]), x["start"], x["end"])):
        if out and out[-1]["item_id"] == x["item_id"] and x["start"] <= out[-1]["end"]:
            out[-1]["end"] = max(out[-1]["end"], x["end"])
        else:
            out.append(x)
    return out


def _search(shared):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        probes = shared.value
        for part in hashing.portions(batches, 2):
            found = probes.find([t or "" for t in part.column(2).to_pylist()])
            leaks = [(old or []) + new for old, new in zip(part.column(3).to_pylist(), found)]
            yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), part.column(2), pa.array(leaks, part.schema.field(3).type)], part.schema.names)
    return rows


def find_leaks(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
               item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """The benchmark passages in every document.

    Returns one row per row of ``docs``: the id, ``row_key`` (a hash of id and
    text) and ``leaks``, an array of ``item_id``, ``start`` and ``end`` (character
    positions, exact up to the edits).  A document leaks an item of which it holds
    a probe of 100 or 50 characters (the whole item, if that is shorter), with edits
    to at most 5 % of the probe; A-Z and a-z count as equal.  Every unedited
    stretch of 59 characters or more holds a probe, wherever it begins.  Null texts
    have no leaks; items that are null or shorter than 40 characters are too
    common to prove anything and aren't searched.  Other columns are ignored.

    The items are sent to the executors in portions of bounded size; a larger
    benchmark takes more passes over each document, all in one stage.
    """
    items = benchmark.select(benchmark[item_col].alias("item"), benchmark[item_text_col].alias("text")).where(
        F.length("text") >= LEAST_CHARS).distinct()
    total = items.agg(F.sum(F.length("text"))).first()[0] or 0
    portions = -(-total // ITEM_CHARS_AT_ONCE)
    kind = ArrayType(StructType([StructField("item_id", benchmark.schema[item_col].dataType),
                                 StructField("start", LongType()), StructField("end", LongType())]))
    rows = tables.keyed(docs, id_col, text_col).withColumn("leaks", F.array().cast(kind))
    for portion in range(portions):
        some = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(portions)) == portion).collect()
        if some:
            shared = docs.sparkSession.sparkContext.broadcast(Probes([tuple(r) for r in some]))
            rows = rows.mapInArrow(_search(shared), rows.schema)
    return rows.select(F.col("id").alias(id_col), F.col("key").alias("row_key"), "leaks")


def drop_leaking(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without the documents that hold a passage of the benchmark."""
    leaking = find_leaks(docs, benchmark, id_col, text_col).where(F.size("leaks") > 0).select("row_key").distinct()
    return docs.join(leaking, F.xxhash64(docs[id_col], docs[text_col]) == leaking.row_key, "left_anti")


def document_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the benchmark items found in it and whether there are any."""
    found = find_leaks(tables.read(spark, tables_dir, "documents"), tables.read(spark, tables_dir, "benchmark"))
    return found.select("doc_id", (F.size("leaks") > 0).alias("contaminated"), F.transform("leaks", lambda x: x.item_id).alias("item_ids"), "leaks")
