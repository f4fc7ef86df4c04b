"""Byte-level BPE encoding and decoding of whole texts.

The split pattern cuts a text into pieces, and each piece is encoded by
itself.  A task keeps the ids of pieces that it has met and encodes the new
ones together: pieces of like length form a padded matrix of token ids, and in
each round every row merges its leftmost pair of minimum rank, found in a
hashed table of pairs, and is compacted by one column.
"""

from __future__ import annotations

import base64
import heapq
import os
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructField, StructType

from metricwatch.llm import tables
from metricwatch.llm.hashing import portions, ranges

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANKS_FILE = "byte_bpe_50k.tiktoken"

LONGEST_ROW = 128  # bytes; a matrix would take quadratic time for longer pieces
PIECES_KEPT = 1 << 18  # pieces whose ids a task remembers
MATRIX_CELLS = 1 << 19
NONE = np.int32(2**31 - 1)


def read_ranks(path: str) -> dict[bytes, int]:
    """Tokens and their ranks from a file with a base64 token and a rank on each line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class PairTable:
    """Open-addressing hash table from a pair of token ids to the id of the merged token."""

    def __init__(self, ranks: dict[bytes, int]):
        pairs = [(ranks[t[:i]], ranks[t[i:]], rank) for t, rank in ranks.items() for i in range(1, len(t))
                 if t[:i] in ranks and t[i:] in ranks]
        left, right, merged = np.array(pairs or np.zeros((0, 3)), np.int64).T
        self.bits = max(4, int(2 * len(left)).bit_length())
        self.keys = np.full(1 << self.bits, -1, np.int64)
        self.values = np.full(1 << self.bits, NONE, np.int32)
        keys = left << 32 | right
        slot, todo = self._slot(keys), np.arange(len(keys))
        while len(todo):
            free = self.keys[slot[todo]] == -1
            self.keys[slot[todo[free]]] = keys[todo[free]]
            placed = self.keys[slot[todo]] == keys[todo]
            self.values[slot[todo[placed]]] = merged[todo[placed]]
            todo = todo[~placed]
            slot[todo] = (slot[todo] + 1) % len(self.keys)

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return ((keys.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - self.bits)).astype(np.int64)

    def __call__(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Id (which is also the rank) of each merged pair, or NONE."""
        keys = left.astype(np.int64) << 32 | right.astype(np.int64)
        slot = self._slot(keys)
        there = self.keys[slot]
        out = np.where(there == keys, self.values[slot], NONE)
        todo = np.flatnonzero((there != keys) & (there != -1))
        while len(todo):
            slot[todo] = (slot[todo] + 1) % len(self.keys)
            there = self.keys[slot[todo]]
            hit = there == keys[todo]
            out[todo[hit]] = self.values[slot[todo[hit]]]
            todo = todo[~hit & (there != -1)]
        return out


class ByteBpe:
    """Encodes texts by the ranks of a vocabulary, without special tokens."""

    def __init__(self, ranks: dict[bytes, int], pairs: PairTable):
        self.ranks, self.pairs = ranks, pairs
        self.byte_ids = np.array([ranks[bytes([b])] for b in range(256)], np.int32)
        self.split = regex.compile(PATTERN).findall
        self.number: dict[str, int] = {}
        self.ids, self.first = np.zeros(0, np.int32), np.zeros(1, np.int64)

    def _merge_rows(self, ids: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Merge the rows of a matrix; gives row numbers and their ids, one width at a time.

        A column of padding (-1) pairs with nothing.
        """
        row = np.arange(len(ids))
        rank = self.pairs(ids[:, :-1].ravel(), ids[:, 1:].ravel()).reshape(len(ids), -1)
        while len(ids):
            at = rank.argmin(1) if rank.shape[1] else np.zeros(len(ids), np.int64)
            best = rank[np.arange(len(ids)), at] if rank.shape[1] else np.full(len(ids), NONE)
            more = best != NONE
            yield row[~more], ids[~more]
            row, ids, rank, at, best = row[more], ids[more], rank[more], at[more], best[more]
            if not len(ids):
                return
            r = np.arange(len(ids))
            ids[r, at] = best
            keep = np.ones(ids.shape, bool)
            keep[r, at + 1] = False
            ids = ids[keep].reshape(len(ids), -1)
            keep = np.ones(rank.shape, bool)
            keep[r, at] = False
            rank = rank[keep].reshape(len(ids), -1)
            left = np.flatnonzero(at > 0)
            rank[left, at[left] - 1] = self.pairs(ids[left, at[left] - 1], ids[left, at[left]])
            right = np.flatnonzero(at < rank.shape[1])
            rank[right, at[right]] = self.pairs(ids[right, at[right]], ids[right, at[right] + 1])

    def _merge_long(self, piece: bytes) -> list[int]:
        """The same merges for one long piece, by a heap over a linked list."""
        ids = [int(self.byte_ids[b]) for b in piece]
        after, before = list(range(1, len(ids) + 1)), list(range(-1, len(ids) - 1))
        text = [piece[i:i + 1] for i in range(len(ids))]
        heap = [(rank, i, 2) for i in range(len(ids) - 1) if (rank := self.ranks.get(piece[i:i + 2])) is not None]
        heapq.heapify(heap)

        def offer(i: int) -> None:
            if i >= 0 and after[i] < len(ids) and (rank := self.ranks.get(text[i] + text[after[i]])) is not None:
                heapq.heappush(heap, (rank, i, len(text[i]) + len(text[after[i]])))

        while heap:
            rank, i, length = heapq.heappop(heap)
            j = after[i]
            if text[i] is None or j >= len(ids) or len(text[i]) + len(text[j]) != length or self.ranks[text[i] + text[j]] != rank:
                continue
            text[i] += text[j]
            text[j] = None
            ids[i] = rank
            after[i] = after[j]
            if after[i] < len(ids):
                before[after[i]] = i
            offer(before[i])
            offer(i)
        return [x for x, t in zip(ids, text) if t is not None]

    def encode_pieces(self, pieces: list[bytes]) -> list[np.ndarray]:
        """Ids of each piece."""
        out: list = [None] * len(pieces)
        length = np.array([len(p) for p in pieces])
        for i in np.flatnonzero(length > LONGEST_ROW).tolist():
            out[i] = np.array(self._merge_long(pieces[i]), np.int32)
        width = 4
        while width <= LONGEST_ROW:
            rows = np.flatnonzero((length <= width) & (length > (width // 2 if width > 4 else 0)))
            step = MATRIX_CELLS // width
            for at in range(0, len(rows), step):
                some = rows[at:at + step]
                raw = np.frombuffer(b"".join([pieces[i].ljust(width, b"\0") for i in some.tolist()]), np.uint8).reshape(-1, width)
                ids = np.where(np.arange(width) < length[some][:, None], self.byte_ids[raw], np.int32(-1))
                for row, merged in self._merge_rows(ids):
                    count = (merged >= 0).sum(1).tolist()
                    for i, n, x in zip(some[row].tolist(), count, merged):
                        out[i] = x[:n]
            width *= 2
        return out

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All ids of all texts, joined, and where each text's ids begin."""
        if len(self.number) > PIECES_KEPT:
            self.number, self.ids, self.first = {}, np.zeros(0, np.int32), np.zeros(1, np.int64)
        number, known = self.number, len(self.number)
        pieces, counts = [], []
        for text in texts:
            found = self.split(text)
            counts.append(len(found))
            pieces.append(np.fromiter((number.setdefault(p, len(number)) for p in found), np.int64, len(found)))
        if new := [p.encode() for p in islice(number, known, None)]:
            made = self.encode_pieces(new)
            self.ids = np.concatenate([self.ids, *made])
            self.first = np.concatenate([self.first, self.first[-1] + np.cumsum([len(x) for x in made])])
        at = np.concatenate(pieces) if pieces else np.zeros(0, np.int64)
        length = self.first[at + 1] - self.first[at]
        ends = np.concatenate([[0], np.cumsum(length)])[np.concatenate([[0], np.cumsum(counts)]).astype(np.int64)]
        return self.ids[ranges(self.first[at], length)], ends


def _encode(tables_shared):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = ByteBpe(*tables_shared.value)
        for part in portions(batches, 1):
            ids, first = bpe.encode([t or "" for t in part.column(1).to_pylist()])
            packed = [ids[a:b].astype("<u4").tobytes() for a, b in zip(first[:-1], first[1:])]
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(np.diff(first)), pa.array(packed, pa.binary())], ["id", "n_tokens", "ids"])
    return rows


def _decode(tokens_shared):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        token = tokens_shared.value.__getitem__
        for part in portions(batches, -1):
            texts = [b"".join(map(token, np.frombuffer(ids or b"", "<u4").tolist())) for ids in part.column(part.num_columns - 1).to_pylist()]
            yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.binary())], [*part.schema.names, "decoded"])
    return rows


def encode(docs: DataFrame, ranks_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Token ids of every text.

    Returns one row per row of ``docs``: the id, ``n_tokens`` and ``ids``, the
    token ids as little-endian unsigned 32-bit integers.  A null text counts as
    empty and has no tokens.  Other columns are ignored.  ``ranks_path`` is a
    file on the driver's machine; it is sent to the executors, and its size is
    that of the vocabulary.
    """
    ranks = read_ranks(ranks_path)
    shared = docs.sparkSession.sparkContext.broadcast((ranks, PairTable(ranks)))
    rows = docs.select(docs[id_col].alias("id"), docs[text_col].alias("text"))
    id_type = docs.schema[id_col].dataType.simpleString()
    return rows.mapInArrow(_encode(shared), f"id {id_type}, n_tokens long, ids binary").withColumnRenamed("id", id_col)


def decode(encoded: DataFrame, ranks_path: str) -> DataFrame:
    """``encoded`` with the column ``decoded``: the bytes that its column ``ids`` stands for; null ids give no bytes.

    A column named ``decoded`` must not be there yet.
    """
    tokens = {rank: token for token, rank in read_ranks(ranks_path).items()}
    shared = encoded.sparkSession.sparkContext.broadcast(tokens)
    rows = encoded.select(*[c for c in encoded.columns if c != "ids"], "ids")
    schema = StructType([*rows.schema.fields, StructField("decoded", BinaryType())])
    return rows.mapInArrow(_decode(shared), schema)


def round_trip(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Number of tokens of every document, and hashes of its token ids and of the bytes that they decode to."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANKS_FILE)
    return decode(encode(docs, path), path).select(
        "doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def document_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document encoded and decoded again, as counts and hashes."""
    return round_trip(tables.read(spark, tables_dir, "documents"))
