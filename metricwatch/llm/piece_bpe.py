"""SentencePiece encoding and decoding of whole texts, by a BPE model.

A text becomes words that no merge can cross.  A task keeps the ids of words
that it has met and encodes the new ones together, as one flat array of
symbols.  In each round every word finds the lowest rank among its pairs, merges
the leftmost pair of that rank, and the array is compacted, until no pair is left.
"""

from __future__ import annotations

import codecs
import heapq
import os
import re
from collections.abc import Iterator
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from metricwatch.llm import tables
from metricwatch.llm.hashing import portions, ranges

MODEL_FILE = "piece_bpe_32k.model"
SPACE = "▁"  # stands for a blank in pieces
BEGIN, END = 1, 2

LONGEST_WORD = 256  # symbols; rounds over the flat array would take quadratic time for longer words
WORDS_KEPT = 1 << 18  # words whose ids a task remembers
NONE = np.int32(2**31 - 1)

codecs.register_error("each-byte", lambda e: ("�" * (e.end - e.start), e.end))


class Model(NamedTuple):
    """A vocabulary as plain tables, which every task gets once.

    A symbol is the number of a string: pieces come first, by id, then characters that only occur inside pieces.
    """

    pieces: list[str | bytes | None]  # bytes for a byte piece, None for a control piece
    symbols: dict[str, int]
    rank: np.ndarray  # by piece: merges of lower rank go first
    pairs: np.ndarray  # sorted: left symbol << 32 | right symbol
    merged: np.ndarray  # the piece that each pair makes
    byte_ids: np.ndarray
    words: str  # pattern of words


def read_model(path: str) -> Model:
    """A BPE model that leaves characters as they are, puts a blank before each text, keeps all blanks and falls back on bytes."""
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    n = library.vocab_size()
    pieces = [library.id_to_piece(i) for i in range(n)]
    control = {i for i in range(n) if library.is_control(i) or library.is_unknown(i)}
    bytes_ = {i: int(pieces[i][3:5], 16) for i in range(n) if library.is_byte(i)}
    symbols = {p: i for i, p in enumerate(pieces) if i not in control and i not in bytes_}
    plain = list(symbols)
    for char in sorted({c for p in plain for c in p}):
        symbols.setdefault(char, n + len(symbols))
    found = sorted((symbols[p[:i]] << 32 | symbols[p[i:]], symbols[p]) for p in plain for i in range(1, len(p)) if p[:i] in symbols and p[i:] in symbols)
    keys, merged = np.array(found or np.zeros((0, 2)), np.int64).T
    byte_ids = np.zeros(256, np.int32)
    byte_ids[list(bytes_.values())] = list(bytes_)
    rank = np.unique([-library.get_score(i) for i in range(n)], return_inverse=True)[1].astype(np.int32)
    told = [None if i in control else bytes([bytes_[i]]) if i in bytes_ else p for i, p in enumerate(pieces)]
    return Model(told, symbols, rank, keys, merged.astype(np.int32), byte_ids, _word_pattern(plain))


def _word_pattern(pieces: list[str]) -> str:
    """Cuts a text where no piece has both neighbours: around characters that join no other, and before blanks if no piece has one after another character."""
    joined = {c for p in pieces if len(p) > 1 for c in p}
    if any(re.search(f"[^{SPACE}]{SPACE}", p) for p in pieces):
        inside = "".join(map(re.escape, sorted(joined)))
        return f"[{inside}]+|[^{inside}]+"
    inside = "".join(map(re.escape, sorted(joined - {SPACE})))
    return f"{SPACE}*[{inside}]+|{SPACE}+|[^{SPACE}{inside}]+"


class PieceBpe:
    """Encodes texts by a model, without sampling."""

    def __init__(self, model: Model):
        self.model = model
        self.split = re.compile(model.words).findall
        self._forget()

    @cached_property
    def table(self) -> dict[int, int]:
        """The piece that each pair makes."""
        return dict(zip(self.model.pairs.tolist(), self.model.merged.tolist()))

    def _forget(self) -> None:
        self.number: dict[str, int] = {}
        self.ids, self.first = np.zeros(0, np.int32), np.zeros(1, np.int64)

    def _pairs(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The piece that each pair of symbols makes and its rank, or NONE."""
        keys = left.astype(np.int64) << 32 | right
        at = np.minimum(np.searchsorted(self.model.pairs, keys), len(self.model.pairs) - 1)
        known = self.model.pairs[at] == keys
        merged = np.where(known, self.model.merged[at], 0)
        return merged, np.where(known, self.model.rank[merged], NONE)

    def _merged_words(self, symbol: np.ndarray, length: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Merge flat words; gives the numbers of finished words, their lengths and their symbols, round by round."""
        word = np.arange(len(length))
        merged, rank = self._pairs(symbol, np.append(symbol[1:], 0))
        rank[np.cumsum(length) - 1] = NONE
        while len(word):
            begin = np.cumsum(length) - length
            least = np.minimum.reduceat(rank, begin)
            done = least == NONE
            if done.any():
                of_done = np.repeat(done, length)
                yield word[done], length[done], symbol[of_done]
                symbol, merged, rank = symbol[~of_done], merged[~of_done], rank[~of_done]
                word, length, least = word[~done], length[~done], least[~done]
                if not len(word):
                    return
            lowest = np.flatnonzero(rank == np.repeat(least, length))
            of = np.repeat(np.arange(len(word)), length)[lowest]
            at = lowest[np.append(True, of[1:] != of[:-1])]  # the leftmost of each word
            symbol[at] = merged[at]
            rank[at] = rank[at + 1]  # the word's end stays its end
            keep = np.ones(len(symbol), bool)
            keep[at + 1] = False
            symbol, merged, rank = symbol[keep], merged[keep], rank[keep]
            length = length - 1
            at -= np.arange(len(at))
            begin, end = np.cumsum(length) - length, np.cumsum(length) - 1
            for near in (at[at < end], at[at > begin] - 1):
                merged[near], rank[near] = self._pairs(symbol[near], symbol[near + 1])

    def _merged_long(self, symbols: list[int]) -> list[int]:
        """The same merges for one long word, by a heap over a linked list."""
        table, rank = self.table, self.model.rank
        after, before = [*range(1, len(symbols)), -1], list(range(-1, len(symbols) - 1))
        heap: list[tuple[int, int, int, int]] = []

        def offer(i: int) -> None:
            if i >= 0 and after[i] >= 0 and (piece := table.get(symbols[i] << 32 | symbols[after[i]])) is not None:
                heapq.heappush(heap, (int(rank[piece]), i, symbols[i], symbols[after[i]]))

        for i in range(len(symbols)):
            offer(i)
        while heap:
            _, i, left, right = heapq.heappop(heap)
            j = after[i]
            if symbols[i] != left or j < 0 or symbols[j] != right:
                continue
            symbols[i], symbols[j], after[i] = table[left << 32 | right], -1, after[j]
            if after[i] >= 0:
                before[after[i]] = i
            offer(before[i])
            offer(i)
        return [s for s in symbols if s != -1]

    def encode_words(self, words: list[str]) -> list[np.ndarray]:
        """Ids of each word."""
        n, lookup = len(self.model.pieces), self.model.symbols
        # a character that no piece has is numbered behind all symbols, so that it merges with nothing
        beyond = n + len(lookup)
        symbols = [[lookup.get(c, beyond + ord(c)) for c in w] for w in words]
        out: list = [None] * len(words)
        short = []
        for i, s in enumerate(symbols):
            if len(s) > LONGEST_WORD:
                out[i] = np.array(self._merged_long(s), np.int32)
            else:
                short.append(i)
        if short:
            length = np.array([len(symbols[i]) for i in short])
            flat = np.fromiter((x for i in short for x in symbols[i]), np.int32, int(length.sum()))
            for done, lengths, ids in self._merged_words(flat, length):
                ends = np.cumsum(lengths)
                for i, a, b in zip(done.tolist(), (ends - lengths).tolist(), ends.tolist()):
                    out[short[i]] = ids[a:b]
        for i, ids in enumerate(out):
            if len(ids) and ids.max() >= n:
                out[i] = self._as_bytes(ids, n, beyond)
        return out

    def _as_bytes(self, ids: np.ndarray, n: int, beyond: int) -> np.ndarray:
        """``ids`` with the bytes of each character that is no piece."""
        names = {i: c for c, i in self.model.symbols.items() if i >= n}
        parts = [[i] if i < n else self.model.byte_ids[list((names[i] if i < beyond else chr(i - beyond)).encode())].tolist() for i in ids.tolist()]
        return np.array([x for p in parts for x in p], np.int32)

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All ids of all texts, joined, and where each text's ids begin."""
        if len(self.number) > WORDS_KEPT:
            self._forget()
        number, known = self.number, len(self.number)
        words, counts = [], []
        for text in texts:
            found = self.split(SPACE + text.replace(" ", SPACE)) if text else []
            counts.append(len(found))
            words.append(np.fromiter((number.setdefault(w, len(number)) for w in found), np.int64, len(found)))
        if len(number) > known:
            made = self.encode_words(list(number)[known:])
            self.ids = np.concatenate([self.ids, *made])
            self.first = np.concatenate([self.first, self.first[-1] + np.cumsum([len(x) for x in made])])
        at = np.concatenate(words) if words else np.zeros(0, np.int64)
        length = self.first[at + 1] - self.first[at]
        ends = np.concatenate([[0], np.cumsum(length)])[np.concatenate([[0], np.cumsum(counts)]).astype(np.int64)]
        return self.ids[ranges(self.first[at], length)], ends


def decoded(ids: list[int], pieces: list[bytes | None], spaced: np.ndarray) -> str:
    """The text that ids stand for; ``spaced`` tells the pieces that begin with a blank.

    The blank before the text goes, control pieces say nothing, and each byte that is no valid UTF-8 becomes U+FFFD.
    """
    told = [i for i in ids if pieces[i] is not None]
    text = b"".join([pieces[i] for i in told]).decode(errors="each-byte")
    return text[1:] if told and spaced[told[0]] else text


def _encode(shared):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = PieceBpe(shared.value)
        for part in portions(batches, 1):
            ids, first = bpe.encode([t or "" for t in part.column(1).to_pylist()])
            packed = [np.concatenate([[BEGIN], ids[a:b], [END]]).astype("<u4").tobytes() for a, b in zip(first[:-1], first[1:])]
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(np.diff(first) + 2), pa.array(packed, pa.binary())], ["id", "n_tokens", "ids"])
    return rows


def _decode(shared):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        told = shared.value
        pieces = [p.replace(SPACE, " ").encode() if isinstance(p, str) else p for p in told]
        spaced = np.array([isinstance(p, str) and p.startswith(SPACE) for p in told])
        for part in portions(batches, -1):
            texts = [decoded(np.frombuffer(ids or b"", "<u4").tolist(), pieces, spaced) for ids in part.column(part.num_columns - 1).to_pylist()]
            yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.string())], [*part.schema.names, "decoded"])
    return rows


def encode(docs: DataFrame, model_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Ids of every text, between those of begin and end.

    Returns one row per row of ``docs``: the id, ``n_tokens`` (all ids) and ``ids`` as
    little-endian unsigned 32-bit integers.  A null text counts as empty: begin and
    end.  Other columns are ignored.  ``model_path`` is a file on the driver's
    machine; its tables are sent to the executors, and their size is that of the vocabulary.
    """
    shared = docs.sparkSession.sparkContext.broadcast(read_model(model_path))
    rows = docs.select(docs[id_col].alias("id"), docs[text_col].alias("text"))
    return rows.mapInArrow(_encode(shared), f"id {docs.schema[id_col].dataType.simpleString()}, n_tokens long, ids binary").withColumnRenamed("id", id_col)


def decode(encoded: DataFrame, model_path: str) -> DataFrame:
    """``encoded`` with the column ``decoded``: the text that its column ``ids`` stands for; null ids give an empty text.

    A column named ``decoded`` must not be there yet.
    """
    shared = encoded.sparkSession.sparkContext.broadcast(read_model(model_path).pieces)
    rows = encoded.select(*[c for c in encoded.columns if c != "ids"], "ids")
    return rows.mapInArrow(_decode(shared), StructType([*rows.schema.fields, StructField("decoded", StringType())]))


def round_trip(docs: DataFrame, model_path: str) -> DataFrame:
    """Number of tokens of every document, and hashes of its token ids and of the text that they decode to."""
    return decode(encode(docs, model_path), model_path).select(
        "doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2(F.encode("decoded", "UTF-8"), 256).alias("decoded_sha256"))


def document_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document encoded and decoded again, as counts and hashes."""
    return round_trip(tables.read(spark, tables_dir, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE))
