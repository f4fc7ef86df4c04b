"""Byte-level BPE against the tiktoken library."""

import os
import random

import numpy as np
import pytest
import tiktoken

from metricwatch.llm import byte_bpe

PATH = os.path.join(os.environ["TOKENIZER_DIR"], byte_bpe.RANKS_FILE)


@pytest.fixture(scope="module")
def ranks():
    return byte_bpe.read_ranks(PATH)


@pytest.fixture(scope="module")
def library(ranks):
    return tiktoken.Encoding("own", pat_str=byte_bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})


def texts():
    rng = random.Random(8)
    parts = ["the", " house", "HOUSES", "'re", "  ", "\n\n", "é", "日本語", "🙂", "1234", "<|endoftext|>", "ing" * 30, "a" * 300, "$%&", "\t x", " ", "ß" * 90]
    return ["".join(rng.choice(parts) for _ in range(rng.randrange(40))) for _ in range(300)] + ["", "a", " ", "ab" * 4000, "?!" * 200]


def test_same_ids_as_the_library(ranks, library):
    coder = byte_bpe.ByteBpe(ranks, byte_bpe.PairTable(ranks))
    for some in (texts(), texts()[:50], ["unheardofpiece"]):
        ids, first = coder.encode(some)
        assert [ids[a:b].tolist() for a, b in zip(first, first[1:])] == [library.encode_ordinary(t) for t in some]


def test_round_trip_of_a_table(spark, library):
    rows = [*enumerate(texts()), (None, "null id"), (1000, None), (3, "repeated"), (3, "repeated")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "5 AS ids", "6 AS n_tokens")
    got = byte_bpe.decode(byte_bpe.encode(docs, PATH), PATH).collect()
    key = lambda r: (str(r[0]), str(r[1]))
    for row, (doc_id, text) in zip(sorted(((r.doc_id, r.decoded.decode(), r) for r in got), key=key), sorted(((i, t or "") for i, t in rows), key=key)):
        assert row[:2] == (doc_id, text)
        assert np.frombuffer(row[2].ids, "<u4").tolist() == library.encode_ordinary(text)
        assert row[2].n_tokens == len(row[2].ids) // 4


def test_no_documents(spark):
    assert byte_bpe.round_trip(spark.createDataFrame([], "doc_id long, text string")).collect() == []
