"""SentencePiece BPE against the sentencepiece library."""

import os
import random

import numpy as np
import pytest
import sentencepiece

from metricwatch.llm import piece_bpe

PATH = os.path.join(os.environ["TOKENIZER_DIR"], piece_bpe.MODEL_FILE)


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(model_file=PATH)


def texts():
    rng = random.Random(8)
    parts = ["the", " house", "HOUSES", "'re", "  ", " " * 11, "\n\n", "é", "日本語", "🙂", "1234", "<s>", "<0x41>", "ing" * 30, "a" * 300, "$%&", "\t x",
             " ", "▁", "▁a", "ß" * 90, "\0", "　", "ﬁ", "é", "import numpy as np", "----", "\r\n"]
    return ["".join(rng.choice(parts) for _ in range(rng.randrange(40))) for _ in range(600)] + [
        "", "a", " ", "ab" * 4000, "?!" * 200, " " * 5000, "=" * 3000, " a", "a ", "▁", "".join(rng.choice("etaoinsr") for _ in range(9000))]


def test_same_ids_as_the_library(library):
    coder = piece_bpe.PieceBpe(piece_bpe.read_model(PATH))
    for some in (texts(), texts()[:50], ["unheardofword"], []):
        ids, first = coder.encode(some)
        assert [ids[a:b].tolist() for a, b in zip(first, first[1:])] == library.encode(some)


def test_short_and_long_words_merge_alike():
    coder = piece_bpe.PieceBpe(piece_bpe.read_model(PATH))
    for text in texts():
        for word in coder.split(text.replace(" ", piece_bpe.SPACE))[:5]:
            symbols = [coder.model.symbols.get(c, 10**6 + ord(c)) for c in word[:piece_bpe.LONGEST_WORD]]
            flat = [x for _, _, x in coder._merged_words(np.array(symbols, np.int32), np.array([len(symbols)]))]
            assert flat[0].tolist() == coder._merged_long(symbols)


def test_round_trip_of_a_table(spark, library):
    rows = [*enumerate(texts()), (None, "null id"), (1000, None), (3, "repeated"), (3, "repeated")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "5 AS ids", "6 AS n_tokens")
    got = piece_bpe.decode(piece_bpe.encode(docs, PATH), PATH).collect()
    wanted = [library.encode(t or "", add_bos=True, add_eos=True) for _, t in rows]
    assert sorted(((r.doc_id, r.n_tokens, np.frombuffer(r.ids, "<u4").tolist(), r.decoded) for r in got), key=repr) == \
        sorted(((i, len(ids), ids, library.decode(ids)) for (i, _), ids in zip(rows, wanted)), key=repr)


def test_any_ids_decode_as_in_the_library(spark, library):
    rng = random.Random(5)
    some = [[rng.choice([rng.randrange(1, 32000), rng.randrange(1, 260), 259, 28705]) for _ in range(rng.randrange(12))] for _ in range(2000)]
    df = spark.createDataFrame([(i, np.array(ids, "<u4").tobytes()) for i, ids in enumerate(some)], "id long, ids binary")
    for row in piece_bpe.decode(df, PATH).collect():
        assert row.decoded == library.decode(some[row.id]), some[row.id]


def test_no_documents(spark):
    assert piece_bpe.round_trip(spark.createDataFrame([], "doc_id long, text string"), PATH).collect() == []
