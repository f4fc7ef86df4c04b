"""The stages of the corpus pipeline, each on the documents that the one before it keeps; all texts are made up for the test."""

import random

import numpy as np
import pytest

import corpus_pipeline

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="module")
def words():
    rng = random.Random(3)
    return ["".join(rng.choice("bdfgklmnprst") + rng.choice("aeiou") for _ in range(rng.randrange(1, 5))) for _ in range(4000)]


def prose(rng, words, n):
    return "\n".join(" ".join(rng.choices(words, k=min(12, n - i))) for i in range(0, n, 12))


def run(spark, tmp_path, docs, items):
    spark.createDataFrame([(i, t, "en", "web", len(t or "")) for i, t in docs], DOCS).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame(items, "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    left, table = {}, spark.read.parquet(str(tmp_path / "documents.parquet"))
    for name, stage in corpus_pipeline.STAGES:
        table = corpus_pipeline.tables.stored(stage(spark, table, str(tmp_path)), "stage")
        left[name] = {r.doc_id: r for r in table.collect()}
        if name != corpus_pipeline.STAGES[-1][0]:
            assert table.columns == ["doc_id", "text", "lang", "source", "n_chars"]
    return left


def test_each_stage_removes_its_own_kind(spark, tmp_path, words):
    rng = random.Random(4)
    docs = {i: prose(rng, words, 120) for i in range(80)}
    line = " ".join(rng.choices(words, k=12))
    docs[5] += "\n" + line
    docs[6] += "\n" + line
    docs[90] = "too short"
    docs[91] = None
    tokens = docs[7].split()
    tokens[60] = "changed"
    docs[92] = " ".join(tokens)  # no line of document 7 is left whole
    item = " ".join(rng.choices(words, k=40))
    docs[93] = prose(rng, words, 60) + " " + item + " " + prose(rng, words, 60)
    left = run(spark, tmp_path, docs.items(), [(1, item), (2, None)])
    clean = set(range(80)) - {7}
    rules, lines, copies, leaks, encoded = left.values()
    assert not {90, 91} & rules.keys() and clean | {7, 92, 93} <= rules.keys()
    assert lines[5].text == docs[5] and lines[6].text == docs[6].removesuffix("\n" + line) and lines[6].n_chars == len(lines[6].text)
    assert clean | {93} <= copies.keys() and len({7, 92} & copies.keys()) == 1
    assert leaks.keys() == copies.keys() - {93}
    assert {i: r.text for i, r in encoded.items()} == {i: r.text for i, r in leaks.items()}
    assert all(r.n_tokens == len(np.frombuffer(r.ids, "<u4")) for r in encoded.values())


def test_no_documents(spark, tmp_path):
    assert not any(run(spark, tmp_path, [], []).values())
