"""Near-duplicate components against all pairs of small made-up documents."""

import random
import re

import pyarrow as pa
import pytest

from metricwatch.llm import near_duplicates as nd

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def shingles(text, size):
    low = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    w = WORD.findall(low)
    return {tuple(w[i:i + size]) for i in range(max(1, len(w) - size + 1))} if w else set()


def expected(rows, size, percent):
    sets = [shingles(t, size) for _, t in rows]
    root = list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            both = len(sets[i] & sets[j])
            if both and 100 * both >= percent * len(sets[i] | sets[j]):
                a, b = root[i], root[j]
                root = [b if r == a else r for r in root]
    least = {r: min((k for (k, _), x in zip(rows, root) if x == r and k is not None), default=None) for r in set(root)}
    return sorted(((k, len(s), least[r]) for (k, _), s, r in zip(rows, sets, root)), key=repr)


def make_rows(seed):
    rng = random.Random(seed)
    rows = []
    for base in range(12):
        words = [f"w{rng.randrange(4000)}" for _ in range(rng.choice([3, 9, 60, 150, 700]))]
        for _ in range(rng.choice([1, 2, 25])):
            copy = list(words)
            for _ in range(rng.randrange(6)):
                copy[rng.randrange(len(copy))] = rng.choice(["NEW", "new", "other", "Éa"])
            rows.append((len(rows), rng.choice([" ", "\n"]).join(copy)))
    return rows + [(900, None), (901, ""), (902, " \t"), (903, None), (904, "one two"), (905, "One  TWO"), (906, "É x"), (907, "é x"),
                   (None, rows[3][1]), (None, None), (5, rows[5][1]), (5, rows[9][1])]


@pytest.mark.parametrize("block", [4096, 5])
def test_matches_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(nd, "BLOCK_DOCS", block)
    rows = make_rows(block)
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 AS key", "'x' AS n")
    for size, percent in ((4, 85), (5, 80)):
        got = nd.near_duplicates(docs, size=size, percent=percent).select("doc_id", "n_shingles", "component_id").collect()
        assert sorted(map(tuple, got), key=repr) == expected(rows, size, percent)


def test_rows_that_are_there_twice(spark):
    rng = random.Random(11)
    bases = [[f"w{rng.randrange(60)}" for _ in range(rng.randrange(8, 13))] for _ in range(60)]
    rows = [(i, " ".join(w for w in rng.choice(bases) if rng.random() > 0.03)) for i in range(400)]
    docs = spark.createDataFrame(rows + rows, "doc_id long, text string")
    got = nd.near_duplicates(docs, size=1, percent=80).select("doc_id", "n_shingles", "component_id").collect()
    assert sorted(map(tuple, got), key=repr) == sorted(2 * expected(rows, 1, 80), key=repr)


def test_one_document_of_each_component_stays(spark):
    words = " ".join(f"w{i}" for i in range(100))
    rows = [(3, words), (1, words + " end"), (2, words), (4, "something else"), (5, None), (6, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert sorted(r.doc_id for r in nd.drop_near_duplicates(docs).collect()) == [1, 4, 5, 6]


def test_no_documents(spark):
    assert nd.near_duplicates(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_sets_too_many_for_a_matrix_give_the_same_links(monkeypatch):
    sets = [s for _, t in make_rows(7) if t for s in nd.shingle_sets(pa.array([t]), 4)]
    links = nd.exact_links(sets, 85)
    monkeypatch.setattr(nd, "MATRIX_BITS", 0)
    assert nd.exact_links(sets, 85).tolist() == links.tolist()
