"""Benchmark leaks against edit distances computed cell by cell."""

import random

import pytest

from metricwatch.llm import benchmark_leaks as bl


def fewest_edits(probe, text):
    row = [0] * (len(text) + 1)
    for i, p in enumerate(probe, 1):
        last, row = row, [i]
        for j, t in enumerate(text, 1):
            row.append(min(last[j - 1] + (p != t), last[j] + 1, row[-1] + 1))
    return min(row)


def prose(rng, n):
    return " ".join(rng.choice(["the", "of", "Ende", "señor", "thble", "ing", "x"]) + rng.choice(["", "er", "tion", "Ä"]) for _ in range(n))


def edited(rng, text, edits):
    for _ in range(edits):
        at = rng.randrange(len(text))
        text = text[:at] + rng.choice(["", "q", text[at] + "z"]) + text[at + 1:]
    return text


@pytest.mark.parametrize("at_once", [1 << 20, 500])
def test_finds_what_the_edit_distance_allows(spark, monkeypatch, at_once):
    monkeypatch.setattr(bl, "ITEM_CHARS_AT_ONCE", at_once)
    rng = random.Random(4)
    items = [(i, prose(rng, 9 + 3 * i)) for i in range(8)]
    docs = []
    for i in range(60):
        text = prose(rng, 30)
        if i % 2:
            _, item = rng.choice(items)
            text = text[:40] + edited(rng, item, rng.randrange(12)).upper() + text[40:]
        docs.append((i, text))
    low = lambda t: "".join(c.lower() if "A" <= c <= "Z" else c for c in t)
    expected = {}
    for i, text in docs:
        probes = bl.Probes(items)
        expected[i] = {probes.item[p] for p in range(len(probes.item))
                       if fewest_edits("".join(map(chr, probes.codes[p][:probes.length[p]])), low(text)) <= probes.edits[p]}
    assert 10 < sum(map(bool, expected.values())) < 40
    docs += [(None, docs[1][1]), (100, None), (101, ""), (102, "short")]
    expected |= {None: expected[1], 100: set(), 101: set(), 102: set()}
    table = spark.createDataFrame(docs, "doc_id long, text string").selectExpr("*", "1 AS item_id", "2 AS leaks", "3 AS key")
    benchmark = spark.createDataFrame([*items, items[0], (50, None), (51, "tiny"), (None, "")], "item_id long, text string")
    got = {r.doc_id: {x.item_id for x in r.leaks} for r in bl.find_leaks(table, benchmark).collect()}
    assert got == expected
    left = {r.doc_id for r in bl.drop_leaking(table, benchmark).collect()}
    assert left == {i for i, found in expected.items() if not found}


def test_finds_short_passages_wherever_they_begin():
    rng = random.Random(5)
    item = "".join(rng.choice("abcdefgh ijklmno") for _ in range(400))
    probes = bl.Probes([(1, item)])
    texts = ["before it " + item[at:at + 59] + " after it" for at in range(len(item) - 58)]
    assert all(probes.find(texts))


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    items = spark.createDataFrame([], "item_id long, text string")
    assert bl.find_leaks(none, items).collect() == []
    assert len(bl.drop_leaking(spark.createDataFrame([(1, "a")], none.schema), items).collect()) == 1
