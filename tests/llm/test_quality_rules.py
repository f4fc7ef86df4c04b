"""Quality rules: counts against a plain recount, outliers among made-up documents."""

import random
import re
from collections import Counter

import numpy as np

from metricwatch.llm import quality_rules as qr

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def recount(text):
    text = text or ""
    words = WORD.findall(text)
    lines = [x for x in text.split("\n") if WORD.search(x)]
    windows = Counter(tuple(words[i:i + 5]) for i in range(len(words) - 4))
    inside = {i + j for i in range(len(words) - 4) if windows[tuple(words[i:i + 5])] > 1 for j in range(5)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(inside)


def test_counts(spark):
    rng = random.Random(9)
    rows = [(i, "".join(rng.choice(["a", "b c", "#É", " ", "\n", "🙂 ", "x\x0by", "&| "]) for _ in range(rng.randrange(80)))) for i in range(200)]
    rows += [(300, None), (301, ""), (302, " \n\t"), (303, "a " * 3000), (304, " ".join(map(str, range(5000))))]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "'d' AS lang", "'s' AS source", "1 AS n_words", "2 AS w")
    got = {r.doc_id: r for r in qr.judge(docs).collect()}
    for i, text in rows:
        r = got[i]
        expected = recount(text)
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == expected
        assert r.base_failed == (expected[0] < 10 or 100 * expected[4] > 20 * expected[0])
        assert not (r.kept and r.base_failed)


def test_outliers_of_their_own_group_are_rejected(spark):
    rng = random.Random(10)
    words = lambda kinds, n: " ".join("".join(rng.choices(kinds, k=rng.randrange(1, 4))) for _ in range(n))
    rows = []
    for i in range(900):
        lang, source = rng.choice(["en", "de", None]), rng.choice(["a", "a", "a", "b"])
        rows.append((i, words(["the", "ing", "er", "Sch"], rng.choice([12, 80, 600])), lang, source))
    junk = {1000 + i for i in range(40)}
    rows += [(i, "&&& ".join(words(["x|$", "%%", "##a"], 60).split()), "en", "a") for i in junk]
    rows += [(2000, words(["the"], 30), "xx", "rare"), (None, None, None, None)]
    got = qr.judge(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")).collect()
    assert len(got) == len(rows)
    assert {r.doc_id for r in got if not r.kept and not r.base_failed} == junk


def test_distances_are_mahalanobis_distances(spark):
    rng = np.random.default_rng(11)
    points = rng.normal(size=(4000, 4)) @ rng.normal(size=(4, 4)) * 3
    points[:800] += 500
    rows = spark.createDataFrame([(1, *map(float, p)) for p in points], "group long, x0 double, x1 double, x2 double, x3 double")
    got = np.array([[r.x0, r.x1, r.x2, r.x3, r.distance] for r in qr.robust_distances(rows).collect()])
    clean = got[got[:, 0] < 200] if points[0, 0] > 200 else got[np.abs(got[:, :4]).max(1) < 200]
    centred = clean[:, :4] - clean[:, :4].mean(0)
    classic = np.sqrt((centred @ np.linalg.inv(np.cov(centred.T)) * centred).sum(1))
    assert np.corrcoef(classic, clean[:, 4])[0, 1] > 0.95
    assert got[:, 4][np.abs(got[:, :4]).max(1) > 300].min() > 2 * clean[:, 4].max()


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string, source string")
    assert qr.judge(docs).collect() == [] and qr.drop_rejected(docs).collect() == []
