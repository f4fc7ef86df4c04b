"""Repeated spans against a count of every window's words."""

import random
import re
from collections import Counter

from metricwatch.llm.repeated_spans import remove_repeated_spans

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def expected(rows, size):
    split = [WORD.findall(text or "") for _, text in rows]
    count = Counter(tuple(w[i:i + size]) for w in split for i in range(len(w) - size + 1))
    out = []
    for (key, _), w in zip(rows, split):
        gone = {i + j for i in range(len(w) - size + 1) if count[tuple(w[i:i + size])] > 1 for j in range(size)}
        out.append((key, len(w), len(gone), " ".join(x for i, x in enumerate(w) if i not in gone)))
    return sorted(out, key=repr)


def result(spark, rows, size):
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("doc_id", "text", "1 AS key", "2 AS at")
    got = remove_repeated_spans(docs, size=size).select("doc_id", "n_words", "n_removed", "kept_text").collect()
    return sorted(map(tuple, got), key=repr)


def test_matches_a_count_of_all_windows(spark):
    rng = random.Random(3)
    words = ["a", "B", "b", "é", "ß x", "the", "of", "z" * 40]
    passage = [rng.choice(words) for _ in range(60)]
    rows = []
    for i in range(120):
        own = [rng.choice(words) + str(rng.randrange(9)) for _ in range(rng.randrange(90))]
        if i % 3 == 0:
            at, a = rng.randrange(len(own) + 1), rng.randrange(30)
            own[at:at] = passage[a:a + rng.randrange(10, 60)]
        rows.append((i, rng.choice(["\n", " ", " \t"]).join(own)))
    rows += [(200, None), (201, ""), (202, " \n"), (None, rows[5][1]), (None, rows[6][1]), (7, rows[7][1]), (7, "other text"),
             (203, "x " * 500), (204, " ".join(map(str, range(100))) + " " + " ".join(map(str, range(100))))]
    for size in (35, 12, 3):
        assert result(spark, rows, size) == expected(rows, size)


def test_no_documents(spark):
    assert result(spark, [], 35) == []
