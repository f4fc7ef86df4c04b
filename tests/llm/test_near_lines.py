"""Line removal against a comparison of all lines."""

import random

import pytest

from metricwatch.llm.near_lines import LEAST_CHARS, LEAST_CHARS_PER_EDIT, LEAST_WORDS, drop_near_lines


def within(a, b, edits):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(last[j - 1] + (x != y), last[j] + 1, row[-1] + 1))
    return row[-1] <= edits


def within_words(a, b):
    a, b = a.split(" "), b.split(" ")
    allowed = sum(min(len(a), len(b)) >= least for least in LEAST_WORDS)
    return allowed > 0 and abs(len(a) - len(b)) <= allowed and within(a, b, allowed)


def expected(rows, edits):
    rank = lambda i: -1 if i is None else i
    first = {}
    for doc_id, text in sorted({r for r in rows if r[1] is not None}, key=lambda r: rank(r[0])):
        for at, line in enumerate(text.split("\n")):
            first.setdefault(line, (rank(doc_id), at))
    long = [x for x in first if len(x) >= LEAST_CHARS_PER_EDIT * edits]
    gone = {x for x in long if any(first[y] < first[x] and abs(len(x) - len(y)) <= edits and within(x, y, edits) for y in long)}
    worded = [x for x in first if len(x) >= LEAST_CHARS_PER_EDIT]
    gone |= {x for x in worded if any(first[y] < first[x] and within_words(x, y) for y in worded)}
    out = []
    for doc_id, text in rows:
        lines = [] if text is None else text.split("\n")
        kept = [x for at, x in enumerate(lines) if len(x) < LEAST_CHARS or first[x] == (rank(doc_id), at) and x not in gone]
        out.append((doc_id, None if text is None else "\n".join(kept), len(lines), len(lines) - len(kept)))
    return sorted(out, key=repr)


@pytest.mark.parametrize("edits", [1, 2])
def test_matches_all_pairs_of_lines(spark, edits):
    rng = random.Random(edits)
    bases = ["".join(rng.choice("enati rsoé") for _ in range(rng.choice([5, 25, 41, 83, 120]))) for _ in range(25)]

    def line():
        text = rng.choice(bases)
        for _ in range(rng.choice([0, 0, 1, 1, 2, 3])):
            at = rng.randrange(len(text))
            text = text[:at] + rng.choice(["", "Q", text[at] + "w"]) + text[at + 1:]
        return text

    rows = [(i, "\n".join(line() for _ in range(rng.randrange(1, 8)))) for i in range(60)]
    rows += [(70, None), (71, ""), (72, "\n\n"), (None, rows[4][1]), rows[5]]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "'x' AS hash", "0 AS at", "7 AS line", "8 AS lines", "9 AS stays", "1 AS row", "2 AS `key`")
    got = drop_near_lines(docs, edits=edits)
    assert got.columns == [*docs.columns, "n_lines", "n_lines_removed"]
    assert {tuple(r[2:9]) for r in got.collect()} == {("x", 0, 7, 8, 9, 1, 2)}
    assert sorted(((r.doc_id, r.text, r.n_lines, r.n_lines_removed) for r in got.collect()), key=repr) == expected(rows, edits)


def test_longer_lines_may_differ_in_more_words(spark):
    rng = random.Random(3)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(rng.randrange(3, 12)))
    rows = []
    for n in (8, 38, 39, 40, 41, 79, 80, 81, 82, 158, 160, 163, 200):
        base = [word() for _ in range(n)]
        rows.append((len(rows), " ".join(base)))
        for changed in range(1, 6):
            for _ in range(3):
                words = list(base)
                for at in sorted(rng.sample(range(n), changed), reverse=True):
                    words[at:at + 1] = rng.choice([[], [word()], [words[at], word()]])
                # first, so that only the unchanged line can go for it, or last
                rows.append((rng.choice([-1, 1]) * (1000 + len(rows)), " ".join(words)))
    got = drop_near_lines(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted(((r.doc_id, r.text, r.n_lines, r.n_lines_removed) for r in got.collect()), key=repr) == expected(rows, 1)


def test_no_documents(spark):
    assert drop_near_lines(spark.createDataFrame([], "doc_id long, text string")).collect() == []
