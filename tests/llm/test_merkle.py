"""Proofs against a Merkle tree built in plain Python."""

import random
from hashlib import sha256

from pyspark.sql import functions as F

from metricwatch.llm import merkle

FIELDS = ["doc_id", "lang", "text"]


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def leaf(*values):
    return digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])


def tree(leaves):
    """The top, and for each leaf its siblings as (before, after) of each level."""
    steps, above, level = [[] for _ in leaves], list(range(len(leaves))), leaves
    while len(level) > 1:
        for i, at in enumerate(above):
            run = at // 8 * 8
            steps[i].append(("".join(level[run:at]), "".join(level[at + 1:run + 8])))
            above[i] = at // 8
        level = [digest(*level[i:i + 8]) for i in range(0, len(level), 8)]
    return level[0], steps


def expected(rows, received):
    """Rows (doc_id, lang, text) and their texts as received."""
    by_lang = {}
    for row, text in zip(rows, received):
        by_lang.setdefault(row[1], []).append((row[0] is not None, row[0] or 0, leaf(*row), leaf(*row[:-1], text), row[0]))
    names = sorted(by_lang, key=lambda x: (x is not None, (x or "").encode()))
    trees = [tree([x[2] for x in sorted(by_lang[name])]) for name in names]
    root, to_root = tree([top for top, _ in trees])
    out = []
    for name, (top, steps), last in zip(names, trees, to_root):
        for (_, _, own, got, doc_id), first in zip(sorted(by_lang[name]), steps):
            folded = got
            for before, after in first + last:
                folded = digest(before, folded, after)
            out.append((doc_id, own, top, root, digest(*[b + a for b, a in first + last]), folded, folded == root))
    return sorted(out, key=repr)


def proofs(spark, rows, received):
    df = spark.createDataFrame([(*r, t) for r, t in zip(rows, received)], "doc_id long, lang string, text string, received string")
    fields = [F.col(c) for c in FIELDS]
    got = merkle.prove(df.selectExpr("*", "1 AS tree", "2 AS digest", "3 AS place"), fields, [*fields[:2], F.col("received")])
    return sorted(map(tuple, got.collect()), key=repr)


def test_same_proofs_as_a_tree_built_in_order(spark):
    rng = random.Random(4)
    langs = ["a"] * 600 + ["b"] * 65 + ["c"] * 9 + ["d"] * 8 + ["e", "é", "", None, None] + [f"l{i}" for i in range(12)]
    rows = [(i, lang, rng.choice(["Text", "é\n", "", None])) for i, lang in enumerate(langs)]
    rows += [rows[3], rows[3], (5, "a", "another"), (None, "a", None), (None, "b", "x")]
    rng.shuffle(rows)
    received = [t if i % 3 else t and t.lower() for i, (_, _, t) in enumerate(rows)]
    got = proofs(spark, rows, received)
    assert got == expected(rows, received)
    assert {row[-1] for row in got} == {True, False}


def test_few_rows(spark):
    assert proofs(spark, [], []) == []
    for rows in ([(1, None, "a")], [(1, "a", "a"), (2, "a", "b")], [(1, "a", "a"), (2, "b", "b")]):
        assert proofs(spark, rows, ["a"] * len(rows)) == expected(rows, ["a"] * len(rows))
