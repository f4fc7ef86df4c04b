"""Rendered conversations against a comparison of every pair; all turns are made up for the test."""

import random

from metricwatch.llm.conversations import render_conversations


def test_keeps_what_no_longer_conversation_begins_with(spark):
    rng = random.Random(2)
    talks = {}
    for i in range(80):
        old = talks[rng.randrange(i)] if i and rng.random() < 0.7 else []
        talks[i] = old[:rng.randrange(len(old) + 1)] + [(rng.choice(["user", "assistant", None]), rng.choice(["hi", "", None, "<|end|>"]))
                                                         for _ in range(rng.randrange(3))] or [("user", "hi")]
    turns = [(i, 2 * t, *turn) for i, talk in talks.items() for t, turn in enumerate(talk)]
    turns += turns[:20] + [(None, 0, "system", "no id")]
    rng.shuffle(turns)
    kept = {i for i, a in talks.items() if not any(b[:len(a)] == a and (len(b) > len(a) or j < i) for j, b in talks.items() if j != i)}
    table = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string").selectExpr("*", "1 AS conv", "2 AS place")
    got = {r.conv_id: r for r in render_conversations(table).collect()}
    assert set(got) == kept | {None}
    for i in kept:
        assert got[i].n_turns == len(talks[i])
        assert got[i].rendered == "".join(f"<|{role or 'unknown'}|>\n{(text or '').replace('<|', '< |').replace('|>', '| >')}\n<|end|>\n" for role, text in talks[i])


def test_no_turns(spark):
    assert render_conversations(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).collect() == []


def test_turns_without_an_id_stand_alone(spark):
    turns = [(None, 0, "user", "hi"), (None, 0, "user", "hi"), (None, 5, "user", "bye"), (None, 7, "user", "bye"), (None, None, None, None), (1, 0, "user", "hi"), (1, 1, "user", "so")]
    got = render_conversations(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")).collect()
    assert sorted((r.conv_id or 0, r.n_turns, r.rendered.split("\n")[1]) for r in got) == [(0, 1, ""), (0, 1, "bye"), (1, 2, "hi")]
