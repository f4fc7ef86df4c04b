"""The trie against one built turn by turn in plain Python."""

import hashlib
import random

import pytest

from metricwatch.llm import prefix_trie as trie


def nodes_of(conversations):
    """Rows of the trie of a dict from conversation to its list of (role, text)."""
    members = {}
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv)
    rows = {}
    children = {}
    for prefix in members:
        if prefix:
            children.setdefault(prefix[:-1], []).append(prefix)
    for prefix in sorted(members, key=len, reverse=True):
        below = children.get(prefix, [])
        saved = (len(members[prefix]) - 1) * len(prefix[-1][1].encode()) if prefix else 0
        ends = sorted(c for c in members[prefix] if len(conversations[c]) == len(prefix))
        rows[prefix] = (min(members[prefix]), len(prefix), min(members[prefix[:-1]]) if prefix else None, len(members[prefix]), len(below),
                        sum(rows[b][5] for b in below) or 1, saved + sum(rows[b][6] for b in below),
                        hashlib.sha256(",".join(map(str, ends)).encode()).hexdigest())
    return sorted(rows.values(), key=repr)


def built(spark, turns, ids=None):
    rows = [(c, i, role, text) for c, all_turns in turns.items() for i, (role, text) in enumerate(all_turns)]
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").selectExpr("*", "'x' AS depth", "1 AS a", "2 AS size").repartition(5)
    more = None if ids is None else spark.createDataFrame([(i,) for i in ids], "conv_id long")
    return sorted(map(tuple, trie.prefix_trie(df, more).collect()), key=repr)


@pytest.mark.parametrize("piece", [1024, 4])
def test_same_nodes_as_a_trie_built_turn_by_turn(spark, monkeypatch, piece):
    monkeypatch.setattr(trie, "PIECE", piece)
    rng = random.Random(piece)
    pool = [("user", "é"), ("assistant", "no"), ("user", "")]  # made-up chat turns
    turns = {c: [rng.choice(pool) for _ in range(rng.choice([0, 1, 2, 3, 4, 7, 8, 9, 16, 37]))] for c in rng.sample(range(-50, 20000), 60)}
    turns[7], turns[8] = turns[max(turns)], turns[max(turns)]
    assert built(spark, turns, list(turns)) == nodes_of(turns)


def test_odd_rows(spark):
    rows = [(1, None, "user", "a"), (1, 0, None, None), (1, 0, None, None), (None, 0, "user", "a"), (2, 5, "user", "a")]
    got = trie.prefix_trie(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()
    assert sorted(map(tuple, got), key=repr) == nodes_of({1: [("user", "a"), ("", ""), ("", "")], 2: [("user", "a")]})


def test_no_conversations(spark):
    assert built(spark, {}) == []
    assert built(spark, {}, [3]) == nodes_of({3: []})
