"""The tree of conversation openings against one built from lists. All chat turns are made up for the tests."""

from __future__ import annotations

import hashlib
import random
from collections import Counter, defaultdict

import pytest

from stocklens.llm.prefix_trie import members, number_turns, prefix_trie

SCHEMA = "conv_id long, turn int, role string, text string"


def expected_nodes(conversations: dict[int, list[tuple[str, str]]]) -> Counter:
    starting = defaultdict(list)
    for conversation in sorted(conversations):
        turns = conversations[conversation]
        for depth in range(len(turns) + 1):
            starting[tuple(turns[:depth])].append(conversation)
    parents = Counter(node[:-1] for node in starting if node)
    rows = []
    for node, found in starting.items():
        below = [other for other in starting if other[: len(node)] == node]
        saved = sum((len(starting[other]) - 1) * len(other[-1][1].encode()) for other in below if other)
        ends = ",".join(str(c) for c in found if len(conversations[c]) == len(node))
        leaves = sum(other not in parents for other in below)
        parent = starting[node[:-1]][0] if node else None
        rows.append((found[0], len(node), parent, len(found), parents[node], leaves, saved, hashlib.sha256(ends.encode()).hexdigest()))
    return Counter(rows)


def nodes(df) -> Counter:
    return Counter(tuple(row) for row in df.collect())


def test_members_of_a_set():
    rng = random.Random(1)
    for size in (0, 1, 2, 300):
        places = sorted(rng.sample(range(5000), size))
        assert members(sum(1 << place for place in places)) == places


@pytest.mark.parametrize(("block_conversations", "band_turns"), [(4096, 32), (5, 2)])
def test_random_conversations(spark, block_conversations, band_turns):
    rng = random.Random(7)
    conversations = {rng.randrange(10**12): [("user", rng.choice("aé")) for _ in range(rng.choice([0, 1, 3, 4, 9]))] for _ in range(60)}
    same = [("user", "hello"), ("assistant", "hi")]
    conversations |= {i: same for i in range(40)} | {100: same * 30, 101: [*same, ("", "")]}
    rows = [(c, place, *turn) for c, turns in conversations.items() for place, turn in enumerate(turns)]
    rows += [(c, None, None, None) for c, turns in conversations.items() if not turns or c % 2]
    turns = spark.createDataFrame(rows, "conv_id long, place long, role string, text string").selectExpr("*", "1 AS block", "2 AS node")
    assert nodes(prefix_trie(turns.repartition(4), block_conversations, band_turns)) == expected_nodes(conversations)


def test_numbering_of_odd_turns(spark):
    rows = [(1, 2, "user", "b"), (1, None, None, None), (1, 2, "user", "a"), (1, 2, "user", "a"), (2, 0, "a", "bc"), (3, 0, "ab", "c"), (None, 1, "x", "y")]
    turns = number_turns(spark.createDataFrame(rows, SCHEMA))
    assert sorted(tuple(r) for r in turns.filter("conv_id = 1").collect()) == [(1, 0, "", ""), (1, 1, "user", "a"), (1, 2, "user", "a"), (1, 3, "user", "b")]
    expected = {1: [("", ""), ("user", "a"), ("user", "a"), ("user", "b")], 2: [("a", "bc")], 3: [("ab", "c")]}
    assert nodes(prefix_trie(turns)) == expected_nodes(expected)


def test_no_conversations(spark):
    assert prefix_trie(number_turns(spark.createDataFrame([], SCHEMA))).count() == 0
