"""The conversation trie against one built turn by turn. All turns are made up."""

import hashlib
import random
from collections import defaultdict

import pytest

from seqledger.llm.prefix_trie import prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, depth int"


def _trie(conversations: dict[int, list[tuple[str, str]]]) -> dict[tuple[int, int], tuple]:
    members, under = defaultdict(list), defaultdict(set)
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv)
            if depth:
                under[tuple(turns[: depth - 1])].add(tuple(turns[:depth]))

    def total(node):
        below = [total(child) for child in under[node]]
        own = (len(members[node]) - 1) * len(node[-1][1]) if node else 0
        return sum(b[0] for b in below) or 1, own + sum(b[1] for b in below)

    found = {}
    for node, own in list(members.items()):
        ends = ",".join(str(c) for c in sorted(own) if len(conversations[c]) == len(node))
        found[len(node), min(own)] = (min(members[node[:-1]]) if node else None, len(own), len(under[node]), *total(node),
                                      hashlib.sha256(ends.encode()).hexdigest())
    return found


@pytest.mark.parametrize("block_turns", [1, 3, 4])
def test_trie_equals_brute_force(spark, block_turns):
    rng = random.Random(block_turns)
    turn = lambda: (rng.choice(["user", ""]), rng.choice(["é", "b", ""]))
    talks = {c: [turn() for _ in range(rng.randint(1, 7))] for c in range(3, 60)}
    talks |= {c: talks[5] for c in range(60, 100)}
    talks |= {100: [turn() for _ in range(30)]}
    talks |= {101: talks[100][:29], 102: talks[100][:13] + [("user", "other")]}
    rows = [(c, None if i == 0 else i, role or None, text or None, 7) for c, turns in talks.items() for i, (role, text) in enumerate(turns)]
    rng.shuffle(rows)
    turns = spark.createDataFrame([*rows, (None, 1, "user", "no conversation", 7)], SCHEMA).repartition(3)
    silent = spark.createDataFrame([(1,), (200,), (5,)], "conv_id long")
    found = prefix_trie(turns, silent, block_turns).collect()
    assert {(r.depth, r.conv_id): tuple(r)[2:] for r in found} == _trie(talks | {1: [], 200: []})


def test_order_of_equal_turn_numbers_does_not_depend_on_rows(spark):
    rows = [(c, 1, role, text, 0) for c in (1, 2) for role, text in [("user", "a"), ("user", "b"), ("assistant", "a")]]
    found = prefix_trie(spark.createDataFrame(rows[:3] + rows[:2:-1], SCHEMA)).collect()
    assert sorted((r.depth, r.n_convs) for r in found) == [(0, 2), (1, 2), (2, 2), (3, 2)]


def test_no_conversations(spark):
    assert prefix_trie(spark.createDataFrame([], SCHEMA)).isEmpty()
