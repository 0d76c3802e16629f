"""The trie of conversation beginnings against one built turn by turn, on made-up chats."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest

from supplyline.llm import turn_trie

SCHEMA = "conv_id long, turn long, role string, text string, source string, words string"


def plain_trie(chats: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    members, ends = defaultdict(list), defaultdict(list)
    for conv_id, turns in sorted(chats.items()):
        ends[tuple(turns)].append(conv_id)
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
    children, leaves, saved = defaultdict(int), defaultdict(int), defaultdict(int)
    for node in members:
        if node:
            children[node[:-1]] += 1
    for node, ids in members.items():
        for depth in range(len(node) + 1):
            leaves[node[:depth]] += children[node] == 0
            saved[node[:depth]] += (len(ids) - 1) * len(node[-1][1].split()) if node else 0
    return sorted((ids[0], len(node), members[node[:-1]][0] if node else -1, len(ids), children[node], leaves[node], saved[node],
                   hashlib.sha256(",".join(map(str, ends[node])).encode()).hexdigest() if node in ends else "") for node, ids in members.items())


def built(spark, rows, ids=None, run_turns=turn_trie.RUN_TURNS):
    turns = turn_trie.digest_turns(spark.createDataFrame(rows, SCHEMA), ["turn"])
    chats = turn_trie.sequences(turns, ids and spark.createDataFrame([(i,) for i in ids], "conv_id long"))
    nodes = turn_trie.build(chats, run_turns).join(turn_trie.hash_members(chats), "sequence", "left")
    return sorted((r.conv_id, r.depth, -1 if r.parent_conv_id is None else r.parent_conv_id, r.n_convs, r.n_children, r.n_leaves,
                   r.saved_tokens, r.ids_sha256 or "") for r in nodes.collect())


@pytest.mark.parametrize("run_turns", [1, 7, 40, 1 << 20])
def test_trie_equals_one_built_turn_by_turn(spark, run_turns):
    rng = random.Random(5)
    chats = {i: [(rng.choice(["user", ""]), rng.choice(["hi", "a b c", ""])) for _ in range(rng.randrange(5))] for i in range(150)}
    chats |= {i: [("user", "the same talk"), ("", "yes")] for i in range(9_000, 9_060)}  # a large group of copies
    chats[500] = [("user", "on and on")] * 100
    rows = [(i, t, role or None, text or None, "extra", "extra") for i, turns in chats.items() for t, (role, text) in enumerate(turns)]
    assert built(spark, rows, list(chats), run_turns) == plain_trie(chats)


def test_odd_conversations(spark):
    assert built(spark, []) == []
    assert built(spark, [], [7, 7, 3]) == plain_trie({3: [], 7: []})
    # A turn without a number comes first; rows without a conversation belong to none; long texts count whole.
    rows = [(1, 0, "user", "b", "", ""), (1, None, "user", "a", "", ""), (None, 0, "user", "x", "", ""), (2, 5, "user", "a", "", ""), (3, 0, "user", "w " * 100_000, "", "")]
    assert built(spark, rows) == plain_trie({1: [("user", "a"), ("user", "b")], 2: [("user", "a")], 3: [("user", "w " * 100_000)]})


def test_interval_ends_equal_a_plain_search():
    rng = np.random.default_rng(3)
    for n in (1, 2, 3, 8, 37):
        values = rng.integers(0, 5, n)
        minima, start, least = turn_trie.Minima(values), np.repeat(np.arange(n), 6), np.tile(np.arange(6), n)
        right = [max(r for r in range(i, n) if (values[i + 1:r + 1] >= d).all()) for i, d in zip(start, least)]
        left = [min(p for p in range(i + 1) if (values[p + 1:i + 1] >= d).all()) for i, d in zip(start, least)]
        assert minima.right(start, least).tolist() == right and minima.left(start, least).tolist() == left
