"""The trie of conversations against one made of all their prefixes."""

import hashlib
import random
from collections import defaultdict

import pytest

from tillhouse.llm.conversation_trie import prefix_trie
from tillhouse.llm.turn_trie import TurnTrie, median_first

SCHEMA = "conv_id long, turn long, role string, text string, node string"


def expected(conversations):
    """``conversations``: conv_id to its turns, in order."""
    members, ends = defaultdict(list), defaultdict(list)
    for conv, turns in sorted(conversations.items()):
        ends[turns].append(conv)
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(conv)
    out = set()
    for node, own in members.items():
        below = [other for other in members if other[: len(node)] == node]
        children = [other for other in below if len(other) == len(node) + 1]
        leaves = [leaf for leaf in below if not any(other[:-1] == leaf for other in below if other)]
        saved = sum((len(members[other]) - 1) * len(other[-1][1]) for other in below if other)
        digest = hashlib.sha256(",".join(map(str, ends[node])).encode()).hexdigest()
        out.add((own[0], len(node), members[node[:-1]][0] if node else None, len(own), len(children), len(leaves), saved, digest))
    return out


# The turns are made up for the test.
def made_up_conversations(count, seed):
    draw = random.Random(seed)
    turns = [("user", "hello"), ("assistant", "hello"), ("user", ""), ("", "user"), ("user", "é" * 9), ("system", "be kind")]
    made = {i: tuple(draw.choices(turns, weights=(9, 3, 1, 1, 1, 1), k=draw.choice((1, 2, 3, 3, 4, 7)))) for i in range(count)}
    made |= {1000 + i: (("system", "the same"),) * 3 for i in range(60)} | {2000: (("user", "long"),) * 300}
    return made


def rows_of(conversations, seed=1):
    rows = [(conv, turn, role or None, text or None, "own") for conv, turns in conversations.items() for turn, (role, text) in enumerate(turns)]
    random.Random(seed).shuffle(rows)
    return rows


@pytest.mark.parametrize("shard_bytes", [1 << 20, 700, 60])
def test_equals_all_prefixes(spark, shard_bytes):
    made = made_up_conversations(150, seed=shard_bytes)
    turns = spark.createDataFrame(rows_of(made), SCHEMA).repartition(5)
    ids = spark.createDataFrame([(7000,), (3,), (None,)], "conv_id long")
    found = prefix_trie(turns, ids, shard_bytes).collect()
    assert len(found) == len(set(found))
    assert {tuple(row) for row in found} == expected(made | {7000: ()})


def test_repeated_and_null_turns(spark):
    rows = [(5, 1, "user", "b", ""), (5, None, "user", "first", ""), (5, 1, "user", "b", ""), (None, 1, "user", "nobody's", "")]
    found = prefix_trie(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {tuple(row) for row in found} == expected({5: (("user", "first"), ("user", "b"), ("user", "b"))})


def test_empty_table(spark):
    assert prefix_trie(spark.createDataFrame([], SCHEMA)).count() == 0


def test_medians_keep_the_search_trees_flat():
    trie = TurnTrie()
    for i in median_first(1000):
        trie.insert([i])
    heights = [0] * len(trie)
    for node in range(len(trie) - 1, 0, -1):
        heights[node] = 1 + max(heights[trie.lower[node]], heights[trie.higher[node]])
    assert max(heights) == 10
