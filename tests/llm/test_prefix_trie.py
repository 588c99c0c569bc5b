"""The trie of conversation beginnings against one built from all prefixes in memory."""

from __future__ import annotations

import hashlib
import random
from collections import Counter, defaultdict

from pyspark.sql import Row

from monthfact.llm import prefix_trie as trie

SCHEMA = "conv_id long, turn int, role string, text string, depth string"
COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


def every_prefix(conversations: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    members, ends = defaultdict(list), defaultdict(list)
    for c, turns in sorted(conversations.items()):
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(c)
        ends[tuple(turns)].append(str(c))
    children = Counter(p[:-1] for p in members if p)
    leaves, saved = Counter(), Counter()
    for prefix, own in members.items():
        for d in range(len(prefix) + 1):
            leaves[prefix[:d]] += not children[prefix]
            saved[prefix[:d]] += (len(own) - 1) * len(prefix[-1][1]) if prefix else 0
    return {(min(own), len(p), min(members[p[:-1]]) if p else None, len(own), children[p], leaves[p], saved[p],
             hashlib.sha256(",".join(ends[p]).encode()).hexdigest()) for p, own in members.items()}


def nodes(df) -> set[tuple]:
    found = [tuple(r) for r in df.select(COLUMNS).collect()]
    assert len(found) == len(set(found))
    return set(found)


def test_shared_beginnings_over_several_shards(spark, corpus):
    # Made-up turns: few distinct texts, so that conversations far apart share long beginnings.
    rng = random.Random(3)
    ids = rng.sample(range(-trie.SHARD_IDS, 3 * trie.SHARD_IDS), 150)
    conversations = {c: [(rng.choice(["user", ""]), rng.choice(["é", "b\n", "", "a long answer"]))
                         for _ in range(rng.randint(1, 6))] for c in ids}
    conversations[ids[0]] = [("user", "é")] * 500  # one conversation with about half of all rows
    conversations[ids[1]] = conversations[ids[0]][:400]
    rows = [(c, i, r or None, t or None, "x") for c, turns in conversations.items() for i, (r, t) in enumerate(turns)]
    rng.shuffle(rows)
    assert nodes(trie.prefix_trie(spark.createDataFrame(rows, SCHEMA))) == every_prefix(conversations)


def test_null_turns_come_first_and_null_conversations_are_left_out(spark, corpus):
    rows = [(1, 5, "user", "b", "x"), (1, None, "user", "a", "x"), (2, 0, "user", "a", "x"), (None, 0, "user", "a", "x")]
    expected = every_prefix({1: [("user", "a"), ("user", "b")], 2: [("user", "a")]})
    assert nodes(trie.prefix_trie(spark.createDataFrame(rows, SCHEMA))) == expected


def test_conversations_without_turns_are_members_of_the_root(spark, corpus):
    turns = spark.createDataFrame([(4, 0, "user", "a", "x")], SCHEMA)
    named = spark.createDataFrame([Row(conv_id=c) for c in (3, 4, 9000)])
    assert nodes(trie.prefix_trie(turns, named)) == every_prefix({3: [], 4: [("user", "a")], 9000: []})


def test_no_conversations_no_nodes(spark, corpus):
    assert trie.prefix_trie(spark.createDataFrame([], SCHEMA)).count() == 0
