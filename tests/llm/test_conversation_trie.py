from __future__ import annotations

import hashlib
import random

import pytest

from shopledger.llm import conversation_trie as trie


def brute_force(conversations):
    """Nodes by trying every beginning of every conversation."""
    members = {}
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv_id)
    rows = set()
    for path, ids in members.items():
        below = [p for p in members if p[:len(path)] == path]
        children = [p for p in below if len(p) == len(path) + 1]
        leaves = [p for p in below if not any(q[:-1] == p for q in members if q)]
        saved = sum((len(members[p]) - 1) * len(p[-1][1].encode()) for p in below if p)
        ends = ",".join(str(c) for c in sorted(ids) if len(conversations[c]) == len(path))
        rows.add((min(ids), len(path), min(members[path[:-1]]) if path else None, len(ids), len(children), len(leaves), saved,
                  hashlib.sha256(ends.encode()).hexdigest() if ends else None))
    return rows


def nodes(paths, shard_turns):
    found = trie.build_trie(paths, shard_turns).join(trie.digest_endings(paths), "ended", "left").drop("ended")
    return [tuple(r) for r in found.collect()]


@pytest.mark.parametrize("shard_turns", [3, 40, 100_000])
def test_nodes_equal_brute_force(spark, shard_turns):
    random.seed(3)  # made-up chat turns with many shared beginnings
    chats = {c: [(random.choice("ua"), random.choice(["", "hi", "née", "ok"])) for _ in range(random.randint(0, 6))]
             for c in range(60)} | {c: [("u", "hi"), ("a", "hello there")] for c in range(60, 90)}
    rows = [(c, n, role, text, c) for c, turns in chats.items() for n, (role, text) in enumerate(turns)]
    random.shuffle(rows)
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, depth long")
    ids = spark.createDataFrame([(c,) for c in chats], "conv_id long")
    found = nodes(trie.store(trie.conversation_paths(turns, ids), "paths"), shard_turns)
    assert len(found) == len(set(found))
    assert set(found) == brute_force(chats)


def test_odd_turns(spark):
    rows = [(1, None, None, None), (1, 2, "u", "b"), (1, 2, "u", "b"), (None, 1, "u", "no conversation"), (2, 5, "", "")]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    found = nodes(trie.store(trie.conversation_paths(turns), "paths"), 100)
    assert set(found) == brute_force({1: [("", ""), ("u", "b"), ("u", "b")], 2: [("", "")]})
    assert nodes(trie.store(trie.conversation_paths(turns.limit(0)), "paths"), 100) == []
