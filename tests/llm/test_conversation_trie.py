"""The prefix trie of conversations, against a plain-Python one."""

from __future__ import annotations

import hashlib
from collections import defaultdict

import pytest

from feedlens.llm import conversation_trie
from feedlens.llm.conversation_trie import SpillingQueue, prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, depth long, key string, conv long, n_convs string"


def plain_trie(rows: list[tuple]) -> list[tuple]:
    turns = defaultdict(list)
    for conv, turn, role, text in rows:
        if conv is not None:
            turns[conv].append((turn is not None, turn or 0, role or "", text or ""))
    members, ends, children = defaultdict(list), defaultdict(list), defaultdict(list)
    for conv in sorted(turns):
        path = tuple(t[2:] for t in sorted(turns[conv]))
        ends[path].append(str(conv))
        for depth in range(len(path) + 1):
            members[path[:depth]].append(conv)
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        below = children[node]
        leaves[node] = sum(leaves[c] for c in below) or 1
        saved[node] = sum(saved[c] for c in below) + (len(members[node]) - 1) * len(node[-1][1].encode() if node else b"")
        if node:
            children[node[:-1]].append(node)
    return sorted((
        members[n][0], len(n), members[n[:-1]][0] if n else -1, len(members[n]), len(children[n]), leaves[n], saved[n],
        hashlib.sha256(",".join(ends[n]).encode()).hexdigest(),
    ) for n in members)


@pytest.fixture(scope="module")
def rows():
    """Made-up chats: a hot first turn, copies, one long chat and its copy, nulls, ties and repeated rows."""
    chats = [(c, t, "user" if t % 2 else "assistant", f"turn {t} é{c % (t + 1) if c % 3 else 0}") for c in range(60) for t in range(c % 7 + 1)]
    chats += [(c, t, "user", f"long {t % 5}") for c in (100, 101) for t in range(300)] + [(102, t, "user", f"long {t % 5}") for t in range(290)]
    chats += [(70, None, None, None), (70, 1, "user", None), (71, 1, "user", "b"), (71, 1, "user", "a"), (71, 1, "user", "a"), (None, 1, "user", "x"), (72, 0, "us", "erx"), (73, 0, "user", "x"), (-4, 1, "user", "x" * 100_000)]
    return chats


@pytest.mark.parametrize("subtrees", [1000, 8, 1])
def test_every_node_equals_the_plain_trie(spark, rows, monkeypatch, subtrees):
    monkeypatch.setattr(conversation_trie, "SUBTREES", subtrees)
    table = spark.createDataFrame([(*r, 1, "k", 2, "n") for r in rows], SCHEMA).repartition(5)
    got = sorted((c, d, -1 if p is None else p, *rest) for c, d, p, *rest in prefix_trie(table).collect())
    assert got == plain_trie(rows)


def test_conversations_without_turns_belong_to_the_root(spark):
    table = spark.createDataFrame([(5, 1, "user", "x", 1, "k", 2, "n")], SCHEMA)
    ids = spark.createDataFrame([(5,), (3,), (None,)], "conv_id long")
    root, leaf = prefix_trie(table, also=ids).orderBy("depth").collect()
    assert (root.conv_id, root.n_convs, root.n_children, root.n_leaves, root.ends_sha256) == (3, 2, 1, 1, hashlib.sha256(b"3").hexdigest())
    assert (leaf.conv_id, leaf.parent_conv_id, leaf.ends_sha256) == (5, 3, hashlib.sha256(b"5").hexdigest())
    assert prefix_trie(table.limit(0)).count() == 0


def test_the_queue_keeps_its_order_when_it_spills():
    queue, out = SpillingQueue(in_memory=10), []
    for n in range(1000):
        queue.push((n * 7919 % 1000, n))
    for limit in range(0, 1001, 50):
        got = list(queue.pop_below((limit,)))
        assert all(limit - 50 <= item[0] < limit for item in got)
        out += got
    assert len(out) == 1000 and len(queue.runs) == 0
