"""The prefix trie against a plain one that keeps every prefix in a dictionary."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict

import pytest

from tidewater.llm import prefix_trie

TURNS = "conv_id long, place int, role string, text string, node string, words string"


def plain_trie(rows: list[tuple]) -> set[tuple]:
    conversations = defaultdict(list)
    for conv_id, place, role, text, *_ in rows:
        conversations[conv_id]
        if place is not None:
            conversations[conv_id].append((place, role or "", text or ""))
    turns = {c: tuple(t[1:] for t in sorted(own, key=lambda t: t[0])) for c, own in conversations.items()}
    members = defaultdict(list)
    for c in sorted(turns):
        for depth in range(len(turns[c]) + 1):
            members[turns[c][:depth]].append(c)
    out = set()
    for node, own in members.items():
        below = [p for p in members if p[:len(node)] == node]
        leaves = [p for p in below if not any(q[:-1] == p and q for q in below)]
        saved = sum((len(members[p]) - 1) * len(re.findall(r"[^\x20\x09-\x0D]+", p[-1][1])) for p in below if p)
        ends = ",".join(str(c) for c in own if turns[c] == node)
        out.add((own[0], len(node), members[node[:-1]][0] if node else None, len(own),
                 sum(len(p) == len(node) + 1 for p in below), len(leaves), saved, hashlib.sha256(ends.encode()).hexdigest()))
    return out


def made_turns(conversations: int) -> list[tuple]:
    """Conversations of few different turns, so that many begin alike."""
    rng = random.Random(7)
    rows = [(c, p, rng.choice(["user", "bot", None]), rng.choice(["a b", "a", "", None]), "x", "y")
            for c in range(conversations) for p in range(rng.randrange(5))]
    ids = {r[0] for r in rows}
    return [*rows, *((c, None, None, None, "x", "y") for c in range(conversations) if c not in ids or c % 3 == 0)]


@pytest.mark.parametrize("shard", [1, 7, 4096])
def test_nodes_equal_a_plain_trie(spark, shard):
    long = [(1000 + c, p, "user", f"turn {p}", None, None) for c in range(2) for p in range(120 + c)]
    rows = [*made_turns(60), *long, (-5, 0, "user", "é word", None, None)]
    frame = spark.createDataFrame([*rows, (None, 0, "user", "left out", None, None)], TURNS).repartition(5)
    got = [tuple(r) for r in prefix_trie.conversation_prefixes(frame, shard_conversations=shard).collect()]
    assert len(got) == len(set(got)) and set(got) == plain_trie(rows)


def test_no_conversations_have_no_nodes(spark):
    assert prefix_trie.conversation_prefixes(spark.createDataFrame([], TURNS)).count() == 0
