"""The tree of shared beginnings against one built from all prefixes. All turns are made up for the tests."""

import random
from hashlib import sha256

import pytest

from fleethealth.llm import prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, depth int, name string, key string"


def brute_force(conversations):
    """Every prefix of every conversation, as (role, text) pairs."""
    members = {}
    for conv, turns in conversations.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(conv)
    children = {}
    for node in members:
        if node:
            children.setdefault(node[:-1], []).append(node)

    def below(node):
        yield node
        for child in children.get(node, ()):
            yield from below(child)
    rows = set()
    for node, convs in members.items():
        subtree = list(below(node))
        ends = sorted(c for c in convs if len(conversations[c]) == len(node))
        rows.add((min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs), len(children.get(node, ())),
                  sum(n not in children for n in subtree), sum((len(members[n]) - 1) * len(n[-1][1]) for n in subtree if n),
                  sha256(",".join(map(str, ends)).encode()).hexdigest()))
    return rows


@pytest.mark.parametrize("block", [8, 10_000])
def test_nodes_match_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(prefix_trie, "_BLOCK", block)
    rng = random.Random(block)
    say = lambda: (rng.choice(["user", "assistant", None]), rng.choice(["a", "é😀", "", None, "hello there"]))
    talks = {i: [say() for _ in range(rng.choice([1, 1, 2, 3, 4, 12]))] for i in range(150)}
    talks |= {i: talks[7] for i in range(5000, 14_000, 97)} | {900: talks[7] + [say()] * 40, 901: talks[7] + [talks[1][0]] * 41}
    rows = [(c, None if not t and c % 2 else t, *turn, 1, "x", "y") for c, turns in talks.items() for t, turn in enumerate(turns)]
    rng.shuffle(rows)
    turns = spark.createDataFrame(rows + [(None, 0, "user", "nobody", 1, "x", "y")], SCHEMA).repartition(4)
    bare = spark.createDataFrame([(3,), (200,), (201,), (None,)], "conv_id long")
    got = [tuple(r) for r in prefix_trie.shared_beginnings(turns, bare).collect()]
    want = brute_force({c: [(r or "", t or "") for r, t in turns] for c, turns in talks.items()} | {200: [], 201: []})
    assert len(got) == len(want) and set(got) == want


def test_odd_tables(spark):
    turns = spark.createDataFrame([(1, 0, "user", "hi", 1, "x", "y")] * 3, SCHEMA)
    assert prefix_trie.shared_beginnings(turns.limit(0)).count() == 0
    chain = prefix_trie.shared_beginnings(turns).collect()
    assert sorted((r["depth"], r["n_convs"], r["n_children"], r["n_leaves"]) for r in chain) == [(0, 1, 1, 1), (1, 1, 1, 1), (2, 1, 1, 1), (3, 1, 0, 1)]
