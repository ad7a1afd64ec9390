"""Conversation trie: made-up conversations and trees against plain versions."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import pytest

from staywise.llm import conversation_trie

TURNS = "conv_id long, turn long, role string, text string, node string, depth string"


def turns(spark, conversations):
    rows = [(c, k, role, text, "own", "own") for c, said in conversations.items() for k, (role, text) in enumerate(said)]
    return spark.createDataFrame(rows, TURNS)


@pytest.mark.parametrize("shape", ["chain", "star", "random"])
def test_subtree_totals_of_any_shape(spark, shape):
    draw = random.Random(8)
    above = {"chain": lambda k: k - 1, "star": lambda k: 0, "random": lambda k: draw.randrange(max(0, k - 9), k)}[shape]
    parents = {k: above(k) if k else None for k in range(60)}
    kids = Counter(parents.values())
    want = dict.fromkeys(parents, 0)
    for k in parents:
        at = k
        while at is not None:
            want[at] += k
            at = parents[at]
    rows = [(str(k), None if p is None else str(p), kids[k], k) for k, p in parents.items()]
    tree = spark.createDataFrame(rows, "node string, parent string, n_children long, size long")
    found = conversation_trie.subtree_totals(tree, ["size"]).collect()
    assert {int(row["node"]): row["size"] for row in found} == want and len(found) == len(want)


def test_nodes_of_odd_conversations(spark, monkeypatch):
    monkeypatch.setattr(conversation_trie, "BLOCK", 2)  # so that blocks of one conversation must agree
    long_text = "word " * 50_000
    said = {
        3: [("user", "a b"), ("bot", "c"), ("user", "d e f"), ("bot", "g"), ("user", "h")],
        5: [("user", "a b"), ("bot", "c"), ("user", "d e f"), ("bot", "g"), ("user", "h")],
        4: [("user", "a b"), ("bot", None)],
        6: [("user", "a b"), ("bot", "")],
        9: [(None, long_text)],
        10: [(None, long_text)],
    }
    ids = spark.createDataFrame([(k,) for k in (3, 9, 11, 11)], "conv_id long")
    trie = conversation_trie.prefix_trie(turns(spark, said), ids)
    columns = ("depth", "conv_id", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens")
    assert {tuple(row[c] for c in columns) for row in trie.nodes.collect()} == {
        (0, 3, None, 7, 2, 3, 3 * 2 + 6 + 50_000),
        (1, 3, 3, 4, 2, 2, 3 * 2 + 6),
        (2, 3, 3, 2, 1, 1, 6),
        (3, 3, 3, 2, 1, 1, 5),
        (4, 3, 3, 2, 1, 1, 2),
        (5, 3, 3, 2, 0, 1, 1),
        (2, 4, 3, 2, 0, 1, 0),
        (1, 9, 3, 2, 0, 1, 50_000),
    }
    assert conversation_trie.prefix_trie(turns(spark, {})).nodes.count() == 0


def test_digest_of_many_endings(spark, monkeypatch):
    monkeypatch.setattr(conversation_trie, "IDS_AT_ONCE", 10)
    ids = {"x": range(0, 95, 3), "y": [7], "z": range(1000, 1003)}
    endings = spark.createDataFrame([(n, k) for n, found in ids.items() for k in found], "node string, conv_id long")
    found = {row["node"]: row["ends_sha256"] for row in conversation_trie.endings_digest(endings).collect()}
    assert found == {n: hashlib.sha256(",".join(map(str, ks)).encode()).hexdigest() for n, ks in ids.items()}
