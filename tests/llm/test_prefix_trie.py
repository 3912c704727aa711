"""The trie against one built node by node, on made-up chats."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from quarry.llm.prefix_trie import prefix_nodes


def node_by_node(conversations):
    members, children = defaultdict(list), defaultdict(list)
    for conv_id, path in conversations.items():
        for depth in range(len(path) + 1):
            members[path[:depth]].append(conv_id)
    for path in members:
        if path:
            children[path[:-1]].append(path)
    rows, below = set(), {}
    for path in sorted(members, key=len, reverse=True):
        words = len((path[-1][1] or "").split()) if path else 0
        leaves = sum(below[c][0] for c in children[path]) or 1
        saved = (len(members[path]) - 1) * words + sum(below[c][1] for c in children[path])
        below[path] = leaves, saved
        ends = ",".join(str(c) for c in sorted(members[path]) if len(conversations[c]) == len(path))
        rows.add(
            (min(members[path]), len(path), min(members[path[:-1]]) if path else None, len(members[path]), len(children[path]), leaves, saved,
             hashlib.sha256(ends.encode()).hexdigest())
        )
    return rows


@pytest.mark.parametrize("container", [2, 15, 1_000])
def test_equals_the_plain_trie(spark, container):
    draw = random.Random(11)
    chats = {}
    for conv_id in range(-5, 120):
        length = draw.choice([0, 1, 2, 3, 6])
        chats[conv_id] = tuple((draw.choice(["user", ""]), draw.choice(["", "hi there", "a b  c"])) for _ in range(length))
    for conv_id in range(200, 240):  # copies of one long chat
        chats[conv_id] = (("user", "same start"),) * 12
    rows = [(c, None if turn == 0 else turn, role or None, text or None) for c, path in chats.items() for turn, (role, text) in enumerate(path)]
    draw.shuffle(rows)
    turns = spark.createDataFrame([*rows, (None, 1, "user", "nobody's")], "conv_id long, turn long, role string, text string")
    turns = turns.withColumns({"key": F.lit(1), "path": F.lit("x"), "n_convs": F.lit(0)})
    ids = spark.createDataFrame([(c,) for c in [*chats, None]], "conv_id long")
    got = [tuple(r) for r in prefix_nodes(turns, ids, container).collect()]
    want = node_by_node(chats)
    assert len(got) == len(want) and set(got) == want


def test_no_conversations(spark):
    assert prefix_nodes(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).count() == 0
