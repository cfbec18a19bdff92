"""The prefix tree against a plain dictionary of all prefixes. The turns are made up for the tests."""

import hashlib
import random
from collections import defaultdict

import pytest

from tidings.llm import prefix_tree as tree

COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


def plain_tree(conversations):
    """Rows of ``COLUMNS`` from a dictionary of conversations."""
    members, children = defaultdict(list), defaultdict(list)
    for i in sorted(conversations):
        for depth in range(len(conversations[i]) + 1):
            members[tuple(conversations[i][:depth])].append(i)
    for prefix in members:
        if prefix:
            children[prefix[:-1]].append(prefix)
    leaves, saved, rows = {}, {}, []
    for p in sorted(members, key=len, reverse=True):
        leaves[p] = sum(leaves[c] for c in children[p]) or 1
        saved[p] = sum(saved[c] for c in children[p]) + (len(members[p]) - 1) * (len(p[-1][1]) if p else 0)
        ends = ",".join(str(i) for i in members[p] if len(conversations[i]) == len(p))
        parent = members[p[:-1]][0] if p else None
        rows.append((members[p][0], len(p), parent, len(members[p]), len(children[p]), leaves[p], saved[p], hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(rows, key=str)


def _rows(result):
    assert result.columns == COLUMNS
    return sorted(map(tuple, result.collect()), key=str)


def _frame(spark, conversations):
    rows = [(i, turns, "own") for i, turns in conversations.items()]
    return spark.createDataFrame(rows, "conv_id long, turns array<struct<role:string,text:string>>, depth string")


@pytest.mark.parametrize("per_range", [9, 80, 10**6])
def test_tree_equals_plain_tree(spark, monkeypatch, per_range):
    monkeypatch.setattr(tree, "TURNS_PER_RANGE", per_range)
    draw = random.Random(per_range)
    turns = [("user", "a"), ("user", "ééé"), ("bot", "a"), ("", ""), ("user", "𝄞 long")]
    conversations = {i * 7 % 401: [draw.choice(turns) for _ in range(draw.choice([0, 1, 2, 4, 9]))] for i in range(200)}
    # Copies of one conversation fill several ranges, as does its first turn.
    conversations |= {1000 + i: [turns[0], turns[1]] for i in range(90)} | {9: [turns[0]] * 300, 10: [turns[0]] * 301}
    assert _rows(tree.prefix_tree(_frame(spark, conversations))) == plain_tree(conversations)


def test_odd_conversations(spark):
    assert _rows(tree.prefix_tree(_frame(spark, {}))) == []
    rows = {3: None, 4: [], None: [("a", "b")], 5: [(None, None)], 6: [("", "")]}
    assert _rows(tree.prefix_tree(_frame(spark, rows))) == plain_tree({3: [], 4: [], 5: [("", "")], 6: [("", "")]})


def test_turns_are_put_in_order(spark):
    rows = [(1, 2, "b", "z"), (1, None, None, "first"), (1, 0, "u", None), (2, 0, "y", "2"), (2, 0, "x", "3"), (1, 2, "b", "z")]
    turns = {r.conv_id: [tuple(t) for t in r.turns] for r in tree.turns_in_order(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()}
    assert turns == {1: [("", "first"), ("u", ""), ("b", "z"), ("b", "z")], 2: [("x", "3"), ("y", "2")]}
