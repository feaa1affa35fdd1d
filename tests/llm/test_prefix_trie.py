"""The conversation trie against sets of prefixes. All turns are made up."""

import random
from collections import defaultdict
from hashlib import sha256

import pytest

from airpicture.llm.prefix_trie import Node, insert, prefix_nodes, way


def expected(conversations):
    members, nodes = defaultdict(list), []
    for conv in sorted(conversations):
        for depth in range(len(conversations[conv]) + 1):
            members[tuple(conversations[conv][:depth])].append(conv)
    children, below = defaultdict(list), {}
    for start in members:
        if start:
            children[start[:-1]].append(start)
    for start in sorted(members, key=len, reverse=True):
        n, first = len(members[start]), members[start][0]
        leaves = sum(below[c][0] for c in children[start]) or 1
        saved = sum(below[c][1] for c in children[start]) + (n - 1) * (len(start[-1][1]) if start else 0)
        below[start] = leaves, saved
        ends = ",".join(str(c) for c in members[start] if len(conversations[c]) == len(start))
        nodes.append((first, len(start), members[start[:-1]][0] if start else None, n, len(children[start]), leaves, saved,
                      sha256(ends.encode()).hexdigest()))
    return sorted(nodes, key=str)


@pytest.mark.parametrize("task_turns", [20, 500_000])
def test_equals_sets_of_prefixes(spark, task_turns):
    pick = random.Random(3)
    turn = lambda: (pick.choice(["user", "assistant", ""]), pick.choice(["", "yes", "no", "ça va"]))
    conversations = {c: [turn() for _ in range(pick.choice([0, 1, 2, 3, 6]))] for c in range(250)}
    conversations |= {c: [("user", "the same start")] * 30 + [("user", str(c % 3))] for c in range(300, 400)}
    conversations[500] = [("user", "long")] * 3000
    rows = [(c, i, *t, "extra") for c, turns in conversations.items() for i, t in enumerate(turns)]
    rows = [(c, i, r or None, x or None, e) for c, i, r, x, e in rows]
    rows += [(c, None, "ignored", "ignored", "") for c in conversations] + [(None, 1, "user", "nobody", "")]
    pick.shuffle(rows)
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, depth string")
    assert sorted((tuple(r) for r in prefix_nodes(turns, task_turns=task_turns).collect()), key=str) == expected(conversations)


def test_no_rows(spark):
    assert prefix_nodes(spark.createDataFrame([], "conv_id long, turn int, role string, text string")).collect() == []


def test_tree_finds_every_key_in_every_layout():
    pick = random.Random(5)
    keys = {bytes(pick.randrange(n) for _ in range(pick.choice([2, 4]))) for n in (2, 5, 20, 60, 256) for _ in range(600)}
    root = Node(b"")
    for key in keys:
        insert(root, key, key)
    assert all(way(root, key)[-1].value == key for key in keys)
    seen, layouts, stack = [], set(), [root]
    while stack:
        node = stack.pop()
        layouts.add(node.layout)
        seen += [node.value] if node.value else []
        stack += reversed(node.children())
    assert seen == sorted(keys) and layouts == {4, 16, 48, 256}
