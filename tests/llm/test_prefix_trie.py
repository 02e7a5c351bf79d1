from collections import defaultdict
from hashlib import sha256

import pytest

from blotter.llm import prefix_trie
from blotter.llm.prefix_trie import prefix_trie as trie

SCHEMA = "conv_id long, turn long, role string, text string, node string, depth int"


def plain(conversations: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    """The trie by dictionaries over whole sequences."""
    members = defaultdict(list)
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv)
    children, leaves, saved = defaultdict(int), defaultdict(int), defaultdict(int)
    for node in members:
        if node:
            children[node[:-1]] += 1
    for node, convs in members.items():
        for depth in range(len(node) + 1):
            leaves[node[:depth]] += node not in children
            saved[node[:depth]] += (len(convs) - 1) * len(node[-1][1].encode()) if node else 0
    found = set()
    for node, convs in members.items():
        ends = ",".join(str(c) for c in sorted(convs) if len(conversations[c]) == len(node))
        parent = min(members[node[:-1]]) if node else None
        found.add((min(convs), len(node), parent, len(convs), children.get(node, 0), leaves[node], saved[node], sha256(ends.encode()).hexdigest()))
    return found


def rows_of(conversations):
    return [(conv, place, role, text, "x", 1) for conv, turns in conversations.items() for place, (role, text) in enumerate(turns)]


# Made-up turns: shared beginnings, copies, a long chain with branches, and ids on both sides of a thousand.
LONG = [("user" if i % 2 else "tool", f"line {i // 3}é") for i in range(45)]
CONVERSATIONS = {
    1: [("user", "hi"), ("assistant", "hello")],
    2: [("user", "hi"), ("assistant", "hello"), ("user", "bye")],
    3: [("user", "hi"), ("user", "hello")],
    **{i: [("user", "copy"), ("assistant", "")] for i in range(990, 1020)},
    5000: LONG,
    5001: LONG[:30] + [("user", "other end")],
    5002: LONG[:17],
    -4: LONG[:9] + [("", "")],
}


@pytest.mark.parametrize("height", [2, 3, 16])
def test_equals_plain_dictionaries(spark, monkeypatch, height):
    monkeypatch.setattr(prefix_trie, "STRETCH", 7)
    turns = spark.createDataFrame(rows_of(CONVERSATIONS), SCHEMA).repartition(5)
    got = [tuple(r) for r in trie(turns, height=height).collect()]
    assert len(got) == len(set(got)) and set(got) == plain(CONVERSATIONS)


def test_odd_rows(spark):
    rows = [
        (7, 2, None, "b", "x", 1), (7, None, "user", None, "x", 1), (7, 2, None, "b", "x", 1),  # null first, repeated rows stay
        (None, 1, "user", "lost", "x", 1),
        (8, 0, "user", "", "x", 1),
    ]
    silent = spark.createDataFrame([(9,), (9,), (None,)], "conv_id long")
    got = {tuple(r) for r in trie(spark.createDataFrame(rows, SCHEMA), silent).collect()}
    assert got == plain({7: [("user", ""), ("", "b"), ("", "b")], 8: [("user", "")], 9: []})


def test_no_conversations(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert trie(empty).count() == 0
    assert [r.n_convs for r in trie(empty, spark.createDataFrame([(3,)], "conv_id long")).collect()] == [1]
