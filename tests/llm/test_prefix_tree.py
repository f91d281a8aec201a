"""The prefix tree against a plain tree of nested loops, on made-up chat turns."""

from __future__ import annotations

import hashlib
import random

import pytest

from tarmac.llm.prefix_tree import tree

SCHEMA = "conv_id long, turn int, role string, text string"


def plain(rows: list[tuple], others: list[int] = ()) -> list[tuple]:
    convs: dict = {c: [] for c in others}
    for c, turn, role, text in rows:
        if c is not None:
            convs.setdefault(c, []).append((turn is not None, turn or 0, role or "", text or ""))
    convs = {c: [t[2:] for t in sorted(x)] for c, x in convs.items()}
    members: dict = {}
    for c, x in convs.items():
        for d in range(len(x) + 1):
            members.setdefault(tuple(x[:d]), []).append(c)
    out = []
    for node, own in members.items():
        below = [n for n in members if n[: len(node)] == node]
        children = sum(len(n) == len(node) + 1 for n in below)
        leaves = sum(all(len(convs[c]) == len(n) for c in members[n]) for n in below)
        saved = sum((len(members[n]) - 1) * len(n[-1][1].encode()) for n in below if n)
        ends = ",".join(str(c) for c in sorted(own) if len(convs[c]) == len(node))
        out.append((min(own), len(node), min(members[node[:-1]]) if node else None, len(own), children, leaves, saved,
                    hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(out, key=repr)


@pytest.fixture(scope="module")
def rows():
    draw, out = random.Random(4), []
    for c in range(150):
        x = draw.randrange(3)
        for turn in range(draw.randrange(1, 12)):
            x = (x + draw.choice((0, 0, 0, 1))) % 3
            out.append((c - 5, turn, "user" if turn % 2 else None, "é" * x if x else None))
    out += [(200, turn, "user", "again") for turn in range(90)] + [(201, turn, "user", "again") for turn in range(70)]
    out += [out[0], (None, 1, "user", "lost"), (300, None, "user", "first"), (300, 1, "user", "second")]
    draw.shuffle(out)
    return out


@pytest.mark.parametrize("height", [None, 1, 3])
def test_nodes_equal_those_of_a_plain_tree(spark, rows, height):
    rows = [r for r in rows if height != 1 or r[0] != 200 and r[0] != 201]
    got = tree(spark.createDataFrame(rows, SCHEMA), height=height).collect()
    assert sorted(map(tuple, got), key=repr) == plain(rows)


def test_conversations_without_turns_end_at_the_root(spark):
    table = spark.createDataFrame([(1, 0, "user", "hello")], SCHEMA)
    got = tree(table, spark.createDataFrame([(1,), (2,), (30,)], "conv_id long")).collect()
    assert sorted(map(tuple, got), key=repr) == plain([(1, 0, "user", "hello")], [2, 30])


def test_no_conversations_give_no_nodes(spark):
    assert tree(spark.createDataFrame([], SCHEMA)).count() == 0
