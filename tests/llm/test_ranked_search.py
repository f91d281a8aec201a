"""Ranked search against the formula over all pairs, on made-up texts."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from tarmac.llm import ranked_search

DOCS = "doc_id long, text string, rank string, score string"
ITEMS = "item_id string, text string"


def terms(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lower)


def plain(docs, items, k):
    bags = [(d, Counter(terms(t))) for d, t, *_ in docs]
    bags = [(float("inf") if d is None else d, b) for d, b in bags if b]
    n_all, total = len(bags), sum(sum(b.values()) for _, b in bags)
    having = Counter(t for _, b in bags for t in b)
    out = []
    for item, text in set(items):
        found = []
        for d, b in bags:
            m = 50 + 50 * sum(b.values()) * n_all // total
            score = sum(math.floor(1000 * math.log((2 * n_all + 2) / (2 * having[t] + 1))) * (10**9 * b[t] // (1000 * b[t] + 20 * m))
                        for t in set(terms(text)) if b[t])
            if score:
                found.append((-score, d))
        out += [(item, i + 1, None if d == float("inf") else d, -s) for i, (s, d) in enumerate(sorted(found)[:k])]
    return sorted(out, key=repr)


@pytest.fixture(scope="module")
def tables():
    draw = random.Random(8)
    word = lambda: f"{draw.choice(['Tea', 'é', 'sun', 'X9'])}{int(draw.expovariate(0.03))}"
    docs = [(i, draw.choice([" ", ", ", "_"]).join(word() for _ in range(draw.randrange(1, 80))), "own", "own") for i in range(700)]
    docs += [(1000 + i, docs[5][1], "own", "own") for i in range(60)]
    docs += [(2000, None, None, None), (2001, "", None, None), (2002, " ... ", None, None), (None, docs[5][1], None, None), docs[7]]
    docs += [(2003, " ".join(word() for _ in range(40_000)), None, None)]
    items = [(f"i{i}", " ".join(word() for _ in range(draw.randrange(1, 30)))) for i in range(25)]
    items += [("copy", docs[5][1]), ("none", None), ("empty", ""), ("new", "unseen"), (None, "tea1 tea1 TEA2"), items[0]]
    return docs, items


@pytest.mark.parametrize("leaf, tree, chars", [(64, 8192, 20_000_000), (3, 100, 900)])
def test_best_documents_equal_those_of_the_formula(spark, tables, leaf, tree, chars, monkeypatch):
    for name, value in (("LEAF_ROWS", leaf), ("TREE_ROWS", tree), ("BLOCK_CHARS", chars)):
        monkeypatch.setattr(ranked_search, name, value)
    docs, items = tables
    got = ranked_search.search(spark.createDataFrame(docs, DOCS).repartition(3), spark.createDataFrame(items, ITEMS), 20)
    assert sorted(map(tuple, got.collect()), key=repr) == plain(docs, items, 20)


def test_bounds_leave_most_subtrees_unopened(monkeypatch):
    """Two kinds of documents that share no word: a query about one kind doesn't open the other's subtrees."""
    import numpy as np

    monkeypatch.setattr(ranked_search, "LEAF_ROWS", 4)
    term = np.repeat([0, 1], 64)
    tree = ranked_search.BallTree(np.arange(129), term, np.full(128, 1000))
    opened = []
    leaves = tree.leaves
    tree.leaves = type("Seen", (), {"__getitem__": lambda self, i: opened.append(i) or leaves[i]})()
    none = np.array([], np.int64)
    scores, ids = tree.search(np.array([7, 0]), np.array([7]), np.arange(128), (none, none), 5)
    assert scores.tolist() == [7000] * 5 and ids.tolist() == [0, 1, 2, 3, 4] and len(opened) <= len(leaves) // 2


def test_empty_tables_give_no_matches(spark, tables):
    docs, items = (spark.createDataFrame(t[:9], s) for t, s in zip(tables, (DOCS, ITEMS)))
    assert ranked_search.search(docs.limit(0), items).count() == ranked_search.search(docs, items.limit(0)).count() == 0
