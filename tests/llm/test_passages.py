"""Removal of repeated passages against a plain search over all windows, on made-up texts."""

from __future__ import annotations

import random
import re

import pytest

from tarmac.llm import passages

SCHEMA = "doc_id long, text string, row string, spans string"


def prose(seed: int, n: int) -> list[str]:
    draw = random.Random(seed)
    return [f"{draw.choice('abcdefgh')}{draw.randrange(80)}" for _ in range(n)]


def plain(rows: list[tuple]) -> dict:
    """For each row its words and those outside every window of an earlier document."""
    words = [re.findall(r"[^\x20\x09-\x0D]+", r[1] or "") for r in rows]
    cut = [[tuple(w[i : i + 13]) for i in range(len(w) - 12)] for w in words]
    ids = [float("inf") if r[0] is None else r[0] for r in rows]
    first: dict = {}
    for i, own in zip(ids, cut):
        for w in own:
            first[w] = min(i, first.get(w, i))
    out = []
    for r, i, w, own in zip(rows, ids, words, cut):
        gone = {k + j for k, x in enumerate(own) if first[x] < i for j in range(13)}
        out.append((r[0], len(w), len(gone), " ".join(x for k, x in enumerate(w) if k not in gone)))
    return sorted(out, key=repr)


@pytest.fixture(scope="module")
def rows():
    """Copies, passages shared by many, near copies, repeated words, NULLs, repeated ids and a very long text."""
    texts, shared = [], [prose(900 + k, n) for k, n in enumerate((13, 14, 30, 60))]
    for i in range(120):
        words = prose(i // 3 if i % 4 == 0 else i, 20 + i)
        for k, p in enumerate(shared):
            if i % (k + 2) == 0:
                words[i % 17 : i % 17] = p
        if i % 5 == 0:
            words[i % len(words)] = "Edited"
        texts.append(" ".join(words))
    texts += [" ".join(prose(7, 30_000)), " ".join(["same"] * 3000), " ".join(["same"] * 40), " ".join(["a b"] * 50), " ".join(["A B"] * 50)]
    texts += [None, "", " \n\t", "one two", " ".join(prose(900, 12)), "é " * 20, "é  " * 20, "é  " * 14]
    out = [(i, t, "own", "own") for i, t in enumerate(texts)]
    random.Random(5).shuffle(out)
    return [*out, out[3], (None, texts[1], "own", "own"), (None, " ".join(prose(901, 50)), "own", "own"), (4, " ".join(prose(902, 50)), None, None)]


@pytest.mark.parametrize("most", [150_000, 8])
def test_earlier_passages_go_as_in_a_plain_search(spark, rows, most, monkeypatch):
    monkeypatch.setattr(passages, "SHARD_STRETCHES", most)
    table = spark.createDataFrame(rows, SCHEMA).repartition(5, "doc_id").cache()
    got = passages.without_repeats(table).collect()
    assert sorted([(r.doc_id, r.n_words, r.n_removed, r.text) for r in got], key=repr) == plain(rows)
    assert sum(r.n_removed > 0 for r in got) > 50 and sum(r.row == r.spans == "own" for r in got) == len(rows) - 1


def test_no_rows_give_no_rows(spark):
    assert passages.without_repeats(spark.createDataFrame([], SCHEMA)).count() == 0
