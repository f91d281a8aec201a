"""Finding benchmark passages in training documents.

Documents are read in runs of a few megabytes.  For each run a suffix
array lists the positions where a test passage may begin, in the order of the
words that follow them.  Every suffix of every test item is looked up by binary
search; where at least a whole window matches, the match is extended word by
word to its longest verbatim length and its place is reported.

A window is ``width`` consecutive words of an item; an item with fewer words is
one window, one without words is none.  The test items are a query set of their
own: they go to the tasks in blocks of bounded size, and the documents pass the
blocks one after the other.  Nothing is shuffled, and no document meets another.

A NULL text has no words.  Repeated items are reported once per id; an item
without an id marks words but cannot be listed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tarmac.llm.word_ids import PLAIN, runs, word_ids

WIDTH = 10
#: Characters of test items that are sent to the tasks at once.
BLOCK_CHARS = 20_000_000
#: Pairs of a test suffix and a place in the texts that are looked at together.
MOST_PAIRS = 1_000_000

TABLE_BITS = 22
TABLE_MASK = np.uint64((1 << TABLE_BITS) - 1)

SPANS = "array<struct<item:string,start:int,end:int>>"


class Tests:
    """The suffixes of a block of test items that are at least one window long."""

    def __init__(self, items: list[tuple[str | None, str | None]], width: int = WIDTH) -> None:
        self.names, words, starts, left, needs = [], [], [], [], []
        offset = 0
        for name, text in items:
            own, _ = word_ids(pa.array([text], pa.string()), PLAIN)
            if not len(own):
                continue
            need = min(width, len(own))
            begins = np.arange(len(own) - need + 1)
            words.append(own)
            starts.append(begins + offset)
            left.append(len(own) - begins)
            needs.append(np.full(len(begins), need))
            self.names += [name] * len(begins)
            offset += len(own)
        join = lambda x, kind: np.concatenate(x).astype(kind) if x else np.array([], kind)
        self.words, self.starts, self.left, self.needs = join(words, np.uint64), join(starts, int), join(left, int), join(needs, int)
        first = self.words[self.starts]
        second = np.where(self.needs > 1, self.words[np.minimum(self.starts + 1, max(0, len(self.words) - 1))], 0)
        self.single = np.unique(first[self.needs == 1])
        self.pairs = np.unique(pair(first, second)[self.needs > 1])
        # Most positions fail this table of the pairs' last bits, which is quicker than a search.
        self.table = np.zeros(1 << TABLE_BITS, bool)
        self.table[self.pairs & TABLE_MASK] = True


def pair(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return a * np.uint64(0x9E3779B97F4A7C15) ^ b


def suffix_array(words: np.ndarray, tests: Tests, width: int = WIDTH) -> np.ndarray:
    """Positions that begin with the first two words of a test suffix, sorted by the ``width`` words from there.

    Other positions match no test suffix.  ``words`` ends with ``width`` zeros.
    """
    here = words[: len(words) - width]
    after = words[1 : len(words) - width + 1]
    both = pair(here, after)
    at = np.flatnonzero(tests.table[both & TABLE_MASK])
    at = at[np.isin(both[at], tests.pairs)]
    if len(tests.single):
        at = np.union1d(at, np.flatnonzero(np.isin(here, tests.single)))
    return at[np.lexsort([words[at + k] for k in range(width - 1, -1, -1)])]


def search(words: np.ndarray, order: np.ndarray, tests: Tests, after: bool) -> np.ndarray:
    """For each test suffix the first place in ``order`` whose words are not before its window (``after``: behind it)."""
    low, high = np.zeros(len(tests.starts), int), np.full(len(tests.starts), len(order))
    while (open_ := np.flatnonzero(low < high)).size:
        middle = (low[open_] + high[open_]) // 2
        at, start, need = order[middle], tests.starts[open_], tests.needs[open_]
        sign = np.zeros(len(open_), int)  # of the first difference
        for k in range(int(need.max())):
            undecided = np.flatnonzero((sign == 0) & (k < need))
            if not undecided.size:
                break
            a, b = words[at[undecided] + k], tests.words[start[undecided] + k]
            sign[undecided] = (a > b).astype(int) - (a < b)
        right = sign <= 0 if after else sign < 0
        low[open_[right]], high[open_[~right]] = middle[right] + 1, middle[~right]
    return low


def longest(words: np.ndarray, owner: np.ndarray, tests: Tests, width: int = WIDTH) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(test suffix, position, length) of every match that is at least a window long and that no match to its left covers.

    A text and an item that repeat one word match everywhere, so the pairs come in groups of bounded size.
    """
    order = suffix_array(words, tests, width)
    begin, end = search(words, order, tests, False), search(words, order, tests, True)
    upto = np.cumsum(end - begin)
    first = 0
    while first < len(upto):
        last = max(first + 1, int(np.searchsorted(upto, (upto[first - 1] if first else 0) + MOST_PAIRS, "right")))
        yield extended(words, owner, tests, order, np.arange(first, last), begin[first:last], end[first:last])
        first = last


def extended(words: np.ndarray, owner: np.ndarray, tests: Tests, order: np.ndarray, suffix: np.ndarray, begin: np.ndarray,
             end: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The matches of some suffixes, each found in the places ``begin`` to ``end`` of ``order``, at their full length."""
    n = end - begin
    suffix = np.repeat(suffix, n)
    at = order[np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n) + np.repeat(begin, n)]
    inside = owner[at] == owner[at + tests.needs[suffix] - 1]
    suffix, at = suffix[inside], at[inside]
    # A match that also fits one word further left is part of the longer one from there.
    start = tests.starts[suffix]
    head = (at == 0) | (start == 0)
    left = np.maximum(at, 1) - 1, np.maximum(start, 1) - 1
    same_item = (suffix > 0) & (tests.left[suffix] == tests.left[suffix - 1] - 1)
    part = ~head & same_item & (words[left[0]] == tests.words[left[1]]) & (owner[left[0]] == owner[at])
    suffix, at = suffix[~part], at[~part]
    length = tests.needs[suffix].copy()
    growing = np.arange(len(suffix))
    while growing.size:
        more = length[growing]
        growing = growing[more < tests.left[suffix[growing]]]
        more = length[growing]
        fits = (words[at[growing] + more] == tests.words[tests.starts[suffix[growing]] + more]) & (
            owner[at[growing] + more] == owner[at[growing]])
        growing = growing[fits]
        length[growing] += 1
    return suffix, at, length


def found(texts: pa.Array, tests: Tests, width: int = WIDTH) -> tuple[list[int], list[list[dict]]]:
    """The number of words and the matched spans of each text."""
    body, counts = word_ids(texts, PLAIN)
    first = np.cumsum(counts) - counts
    end = np.zeros(width, np.uint64)
    words = np.concatenate([body, end])
    owner = np.concatenate([np.repeat(np.arange(len(counts)), counts), np.full(width, -1)])
    spans: list[list[dict]] = [[] for _ in counts]
    if len(tests.starts) and counts.sum():
        for group in longest(words, owner, tests, width):
            for s, at, length in zip(*map(np.ndarray.tolist, group)):
                doc = owner[at]
                spans[doc].append({"item": tests.names[s], "start": int(at - first[doc]), "end": int(at - first[doc] + length)})
    return counts.tolist(), spans


def blocks(items: DataFrame, item: str, text: str) -> Iterator[list[tuple[str | None, str | None]]]:
    """The test items in blocks of at most BLOCK_CHARS characters, or of one item; an empty block if there are none."""
    block, size = [], 0
    for name, body in items.select(F.col(item).cast("string"), F.col(text)).toLocalIterator():
        if block and size + len(body or "") > BLOCK_CHARS:
            yield block
            block, size = [], 0
        block.append((name, body))
        size += len(body or "")
    yield block


def matched(docs: DataFrame, items: DataFrame, text: str = "text", item: str = "item_id", item_text: str = "text",
            width: int = WIDTH) -> DataFrame:
    """``docs`` with ``n_words`` and ``spans``: item, start and end (exclusive) in words of every verbatim match."""
    rows = docs.drop("n_words", "spans").withColumns({"n_words": F.lit(0).cast("long"), "spans": F.array().cast(SPANS)})
    schema = T.StructType([T.StructField(f.name, f.dataType, True) for f in rows.schema])
    for block in blocks(items, item, item_text) if items is not None else ():
        sent = docs.sparkSession.sparkContext.broadcast(block)

        def look(batches: Iterator[pa.RecordBatch], sent=sent) -> Iterator[pa.RecordBatch]:
            tests = Tests(sent.value, width)
            for batch in batches:
                for start, end in runs(batch[text]):
                    part = batch.slice(start, end - start)
                    counts, spans = found(part[text], tests, width)
                    kind = part.schema.field("spans").type
                    both = [a + b for a, b in zip(part["spans"].to_pylist(), spans)]
                    part = part.set_column(part.schema.get_field_index("n_words"), "n_words", pa.array(counts, pa.int64()))
                    yield part.set_column(part.schema.get_field_index("spans"), "spans", pa.array(both, kind))

        rows = rows.mapInArrow(look, schema)
    return rows


def hit_words(spans: Column) -> Column:
    """How many words the spans cover, each counted once."""
    ends = F.sort_array(F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"))))
    return F.aggregate(
        ends, F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).alias("upto")),
        lambda acc, s: F.struct(
            (acc["n"] + F.greatest(F.lit(0), s["end"] - F.greatest(s["start"], acc["upto"]))).alias("n"),
            F.greatest(acc["upto"], s["end"]).alias("upto")),
        lambda acc: acc["n"])


def clean(docs: DataFrame, items: DataFrame, text: str = "text", **options) -> DataFrame:
    """The rows of ``docs`` that hold no test passage, with the same columns."""
    # Under other names, so that columns called like the results survive.
    names = docs.columns
    rows = docs.toDF(*[f"c{i}" for i in range(len(names))])
    kept = matched(rows, items, text=f"c{names.index(text)}", **options).where(F.size("spans") == 0)
    return kept.drop("n_words", "spans").toDF(*names)
