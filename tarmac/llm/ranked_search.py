"""The documents that match each query best, by the words they share.

A query's score in a document is the sum over its distinct terms of
``w * ((10^9 * tf) div (1000 * tf + 20 * m))``: tf is the term's count in the
document, w is greater the fewer documents have the term, and m grows with the
document's length against the mean length.  All but w is integer arithmetic, so
scores are exact and equal on every machine.

So a document is a sparse vector over the queries' terms, and a score is an inner
product with the query's weights.  Tasks put their documents' vectors into ball
trees.  The ball around a subtree's centre bounds every score in it by
``q * centre + |q| * radius``.  Each query opens the subtrees with the highest
bounds first and stops when none can enter its ``k`` best any more; bounds are
rounded upwards, so nothing is missed.  Only the ``k`` best of each task travel.

Queries go to the tasks in blocks of bounded size.  Terms are runs of letters,
digits and non-ASCII characters, with A-Z in lower case.  NULL and empty texts
have none: such queries find nothing, and such documents don't count.  Documents
without an id are ranked after others of equal score.  Equal queries of one id are
asked once.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from tarmac.llm.word_ids import PLAIN, runs, word_ids

#: Characters of queries that are sent to the tasks at once.
BLOCK_CHARS = 20_000_000
TREE_ROWS = 8192
LEAF_ROWS = 64
LAST = 2**63 - 1


class Queries:
    """A block of queries: the terms of each, as places in the sorted vocabulary of all."""

    def __init__(self, rows: list[tuple]) -> None:
        self.names = [name for name, _ in rows]
        words, counts = word_ids(pa.array([text for _, text in rows], pa.string()), PLAIN)
        self.vocabulary, at = np.unique(words, return_inverse=True)
        self.terms = [np.unique(part) for part in np.split(at, np.cumsum(counts)[:-1])]
        self.weights = np.zeros(len(self.vocabulary), np.int64)

    def weigh(self, having: dict[int, int], texts: int) -> None:
        """Set the terms' weights, from the number of documents having each, and of all with any term."""
        self.weights = np.array([
            math.floor(1000 * math.log((2 * texts + 2) / (2 * having.get(i, 0) + 1))) for i in range(len(self.vocabulary))], np.int64)


def counted(texts: pa.Array, vocabulary: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The number of terms in each text; then text, place in the vocabulary and count of each query term in it."""
    words, counts = word_ids(texts, PLAIN)
    at = np.minimum(np.searchsorted(vocabulary, words), len(vocabulary) - 1)
    known = np.flatnonzero(vocabulary[at] == words)
    pair, tf = np.unique(np.repeat(np.arange(len(counts)), counts)[known] * len(vocabulary) + at[known], return_counts=True)
    return counts, pair // len(vocabulary), pair % len(vocabulary), tf


class BallTree:
    """Sparse vectors (rows of ``term`` and ``value`` from ``start`` on), halved until ``LEAF_ROWS`` are left."""

    def __init__(self, start: np.ndarray, term: np.ndarray, value: np.ndarray) -> None:
        self.start, self.term, self.value = start, term, value
        self.centres: list[tuple[np.ndarray, np.ndarray]] = []
        self.radii: list[float] = []
        self.below: list[tuple[int, int] | None] = []
        self.leaves: dict[int, tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]] = {}
        self.add(np.arange(len(start) - 1))

    def add(self, rows: np.ndarray) -> int:
        """Put ``rows`` into a node, with all nodes below it, and return its number."""
        size = np.diff(self.start)[rows]
        begin = np.cumsum(size) - size
        at = np.repeat(self.start[rows] - begin, size) + np.arange(size.sum())
        terms, place = np.unique(self.term[at], return_inverse=True)
        value = self.value[at].astype(float)
        norm = np.add.reduceat(value * value, begin)
        apart = lambda v: norm + v @ v - 2 * np.add.reduceat(value * v[place], begin)
        centre = np.bincount(place, value) / len(rows)
        away = apart(centre)
        node = len(self.radii)
        self.centres.append((terms, centre))
        # The differences above may lose so much in rounding.
        self.radii.append(math.sqrt(max(0.0, away.max()) + 1e-9 * (norm.max() + centre @ centre)))
        self.below.append(None)
        if len(rows) <= LEAF_ROWS:
            self.leaves[node] = rows, self.term[at], self.value[at], begin
            return node

        def row(i: int) -> np.ndarray:
            part = slice(begin[i], begin[i] + size[i])
            return np.bincount(place[part], value[part], len(terms))

        one = row(int(away.argmax()))
        other = row(int(apart(one).argmax()))
        order = np.argsort(apart(one) - apart(other), kind="stable")
        half = len(rows) // 2
        self.below[node] = self.add(rows[order[:half]]), self.add(rows[order[half:]])
        return node

    def search(self, query: np.ndarray, weights: np.ndarray, ids: np.ndarray, best: tuple[np.ndarray, np.ndarray], k: int) -> tuple[np.ndarray, np.ndarray]:
        """``best`` (scores, ids) with the vectors that belong to the ``k`` best; ``query`` is 0 but at its terms."""
        length = math.sqrt(float(weights @ weights))

        def bound(node: int) -> float:
            terms, centre = self.centres[node]
            return (query[terms] @ centre + length * self.radii[node]) * (1 + 1e-9) + 1

        scores, found = best
        heap = [(-bound(0), 0)]
        while heap:
            most, node = heapq.heappop(heap)
            if len(scores) == k and -most < scores[-1]:
                break
            if self.below[node]:
                for child in self.below[node]:
                    heapq.heappush(heap, (-bound(child), child))
                continue
            rows, term, value, begin = self.leaves[node]
            exact = np.add.reduceat(query[term] * value, begin)
            fit = exact >= (scores[-1] if len(scores) == k else 1)
            if fit.any():
                scores, found = np.r_[scores, exact[fit]], np.r_[found, ids[rows[fit]]]
                order = np.lexsort([found, -scores])[:k]
                scores, found = scores[order], found[order]
        return scores, found


def statistics(docs: DataFrame, queries: Queries) -> tuple[dict[int, int], int, int]:
    """How many documents have each term of the queries, how many have any term, and the number of all their terms."""
    vocabulary = queries.vocabulary

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        having, texts, terms = np.zeros(len(vocabulary), np.int64), 0, 0
        for batch in batches:
            for start, end in runs(batch["text"]):
                counts, _, term, _ = counted(batch["text"][start:end], vocabulary)
                having += np.bincount(term, minlength=len(vocabulary))
                texts, terms = texts + int((counts > 0).sum()), terms + int(counts.sum())
        some = np.flatnonzero(having)
        yield pa.RecordBatch.from_arrays([pa.array(np.r_[some, -1, -2]), pa.array(np.r_[having[some], texts, terms])], ["term", "n"])

    found = docs.select("text").mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n")).collect()
    having = dict(map(tuple, found))
    return having, having.pop(-1, 0), having.pop(-2, 0)


def matches(docs: DataFrame, queries: Queries, k: int, kind: T.DataType) -> DataFrame:
    """Rows (query, item, id, score): the ``k`` best documents of each task for each query."""
    having, texts, terms = statistics(docs, queries)
    queries.weigh(having, texts)
    sent = docs.sparkSession.sparkContext.broadcast(queries)

    def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        asked = sent.value
        best = [(np.array([], np.int64), np.array([], np.int64)) for _ in asked.names]
        held: list[tuple[np.ndarray, ...]] = []

        def search() -> None:
            ids, sizes, term, value = map(np.concatenate, zip(*held))
            held.clear()
            tree = BallTree(np.r_[0, np.cumsum(sizes)], term, value)
            query = np.zeros(len(asked.vocabulary), np.int64)
            for i, own in enumerate(asked.terms):
                if len(own):
                    query[own] = asked.weights[own]
                    best[i] = tree.search(query, asked.weights[own], ids, best[i], k)
                    query[own] = 0

        for batch in batches:
            for start, end in runs(batch["text"]):
                counts, text, term, tf = counted(batch["text"][start:end], asked.vocabulary)
                # In Python's integers, so that no number of documents and terms is too large.
                length = np.array([50 + 50 * n * texts // terms for n in counts.tolist()] if terms else counts, np.int64)
                value = 1_000_000_000 * tf // (1000 * tf + 20 * length[text])
                full, sizes = np.unique(text, return_counts=True)
                if len(full):
                    held.append((batch["id"].to_numpy()[start:end][full], sizes, term, value))
                if sum(len(h[0]) for h in held) >= TREE_ROWS:
                    search()
        if held:
            search()
        number = np.repeat(np.arange(len(best)), [len(s) for s, _ in best])
        scores, ids = (np.concatenate(x) if x else np.array([], np.int64) for x in (list(y) for y in zip(*best)))
        yield pa.RecordBatch.from_arrays(
            [pa.array(number), pa.array([asked.names[i] for i in number.tolist()], out), pa.array(ids), pa.array(scores)], ["query", "item", "id", "score"])

    out = to_arrow_type(kind)
    schema = T.StructType([T.StructField("query", T.LongType()), T.StructField("item", kind), T.StructField("id", T.LongType()), T.StructField("score", T.LongType())])
    return docs.mapInArrow(look, schema)


def blocks(items: DataFrame) -> Iterator[Queries]:
    """The queries (item, text) in blocks of at most BLOCK_CHARS characters, or of one query."""
    block, size = [], 0
    for item, text in items.distinct().toLocalIterator():
        if block and size + len(text or "") > BLOCK_CHARS:
            yield Queries(block)
            block, size = [], 0
        block.append((item, text))
        size += len(text or "")
    if block:
        yield Queries(block)


def search(docs: DataFrame, items: DataFrame, k: int = 50, text: str = "text", doc: str = "doc_id", item: str = "item_id", item_text: str = "text") -> DataFrame:
    """Rows (item, ``rank`` from 1, doc, ``score``): the ``k`` documents with the highest scores above 0 for each item.

    Equal scores are ranked by rising document id.
    """
    rows = docs.select(F.coalesce(F.col(f"`{doc}`").cast("long"), F.lit(LAST)).alias("id"), F.col(f"`{text}`").alias("text"))
    kind = items.schema[item].dataType
    asked = [q for q in blocks(items.select(F.col(f"`{item}`").alias("item"), F.col(f"`{item_text}`").alias("text"))) if len(q.vocabulary)]
    if not asked:
        return docs.sparkSession.createDataFrame([], T.StructType([
            T.StructField(item, kind), T.StructField("rank", T.IntegerType()), T.StructField(doc, T.LongType()), T.StructField("score", T.LongType())]))
    ranked = []
    for queries in asked:
        found = matches(rows, queries, k, kind)
        # Each query's tasks are ranked in groups first, so that no task receives the best of all.
        for by in (["query", "part"], ["query"]):
            order = Window.partitionBy(*by).orderBy(F.desc("score"), "id")
            found = found.withColumn("part", F.spark_partition_id() % 64) if "part" in by else found
            found = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
        ranked.append(found.select(F.col("item").alias(item), "rank", F.nullif("id", F.lit(LAST)).alias(doc), "score"))
    return reduce(DataFrame.union, ranked)
