"""Near-duplicate texts by order MinHash and banded alignment.

A text is the sequence of its five-word shingles; a shingle that comes again is
told from the first by its occurrence number.  Two texts are near duplicates if
an alignment, which keeps the order of both, matches at least 0.8 of the
shingles that either has.

Candidates share a sketch: each of several hash functions picks the smallest
shingles of a text, and they count in the order of the text.  Texts with equal
sketches form a group.  At a similarity of 0.8, texts share none of the 16
sketches about once in 100,000 pairs, and once in 3,500 if they have only five
shingles.

First the members of a group are aligned with one of them, the one that lies in
the largest groups, which is the least edited of many copies.  That links most
groups as a whole.  In the others, such as chains of edits and filled-in
templates, every two members that are not linked yet are compared: their common
shingles are counted, and where these suffice, the texts are aligned.  Large
groups are cut into blocks, and each two blocks are a task of their own.

Equal texts are one text from the start.  Linked texts form a class; a text
without words is alike only to equal ones.  All tables that grow with the
documents stay distributed.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from tarmac.llm.common import filled, stored
from tarmac.llm.word_ids import SPACED, mixed, runs, word_ids

WIDTH = 5
LEAST = 0.8
#: Sketches of a text, and shingles in each.
SKETCHES = (16, 3)
#: About so many texts, and bytes of text, of a group form a block.
BLOCK_TEXTS = 500
BLOCK_BYTES = 16_000_000
#: Up to so many texts in groups, their keys (16 bytes each) are sent to every task that reads the documents.
BROADCAST_KEYS = 1_000_000
#: Bits of a sketch value that hold the shingle's position.
PLACE = 28


def shingles(texts: pa.Array, width: int = WIDTH) -> tuple[np.ndarray, np.ndarray]:
    """The labelled shingles of all texts in order, and how many each text has.

    A text with fewer words than a shingle is one shingle.
    """
    words, counts = word_ids(texts, SPACED)
    if not len(words):
        return words, counts
    sizes = np.where(counts > 0, np.maximum(counts - width + 1, 1), 0)
    first = np.cumsum(counts) - counts
    owner = np.repeat(np.arange(len(counts)), sizes)
    at = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes) + first[owner]
    end = (first + counts)[owner]
    value = np.zeros(len(at), np.uint64)
    for k in range(width):
        here = np.where(at + k < end, words[np.minimum(at + k, len(words) - 1)], 0)
        value = value * np.uint64(0x9E3779B97F4A7C15) + here
    value = mixed(value)
    # Equal shingles of a text are neighbours after sorting; each gets its number among them.
    key = value ^ mixed(owner.astype(np.uint64) + np.uint64(1))
    order = np.argsort(key, kind="stable")
    new = np.r_[True, key[order][1:] != key[order][:-1]]
    if not new.all():
        begin = np.flatnonzero(new)
        number = np.arange(len(order)) - np.repeat(begin, np.diff(np.r_[begin, len(order)]))
        value[order] += number.astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93)
    return value, sizes


def sketches(texts: pa.Array, bands: int, picks: int) -> list[np.ndarray]:
    """For each text its ``bands`` sketches; none for a text without words."""
    value, sizes = shingles(texts)
    out: list[np.ndarray] = [np.array([], np.int64)] * len(sizes)
    full = np.flatnonzero(sizes)
    if not full.size:
        return out
    begin = (np.cumsum(sizes) - sizes)[full]
    place, none = np.arange(len(value), dtype=np.uint64), np.uint64(2**64 - 1)
    low = np.uint64((1 << PLACE) - 1)
    columns = []
    for band in range(bands):
        odd = mixed(np.array([2 * band + 1], np.uint64))[0] | np.uint64(1)
        hashed = value * odd
        hashed = (hashed ^ hashed >> np.uint64(29)) & ~low | place
        picked = []
        for _ in range(picks):
            least = np.minimum.reduceat(hashed, begin)
            picked.append(np.where(least == none, len(value), least & low).astype(np.int64))
            hashed[picked[-1][least != none]] = none
        sketch = np.full(len(full), band, np.uint64)
        for at in np.sort(np.column_stack(picked), axis=1).T:
            sketch = mixed(sketch + np.where(at < len(value), value[np.minimum(at, len(value) - 1)], 0).astype(np.uint64))
        columns.append(sketch.view(np.int64))
    for i, row in zip(full.tolist(), np.column_stack(columns)):
        out[i] = row
    return out


def similarity(a: np.ndarray, b: np.ndarray, least: float = LEAST) -> float:
    """Matched shingles over all shingles in the best alignment, or 0.0 if that is below ``least``.

    An alignment with enough matches has at most so many unmatched shingles,
    and never strays further from the diagonal: matches outside that band are
    left out.  As labelled shingles are unique in a text, the best alignment is
    the longest rising run of positions.
    """
    if not len(a) or not len(b):
        return 0.0
    need = least / (1 + least) * (len(a) + len(b))
    if min(len(a), len(b)) < need - 1e-9:
        return 0.0
    _, i, j = np.intersect1d(a, b, assume_unique=True, return_indices=True)
    near = np.abs(i - j) <= len(a) + len(b) - 2 * need + 1e-9
    j = j[near][np.argsort(i[near])]
    if len(j) < need - 1e-9:
        return 0.0
    if (np.diff(j) > 0).all():
        matched = len(j)
    else:
        ends: list[int] = []
        for x in j.tolist():
            k = bisect_left(ends, x)
            ends[k : k + 1] = [x]
        matched = len(ends)
    found = matched / (len(a) + len(b) - matched)
    return found if found >= least - 1e-12 else 0.0


def cut(texts: pa.Array) -> Iterator[np.ndarray]:
    """The labelled shingles of each text."""
    for start, end in runs(texts):
        value, sizes = shingles(texts[start:end])
        yield from np.split(value, np.cumsum(sizes)[:-1])


@F.pandas_udf(DoubleType())
def aligned(left: pd.Series, right: pd.Series) -> pd.Series:
    """``similarity`` of two text columns."""
    both = zip(cut(pa.array(left, pa.string())), cut(pa.array(right, pa.string())))
    return pd.Series([similarity(a, b) for a, b in both], dtype=float)


def text_key(text: str | Column = "text") -> Column:
    """What equal texts share: 128 bits of their bytes' hash."""
    return F.unhex(F.md5(filled(text)))


def groups(texts: DataFrame, bands: int, picks: int) -> DataFrame:
    """Rows (sketch, key) for the sketches that several different texts share, from rows (key, text)."""
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end in runs(batch["text"]):
                rows = sketches(batch["text"][start:end], bands, picks)
                keys = batch["key"][start:end].take(pa.array(np.repeat(np.arange(len(rows)), [len(r) for r in rows])))
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(rows), pa.int64()), keys], ["sketch", "key"])

    members = stored(texts.mapInArrow(sketch, "sketch long, key binary").distinct())
    sizes = members.groupBy("sketch").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    return stored(members.join(sizes, "sketch"))


def with_hubs(members: DataFrame) -> DataFrame:
    """Rows (sketch, key, hub): the members of each group and the one that they are to be aligned with."""
    weight = members.groupBy("key").agg(F.sum("n").alias("weight"))
    members = members.select("sketch", "key").join(weight, "key")
    hubs = members.groupBy("sketch").agg(F.max(F.struct("weight", "key"))["key"].alias("hub"))
    return stored(members.join(hubs, "sketch").where("key != hub").select("sketch", "key", "hub"))


def similar(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs (key, hub) whose texts are near duplicates."""
    left = texts.select("key", F.col("text").alias("left"))
    right = texts.select(F.col("key").alias("hub"), F.col("text").alias("right"))
    both = pairs.join(left, "key").join(right, "hub")
    return stored(both.select("key", "hub", aligned("left", "right").alias("similarity")).where("similarity > 0").select("key", "hub"))


def compared(part: pa.Table) -> pa.Table:
    """Links (key, hub) that connect all near duplicates between two blocks of a group, or within one.

    Rows with equal ``label`` are linked already.
    """
    part = part.combine_chunks()
    own, low, high = (part[c].to_numpy() for c in ("own", "low", "high"))
    texts = list(cut(part["text"].chunk(0)))
    sizes = np.array([len(t) for t in texts])
    label = np.unique(part["label"].to_numpy(), return_inverse=True)[1]
    left, right = np.flatnonzero(own == low), np.flatnonzero(own == high)
    found: list[tuple[int, int]] = []
    if len(left) and len(right):
        number = np.split(np.unique(np.concatenate(texts), return_inverse=True)[1], np.cumsum(sizes)[:-1])
        there = np.concatenate([number[j] for j in right])
        begin = np.cumsum(sizes[right]) - sizes[right]
        mark = np.zeros(sizes.sum(), np.int32)
        for i in left.tolist():
            if (label[right] == label[i]).all():
                continue
            mark[number[i]] = 1
            common = np.add.reduceat(mark[there], begin)
            mark[number[i]] = 0
            share = common / (sizes[i] + sizes[right] - common)
            near = np.flatnonzero((share >= LEAST - 1e-9) & (label[right] != label[i]))
            for j in right[near[np.argsort(-share[near])]].tolist():
                if label[i] != label[j] and similarity(texts[i], texts[j]):
                    found.append((i, j))
                    label[label == label[j]] = label[i]
    a, b = np.array(found, np.int64).reshape(-1, 2).T
    return pa.table({"key": part["key"].take(pa.array(a)), "hub": part["key"].take(pa.array(b))})


def rest(members: DataFrame, linked: DataFrame, texts: DataFrame) -> DataFrame:
    """Links (key, hub) in the groups that ``linked``, the links with their hubs, leaves in pieces."""
    label = linked.groupBy("key").agg(F.min("hub").alias("label"))
    label = texts.select("key", F.octet_length("text").alias("bytes")).join(label, "key", "left").select(
        "key", "bytes", F.xxhash64(F.coalesce("label", "key")).alias("label"))
    members = stored(members.select("sketch", "key").join(label, "key"))
    pieces = members.groupBy("sketch").agg(
        F.count(F.lit(1)).alias("n"), F.sum("bytes").alias("size"), F.bit_xor(F.xxhash64("key")).alias("same"),
        F.min("label").alias("least"), F.max("label").alias("most")).where("least < most")
    # Copies of a text share many sketches: of groups with the same members, one is enough.
    pieces = pieces.groupBy("n", "size", "same").agg(F.min("sketch").alias("sketch"))
    blocks = F.ceil(F.greatest(F.col("n") / BLOCK_TEXTS, F.col("size") / BLOCK_BYTES)).cast("int")
    dealt = members.join(pieces.select("sketch", blocks.alias("blocks")), "sketch").withColumn(
        "own", F.pmod(F.hash("key"), F.col("blocks")))
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(
        "sketch", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), "own", "key", "label")
    return stored(dealt.join(texts, "key").groupBy("sketch", "low", "high").applyInArrow(compared, "key binary, hub binary").distinct())


def links(docs: DataFrame) -> DataFrame:
    """Pairs (a, b) of keys of near-duplicate texts, from rows (key, text)."""
    members = groups(docs, *SKETCHES)
    grouped = stored(members.select("key").distinct())
    if grouped.count() <= BROADCAST_KEYS:
        grouped = F.broadcast(grouped)
    texts = stored(docs.join(grouped, "key", "left_semi").groupBy("key").agg(F.first("text").alias("text")))
    members = with_hubs(members)
    linked = similar(members.select("key", "hub").distinct(), texts)
    return linked.union(rest(members, linked, texts)).toDF("a", "b")


def unsized(df: DataFrame) -> DataFrame:
    """``df`` without the planner's estimate of its size.

    Each join multiplies the estimates, also over stored rows, so that in a long
    loop the number itself grows until it cannot be computed.
    """
    spark = df.sparkSession
    return DataFrame(spark._jsparkSession.createDataFrame(df._jdf.toJavaRDD(), df._jdf.schema()), spark)


def components(edges: DataFrame) -> DataFrame:
    """Rows (key, root): the smallest key that each linked key is connected with.

    Each pass takes the smallest root among a key's neighbours and then that
    root's own root, so that the distance covered doubles.
    """
    both = stored(edges.union(edges.select("b", "a")).distinct())
    roots = stored(both.groupBy(F.col("a").alias("key")).agg(F.least(F.first("a"), F.min("b")).alias("root")))
    while True:
        of_b = roots.select(F.col("key").alias("b"), F.col("root").alias("next"))
        near = both.join(of_b, "b").groupBy(F.col("a").alias("key")).agg(F.min("next").alias("near"))
        step = roots.join(near, "key").select("key", "root", F.least("root", "near").alias("near"))
        jump = roots.select(F.col("key").alias("near"), F.col("root").alias("far"))
        new = unsized(stored(step.join(jump, "near").select("key", F.least("near", "far").alias("new"), "root")))
        changed = not new.where("new != root").isEmpty()
        roots = new.select("key", F.col("new").alias("root"))
        if not changed:
            return roots


def classes(docs: DataFrame, text: str = "text") -> DataFrame:
    """Rows (key, root) for the texts that have near duplicates; any other text is a class of its own."""
    return components(links(docs.select(text_key(text).alias("key"), filled(text).alias("text"))))


def deduplicated(docs: DataFrame, text: str = "text", first: str = "doc_id") -> DataFrame:
    """One row of each class: of the text that gives the class its root, the row with the smallest ``first``.

    Rows that agree in both are told apart by nothing, so any one of them stays.
    """
    names = docs.columns
    rows = docs.toDF(*[f"c{i}" for i in range(len(names))])
    text, first = f"c{names.index(text)}", f"c{names.index(first)}"
    rows = rows.withColumn("key", text_key(text))
    others = classes(rows, text).where("key != root").select("key")
    kept = rows.join(others, "key", "left_anti")
    best = kept.groupBy("key", F.col(first).alias("_first")).agg(F.count(F.lit(1)).alias("_n")).groupBy("key").agg(
        F.min(F.struct(F.col("_first").isNull().alias("none"), "_first", "_n")).alias("_best"))
    best = stored(best.select("key", "_best._first", "_best._n"))
    kept = kept.join(best, "key").where(F.col(first).eqNullSafe(F.col("_first")))
    once, again = kept.where("_n = 1"), kept.where("_n > 1").dropDuplicates(["key"])
    return once.union(again).drop("key", "_first", "_n").toDF(*names)
