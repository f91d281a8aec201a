"""Removing passages that an earlier document holds already.

A word goes if it lies in a window of ``WIDTH`` consecutive words that also
stands in a document with a smaller id, so the first holder of a passage keeps
it.  Windows are judged on the texts as given, not on what is left of them.

1. Each window is filed under one of its ``GRAM``-word grams, the one with the
   smallest hash, which the same window picks in any text.  Windows under a gram
   that only one document has are unique and go no further.
2. Neighbouring windows under one gram form a stretch of text.  Stretches are
   dealt out by gram, so that equal windows meet in one shard.
3. Each shard builds an FM-index of its stretches: the words before all suffixes,
   in the order of the suffixes, in a wavelet tree of packed bits.  The windows of
   the documents are looked up by backward search, and where the suffixes found
   include an earlier document's, the window is reported.

A gram in very many documents would fill one shard.  Its windows are dealt out by
their own words instead, and their lookups over several tasks; each of these gets
the earliest holder of every such window, found by an ordinary aggregate.

A NULL text has no words, and texts shorter than a window lose nothing.  Rows
without an id come after all others and rows with equal ids do not count as
earlier, so repeated rows keep what only they share.  An empty table stays empty.
Rows are tied together by their position in the table, so the input must give the
same rows in the same order each time it is read, as a stored table does.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tarmac.llm.common import WORD, release, written
from tarmac.llm.word_ids import SPACED, mixed, runs, word_ids

WIDTH = 13
GRAM = 5
#: About so many stretches form a shard, and a gram with more of them is dealt out by window.
SHARD_STRETCHES = 150_000
#: Bytes of a word's number that travel to the shards.  Stretches of one gram agree in five
#: whole words already; two other words there look alike once in 10^12 pairs.
WORD_BYTES = 5
LAST = 2**63 - 1

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def hashed(words: np.ndarray, width: int) -> np.ndarray:
    """A number for each run of ``width`` words."""
    n = max(0, len(words) - width + 1)
    value = np.zeros(n, np.uint64)
    for k in range(width):
        value = value * _MULTIPLIER + words[k : k + n]
    return mixed(value)


def stretches(words: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """All stretches of the texts: gram, text, first word (in ``words``) and number of windows."""
    owner = np.repeat(np.arange(len(counts)), counts)
    n = len(words) - WIDTH + 1
    if n <= 0:
        return tuple(np.array([], t) for t in (np.uint64, int, int, int))
    grams = hashed(words, GRAM)
    low = np.uint64(0xFFFFFFFF)
    # The upper half of the hash decides, then the place: both are the same wherever the window stands.
    ranked = grams & ~low | np.arange(len(grams), dtype=np.uint64)
    best = ranked[:n].copy()
    for k in range(1, WIDTH - GRAM + 1):
        np.minimum(best, ranked[k : k + n], out=best)
    begin = np.flatnonzero(owner[:n] == owner[WIDTH - 1 :])
    at = (best[begin] & low).astype(int)
    new = np.flatnonzero(np.r_[True, (at[1:] != at[:-1]) | (np.diff(begin) != 1)][: len(at)])
    return grams[at[new]], owner[begin[new]], begin[new], np.diff(np.r_[new, len(at)])


def signed(x: np.ndarray) -> pa.Array:
    return pa.array(x.astype(np.uint64).view(np.int64))


def several(rows: DataFrame) -> DataFrame:
    """Rows (row, grams): the grams of each document that another one has too, from rows (row, text).

    Grams that a task finds in several documents are known to be shared.  It sends
    one of these documents to the gram's group, as a sign for others, and deals out
    the rest at random, so no group has more rows than there are tasks, or nearly so.
    """
    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = np.array([], np.uint64)
        for batch in batches:
            for start, end in runs(batch["text"]):
                gram, text, _, _ = stretches(*word_ids(batch["text"][start:end], SPACED, fold=False))
                order = np.lexsort([text, gram])
                gram, text = gram[order], text[order]
                once = np.r_[True, (gram[1:] != gram[:-1]) | (text[1:] != text[:-1])][: len(gram)]
                gram, text = gram[once], text[once]
                first = np.r_[True, gram[1:] != gram[:-1]][: len(gram)]
                size = np.diff(np.r_[np.flatnonzero(first), len(gram)])
                shared, told = np.repeat(size > 1, size), np.isin(gram, known)
                row = batch["row"].to_numpy()[start:end][text]
                apart = told | shared & ~first
                known = np.union1d(known, gram[shared & first])
                yield pa.RecordBatch.from_arrays(
                    [signed(gram), pa.array(np.where(apart, row + 1, 0)), pa.array(row), pa.array(shared | told)],
                    ["gram", "apart", "row", "shared"])

    sent = rows.select("row", "text").mapInArrow(send, "gram long, apart long, row long, shared boolean")
    groups = sent.groupBy("gram", "apart").agg(F.collect_list("row").alias("rows"), F.bool_or("shared").alias("shared"))
    pairs = groups.where("shared OR size(rows) > 1").select(F.explode("rows").alias("row"), "gram")
    return written(pairs.groupBy("row").agg(F.collect_list("gram").alias("grams")), "passages")


def dealt(rows: DataFrame, grams: DataFrame, large: dict[int, int]) -> DataFrame:
    """The stretches under the shared ``grams`` of each document, from rows (row, id, text).

    ``large`` has the number of tasks for the grams that are dealt out by window.
    """
    names = np.array(sorted(large), np.int64)
    tasks = np.array([large[g] for g in names.tolist()], np.int64)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end in runs(batch["text"]):
                part = batch.slice(start, end - start)
                words, counts = word_ids(part["text"], SPACED, fold=False)
                gram, text, begin, n = stretches(words, counts)
                windows = hashed(words, WIDTH)
                wanted = np.unique(part["grams"].flatten().to_numpy().view(np.uint64))
                keep = np.isin(gram, wanted)
                gram, text, begin, n = (x[keep] for x in (gram, text, begin, n))
                pieces = np.ones(len(gram), np.int64)
                if len(names):
                    at = np.minimum(np.searchsorted(names, gram.view(np.int64)), len(names) - 1)
                    pieces = np.where(names[at] == gram.view(np.int64), tasks[at], 1)
                    times = np.where(pieces > 1, n, 1)
                    step = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
                    gram, text, begin, n, pieces = (np.repeat(x, times) for x in (gram, text, begin, n, pieces))
                    begin, n = begin + step, np.where(pieces > 1, 1, n)
                    alone = np.flatnonzero(pieces > 1)
                    gram[alone] = windows[begin[alone]]
                # Equal stretches of one text travel once, with all their places.  A stretch is known by its ends.
                content = mixed(mixed(windows[begin] + text.astype(np.uint64)) + windows[begin + n - 1])
                order = np.argsort(content, kind="stable")
                new = np.flatnonzero(np.r_[True, np.diff(content[order].view(np.int64)) != 0][: len(order)])
                place = pa.array((begin - (np.cumsum(counts) - counts)[text])[order], pa.int32())
                gram, text, begin, pieces, size = (x[order][new] for x in (gram, text, begin, pieces, n + WIDTH - 1))
                at = np.repeat(begin - (np.cumsum(size) - size), size) + np.arange(size.sum())
                body = words.view(np.uint8).reshape(-1, 8)[:, :WORD_BYTES][at].tobytes()
                offsets = np.r_[0, np.cumsum(size)] * WORD_BYTES
                row = part["row"].to_numpy()[text]
                yield pa.RecordBatch.from_arrays([
                    signed(gram), pa.array(pieces.astype(np.int32)), pa.array((row % pieces).astype(np.int32)),
                    pa.array(row), pa.array(part["id"].to_numpy()[text]),
                    pa.ListArray.from_arrays(pa.array(np.r_[new, len(order)].astype(np.int32)), place),
                    pa.Array.from_buffers(pa.binary(), len(size), [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(body)]),
                ], ["gram", "pieces", "piece", "row", "id", "at", "words"])

    return rows.select("row", "id", "text").join(grams, "row").mapInArrow(
        cut, "gram long, pieces int, piece int, row long, id long, at array<int>, words binary")


class WaveletTree:
    """Counts of a symbol before a place in a sequence; each level of the tree is a string of packed bits."""

    def __init__(self, symbols: np.ndarray, kinds: int) -> None:
        self.levels = []
        starts = np.zeros(kinds, np.int64)
        names = np.arange(kinds)
        for level in range(max(1, int(kinds - 1).bit_length()) - 1, -1, -1):
            bits = (symbols >> level & 1).astype(bool)
            packed = np.packbits(np.r_[bits, np.zeros(64 - len(bits) % 64, bool)], bitorder="little").view(np.uint64)
            before = np.r_[0, np.cumsum(np.bitwise_count(packed), dtype=np.int64)]
            self.levels.append((level, packed, before, len(bits) - int(before[-1])))
            starts = self.down(self.levels[-1], names, starts)
            symbols = np.r_[symbols[~bits], symbols[bits]]
        self.starts = starts

    @staticmethod
    def down(level: tuple, symbol: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Where the places ``at`` lie on the next level, on the side of ``symbol``."""
        shift, packed, before, zeros = level
        word = at >> 6
        ones = before[word] + np.bitwise_count(packed[word] & (np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1))
        return np.where(symbol >> shift & 1, zeros + ones, at - ones)

    def rank(self, symbol: np.ndarray, at: np.ndarray) -> np.ndarray:
        for level in self.levels:
            at = self.down(level, symbol, at)
        return at - self.starts[symbol]


class Index:
    """An FM-index of a sequence of symbols, exact for patterns of up to WIDTH symbols."""

    def __init__(self, symbols: np.ndarray, kinds: int) -> None:
        n = len(symbols)
        # Suffixes in the order of their first WIDTH symbols: each pass joins the orders of two parts.
        order, known = symbols.astype(np.int64), 1
        while known < WIDTH:
            step = min(known, WIDTH - known)
            order = np.unique(order * (n + kinds + 1) + np.r_[order[step:] + 1, np.zeros(step, np.int64)], return_inverse=True)[1]
            known += step
        self.suffixes = np.argsort(order, kind="stable")
        self.before = np.r_[0, np.cumsum(np.bincount(symbols, minlength=kinds))]
        self.tree = WaveletTree(symbols[self.suffixes - 1], kinds)

    def search(self, symbols: np.ndarray, begin: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The windows that the sequence holds more than once, and the range of suffixes that start with each.

        A window is followed from its last symbol to its first, as long as it has company.
        """
        last = symbols[begin + WIDTH - 1]
        asked, low, high = np.arange(len(begin)), self.before[last], self.before[last + 1]
        for k in range(WIDTH - 2, -1, -1):
            more = high - low > 1
            asked, low, high = asked[more], low[more], high[more]
            symbol = symbols[begin[asked] + k]
            low, high = (self.before[symbol] + self.tree.rank(symbol, x) for x in (low, high))
        more = high - low > 1
        return asked[more], low[more], high[more]


def matched(shard: pa.Table) -> pa.Table:
    """Spans (row, start, end) of the windows that an earlier document holds too."""
    shard = shard.combine_chunks()
    words, own = (shard[c].chunk(0) if shard[c].num_chunks else pa.array([], shard[c].type) for c in ("words", "id"))
    own = own.to_numpy(zero_copy_only=False)
    offsets = np.frombuffer(words.buffers()[1], np.int32)[words.offset : words.offset + len(words) + 1] // WORD_BYTES
    body = np.frombuffer(words.buffers()[2], np.uint8)[offsets[0] * WORD_BYTES : offsets[-1] * WORD_BYTES].reshape(-1, WORD_BYTES)
    sizes = np.diff(offsets)
    numbers = np.zeros((len(body), 8), np.uint8)
    numbers[:, :WORD_BYTES] = body
    numbers = numbers.view(np.uint64).ravel()
    # Copies of a stretch enter the index once, for their earliest holder.
    begin = np.cumsum(sizes) - sizes
    place = np.arange(len(numbers)) - np.repeat(begin, sizes)
    content = np.add.reduceat(mixed(numbers + mixed(place.astype(np.uint64) + np.uint64(1))), begin)
    _, one, same = np.unique(content, return_index=True, return_inverse=True)
    holder = np.full(len(one), LAST)
    np.minimum.at(holder, same, own)

    # A symbol for each word; a 0 ends each stretch.
    size = sizes[one]
    first = np.cumsum(size + 1) - size - 1
    source = np.repeat(begin[one] - (np.cumsum(size) - size), size) + np.arange(size.sum())
    kinds, codes = np.unique(numbers[source], return_inverse=True)
    symbols = np.zeros(len(codes) + len(size), np.int64)
    symbols[np.repeat(first - (np.cumsum(size) - size), size) + np.arange(len(codes))] = codes + 1
    index = Index(symbols, len(kinds) + 1)

    n = size - WIDTH + 1
    window = np.cumsum(n) - n
    earliest = np.repeat(holder, n)
    asked, low, high = index.search(symbols, np.repeat(first - window, n) + np.arange(n.sum()))
    if len(asked):
        # Ranges of different windows do not overlap, so one pass finds the earliest holder in each.
        low, at, back = np.unique(low, return_index=True, return_inverse=True)
        ranges = np.column_stack([low, high[at]]).ravel()
        earliest[asked] = np.minimum.reduceat(np.r_[np.repeat(holder, size + 1)[index.suffixes], LAST], ranges)[::2][back]

    asks = np.flatnonzero(shard["row"].is_valid().to_numpy())
    n = n[same[asks]]
    query = np.repeat(asks, n)
    step = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
    hit = earliest[window[same[query]] + step] < own[query]
    query, step = query[hit], step[hit]
    new = np.flatnonzero(np.r_[True, (query[1:] != query[:-1]) | (np.diff(step) != 1)][: len(query)])
    length = np.diff(np.r_[new, len(query)]) + WIDTH - 1
    query, step = query[new], step[new]
    places = shard["at"].combine_chunks()
    places = places.chunk(0) if isinstance(places, pa.ChunkedArray) else places
    bounds = places.offsets.to_numpy()
    times = np.diff(bounds)[query]
    which = np.repeat(bounds[query] - (np.cumsum(times) - times), times) + np.arange(times.sum())
    start = places.values.to_numpy()[which] + np.repeat(step, times)
    row = shard["row"].take(pa.array(np.repeat(query, times)))
    return pa.table({"row": row, "start": pa.array(start, pa.int32()), "end": pa.array(start + np.repeat(length, times), pa.int32())})


def spans(rows: DataFrame) -> DataFrame:
    """Rows (row, spans): the words of each document that go, from rows (row, id, text)."""
    grams = several(rows)
    total = grams.agg(F.coalesce(F.sum(F.size("grams")), F.lit(0))).first()[0]
    counts = grams.select(F.explode("grams").alias("gram")).groupBy("gram").agg(F.count(F.lit(1)).alias("n"))
    # One number for every SHARD_STRETCHES stretches at most.
    large = {g: -(-n // SHARD_STRETCHES) + 1 for g, n in counts.where(F.col("n") > SHARD_STRETCHES).collect()}
    del counts
    release(rows.sparkSession)
    parts = dealt(rows, grams, large)
    if large:
        first = parts.where("pieces > 1").groupBy("gram", "pieces", "words").agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("n"))
        first = first.where("n > 1").withColumn("piece", F.explode(F.expr("sequence(0, pieces - 1)")))
        parts = parts.unionByName(first.drop("n"), allowMissingColumns=True)
    shard = F.pmod(F.xxhash64("gram", "piece"), F.lit(total // SHARD_STRETCHES + 1))
    found = parts.withColumn("shard", shard).groupBy("shard").applyInArrow(matched, "row long, start int, end int")
    return found.groupBy("row").agg(F.collect_list(F.struct("start", "end")).alias("spans"))


def without_repeats(docs: DataFrame, text: str = "text", order: str = "doc_id") -> DataFrame:
    """``docs`` with the words that stay, joined by one space, as their text, and ``n_words`` and ``n_removed``.

    Columns with the names of the two counts are replaced; all others stay as they are.
    """
    names = [c for c in docs.columns if c not in ("n_words", "n_removed")]
    others = F.struct(F.lit(0).alias("_"), *[F.col(f"`{c}`") for c in names if c != text])
    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.coalesce(F.col(f"`{order}`").cast("long"), F.lit(LAST)).alias("id"),
                       F.col(f"`{text}`").alias("text"), others.alias("others"))
    word = re.compile(WORD)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n, removed, kept = [], [], []
            for body, gone in zip(batch["text"], batch["spans"].to_pylist()):
                words = word.findall(body.as_py() or "")
                n.append(len(words))
                if gone:
                    stay = np.ones(len(words), bool)
                    for s in gone:
                        stay[s["start"] : s["end"]] = False
                    words = [words[i] for i in np.flatnonzero(stay).tolist()]
                removed.append(n[-1] - len(words))
                kept.append(" ".join(words))
            yield pa.RecordBatch.from_arrays(
                [batch["others"], pa.array(kept, pa.string()), pa.array(n, pa.int64()), pa.array(removed, pa.int64())],
                ["others", "kept", "n_words", "n_removed"])

    found = written(spans(rows.drop("others")), "passages")
    release(docs.sparkSession)
    joined = rows.drop("id").join(found, "row", "left").select("text", "others", "spans")
    schema = T.StructType([T.StructField("others", rows.schema["others"].dataType), T.StructField("kept", T.StringType()),
                           T.StructField("n_words", T.LongType()), T.StructField("n_removed", T.LongType())])
    left = joined.mapInArrow(keep, schema)
    return left.select(*[F.col("kept").alias(c) if c == text else F.col(f"others.`{c}`") for c in names], "n_words", "n_removed")
