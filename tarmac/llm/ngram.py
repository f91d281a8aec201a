"""Scoring texts with a word-pair model held in Elias-Fano tries.

A token is predicted from the one before it.  With c for counts in the training
texts and p(w) for the word's own share, its probability is

    (c(v, w) + STRENGTH * p(w)) / (c(v) + STRENGTH)

A text ends with an end token, which also stands before its first word.  So each
token of a text is a context once and predicted once, and the denominators can
be looked up with the predicted words: everything that concerns a word w lies in
one shard of the model.  Words that the training texts lack share the weight of
the words seen once, divided by an estimate of how many such words there are.

The model grows with the corpus, so no task holds all of it.  Tokens are dealt
out by word into shards of bounded size; words too frequent for one shard are
dealt out by their context as well.  A shard's task builds its trie (words, then
the contexts seen before each) in a memory-mapped file and looks up the pairs of
all texts, training and held-out.  Sums per text are put together at the end.

A NULL text is empty and has just the end token.  Rows keep the columns named in
``keep``.  Row positions tie the parts together, so the input must give the same
rows in the same order each time it is read, as a stored table does.
"""

from __future__ import annotations

import tempfile
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.llm.common import stored
from tarmac.llm.word_ids import SPACED, mixed, runs, word_ids

END = np.uint64(0x2545F4914F6CDD1D)
STRENGTH = 2.0
SHARD_TOKENS = 2_000_000


class Sorted:
    """A rising sequence of numbers in Elias-Fano form.

    The low bits are stored as they are.  The high bits are steps in a bit
    string: a 1 for each number, a 0 for each next value of the high part.
    """

    def __init__(self, values: np.ndarray, low_bits: int) -> None:
        self.shift, self.n = np.uint64(low_bits), len(values)
        kind = {8: np.uint8, 16: np.uint16, 32: np.uint32}[low_bits]
        high = (values >> self.shift).astype(np.int64)
        self.steps = int(high[-1]) + 1 if self.n else 0
        bits = np.zeros((self.n + self.steps + 64) // 64 * 64, np.uint8)
        bits[high + np.arange(self.n)] = 1
        words = np.packbits(bits, bitorder="little").view(np.uint64)
        zeros = np.cumsum(64 - np.bitwise_count(words).astype(np.int64))
        self.low, self.bits, self.zeros = mapped(values.astype(kind)), mapped(words), mapped(np.r_[0, zeros])

    def begin(self, high: np.ndarray) -> np.ndarray:
        """How many numbers have a smaller high part: the ones before the zero that begins it."""
        k = np.maximum(high - 1, 0)
        word = np.searchsorted(self.zeros, k, "right") - 1
        left, at, body = k - self.zeros[word], np.zeros(len(k), np.int64), ~self.bits[word]
        for width in (32, 16, 8, 4, 2, 1):
            n = np.bitwise_count(body >> at.astype(np.uint64) & np.uint64((1 << width) - 1))
            beyond = left >= n
            left -= np.where(beyond, n, 0)
            at += np.where(beyond, width, 0)
        return np.where(high > 0, word * 64 + at - k, 0)

    def find(self, values: np.ndarray) -> np.ndarray:
        """The position of each value, or -1: a search for its successor among the numbers with its high part."""
        high = (values >> self.shift).astype(np.int64)
        here = high < self.steps
        low = np.where(here, self.begin(np.where(here, high, 0)), 0)
        end = np.where(here, self.begin(np.where(here, high + 1, 0)), 0)
        top = end.copy()
        wanted = values.astype(self.low.dtype)
        while (rest := np.flatnonzero(low < top)).size:
            middle = (low[rest] + top[rest]) // 2
            less = self.low[middle] < wanted[rest]
            low[rest[less]] = middle[less] + 1
            top[rest[~less]] = middle[~less]
        found = low < end
        found[found] = self.low[low[found]] == wanted[found]
        return np.where(found, low, -1)


def mapped(values: np.ndarray) -> np.ndarray:
    """The values in a memory-mapped scratch file without a name, which goes with the array."""
    if not len(values):
        return values
    with tempfile.TemporaryFile() as file:
        values.tofile(file)
        file.flush()
        return np.memmap(file, values.dtype, "r", shape=values.shape)


class Trie:
    """Words with their counts, and below each word the contexts seen before it with a quantised score."""

    def __init__(self, counts: np.ndarray, owner: np.ndarray, contexts: np.ndarray, together: np.ndarray,
                 tokens: int, rare: int, unseen: float) -> None:
        """``owner`` tells to which word each of the sorted ``contexts`` belongs; ``together`` counts the pairs."""
        share = np.where(counts > 0, counts, max(rare, 1) / unseen) / (tokens + max(rare, 1))
        self.alone = np.log10(STRENGTH * share)
        self.divisor = np.log10(counts + STRENGTH)
        self.contexts = Sorted(owner.astype(np.uint64) << np.uint64(32) | contexts, 32)
        exact = np.log10(together + STRENGTH * share[owner])
        self.least = exact.min() if len(exact) else 0.0
        self.step = max((exact.max() - self.least) / 65535, 1e-12) if len(exact) else 1.0
        self.levels = mapped(np.round((exact - self.least) / self.step).astype(np.uint16))

    def score(self, word: np.ndarray, context: np.ndarray) -> np.ndarray:
        """log10 probability of words (indexes, rising) after contexts, but for the divisor that moved to the word itself."""
        at = self.contexts.find(word.astype(np.uint64) << np.uint64(32) | context)
        seen = at >= 0
        out = self.alone[word]
        out[seen] = self.least + self.step * self.levels[at[seen]]
        return out - self.divisor[word]


def tokens_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The tokens of a column in order, with the end tokens, and the row of each."""
    words, counts = word_ids(texts, SPACED)
    row = np.repeat(np.arange(len(counts)), counts + 1)
    out = np.full(len(row), END)
    ends = np.cumsum(counts + 1) - 1
    inner = np.ones(len(row), bool)
    inner[ends] = False
    out[inner] = words
    return out, row


def word_counts(docs: DataFrame) -> DataFrame:
    """Rows (word, n) over the training texts of rows (text, train); words are their 64-bit numbers."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept: list[tuple[np.ndarray, np.ndarray]] = []

        def summed() -> tuple[np.ndarray, np.ndarray]:
            words, back = np.unique(np.concatenate([w for w, _ in kept]), return_inverse=True)
            return words, np.bincount(back, np.concatenate([n for _, n in kept])).astype(np.int64)

        def sent() -> pa.RecordBatch:
            words, n = summed()
            return pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(n)], ["word", "n"])

        for batch in batches:
            batch = batch.filter(batch["train"])
            for start, end in runs(batch["text"]):
                kept.append(np.unique(tokens_of(batch["text"][start:end])[0], return_counts=True))
                if sum(len(w) for w, _ in kept) > 1_000_000:
                    kept = [summed()]
                    if len(kept[0][0]) > 500_000:
                        yield sent()
                        kept = []
        if kept:
            yield sent()

    return docs.mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


PARTS = {"words": np.uint64, "sizes": np.uint32, "context": np.uint32, "doc": np.uint32, "n": np.uint32}
DEALT = "shard int, run long, info binary, train binary, " + ", ".join(f"{p} binary" for p in PARTS)


def packed(rows: pa.RecordBatch) -> bytes:
    """Rows as one value that travels with the parts of their run."""
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, rows.schema) as out:
        out.write_batch(rows)
    return sink.getvalue().to_pybytes()


def deal(docs: DataFrame, shards: int, hot: np.ndarray) -> DataFrame:
    """One row for each run of texts and shard, with the different (word, context, text) of both and their counts.

    They are sorted by word, and each word is stored once with the number of its
    entries.  One of a run's rows also carries the texts' own columns.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            for start, end in runs(batch["text"]):
                part = batch.slice(start, end - start)
                token, doc = tokens_of(part["text"])
                before = np.r_[END, token[:-1]]
                route = np.where(np.isin(token, hot), mixed(token ^ before), token) if len(hot) else token
                shard = (route >> np.uint64(32)) * np.uint64(shards) >> np.uint64(32)
                pair = before << np.uint64(32) | doc.astype(np.uint64)
                order = np.lexsort((pair, token, shard.astype(np.uint16) if shards < 65536 else shard))
                token, pair, shard = token[order], pair[order], shard[order]
                new = np.flatnonzero(np.r_[True, (token[1:] != token[:-1]) | (pair[1:] != pair[:-1])])
                n = np.diff(np.r_[new, len(token)])
                token, pair, shard = token[new], pair[new], shard[new]
                edges = np.flatnonzero(np.r_[True, shard[1:] != shard[:-1], True])
                train = np.packbits(part["train"].to_numpy(zero_copy_only=False)).tobytes()
                own = pa.RecordBatch.from_arrays([part["row"], pa.array(np.bincount(doc))], ["row", "n_tokens"])
                rows = []
                for k, (a, b) in enumerate(zip(edges[:-1], edges[1:])):
                    first = np.flatnonzero(np.r_[True, token[a + 1 : b] != token[a : b - 1]])
                    parts = {"words": token[a:b][first], "sizes": np.diff(np.r_[first, b - a]),
                             "context": pair[a:b] >> np.uint64(32), "doc": pair[a:b] & np.uint64(0xFFFFFFFF), "n": n[a:b]}
                    rows.append({"shard": int(shard[a]), "run": number, "train": train,
                                 "info": packed(own) if k == number % (len(edges) - 1) else None,
                                 **{c: parts[c].astype(kind).tobytes() for c, kind in PARTS.items()}})
                number += 1
                yield pa.RecordBatch.from_pylist(rows, schema)

    schema = pa.schema([("shard", pa.int32()), ("run", pa.int64()), ("info", pa.binary()), ("train", pa.binary()),
                        *[(c, pa.binary()) for c in PARTS]])
    return docs.mapInArrow(cut, DEALT)


SUMS = "run long, info binary, doc binary, known binary, base binary, score binary"


def unseen_words(once: int, twice: int) -> float:
    """Chao's estimate of how many words a sample lacks, from the numbers of words seen once and twice; 1 at least."""
    return max(once * (once - 1) / (2 * (twice + 1)), 1.0)


def looked_up(part: pa.Table, tokens: int, rare: int, unseen: float, hot: dict[int, int]) -> pa.Table:
    """Builds the trie of one shard and adds up what each run's texts have in it."""
    read = {c: [np.frombuffer(x, kind) for x in part[c].to_pylist()] for c, kind in PARTS.items()}
    n = np.concatenate(read["n"]).astype(np.int64)
    word = np.concatenate([np.repeat(w, s) for w, s in zip(read["words"], read["sizes"])])
    context = np.concatenate(read["context"])
    train = np.concatenate([np.unpackbits(np.frombuffer(t, np.uint8))[d] for t, d in zip(part["train"].to_pylist(), read["doc"])])
    order = np.lexsort((context, word))
    w, c, seen = word[order], context[order], (n * train)[order]
    new_word = np.r_[True, w[1:] != w[:-1]]
    pair = np.flatnonzero(new_word | np.r_[True, c[1:] != c[:-1]])
    words, counts = w[new_word], np.add.reduceat(seen, np.flatnonzero(new_word))
    if hot:  # their tokens lie in several shards
        counts = np.array([hot.get(x, k) for x, k in zip(words.tolist(), counts.tolist())])
    owner, together = (np.cumsum(new_word) - 1)[pair], np.add.reduceat(seen, pair)
    known = together > 0
    trie = Trie(counts, owner[known], c[pair][known], together[known], tokens, rare, unseen)
    back = np.empty(len(order), np.int64)  # from entries to pairs
    back[order] = np.repeat(np.arange(len(pair)), np.diff(np.r_[pair, len(order)]))
    value, count = trie.score(owner, c[pair])[back], counts[owner[back]]
    base = np.log10(count + 0.1)
    out: dict[str, list] = {c: [] for c in ("doc", "known", "base", "score")}
    at = 0
    for doc in read["doc"]:
        here = slice(at, at + len(doc))
        at += len(doc)
        own, row = np.unique(doc, return_inverse=True)
        out["doc"].append(own.tobytes())
        for name, x, kind in (("known", count > 0, np.uint32), ("base", base, float), ("score", value, np.float32)):
            out[name].append(np.bincount(row, x[here] * n[here]).astype(kind).tobytes())
    return pa.table({"run": part["run"], "info": part["info"], **{c: pa.array(x, pa.binary()) for c, x in out.items()}})


def put_together(parts: pa.Table) -> pa.Table:
    """The sums of one run's texts over all shards, with the texts' own columns."""
    info = next(x for x in parts["info"].to_pylist() if x is not None)
    rows = pa.ipc.open_stream(info).read_all()
    kinds = {"known": np.uint32, "base": float, "score": np.float32}
    sums = {name: np.zeros(len(rows), np.int64 if name == "known" else float) for name in kinds}
    for part in parts.select(["doc", *sums]).to_pylist():
        at = np.frombuffer(part["doc"], np.uint32)
        for name, total in sums.items():
            total[at] += np.frombuffer(part[name], kinds[name])
    return pa.table({"row": rows["row"], "n_tokens": rows["n_tokens"], **sums})


def scored(docs: DataFrame, train: Column, keep: Sequence[str], text: str = "text") -> DataFrame:
    """Rows of the columns ``keep`` with n_tokens, n_known, train_tokens, base_score and score.

    Texts with ``train`` teach the model; all are scored.  ``base_score`` is the
    log10 probability under word counts alone, each raised by 0.1.
    """
    rows = docs.select(
        F.struct(*[F.col(f"`{c}`").alias(f"k{i}") for i, c in enumerate(keep)]).alias("row"),
        F.coalesce(F.col(f"`{text}`"), F.lit("")).alias("text"), F.coalesce(train, F.lit(False)).alias("train"))
    counts = stored(word_counts(rows.select("text", "train")))
    tokens, kinds, rare, twice = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("n"), *[F.count(F.when(F.col("n") == k, 1)) for k in (1, 2)]).first()
    unseen = unseen_words(rare, twice)
    shards = max(1, -(-tokens // SHARD_TOKENS))
    # At most 4 words for each shard are that frequent.
    hot = {r.word % 2**64: r.n for r in counts.where(F.col("n") > SHARD_TOKENS // 4).collect()}
    sums = deal(rows, shards, np.array(sorted(hot), np.uint64)).groupBy("shard").applyInArrow(
        lambda part: looked_up(part, tokens, rare, unseen, hot), SUMS)
    row = rows.schema["row"].dataType.simpleString()
    sums = sums.groupBy("run").applyInArrow(put_together, f"row {row}, n_tokens long, known long, base double, score double")
    every = float(np.log10(tokens + 0.1 * (kinds + 1)))
    return sums.select(
        *[F.col(f"row.k{i}").alias(c) for i, c in enumerate(keep)], "n_tokens", F.col("known").alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"), (F.col("base") - F.col("n_tokens") * every).alias("base_score"), "score")
