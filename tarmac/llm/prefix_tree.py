"""The tree of shared beginnings of conversations.

A node is a distinct sequence of first turns; its members are the conversations
that start with it, and the root, the empty sequence, has them all.  The tree
shows how much text a cache of common beginnings saves: in each node, every
member but one could reuse its last turn.

Totals over subtrees are summed by bands of depth.  A node sends its figures only
to its ancestors in its own band, so it becomes ``height`` rows at most.  Bands
are completed from the deepest to the root; the totals of a finished band's top
nodes go to their ancestors in the band above.  Unless it is given, the height
is the root of the greatest depth, or 8 if that is more, so neither the rows nor
the rounds grow faster than that.

A turn is known by its role and text, of which NULL counts as empty; turns of one
conversation are in order of ``turn``, then role and a hash of the text, NULL first.  Rows
without a ``conv_id`` are left out.  Sequences are told apart by 128-bit sums of
their turns' hashes, so texts travel no further than to be hashed.  No
conversations give no nodes.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarmac.llm.common import filled, stored, written

LEAST_HEIGHT = 8
NO_ENDS = hashlib.sha256(b"").hexdigest()


def steps(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Every conversation at every depth, from 0: its node, its last turn's bytes and whether it ends there."""
    text, role = filled("text"), filled("role")
    told = turns.where("conv_id IS NOT NULL").select(
        "conv_id", F.struct(F.lit(1).alias("own"), "turn", role.alias("role"), F.xxhash64(text).alias("text")).alias("at"),
        F.octet_length(text).cast("long").alias("bytes"), F.unhex(F.md5(F.concat_ws("\0", F.hex(role), text).cast("binary"))).alias("said"))
    kind = dict(told.dtypes)["at"]
    roots = conversations.where("conv_id IS NOT NULL").select(
        "conv_id", F.lit(None).cast(kind).alias("at"), F.lit(0).cast("long").alias("bytes"), F.lit(None).cast("binary").alias("said"))
    order = Window.partitionBy("conv_id").orderBy("at")
    upto = order.rowsBetween(Window.unboundedPreceding, 0)
    rows = told.union(roots).withColumn("depth", F.row_number().over(order) - 1)
    mark = lambda seed: F.when(F.col("said").isNull(), 0).otherwise(F.xxhash64(F.lit(seed), "said", "depth"))
    return rows.select(
        "conv_id", F.struct("depth", F.bit_xor(mark(1)).over(upto).alias("a"), F.bit_xor(mark(2)).over(upto).alias("b")).alias("node"),
        "bytes", F.lead("depth").over(order).isNull().alias("ends"))


def ends(rows: DataFrame) -> DataFrame:
    """For each node the SHA-256 of the conversations that end there: their ids in rising order, joined by commas.

    The ids run through the hash one by one, however many they are.
    """
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, state = None, None
        for batch in batches:
            done = []
            for here, conv in zip(batch["node"].to_pylist(), batch["conv_id"].to_pylist()):
                if here == node:
                    state.update(b",%d" % conv)
                    continue
                if node is not None:
                    done.append((node, state.hexdigest()))
                node, state = here, hashlib.sha256(b"%d" % conv)
            yield table(done, batch.schema.field("node").type)
        if node is not None:
            yield table([(node, state.hexdigest())], batch.schema.field("node").type)

    def table(done: list[tuple[dict, str]], kind: pa.DataType) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([n for n, _ in done], kind), pa.array([s for _, s in done], pa.string())], ["node", "ends_sha256"])

    last = rows.where("ends").select("node", "conv_id").repartition("node").sortWithinPartitions("node", "conv_id")
    return last.mapInArrow(digest, f"node {dict(rows.dtypes)['node']}, ends_sha256 string")


def totals(nodes: DataFrame, height: int, deepest: int) -> DataFrame:
    """Rows (node, n_children, n_leaves, saved_tokens) for the nodes with any node below them, themselves included.

    ``path`` leads to each node from the top of its band, and to a top node from the top of the band above.
    """
    done: list[DataFrame] = []
    own = nodes.select("node", "path", F.col("leaf").alias("n_leaves"), F.col("saved").alias("saved_tokens"))
    for band in range(deepest // height, -1, -1):
        inside = own.where(F.col("node.depth").between(band * height, (band + 1) * height - 1)).withColumn(
            "path", F.filter("path", lambda x: x["depth"] >= band * height))
        if done:
            tops = own.where(F.col("node.depth") == (band + 1) * height).select("node", F.slice("path", 1, height).alias("path"))
            inside = inside.union(tops.join(done[-1].select("node", "n_leaves", "saved_tokens"), "node"))
        sent = inside.select(F.explode("path").alias("to"), "node", "n_leaves", "saved_tokens")
        done.append(stored(sent.groupBy(F.col("to").alias("node")).agg(
            F.count_if(F.col("node.depth") == F.col("to.depth") + 1).alias("n_children"),
            F.sum("n_leaves").alias("n_leaves"), F.sum("saved_tokens").alias("saved_tokens"))))
    return reduce(DataFrame.union, done)


def tree(turns: DataFrame, conversations: DataFrame | None = None, height: int | None = None) -> DataFrame:
    """One row per node, known by its depth and its smallest member ``conv_id``.

    ``turns`` has conv_id, turn, role and text.  ``conversations`` lists all
    ``conv_id`` once, also those without turns; by default they come from ``turns``.
    """
    if conversations is None:
        conversations = turns.select("conv_id").distinct()
    rows = written(steps(turns, conversations), "prefix_tree")
    deepest = rows.agg(F.max("node.depth")).first()[0] or 0
    height = height or max(LEAST_HEIGHT, math.isqrt(deepest) + 1)
    back = Window.partitionBy("conv_id").orderBy("node.depth").rowsBetween(-height, 0)
    inside = F.col("node.depth") % height
    length = F.when(inside == 0, height + 1).otherwise(inside + 1)
    path = F.collect_list("node").over(back)
    rows = rows.withColumn("path", path).withColumn("path", F.slice("path", F.greatest(F.size("path") - length + 1, F.lit(1)), length))
    nodes = rows.groupBy("node").agg(
        F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs"), F.first("bytes").alias("bytes"),
        F.first("path").alias("path"), F.count_if("ends").alias("n_ends"))
    nodes = written(nodes.select(
        "node", "conv_id", "n_convs", "path", F.get("path", F.size("path") - 2).alias("parent"),
        (F.col("n_ends") == F.col("n_convs")).cast("long").alias("leaf"), ((F.col("n_convs") - 1) * F.col("bytes")).alias("saved")), "prefix_tree")
    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return (
        nodes.join(parents, "parent", "left").join(totals(nodes, height, deepest), "node").join(ends(rows), "node", "left")
        .select("conv_id", F.col("node.depth").cast("long").alias("depth"), "parent_conv_id", "n_convs", "n_children", "n_leaves",
                "saved_tokens", F.coalesce("ends_sha256", F.lit(NO_ENDS)).alias("ends_sha256"))
    )
