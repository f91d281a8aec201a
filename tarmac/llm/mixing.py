"""Mixing sources to target weights.

``targets`` gives every source a share of the total size by weight, stopped at
``most`` times what the source holds; the excess goes to the other sources by
weight.  A source's rate is its target over its size.  ``copies`` then repeats
each document floor(rate) times, plus one more copy drawn by a hash of the
document with the remaining fraction as probability.

The draws are balanced: a source's documents are laid out by their hash in
``BINS`` bins, and the cut is put between the bins where the drawn size comes
nearest to the fraction.  The cut depends on sums per source and bin, never on
single documents, so a source with a third of all rows costs as little as any.

NULL is a source of its own and comes last.  A source without words has the
target 0 and its documents are taken 0 times.  Equal rows draw alike.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarmac.llm.common import WORD, filled, stored

BINS = 4096
#: Up to so many sources, the table of their rates is sent to every task.
BROADCAST_SOURCES = 100_000


def word_count(text: str = "text") -> Column:
    return F.regexp_count(filled(text), F.lit(WORD)).cast("long")


def draw(keys: Sequence[str], seed: int) -> Column:
    """A bin from 0 to BINS - 1 for each row, the same in every run."""
    return F.pmod(F.xxhash64(F.lit(seed), *[F.col(f"`{k}`") for k in keys]), F.lit(BINS)).cast("int")


def targets(sizes: DataFrame, weights: Sequence[float] = (1, 2, 3), most: float = 3.0) -> DataFrame:
    """Rows (source, source_size) with the target and rate of each source.

    Sources take the weights in turn, in code-point order.  Sorted by how soon
    they reach their limit, the sources that stop are the first ones; what is
    left is shared by the weights of the others.  The windows hold one row per source.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.pmod(place, F.lit(len(weights))) + 1).cast("int"))
    rows = sizes.withColumn("weight", weight).withColumn("limit", F.col("source_size") * F.lit(float(most)))
    order = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    after = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    every = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    rest = F.sum("source_size").over(every) - F.coalesce(F.sum("limit").over(before), F.lit(0.0))
    rows = rows.withColumn("level", rest / F.sum("weight").over(after))
    # The level is final at the first source that does not reach its limit.
    final = F.min(F.when(F.col("limit") >= F.col("level") * F.col("weight"), F.struct(F.col("limit") / F.col("weight"), "level")))
    rows = rows.withColumn("level", final.over(every)["level"])
    target = F.least(F.col("limit"), F.coalesce(F.col("level") * F.col("weight"), F.col("limit")))
    return rows.select("source", "source_size", target.alias("target"),
                       F.coalesce(F.try_divide(target, F.col("source_size")), F.lit(0.0)).alias("rate"))


def copies(docs: DataFrame, size: Column, source: str = "source", keys: Sequence[str] = ("doc_id",),
           weights: Sequence[float] = (1, 2, 3), most: float = 3.0, seed: int = 17) -> DataFrame:
    """``docs`` with size, source_size, target, rate and ``copies``, how often the mix takes each row."""
    added = ("size", "source_size", "target", "rate", "copies")
    rows = docs.drop(*added).withColumn("size", size)
    bins = stored(rows.groupBy(F.col(f"`{source}`").alias("source"), draw(keys, seed).alias("bin")).agg(F.sum("size").alias("size")))
    rates = targets(bins.groupBy("source").agg(F.sum("size").alias("source_size")), weights, most)

    # Between two bins, the cut that draws nearest to the fraction; before the first bin it draws nothing.
    upto = F.sum("size").over(Window.partitionBy("source").orderBy("bin"))
    same = F.col("r.source").eqNullSafe(F.col("b.source"))
    wanted = F.col("source_size") * (F.col("rate") - F.floor("rate"))
    cuts = (
        bins.withColumn("upto", upto).alias("b").join(rates.alias("r"), same)
        .groupBy("r.source", "source_size", "target", "rate")
        .agg(F.min(F.struct(F.abs(F.col("upto") - wanted).alias("off"), (F.col("bin") + 1).alias("cut"))).alias("best"))
        .select(F.col("source").alias("_source"), "source_size", "target", "rate",
                F.when(F.col("best.off") < wanted, F.col("best.cut")).otherwise(0).alias("_cut"))
    )
    cuts = stored(cuts)
    if cuts.count() <= BROADCAST_SOURCES:
        cuts = F.broadcast(cuts)
    joined = rows.join(cuts, F.col(f"`{source}`").eqNullSafe(F.col("_source")), "left")
    extra = (draw(keys, seed) < F.col("_cut")).cast("int")
    return joined.withColumn("copies", F.floor("rate").cast("int") + extra).drop("_source", "_cut")


def mixed(docs: DataFrame, text: str = "text", source: str = "source", keys: Sequence[str] = ("doc_id",), **options) -> DataFrame:
    """The mix itself: every document of ``docs`` as often as it is taken, with the same columns."""
    # Under other names, so that columns called like the results survive.
    names = docs.columns
    new = {c: f"c{i}" for i, c in enumerate(names)}
    taken = copies(docs.toDF(*new.values()), word_count(new[text]), new[source], [new[k] for k in keys], **options)
    again = F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("_copy")
    return taken.where("copies > 0").select(*new.values(), again).drop("_copy").toDF(*names)
