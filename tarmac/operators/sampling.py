"""Sampling, cohorts and splits.

Two modes.  ``bernoulli`` uses Spark's seeded sampler: fast, but which rows it
keeps depends on the partitioning.  The keyed operators draw one number per
row from a hash of its key (``keyed_uniform``), so a sample, split or fold is
the same on any cluster, after any repartitioning and on re-execution after a
lost executor; rows sharing a key stay together.  None of them shuffles.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.functions.keyed import key_columns, keyed_uniform


def bernoulli(df: DataFrame, fraction: float, seed: int) -> DataFrame:
    """Each row kept independently with probability ``fraction``, without replacement."""
    return df.sample(withReplacement=False, fraction=fraction, seed=seed)


def draw(df: DataFrame, purpose: str, seed: int, keys: Sequence[str]) -> Column:
    """The keyed uniform draw of each row of ``df``."""
    return keyed_uniform(purpose, seed, key_columns(df.schema, keys))


def keyed_sample(df: DataFrame, fraction: float, seed: int, keys: Sequence[str],
                 purpose: str = "sample") -> DataFrame:
    """Rows whose keyed draw is below ``fraction``."""
    return df.where(draw(df, purpose, seed, keys) < F.lit(fraction))


def multi_sample(df: DataFrame, cols: Sequence[str], seeds: Sequence[int], fraction: float,
                 keys: Sequence[str], purpose: str = "sample") -> DataFrame:
    """Several keyed samples in one scan: ``seed`` plus ``cols`` for each kept (row, seed).

    Each row computes its draw for every seed and is emitted once per seed
    that keeps it, so samples of different seeds may overlap.
    """
    keyed = key_columns(df.schema, keys)
    hits = F.filter(
        F.array(*[F.struct(F.lit(s).cast("int").alias("seed"), keyed_uniform(purpose, s, keyed).alias("u"))
                  for s in seeds]),
        lambda h: h["u"] < F.lit(fraction),
    )
    return df.select(*cols, F.explode(hits).alias("h")).select(F.col("h.seed").alias("seed"), *cols)


def drop_columns(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Remove columns, for example those unknown at prediction time."""
    return df.drop(*cols)


def cohort(df: DataFrame, drop: Sequence[str], keep_where: Column, add: Mapping[str, Column] | None = None) -> DataFrame:
    """Drop columns, add derived ones, keep rows where ``keep_where`` is true (NULL is not)."""
    out = df
    for name, expr in (add or {}).items():
        out = out.withColumn(name, expr)
    return out.where(keep_where).drop(*drop)


def keyed_split(df: DataFrame, train_fraction: float, seed: int, keys: Sequence[str],
                purpose: str = "split", col: str = "split") -> DataFrame:
    """Label each row 'train' (draw below ``train_fraction``) or 'test'; disjoint and exhaustive."""
    u = draw(df, purpose, seed, keys)
    return df.withColumn(col, F.when(u < F.lit(train_fraction), F.lit("train")).otherwise(F.lit("test")))


def random_split(df: DataFrame, weights: Sequence[float], seed: int) -> list[DataFrame]:
    """Spark's seeded random split; which rows land where depends on the partitioning."""
    return df.randomSplit(list(weights), seed)


def split_sizes(frames: Mapping[str, DataFrame], col: str = "split") -> DataFrame:
    """Row counts of named frames; a frame with no rows reports 0.

    The frames are tagged, unioned and counted in one aggregation; names with
    no rows are filled in by an outer join with the (small, fixed) list of names.
    """
    items = list(frames.items())
    tagged = None
    for name, frame in items:
        t = frame.select(F.lit(name).alias(col))
        tagged = t if tagged is None else tagged.unionByName(t)
    counts = tagged.groupBy(col).agg(F.count(F.lit(1)).alias("rows"))
    names = tagged.sparkSession.createDataFrame([(n,) for n, _ in items], f"{col} string")
    return F.broadcast(names).join(counts, col, "left").select(col, F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"))
