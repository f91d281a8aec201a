"""Ranks over a whole DataFrame without gathering it into one task.

A window with an ORDER BY and no PARTITION BY moves every row into a single
partition.  ``rank_rows`` instead range-partitions on the sort order, sorts
each partition, and adds to each row's position in its partition the number of
rows in all earlier partitions.  The per-partition counts are one row per
partition, so only they are broadcast.  The positioned rows are checkpointed
once, so the counts and the rows agree.  Ranks are consecutive integers from 1;
the order must be total (end it with a key) for the ranks to be reproducible.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarmac.session import checkpoint_root


def rank_rows(df: DataFrame, order: Sequence[Column], rank_col: str = "rank",
              partitions: int | None = None, within: Sequence[str] = ()) -> DataFrame:
    """Add ``rank_col``: 1 for the first row in ``order``, consecutive integers.

    With ``within``, ranks restart at 1 in every group of those columns.
    """
    within = list(within)
    full_order = [F.col(c).asc() for c in within] + list(order)
    # Without an explicit count, adaptive execution sizes the range shuffle;
    # merged partitions are contiguous ranges, so the order is kept.
    ranged = df.repartitionByRange(max(1, partitions), *full_order) if partitions else \
        df.repartitionByRange(*full_order)
    spread = (
        ranged
        .sortWithinPartitions(*full_order)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_mono", F.monotonically_increasing_id())
    )
    # Position inside the partition: the low 33 bits of the monotonic id.
    spread = spread.withColumn("_inpart", F.col("_mono") - (F.col("_part").cast("bigint") * F.lit(1 << 33)))
    # Both uses below must see the same partition ids, so they are written once
    # to the checkpoint directory instead of being recomputed (adaptive
    # execution may coalesce partitions differently in each evaluation).
    checkpoint_root(df.sparkSession)
    spread = spread.checkpoint(eager=True)
    counts = spread.groupBy("_part").agg(F.count(F.lit(1)).alias("_cnt"))
    offsets = counts.select(
        "_part",
        (F.sum("_cnt").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))).alias("_off"),
    ).fillna(0, subset=["_off"])
    ranked = spread.join(F.broadcast(offsets), "_part").withColumn("_pos", F.col("_off") + F.col("_inpart"))
    if within:
        starts = ranked.groupBy(*within).agg(F.min("_pos").alias("_start"))
        ranked = ranked.join(starts, within, "inner").withColumn("_pos", F.col("_pos") - F.col("_start"))
    out = ranked.withColumn(rank_col, (F.col("_pos") + 1).cast("int"))
    return out.drop("_part", "_mono", "_inpart", "_off", "_pos", "_start")


def first_k(df: DataFrame, order: Sequence[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order`` with their rank.

    ``orderBy().limit()`` plans as a distributed top-k (a bounded heap per
    partition); only the k survivors are numbered.
    """
    top = df.orderBy(*order).limit(k)
    return top.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))
