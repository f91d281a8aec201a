"""Sharding along a Hilbert curve.

Each metadata column is cut into cells of about equal row counts; a row's cells
are its coordinates in a cube, and its place on the Hilbert curve through that
cube orders the table.  Neighbours on the curve are alike in every column, so a
shard, a run of the curve, has narrow value ranges in all of them at once and a
filter on any of them skips most files.

Shards hold equal numbers of rows, at most one apart.  NULL lies in the first
cell.  Ties on the curve are ordered by ``ties``; an empty table has no shards.
Columns named like the results are replaced.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarmac.llm.common import stored

BITS = 5


def edges(df: DataFrame, name: str, cells: int) -> list:
    """Up to ``cells`` - 1 values that part the column into runs of about equal row counts.

    Texts are sorted into ranges first, of which only the last value and the count
    reach the driver.  So texts with a long common beginning are told apart too.
    """
    c = F.col(f"`{name}`")
    if df.schema[name].dataType.typeName() != "string":
        steps = [i / cells for i in range(1, cells)]
        return sorted(set(df.agg(F.percentile_approx(c.cast("double"), steps, 10_000)).first()[0] or []))
    ranges = df.select(c.alias("value")).where("value IS NOT NULL").repartitionByRange(4 * cells, "value")
    found = sorted(tuple(r) for r in ranges.groupBy(F.spark_partition_id()).agg(F.max("value"), F.count(F.lit(1))).select(F.col("max(value)"), F.col("count(1)")).collect())
    if len(found) <= cells:
        return [value for value, _ in found[:-1]]
    total, seen, out = sum(n for _, n in found), 0, []
    for value, n in found[:-1]:
        if (seen + n) * cells // total > seen * cells // total:
            out.append(value)
        seen += n
    return out


def cell(df: DataFrame, name: str, cells: int) -> Column:
    """The number of edges below the column's value; NULL lies in the first cell."""
    c = F.col(f"`{name}`")
    kind = "string" if df.schema[name].dataType.typeName() == "string" else "double"
    limits = F.array(*[F.lit(e) for e in edges(df, name, cells)]).cast(f"array<{kind}>")
    return F.when(c.isNull(), 0).otherwise(F.size(F.filter(limits, lambda e: e < c.cast(kind))))


def hilbert(cells: np.ndarray, bits: int) -> np.ndarray:
    """Places on the Hilbert curve of points with integer coordinates (one row each).

    From the highest bit down, each level undoes the turn or mirroring of the
    sub-cube that the point lies in; a Gray code then numbers the sub-cubes.
    """
    x = cells.astype(np.int64).T.copy()
    dims = len(x)
    for level in range(bits - 1, 0, -1):
        low = (1 << level) - 1
        for d in range(dims):
            inside = (x[d] >> level & 1).astype(bool)
            swap = np.where(inside, 0, (x[0] ^ x[d]) & low)
            x[0] ^= np.where(inside, low, swap)
            x[d] ^= swap
    for d in range(1, dims):
        x[d] ^= x[d - 1]
    turn = np.zeros_like(x[0])
    for level in range(bits - 1, 0, -1):
        turn ^= np.where(x[-1] >> level & 1, (1 << level) - 1, 0)
    x ^= turn
    place = np.zeros_like(x[0])
    for level in range(bits - 1, -1, -1):
        for d in range(dims):
            place = place << 1 | (x[d] >> level & 1)
    return place


def curve(df: DataFrame, by: Sequence[str], bits: int = BITS) -> Column:
    """The place of each row of ``df`` on the curve through the columns ``by``."""
    @F.pandas_udf("long")
    def place(parts: Iterator[tuple[pd.Series, ...]]) -> Iterator[pd.Series]:
        for columns in parts:
            yield pd.Series(hilbert(np.column_stack(columns), bits))

    return place(*[cell(df, c, 1 << bits) for c in by])


def sharded(df: DataFrame, by: Sequence[str], shards: int, ties: Sequence[Column]) -> DataFrame:
    """``df`` along the curve, with ``place``, ``shard`` (from 0) and ``slot`` (from 0 in each shard).

    A range shuffle sorts the rows; the counts of its partitions turn positions
    within a partition into positions in the table.  The sorted rows are stored
    first, because a second shuffle could cut the ranges elsewhere.
    """
    # The table's own columns travel in a struct, where their names clash with none of the job's.
    own = F.struct(*[F.col(f"`{c}`") for c in df.columns if c not in ("place", "shard", "slot")])
    order = ["place", *[f"tie{i}" for i in range(len(ties))]]
    rows = df.select(own.alias("row"), curve(df, by).alias("place"), *[t.alias(f"tie{i}") for i, t in enumerate(ties)])
    rows = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    rows = stored(rows.select("*", F.spark_partition_id().alias("_part"), F.monotonically_increasing_id().alias("_at")))
    parts = rows.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows"), F.min("_at").alias("_first"))
    before = F.sum("_rows").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))
    # One row for each partition of the shuffle.
    parts = parts.select("_part", "_first", F.coalesce(before, F.lit(0)).alias("_before"), F.sum("_rows").over(Window.partitionBy()).alias("_all"))
    at = F.col("_before") + F.col("_at") - F.col("_first")
    shard = F.expr(f"cast(((_at + 1) * {shards} - 1) div _all as int)")
    begin = F.expr(f"(shard * _all) div {shards}")
    return (
        rows.join(F.broadcast(parts), "_part").withColumn("_at", at)
        .withColumn("shard", shard).withColumn("slot", F.col("_at") - begin)
        .select("row.*", "place", "shard", "slot")
    )
