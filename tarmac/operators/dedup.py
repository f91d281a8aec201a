"""Exact duplicates and natural-key conflicts.

Both operators are aggregations, not windows, so a row repeated millions of times
takes the memory of one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def dedup(df: DataFrame, cols: Sequence[str] | None = None, parts: int = 1) -> DataFrame:
    """Each distinct row once; NULL equals NULL, text compared exactly.

    The rows are dealt by content over at least ``parts`` tasks before any are
    compared: a task remembers all its distinct rows, so ``parts`` bounds its memory.
    """
    df = df.select(*(cols or df.columns))
    # Not by fractions, as 0.0 equals -0.0.
    by = [f.name for f in df.schema if f.dataType.typeName() in ("string", "timestamp", "date", "integer", "long")]
    if not by:
        return df.distinct()
    usual = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (df.repartition(parts, *by) if parts > usual else df.repartition(*by)).distinct()


def duplicate_keys(df: DataFrame, key: Sequence[str], cols: Sequence[str] | None = None,
                   min_rows: int = 2) -> DataFrame:
    """Keys held by ``min_rows`` or more rows: rows and versions (distinct contents).

    Only the keys are counted over all rows; whole rows are then compared for
    the few keys that repeat.  NULL is a key value like any other.
    """
    cols = list(cols or df.columns)
    repeated = df.groupBy(*[F.col(k).alias(f"_{k}") for k in key]).count().where(F.col("count") >= min_rows)
    df = df.join(repeated, [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in key], "left_semi")
    contents = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies"))
    per_key = contents.groupBy(*key).agg(
        F.sum("_copies").alias("rows"),
        F.count(F.lit(1)).alias("versions"),
    )
    return per_key.where(F.col("rows") >= min_rows)
