"""Row counts and missing-value profiles, each computed in one scan.

Every count here is a single global aggregate: one partial aggregate per task
and a one-row final merge, however large the table.  Only SQL NULL counts as
missing; an empty string, 0 or NaN is a value.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def row_count(df: DataFrame, name: str = "rows") -> DataFrame:
    """One row with the number of rows; 0 on an empty table."""
    return df.agg(F.count(F.lit(1)).alias(name))


def null_indicators(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Each column replaced by an int flag of the same name: 1 where NULL, else 0."""
    cols = list(cols or df.columns)
    return df.select(*[F.col(c).isNull().cast("int").alias(c) for c in cols])


def null_counts(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """One wide row: per column, the number of NULLs (0 on an empty table)."""
    cols = list(cols or df.columns)
    return df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])


def null_profile(df: DataFrame, cols: Sequence[str] | None = None, only_missing: bool = True,
                 within: Column | None = None) -> DataFrame:
    """Missing-value report: column_name, nulls and null_pct.

    The counts and the row total come from the same single aggregate; the wide
    row is then turned into one row per column.  With ``within``, NULLs are
    counted only on rows where that predicate is true while the percentage
    still divides by all rows of ``df`` (a subset's NULLs as a share of the
    whole table).
    """
    cols = list(cols or df.columns)
    scope = F.lit(True) if within is None else F.coalesce(within, F.lit(False))
    wide = df.agg(F.count(F.lit(1)).alias("__rows"),
                  *[F.count_if(scope & F.col(c).isNull()).alias(c) for c in cols])
    long = wide.select(
        F.col("__rows"),
        F.explode(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col(f"`{c}`").cast("bigint").alias("nulls")) for c in cols
        ])).alias("p"),
    ).select(
        "p.column_name",
        "p.nulls",
        (F.try_divide(F.col("p.nulls").cast("double"), F.col("__rows").cast("double")) * 100).alias("null_pct"),
    )
    return long.where(F.col("nulls") > 0) if only_missing else long


def count_incomplete_columns(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """One row: how many columns hold at least one NULL, and how many columns there are."""
    cols = list(cols or df.columns)
    profile = null_profile(df, cols, only_missing=False)
    return profile.agg(
        F.count_if(F.col("nulls") > 0).cast("int").alias("columns_with_nulls"),
        F.lit(len(cols)).cast("int").alias("columns"),
    )
