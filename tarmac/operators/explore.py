"""Grouped statistics, rankings and numeric exploration.

``group_stats`` is one hash aggregate: partial aggregates are combined on the
map side, so a carrier holding a third of the rows costs no more than any other.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.functions.stats import guarded_corr, guarded_intercept, guarded_slope
from tarmac.operators.ranking import first_k, rank_rows


def _cols(by: str | Sequence[str]) -> list[str]:
    return [by] if isinstance(by, str) else list(by)


def stats_aggregates(value: Column) -> list[Column]:
    """n, mean and sample deviation of a value; NULL values are ignored."""
    v = value.cast("double")
    return [
        F.count(v).alias("n"),
        F.avg(v).alias("mean"),
        F.stddev_samp(v).alias("stddev"),
    ]


def group_stats(df: DataFrame, by: str | Sequence[str], value: str = "ARR_DELAY",
                where: Column | None = None,
                extra: Mapping[str, Column] | None = None) -> DataFrame:
    """Per group of ``by``: the ``extra`` aggregates, then n, mean, stddev of ``value``.

    Every group present in the (filtered) input has a row, also one whose
    values are all NULL (n = 0, NULL mean).
    """
    if where is not None:
        df = df.where(where)
    aggs = [agg.alias(name) for name, agg in (extra or {}).items()]
    return df.groupBy(*_cols(by)).agg(*aggs, *stats_aggregates(F.col(value)))


def by_mean_desc(key: str, by: str = "mean") -> list[Column]:
    """Highest mean first, NULL means last, ties by key in code-point order."""
    return [F.col(by).desc_nulls_last(), F.col(key).asc()]


def rank_groups(stats: DataFrame, key: str, by: str = "mean", within: Sequence[str] = ()) -> DataFrame:
    """Rank every group, 1 for the highest ``by``; NULL values rank last."""
    return rank_rows(stats, by_mean_desc(key, by), within=within)


def top_k(stats: DataFrame, key: str, k: int = 10, by: str = "mean") -> DataFrame:
    """The k groups with the highest ``by`` (NULLs excluded), ranked from 1."""
    valid = stats.where(F.col(by).isNotNull())
    return first_k(valid, [F.col(by).desc(), F.col(key).asc()], k)


def bottom_k(stats: DataFrame, key: str, k: int = 10, by: str = "mean",
             include_null: bool = False) -> DataFrame:
    """The last k groups of the descending ranking, ranked from 1 for the lowest ``by``."""
    valid = stats if include_null else stats.where(F.col(by).isNotNull())
    order = [F.col(by).asc_nulls_first(), F.col(key).desc()]
    return first_k(valid, order, k)


def distinct_values(df: DataFrame, cols: str | Sequence[str]) -> DataFrame:
    """The distinct values (or combinations) of ``cols``; NULL is a value."""
    return df.select(*_cols(cols)).distinct()


def preview(df: DataFrame, n: int = 10, order_by: Sequence[str] | None = None) -> DataFrame:
    """A few rows for inspection; with ``order_by``, the first n in that order (a distributed top-n)."""
    return df.orderBy(*order_by).limit(n) if order_by else df.limit(n)


def pair_density(df: DataFrame, widths: Mapping[str, float], label: str, label_width: float,
                 by: Sequence[str] = ()) -> DataFrame:
    """Two-dimensional histograms of each feature against ``label`` (per group of ``by``).

    Every row contributes one (feature, x_bin, y_bin) cell per feature whose
    value and label are both present; one scan and one aggregation for all.
    """
    y = F.col(label).cast("double")
    cells = F.array(*[
        F.struct(
            F.lit(name).alias("feature"),
            F.floor(F.col(name).cast("double") / F.lit(float(w))).alias("x_bin"),
            F.col(name).isNotNull().alias("present"),
        )
        for name, w in widths.items()
    ])
    exploded = (
        df.where(y.isNotNull())
        .select(*by, F.floor(y / F.lit(float(label_width))).alias("y_bin"), F.explode(cells).alias("c"))
        .where(F.col("c.present"))
    )
    return exploded.groupBy(*by, F.col("c.feature").alias("feature"), F.col("c.x_bin").alias("x_bin"), "y_bin").agg(
        F.count(F.lit(1)).alias("n")
    )


def association(df: DataFrame, features: Sequence[str], label: str,
                by: Sequence[str] = ()) -> DataFrame:
    """Per feature (and per group of ``by``): n, Pearson correlation, slope, intercept.

    All features are computed in one aggregation over one scan.  Each
    statistic uses only rows where both feature and label are present.
    """
    y = F.col(label).cast("double")
    aggs = []
    for name in features:
        x = F.col(name).cast("double")
        aggs += [
            F.regr_count(y, x).alias(f"{name}__n"),
            guarded_corr(y, x).alias(f"{name}__corr"),
            guarded_slope(y, x).alias(f"{name}__slope"),
            guarded_intercept(y, x).alias(f"{name}__intercept"),
        ]
    wide = df.groupBy(*by).agg(*aggs) if by else df.agg(*aggs)
    rows = F.explode(F.array(*[
        F.struct(
            F.lit(name).alias("feature"),
            F.col(f"{name}__n").alias("n"),
            F.col(f"{name}__corr").alias("corr"),
            F.col(f"{name}__slope").alias("slope"),
            F.col(f"{name}__intercept").alias("intercept"),
        )
        for name in features
    ])).alias("a")
    return wide.select(*by, rows).select(*by, "a.*")
