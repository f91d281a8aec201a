"""Approximate distinct counts and quantiles with bounded memory per group.

Sketches are built per task and merged, so the cost per group is fixed
whatever its size: HyperLogLog sketches (Apache DataSketches) for distinct
counts, Greenwald-Khanna for quantiles.  With 2^16 buckets the distinct-count
standard error is about 0.4%, so a 2% error is about five standard errors
away; small groups stay in the sketch's exact list mode.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SKETCH_LG_K = 16
QUANTILE_ACCURACY = 10000  # relative rank error about 1 / accuracy


def approx_distinct(values: Column, lg_k: int = SKETCH_LG_K) -> Column:
    """Estimated number of distinct non-NULL values."""
    return F.hll_sketch_estimate(F.hll_sketch_agg(values, lg_k)).cast("double")


def combination_key(cols: Sequence[str]) -> Column:
    """One value per combination of ``cols``: the binary of their length-prefixed texts.

    Prefixing each part with its length keeps distinct combinations distinct
    whatever characters the values contain.
    """
    parts = []
    for c in cols:
        text = F.coalesce(F.col(c).cast("string"), F.lit(""))
        marker = F.when(F.col(c).isNull(), F.lit("n")).otherwise(F.lit("v"))
        parts += [marker, F.length(text).cast("string"), F.lit(":"), text]
    return F.concat(*parts).cast("binary")


def approx_distinct_of(df: DataFrame, cols: Sequence[str], by: Sequence[str] = (),
                       name: str = "distinct", lg_k: int = SKETCH_LG_K) -> DataFrame:
    """Estimated distinct values (or combinations) of ``cols``, with exact row counts.

    NULLs in a single column are not counted; in a combination, NULL is a value.
    """
    value = F.col(cols[0]) if len(cols) == 1 else combination_key(cols)
    aggs = [F.count(F.lit(1)).alias("rows"), approx_distinct(value, lg_k).alias(name)]
    return df.groupBy(*by).agg(*aggs) if by else df.agg(*aggs)


def approx_quantiles(df: DataFrame, value: str, probs: dict[str, float], by: Sequence[str] = (),
                     accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per group: n (non-NULL values) and approximate quantiles named by ``probs``."""
    v = F.col(value).cast("double")
    names = list(probs)
    qs = F.percentile_approx(v, [probs[n] for n in names], accuracy)
    agg = df.groupBy(*by).agg(F.count(v).alias("n"), qs.alias("_q"))
    return agg.select(*by, "n", *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])
