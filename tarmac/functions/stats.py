"""Aggregate expressions with defined results on degenerate input.

Under ANSI mode ``corr`` raises on a constant column; these forms return NULL
instead.  All are ordinary aggregate functions, so Spark computes them with
partial (map-side) aggregation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def sample_stddev(x: Column) -> Column:
    """Sample standard deviation (divisor n - 1), NULL for fewer than two values."""
    return F.stddev_samp(x)


def guarded_corr(y: Column, x: Column) -> Column:
    """Pearson correlation over rows where both are non-NULL; NULL if a variance is 0."""
    return F.try_divide(F.regr_sxy(y, x), F.sqrt(F.regr_sxx(y, x) * F.regr_syy(y, x)))


def guarded_slope(y: Column, x: Column) -> Column:
    """Least-squares slope of y on x; NULL when x has no variance."""
    return F.try_divide(F.regr_sxy(y, x), F.regr_sxx(y, x))


def guarded_intercept(y: Column, x: Column) -> Column:
    """Least-squares intercept of y on x; NULL when x has no variance."""
    slope = guarded_slope(y, x)
    return F.regr_avgy(y, x) - slope * F.regr_avgx(y, x)
