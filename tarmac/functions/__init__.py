"""Column expressions shared by the operators; all built-in, all JVM-side."""

from tarmac.functions.dates import utc_date, utc_midnight, utc_year
from tarmac.functions.keyed import keyed_uniform
from tarmac.functions.parse import parse_date, parse_float, parse_int, parse_field
from tarmac.functions.stats import (
    guarded_corr,
    guarded_intercept,
    guarded_slope,
    sample_stddev,
)

__all__ = [
    "utc_date", "utc_midnight", "utc_year", "keyed_uniform",
    "parse_date", "parse_float", "parse_int", "parse_field",
    "guarded_corr", "guarded_intercept", "guarded_slope", "sample_stddev",
]
