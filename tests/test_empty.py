"""Counts on an empty table are zeros, not NULLs."""

from __future__ import annotations

from tarmac.flights import FLIGHT_COLUMNS, FLIGHT_SCHEMA
from tarmac.operators import profile as P
from tarmac.operators import quality as Q
from tarmac.operators.explore import group_stats
from tarmac.plans import quality


def test_empty_table_counts(spark):
    empty = spark.createDataFrame([], FLIGHT_SCHEMA)
    assert P.row_count(empty).collect()[0]["rows"] == 0
    nulls = P.null_counts(empty, FLIGHT_COLUMNS).collect()[0]
    assert all(nulls[c] == 0 for c in FLIGHT_COLUMNS)
    assert P.null_profile(empty, FLIGHT_COLUMNS).count() == 0
    assert P.count_incomplete_columns(empty, FLIGHT_COLUMNS).collect()[0]["columns_with_nulls"] == 0
    report = Q.validate(empty, quality.flight_rules()).collect()
    assert len(report) == 23 and all(r["checked"] == 0 and r["observed"] == 0 for r in report)
    assert group_stats(empty, "OP_CARRIER").count() == 0
