"""Jobs whose rows are a free choice: they return real rows, as many as asked."""

from __future__ import annotations

from pyspark.sql import functions as F

from tarmac.plans import delays, profile


def _sub_multiset(part, whole) -> bool:
    return part.exceptAll(whole).count() == 0


def test_zero_cause_flights_are_real_qualifying_rows(spark, odd):
    flights = spark.read.parquet(f"{odd}/flights.parquet")
    qualifying = flights.where(F.col("CARRIER_DELAY") == 0).select("OP_CARRIER_FL_NUM", "CARRIER_DELAY")
    got = delays.zero_cause_flights(spark, odd)
    assert got.count() == min(10, qualifying.count())
    assert _sub_multiset(got, qualifying)


def test_preview_rows_are_real_rows(spark, odd):
    flights = spark.read.parquet(f"{odd}/flights.parquet")
    got = profile.preview_rows(spark, odd)
    assert got.columns == flights.columns and got.count() == 10
    assert _sub_multiset(got, flights)
