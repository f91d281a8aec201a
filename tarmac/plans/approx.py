"""Approximate route counts, flight numbers per carrier and delay quantiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tarmac.flights import LABEL
from tarmac.operators import approx as A
from tarmac.sources.tables import read_table


def flights(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "flights")


def approx_distinct_routes(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct (origin, destination) routes and the exact row count."""
    return A.approx_distinct_of(flights(spark, root), ["ORIGIN", "DEST"], name="routes").select("routes", "rows")


def approx_distinct_flight_numbers(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct flight numbers per carrier, with exact row counts."""
    return A.approx_distinct_of(flights(spark, root), ["OP_CARRIER_FL_NUM"], by=["OP_CARRIER"],
                                name="flight_numbers")


def approx_delay_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median and 90th percentile of arrival delay per carrier."""
    return A.approx_quantiles(flights(spark, root), LABEL, {"median": 0.5, "p90": 0.9}, by=["OP_CARRIER"])
