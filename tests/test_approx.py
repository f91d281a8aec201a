"""Approximate aggregates stay within their stated error."""

from __future__ import annotations

from pyspark.sql import functions as F

from tarmac.plans import approx


def test_distinct_estimates_within_two_percent(spark, medium):
    df = spark.read.parquet(f"{medium}/flights.parquet")
    exact = df.select("ORIGIN", "DEST").distinct().count()
    est = approx.approx_distinct_routes(spark, medium).collect()[0]
    assert abs(est["routes"] - exact) <= 0.02 * exact and est["rows"] == df.count()
    per = {r["OP_CARRIER"]: r["n"] for r in df.groupBy("OP_CARRIER").agg(
        F.countDistinct("OP_CARRIER_FL_NUM").alias("n")).collect()}
    for r in approx.approx_distinct_flight_numbers(spark, medium).collect():
        assert abs(r["flight_numbers"] - per[r["OP_CARRIER"]]) <= 0.02 * per[r["OP_CARRIER"]]


def test_quantiles_are_values_near_their_rank(spark, medium):
    df = spark.read.parquet(f"{medium}/flights.parquet")
    values = {r["OP_CARRIER"]: sorted(r["v"]) for r in df.where("ARR_DELAY IS NOT NULL").groupBy("OP_CARRIER")
              .agg(F.collect_list(F.col("ARR_DELAY").cast("double")).alias("v")).collect()}
    for r in approx.approx_delay_quantiles(spark, medium).collect():
        v = values.get(r["OP_CARRIER"], [])
        assert r["n"] == len(v)
        for q, p in ((r["median"], 0.5), (r["p90"], 0.9)):
            below = sum(x < q for x in v)
            upto = sum(x <= q for x in v)
            assert below - 0.01 * len(v) <= p * len(v) <= upto + 0.01 * len(v)
