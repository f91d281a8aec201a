"""Distributed ranks equal a single-partition row_number, across partitions and ties."""

from __future__ import annotations

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from tarmac.operators.ranking import first_k, rank_rows


def _data(spark, n, groups):
    rnd = random.Random(7)
    rows = [(f"g{rnd.randrange(groups)}", f"k{i:05d}", rnd.choice([None, 1.0, 2.0, 2.0, 3.5, rnd.random()]))
            for i in range(n)]
    return spark.createDataFrame(rows, "g string, key string, v double").repartition(5)


def test_global_rank_matches_row_number(spark):
    df = _data(spark, 2000, 3)
    order = [F.col("v").desc_nulls_last(), F.col("key").asc()]
    got = {r["key"]: r["rank"] for r in rank_rows(df, order, partitions=6).collect()}
    want = {r["key"]: r["r"] for r in df.withColumn("r", F.row_number().over(Window.orderBy(*order))).collect()}
    assert got == want


def test_rank_within_groups(spark):
    df = _data(spark, 1500, 4)
    order = [F.col("v").desc_nulls_last(), F.col("key").asc()]
    got = {r["key"]: r["rank"] for r in rank_rows(df, order, within=["g"], partitions=5).collect()}
    w = Window.partitionBy("g").orderBy(*order)
    want = {r["key"]: r["r"] for r in df.withColumn("r", F.row_number().over(w)).collect()}
    assert got == want


def test_first_k_on_fewer_rows_than_k(spark):
    df = _data(spark, 3, 1)
    assert first_k(df, [F.col("key").asc()], 10).count() == 3


def test_default_range_partitioning_matches_row_number(spark):
    df = _data(spark, 1200, 2)
    order = [F.col("v").desc_nulls_last(), F.col("key").asc()]
    got = {r["key"]: r["rank"] for r in rank_rows(df, order, within=["g"]).collect()}
    w = Window.partitionBy("g").orderBy(*order)
    want = {r["key"]: r["r"] for r in df.withColumn("r", F.row_number().over(w)).collect()}
    assert got == want
