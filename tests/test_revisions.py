"""Revisions: the latest wins by revision time, merges are idempotent, late old ones lose."""

from __future__ import annotations

import datetime

from pyspark.sql import functions as F

from tarmac.flights import FLIGHT_COLUMNS, NATURAL_KEY
from tarmac.operators import dedup as D
from tarmac.operators import revisions as R
from tarmac.operators.key_filter import may_match
from tarmac.plans import revisions
from tarmac.sources import revised_table


def test_latest_prefers_revision_time_over_arrival(spark):
    t1, t2 = datetime.datetime(2020, 1, 1), datetime.datetime(2020, 2, 1)
    rows = [(1, t2, "a", 10.0), (2, t1, "a", 20.0), (3, t1, "b", 1.0), (4, t1, "b", 2.0)]
    df = spark.createDataFrame(rows, "revision_id bigint, revised_at timestamp, k string, v double")
    got = {r["k"]: (r["revision_id"], r["v"]) for r in R.latest(df, ["k"], cols=["v"]).collect()}
    assert got == {"a": (1, 10.0), "b": (4, 2.0)}
    conflicts = R.conflicts(df, ["k"], ["k", "v"]).collect()
    assert [(r["k"], r["revisions"], r["versions"]) for r in conflicts] == [("b", 2, 2)]


def test_applying_twice_changes_nothing_and_late_old_revisions_lose(spark, small, scratch):
    base = scratch
    revisions.managed_flights(spark, small, base)
    revs = spark.read.parquet(f"{small}/flight_revisions.parquet")
    newest = R.latest(revs, NATURAL_KEY, ["revised_at", "revision_id"], FLIGHT_COLUMNS)
    # Apply the newest revisions first, then every revision (older ones arrive later).
    revisions.apply_flight_revisions(spark, base, newest.select(*revs.columns))
    expected = revisions.merged_flights(spark, small)
    once = spark.read.parquet(f"{base}/flights").select(*FLIGHT_COLUMNS)
    assert once.exceptAll(expected).count() == 0 and expected.exceptAll(once).count() == 0
    revisions.apply_flight_revisions(spark, base, revs)
    revisions.apply_flight_revisions(spark, base, revs)
    after = spark.read.parquet(f"{base}/flights").select(*FLIGHT_COLUMNS)
    assert after.exceptAll(expected).count() == 0 and expected.exceptAll(after).count() == 0


def test_duplicate_keys_separate_repeats_from_versions(spark):
    rows = [("a", 1.0), ("a", 1.0), ("b", 1.0), ("b", 2.0), ("c", None), ("c", None), ("d", 5.0)]
    df = spark.createDataFrame(rows, "k string, v double")
    got = {r["k"]: (r["rows"], r["versions"]) for r in D.duplicate_keys(df, ["k"]).collect()}
    assert got == {"a": (2, 1), "b": (2, 2), "c": (2, 1)}
    assert D.dedup(df).count() == 5


def test_merge_keeps_unrevised_repeats(spark, odd):
    merged = revisions.merged_flights(spark, odd)
    flights = spark.read.parquet(f"{odd}/flights.parquet")
    revised = spark.read.parquet(f"{odd}/flight_revisions.parquet").select(*NATURAL_KEY).distinct()
    kept = flights.join(revised, NATURAL_KEY, "left_anti")
    assert merged.count() == kept.count() + revised.count()
    assert merged.groupBy(*NATURAL_KEY).count().where(F.col("count") > 1).count() > 0


def test_unrevised_rows_of_large_files_are_not_joined(spark, small, scratch, monkeypatch):
    monkeypatch.setattr(revised_table, "SMALL_FILE", 0)
    table = revisions.managed_flights(spark, small, scratch)
    revs = revisions.revisions(spark, small)
    months = [r[0] for r in spark.read.parquet(table).select("month").distinct().collect()]
    apart, rest = revised_table.split_by_keys(spark, table, "month", months, revs, NATURAL_KEY)
    assert apart.count() > 10 * rest.count() > 0
    revisions.apply_flight_revisions(spark, scratch, revs)
    got, want = spark.read.parquet(table).select(*FLIGHT_COLUMNS), revisions.merged_flights(spark, small)
    assert got.exceptAll(want).isEmpty() and want.exceptAll(got).isEmpty()


def test_only_rows_that_may_have_a_revision_are_compared(spark):
    rows = spark.range(20000).select(F.col("id").alias("k"), F.lit(1.0).alias("v"))
    keys = spark.range(0, 40000, 100).select(F.col("id").alias("k"), F.lit(3.0).alias("v"))
    marked = may_match(rows, keys, ["k"], "may")
    assert marked.where("k % 100 = 0 AND NOT may").isEmpty() and marked.where("may").count() < 220
    assert [tuple(r) for r in R.changes(rows, keys, ["k"], ["v"]).collect()] == [("v", 200, 0, 0, 200, 2.0)]
    assert "bitmap_construct_agg" in R.changes(rows, keys, ["k"], ["v"])._jdf.queryExecution().toString()


def test_rows_are_dealt_before_they_are_compared(spark):
    rows = spark.createDataFrame([("a", 0.0), ("a", -0.0), ("a", None), ("a", None), (None, 1.0)], "k string, v float")
    distinct = D.dedup(rows, parts=300)
    plan = distinct._jdf.queryExecution().sparkPlan().toString()
    assert distinct.count() == 3
    assert "300" in plan
