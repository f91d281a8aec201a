"""Streams reach the batch results whatever the batch sizes, and restarts lose nothing.

Inputs are the test tables cut into several files by the test itself, so that
the streams see several micro-batches.
"""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tarmac.flights import FLIGHT_COLUMNS
from tarmac.plans import delays, delivery, quality, streaming
from tarmac.plans.delays import daily_summary
from tarmac.operators.explore import group_stats
from tarmac.sources.tables import stream_table
from tarmac.streaming.sinks import foreach_batch, run_available, upsert_groups

from .helpers import bag


def _same(a, b):
    """Equal multisets; doubles to nine significant digits, as sums are added in another order."""
    assert bag(a.select(*b.columns).collect()) == bag(b.collect())


def _cut(spark, src, dest, parts, order):
    df = spark.read.parquet(src)
    for i in range(parts):
        df.where(F.abs(F.xxhash64(order)) % parts == i).coalesce(1).write.mode("append").parquet(dest)


def test_line_load_resumes_without_loss_or_repeats(spark, small, scratch):
    src = f"{scratch}/lines"
    df = spark.read.parquet(f"{small}/flight_lines.parquet")
    cut = df.withColumn("b", (F.col("line_id") * 4 / (df.agg(F.max("line_id")).collect()[0][0] + 1)).cast("int"))
    table, ckpt = f"{scratch}/flights", f"{scratch}/ckpt"
    for b in range(4):
        cut.where(F.col("b") == b).drop("b").coalesce(1).write.mode("append").parquet(src)
        # Each call is a fresh start from the checkpoint, as after a stop.
        out = delivery.load_lines(spark, src, table, ckpt, max_files_per_trigger=1)
    _same(out, delivery.yearly_csv_load(spark, small))


def test_carrier_and_daily_stats_converge(spark, small, scratch):
    _cut(spark, f"{small}/flights.parquet", f"{scratch}/in", 5, "OP_CARRIER_FL_NUM")
    stream = stream_table(spark, f"{scratch}/in", max_files_per_trigger=1)

    def upsert(batch, _):
        upsert_groups(spark, f"{scratch}/carrier", f"{scratch}/stage", batch, ["OP_CARRIER"])

    stats = group_stats(stream, "OP_CARRIER", "ARR_DELAY")
    run_available(stats.writeStream.outputMode("update").foreachBatch(foreach_batch(upsert)), f"{scratch}/c1")
    _same(spark.read.parquet(f"{scratch}/carrier"), delays.carrier_delay_stats(spark, small))

    def upsert_daily(batch, _):
        upsert_groups(spark, f"{scratch}/daily", f"{scratch}/stage", batch.withColumn("year", F.year("flight_date")),
                      ["flight_date", "OP_CARRIER"], "year")

    daily = daily_summary(stream_table(spark, f"{scratch}/in", max_files_per_trigger=2))
    run_available(daily.writeStream.outputMode("update").foreachBatch(foreach_batch(upsert_daily)), f"{scratch}/c2")
    _same(spark.read.parquet(f"{scratch}/daily").drop("year"), delays.daily_carrier_delay(spark, small))


def test_registered_streams_equal_batch_jobs(spark, small):
    _same(streaming.streaming_quality_counts(spark, small),
          quality.quality_rule_report(spark, small).select("rule", "checked", "observed"))
    _same(streaming.streaming_revision_upsert(spark, small),
          spark.read.parquet(f"{small}/flights.parquet").limit(0).select(*FLIGHT_COLUMNS).unionByName(
              __import__("tarmac.plans.revisions", fromlist=["x"]).merged_flights(spark, small)))


def test_revision_stream_in_several_batches_with_restarts(spark, small, scratch):
    from tarmac.plans import revisions as RV
    base, src = f"{scratch}/table", f"{scratch}/revs"
    RV.managed_flights(spark, small, base)
    revs = spark.read.parquet(f"{small}/flight_revisions.parquet")
    top = revs.agg(F.max("revision_id")).collect()[0][0] + 1
    low = revs.agg(F.min("revision_id")).collect()[0][0]
    cut = revs.withColumn("b", ((F.col("revision_id") - low) * 3 / (top - low)).cast("int"))
    for b in range(3):
        cut.where(F.col("b") == b).drop("b").coalesce(1).write.mode("append").parquet(src)
        # A new query on the same checkpoint each time, as after a stop.
        stream = stream_table(spark, src, max_files_per_trigger=1)
        writer = stream.writeStream.foreachBatch(foreach_batch(lambda d, _: RV.apply_flight_revisions(spark, base, d)))
        run_available(writer, f"{scratch}/ckpt")
    merged = spark.read.parquet(f"{base}/flights").select(*FLIGHT_COLUMNS)
    _same(merged, RV.merged_flights(spark, small))


@pytest.mark.parametrize("job", [streaming.streaming_daily_carrier_delay, streaming.streaming_revision_upsert,
                                 streaming.streaming_carrier_delay])
def test_small_files_share_a_micro_batch(spark, small, scratch, job):
    for table in ("flights", "flight_revisions"):
        _cut(spark, f"{small}/{table}.parquet", f"{scratch}/in/{table}.parquet", 4, "OP_CARRIER_FL_NUM")
    got = job(spark, f"{scratch}/in", out=f"{scratch}/out")
    assert len([p for p in Path(scratch, "out", "_checkpoint", "commits").iterdir() if p.name.isdigit()]) == 1
    _same(got, job(spark, small))
