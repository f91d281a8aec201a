"""Jobs that maintain tables: stopped at a bad moment, or started again."""

from __future__ import annotations

import shutil
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tarmac.flights import FLIGHT_COLUMNS
from tarmac.plans import delivery, modelling, revisions, streaming
from tarmac.sources import staged
from tarmac.streaming.sinks import upsert_groups


def test_a_replayed_batch_restores_a_partition_lost_while_overwriting(spark, small, scratch, monkeypatch):
    base = f"{scratch}/maintained"
    revisions.managed_flights(spark, small, base)
    batch = revisions.revisions(spark, small)

    def stops(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as m:  # after the overwrite began, before the copy goes
        m.setattr(staged, "remove_folder", stops)
        with pytest.raises(RuntimeError):
            revisions.apply_flight_revisions(spark, base, batch)
    whole = spark.read.parquet(f"{base}/flights").groupBy("month").count().collect()
    shutil.rmtree(Path(base, "flights", "month=201305"))
    revisions.apply_flight_revisions(spark, base, batch)
    assert sorted(spark.read.parquet(f"{base}/flights").groupBy("month").count().collect()) == sorted(whole)


def test_a_copy_left_by_a_stop_never_undoes_later_revisions(spark, small, scratch, monkeypatch):
    """A merge is stopped; then it, the later half of the revisions and it again are applied."""
    base = f"{scratch}/maintained"
    revisions.managed_flights(spark, small, base)
    every = revisions.revisions(spark, small)
    middle = every.approxQuantile("revision_id", [0.5], 0.0)[0]
    early, late = every.where(F.col("revision_id") <= middle), every.where(F.col("revision_id") > middle)
    with monkeypatch.context() as m:
        m.setattr(staged, "remove_folder", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            revisions.apply_flight_revisions(spark, base, early)
    for batch in (early, late, early):
        revisions.apply_flight_revisions(spark, base, batch)
    got = spark.read.parquet(f"{base}/flights").select(*FLIGHT_COLUMNS)
    want = revisions.merged_flights(spark, small)
    assert got.exceptAll(want).isEmpty() and want.exceptAll(got).isEmpty()


def test_a_half_copied_table_is_completed(spark, small, scratch):
    table = revisions.managed_flights(spark, small, f"{scratch}/maintained")
    rows = spark.read.parquet(table).count()
    shutil.rmtree(Path(table, "month=201305"))
    Path(table, "_SUCCESS").unlink()
    revisions.managed_flights(spark, small, f"{scratch}/maintained")
    assert spark.read.parquet(table).count() == rows


def test_a_half_saved_model_is_trained_again(spark, small, monkeypatch, scratch):
    monkeypatch.setattr(modelling, "model_home", lambda *_: f"{scratch}/models")
    modelling.saved_model(spark, small)
    Path(scratch, "models", "delay_model", "_SUCCESS").unlink()
    shutil.rmtree(Path(scratch, "models", "delay_model", "stages"))
    assert len(modelling.saved_model(spark, small).stages) > 1


def test_a_replayed_batch_restores_a_lost_result_table(spark, scratch, monkeypatch):
    table, stage = f"{scratch}/result", f"{scratch}/stage"
    upsert_groups(spark, table, stage, spark.createDataFrame([("a", 1), (None, 2)], "k string, n int"), ["k"])
    new = spark.createDataFrame([(None, 5)], "k string, n int")
    with monkeypatch.context() as m:
        m.setattr(staged, "remove_folder", lambda *_: None)
        upsert_groups(spark, table, stage, new, ["k"])
    shutil.rmtree(table)
    upsert_groups(spark, table, stage, new, ["k"])
    assert {tuple(r) for r in spark.read.parquet(table).collect()} == {("a", 1), (None, 5)}


@pytest.mark.parametrize("job", [revisions.flights_revision_upsert, streaming.streaming_revision_upsert])
def test_maintained_jobs_start_twice(spark, small, scratch, job):
    first = job(spark, small, out=f"{scratch}/twice")
    rows, total = first.count(), first.agg(F.sum("ARR_DELAY")).first()
    again = job(spark, small, out=f"{scratch}/twice")
    assert (again.count(), again.agg(F.sum("ARR_DELAY")).first()) == (rows, total)


def test_strict_load_of_a_clean_delivery_has_no_quarantine(spark, small, scratch):
    lines = spark.read.parquet(f"{small}/flight_lines.parquet")
    bad = delivery.csv_load_with_quarantine(spark, small, out=f"{scratch}/all").select("line_id")
    lines.join(bad, "line_id", "left_anti").write.parquet(f"{scratch}/clean/flight_lines.parquet")
    assert delivery.csv_load_with_quarantine(spark, f"{scratch}/clean", out=f"{scratch}/load").count() == 0
