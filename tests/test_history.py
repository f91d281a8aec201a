"""The history of flights: read as of a moment, and filled in any order."""

from __future__ import annotations

import datetime

from pyspark.sql import functions as F

from tarmac.flights import FLIGHT_COLUMNS, NATURAL_KEY
from tarmac.operators import revisions as R
from tarmac.plans import history, revisions
from tarmac.sources import revised_table


def same(a, b) -> bool:
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_the_past_is_what_the_revisions_up_to_then_gave(spark, small, scratch):
    changes = revisions.revisions(spark, small)
    history.begin_history(spark, small, scratch)
    # The later half first, so that the rest is dated between known versions; then all of them again.
    middle = changes.agg(F.percentile_approx("revision_id", 0.5)).first()[0]
    for part in (changes.where(F.col("revision_id") > middle), changes.where(F.col("revision_id") <= middle), changes):
        history.add_revisions(spark, scratch, part)
    assert same(spark.read.parquet(f"{scratch}/history").select(*FLIGHT_COLUMNS, "valid_from", "valid_to"), history.flight_version_history(spark, small))
    for moment in (datetime.datetime(2000, 1, 1), datetime.datetime(2014, 6, 1, tzinfo=datetime.UTC), datetime.datetime(2030, 1, 1)):
        known = R.latest(changes.where(F.col("revised_at") <= F.lit(moment)), NATURAL_KEY, ["revised_at", "revision_id"], FLIGHT_COLUMNS)
        want = R.merge(revisions.flights(spark, small), known, NATURAL_KEY, FLIGHT_COLUMNS)
        assert same(history.flights_as_of(spark, scratch, moment), want)


def test_flights_without_new_revisions_keep_their_versions(spark, small, scratch, monkeypatch):
    monkeypatch.setattr(revised_table, "SMALL_FILE", 0)
    changes = revisions.revisions(spark, small)
    table = history.begin_history(spark, small, scratch)
    for part in (changes.where("revision_id % 2 = 0"), changes.where("revision_id % 2 = 1")):
        history.add_revisions(spark, scratch, part)
    columns = [*FLIGHT_COLUMNS, "valid_from", "valid_to"]
    monkeypatch.undo()
    assert same(spark.read.parquet(table).select(*columns), history.flight_version_history(spark, small))
    months = [r[0] for r in spark.read.parquet(table).select("month").distinct().collect()]
    monkeypatch.setattr(revised_table, "SMALL_FILE", 0)
    apart, rest = revised_table.split_by_keys(spark, table, "month", months, changes, NATURAL_KEY)
    assert apart.count() > rest.count() > 0
