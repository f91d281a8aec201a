"""Connections, taxi queues, totals, implied missing values and stored quantiles on rows worked out by hand."""

from __future__ import annotations

import datetime

import pytest
from pyspark.sql import functions as F

from tarmac.flights import FLIGHT_SCHEMA
from tarmac.plans import congestion, discovery, summaries

DAY = datetime.datetime(2013, 4, 1, tzinfo=datetime.UTC)


def flight(**known):
    row = dict(FL_DATE=DAY, OP_CARRIER="XA", OP_CARRIER_FL_NUM=1, ORIGIN="AAA", DEST="HUB", CRS_DEP_TIME=800, CRS_ARR_TIME=1000,
               DEP_DELAY=0.0, ARR_DELAY=0.0, TAXI_OUT=10.0, CANCELLED=0.0, DIVERTED=0.0, DISTANCE=100.0)
    return tuple((row | known).get(f.name) for f in FLIGHT_SCHEMA)


def test_connections_by_hand(spark):
    out = lambda time, **known: flight(**dict(ORIGIN="hub ", DEST="BBB", CRS_DEP_TIME=time, CRS_ARR_TIME=None) | known)
    rows = [
        flight(), flight(ARR_DELAY=20.0),  # both land at 10:00, one of them late
        flight(CANCELLED=1.0), flight(ARR_DELAY=None), flight(DEST="FAR"),
        out(1044), out(1045), out(1059), out(1259), out(1300),  # 44, 45, 59, 179 and 180 minutes later
        out(1045, DEST="AAA"), out(1100, DEP_DELAY=-15.0), out(1100, DEP_DELAY=None),
        # Lands after midnight, and meets a flight of the next day.
        flight(CRS_DEP_TIME=2330, CRS_ARR_TIME=10), out(100, FL_DATE=DAY + datetime.timedelta(days=1)),
    ]
    got = congestion.connections(spark.createDataFrame(rows, FLIGHT_SCHEMA)).collect()
    # From the late landing at 10:20, both departures at 10:45 are missed, also the one planned for 11:00.
    assert {(r.airport, r.gap_from): (r.connections, r.missed) for r in got} == {("HUB", 45): (5, 1), ("HUB", 60): (2, 1), ("HUB", 165): (2, 0)}


@pytest.mark.parametrize("piece", [1440, 7])
def test_traffic_counts_reach_across_pieces_of_time(spark, piece):
    moments = [0, 0, 5, 15, 16, 31, 100]
    rows = [flight(CRS_DEP_TIME=0, DEP_DELAY=float(m), TAXI_OUT=float(m)) for m in moments] + [flight(TAXI_OUT=None)]
    got = congestion.taxi_by_traffic(spark.createDataFrame(rows, FLIGHT_SCHEMA), piece_minutes=piece).collect()
    others = [sum(abs(a - b) <= 15 for b in moments) - 1 for a in moments]
    want = {n: [m for m, o in zip(moments, others) if o == n] for n in others}
    assert {r.others: (r.departures, r.mean_taxi_out) for r in got} == {n: (len(v), sum(v) / len(v)) for n, v in want.items()}


def test_totals_add_up_and_an_unused_key_is_told_from_a_code(spark):
    rows = [flight(OP_CARRIER="xa ", ARR_DELAY=10.0), flight(ARR_DELAY=20.0), flight(OP_CARRIER="ALL", ARR_DELAY=None, CANCELLED=1.0)]
    got = {(r.OP_CARRIER, r.ORIGIN, r.month): r[3:] for r in summaries.totals(spark.createDataFrame(rows, FLIGHT_SCHEMA)).collect()}
    assert got["XA", "AAA", "2013-04"] == got["XA", "all", "all"] == (2, 0, 2, 2, 15.0)
    assert got["ALL", "all", "all"] == (1, 1, 0, 0, None) and got["all", "all", "all"] == (3, 1, 2, 2, 15.0) and len(got) == 12


def test_planted_rules_are_found_with_their_support(spark):
    rows = [(None, None, i) for i in range(50)] + [(1, None, i) for i in range(50)] + [(1, 1, None)] * 50 + [(None, 1, None)] * 50
    says = {f"{c} IS NULL": F.col(c).isNull() for c in "abc"} | {"a = 1": F.coalesce(F.col("a") == 1, F.lit(False))}
    got = discovery.implications(spark.createDataFrame(rows, "a int, b int, c int"), dict(sorted(says.items())))
    # b and c are never missing together, and a is either 1 or missing: nothing implies anything.
    assert got.isEmpty()
    more = spark.createDataFrame([*rows, *[(2, None, None)] * 25], "a int, b int, c int").where("a IS NULL OR a != 1 OR b IS NOT NULL")
    found = {(r.premise, r.conclusion): (r.premise_rows, r.holds) for r in discovery.implications(more, dict(sorted(says.items()))).collect()}
    assert found == {("a = 1", "c IS NULL"): (50, 50)}


def test_days_added_later_count_and_known_days_stay(spark, scratch):
    day = lambda d, delays: [flight(FL_DATE=DAY + datetime.timedelta(days=d), ARR_DELAY=v) for v in delays]
    table = lambda rows: spark.createDataFrame(rows, FLIGHT_SCHEMA)
    summaries.add_days(spark, scratch, table(day(0, [1.0, 2.0, 3.0]) + day(40, [None])))
    summaries.add_days(spark, scratch, table(day(0, [50.0] * 9) + day(1, [10.0, 20.0, 30.0, 40.0])))
    first = DAY.date()
    ask = lambda a, b: [tuple(r) for r in summaries.quantiles_between(spark, scratch, first + datetime.timedelta(days=a), first + datetime.timedelta(days=b)).collect()]
    assert ask(0, 0) == [("XA", 3, 2.0, 3.0)] and ask(0, 1) == [("XA", 7, 10.0, 40.0)] and ask(40, 40) == [("XA", 0, None, None)]
