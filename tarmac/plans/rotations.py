"""Delay handed on from leg to leg of the same aircraft.

``aircraft_legs`` lists the legs each aircraft was scheduled to fly.  A leg that
leaves late because the aircraft came in late inherits delay, and successive
legs that do so form a chain with one root cause.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarmac.sources.tables import read_table

#: Minutes that an aircraft needs on the ground between two legs.
TURNAROUND = 30


def _micros(time: str) -> Column:
    return F.unix_micros(time)


def delay_chains(legs: DataFrame, turnaround: float = TURNAROUND) -> DataFrame:
    """One row for each chain of two or more legs.

    A leg inherits the least of three amounts, if all are above zero and it
    starts where the aircraft landed: its own departure delay, the arrival delay
    of the leg before, and how far that arrival plus the turnaround passes its
    schedule.  Of legs reported again under the same aircraft and schedule the
    last report counts; legs without a tail number or an actual time are left out.

    Rows are shuffled once, by aircraft: one aircraft flies a few legs a day, so
    its history always fits a task.
    """
    tail = F.upper(F.trim("tail_number"))
    rows = legs.select("leg_id", tail.alias("tail_number"), "origin", "dest", "sched_dep", "sched_arr", "actual_dep", "actual_arr")
    rows = rows.where(F.col("tail_number") != "")
    route = Window.partitionBy("tail_number").orderBy("sched_dep", "leg_id")
    again = F.col("sched_dep").eqNullSafe(F.lead("sched_dep").over(route))
    rows = rows.withColumn("again", again).where("NOT again AND actual_dep IS NOT NULL AND actual_arr IS NOT NULL")

    rows = rows.withColumn("late", _micros("actual_arr") - _micros("sched_arr"))
    before = F.lag(F.struct("dest", "actual_arr", "late")).over(route)
    rows = rows.withColumn("before", before)
    ready = _micros("before.actual_arr") + F.lit(int(turnaround * 60_000_000)) - _micros("sched_dep")
    amounts = [_micros("actual_dep") - _micros("sched_dep"), F.col("before.late"), ready]
    inherits = (F.col("origin") == F.col("before.dest")) & (amounts[0] > 0) & (amounts[1] > 0) & (amounts[2] > 0)
    rows = rows.withColumn("inherited", F.when(inherits, F.least(*amounts)))
    rows = rows.withColumn("chain", F.count_if(F.col("inherited").isNull()).over(route))

    first = F.min(F.struct("sched_dep", "leg_id", "origin", "late"))
    chains = rows.groupBy("tail_number", "chain").agg(
        first.alias("first"), F.max(F.struct("sched_dep", "leg_id")).alias("last"),
        F.count("inherited").alias("legs"), F.sum("inherited").alias("inherited"))
    return chains.where("legs > 0").select(
        F.col("first.leg_id").alias("first_leg_id"), F.col("last.leg_id").alias("last_leg_id"), "tail_number",
        F.col("first.origin").alias("origin"), F.col("first.sched_dep").alias("started"), "legs",
        (F.col("first.late") / 6e7).alias("root_delay"), (F.col("inherited") / 6e7).alias("inherited_minutes"))


def aircraft_delay_propagation(spark: SparkSession, root: str) -> DataFrame:
    """Chains of legs delayed by one late arrival of their aircraft: where each began, its length and minutes."""
    return delay_chains(read_table(spark, root, "aircraft_legs"))


AIRCRAFT_DELAY_PROPAGATION_SQL = f"""
WITH reported AS (
    SELECT *, upper(trim(tail_number)) AS tail FROM aircraft_legs WHERE trim(tail_number) <> ''
), flown AS (
    SELECT * FROM reported r
    WHERE leg_id = (SELECT max(leg_id) FROM reported o WHERE o.tail = r.tail AND o.sched_dep = r.sched_dep)
      AND actual_dep IS NOT NULL AND actual_arr IS NOT NULL
), minutes AS (
    SELECT *, (epoch_us(actual_arr) - epoch_us(sched_arr)) / 6e7 AS late,
           row_number() OVER (PARTITION BY tail ORDER BY sched_dep) AS place
    FROM flown
), pairs AS (
    SELECT b.*, CASE WHEN b.origin = a.dest AND a.late > 0 AND b.actual_dep > b.sched_dep
                      AND a.actual_arr + INTERVAL {TURNAROUND} MINUTE > b.sched_dep
                     THEN least((epoch_us(b.actual_dep) - epoch_us(b.sched_dep)) / 6e7, a.late,
                                (epoch_us(a.actual_arr) - epoch_us(b.sched_dep)) / 6e7 + {TURNAROUND}) END AS inherited
    FROM minutes b LEFT JOIN minutes a ON a.tail = b.tail AND a.place = b.place - 1
), chained AS (
    SELECT *, max(CASE WHEN inherited IS NULL THEN place END) OVER (PARTITION BY tail ORDER BY place) AS head FROM pairs
)
SELECT arg_min(leg_id, place) AS first_leg_id, arg_max(leg_id, place) AS last_leg_id, tail AS tail_number,
       arg_min(origin, place) AS origin, min(sched_dep) AS started, count(inherited) AS legs,
       arg_min(late, place) AS root_delay, sum(inherited) AS inherited_minutes
FROM chained GROUP BY tail, head HAVING count(*) > 1"""
