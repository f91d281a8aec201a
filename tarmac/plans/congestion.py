"""Flights that meet at an airport: missed connections and queues for take-off.

Both compare each flight with the others around its own time.  Equal flights are
counted together first, and time is cut into pieces, each with what it needs of
its neighbours.  So a busy airport spreads over many tasks, and no flight meets
another that is hours or days away.

Airport codes are compared in upper case without surrounding blanks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarmac.sources.tables import read_table

_MINUTE = 60_000_000

#: Planned minutes to change flights: from, and up to but without; and the width of the bands reported.
CHANGING = (45, 180)
BAND = 15
#: Minutes that a passenger needs to change.
NEEDED = 30
#: Minutes around a departure within which others count.
AROUND = 15


def code(name: str) -> Column:
    return F.upper(F.trim(name))


def clock(name: str) -> Column:
    """A clock time hhmm on the flight's date, in microseconds."""
    t = F.col(name)
    return F.unix_micros("FL_DATE") + (F.floor(t / 100) * 60 + t % 100).cast("long") * _MINUTE


def minutes(name: str) -> Column:
    return F.round(F.col(name).cast("double") * _MINUTE).cast("long")


def connections(flights: DataFrame, needed: float = NEEDED) -> DataFrame:
    """Per airport and 15-minute band of planned changing time: connections, and those missed through delays."""
    least, most = CHANGING
    flown = flights.where("CANCELLED = 0")
    lands = clock("CRS_ARR_TIME") + F.when(F.col("CRS_ARR_TIME") < F.col("CRS_DEP_TIME"), 1440 * _MINUTE).otherwise(0)
    arrivals = flown.where("CRS_ARR_TIME IS NOT NULL AND ARR_DELAY IS NOT NULL").groupBy(
        code("DEST").alias("airport"), code("ORIGIN").alias("from"), lands.alias("lands"), minutes("ARR_DELAY").alias("late")).count()
    departures = flown.where("DEP_DELAY IS NOT NULL").groupBy(
        code("ORIGIN").alias("airport"), code("DEST").alias("to"), clock("CRS_DEP_TIME").alias("leaves"), minutes("DEP_DELAY").alias("held")).count()
    # An arrival's departures lie in two pieces at most, as a piece is as long as the span of changing times.
    piece = lambda t: F.floor(t / ((most - least) * _MINUTE))
    first = F.col("lands") + least * _MINUTE
    arrivals = arrivals.withColumn("piece", F.explode(F.array_distinct(F.array(piece(first), piece(F.col("lands") + most * _MINUTE - 1)))))
    departures = departures.withColumn("piece", piece(F.col("leaves"))).withColumnRenamed("count", "times")
    gap = F.col("leaves") - F.col("lands")
    pairs = arrivals.join(departures, ["airport", "piece"]).where((gap >= least * _MINUTE) & (gap < most * _MINUTE) & (F.col("to") != F.col("from")))
    missed = gap + F.col("held") - F.col("late") < round(needed * _MINUTE)
    n = F.col("count") * F.col("times")
    return pairs.groupBy("airport", (F.floor(gap / (BAND * _MINUTE)) * BAND).cast("int").alias("gap_from")).agg(
        F.sum(n).alias("connections"), F.sum(F.when(missed, n).otherwise(0)).alias("missed"))


def missed_connections(spark: SparkSession, root: str) -> DataFrame:
    """How many planned connections delays break, per airport and planned changing time."""
    return connections(read_table(spark, root, "flights"))


def taxi_by_traffic(flights: DataFrame, around: int = AROUND, piece_minutes: int = 1440) -> DataFrame:
    """Per airport and number of other departures around a departure: departures and their mean taxi-out."""
    left = flights.where("DEP_DELAY IS NOT NULL AND TAXI_OUT IS NOT NULL").groupBy(
        code("ORIGIN").alias("airport"), (clock("CRS_DEP_TIME") + minutes("DEP_DELAY")).alias("at")).agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.col("TAXI_OUT").cast("double")).alias("taxi"))
    # Each moment also goes to the pieces that begin or end within reach of it.
    piece = lambda t: F.floor(t / (piece_minutes * _MINUTE))
    reach = around * _MINUTE
    own = piece(F.col("at"))
    copies = left.withColumn("own", own).withColumn("piece", F.explode(F.sequence(piece(F.col("at") - reach), piece(F.col("at") + reach))))
    near = Window.partitionBy("airport", "piece").orderBy("at").rangeBetween(-reach, reach)
    counted = copies.withColumn("others", F.sum("n").over(near) - 1).where("piece = own")
    return counted.groupBy("airport", "others").agg(
        F.sum("n").alias("departures"), (F.sum("taxi") / F.sum("n")).alias("mean_taxi_out"))


def taxi_out_by_congestion(spark: SparkSession, root: str) -> DataFrame:
    """Does taxi-out take longer when many flights leave within a quarter of an hour?"""
    return taxi_by_traffic(read_table(spark, root, "flights"))


_TIMED = """
WITH timed AS (
    SELECT upper(trim(ORIGIN, ' ')) AS o, upper(trim(DEST, ' ')) AS d, CANCELLED, DEP_DELAY, ARR_DELAY, TAXI_OUT,
           epoch_us(FL_DATE) / 6e7 + CRS_DEP_TIME // 100 * 60 + CRS_DEP_TIME % 100 AS dep,
           epoch_us(FL_DATE) / 6e7 + CRS_ARR_TIME // 100 * 60 + CRS_ARR_TIME % 100
               + CASE WHEN CRS_ARR_TIME < CRS_DEP_TIME THEN 1440 ELSE 0 END AS arr
    FROM flights
)"""
MISSED_CONNECTIONS_SQL = f"""{_TIMED}
SELECT b.o AS airport, CAST(floor((b.dep - a.arr) / {BAND}) * {BAND} AS INTEGER) AS gap_from, count(*) AS connections,
       count(*) FILTER (WHERE b.dep + b.DEP_DELAY - a.arr - a.ARR_DELAY < {NEEDED}) AS missed
FROM timed a JOIN timed b ON a.d = b.o AND a.o <> b.d AND b.dep >= a.arr + {CHANGING[0]} AND b.dep < a.arr + {CHANGING[1]}
WHERE a.CANCELLED = 0 AND b.CANCELLED = 0 AND a.ARR_DELAY IS NOT NULL AND b.DEP_DELAY IS NOT NULL
GROUP BY 1, 2"""
TAXI_OUT_BY_CONGESTION_SQL = f"""{_TIMED}
, gone AS (SELECT o, dep + DEP_DELAY AS moment, TAXI_OUT FROM timed WHERE DEP_DELAY IS NOT NULL AND TAXI_OUT IS NOT NULL),
around AS (
    SELECT o, TAXI_OUT, count(*) OVER (PARTITION BY o ORDER BY moment RANGE BETWEEN {AROUND} PRECEDING AND {AROUND} FOLLOWING) - 1 AS others FROM gone
)
SELECT o AS airport, others, count(*) AS departures, avg(CAST(TAXI_OUT AS DOUBLE)) AS mean_taxi_out FROM around GROUP BY 1, 2"""
