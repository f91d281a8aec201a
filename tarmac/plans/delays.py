"""Arrival delay by carrier, airport, route, year and day, and their rankings.

These answer the exploration questions: which carriers arrive latest on
average, over all flights and over late ones; which airports have the highest
and lowest mean delay.  Keys are compared exactly (``'H6 '`` and ``'h6'`` are
their own groups), every row counts, and NULL delays are ignored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.flights import LABEL
from tarmac.functions.dates import utc_date, utc_year
from tarmac.operators.explore import (
    bottom_k,
    distinct_values,
    group_stats,
    rank_groups,
    stats_aggregates,
    top_k,
)
from tarmac.sources.tables import read_table


def flights(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "flights")


def distinct_carriers(spark: SparkSession, root: str) -> DataFrame:
    """The carrier codes present, exactly as written."""
    return distinct_values(flights(spark, root), "OP_CARRIER")


def carrier_delay_stats(spark: SparkSession, root: str) -> DataFrame:
    """n, mean and sample deviation of arrival delay per carrier, over all flights."""
    return group_stats(flights(spark, root), "OP_CARRIER", LABEL)


def origin_delay_stats(spark: SparkSession, root: str) -> DataFrame:
    """n, mean and sample deviation of arrival delay per origin airport."""
    return group_stats(flights(spark, root), "ORIGIN", LABEL)


def dest_delay_stats(spark: SparkSession, root: str) -> DataFrame:
    """n, mean and sample deviation of arrival delay per destination airport."""
    return group_stats(flights(spark, root), "DEST", LABEL)


def carrier_delay_ranking(spark: SparkSession, root: str) -> DataFrame:
    """Which carriers arrive latest on average?  All flights, latest first."""
    return rank_groups(carrier_delay_stats(spark, root), "OP_CARRIER")


def carrier_delay_late_flights(spark: SparkSession, root: str) -> DataFrame:
    """The carrier ranking over late arrivals only."""
    stats = group_stats(flights(spark, root), "OP_CARRIER", LABEL, where=F.col(LABEL) > 0)
    return rank_groups(stats, "OP_CARRIER")


def origin_top10_delay(spark: SparkSession, root: str) -> DataFrame:
    """The 10 origins with the highest mean arrival delay."""
    return top_k(origin_delay_stats(spark, root), "ORIGIN", 10)


def origin_bottom10_delay(spark: SparkSession, root: str) -> DataFrame:
    """The 10 origins with the lowest mean arrival delay, 1 for the lowest."""
    return bottom_k(origin_delay_stats(spark, root), "ORIGIN", 10)


def dest_top10_delay(spark: SparkSession, root: str) -> DataFrame:
    """The 10 destinations with the highest mean arrival delay."""
    return top_k(dest_delay_stats(spark, root), "DEST", 10)


def dest_bottom10_delay(spark: SparkSession, root: str) -> DataFrame:
    """The 10 destinations with the lowest mean arrival delay, 1 for the lowest."""
    return bottom_k(dest_delay_stats(spark, root), "DEST", 10)


def zero_cause_flights(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """A few flights whose carrier-caused delay is recorded as exactly zero."""
    df = flights(spark, root)
    return df.where(F.col("CARRIER_DELAY") == 0).select("OP_CARRIER_FL_NUM", "CARRIER_DELAY").limit(n)


def late_arrivals(spark: SparkSession, root: str) -> DataFrame:
    """Every flight that arrived late (arrival delay above 0), all columns."""
    return flights(spark, root).where(F.col(LABEL) > 0)


def carrier_year_delay(spark: SparkSession, root: str) -> DataFrame:
    """Per carrier and UTC year: rows, cancellations and delay statistics."""
    df = flights(spark, root).withColumn("year", utc_year("FL_DATE"))
    return group_stats(df, ["year", "OP_CARRIER"], LABEL, extra={
        "rows": F.count(F.lit(1)),
        "cancelled": F.count_if(F.col("CANCELLED") == 1),
    })


def route_delay_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per directed route (origin, destination): rows and delay statistics."""
    return group_stats(flights(spark, root), ["ORIGIN", "DEST"], LABEL, extra={"rows": F.count(F.lit(1))})


def daily_summary(df: DataFrame) -> DataFrame:
    """The daily on-time summary per carrier of any flights frame."""
    dated = df.withColumn("flight_date", utc_date("FL_DATE"))
    return group_stats(dated, ["flight_date", "OP_CARRIER"], LABEL, extra={
        "rows": F.count(F.lit(1)),
        "cancelled": F.count_if(F.col("CANCELLED") == 1),
        "arrived_late": F.count_if(F.col(LABEL) > 0),
    })


def daily_carrier_delay(spark: SparkSession, root: str) -> DataFrame:
    """Daily on-time summary per carrier: rows, cancellations, late arrivals, delay statistics."""
    return daily_summary(flights(spark, root))


def exploration_stats(df: DataFrame) -> DataFrame:
    """Delay statistics per (dimension, key) for the four rankings, from one scan.

    Each row is expanded into its (dimension, key) cells, the late cell only
    for a late arrival, and one aggregation computes all groups.
    """
    late = F.col(LABEL) > 0
    cells = F.array(
        F.struct(F.lit("carrier").alias("dimension"), F.col("OP_CARRIER").alias("key"), F.lit(True).alias("keep")),
        F.struct(F.lit("carrier_late").alias("dimension"), F.col("OP_CARRIER").alias("key"),
                 F.coalesce(late, F.lit(False)).alias("keep")),
        F.struct(F.lit("origin").alias("dimension"), F.col("ORIGIN").alias("key"), F.lit(True).alias("keep")),
        F.struct(F.lit("dest").alias("dimension"), F.col("DEST").alias("key"), F.lit(True).alias("keep")),
    )
    expanded = (
        df.select(F.col(LABEL), F.explode(cells).alias("c"))
        .where(F.col("c.keep"))
        .select(F.col("c.dimension").alias("dimension"), F.col("c.key").alias("key"), LABEL)
    )
    return expanded.groupBy("dimension", "key").agg(*stats_aggregates(F.col(LABEL)))


def delay_exploration(spark: SparkSession, root: str) -> DataFrame:
    """Carrier, late-flight carrier, origin and destination rankings in one result."""
    return rank_groups(exploration_stats(flights(spark, root)), "key", within=["dimension"])


# Reference SQL, one statement per job, over views named after the tables.
_STATS = "count(ARR_DELAY) AS n, avg(CAST(ARR_DELAY AS DOUBLE)) AS mean, stddev_samp(CAST(ARR_DELAY AS DOUBLE)) AS stddev"

LATE_ARRIVALS_SQL = "SELECT * FROM flights WHERE ARR_DELAY > 0"
DISTINCT_CARRIERS_SQL = "SELECT DISTINCT OP_CARRIER FROM flights"
CARRIER_DELAY_STATS_SQL = f"SELECT OP_CARRIER, {_STATS} FROM flights GROUP BY OP_CARRIER"
ORIGIN_DELAY_STATS_SQL = f"SELECT ORIGIN, {_STATS} FROM flights GROUP BY ORIGIN"
DEST_DELAY_STATS_SQL = f"SELECT DEST, {_STATS} FROM flights GROUP BY DEST"
CARRIER_DELAY_RANKING_SQL = f"""
SELECT *, CAST(row_number() OVER (ORDER BY mean DESC NULLS LAST, OP_CARRIER) AS INTEGER) AS rank
FROM (SELECT OP_CARRIER, {_STATS} FROM flights GROUP BY OP_CARRIER)
"""
CARRIER_DELAY_LATE_FLIGHTS_SQL = f"""
SELECT *, CAST(row_number() OVER (ORDER BY mean DESC NULLS LAST, OP_CARRIER) AS INTEGER) AS rank
FROM (SELECT OP_CARRIER, {_STATS} FROM flights WHERE ARR_DELAY > 0 GROUP BY OP_CARRIER)
"""


def _top_sql(key: str, descending: bool) -> str:
    order = f"mean DESC, {key} ASC" if descending else f"mean ASC, {key} DESC"
    return f"""
SELECT * FROM (
  SELECT *, CAST(row_number() OVER (ORDER BY {order}) AS INTEGER) AS rank
  FROM (SELECT {key}, {_STATS} FROM flights GROUP BY {key}) WHERE mean IS NOT NULL
) WHERE rank <= 10
"""


ORIGIN_TOP10_DELAY_SQL = _top_sql("ORIGIN", True)
ORIGIN_BOTTOM10_DELAY_SQL = _top_sql("ORIGIN", False)
DEST_TOP10_DELAY_SQL = _top_sql("DEST", True)
DEST_BOTTOM10_DELAY_SQL = _top_sql("DEST", False)
CARRIER_YEAR_DELAY_SQL = f"""
SELECT CAST(year(FL_DATE AT TIME ZONE 'UTC') AS INTEGER) AS year, OP_CARRIER, count(*) AS rows,
       count(*) FILTER (WHERE CANCELLED = 1) AS cancelled, {_STATS}
FROM flights GROUP BY 1, 2
"""
ROUTE_DELAY_STATS_SQL = f"SELECT ORIGIN, DEST, count(*) AS rows, {_STATS} FROM flights GROUP BY ORIGIN, DEST"
DAILY_CARRIER_DELAY_SQL = f"""
SELECT CAST(FL_DATE AT TIME ZONE 'UTC' AS DATE) AS flight_date, OP_CARRIER, count(*) AS rows,
       count(*) FILTER (WHERE CANCELLED = 1) AS cancelled,
       count(*) FILTER (WHERE ARR_DELAY > 0) AS arrived_late, {_STATS}
FROM flights GROUP BY 1, 2
"""
DELAY_EXPLORATION_SQL = f"""
WITH cells AS (
  SELECT 'carrier' AS dimension, OP_CARRIER AS key, ARR_DELAY FROM flights
  UNION ALL SELECT 'carrier_late', OP_CARRIER, ARR_DELAY FROM flights WHERE ARR_DELAY > 0
  UNION ALL SELECT 'origin', ORIGIN, ARR_DELAY FROM flights
  UNION ALL SELECT 'dest', DEST, ARR_DELAY FROM flights
), stats AS (SELECT dimension, key, {_STATS} FROM cells GROUP BY dimension, key)
SELECT *, CAST(row_number() OVER (PARTITION BY dimension ORDER BY mean DESC NULLS LAST, key) AS INTEGER) AS rank
FROM stats
"""
