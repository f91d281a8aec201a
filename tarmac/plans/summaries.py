"""Small tables that answer many questions: totals with every subtotal, and delay quantiles of any period.

The quantiles come from stored sketches, one for each day and carrier.  Sketches
merge without adding up their errors, so a year or any range of days is answered
from them as exactly as a day, and the flights are not read again.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.flights import LABEL
from tarmac.functions.dates import utc_date, utc_month
from tarmac.session import path_exists, work_dir
from tarmac.sources.revised_table import gathered
from tarmac.sources.staged import in_partitions, replace_rows
from tarmac.sources.tables import read_table

#: Values that a sketch keeps on its top level: its rank error is about 0.4%, and up to so many values it is exact.
SKETCH_SIZE = 800
TOTAL = "all"


def totals(flights: DataFrame) -> DataFrame:
    """Flights and delays per carrier, origin and month and for each way to leave some of them out.

    One aggregation finds the finest groups; all subtotals are sums of these.
    """
    keys = ["OP_CARRIER", "ORIGIN", "month"]
    delay = F.col(LABEL).cast("double")
    finest = flights.groupBy(
        F.upper(F.trim("OP_CARRIER")).alias("OP_CARRIER"), F.upper(F.trim("ORIGIN")).alias("ORIGIN"),
        F.date_format(utc_date("FL_DATE"), "yyyy-MM").alias("month"),
    ).agg(F.count(F.lit(1)).alias("flights"), F.count_if(F.col("CANCELLED") == 1).alias("cancelled"),
          F.count_if(delay > 0).alias("arrived_late"), F.count(delay).alias("n"), F.sum(delay).alias("delay"))
    sums = ("flights", "cancelled", "arrived_late", "n", "delay")
    cube = finest.cube(*keys).agg(*[F.grouping(k).alias(f"no_{k}") for k in keys], *[F.sum(c).alias(c) for c in sums])
    return cube.select(*[F.when(F.col(f"no_{k}") == 1, TOTAL).otherwise(F.col(k)).alias(k) for k in keys],
                       *sums[:-1], F.try_divide("delay", "n").alias("mean_delay"))


def delay_totals(spark: SparkSession, root: str) -> DataFrame:
    """Flights, cancellations and delays per carrier, origin and month, with every subtotal."""
    # An empty table has no combinations, but a cube still gives its grand total.
    return totals(read_table(spark, root, "flights")).where("flights > 0")


def add_days(spark: SparkSession, base: str, flights: DataFrame) -> None:
    """Summarise the days of ``flights`` that the summaries under ``base`` lack; days already there stay as they are."""
    table = f"{base}/delay_sketches"
    flights = flights.withColumn("day", utc_date("FL_DATE"))
    if path_exists(spark, table):
        known = spark.read.parquet(table)
        flights = flights.join(F.broadcast(known.select("day").distinct()), "day", "left_anti")
    delay = F.col(LABEL).cast("double")
    new = flights.groupBy("day", "OP_CARRIER").agg(
        F.count(delay).alias("n"), F.kll_sketch_agg_double(delay, SKETCH_SIZE).alias("sketch")).withColumn("month", utc_month(F.col("day").cast("timestamp")))
    new = new.persist()
    try:
        touched = [r[0] for r in new.select("month").distinct().collect()]

        def merged() -> DataFrame:
            if not path_exists(spark, table):
                return gathered(new, "month")
            return gathered(spark.read.parquet(table).where(in_partitions("month", touched)).unionByName(new), "month")

        if touched:
            replace_rows(spark, table, f"{base}/_staging", merged, "month")
    finally:
        new.unpersist()


def quantiles(days: DataFrame, *by: str) -> DataFrame:
    """Number of delays, median and 90th percentile per ``by`` and carrier, from summaries of days."""
    merged = days.groupBy(*by, "OP_CARRIER").agg(F.sum("n").alias("n"), F.kll_merge_agg_double(F.when(F.col("n") > 0, F.col("sketch"))).alias("sketch"))
    at = lambda p: F.when(F.col("n") > 0, F.kll_sketch_get_quantile_double("sketch", F.lit(p)))
    return merged.select(*by, "OP_CARRIER", "n", at(0.5).alias("median"), at(0.9).alias("p90"))


def quantiles_between(spark: SparkSession, base: str, first: datetime.date, last: datetime.date) -> DataFrame:
    """Quantiles per carrier for the days from ``first`` to ``last``, both included."""
    return quantiles(spark.read.parquet(f"{base}/delay_sketches").where(F.col("day").between(F.lit(first), F.lit(last))))


def period_delay_quantiles(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Median and 90th percentile of arrival delay per carrier for each month, each year and the whole table."""
    base = out or work_dir(spark, "period_delay_quantiles")
    add_days(spark, base, read_table(spark, root, "flights"))
    days = spark.read.parquet(f"{base}/delay_sketches")
    periods = F.array(F.date_format("day", "yyyy-MM"), F.date_format("day", "yyyy"), F.lit(TOTAL))
    return quantiles(days.withColumn("period", F.explode(periods)), "period")


DELAY_TOTALS_SQL = f"""
WITH coded AS (
    SELECT upper(trim(OP_CARRIER, ' ')) AS c, upper(trim(ORIGIN, ' ')) AS o, strftime(FL_DATE AT TIME ZONE 'UTC', '%Y-%m') AS m, * FROM flights
)
SELECT CASE grouping(c) WHEN 1 THEN '{TOTAL}' ELSE c END AS OP_CARRIER, CASE grouping(o) WHEN 1 THEN '{TOTAL}' ELSE o END AS ORIGIN,
       CASE grouping(m) WHEN 1 THEN '{TOTAL}' ELSE m END AS month, count(*) AS flights, count(*) FILTER (WHERE CANCELLED = 1) AS cancelled,
       count(*) FILTER (WHERE ARR_DELAY > 0) AS arrived_late, count(ARR_DELAY) AS n, avg(CAST(ARR_DELAY AS DOUBLE)) AS mean_delay
FROM coded GROUP BY CUBE (c, o, m)"""
