"""Counts and missing-value reports of the flights table, and the take-off cohort."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.flights import FLIGHT_COLUMNS, LEAKAGE_COLUMNS
from tarmac.functions.dates import utc_year
from tarmac.operators import profile as P
from tarmac.operators.explore import preview
from tarmac.operators.sampling import cohort, drop_columns
from tarmac.sources.tables import read_table


def flights(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "flights")


def cohort_predicate() -> Column:
    """Flights that took off and landed normally, with a scheduled arrival and both delays."""
    return (
        (F.col("CANCELLED") == 0) & (F.col("DIVERTED") == 0)
        & F.col("CRS_ARR_TIME").isNotNull() & F.col("ARR_DELAY").isNotNull() & F.col("DEP_DELAY").isNotNull()
    )


def takeoff_cohort_of(df: DataFrame) -> DataFrame:
    """The modelling cohort: columns known at take-off plus year, normal flights only."""
    return cohort(df, LEAKAGE_COLUMNS, cohort_predicate(), add={"year": utc_year("FL_DATE")})


def takeoff_cohort(spark: SparkSession, root: str) -> DataFrame:
    """Flights that took off and landed normally, with the columns known at take-off plus year."""
    return takeoff_cohort_of(flights(spark, root))


def row_count(spark: SparkSession, root: str) -> DataFrame:
    """Number of flights rows, repeats included."""
    return P.row_count(flights(spark, root))


def flight_outcome_counts(spark: SparkSession, root: str) -> DataFrame:
    """Cancelled, left late, arrived late and late at either end, in one pass."""
    flown = F.col("CANCELLED") == 0
    return flights(spark, root).agg(
        F.count(F.lit(1)).alias("rows"),
        *[F.count_if(F.coalesce(p, F.lit(False))).alias(n) for n, p in {
            "cancelled": F.col("CANCELLED") == 1,
            "left_late": flown & (F.col("DEP_DELAY") > 0),
            "arrived_late": flown & (F.col("ARR_DELAY") > 0),
            "late_either": flown & ((F.col("DEP_DELAY") > 0) | (F.col("ARR_DELAY") > 0)),
        }.items()],
    )


def cause_recorded_count(spark: SparkSession, root: str) -> DataFrame:
    """Rows, and rows carrying a delay-cause breakdown."""
    return flights(spark, root).agg(F.count(F.lit(1)).alias("rows"), F.count("CARRIER_DELAY").alias("with_cause"))


def null_counts_wide(spark: SparkSession, root: str) -> DataFrame:
    """One wide row: the NULL count of every column."""
    return P.null_counts(flights(spark, root), FLIGHT_COLUMNS)


def null_profile(spark: SparkSession, root: str) -> DataFrame:
    """Columns with NULLs: their count and percentage of all rows."""
    return P.null_profile(flights(spark, root), FLIGHT_COLUMNS)


def cohort_null_profile(spark: SparkSession, root: str) -> DataFrame:
    """The cohort's NULLs as a share of the whole table, from one scan of it."""
    df = flights(spark, root).withColumn("year", utc_year("FL_DATE"))
    cols = [c for c in df.columns if c not in LEAKAGE_COLUMNS]
    return P.null_profile(df, cols, within=cohort_predicate())


def incomplete_column_count(spark: SparkSession, root: str) -> DataFrame:
    """How many of the 27 columns hold at least one NULL."""
    return P.count_incomplete_columns(flights(spark, root), FLIGHT_COLUMNS)


def null_indicators(spark: SparkSession, root: str) -> DataFrame:
    """Every column replaced by a 0/1 flag saying whether it is NULL."""
    return P.null_indicators(flights(spark, root), FLIGHT_COLUMNS)


def rows_per_year(spark: SparkSession, root: str) -> DataFrame:
    """Flights per UTC calendar year."""
    df = flights(spark, root)
    return df.groupBy(utc_year("FL_DATE").alias("year")).agg(F.count(F.lit(1)).alias("rows"))


def preview_rows(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """A few raw rows for inspection; which rows is unspecified."""
    return preview(flights(spark, root), n)


_COHORT_WHERE = ("CANCELLED = 0 AND DIVERTED = 0 AND CRS_ARR_TIME IS NOT NULL "
                 "AND ARR_DELAY IS NOT NULL AND DEP_DELAY IS NOT NULL")
_COHORT_COLS = ("FL_DATE, OP_CARRIER, OP_CARRIER_FL_NUM, ORIGIN, DEST, CRS_DEP_TIME, DEP_TIME, DEP_DELAY, "
                "TAXI_OUT, WHEELS_OFF, CRS_ARR_TIME, ARR_DELAY, CANCELLED, CANCELLATION_CODE, DIVERTED, "
                "CRS_ELAPSED_TIME, DISTANCE, CAST(year(FL_DATE AT TIME ZONE 'UTC') AS INTEGER) AS year")

ROW_COUNT_SQL = "SELECT count(*) AS rows FROM flights"
FLIGHT_OUTCOME_COUNTS_SQL = """
SELECT count(*) AS rows,
       count(*) FILTER (WHERE CANCELLED = 1) AS cancelled,
       count(*) FILTER (WHERE CANCELLED = 0 AND DEP_DELAY > 0) AS left_late,
       count(*) FILTER (WHERE CANCELLED = 0 AND ARR_DELAY > 0) AS arrived_late,
       count(*) FILTER (WHERE CANCELLED = 0 AND (DEP_DELAY > 0 OR ARR_DELAY > 0)) AS late_either
FROM flights
"""
CAUSE_RECORDED_COUNT_SQL = "SELECT count(*) AS rows, count(CARRIER_DELAY) AS with_cause FROM flights"
NULL_COUNTS_WIDE_SQL = "SELECT " + ", ".join(
    f"count(*) FILTER (WHERE {c} IS NULL) AS {c}" for c in FLIGHT_COLUMNS) + " FROM flights"
NULL_PROFILE_SQL = "SELECT * FROM (" + " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS nulls, "
    f"100.0 * count(*) FILTER (WHERE {c} IS NULL) / count(*) AS null_pct FROM flights"
    for c in FLIGHT_COLUMNS) + ") WHERE nulls > 0"
COHORT_NULL_PROFILE_SQL = (
    f"WITH c AS (SELECT {_COHORT_COLS} FROM flights WHERE {_COHORT_WHERE}), "
    "t AS (SELECT count(*) AS total FROM flights) SELECT * FROM (" + " UNION ALL ".join(
        f"SELECT '{c}' AS column_name, (SELECT count(*) FILTER (WHERE {c} IS NULL) FROM c) AS nulls, "
        f"100.0 * (SELECT count(*) FILTER (WHERE {c} IS NULL) FROM c) / (SELECT total FROM t) AS null_pct"
        for c in [x for x in FLIGHT_COLUMNS if x not in LEAKAGE_COLUMNS] + ["year"]) + ") WHERE nulls > 0")
INCOMPLETE_COLUMN_COUNT_SQL = (
    "SELECT CAST((" + " + ".join(f"CAST(count(*) FILTER (WHERE {c} IS NULL) > 0 AS INTEGER)" for c in FLIGHT_COLUMNS)
    + ") AS INTEGER) AS columns_with_nulls, 27 AS columns FROM flights")
NULL_INDICATORS_SQL = "SELECT " + ", ".join(
    f"CAST({c} IS NULL AS INTEGER) AS {c}" for c in FLIGHT_COLUMNS) + " FROM flights"
ROWS_PER_YEAR_SQL = ("SELECT CAST(year(FL_DATE AT TIME ZONE 'UTC') AS INTEGER) AS year, count(*) AS rows "
                     "FROM flights GROUP BY 1")
TAKEOFF_COHORT_SQL = f"SELECT {_COHORT_COLS} FROM flights WHERE {_COHORT_WHERE}"
