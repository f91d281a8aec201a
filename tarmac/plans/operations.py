"""Where delay comes from: cause minutes, cancellation reasons and taxi times.

These break the arrival delay down the way an operations team reads it:
minutes attributed to each delay cause per carrier and year, cancellations by
reason per carrier, and ground time at each airport (taxi-out where a flight
leaves, taxi-in where it lands).  Each is one aggregation over one scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.functions.dates import utc_date, utc_year
from tarmac.functions.parse import parse_double
from tarmac.operators.explore import stats_aggregates
from tarmac.sources.tables import read_table

# Cancellation codes of the on-time records: A carrier, B weather, C national air system, D security.
CANCELLATION_CODES = {"A": "carrier", "B": "weather", "C": "nas", "D": "security"}

# Delay-cause columns and the name of their minutes in the report.
CAUSE_NAMES = {
    "CARRIER_DELAY": "carrier_minutes",
    "WEATHER_DELAY": "weather_minutes",
    "NAS_DELAY": "nas_minutes",
    "SECURITY_DELAY": "security_minutes",
    "LATE_AIRCRAFT_DELAY": "late_aircraft_minutes",
}


def flights(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "flights")


def cause_minutes(df: DataFrame, col: str) -> Column:
    """A cause column as double minutes; text minutes are parsed after trimming blanks."""
    c = F.col(col)
    if df.schema[col].dataType.simpleString() == "string":
        return parse_double(F.trim(c))
    return c.cast("double")


def delay_cause_minutes(spark: SparkSession, root: str) -> DataFrame:
    """Per UTC year and carrier: flights with a cause breakdown and the minutes of each cause."""
    df = flights(spark, root)
    minutes = {name: cause_minutes(df, col) for col, name in CAUSE_NAMES.items()}
    total = None
    for m in minutes.values():
        total = F.coalesce(m, F.lit(0.0)) if total is None else total + F.coalesce(m, F.lit(0.0))
    with_cause = F.col("CARRIER_DELAY").isNotNull()
    return df.groupBy(utc_year("FL_DATE").alias("year"), "OP_CARRIER").agg(
        F.count_if(with_cause).alias("flights_with_cause"),
        *[F.sum(F.when(with_cause, m)).alias(name) for name, m in minutes.items()],
        F.sum(F.when(with_cause, total)).alias("total_minutes"),
    )


def late_aircraft_chains(spark: SparkSession, root: str) -> DataFrame:
    """Per carrier: late arrivals with a cause breakdown, and the share mostly due to a late incoming aircraft.

    A late arrival counts as propagated when its late-aircraft minutes are
    more than half of its five cause minutes together.
    """
    df = flights(spark, root)
    minutes = {col: F.coalesce(cause_minutes(df, col), F.lit(0.0)) for col in CAUSE_NAMES}
    total = sum(minutes.values(), F.lit(0.0))
    explained = F.coalesce((F.col("ARR_DELAY") > 0) & F.col("CARRIER_DELAY").isNotNull(), F.lit(False))
    propagated = explained & (minutes["LATE_AIRCRAFT_DELAY"] * 2 > total)
    out = df.groupBy("OP_CARRIER").agg(
        F.count_if(explained).alias("late_with_cause"),
        F.count_if(propagated).alias("propagated"),
    )
    return out.withColumn("propagated_share", F.try_divide(F.col("propagated").cast("double"),
                                                           F.col("late_with_cause").cast("double")))


def cancellation_reasons(spark: SparkSession, root: str) -> DataFrame:
    """Per carrier: flights, cancellations, cancellations by reason code and the cancellation rate."""
    cancelled = F.coalesce(F.col("CANCELLED") == 1, F.lit(False))
    code = F.col("CANCELLATION_CODE")
    known = F.lit(False)
    by_code = []
    for letter, name in CANCELLATION_CODES.items():
        hit = code == F.lit(letter)
        known = known | F.coalesce(hit, F.lit(False))
        by_code.append(F.count_if(cancelled & F.coalesce(hit, F.lit(False))).alias(name))
    out = flights(spark, root).groupBy("OP_CARRIER").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(cancelled).alias("cancelled"),
        *by_code,
        F.count_if(cancelled & ~known).alias("other_code"),
    )
    return out.withColumn("cancel_rate", F.col("cancelled") / F.col("rows"))


def cancellation_by_airport_month(spark: SparkSession, root: str) -> DataFrame:
    """Per origin airport and calendar month (UTC): flights, cancellations, weather cancellations and the rate."""
    df = flights(spark, root)
    cancelled = F.coalesce(F.col("CANCELLED") == 1, F.lit(False))
    weather = cancelled & F.coalesce(F.col("CANCELLATION_CODE") == "B", F.lit(False))
    out = df.groupBy("ORIGIN", F.month(utc_date("FL_DATE")).alias("month")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(cancelled).alias("cancelled"),
        F.count_if(weather).alias("weather_cancelled"),
    )
    return out.withColumn("cancel_rate", F.col("cancelled") / F.col("rows"))


def taxi_time_by_airport(spark: SparkSession, root: str) -> DataFrame:
    """Per airport: taxi-out statistics of departures ('out') and taxi-in of arrivals ('in')."""
    cells = F.array(
        F.struct(F.lit("out").alias("phase"), F.col("ORIGIN").alias("airport"), F.col("TAXI_OUT").alias("m")),
        F.struct(F.lit("in").alias("phase"), F.col("DEST").alias("airport"), F.col("TAXI_IN").alias("m")),
    )
    expanded = flights(spark, root).select(F.explode(cells).alias("c")).select("c.*")
    return expanded.groupBy("airport", "phase").agg(F.count(F.lit(1)).alias("rows"), *stats_aggregates(F.col("m")))


_Y = "CAST(year(FL_DATE AT TIME ZONE 'UTC') AS INTEGER)"
_LATE = ("CASE WHEN regexp_matches(trim(LATE_AIRCRAFT_DELAY), '^[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)$') "
         "THEN TRY_CAST(trim(LATE_AIRCRAFT_DELAY) AS DOUBLE) END")
_CAUSES = {"CARRIER_DELAY": "CAST(CARRIER_DELAY AS DOUBLE)", "WEATHER_DELAY": "CAST(WEATHER_DELAY AS DOUBLE)",
           "NAS_DELAY": "CAST(NAS_DELAY AS DOUBLE)", "SECURITY_DELAY": "CAST(SECURITY_DELAY AS DOUBLE)",
           "LATE_AIRCRAFT_DELAY": _LATE}
DELAY_CAUSE_MINUTES_SQL = (
    f"SELECT {_Y} AS year, OP_CARRIER, count(*) FILTER (WHERE CARRIER_DELAY IS NOT NULL) AS flights_with_cause, "
    + ", ".join(f"sum(CASE WHEN CARRIER_DELAY IS NOT NULL THEN {expr} END) AS {CAUSE_NAMES[c]}"
                for c, expr in _CAUSES.items())
    + ", sum(CASE WHEN CARRIER_DELAY IS NOT NULL THEN "
    + " + ".join(f"coalesce({expr}, 0)" for expr in _CAUSES.values())
    + " END) AS total_minutes FROM flights GROUP BY 1, 2")
CANCELLATION_REASONS_SQL = (
    "SELECT OP_CARRIER, count(*) AS rows, count(*) FILTER (WHERE CANCELLED = 1) AS cancelled, "
    + ", ".join(f"count(*) FILTER (WHERE CANCELLED = 1 AND CANCELLATION_CODE = '{k}') AS {v}"
                for k, v in CANCELLATION_CODES.items())
    + ", count(*) FILTER (WHERE CANCELLED = 1 AND (CANCELLATION_CODE IS NULL OR CANCELLATION_CODE NOT IN "
    + "(" + ", ".join(f"'{k}'" for k in CANCELLATION_CODES) + "))) AS other_code, "
    "(count(*) FILTER (WHERE CANCELLED = 1))::DOUBLE / count(*) AS cancel_rate FROM flights GROUP BY OP_CARRIER")
TAXI_TIME_BY_AIRPORT_SQL = (
    "SELECT airport, phase, count(*) AS rows, count(m) AS n, avg(CAST(m AS DOUBLE)) AS mean, "
    "stddev_samp(CAST(m AS DOUBLE)) AS stddev FROM ("
    "SELECT ORIGIN AS airport, 'out' AS phase, TAXI_OUT AS m FROM flights UNION ALL "
    "SELECT DEST, 'in', TAXI_IN FROM flights) GROUP BY airport, phase")
CANCELLATION_BY_AIRPORT_MONTH_SQL = (
    "SELECT ORIGIN, CAST(month(FL_DATE AT TIME ZONE 'UTC') AS INTEGER) AS month, count(*) AS rows, "
    "count(*) FILTER (WHERE CANCELLED = 1) AS cancelled, "
    "count(*) FILTER (WHERE CANCELLED = 1 AND CANCELLATION_CODE = 'B') AS weather_cancelled, "
    "(count(*) FILTER (WHERE CANCELLED = 1))::DOUBLE / count(*) AS cancel_rate FROM flights GROUP BY 1, 2")
_PARTS = " + ".join(f"coalesce({expr}, 0)" for expr in _CAUSES.values())
LATE_AIRCRAFT_CHAINS_SQL = (
    "SELECT OP_CARRIER, count(*) FILTER (WHERE ARR_DELAY > 0 AND CARRIER_DELAY IS NOT NULL) AS late_with_cause, "
    f"count(*) FILTER (WHERE ARR_DELAY > 0 AND CARRIER_DELAY IS NOT NULL AND coalesce({_LATE}, 0) * 2 > {_PARTS}) "
    "AS propagated, CASE WHEN count(*) FILTER (WHERE ARR_DELAY > 0 AND CARRIER_DELAY IS NOT NULL) > 0 THEN "
    f"(count(*) FILTER (WHERE ARR_DELAY > 0 AND CARRIER_DELAY IS NOT NULL AND coalesce({_LATE}, 0) * 2 > {_PARTS}))"
    "::DOUBLE / count(*) FILTER (WHERE ARR_DELAY > 0 AND CARRIER_DELAY IS NOT NULL) END AS propagated_share "
    "FROM flights GROUP BY OP_CARRIER")
