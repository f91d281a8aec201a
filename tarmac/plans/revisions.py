"""De-duplication, duplicate keys and re-delivered revisions of flights."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.flights import CLOCK_COLUMNS, FLIGHT_COLUMNS, NATURAL_KEY
from tarmac.functions.dates import utc_month
from tarmac.operators import dedup as D
from tarmac.operators import revisions as R
from tarmac.session import path_exists, stored_bytes, work_dir
from tarmac.sources.revised_table import apply_revisions, create_table
from tarmac.sources.tables import read_table, table_path

REVISION_ORDER = ["revised_at", "revision_id"]

#: Stored bytes whose rows one task compares with each other; in memory they take some thirty times as much.
DEDUP_BYTES = 16 << 20


def flights(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "flights")


def revisions(spark: SparkSession, root: str) -> DataFrame:
    """The table of re-delivered flight revisions."""
    return read_table(spark, root, "flight_revisions")


def month_of(df: DataFrame):
    return utc_month(df["FL_DATE"])


def flights_dedup(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write flights with exact repeated rows removed; return the written table."""
    out = out or work_dir(spark, "flights_dedup")
    parts = -(-stored_bytes(spark, table_path(root, "flights")) // DEDUP_BYTES)
    D.dedup(flights(spark, root), FLIGHT_COLUMNS, parts).write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out)


def duplicate_key_report(spark: SparkSession, root: str) -> DataFrame:
    """Natural keys held by several rows: rows and distinct versions per key."""
    return D.duplicate_keys(flights(spark, root), NATURAL_KEY, FLIGHT_COLUMNS)


def revision_latest(spark: SparkSession, root: str) -> DataFrame:
    """The latest revision of each flight: greatest revision time, then revision id."""
    return R.latest(revisions(spark, root), NATURAL_KEY, REVISION_ORDER, FLIGHT_COLUMNS).select(
        *REVISION_ORDER[::-1], *FLIGHT_COLUMNS)


def revision_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Keys whose latest revisions share a time but disagree in content."""
    return R.conflicts(revisions(spark, root), NATURAL_KEY, FLIGHT_COLUMNS)


def revision_change_report(spark: SparkSession, root: str) -> DataFrame:
    """Per column: how many values the latest revisions would fill, clear or change, and the mean change."""
    newest = R.latest(revisions(spark, root), NATURAL_KEY, REVISION_ORDER, FLIGHT_COLUMNS)
    compared = [c for c in FLIGHT_COLUMNS if c not in NATURAL_KEY]
    return R.changes(flights(spark, root), newest, NATURAL_KEY, compared, no_mean=CLOCK_COLUMNS)


def merged_flights(spark: SparkSession, root: str) -> DataFrame:
    """Flights with every revised key replaced by its latest revision (no writes)."""
    newest = R.latest(revisions(spark, root), NATURAL_KEY, REVISION_ORDER, FLIGHT_COLUMNS)
    return R.merge(flights(spark, root), newest, NATURAL_KEY, FLIGHT_COLUMNS)


def managed_flights(spark: SparkSession, root: str, base: str) -> str:
    """The month-partitioned flights table under ``base`` that jobs may update; the first call copies flights there."""
    table = f"{base}/flights"
    if not path_exists(spark, f"{table}/_SUCCESS"):
        df = flights(spark, root)
        create_table(df.withColumn("month", month_of(df)), table, "month")
    return table


def apply_flight_revisions(spark: SparkSession, base: str, batch: DataFrame) -> None:
    """Merge one batch of revisions into the table under ``base``."""
    apply_revisions(spark, f"{base}/flights", f"{base}/revision_log", f"{base}/_staging", batch,
                    NATURAL_KEY, FLIGHT_COLUMNS, "month", month_of)


def flights_revision_upsert(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Apply the revisions to a month-partitioned flights table in place; return the table."""
    base = out or work_dir(spark, "revision_upsert")
    managed_flights(spark, root, base)
    apply_flight_revisions(spark, base, revisions(spark, root))
    return spark.read.parquet(f"{base}/flights").select(*FLIGHT_COLUMNS)


_KEY = ", ".join(NATURAL_KEY)
_ALL = ", ".join(FLIGHT_COLUMNS)
FLIGHTS_DEDUP_SQL = f"SELECT DISTINCT {_ALL} FROM flights"
DUPLICATE_KEY_REPORT_SQL = (
    f"SELECT {_KEY}, sum(c) AS rows, count(*) AS versions FROM "
    f"(SELECT {_ALL}, count(*) AS c FROM flights GROUP BY ALL) GROUP BY {_KEY} HAVING sum(c) >= 2")
_LATEST = (f"SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY {_KEY} "
           "ORDER BY revised_at DESC, revision_id DESC) AS rn FROM flight_revisions) WHERE rn = 1")
REVISION_LATEST_SQL = f"SELECT revision_id, revised_at, {_ALL} FROM ({_LATEST})"
FLIGHTS_REVISION_UPSERT_SQL = (
    f"SELECT {_ALL} FROM flights f WHERE NOT EXISTS (SELECT 1 FROM flight_revisions r WHERE "
    + " AND ".join(f"r.{k} = f.{k}" for k in NATURAL_KEY) + f") UNION ALL SELECT {_ALL} FROM ({_LATEST})")
REVISION_CHANGE_REPORT_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) AS compared, count(*) FILTER (f.{c} IS NULL AND r.{c} IS NOT NULL) AS filled, "
    f"count(*) FILTER (f.{c} IS NOT NULL AND r.{c} IS NULL) AS cleared, count(*) FILTER (f.{c} <> r.{c}) AS changed, "
    + ("NULL" if c in [*CLOCK_COLUMNS, "CANCELLATION_CODE", "LATE_AIRCRAFT_DELAY"]
       else f"avg(CAST(r.{c} AS DOUBLE) - CAST(f.{c} AS DOUBLE))")
    + f" AS mean_change FROM flights f JOIN ({_LATEST}) r USING ({_KEY})"
    for c in FLIGHT_COLUMNS if c not in NATURAL_KEY)
REVISION_CONFLICTS_SQL = (
    f"WITH t AS (SELECT {_KEY}, max(revised_at) AS m FROM flight_revisions GROUP BY ALL), "
    f"r AS (SELECT f.* FROM flight_revisions f JOIN t USING ({_KEY}) WHERE f.revised_at = t.m) "
    f"SELECT {_KEY}, revised_at, count(*) AS revisions, count(DISTINCT ({_ALL})) AS versions "
    f"FROM r GROUP BY ALL HAVING count(DISTINCT ({_ALL})) > 1")
