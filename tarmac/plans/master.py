"""The clean flights table, built end to end from all three deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.flights import FLIGHT_COLUMNS, NATURAL_KEY
from tarmac.functions.dates import utc_year
from tarmac.functions.parse import parse_float
from tarmac.operators import dedup as D
from tarmac.operators import revisions as R
from tarmac.plans.delivery import ACCEPTED_LINES_SQL, accepted_of, csv_load_with_quarantine
from tarmac.plans.quality import ANOMALY_WHERE_SQL, cleaned_flights
from tarmac.plans.revisions import REVISION_ORDER, flights, revisions
from tarmac.session import work_dir

CODES = ["OP_CARRIER", "ORIGIN", "DEST"]


def normalised(df: DataFrame) -> DataFrame:
    """Codes in upper case without surrounding blanks; late-aircraft minutes as a number."""
    codes = {c: F.upper(F.trim(c)) for c in CODES}
    return df.withColumns({**codes, "LATE_AIRCRAFT_DELAY": parse_float(F.trim("LATE_AIRCRAFT_DELAY"))})


def flights_master_build(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Build the clean flights table from loaded flights, delivered lines and revisions, written by year.

    Malformed lines go to a quarantine in ``out``/delivery with their reason.
    Codes are normalised before revisions are matched, so their case never
    hides a correction.  Anomalies and exact repeats go last.  ``out`` must be new.
    """
    out = out or work_dir(spark, "flights_master")
    csv_load_with_quarantine(spark, root, f"{out}/delivery")
    delivered = accepted_of(spark, f"{out}/delivery")
    source = normalised(flights(spark, root).select(*FLIGHT_COLUMNS).unionByName(delivered))
    newest = R.latest(normalised(revisions(spark, root)), NATURAL_KEY, REVISION_ORDER, FLIGHT_COLUMNS)
    merged = cleaned_flights(R.merge(source, newest, NATURAL_KEY, FLIGHT_COLUMNS))
    clean = D.dedup(merged, FLIGHT_COLUMNS).withColumn("year", utc_year("FL_DATE"))
    clean.write.mode("errorifexists").partitionBy("year").parquet(f"{out}/flights")
    return spark.read.schema(clean.schema).parquet(f"{out}/flights").select(*clean.columns)


_COLUMNS, _KEY = ", ".join(FLIGHT_COLUMNS), ", ".join(NATURAL_KEY)
_LATE = "trim(LATE_AIRCRAFT_DELAY)"
_NORMALISED = ", ".join(f"upper(trim({c})) AS {c}" for c in CODES) + (
    f", CASE WHEN regexp_full_match({_LATE}, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') "
    f"THEN TRY_CAST({_LATE} AS FLOAT) END AS LATE_AIRCRAFT_DELAY")
FLIGHTS_MASTER_BUILD_SQL = f"""
WITH source AS (
    SELECT * REPLACE ({_NORMALISED}) FROM (SELECT {_COLUMNS} FROM flights UNION ALL {ACCEPTED_LINES_SQL})
), revised AS (
    SELECT * REPLACE ({_NORMALISED}) FROM flight_revisions
), newest AS (
    SELECT * FROM revised
    QUALIFY row_number() OVER (PARTITION BY {_KEY} ORDER BY revised_at DESC, revision_id DESC) = 1
), merged AS (
    SELECT {_COLUMNS} FROM source ANTI JOIN newest USING ({_KEY}) UNION ALL SELECT {_COLUMNS} FROM newest
)
SELECT DISTINCT {_COLUMNS}, CAST(year(FL_DATE AT TIME ZONE 'UTC') AS INTEGER) AS year
FROM merged WHERE NOT coalesce({ANOMALY_WHERE_SQL}, false)"""
