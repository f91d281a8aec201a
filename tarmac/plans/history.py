"""Every version of every flight, so that the flights table can be read as of any moment.

A flight as first delivered is valid from the start.  Each revision ends the
version before it and is valid from its ``revised_at`` until the next one.  The
history is a Parquet table partitioned by month of flight, and new revisions may
be dated anywhere: only the months that they touch are rewritten.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarmac.flights import FLIGHT_COLUMNS, NATURAL_KEY
from tarmac.operators.revisions import latest
from tarmac.plans.revisions import flights, month_of, revisions
from tarmac.session import path_exists, work_dir
from tarmac.sources.revised_table import create_table, gathered, split_by_keys
from tarmac.sources.staged import replace_rows

#: ``revision_id`` is kept to settle which of two revisions of one moment counts.
VERSION_COLUMNS = [*FLIGHT_COLUMNS, "valid_from", "valid_to", "revision_id"]


def as_versions(changes: DataFrame) -> DataFrame:
    """Revisions as versions whose end is not known yet: for each flight and moment the greatest ``revision_id``."""
    at = [*NATURAL_KEY, "revised_at"]
    return latest(changes, at, ["revision_id"], FLIGHT_COLUMNS).withColumnRenamed("revised_at", "valid_from")


def closed(versions: DataFrame) -> DataFrame:
    """``versions`` with ``valid_to``: the flight's next ``valid_from``.

    A flight delivered several times has several first versions, which end together.
    """
    moments = Window.partitionBy(*NATURAL_KEY).orderBy(F.unix_micros("valid_from")).rangeBetween(1, Window.unboundedFollowing)
    first = Window.partitionBy(*NATURAL_KEY)
    after = F.when(F.col("valid_from").isNull(), F.min("valid_from").over(first)).otherwise(F.min("valid_from").over(moments))
    return versions.withColumn("valid_to", after)


def begin_history(spark: SparkSession, root: str, base: str) -> str:
    """The history table under ``base``; the first call fills it with the flights as delivered."""
    table = f"{base}/history"
    if not path_exists(spark, f"{table}/_SUCCESS"):
        rows = flights(spark, root).select(
            *FLIGHT_COLUMNS, *[F.lit(None).cast("timestamp").alias(c) for c in ("valid_from", "valid_to")], F.lit(None).cast("long").alias("revision_id"))
        create_table(rows.withColumn("month", month_of(rows)), table, "month")
    return table


def add_revisions(spark: SparkSession, base: str, changes: DataFrame) -> None:
    """Add revisions to the history under ``base``, whenever they are dated; adding them again changes nothing."""
    table = f"{base}/history"
    new = as_versions(changes)
    new = new.withColumn("month", month_of(new)).persist()
    try:
        touched = [r[0] for r in new.select("month").distinct().collect()]

        def merged() -> DataFrame:
            unrevised, old = split_by_keys(spark, table, "month", touched, new, NATURAL_KEY)
            known = old.where("valid_from IS NOT NULL").drop("valid_to").unionByName(new)
            known = latest(known, [*NATURAL_KEY, "valid_from"], ["revision_id"], [*FLIGHT_COLUMNS, "month"])
            versions = closed(old.where("valid_from IS NULL").drop("valid_to").unionByName(known))
            return unrevised.unionByName(gathered(versions, "month"))

        if touched:
            replace_rows(spark, table, f"{base}/_staging", merged, "month")
    finally:
        new.unpersist()


def flights_as_of(spark: SparkSession, base: str, moment: datetime.datetime) -> DataFrame:
    """The flights table as it stood at ``moment``."""
    begun = F.col("valid_from").isNull() | (F.col("valid_from") <= F.lit(moment))
    lasts = F.col("valid_to").isNull() | (F.col("valid_to") > F.lit(moment))
    return spark.read.parquet(f"{base}/history").where(begun & lasts).select(*FLIGHT_COLUMNS)


def flight_version_history(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The history of all flights with all revisions."""
    base = out or work_dir(spark, "flight_history")
    table = begin_history(spark, root, base)
    add_revisions(spark, base, revisions(spark, root))
    return spark.read.parquet(table).select(*FLIGHT_COLUMNS, "valid_from", "valid_to")


_KEY = ", ".join(NATURAL_KEY)
_ALL = ", ".join(FLIGHT_COLUMNS)
FLIGHT_VERSION_HISTORY_SQL = f"""
WITH counted AS (
    SELECT {_ALL}, revised_at AS valid_from FROM flight_revisions
    QUALIFY row_number() OVER (PARTITION BY {_KEY}, revised_at ORDER BY revision_id DESC) = 1
)
SELECT {_ALL}, valid_from, lead(valid_from) OVER (PARTITION BY {_KEY} ORDER BY valid_from) AS valid_to FROM counted
UNION ALL
SELECT {_ALL}, NULL, (SELECT min(valid_from) FROM counted c WHERE {" AND ".join(f"c.{k} = f.{k}" for k in NATURAL_KEY)}) FROM flights f
"""
