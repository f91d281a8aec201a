"""Streaming jobs: the line load, the revision merge and running statistics.

Each job reads its table as a stream of files, checkpoints its progress and state under the session's
checkpoint directory, processes what is available and returns the result
table.  Started again with the same checkpoint, a job resumes after the last
committed micro-batch: nothing is lost or counted twice.  The aggregations
keep no watermark, so a row for an old day still counts whenever it arrives.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.flights import FLIGHT_COLUMNS, LABEL
from tarmac.operators.explore import group_stats
from tarmac.plans import revisions as RV
from tarmac.plans.delays import daily_summary
from tarmac.plans.delivery import load_lines
from tarmac.plans.quality import flight_rules
from tarmac.session import work_dir
from tarmac.sources.tables import stream_table, table_path
from tarmac.streaming.sinks import foreach_batch, run_available, upsert_groups

#: A micro-batch costs seconds whatever it holds, so its size is set in bytes: many small files share one.
BYTES_PER_BATCH = 1 << 30


def streaming_line_load(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Append typed rows to the flights table as line files arrive."""
    base = out or work_dir(spark, "line_stream")
    return load_lines(spark, table_path(root, "flight_lines"), f"{base}/flights", f"{base}/_checkpoint",
                      max_bytes_per_trigger=BYTES_PER_BATCH)


def streaming_revision_upsert(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Merge each micro-batch of revisions into a month-partitioned copy of flights."""
    base = out or work_dir(spark, "revision_stream")
    RV.managed_flights(spark, root, base)
    stream = stream_table(spark, table_path(root, "flight_revisions"), max_bytes_per_trigger=BYTES_PER_BATCH)
    writer = stream.writeStream.foreachBatch(foreach_batch(lambda b, _: RV.apply_flight_revisions(spark, base, b)))
    run_available(writer, f"{base}/_checkpoint")
    return spark.read.parquet(f"{base}/flights").select(*FLIGHT_COLUMNS)


def _flights_stream(spark: SparkSession, root: str) -> DataFrame:
    return stream_table(spark, table_path(root, "flights"), max_bytes_per_trigger=BYTES_PER_BATCH)


def streaming_carrier_delay(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Per-carrier delay statistics, updated per micro-batch from checkpointed state."""
    base = out or work_dir(spark, "carrier_stream")
    stats = group_stats(_flights_stream(spark, root), "OP_CARRIER", LABEL)
    upsert = foreach_batch(lambda b, _: upsert_groups(spark, f"{base}/result", f"{base}/_staging", b,
                                                      ["OP_CARRIER"]))
    run_available(stats.writeStream.outputMode("update").foreachBatch(upsert), f"{base}/_checkpoint")
    return spark.read.parquet(f"{base}/result")


def streaming_daily_carrier_delay(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The daily summary per carrier; days receiving late rows are rewritten in their year."""
    base = out or work_dir(spark, "daily_stream")
    daily = daily_summary(_flights_stream(spark, root))

    def upsert(batch: DataFrame, _: int) -> None:
        upsert_groups(spark, f"{base}/result", f"{base}/_staging",
                      batch.withColumn("year", F.year("flight_date")), ["flight_date", "OP_CARRIER"], "year")

    run_available(daily.writeStream.outputMode("update").foreachBatch(foreach_batch(upsert)),
                  f"{base}/_checkpoint")
    return spark.read.parquet(f"{base}/result").drop("year")


def streaming_quality_counts(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Running checked and observed counts of every rule; one global stateful aggregate."""
    base = out or work_dir(spark, "quality_stream")
    rules = flight_rules()
    aggs = []
    for i, r in enumerate(rules):
        aggs += [F.count_if(r.checked).alias(f"c{i}"), F.count_if(r.observed).alias(f"o{i}")]
    totals = _flights_stream(spark, root).agg(*aggs)

    def write(batch: DataFrame, _: int) -> None:
        rows = F.inline(F.array(*[
            F.struct(F.lit(r.name).alias("rule"), F.col(f"c{i}").alias("checked"), F.col(f"o{i}").alias("observed"))
            for i, r in enumerate(rules)
        ]))
        upsert_groups(spark, f"{base}/result", f"{base}/_staging", batch.select(rows), ["rule"])

    run_available(totals.writeStream.outputMode("update").foreachBatch(foreach_batch(write)),
                  f"{base}/_checkpoint")
    return spark.read.parquet(f"{base}/result")



def _streaming_sql() -> dict[str, str]:
    from tarmac.plans.delays import CARRIER_DELAY_STATS_SQL, DAILY_CARRIER_DELAY_SQL
    from tarmac.plans.delivery import YEARLY_CSV_LOAD_SQL
    from tarmac.plans.quality import QUALITY_RULE_REPORT_SQL
    from tarmac.plans.revisions import FLIGHTS_REVISION_UPSERT_SQL
    return {
        "line": YEARLY_CSV_LOAD_SQL,
        "revision": FLIGHTS_REVISION_UPSERT_SQL,
        "carrier": CARRIER_DELAY_STATS_SQL,
        "daily": DAILY_CARRIER_DELAY_SQL,
        "quality": f"SELECT rule, checked, observed FROM ({QUALITY_RULE_REPORT_SQL})",
    }


# Once every row has arrived, each stream equals its batch job.
STREAMING_LINE_LOAD_SQL = _streaming_sql()["line"]
STREAMING_REVISION_UPSERT_SQL = _streaming_sql()["revision"]
STREAMING_CARRIER_DELAY_SQL = _streaming_sql()["carrier"]
STREAMING_DAILY_CARRIER_DELAY_SQL = _streaming_sql()["daily"]
STREAMING_QUALITY_COUNTS_SQL = _streaming_sql()["quality"]
