"""Result tables kept current by micro-batches.

A streaming aggregation in update mode emits, per micro-batch, the groups
that changed with their new totals.  ``upsert_groups`` replaces those groups
in a Parquet table: it rewrites only the partitions holding them (through a
staging copy, as Spark cannot overwrite a path it is reading) and leaves the
rest alone.  Because the rows carry totals rather than increments, replaying
a micro-batch after a restart writes the same values again.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tarmac.session import path_exists
from tarmac.sources.revised_table import gathered
from tarmac.sources.staged import in_partitions, replace_rows


def upsert_groups(spark: SparkSession, table: str, staging: str, updates: DataFrame, key: Sequence[str],
                  partition_col: str | None = None) -> None:
    """Replace the rows of ``table`` whose ``key`` appears in ``updates``, add new keys; NULL is a key like any other."""
    def merged() -> DataFrame:
        if not path_exists(spark, table):
            return gathered(updates, partition_col)
        current = spark.read.parquet(table)
        if partition_col:
            touched = [r[0] for r in updates.select(partition_col).distinct().collect()]
            current = current.where(in_partitions(partition_col, touched))
        new = updates.select(*[F.col(k).alias(f"_{k}") for k in key])
        same = [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in key]
        return gathered(current.join(new, same, "left_anti").select(*updates.columns).unionByName(updates), partition_col)

    replace_rows(spark, table, staging, merged, partition_col)


def run_available(writer: DataStreamWriter, checkpoint: str) -> None:
    """Process everything available now, in as many micro-batches as the source needs, then stop."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


def foreach_batch(fn: Callable[[DataFrame, int], None]):
    """Wrap a per-batch function: the batch is computed once, and empty ones are skipped."""
    def run(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            if not batch.isEmpty():
                fn(batch, batch_id)
        finally:
            batch.unpersist()
    return run
