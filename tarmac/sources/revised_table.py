"""A Parquet table kept current by applying keyed revisions.

The table is partitioned (by month for flights).  Applying a batch of revisions:

1. Winners: for every key in the batch, the latest revision among the batch
   and the revisions applied before (kept in an append-only log, partitioned
   like the table, of which only the batch's partitions are read).  An older
   revision arriving after a newer one therefore never replaces it.
2. Only the partitions holding those keys are rewritten: their current rows
   minus the revised keys plus the winners are staged in full, and then
   replace those partitions.  Other partitions are not read or written.

The batch enters the log before the table changes, so a revision once seen is
never forgotten.  Applying it again changes nothing, and an overwrite that was
stopped is finished before the next batch is merged; see ``staged``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.operators.key_filter import may_match
from tarmac.operators.revisions import latest, merge
from tarmac.session import checkpoint_root, make_marker, path_exists
from tarmac.sources.staged import in_partitions, replace_rows


#: Files below this size are written anew, together, when revisions reach their partition.
SMALL_FILE = 2 << 20


def gathered(df: DataFrame, partition_col: str | None) -> DataFrame:
    """``df`` with each partition's rows in few tasks, so that it gets few files; large partitions are split."""
    return df.hint("rebalance", partition_col) if partition_col else df.hint("rebalance")


def split_by_keys(spark: SparkSession, table: str, partition_col: str, touched: list, keys: DataFrame,
                  key: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """The rows in the ``touched`` partitions that surely have none of the ``keys``, and the rest.

    The first can be written as they lie, without a shuffle.  Those from small
    files count among the rest, so that files do not become ever more and smaller.
    """
    rows = spark.read.parquet(table)
    rows = rows.where(in_partitions(partition_col, touched)).select(*rows.columns, F.col("_metadata.file_size").alias("_size"))
    marked = may_match(rows, keys, key, "_may_match")
    apart = ~F.col("_may_match") & (F.col("_size") >= SMALL_FILE)
    return tuple(marked.where(c).drop("_may_match", "_size") for c in (apart, ~apart))


def create_table(df: DataFrame, path: str, partition_col: str) -> None:
    """Write ``df`` as a partitioned table, and last its marker; if an earlier run stopped halfway, this completes it."""
    gathered(df, partition_col).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(partition_col).parquet(path)
    make_marker(df.sparkSession, f"{path}/_SUCCESS")


def apply_revisions(spark: SparkSession, table: str, log: str, staging: str, revisions: DataFrame,
                    key: Sequence[str], cols: Sequence[str], partition_col: str,
                    partition_of) -> None:
    """Merge ``revisions`` into ``table``; ``partition_of(df)`` gives the partition column."""
    key = list(key)
    incoming = revisions.withColumn(partition_col, partition_of(revisions)).persist()
    # The partitions a batch can touch: a key never changes partition.
    touched = [r[0] for r in incoming.select(partition_col).distinct().collect()]
    if path_exists(spark, log):
        applied = (spark.read.parquet(log).where(in_partitions(partition_col, touched))
                   .join(incoming.select(*key).distinct(), key, "left_semi"))
        pool = applied.unionByName(incoming)
    else:
        pool = incoming
    # Cut the lineage once: the winners are read by the merge and the write.
    checkpoint_root(spark)
    winners = latest(pool, key, cols=[*cols, partition_col]).checkpoint(eager=True)

    def merged() -> DataFrame:
        columns = [*cols, partition_col]
        unrevised, current = split_by_keys(spark, table, partition_col, touched, winners, key)
        return unrevised.select(*columns).unionByName(gathered(merge(current, winners, key, columns), partition_col))

    if touched:
        incoming.write.mode("append").partitionBy(partition_col).parquet(log)
        replace_rows(spark, table, staging, merged, partition_col)
    incoming.unpersist()
