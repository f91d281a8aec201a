"""Replacing parts of a stored table so that a stop at any moment loses nothing.

The new rows are written in full to a staging folder before the table is touched,
and marked ready.  If the run stops while the table is being overwritten, the
next change to the table, whichever it is, first repeats the overwrite from that
copy.  A copy is used for nothing else, so it can never undo a later change.

One run at a time may change a table.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.session import folders_in, make_marker, path_exists, remove_folder


def in_partitions(col: str, values: list) -> Column:
    """Whether ``col`` is one of ``values``, of which one may be NULL."""
    known = F.col(col).isin([v for v in values if v is not None])
    return F.coalesce(known, F.lit(False)) | (F.col(col).isNull() if None in values else F.lit(False))


@contextmanager
def open_files(spark: SparkSession, most: int = 16) -> Iterator[None]:
    """Writes in this block keep up to ``most`` partitions' files open, so that tasks need not sort, and spill, their rows."""
    name = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(name)
    spark.conf.set(name, str(most))
    try:
        yield
    finally:
        spark.conf.set(name, before)


def overwrite(spark: SparkSession, copy: str, table: str, partition_col: str | None) -> None:
    rows = spark.read.parquet(copy).write.mode("overwrite")
    if partition_col:
        rows = rows.option("partitionOverwriteMode", "dynamic").partitionBy(partition_col)
    with open_files(spark):
        rows.parquet(table)


def finish_stopped(spark: SparkSession, table: str, staging: str, partition_col: str | None) -> None:
    """Repeat an overwrite that an earlier run began and did not finish."""
    for copy in folders_in(spark, staging):
        if path_exists(spark, f"{copy}.ready") and not path_exists(spark, f"{copy}.done"):
            overwrite(spark, copy, table, partition_col)
            make_marker(spark, f"{copy}.done")


def replace_rows(spark: SparkSession, table: str, staging: str, build: Callable[[], DataFrame], partition_col: str | None) -> None:
    """Overwrite ``table``, or just the partitions that ``build()`` has rows for.

    ``build`` is called when the table is whole.  The copy goes when the table is
    written; one that an earlier run left is marked as done and stays.
    """
    finish_stopped(spark, table, staging, partition_col)
    copy = f"{staging.rstrip('/')}/{uuid.uuid4().hex}"
    writer = build().write.mode("errorifexists")
    with open_files(spark):
        (writer.partitionBy(partition_col) if partition_col else writer).parquet(copy)
    make_marker(spark, f"{copy}.ready")
    overwrite(spark, copy, table, partition_col)
    remove_folder(spark, f"{copy}.ready")
    remove_folder(spark, copy)
