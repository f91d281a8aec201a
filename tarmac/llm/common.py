"""Helpers that the text operations share."""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.session import checkpoint_root, work_dir
from tarmac.sources.tables import table_path

#: A word: a run of characters other than ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"


def load(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The stored table ``name``, as its files lie."""
    return spark.read.parquet(table_path(root, name))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often ``body`` uses it."""
    return F.element_at(F.transform(F.array(value), body), 1)


def filled(text: str | Column) -> Column:
    """The text, or an empty string for NULL."""
    return F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))


def stored(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the cluster's shared checkpoint folder.

    Later jobs read the stored rows, also after the loss of an executor.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def written(df: DataFrame, job: str) -> DataFrame:
    """``df`` as a Parquet table in the shared folder.

    Unlike ``stored`` rows it takes little room, and joins deal it out anew, so
    that they can split a key with very many rows.
    """
    path = work_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def release(spark: SparkSession) -> None:
    """Have Spark delete the shuffle files that no DataFrame refers to any more.

    It does so when the driver's memory is cleaned, which can be rare in a driver
    with little to do.
    """
    # A small query takes the place of the last one, whose files the session still holds.
    spark.range(1).count()
    # Python tells the driver only once a second which DataFrames it has let go.
    time.sleep(2)
    spark.sparkContext._jvm.System.gc()
