"""Typed reads of yearly CSV files with a declared schema.

``read_csv`` binds the schema by position and skips each file's header, with
Spark's permissive parsing (an unparsable field becomes NULL); dates are read
as midnight UTC whatever the session time zone.  ``read_years``
lists only the requested years' files, so other years are never opened.
``stream_csv_folder`` loads a folder incrementally: the streaming file source
records which files it has processed in its checkpoint and the file sink
commits each batch once, so a restart after a stop loads every file exactly once.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tarmac.sources.lines import with_year
from tarmac.sources.tables import ANY_AGE


def read_csv(spark: SparkSession, paths: str | Sequence[str], schema: T.StructType,
             header: bool = True) -> DataFrame:
    paths = [paths] if isinstance(paths, str) else list(paths)
    return (spark.read.option("timeZone", "UTC")
            .csv(paths, schema=schema, header=header, mode="PERMISSIVE", timestampFormat="yyyy-MM-dd"))


def year_paths(root: str, years: Iterable[int], pattern: str = "{year}.csv") -> list[str]:
    return [f"{root.rstrip('/')}/{pattern.format(year=y)}" for y in years]


def read_years(spark: SparkSession, root: str, schema: T.StructType,
               years: Iterable[int] = range(2009, 2019), pattern: str = "{year}.csv") -> DataFrame:
    """One scan over the files of the requested years, with the derived year."""
    return with_year(read_csv(spark, year_paths(root, years, pattern), schema))


def union_all(frames: Sequence[DataFrame]) -> DataFrame:
    """Concatenate frames by column name, keeping duplicates."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def stream_csv_folder(spark: SparkSession, folder: str, schema: T.StructType, table: str,
                      checkpoint: str, partition_by: Sequence[str] = ("year",), line_breaks: bool = False) -> None:
    """Load every CSV file of ``folder``, which may be a pattern, not yet loaded into the Parquet ``table``.

    With ``line_breaks``, quoted text may hold line breaks; each file is then read by one task.
    """
    reader = spark.readStream.schema(schema).options(
        header=True, timestampFormat="yyyy-MM-dd", timeZone="UTC", escape='"', multiLine=line_breaks, maxFileAge=ANY_AGE)
    rows = reader.csv(folder)
    text = {f.name: F.when(F.col(f.name) != "", F.col(f.name)) for f in schema if isinstance(f.dataType, T.StringType)}
    query = (with_year(rows.withColumns(text)).writeStream.format("parquet").option("checkpointLocation", checkpoint)
             .partitionBy(*partition_by).trigger(availableNow=True).start(table))
    query.awaitTermination()
