"""Reading stored tables by name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tarmac.session import is_directory


#: By default, file streams skip files a week older than the newest one they have seen.
ANY_AGE = "36500d"


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The Parquet table ``name`` under ``root``; filters and projections reach the scan."""
    return spark.read.parquet(table_path(root, name))


def stream_table(spark: SparkSession, path: str, max_files_per_trigger: int | None = None,
                 schema: StructType | None = None, max_bytes_per_trigger: int | None = None) -> DataFrame:
    """A Parquet table read as a stream of its files, with the given or the stored schema.

    A micro-batch takes at most so many files, or files of so many bytes,
    but at least one file.  Give one of the two limits.

    A folder is watched for new files; a single file is read through a glob
    filter on its folder, since the file source needs a directory.
    """
    schema = schema or spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema).option("maxFileAge", ANY_AGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if max_bytes_per_trigger:
        reader = reader.option("maxBytesPerTrigger", str(max_bytes_per_trigger))
    if is_directory(spark, path):
        return reader.parquet(path)
    folder, name = path.rstrip("/").rsplit("/", 1)
    return reader.option("pathGlobFilter", name).parquet(folder)
