"""The log of model runs: an append-only table with one row for each run.

Runs of earlier applications stay in the log, told apart by ``run_id``.
"""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

SCHEMA = ("run_id string, logged_at timestamp, model string, params string, "
          "n_train bigint, n_test bigint, n_scored bigint, rmse double")


def log_run(spark: SparkSession, log: str, model: str, params: str, n_scored: int, rmse: float | None,
            n_train: int | None = None, n_test: int | None = None) -> None:
    """Append one run to the log under ``log``."""
    row = (uuid.uuid4().hex, datetime.now(timezone.utc), model, params, n_train, n_test, n_scored, rmse)
    spark.createDataFrame([row], SCHEMA).coalesce(1).write.mode("append").parquet(log)


def logged_runs(spark: SparkSession, log: str) -> DataFrame:
    """All runs of the log, numbered from 1 by time."""
    # One row for each run ever made, so a single window is small.
    number = F.row_number().over(Window.orderBy("logged_at", "run_id")).alias("run")
    return spark.read.schema(SCHEMA).parquet(log).select(number, "run_id", "logged_at", "model", "params", "n_scored", "rmse")
