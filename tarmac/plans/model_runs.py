"""Comparing delay models over runs, deliveries and years."""

from __future__ import annotations

from datetime import datetime, timezone
from multiprocessing.pool import ThreadPool

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.flights import CATEGORICAL_FEATURES, FLIGHT_SCHEMA, LABEL, NATURAL_KEY, NUMERIC_FEATURES
from tarmac.operators import models as M
from tarmac.plans import modelling
from tarmac.plans.delivery import lines
from tarmac.plans.profile import takeoff_cohort, takeoff_cohort_of
from tarmac.plans.sampling import split_frames
from tarmac.session import work_dir
from tarmac.sources.lines import parse_lines
from tarmac.sources.run_log import log_run, logged_runs

#: Years fitted at the same time.
PARALLEL_FITS = 4


def errors(scored: DataFrame) -> DataFrame:
    """One row over scored rows: their number, the model's error and that of the departure delay as prediction."""
    label = F.col(LABEL).cast("double")
    return scored.agg(F.count(F.lit(1)).alias("n_scored"), M.rmse(label, F.col("prediction")).alias("rmse"),
                      M.rmse(label, F.col("DEP_DELAY").cast("double")).alias("baseline_rmse"))


def run_report(spark: SparkSession, root: str, log: str | None = None) -> DataFrame:
    """Judge the stand-in predictor, the delay model and the tuned model on the same rows; report all logged runs.

    With ``log``, a folder that outlives the application, runs logged there before are in the report too.
    """
    log = log or work_dir(spark, "run_log")
    test = split_frames(spark, root)["test"]
    own = errors(modelling.saved_model(spark, root).transform(test)).first()
    log_run(spark, log, "departure delay", "arrival delay = DEP_DELAY", own.n_scored, own.baseline_rmse)
    log_run(spark, log, "elastic net", modelling.params_text(), own.n_scored, own.rmse)
    model, (elastic_net, reg) = modelling.tuned_model(spark, root)
    tuned = errors(model.transform(test)).first()
    log_run(spark, log, "tuned elastic net", modelling.params_text(reg=reg, elastic_net=elastic_net), tuned.n_scored, tuned.rmse)
    return logged_runs(spark, log)


def new_delivery_scoring(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Score newly delivered lines with the saved delay model; write the predictions.

    Lines with a missing feature, or a category value that the model has not seen, get none.
    """
    out = out or work_dir(spark, "delivery_predictions")
    flights = takeoff_cohort_of(parse_lines(lines(spark, root), FLIGHT_SCHEMA, keep=["line_id"]))
    scored = modelling.saved_model(spark, root).transform(flights).select("line_id", *NATURAL_KEY, LABEL, "prediction")
    scored.write.mode("errorifexists").parquet(out)
    return spark.read.schema(scored.schema).parquet(out)


def yearly_model_backtest(spark: SparkSession, root: str) -> DataFrame:
    """Fit the delay model on each year and score the next: its error beside that of the departure delay."""
    cohort = takeoff_cohort(spark, root).select("FL_DATE", "year", LABEL, *CATEGORICAL_FEATURES, *NUMERIC_FEATURES)
    sizes = {r.year: r for r in cohort.groupBy("year").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(modelling.usable_rows()).alias("usable")).collect()}

    def rows_of(year: int) -> DataFrame:
        # As a range of dates, which reaches the scan.
        begin, end = (F.lit(datetime(y, 1, 1, tzinfo=timezone.utc)) for y in (year, year + 1))
        return cohort.where((F.col("FL_DATE") >= begin) & (F.col("FL_DATE") < end))

    def judge(year: int) -> tuple:
        n_train = sizes[year - 1].usable
        if not n_train:
            return year, 0, sizes[year].rows, 0, None, None
        train = rows_of(year - 1).persist()
        try:
            model = modelling.pipeline().fit(train)
        finally:
            train.unpersist()
        found = errors(model.transform(rows_of(year))).first()
        return year, n_train, sizes[year].rows, found.n_scored, found.rmse, found.baseline_rmse

    years = sorted(y for y in sizes if y is not None and y - 1 in sizes)
    with ThreadPool(PARALLEL_FITS) as pool:
        rows = pool.map(judge, years, chunksize=1)
    return spark.createDataFrame(
        rows, "year int, n_train bigint, n_test bigint, n_scored bigint, rmse double, baseline_rmse double")
