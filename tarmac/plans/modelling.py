"""Training, scoring, evaluating and tuning the arrival-delay model.

The cohort is split by keyed draws: test is 20%, the small training set
('toy') is 10% of train.  The model is fitted on toy, saved with its feature
stages under the checkpoint directory, and loaded again by the scoring jobs,
so scoring never refits.  Each training run is appended to a run log.
"""

from __future__ import annotations

import hashlib

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.flights import (
    CATEGORICAL_FEATURES,
    FOLDS,
    LABEL,
    MODEL_ELASTIC_NET,
    MODEL_MAX_ITER,
    MODEL_REG,
    NATURAL_KEY,
    NUMERIC_FEATURES,
    SEED,
    TUNING_GRID,
)
from tarmac.operators import models as M
from tarmac.operators.sampling import draw
from tarmac.plans.profile import takeoff_cohort_of
from tarmac.plans.sampling import split_frames
from tarmac.session import lasting_root, make_marker, path_exists, work_dir
from tarmac.sources.run_log import log_run
from tarmac.sources.tables import read_table

KEYS = NATURAL_KEY


def _table_version(spark: SparkSession, path: str) -> str:
    """Size and modification time of a table's files, so a changed table gets new models."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    summary = fs.getContentSummary(hpath)
    return f"{summary.getLength()}:{summary.getFileCount()}:{fs.getFileStatus(hpath).getModificationTime()}"


def model_home(spark: SparkSession, root: str) -> str:
    """Where the models and run log of the flights table under ``root`` are kept."""
    flights = f"{root.rstrip('/')}/flights.parquet"
    tag = hashlib.sha1(f"{flights}|{_table_version(spark, flights)}".encode()).hexdigest()[:16]
    return f"{lasting_root(spark)}/tarmac/models/{tag}"


def pipeline(max_iter: int = MODEL_MAX_ITER, reg: float = MODEL_REG, elastic_net: float = MODEL_ELASTIC_NET):
    return M.delay_pipeline(CATEGORICAL_FEATURES, NUMERIC_FEATURES, LABEL, max_iter, reg, elastic_net)


def params_text(max_iter: int = MODEL_MAX_ITER, reg: float = MODEL_REG, elastic_net: float = MODEL_ELASTIC_NET) -> str:
    return (f"maxIter={max_iter}, regParam={reg}, elasticNetParam={elastic_net}, standardization=true, "
            "loss=squaredError, fitIntercept=true")


def usable_rows():
    """Rows the fitted pipeline keeps: every category present, every numeric present and not NaN."""
    cond = F.lit(True)
    for c in CATEGORICAL_FEATURES:
        cond = cond & F.col(c).isNotNull()
    for c in NUMERIC_FEATURES:
        x = F.col(c).cast("double")
        cond = cond & x.isNotNull() & ~F.isnan(x)
    return cond


def save_model(spark: SparkSession, model: PipelineModel, path: str) -> None:
    """Save the model, and last a marker, without which a half-saved model would look whole."""
    model.write().overwrite().save(path)
    make_marker(spark, f"{path}/_SUCCESS")


def fit_delay_model(spark: SparkSession, root: str) -> tuple[PipelineModel, DataFrame]:
    """Fit on toy, save the pipeline model, append the run to the log; returns model and run row."""
    frames = split_frames(spark, root)
    cached = frames["toy"].persist()
    toy = cached
    try:
        model = pipeline().fit(toy)
        home = model_home(spark, root)
        save_model(spark, model, f"{home}/delay_model")
        n_train = toy.where(usable_rows()).count()
    finally:
        cached.unpersist()
    test = frames["test"]
    scored = model.transform(test)
    summary = M.squared_error_summary(scored, LABEL)
    test_rows = test.count()
    s = summary.collect()[0]
    rmse = None if s["rmse"] is None else float(s["rmse"])
    row = spark.createDataFrame(
        [(1, "LinearRegression", params_text(), int(n_train), int(test_rows), int(s["n_scored"]), rmse)],
        "run int, model string, params string, n_train bigint, n_test bigint, n_scored bigint, rmse double")
    log_run(spark, f"{home}/run_log", "LinearRegression", params_text(), s["n_scored"], rmse, n_train, test_rows)
    return model, row


def saved_model(spark: SparkSession, root: str) -> PipelineModel:
    """The saved delay model, trained first if none was saved yet."""
    path = f"{model_home(spark, root)}/delay_model"
    if not path_exists(spark, f"{path}/_SUCCESS"):
        fit_delay_model(spark, root)
    return PipelineModel.load(path)


def delay_model_run(spark: SparkSession, root: str) -> DataFrame:
    """Split, train on toy, score test, log the run; one row describing the run."""
    return fit_delay_model(spark, root)[1]


def delay_scoring(spark: SparkSession, root: str) -> DataFrame:
    """Predictions of the saved delay model for every scorable test row."""
    test = split_frames(spark, root)["test"]
    return saved_model(spark, root).transform(test).select(*KEYS, LABEL, "prediction")


def delay_regression_fit(spark: SparkSession, root: str) -> DataFrame:
    """Intercept and coefficient of every slot of the fitted model, with slot names."""
    model = saved_model(spark, root)
    return spark.createDataFrame(M.coefficients(model, CATEGORICAL_FEATURES, NUMERIC_FEATURES),
                                 "term string, position int, coefficient double")


def cohort_batch_scoring(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Score the whole cohort with the saved model; write predictions by year."""
    out = out or work_dir(spark, "cohort_predictions")
    cohort = takeoff_cohort_of(read_table(spark, root, "flights"))
    scored = saved_model(spark, root).transform(cohort).select(*KEYS, "year", LABEL, "prediction")
    scored.write.mode("errorifexists").partitionBy("year").parquet(out)
    return spark.read.parquet(out).select(*KEYS, "year", LABEL, "prediction")


def baseline_rmse(spark: SparkSession, root: str) -> DataFrame:
    """RMSE of predicting the arrival delay by the departure delay, on test."""
    test = split_frames(spark, root)["test"]
    both = test.where(F.col("DEP_DELAY").isNotNull() & F.col(LABEL).isNotNull())
    return both.agg(F.count(F.lit(1)).alias("n"),
                    M.rmse(F.col(LABEL).cast("double"), F.col("DEP_DELAY").cast("double")).alias("rmse"))


TUNING_SCHEMA = "elastic_net double, reg double, rmse double, best boolean"


def tune(spark: SparkSession, root: str) -> DataFrame:
    """Cross-validate the grid on toy with keyed folds; save the report and the refitted best.

    Every grid point and fold refits the whole pipeline, feature stages
    included; up to four fits run at once.
    """
    toy = split_frames(spark, root)["toy"]
    cached = toy.withColumn("fold", F.floor(F.lit(float(FOLDS)) * draw(toy, "fold", SEED, KEYS)).cast("int")).persist()
    toy = cached
    try:
        est = pipeline()
        cv = M.cross_validate(est, M.param_grid(est, TUNING_GRID), toy, LABEL, "fold", FOLDS)
    finally:
        cached.unpersist()
    home = model_home(spark, root)
    save_model(spark, cv.bestModel, f"{home}/tuned_model")
    report = spark.createDataFrame(M.tuning_report(cv, TUNING_GRID), TUNING_SCHEMA)
    report.coalesce(1).write.mode("overwrite").parquet(f"{home}/tuning_report")
    return spark.read.parquet(f"{home}/tuning_report")


def delay_model_tuning(spark: SparkSession, root: str) -> DataFrame:
    """Mean cross-validated error per grid point; the best one is refitted and kept."""
    return tune(spark, root)


def tuned_model(spark: SparkSession, root: str) -> tuple[PipelineModel, tuple]:
    """The kept refit of the best grid point and its report row; tunes first if none is kept."""
    home = model_home(spark, root)
    if not (path_exists(spark, f"{home}/tuned_model/_SUCCESS") and path_exists(spark, f"{home}/tuning_report")):
        tune(spark, root)
    best = spark.read.parquet(f"{home}/tuning_report").where(F.col("best")).collect()[0]
    return PipelineModel.load(f"{home}/tuned_model"), (best["elastic_net"], best["reg"])


def tuned_model_evaluation(spark: SparkSession, root: str) -> DataFrame:
    """The refitted best grid point scored on test."""
    model, (en, reg) = tuned_model(spark, root)
    test = split_frames(spark, root)["test"]
    summary = M.squared_error_summary(model.transform(test), LABEL)
    return summary.select(F.lit(en).alias("elastic_net"), F.lit(reg).alias("reg"), "n_scored", "rmse")


def single_feature_regression(spark: SparkSession, root: str) -> DataFrame:
    """Exact converged elastic-net fit of arrival delay on departure delay over train."""
    train = split_frames(spark, root)["train"]
    return M.one_feature_fit(train, "DEP_DELAY", LABEL, MODEL_REG, MODEL_ELASTIC_NET)


def single_feature_cv(spark: SparkSession, root: str) -> DataFrame:
    """Five-fold CV of the exact one-feature elastic net over the tuning grid."""
    train = split_frames(spark, root)["train"]
    fold = F.floor(F.lit(float(FOLDS)) * draw(train, "fold", SEED, KEYS)).cast("int")
    return M.one_feature_cv(train, "DEP_DELAY", LABEL, fold, TUNING_GRID, FOLDS)


def _test_train_sql() -> tuple[str, str]:
    from tarmac.plans.sampling import TRAIN_TEST_SPLIT_SQL
    return (f"SELECT * FROM ({TRAIN_TEST_SPLIT_SQL}) WHERE split = 'test'",
            f"SELECT * FROM ({TRAIN_TEST_SPLIT_SQL}) WHERE split = 'train'")


def _fold_sql() -> str:
    from tarmac.plans.sampling import _u
    return f"CAST(floor({FOLDS} * {_u('fold', SEED)}) AS INTEGER)"


_TEST, _TRAINING = _test_train_sql()
BASELINE_RMSE_SQL = (
    f"SELECT count(*) AS n, sqrt(avg(power(CAST(DEP_DELAY AS DOUBLE) - CAST(ARR_DELAY AS DOUBLE), 2))) AS rmse "
    f"FROM ({_TEST}) WHERE DEP_DELAY IS NOT NULL AND ARR_DELAY IS NOT NULL")
_SUMS = ("count(*) AS n, sum(x) AS sx, sum(y) AS sy, sum(x * x) AS sxx, sum(y * y) AS syy, sum(x * y) AS sxy")
_XY = f"SELECT CAST(DEP_DELAY AS DOUBLE) AS x, CAST(ARR_DELAY AS DOUBLE) AS y, {_fold_sql()} AS fold FROM ({_TRAINING}) " \
      "WHERE DEP_DELAY IS NOT NULL AND ARR_DELAY IS NOT NULL"


def _fit_sql(n: str, sx: str, sy: str, sxx: str, syy: str, sxy: str, reg: str, en: str) -> tuple[str, str]:
    mx, my = f"({sx} / {n})", f"({sy} / {n})"
    sdx = f"sqrt({sxx} / {n} - {mx} * {mx})"
    sdy = f"sqrt({syy} / {n} - {my} * {my})"
    r = f"(({sxy} / {n} - {mx} * {my}) / ({sdx} * {sdy}))"
    slope = (f"(({sdy} / {sdx}) * sign({r}) * greatest(abs({r}) - {reg} * {en} / {sdy}, 0) "
             f"/ (1 + {reg} * (1 - {en}) / {sdy}))")
    return slope, f"({my} - {slope} * {mx})"


_S, _I = _fit_sql("n", "sx", "sy", "sxx", "syy", "sxy", str(MODEL_REG), str(MODEL_ELASTIC_NET))
SINGLE_FEATURE_REGRESSION_SQL = f"SELECT n, {_S} AS slope, {_I} AS intercept FROM (SELECT {_SUMS} FROM ({_XY}))"
_TS, _TI = _fit_sql("(tn - n)", "(tsx - sx)", "(tsy - sy)", "(tsxx - sxx)", "(tsyy - syy)", "(tsxy - sxy)", "reg", "en")
SINGLE_FEATURE_CV_SQL = (
    f"WITH f AS (SELECT fold, {_SUMS} FROM ({_XY}) GROUP BY fold), "
    "t AS (SELECT *, sum(n) OVER () AS tn, sum(sx) OVER () AS tsx, sum(sy) OVER () AS tsy, "
    "sum(sxx) OVER () AS tsxx, sum(syy) OVER () AS tsyy, sum(sxy) OVER () AS tsxy FROM f), "
    "g AS (SELECT CAST(en AS DOUBLE) AS en, CAST(reg AS DOUBLE) AS reg FROM (VALUES " + ", ".join(f"({en}, {reg})" for en, reg in TUNING_GRID) + ") v(en, reg)), "
    f"p AS (SELECT en, reg, t.*, {_TS} AS b, {_TI} AS a FROM t, g) "
    "SELECT en AS elastic_net, reg, sum(sqrt(greatest(syy - 2 * a * sy - 2 * b * sxy + a * a * n + 2 * a * b * sx "
    f"+ b * b * sxx, 0) / n)) / {FOLDS} AS rmse FROM p GROUP BY en, reg")
