"""The delay model: closed forms against MLlib, tuning folds, and held-out quality."""

from __future__ import annotations

import math

import pytest
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import functions as F

from tarmac.flights import MODEL_ELASTIC_NET, MODEL_REG
from tarmac.operators import models as M
from tarmac.operators.sampling import draw
from tarmac.plans import modelling
from tarmac.plans.sampling import split_frames


def test_closed_form_equals_a_converged_mllib_fit(spark, small):
    train = split_frames(spark, small)["train"].where("DEP_DELAY IS NOT NULL AND ARR_DELAY IS NOT NULL")
    closed = M.one_feature_fit(train, "DEP_DELAY", "ARR_DELAY", MODEL_REG, MODEL_ELASTIC_NET).collect()[0]
    data = VectorAssembler(inputCols=["DEP_DELAY"], outputCol="f").transform(
        train.withColumn("ARR_DELAY", F.col("ARR_DELAY").cast("double")))
    fit = LinearRegression(featuresCol="f", labelCol="ARR_DELAY", regParam=MODEL_REG,
                           elasticNetParam=MODEL_ELASTIC_NET, maxIter=500, tol=1e-12).fit(data)
    assert closed["n"] == train.count()
    assert closed["slope"] == pytest.approx(fit.coefficients[0], rel=1e-6)
    assert closed["intercept"] == pytest.approx(fit.intercept, rel=1e-6, abs=1e-6)


def test_one_feature_cv_equals_brute_force(spark, small):
    train = split_frames(spark, small)["train"]
    fold = F.floor(F.lit(5.0) * draw(train, "fold", 42, modelling.KEYS)).cast("int")
    got = {(r["elastic_net"], r["reg"]): r["rmse"] for r in modelling.single_feature_cv(spark, small).collect()}
    rows = train.select(F.col("DEP_DELAY").cast("double").alias("x"), F.col("ARR_DELAY").cast("double").alias("y"),
                        fold.alias("f")).where("x IS NOT NULL AND y IS NOT NULL").collect()
    for (en, reg), value in got.items():
        errs = []
        for k in range(5):
            fit_rows = spark.createDataFrame([(r.x, r.y) for r in rows if r.f != k], "x double, y double")
            one = M.one_feature_fit(fit_rows, "x", "y", reg, en).collect()[0]
            held = [(r.x, r.y) for r in rows if r.f == k]
            errs.append(math.sqrt(sum((y - one["intercept"] - one["slope"] * x) ** 2 for x, y in held) / len(held)))
        assert value == pytest.approx(sum(errs) / 5, rel=1e-9)


def _scored_quality(spark, root):
    run = modelling.delay_model_run(spark, root).collect()[0]
    scored = modelling.delay_scoring(spark, root)
    stats = scored.agg(F.count(F.lit(1)).alias("n"), F.stddev_pop("ARR_DELAY").alias("sd"),
                       M.rmse(F.col("ARR_DELAY").cast("double"), F.col("prediction")).alias("rmse")).collect()[0]
    return run, stats


def test_delay_model_learns_and_scoring_reuses_the_saved_model(spark, data_dir):
    root = f"{data_dir}/sf0.1"
    run, stats = _scored_quality(spark, root)
    assert stats["n"] == run["n_scored"] > 0
    assert run["rmse"] == pytest.approx(stats["rmse"], rel=1e-9)
    assert run["rmse"] < 0.5 * stats["sd"]
    assert 0 < run["n_train"] and run["n_scored"] <= run["n_test"]
    log = spark.read.parquet(f"{modelling.model_home(spark, root)}/run_log")
    assert log.count() >= 1


@pytest.mark.xfail(strict=True, reason="about 2,500 training rows for about 2,400 flight-number slots: "
                                       "five iterations overfit at this scale")
def test_delay_model_quality_on_the_smallest_training_set(spark, medium):
    run, stats = _scored_quality(spark, medium)
    assert run["rmse"] < 0.5 * stats["sd"]


def test_batch_scoring_agrees_with_test_scoring(spark, medium):
    scored = modelling.delay_scoring(spark, medium)
    cohort = modelling.cohort_batch_scoring(spark, medium)
    keys = modelling.KEYS + ["ARR_DELAY", "prediction"]
    assert scored.select(*keys).exceptAll(cohort.select(*keys)).count() == 0


def test_tuning_reports_the_grid_and_marks_one_best(spark, small):
    report = modelling.delay_model_tuning(spark, small).collect()
    assert [(r["elastic_net"], r["reg"]) for r in report] == [(0.2, 0.02), (0.2, 0.03), (0.3, 0.02), (0.3, 0.03)]
    assert sum(r["best"] for r in report) == 1
    best = min(report, key=lambda r: r["rmse"])
    assert best["best"]


def test_coefficients_name_every_slot(spark, small):
    coef = modelling.delay_regression_fit(spark, small).collect()
    assert coef[0]["term"] == "intercept" and coef[0]["position"] is None
    assert [r["position"] for r in coef[1:]] == list(range(len(coef) - 1))
    assert coef[-1]["term"] == "DISTANCE"


def _planted(spark, n=600):
    """Rows made up for the test: delay = 3 + 2 * departure delay + a carrier effect, tiny noise."""
    import random
    rnd = random.Random(11)
    effect = {"AA": 0.0, "BB": 5.0, "CC": -4.0}
    rows = []
    for i in range(n):
        carrier = rnd.choice(sorted(effect))
        dep = float(rnd.randint(-10, 60))
        rows.append((carrier, 100 + i % 7, f"O{i % 5}", f"D{i % 4}", float(10 + i % 9), dep, float(90 + i % 13),
                     float(500 + i % 17), float(3 + 2 * dep + effect[carrier] + rnd.uniform(-0.5, 0.5)), (i // 5) % 5))
    schema = ("OP_CARRIER string, OP_CARRIER_FL_NUM int, ORIGIN string, DEST string, TAXI_OUT double, "
              "DEP_DELAY double, CRS_ELAPSED_TIME double, DISTANCE double, ARR_DELAY double, fold int")
    return spark.createDataFrame(rows, schema)


def test_planted_coefficients_are_recovered(spark):
    df = _planted(spark)
    closed = M.one_feature_fit(df.where(F.col("OP_CARRIER") == "AA"), "DEP_DELAY", "ARR_DELAY", 0.0, 0.0).collect()[0]
    assert closed["slope"] == pytest.approx(2.0, abs=0.01) and closed["intercept"] == pytest.approx(3.0, abs=0.2)
    model = modelling.pipeline(max_iter=200, reg=0.0, elastic_net=0.0).fit(df)
    scored = model.transform(df)
    err = scored.agg(M.rmse(F.col("ARR_DELAY"), F.col("prediction")).alias("r")).collect()[0]["r"]
    assert err < 0.5
    terms = {t: c for t, _, c in M.coefficients(model, modelling.CATEGORICAL_FEATURES, modelling.NUMERIC_FEATURES)}
    dep_std = df.agg(F.stddev_samp("DEP_DELAY")).collect()[0][0]
    assert terms["DEP_DELAY"] / dep_std == pytest.approx(2.0, abs=0.02)


def test_shared_feature_fits_equal_a_plain_pipeline(spark):
    from pyspark.ml import Pipeline
    df = _planted(spark).persist()
    shared = modelling.pipeline()
    plain = Pipeline(stages=shared.getStages())
    grid = M.param_grid(shared, modelling.TUNING_GRID)
    a = M.cross_validate(shared, grid, df, "ARR_DELAY", "fold", 5)
    b = M.cross_validate(plain, grid, df, "ARR_DELAY", "fold", 5)
    assert all(m == m for m in a.avgMetrics)
    assert a.avgMetrics == pytest.approx(b.avgMetrics, rel=1e-9)
    df.unpersist()


def _tuning_quality(spark, root):
    report = modelling.delay_model_tuning(spark, root).collect()
    toy = split_frames(spark, root)["toy"]
    sd = toy.agg(F.stddev_pop("ARR_DELAY")).collect()[0][0]
    evaluation = modelling.tuned_model_evaluation(spark, root).collect()[0]
    scored = modelling.tuned_model(spark, root)[0].transform(split_frames(spark, root)["test"])
    test_sd = scored.agg(F.stddev_pop("ARR_DELAY")).collect()[0][0]
    return report, sd, evaluation, test_sd


def test_tuned_model_quality(spark, data_dir):
    report, sd, evaluation, test_sd = _tuning_quality(spark, f"{data_dir}/sf0.1")
    assert all(r["rmse"] < 0.5 * sd for r in report)
    best = [r for r in report if r["best"]][0]
    assert (evaluation["elastic_net"], evaluation["reg"]) == (best["elastic_net"], best["reg"])
    assert evaluation["rmse"] < 0.5 * test_sd


@pytest.mark.xfail(strict=True, reason="the smallest training set overfits at five iterations")
def test_tuned_model_quality_on_the_smallest_training_set(spark, medium):
    report, sd, evaluation, test_sd = _tuning_quality(spark, medium)
    assert all(r["rmse"] < 0.5 * sd for r in report) and evaluation["rmse"] < 0.5 * test_sd
