"""The arrival-delay model: MLlib pipeline, scoring, errors and tuning.

``delay_pipeline`` chains the feature stages and an elastic-net linear
regression so that fitting, saving, loading and cross-validating always treat
features and model together (features are refitted on each training fold,
which keeps validation folds from leaking into the scaling or the indexes).

``one_feature_fit`` is the exact optimum of the same regression for a single
feature, from sufficient statistics; ``one_feature_cv`` cross-validates it
from per-fold sums, so a grid over any number of folds costs one scan.
"""

from __future__ import annotations

import threading
from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.evaluation import Evaluator
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.ml.tuning import CrossValidator
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


class SharedFeaturePipeline(Pipeline):
    """A pipeline that fits its feature stages once per training set during a grid search.

    When every parameter map of ``fitMultiple`` sets only parameters of the
    last stage, the feature stages are fitted once on the given training set
    (one cross-validation fold), its transformed rows are persisted, and only
    the last stage is fitted per grid point.  Nothing leaks between folds: each
    training fold still gets its own feature fit.  Otherwise it behaves as a
    plain ``Pipeline``.
    """

    def fitMultiple(self, dataset, paramMaps):
        stages = self.getStages()
        last = stages[-1]
        if len(stages) < 2 or any(p not in last.params for pm in paramMaps for p in pm):
            return super().fitMultiple(dataset, paramMaps)
        features = Pipeline(stages=stages[:-1]).fit(dataset)
        prepared = features.transform(dataset).persist()
        return _SharedFitIterator(features, last, prepared, list(paramMaps))


class _SharedFitIterator:
    """Thread-safe iterator of (index, model), as grid searches consume fits from several threads."""

    def __init__(self, features: PipelineModel, last, prepared: DataFrame, param_maps: list):
        self.features, self.last, self.prepared, self.param_maps = features, last, prepared, param_maps
        self.lock = threading.Lock()
        self.next_index = 0
        self.finished = 0

    def __iter__(self):
        return self

    def __next__(self):
        with self.lock:
            index = self.next_index
            if index >= len(self.param_maps):
                raise StopIteration
            self.next_index += 1
        try:
            fitted = self.last.fit(self.prepared, self.param_maps[index])
        finally:
            with self.lock:
                self.finished += 1
                if self.finished == len(self.param_maps):
                    self.prepared.unpersist()
        return index, PipelineModel(self.features.stages + [fitted])


def delay_pipeline(categorical: Sequence[str], numeric: Sequence[str], label: str,
                   max_iter: int, reg: float, elastic_net: float) -> Pipeline:
    """Index and one-hot the categories, assemble and scale the numerics, then regress."""
    index_cols = [f"{c}Index" for c in categorical]
    ohe_cols = [f"{c}OHE" for c in categorical]
    stages = [
        StringIndexer(inputCols=list(categorical), outputCols=index_cols, handleInvalid="skip",
                      stringOrderType="frequencyDesc"),
        OneHotEncoder(inputCols=index_cols, outputCols=ohe_cols, dropLast=True),
        VectorAssembler(inputCols=list(numeric), outputCol="features", handleInvalid="skip"),
        StandardScaler(inputCol="features", outputCol="features_scaled", withMean=False, withStd=True),
        VectorAssembler(inputCols=ohe_cols + ["features_scaled"], outputCol="features_vector"),
        LinearRegression(featuresCol="features_vector", labelCol=label, predictionCol="prediction",
                         maxIter=max_iter, regParam=reg, elasticNetParam=elastic_net, solver="l-bfgs"),
    ]
    return SharedFeaturePipeline(stages=stages)


def regression_stage(pipeline: Pipeline) -> LinearRegression:
    return pipeline.getStages()[-1]


def param_grid(pipeline: Pipeline, points: Sequence[tuple[float, float]]) -> list[dict]:
    """Grid over (elastic net share, penalty), in the given order."""
    lr = regression_stage(pipeline)
    return [{lr.elasticNetParam: en, lr.regParam: reg} for en, reg in points]


def squared_error_summary(scored: DataFrame, label: str, prediction: str = "prediction") -> DataFrame:
    """One row: n_scored and rmse over the scored rows."""
    err = F.col(prediction) - F.col(label).cast("double")
    return scored.agg(F.count(F.lit(1)).alias("n_scored"), F.sqrt(F.avg(err * err)).alias("rmse"))


def rmse(label: Column, prediction: Column) -> Column:
    err = prediction - label
    return F.sqrt(F.avg(err * err))


class RmseEvaluator(Evaluator):
    """Root mean squared error of scored rows, NaN when no row could be scored.

    A fold whose rows all carry categories unseen in the other folds scores no
    row; it then has no error rather than failing the whole search.
    """

    def __init__(self, label: str, prediction: str = "prediction"):
        super().__init__()
        self.label, self.prediction = label, prediction

    def _evaluate(self, dataset: DataFrame) -> float:
        row = dataset.agg(rmse(F.col(self.label).cast("double"), F.col(self.prediction)).alias("r")).collect()[0]
        return float("nan") if row["r"] is None else float(row["r"])

    def isLargerBetter(self) -> bool:
        return False


def cross_validate(pipeline: Pipeline, grid: list[dict], df: DataFrame, label: str, fold_col: str,
                   folds: int, parallelism: int = 4):
    """Cross-validation over given folds; the best point is refitted on all rows."""
    evaluator = RmseEvaluator(label)
    cv = CrossValidator(estimator=pipeline, estimatorParamMaps=grid, evaluator=evaluator,
                        numFolds=folds, foldCol=fold_col, parallelism=parallelism)
    return cv.fit(df)


def tuning_report(cv_model, points: Sequence[tuple[float, float]]) -> list[tuple[float, float, float, bool]]:
    """(elastic_net, reg, mean rmse, best) per grid point, labels read from the parameter maps."""
    lr_maps = cv_model.getEstimatorParamMaps()
    metrics = list(cv_model.avgMetrics)
    best = min(range(len(metrics)), key=lambda i: metrics[i])
    rows = []
    for i, pm in enumerate(lr_maps):
        values = {p.name: v for p, v in pm.items()}
        rows.append((float(values["elasticNetParam"]), float(values["regParam"]), float(metrics[i]), i == best))
    return rows


def coefficients(model: PipelineModel, categorical: Sequence[str], numeric: Sequence[str]) -> list[tuple]:
    """(term, position, coefficient) of a fitted pipeline, intercept first (position NULL)."""
    indexer = model.stages[0]
    lr = model.stages[-1]
    terms = []
    for col, labels in zip(categorical, indexer.labelsArray):
        terms += [f"{col}={v}" for v in labels[:-1]]
    terms += list(numeric)
    coef = lr.coefficients.toArray().tolist()
    rows = [("intercept", None, float(lr.intercept))]
    rows += [(t, i, float(c)) for i, (t, c) in enumerate(zip(terms, coef))]
    return rows


def _sums(x: Column, y: Column) -> list[Column]:
    return [
        F.count(F.lit(1)).alias("n"), F.sum(x).alias("sx"), F.sum(y).alias("sy"),
        F.sum(x * x).alias("sxx"), F.sum(y * y).alias("syy"), F.sum(x * y).alias("sxy"),
    ]


def _fit_from_sums(n: Column, sx: Column, sy: Column, sxx: Column, syy: Column, sxy: Column,
                   reg: Column, en: Column) -> tuple[Column, Column]:
    """Slope and intercept of the converged one-feature elastic net, from raw sums.

    With population deviations sdx, sdy and correlation r:
    slope = (sdy/sdx) * sign(r) * max(|r| - reg*en/sdy, 0) / (1 + reg*(1-en)/sdy).
    """
    mx, my = sx / n, sy / n
    vx = sxx / n - mx * mx
    vy = syy / n - my * my
    cov = sxy / n - mx * my
    sdx, sdy = F.sqrt(vx), F.sqrt(vy)
    r = F.try_divide(cov, sdx * sdy)
    shrunk = F.greatest(F.abs(r) - reg * en / sdy, F.lit(0.0)) / (F.lit(1.0) + reg * (F.lit(1.0) - en) / sdy)
    slope = F.try_divide(sdy, sdx) * F.signum(r) * shrunk
    return slope, my - slope * mx


def one_feature_fit(df: DataFrame, x: str, y: str, reg: float, elastic_net: float) -> DataFrame:
    """One row: n, slope, intercept over rows with both x and y present."""
    xs, ys = F.col(x).cast("double"), F.col(y).cast("double")
    sums = df.where(xs.isNotNull() & ys.isNotNull()).agg(*_sums(xs, ys))
    slope, intercept = _fit_from_sums(*[F.col(c) for c in ("n", "sx", "sy", "sxx", "syy", "sxy")],
                                      F.lit(reg), F.lit(elastic_net))
    return sums.select("n", slope.alias("slope"), intercept.alias("intercept"))


def one_feature_cv(df: DataFrame, x: str, y: str, fold: Column, points: Sequence[tuple[float, float]],
                   folds: int) -> DataFrame:
    """Mean over folds of the held-out RMSE of the one-feature fit, per grid point.

    Sums per fold come from one aggregation; the fit for fold k uses the total
    minus fold k, and fold k's squared error expands into its own sums.
    """
    xs, ys = F.col(x).cast("double"), F.col(y).cast("double")
    per_fold = (df.where(xs.isNotNull() & ys.isNotNull()).withColumn("fold", fold)
                .groupBy("fold").agg(*_sums(xs, ys)))
    names = ["n", "sx", "sy", "sxx", "syy", "sxy"]
    # per_fold has one row per fold, so the totals window and the grid are tiny.
    everything = Window.partitionBy()
    grid = F.explode(F.array(*[
        F.struct(F.lit(float(en)).alias("elastic_net"), F.lit(float(r)).alias("reg")) for en, r in points
    ])).alias("g")
    with_totals = per_fold.select(*names, *[F.sum(c).over(everything).alias(f"t_{c}") for c in names])
    combos = with_totals.select(*names, *[f"t_{c}" for c in names], grid)
    combos = combos.select(*names, *[f"t_{c}" for c in names], "g.elastic_net", "g.reg")
    train = [F.col(f"t_{c}") - F.col(c) for c in names]
    slope, intercept = _fit_from_sums(*train, F.col("reg"), F.col("elastic_net"))
    a, b = intercept, slope
    sse = (F.col("syy") - 2 * a * F.col("sy") - 2 * b * F.col("sxy")
           + a * a * F.col("n") + 2 * a * b * F.col("sx") + b * b * F.col("sxx"))
    fold_rmse = F.sqrt(F.greatest(sse, F.lit(0.0)) / F.col("n"))
    scored = combos.select("elastic_net", "reg", fold_rmse.alias("fold_rmse"))
    return scored.groupBy("elastic_net", "reg").agg((F.sum("fold_rmse") / F.lit(folds)).alias("rmse"))
