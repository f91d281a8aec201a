"""Feature tables against hand-computed values and against the MLlib stages they describe."""

from __future__ import annotations

import pytest
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from tarmac.flights import CATEGORICAL_FEATURES, NUMERIC_FEATURES
from tarmac.operators import features as FT
from tarmac.plans import features
from tarmac.plans.sampling import split_frames

ROWS = [(9, 1.0, 5.0), (10, 2.0, 5.0), (2, 3.0, 5.0), (2, 4.0, 5.0), (None, None, 5.0)]


@pytest.fixture()
def small_rows(spark):
    return spark.createDataFrame(ROWS, "k int, x double, z double")


def test_index_orders_by_frequency_then_text(small_rows):
    index = FT.index_categories(FT.category_counts(small_rows, ["k"]))
    got = [(r["value"], r["idx"]) for r in index.orderBy("idx").collect()]
    assert got == [("2", 0), ("10", 1), ("9", 2)]


def test_one_hot_drops_the_last_value(small_rows):
    slots = FT.one_hot_slots(FT.index_categories(FT.category_counts(small_rows, ["k"])), ["k"])
    got = {r["value"]: (r["slot"], r["position"]) for r in slots.collect()}
    assert got == {"2": (0, 0), "10": (1, 1), "9": (None, None)}


def test_numeric_vector_drops_missing_and_scaling_divides_by_sample_deviation(small_rows):
    vectors = FT.numeric_vector(small_rows, ["x", "z"], ["k"])
    assert vectors.count() == 4
    dev = FT.feature_deviations(vectors, 2)
    assert dev[0] == pytest.approx(1.2909944, rel=1e-6) and dev[1] == 0.0
    scaled = {r["k"]: r["features_scaled"] for r in FT.scale_features(vectors, dev).collect()}
    assert scaled[9] == pytest.approx([0.7745967, 0.0], rel=1e-6)


def test_mllib_stages_agree_with_the_tables(small_rows):
    indexer = StringIndexer(inputCol="k", outputCol="ki", handleInvalid="skip",
                            stringOrderType="frequencyDesc").fit(small_rows)
    assert list(indexer.labels) == ["2", "10", "9"]
    encoded = OneHotEncoder(inputCols=["ki"], outputCols=["kv"]).fit(indexer.transform(small_rows))
    got = {r["k"]: r["a"] for r in encoded.transform(indexer.transform(small_rows))
           .select("k", vector_to_array("kv").alias("a")).collect()}
    assert got == {9: [0.0, 0.0], 10: [0.0, 1.0], 2: [1.0, 0.0]}
    assembled = VectorAssembler(inputCols=["x", "z"], outputCol="v", handleInvalid="skip").transform(small_rows)
    scaler = StandardScaler(inputCol="v", outputCol="s", withMean=False, withStd=True).fit(assembled)
    assert list(scaler.std) == pytest.approx([1.2909944, 0.0], rel=1e-6)


def test_feature_matrix_matches_the_mllib_vector(spark, small):
    """Positions and values equal the non-zero entries of the fitted pipeline's vector."""
    train = split_frames(spark, small)["train"]
    from tarmac.operators.models import delay_pipeline
    stages = delay_pipeline(CATEGORICAL_FEATURES, NUMERIC_FEATURES, "ARR_DELAY", 1, 0.0, 0.0).getStages()[:-1]
    from pyspark.ml import Pipeline
    model = Pipeline(stages=stages).fit(train)
    keys = ["FL_DATE", "OP_CARRIER", "OP_CARRIER_FL_NUM", "ORIGIN", "DEST", "CRS_DEP_TIME", "DEP_DELAY"]
    mllib = model.transform(train).select(*keys, vector_to_array("features_vector").alias("a"))
    expected = {}
    for r in mllib.collect():
        nz = [(i, v) for i, v in enumerate(r["a"]) if v != 0]
        expected.setdefault(tuple(r[k] for k in keys[:-1]), []).append(
            (len(r["a"]), [i for i, _ in nz], [round(v, 9) for _, v in nz]))
    got = {}
    for r in features.feature_matrix(spark, small).collect():
        got.setdefault(tuple(r[k] for k in keys[:-1]), []).append(
            (r["width"], list(r["positions"]), [round(v, 9) for v in r["values"]]))
    assert sorted(got) == sorted(expected)
    for key in got:
        assert sorted(got[key]) == sorted(expected[key])


def test_category_index_counts_training_rows_only(spark, small):
    train = split_frames(spark, small)["train"]
    index = features.category_index(spark, small)
    carriers = index.where(F.col("column") == "OP_CARRIER").agg(F.sum("n")).collect()[0][0]
    assert carriers == train.where(F.col("OP_CARRIER").isNotNull()).count()
