"""Properties over generated rows: rule counts, NULL counts and keyed draws."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tarmac.operators import profile as P
from tarmac.operators import quality as Q
from tarmac.operators import sampling as S

ROW = st.tuples(
    st.one_of(st.none(), st.sampled_from([0.0, 1.0])),
    st.one_of(st.none(), st.floats(-50, 50, allow_nan=False, width=32)),
    st.one_of(st.none(), st.sampled_from(["A", "B", "", " b"])),
    st.integers(0, 30),
)
SCHEMA = "flag float, x float, code string, k int"
SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(st.lists(ROW, max_size=40))
def test_implication_equals_the_two_count_form(spark, rows):
    df = spark.createDataFrame(rows, SCHEMA)
    premise, conclusion = F.col("flag") == 0, F.col("code").isNull()
    report = Q.validate(df, [Q.implies("R", premise, conclusion)]).collect()[0]
    both = df.where(premise & conclusion).count()
    assert report["checked"] == df.where(premise).count()
    assert report["observed"] == report["checked"] - both


@SETTINGS
@given(st.lists(ROW, max_size=40))
def test_nulls_plus_values_equal_rows(spark, rows):
    df = spark.createDataFrame(rows, SCHEMA)
    nulls = P.null_counts(df).collect()[0]
    values = df.agg(*[F.count(c).alias(c) for c in df.columns]).collect()[0]
    assert all(nulls[c] + values[c] == len(rows) for c in df.columns)


@SETTINGS
@given(st.lists(ROW, min_size=1, max_size=40), st.integers(1, 6))
def test_keyed_draws_ignore_partitioning_and_splits_cover_all_rows(spark, rows, parts):
    df = spark.createDataFrame(rows, SCHEMA)
    a = S.keyed_sample(df, 0.5, 7, ["k", "code"])
    b = S.keyed_sample(df.repartition(parts), 0.5, 7, ["k", "code"])
    assert sorted(a.collect(), key=repr) == sorted(b.collect(), key=repr)
    split = S.keyed_split(df, 0.8, 7, ["k", "code"])
    assert split.where(F.col("split").isin("train", "test")).count() == len(rows)
