"""Plan shape: one scan per suite, pruned columns, pushed filters, no Python in the hot path."""

from __future__ import annotations

from pyspark.sql import functions as F

from tarmac.operators.explore import group_stats
from tarmac.operators.quality import validate
from tarmac.plans import delays, delivery, profile, quality, sampling


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _scans(df) -> int:
    return _plan(df).count("FileScan parquet")


def test_whole_rule_suite_is_one_scan(spark, small):
    assert _scans(validate(spark.read.parquet(f"{small}/flights.parquet"), quality.flight_rules())) == 1
    assert _scans(quality.expected_count_checks(spark, small)) == 1


def test_null_profiles_are_one_scan(spark, small):
    assert _scans(profile.null_profile(spark, small)) == 1
    assert _scans(profile.cohort_null_profile(spark, small)) == 1


def test_four_rankings_share_one_scan(spark, small):
    assert _scans(delays.exploration_stats(delays.flights(spark, small))) == 1


def test_projection_and_filter_reach_the_scan(spark, small):
    late = group_stats(delays.flights(spark, small), "OP_CARRIER", "ARR_DELAY", where=F.col("ARR_DELAY") > 0)
    text = _plan(late)
    assert "GreaterThan(ARR_DELAY,0.0)" in text
    assert "ReadSchema: struct<OP_CARRIER:string,ARR_DELAY:float>" in text
    text = _plan(delivery.selected_years_load(spark, small))
    assert "StringStartsWith(file_name,ontime_2012_)" in text


def test_no_python_evaluation_in_jobs(spark, small):
    for df in (sampling.pair_samples(spark, small), delivery.repeated_lines(spark, small),
               quality.rule_violation_rows(spark, small), delays.delay_exploration(spark, small)):
        text = _plan(df)
        assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text
