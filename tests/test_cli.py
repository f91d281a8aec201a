"""The command-line runner finds every job and runs one."""

from __future__ import annotations

from tarmac.__main__ import jobs, main


def test_every_job_is_listed_with_a_summary():
    found = jobs()
    assert {"carrier_delay_ranking", "quality_rule_report", "delay_model_run", "streaming_line_load"} <= set(found)
    assert all((f.__doc__ or "").strip() for f in found.values())


def test_run_writes_the_result(spark, small, scratch):
    assert main(["run", "row_count", small, "--out", f"{scratch}/out"]) == 0
    assert spark.read.parquet(f"{scratch}/out").collect()[0]["rows"] == spark.read.parquet(
        f"{small}/flights.parquet").count()


def test_a_load_resumes_from_its_work_folder(small, scratch):
    for _ in range(2):
        assert main(["run", "streaming_line_load", small, "--work", f"{scratch}/work", "--show", "1"]) == 0
    assert main(["run", "row_count", small, "--work", f"{scratch}/work"]) == 2
