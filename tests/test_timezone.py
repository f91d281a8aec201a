"""Calendar parts are taken in UTC whatever the session time zone."""

from __future__ import annotations

import pytest

from tarmac.plans import delays, delivery, operations, profile, sampling

from .helpers import assert_same, duck

JOBS = [(profile, "rows_per_year"), (delays, "daily_carrier_delay"), (delays, "carrier_year_delay"),
        (sampling, "keyed_sample"), (delivery, "yearly_csv_load"), (delivery, "late_delivered_rows"),
        (profile, "takeoff_cohort"), (operations, "cancellation_by_airport_month")]


@pytest.fixture()
def pacific(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    yield spark
    spark.conf.set("spark.sql.session.timeZone", before)


@pytest.mark.parametrize("module,job", JOBS, ids=[j for _, j in JOBS])
def test_results_do_not_depend_on_session_time_zone(pacific, small, module, job):
    assert_same(getattr(module, job)(pacific, small), duck(small), getattr(module, f"{job.upper()}_SQL"))
