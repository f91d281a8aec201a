"""Every job with reference SQL returns exactly what DuckDB computes from that SQL."""

from __future__ import annotations

import pytest

from tarmac.plans import (
    congestion,
    delays,
    delivery,
    discovery,
    features,
    history,
    master,
    modelling,
    operations,
    profile,
    quality,
    revisions,
    rotations,
    sampling,
    streaming,
    summaries,
)

from .helpers import assert_same, duck

MODULES = [congestion, delays, delivery, discovery, features, history, master, modelling, operations, profile, quality, revisions, rotations, sampling, streaming, summaries]
JOBS = sorted(
    ((m, name[: -len("_SQL")].lower())
     for m in MODULES
     for name in dir(m)
     if name.endswith("_SQL") and not name.startswith("_")
     and callable(getattr(m, name[: -len("_SQL")].lower(), None))),
    key=lambda mj: mj[1],
)


@pytest.mark.parametrize("module,job", JOBS, ids=[j for _, j in JOBS])
def test_matches_sql_on_small_tables(spark, small, module, job):
    assert_same(getattr(module, job)(spark, small), duck(small), getattr(module, f"{job.upper()}_SQL"))


@pytest.mark.parametrize("module,job", JOBS, ids=[j for _, j in JOBS])
def test_matches_sql_on_odd_tables(spark, odd, module, job):
    assert_same(getattr(module, job)(spark, odd), duck(odd), getattr(module, f"{job.upper()}_SQL"))


def test_every_exact_job_has_sql():
    assert len(JOBS) >= 60
