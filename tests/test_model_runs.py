"""Model runs over time: the log, a new delivery and the next year."""

from __future__ import annotations

import pytest

from tarmac.operators import models as M
from tarmac.plans import model_runs, modelling
from tarmac.plans.profile import takeoff_cohort


def test_the_report_keeps_runs_logged_before(spark, small, scratch):
    log = f"{scratch}/log"
    first = model_runs.run_report(spark, small, log=log).orderBy("run").collect()
    both = model_runs.run_report(spark, small, log=log).orderBy("run").collect()
    assert [r.run for r in both] == [1, 2, 3, 4, 5, 6] and both[:3] == first
    assert len({r.run_id for r in both}) == 6 and len({r.n_scored for r in both}) == 1
    assert [r.logged_at for r in both] == sorted(r.logged_at for r in both)
    evaluation = modelling.tuned_model_evaluation(spark, small).first()
    assert (first[2].n_scored, first[2].rmse) == (evaluation.n_scored, pytest.approx(evaluation.rmse))


def test_a_new_delivery_is_scored_without_fitting(spark, small, monkeypatch):
    modelling.saved_model(spark, small)
    monkeypatch.setattr(modelling, "fit_delay_model", None)
    scored = model_runs.new_delivery_scoring(spark, small)
    rows = scored.collect()
    assert rows and len({r.line_id for r in rows}) == len(rows)
    assert all(r.prediction is not None and r.ARR_DELAY is not None for r in rows)


def test_each_year_is_scored_by_the_model_of_the_year_before(spark, small):
    rows = {r.year: r for r in model_runs.yearly_model_backtest(spark, small).collect()}
    cohort = takeoff_cohort(spark, small)
    assert sorted(rows) == list(range(2010, 2019))
    train, test = cohort.where("year = 2012"), cohort.where("year = 2013")
    plain = M.squared_error_summary(modelling.pipeline().fit(train).transform(test), "ARR_DELAY").first()
    found = rows[2013]
    assert (found.n_train, found.n_test) == (train.where(modelling.usable_rows()).count(), test.count())
    assert found.n_scored == plain.n_scored and found.rmse == (plain.rmse and pytest.approx(plain.rmse))
