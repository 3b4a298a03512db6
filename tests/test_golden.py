"""The hand-worked golden case: every published value of a fourteen-row input."""

from __future__ import annotations

import datetime as dt

import pytest

from builders import GOLDEN, catalog, d, observations
from ratelens.operators import reports
from ratelens.plans.monitor import DEFAULTS, MonitorParams, build_metrics, monthly_panel, monthly_values


@pytest.fixture(scope="module")
def golden_metrics(spark):
    return build_metrics(observations(spark, GOLDEN), catalog(spark)).orderBy("date").collect()


def test_spine_has_25_months_and_fedfunds_is_null(spark):
    panel = monthly_panel(monthly_values(observations(spark, GOLDEN), catalog(spark)))
    rows = panel.orderBy("date").collect()
    assert len(rows) == 25
    assert rows[0].date == d("2010-01-01") and rows[-1].date == d("2012-01-01")
    assert all(r.fedfunds is None for r in rows)
    # April 2011 ends in a NULL yield, so the month carries January's 3.40, never 9.99.
    april = [r for r in rows if r.date == d("2011-04-01")][0]
    assert april.dgs10 == pytest.approx(3.40)


def test_metrics_rows(golden_metrics):
    rows = golden_metrics
    assert len(rows) == 13
    assert [r.mortgage30us is None for r in rows[:2]] == [True, True]
    for r in rows[:6]:
        assert (r.dgs10, round(r.inflation_yoy, 6), round(r.real_rate_10y, 6)) == (3.40, 2.0, 1.4)
    for r in rows[6:12]:
        assert (r.dgs10, round(r.inflation_yoy, 6), round(r.real_rate_10y, 6)) == (2.80, 5.0, -2.2)
    last = rows[12]
    assert last.date == d("2012-01-01")
    assert round(last.inflation_yoy, 6) == 2.941176
    assert round(last.real_rate_10y, 6) == -1.041176


def test_published_datasets(spark):
    metrics = build_metrics(observations(spark, GOLDEN), catalog(spark))
    dvl = {r.product: r for r in reports.deposit_vs_loan(metrics).collect()}
    assert dvl["mortgage_30y"].nominal_yield == pytest.approx(3.90)
    assert round(dvl["mortgage_30y"].real_yield, 6) == 0.958824
    assert dvl["deposit_savings"].nominal_yield == pytest.approx(0.25)
    assert round(dvl["deposit_savings"].real_yield, 6) == -2.691176

    trend = reports.rate_trend(metrics).collect()[0]
    assert round(trend.recent_6m_avg, 6) == -2.006863
    assert round(trend.prior_6m_avg, 6) == 0.8
    assert round(trend.trend_delta, 6) == -2.806863
    assert trend.trend_direction == "down"

    kpis = reports.kpi_snapshot(metrics).collect()[0]
    assert round(kpis.current_real_rate_10y, 6) == -1.041176
    assert round(kpis.current_inflation_yoy, 6) == 2.941176
    assert kpis.current_dgs10 == pytest.approx(1.90)
    assert kpis.deposit_loan_gap_pct == pytest.approx(3.65)
    assert kpis.last_observation_date == d("2012-01-01")

    summary = reports.kpi_summary(reports.kpi_snapshot(metrics)).collect()[0]
    assert (
        summary.last_obs,
        summary.nominal_10y_pct,
        summary.inflation_yoy_pct,
        summary.real_rate_10y_pct,
        summary.deposit_loan_gap_pp,
    ) == ("2012-01-01", "1.90", "2.94", "-1.04", "3.65")


def test_default_parameters_are_the_monitors():
    assert DEFAULTS.start_date == dt.date(2010, 1, 1)
    assert DEFAULTS.origin == dt.date(2010, 1, 1)
    assert DEFAULTS.lag == 12


def test_single_panel_without_keys(spark):
    """With no panel key the chain runs on one panel, and the trend always has one row."""
    params = MonitorParams(keys=())
    obs = observations(spark, GOLDEN).drop("entity")
    metrics = build_metrics(obs, catalog(spark), params)
    assert metrics.columns[0] == "date" and metrics.count() == 13
    kpis = reports.kpi_snapshot(metrics, keys=()).collect()
    assert len(kpis) == 1 and round(kpis[0].current_real_rate_10y, 6) == -1.041176
    empty = build_metrics(obs.where("date < DATE '2000-01-01'"), catalog(spark), params)
    trend = reports.rate_trend(empty, keys=()).collect()
    assert [tuple(r) for r in trend] == [(None, None, None, "down")]
