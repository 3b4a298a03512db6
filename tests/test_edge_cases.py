"""Edge cases of the monitor's rules: empty input, start dates, bad levels, ties."""

from __future__ import annotations

import datetime as dt

import pytest

from builders import GOLDEN, catalog, d, observations
from ratelens.functions.columns import two_decimals
from ratelens.operators import reports, views
from ratelens.plans.monitor import DEFAULTS, MonitorParams, build_metrics
from ratelens.plans.report import single_panel_run
from ratelens.session import run_folder
from ratelens.sinks import datasets


def _metrics(spark, rows, start=DEFAULTS.start_date):
    params = MonitorParams(start_date=start)
    return build_metrics(observations(spark, rows), catalog(spark), params)


def test_empty_panel_writes_typed_empty_datasets(spark):
    out = run_folder(spark, "edge-empty")
    kpis = single_panel_run(observations(spark, GOLDEN), catalog(spark), 999, out)
    assert kpis.count() == 0
    trend = datasets.read(spark, out, "trend").collect()
    assert [tuple(r) for r in trend] == [(None, None, None, "down")]
    fisher = datasets.read(spark, out, "fisher_gap")
    assert fisher.count() == 0
    assert dict(fisher.dtypes) == {
        "date": "date", "dgs10": "double", "inflation_yoy": "double", "real_rate_10y": "double"
    }


def test_golden_single_panel_run_returns_one_kpis_row(spark):
    out = run_folder(spark, "edge-golden")
    kpis = single_panel_run(observations(spark, GOLDEN), catalog(spark), 1, out).collect()
    assert len(kpis) == 1 and "entity" not in kpis[0].asDict()
    assert kpis[0].last_observation_date == d("2012-01-01")


def test_earlier_start_date_changes_nothing_published(spark):
    base = _metrics(spark, GOLDEN).orderBy("date").collect()
    early = _metrics(spark, GOLDEN, dt.date(2009, 1, 1)).orderBy("date").collect()
    assert [tuple(r) for r in base] == [tuple(r) for r in early]


def test_later_start_date_leaves_one_month(spark):
    metrics = _metrics(spark, GOLDEN, dt.date(2010, 2, 1))
    rows = metrics.collect()
    assert [r.date for r in rows] == [d("2012-01-01")]
    trend = reports.rate_trend(metrics).collect()[0]
    assert trend.prior_6m_avg is None and trend.trend_direction == "down"


@pytest.mark.parametrize("level", [0.0, -5.0])
def test_non_positive_first_index_gives_no_division_error(spark, level):
    rows = [(r[0], r[1], level) if (r[0], r[1]) == ("2010-01-01", "CPIAUCSL") else r for r in GOLDEN]
    assert [r.date for r in _metrics(spark, rows).collect()] == [d("2012-01-01")]


def test_without_deposit_series_gap_is_null(spark):
    rows = [r for r in GOLDEN if r[1] != "MMNRNJ"]
    metrics = _metrics(spark, rows)
    assert reports.deposit_vs_loan(metrics).count() == 1
    kpis = reports.kpi_snapshot(metrics)
    assert kpis.collect()[0].deposit_loan_gap_pct is None
    assert reports.kpi_summary(kpis).collect()[0].deposit_loan_gap_pp == "N/A"


def test_without_yield_everything_is_empty(spark):
    metrics = _metrics(spark, [r for r in GOLDEN if r[1] != "DGS10"])
    assert metrics.count() == 0
    assert reports.deposit_vs_loan(metrics).count() == 0
    assert reports.kpi_snapshot(metrics).count() == 0


def _ranked(spark, values):
    start = dt.date(2011, 1, 1)
    rows = [
        (1, dt.date(start.year + (start.month - 1 + i) // 12, (start.month - 1 + i) % 12 + 1, 1), v)
        for i, v in enumerate(values)
    ]
    return spark.createDataFrame(rows, "entity bigint, date date, real_rate_10y double")


def test_trend_rises_with_rising_real_rates(spark):
    row = reports.rate_trend(_ranked(spark, [1.0, 2.0, 3.0, 4.0, 5.0, 6.0, 7.0, 8.0])).collect()[0]
    assert (row.recent_6m_avg, row.prior_6m_avg, row.trend_delta, row.trend_direction) == (
        5.5, 1.5, 4.0, "up"
    )


def test_flat_trend_is_down(spark):
    row = reports.rate_trend(_ranked(spark, [1.5] * 12)).collect()[0]
    assert row.trend_delta == 0 and row.trend_direction == "down"


def test_view_tie_breaks(spark):
    later_load = dt.datetime(2011, 1, 5, 9)
    rows = [
        ("2011-01-03", "DGS10", 1.0, "2011-01-04", dt.datetime(2011, 1, 4, 9)),
        ("2011-01-03", "DGS10", 2.0, "2011-01-04", later_load),
        ("2011-01-04", "DGS10", None, "2011-01-05", later_load),
        ("2011-01-04", "DGS10", 3.0, "2011-01-05", later_load),
        ("2011-01-04", "DGS10", 2.5, "2011-01-05", later_load),
        ("2011-01-05", "DGS10", 9.0, "2011-01-06", later_load),
        ("2011-01-05", "DGS10", 4.0, "2011-01-20", dt.datetime(2011, 1, 1)),
    ]
    view = views.current_view(observations(spark, rows), catalog(spark))
    got = {r.date: (r.value, r.vintages) for r in view.collect()}
    assert got == {
        d("2011-01-03"): (2.0, 1),
        d("2011-01-04"): (3.0, 1),
        d("2011-01-05"): (4.0, 2),
    }


def test_display_values(spark):
    df = spark.createDataFrame(
        [(2.675,), (0.125,), (1234.5,), (None,), (-0.001,), (float("nan"),), (float("inf"),)],
        "x double",
    )
    shown = [r[0] for r in df.select(two_decimals("x")).collect()]
    assert shown == ["2.67", "0.12", "1234.50", "N/A", "-0.00", "nan", "inf"]
