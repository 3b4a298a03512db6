"""The real-rate monitor as a chain of DataFrame steps, and its queries.

``MonitorParams`` holds the run's parameters with the monitor's defaults. The
builders take DataFrames; the query functions at the bottom take a session and
a folder of ``<table>.parquet`` datasets and return one result each.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratelens.functions.columns import month_start
from ratelens.operators import calendar, rates, reports, views
from ratelens.operators.calendar import DEFAULT_ORIGIN
from ratelens.operators.views import DEFAULT_START, KEYS, MONITOR_SERIES
from ratelens.session import checkpoint_root
from ratelens.sources import tables


@dataclass(frozen=True)
class MonitorParams:
    """Parameters of one monitor run."""

    series: Sequence[str] = MONITOR_SERIES
    start_date: date = DEFAULT_START
    origin: date = DEFAULT_ORIGIN
    lag: int = rates.DEFAULT_LAG
    keys: Sequence[str] = field(default=KEYS)


DEFAULTS = MonitorParams()


def monthly_values(
    observations: DataFrame,
    catalog: DataFrame,
    params: MonitorParams = DEFAULTS,
    first_vintage: bool = False,
) -> DataFrame:
    """Monthly last values of the selected rows (current view, or first release)."""
    raw = views.selected_raw(observations, catalog, params.series, params.start_date)
    return calendar.monthly_last(raw, params.keys, first_vintage)


def monthly_panel(monthly: DataFrame, params: MonitorParams = DEFAULTS) -> DataFrame:
    """Dense, forward-filled wide panel from monthly last values."""
    return calendar.dense_monthly_panel(monthly, params.series, params.origin, params.keys)


def metrics_from_monthly(monthly: DataFrame, params: MonitorParams = DEFAULTS) -> DataFrame:
    return rates.real_rate_metrics(monthly_panel(monthly, params), params.keys, params.lag)


def build_metrics(
    observations: DataFrame,
    catalog: DataFrame,
    params: MonitorParams = DEFAULTS,
    first_vintage: bool = False,
) -> DataFrame:
    """The metrics table from raw observations (current view, or first release)."""
    return metrics_from_monthly(
        monthly_values(observations, catalog, params, first_vintage), params
    )


def spine_end_of(monthly: DataFrame, params: MonitorParams = DEFAULTS) -> DataFrame:
    return calendar.spine_end(monthly, params.origin, params.keys)


def long_fill(monthly: DataFrame, params: MonitorParams = DEFAULTS) -> DataFrame:
    """Forward fill in long form over each panel's spine."""
    return calendar.long_forward_fill(monthly, params.origin, params.keys)


# --- queries over a folder of tables -------------------------------------------------


def _inputs(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    return tables.observations(spark, tables_dir), tables.series_catalog(spark, tables_dir)


def _monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monthly_values(*_inputs(spark, tables_dir))


def metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return build_metrics(*_inputs(spark, tables_dir))


def series_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    return views.series_scan(tables.observations(spark, tables_dir))


def current_observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return views.current_view(*_inputs(spark, tables_dir))


def monthly_last(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _monthly(spark, tables_dir)


def latest_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    obs, catalog = _inputs(spark, tables_dir)
    return calendar.latest_date(views.selected_raw(obs, catalog))


def month_spine(spark: SparkSession, tables_dir: str) -> DataFrame:
    return calendar.month_spine(latest_date(spark, tables_dir))


def spine_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    return calendar.monthly_on_spine(_monthly(spark, tables_dir))


def series_pivot(spark: SparkSession, tables_dir: str) -> DataFrame:
    return calendar.series_pivot(spine_join(spark, tables_dir))


def forward_fill(spark: SparkSession, tables_dir: str) -> DataFrame:
    return long_fill(_monthly(spark, tables_dir))


def monthly_panel_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monthly_panel(_monthly(spark, tables_dir))


def period_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    panel = monthly_panel(_monthly(spark, tables_dir))
    return rates.period_lag(panel).select("entity", "date", "cpiaucsl", "cpi_lag_12")


def valid_months(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics(spark, tables_dir).select("entity", "date", "dgs10", "cpiaucsl", "cpi_lag_12")


def yoy_inflation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics(spark, tables_dir).select("entity", "date", "inflation_yoy")


def real_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics(spark, tables_dir).select(
        "entity", "date", "real_rate_10y", "real_mortgage_30y", "real_deposit_yield"
    )


def fisher_gap(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.chronological(reports.fisher_gap(metrics(spark, tables_dir)))


def chronological_sort(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.chronological(reports.fisher_gap(metrics(spark, tables_dir)))


def latest_valid_row(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.latest_valid_row(metrics(spark, tables_dir))


def product_union(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.product_union(metrics(spark, tables_dir))


def deposit_vs_loan(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.deposit_vs_loan(metrics(spark, tables_dir))


def rate_spread(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.rate_spread(reports.deposit_vs_loan(metrics(spark, tables_dir)))


def product_pivot(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.product_pivot(reports.deposit_vs_loan(metrics(spark, tables_dir)))


def snapshot_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.snapshot_join(metrics(spark, tables_dir))


def kpi_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.kpi_snapshot(metrics(spark, tables_dir))


def kpi_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.kpi_summary(kpi_snapshot(spark, tables_dir))


def recency_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.recency_rank(metrics(spark, tables_dir))


def window_averages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.window_averages(reports.recency_rank(metrics(spark, tables_dir)))


def rate_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.rate_trend(metrics(spark, tables_dir))


# --- vintages: first release, as of a date, and the effect of revisions ---------------

AS_OF_DEFAULT = date(2020, 12, 31)


def vintage_intervals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every value each observation has had, with the days on which it was current."""
    return views.vintage_intervals(*_inputs(spark, tables_dir))


def first_release_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """fisher_gap computed with every observation at its earliest vintage."""
    obs, catalog = _inputs(spark, tables_dir)
    return reports.fisher_gap(build_metrics(obs, catalog, first_vintage=True))


def real_rates_as_of(
    spark: SparkSession, tables_dir: str, as_of_date: date = AS_OF_DEFAULT
) -> DataFrame:
    """fisher_gap as it could have been computed from values published by a past date."""
    obs, catalog = _inputs(spark, tables_dir)
    return reports.fisher_gap(build_metrics(views.as_of(obs, as_of_date), catalog))


def revision_impact(first: DataFrame, latest: DataFrame, keys: Sequence[str] = KEYS):
    """First-release against latest inflation for months present in both."""
    a = first.select(*keys, "date", F.col("inflation_yoy").alias("inflation_first"))
    b = latest.select(*keys, "date", F.col("inflation_yoy").alias("inflation_latest"))
    return a.join(b, [*keys, "date"]).select(
        *keys,
        "date",
        "inflation_first",
        "inflation_latest",
        (F.col("inflation_latest") - F.col("inflation_first")).alias("revision"),
    )


def revision_impact_on_inflation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First-release against latest inflation per month; one pass over the raw rows finds both month-ends."""
    checkpoint_root(spark)
    picked = lambda first: F.max(F.struct("date", views.pick_order(first).alias("pick"), "value"))
    months = views.selected_raw(*_inputs(spark, tables_dir)).groupBy("entity", "series_id", month_start("date").alias("month")).agg(
        picked(True).alias("first"), picked(False).alias("latest")
    ).checkpoint()
    of = lambda release: metrics_from_monthly(
        months.select("entity", "month", "series_id", F.col(f"{release}.value").alias("month_value"))
    )
    return revision_impact(of("first"), of("latest"))
