"""Queries for the analyses, quality reports and feed parsing.

Each function takes a session and a folder of ``<table>.parquet`` datasets and
returns one result DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratelens.functions.columns import utc_midnight_micros
from ratelens.operators import analytics, calendar, quality, views
from ratelens.operators.regimes import real_rate_regime_clusters as cluster_regimes
from ratelens.plans import monitor
from ratelens.plans.monitor import DEFAULTS, MonitorParams
from ratelens.session import checkpoint_root
from ratelens.sources import feeds, tables


def _obs_catalog(spark: SparkSession, tables_dir: str):
    return tables.observations(spark, tables_dir), tables.series_catalog(spark, tables_dir)


def _metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monitor.metrics(spark, tables_dir)


def _dgs10_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    obs, catalog = _obs_catalog(spark, tables_dir)
    return views.selected_rows(obs, catalog, series=("DGS10",))


# --- metrics analyses -----------------------------------------------------------------


def negative_real_rate_spells(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.negative_real_rate_spells(_metrics(spark, tables_dir))


def rolling_real_rate_12m(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.rolling_real_rate_12m(_metrics(spark, tables_dir))


def real_rate_yearly_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.real_rate_yearly_summary(_metrics(spark, tables_dir))


def quarterly_panel(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.quarterly_panel(monitor.monthly_panel_query(spark, tables_dir))


def fedfunds_real_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.fedfunds_real_rate(_metrics(spark, tables_dir))


def deposit_loan_gap_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.deposit_loan_gap_history(_metrics(spark, tables_dir))


def purchasing_power_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.purchasing_power_index(_metrics(spark, tables_dir))


def daily_yield_monthly_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.daily_yield_monthly_stats(_dgs10_rows(spark, tables_dir))


def daily_yield_median_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.daily_yield_median_by_month(_dgs10_rows(spark, tables_dir))


def monthly_long_panel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forward fill of every catalog series over each panel's spine, in long form."""
    obs, catalog = _obs_catalog(spark, tables_dir)
    raw = views.selected_raw(obs, catalog, series=None)
    monthly = calendar.monthly_last(raw)
    return monitor.long_fill(monthly)


def lowest_real_rate_panels(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    return analytics.lowest_real_rate_panels(monitor.kpi_snapshot(spark, tables_dir), k)


def inflation_quantiles_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.inflation_quantiles_by_month(_metrics(spark, tables_dir))


def inflation_dispersion_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.inflation_dispersion_by_month(_metrics(spark, tables_dir))


def dgs10_inflation_correlation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.dgs10_inflation_correlation(_metrics(spark, tables_dir))


def real_rate_linear_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.real_rate_linear_trend(_metrics(spark, tables_dir))


def inflation_forecast_ar1(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.inflation_forecast_ar1(_metrics(spark, tables_dir))


def real_rate_regime_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cluster_regimes(_metrics(spark, tables_dir))


def distinct_series_per_panel(spark: SparkSession, tables_dir: str) -> DataFrame:
    obs = tables.observations(spark, tables_dir)
    # Few codes exist, so counting them exactly is smaller than a sketch of them.
    codes = obs.groupBy("entity", "series_id").agg(F.count(F.lit(1)).alias("rows"))
    return codes.groupBy("entity").agg(
        F.sum("rows").alias("rows"), F.count("series_id").cast("double").alias("distinct_codes")
    )


def arrival_lag_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    obs, catalog = _obs_catalog(spark, tables_dir)
    rows = obs.join(views.catalog_codes(catalog), "series_id", "left_semi")
    lag_hours = (F.unix_micros("loaded_at") - utc_midnight_micros("realtime_start")) / F.lit(
        3_600_000_000.0
    )
    q = F.percentile_approx(lag_hours, [0.5, 0.99], analytics.QUANTILE_ACCURACY)
    return rows.groupBy("series_id").agg(F.count(F.lit(1)).alias("rows"), q.alias("q")).select(
        "series_id", "rows", F.col("q")[0].alias("p50_hours"), F.col("q")[1].alias("p99_hours")
    )


# --- quality reports ------------------------------------------------------------------


def observation_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    obs, catalog = _obs_catalog(spark, tables_dir)
    return quality.observation_quality_report(obs, catalog)


def damaged_series_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.damaged_series_codes(*_obs_catalog(spark, tables_dir))


def series_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    obs, catalog = _obs_catalog(spark, tables_dir)
    return quality.series_coverage(views.current_view(obs, catalog, vintages=False))


def series_cadence_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    obs, catalog = _obs_catalog(spark, tables_dir)
    return quality.series_cadence_check(views.current_view(obs, catalog, vintages=False), catalog)


def revision_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.revision_history(*_obs_catalog(spark, tables_dir))


def most_revised_series(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    return quality.most_revised_series(revision_history(spark, tables_dir), k)


def null_month_end_yields(
    spark: SparkSession, tables_dir: str, params: MonitorParams = DEFAULTS
) -> DataFrame:
    obs, catalog = _obs_catalog(spark, tables_dir)
    checkpoint_root(spark)
    # The spine, the filled panel and the empty month-ends all come from one read of the raw rows.
    ends = quality.month_ends(views.selected_rows(obs, catalog, params.series, params.start_date)).checkpoint()
    monthly = ends.select("entity", "month", "series_id", F.col("last.value").alias("month_value"))
    return quality.null_month_end_yields(
        ends,
        monitor.spine_end_of(monthly, params),
        monitor.monthly_panel(monthly, params),
        F.lit(params.origin).cast("date"),
    )


def cpi_gap_months(spark: SparkSession, tables_dir: str) -> DataFrame:
    checkpoint_root(spark)
    # Both sides come from the monthly values, so those are computed once.
    monthly = monitor.monthly_values(*_obs_catalog(spark, tables_dir)).checkpoint()
    return quality.cpi_gap_months(monitor.long_fill(monthly), monitor.metrics_from_monthly(monthly))


def fill_age(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.fill_age(monitor.forward_fill(spark, tables_dir))


# --- feeds ----------------------------------------------------------------------------


def feed_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feeds.feed_ingest(tables.feed_batches(spark, tables_dir))


def feed_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feeds.feed_quarantine(tables.feed_batches(spark, tables_dir))


def json_records_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feeds.json_records(tables.feed_batches(spark, tables_dir))


def feed_overlap_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    obs, catalog = _obs_catalog(spark, tables_dir)
    ingested = feeds.feed_ingest(tables.feed_batches(spark, tables_dir))
    current = views.current_view(obs, catalog, vintages=False)
    return quality.feed_overlap_report(ingested, current, catalog)



def fisher_real_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.fisher_real_rate(_metrics(spark, tables_dir))


def stale_series_alert(spark: SparkSession, tables_dir: str, max_months: int = 12) -> DataFrame:
    return quality.stale_series_alert(fill_age(spark, tables_dir), max_months)
