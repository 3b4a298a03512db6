"""The monitor's daily run, from raw deliveries to published figures."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ratelens.functions.columns import utc_date
from ratelens.plans import report, storage_jobs
from ratelens.plans.monitor import DEFAULTS, MonitorParams, metrics_from_monthly
from ratelens.session import run_folder
from ratelens.sinks import datasets
from ratelens.sources import tables


def run_day(
    observations: DataFrame, catalog: DataFrame, panels: DataFrame, deliveries: DataFrame, out_dir: str,
    params: MonitorParams = DEFAULTS,
) -> DataFrame:
    """Take in the deliveries, merge them into the observations and publish the reports.

    Writes ``feed_observations`` and ``feed_quarantine`` (rejected elements with
    their reasons), ``curated_observations``, the four report datasets,
    ``kpi_summary``, ``rejected_panels`` and ``row_counts``. Readers see all of them
    at once: until the run is complete, they keep the datasets of the run before
    (``datasets.current_run``). Returns the kpis.
    """
    spark = observations.sparkSession
    with datasets.one_run(spark, out_dir) as folder:
        valid, _ = storage_jobs.publish_feeds(deliveries, folder)
        merged = storage_jobs.merge_deliveries(observations, catalog, valid)
        datasets.publish(merged, folder, "curated_observations")
        curated = datasets.read(spark, folder, "curated_observations").withColumn("realtime_start", utc_date("published_at"))
        monthly, rejected = report.panel_start_monthly(curated, catalog, panels, params)
        written = report.publish_report(metrics_from_monthly(monthly, params), folder, extra={"rejected_panels": rejected})
        others = ("feed_observations", "feed_quarantine", "curated_observations", "rejected_panels")
        written += [datasets.latest(spark, folder, name) for name in others]
        datasets.publish(datasets.counts_frame(spark, written), folder, "row_counts")
    return datasets.read(spark, folder, "kpis")


def daily_report_run(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The daily run over a folder of tables; the published kpis, one row per panel."""
    return run_day(
        tables.observations(spark, tables_dir), tables.series_catalog(spark, tables_dir), tables.panels(spark, tables_dir),
        tables.feed_batches(spark, tables_dir), out_dir or run_folder(spark, "daily-report"),
    )
