"""Publishing: round trips, restarts after a partial run, refresh and merges."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from frames import assert_same_rows, rows_of_spark
from ratelens.operators import views
from ratelens.plans import monitor, report, storage_jobs
from ratelens.session import run_folder
from ratelens.sinks import datasets
from ratelens.sources import tables


def _counts(df):
    return {r.dataset: r.rows for r in df.collect()}


def test_sink_round_trip_keeps_rows_and_types(spark, sf001):
    out = run_folder(spark, "sink")
    written = _counts(storage_jobs.parquet_sink(spark, sf001, out_dir=out))
    back = datasets.read(spark, out, "fisher_gap")
    expected = monitor.fisher_gap(spark, sf001)
    assert written == {"fisher_gap": expected.count()}
    assert back.dtypes == expected.dtypes
    assert_same_rows(rows_of_spark(back), rows_of_spark(expected))


def test_empty_result_is_written_with_its_types(spark, sf001):
    out = run_folder(spark, "sink-empty")
    empty = monitor.fisher_gap(spark, sf001).where(F.lit(False))
    published = datasets.publish(empty, out, "fisher_gap")
    assert published.rows == 0
    back = datasets.read(spark, out, "fisher_gap")
    assert back.count() == 0 and back.dtypes == empty.dtypes


def test_report_rerun_and_restart_equal_one_run(spark, sf001):
    clean = run_folder(spark, "report-clean")
    full = _counts(report.run_report(spark, sf001, clean))
    assert set(full) == {"fisher_gap", "deposit_vs_loan", "trend", "kpis"}

    # A stopped run: two datasets published, a third half written (no pointer).
    partial = run_folder(spark, "report-partial")
    obs = tables.observations(spark, sf001)
    catalog = tables.series_catalog(spark, sf001)
    panels = tables.panels(spark, sf001)
    monthly, _ = report.panel_start_monthly(obs, catalog, panels)
    frames = report.report_frames(monitor.metrics_from_monthly(monthly))
    fingerprint = report.input_fingerprint(
        spark,
        [tables.table_path(sf001, n) for n in ("observations", "panels", "series_catalog")],
        monitor.DEFAULTS,
    )
    datasets.publish(frames["fisher_gap"], partial, "fisher_gap", fingerprint)
    datasets.publish(frames["trend"].limit(1), partial, "trend", "an older input")
    frames["kpis"].limit(1).write.parquet(f"{partial}/kpis/v-half-written")

    restarted = _counts(report.report_restart(spark, sf001, partial))
    assert restarted == full
    for name in full:
        assert_same_rows(
            rows_of_spark(datasets.read(spark, partial, name)),
            rows_of_spark(datasets.read(spark, clean, name)),
        )
    assert _counts(report.report_restart(spark, sf001, partial)) == full


def test_incremental_refresh_equals_full_recompute(spark, sf001):
    obs = tables.observations(spark, sf001)
    catalog = tables.series_catalog(spark, sf001)
    state = run_folder(spark, "refresh")
    # Two arrivals: rows loaded up to a cut-off, then all rows.
    cut = obs.select(F.percentile_approx("loaded_at", 0.7)).first()[0]
    report.refresh_kpis(spark, obs.where(F.col("loaded_at") <= F.lit(cut)), catalog, state)
    refreshed = report.refresh_kpis(spark, obs, catalog, state)
    assert_same_rows(rows_of_spark(refreshed), rows_of_spark(monitor.kpi_snapshot(spark, sf001)))
    again = report.refresh_kpis(spark, obs, catalog, state)
    assert_same_rows(rows_of_spark(again), rows_of_spark(refreshed))


def test_upsert_keeps_newest_and_is_idempotent(spark, sf001):
    out = run_folder(spark, "curated")
    merged = storage_jobs.observations_upsert(spark, sf001, out)
    keys = merged.groupBy("entity", "series_id", "date").count().where("count > 1").count()
    assert keys == 0
    curated = datasets.read(spark, out, "curated_observations")
    feed_rows = storage_jobs.feed_rows_for_catalog(
        tables.feed_batches(spark, sf001), tables.series_catalog(spark, sf001)
    )
    remerged = storage_jobs.upsert_observations(curated, feed_rows)
    assert_same_rows(rows_of_spark(remerged), rows_of_spark(curated))
    current = views.current_view(tables.observations(spark, sf001), tables.series_catalog(spark, sf001))
    assert merged.count() >= current.count()


def test_table_write_overwrites_then_appends(spark, sf001):
    table = storage_jobs.table_write(spark, sf001)
    catalog = tables.series_catalog(spark, sf001)
    current = views.current_view(tables.observations(spark, sf001), catalog).count()
    feed = storage_jobs.feed_rows_for_catalog(tables.feed_batches(spark, sf001), catalog).count()
    assert table.count() == current + feed


def test_archive_round_trip_drops_only_exact_copies(spark, sf001):
    out = run_folder(spark, "archive")
    archive = storage_jobs.observation_archive_write(spark, sf001, out)
    obs = tables.observations(spark, sf001)
    assert archive.count() == obs.distinct().count()
    assert archive.where(F.col("year") != F.year("date")).count() == 0
    version = datasets.latest(spark, out, "observations_archive").path
    series_folders = [n for n in os.listdir(version) if n.startswith("series_id=")]
    assert series_folders
    assert any(n.startswith("year=") for n in os.listdir(os.path.join(version, series_folders[0])))


def test_single_panel_report_writes_its_datasets(spark, sf001):
    first = tables.panels(spark, sf001).agg(F.min("entity")).first()[0]
    out = run_folder(spark, "one-panel")
    kpis = report.single_panel_run(
        tables.observations(spark, sf001), tables.series_catalog(spark, sf001), first, out,
        dt.date(2010, 1, 1),
    )
    assert kpis.count() == 1
    all_kpis = monitor.kpi_snapshot(spark, sf001).where(F.col("entity") == first).drop("entity")
    assert_same_rows(rows_of_spark(kpis), rows_of_spark(all_kpis))
    assert datasets.read(spark, out, "kpi_summary").count() == 1


def test_refresh_stopped_midway_then_rerun(spark, sf001, monkeypatch):
    obs = tables.observations(spark, sf001)
    catalog = tables.series_catalog(spark, sf001)
    state = run_folder(spark, "refresh-stop")
    cut = obs.select(F.percentile_approx("loaded_at", 0.5)).first()[0]
    report.refresh_kpis(spark, obs.where(F.col("loaded_at") <= F.lit(cut)), catalog, state)

    real_publish = datasets.publish

    def failing_publish(df, out_dir, name, *args, **kwargs):
        if name == "kpis":
            raise RuntimeError("stopped before the kpis were published")
        return real_publish(df, out_dir, name, *args, **kwargs)

    monkeypatch.setattr(report.datasets, "publish", failing_publish)
    try:
        report.refresh_kpis(spark, obs, catalog, state)
    except RuntimeError:
        pass
    monkeypatch.setattr(report.datasets, "publish", real_publish)
    rerun = report.refresh_kpis(spark, obs, catalog, state)
    assert_same_rows(rows_of_spark(rerun), rows_of_spark(monitor.kpi_snapshot(spark, sf001)))
