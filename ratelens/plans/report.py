"""The monitor's publishing runs: every panel, one panel, restart and refresh.

A run builds metrics once, checkpoints them to the shared folder (metrics are a
few hundred rows per panel, so this is cheap and spares a recompute from the
raw table if an executor is lost) and publishes the four datasets from them.
"""

from __future__ import annotations

import hashlib
import json
import logging
from collections.abc import Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratelens.operators import calendar, hierarchy, reports, views
from ratelens.plans.monitor import DEFAULTS, MonitorParams, metrics_from_monthly
from ratelens.session import checkpoint_root, run_folder
from ratelens.sinks import datasets, storage
from ratelens.sources import tables

LOG = logging.getLogger(__name__)

REPORT_DATASETS = ("fisher_gap", "deposit_vs_loan", "trend", "kpis")


def panel_start_monthly(
    observations: DataFrame,
    catalog: DataFrame,
    panels: DataFrame,
    params: MonitorParams = DEFAULTS,
) -> tuple[DataFrame, DataFrame]:
    """Monthly last values with each panel's own start date applied.

    The raw rows are reduced to months first (rows before the origin cannot
    change any output, so only they are cut at the scan). A month's last row
    lies on or after a start date exactly when some row of that month does, so
    the per-panel start filters the monthly rows after the aggregation: the
    join with the panel table touches months, not raw rows. Panels whose start
    date is invalid are left out; panels missing from the table use the
    default start. Returns (monthly rows, rejected panels).
    """
    raw = views.selected_raw(observations, catalog, params.series, params.origin)
    monthly = calendar.monthly_last(raw, params.keys, with_date=True)
    settings = hierarchy.panel_parameters(panels, params.start_date)
    joined = monthly.join(settings, "entity", "left")
    start = F.coalesce(F.col("effective_start"), F.lit(params.start_date).cast("date"))
    kept = joined.where(
        (F.col("status").isNull() | (F.col("status") != "invalid")) & (F.col("last_date") >= start)
    ).select(*params.keys, "month", "series_id", "month_value")
    rejected = settings.where(F.col("status") == "invalid").select(
        "entity", "raw_start", F.lit("invalid start_date").alias("reason")
    )
    return kept, rejected


def report_frames(metrics: DataFrame, keys: Sequence[str] = ("entity",)) -> dict[str, DataFrame]:
    """The four published datasets from the metrics table."""
    kpis = reports.kpi_snapshot(metrics, keys)
    return {
        "fisher_gap": reports.fisher_gap(metrics, keys),
        "deposit_vs_loan": reports.deposit_vs_loan(metrics, keys),
        "trend": reports.rate_trend(metrics, keys),
        "kpis": kpis,
    }


def input_fingerprint(spark: SparkSession, paths: Sequence[str], params: MonitorParams) -> str:
    """Hash of the input files (names, sizes, times) and the run's parameters."""
    digest = hashlib.sha256()
    for path in paths:
        for entry in storage.file_signature(spark, path):
            digest.update(repr(entry).encode())
    digest.update(repr(replace(params, keys=tuple(params.keys))).encode())
    return digest.hexdigest()


def publish_report(
    metrics: DataFrame,
    out_dir: str,
    fingerprint: str | None = None,
    keep_complete: bool = False,
    extra: dict[str, DataFrame] | None = None,
) -> list[datasets.Published]:
    """Publish the four datasets, the kpi_summary display rows and ``extra`` ones.

    Returns the four publications. Metrics are checkpointed first, so every
    dataset reads them instead of recomputing them from the raw rows. With
    ``keep_complete``, a dataset whose newest version was published from the
    same inputs (same fingerprint) is kept as it is.
    """
    spark = metrics.sparkSession
    checkpoint_root(spark)
    metrics = metrics.checkpoint(eager=True)
    frames = report_frames(metrics)
    extra = {"kpi_summary": reports.kpi_summary(frames["kpis"]), **(extra or {})}
    published = []
    for name in REPORT_DATASETS:
        current = datasets.latest(spark, out_dir, name)
        if keep_complete and current is not None and current.fingerprint == fingerprint:
            published.append(current)
            continue
        published.append(datasets.publish(frames[name], out_dir, name, fingerprint))
    for name, df in extra.items():
        current = datasets.latest(spark, out_dir, name)
        if keep_complete and current is not None and current.fingerprint == fingerprint:
            continue
        datasets.publish(df, out_dir, name, fingerprint)
    return published


def run_report(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str,
    params: MonitorParams = DEFAULTS,
    keep_complete: bool = False,
) -> DataFrame:
    """Full run for every panel, each with its own start date; (dataset, rows)."""
    obs = tables.observations(spark, tables_dir)
    catalog = tables.series_catalog(spark, tables_dir)
    panels = tables.panels(spark, tables_dir)
    monthly, rejected = panel_start_monthly(obs, catalog, panels, params)
    metrics = metrics_from_monthly(monthly, params)
    fingerprint = input_fingerprint(
        spark,
        [tables.table_path(tables_dir, n) for n in ("observations", "panels", "series_catalog")],
        params,
    )
    published = publish_report(
        metrics, out_dir, fingerprint, keep_complete, extra={"rejected_panels": rejected}
    )
    return datasets.counts_frame(spark, published)


def real_rates_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The full run into a new output folder under the shared folder."""
    return run_report(spark, tables_dir, run_folder(spark, "real-rates-report"))


def report_restart(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Finish (or repeat) a run: keep datasets already published from these inputs.

    Anything a stopped run left half-written has no pointer and is ignored;
    every dataset without a complete version from the same inputs is written.
    """
    out_dir = out_dir or run_folder(spark, "real-rates-report")
    return run_report(spark, tables_dir, out_dir, keep_complete=True)


def report_datasets(spark: SparkSession, out_dir: str) -> dict[str, DataFrame]:
    """The four datasets read back as the dashboard queries them."""
    read = {name: datasets.read(spark, out_dir, name) for name in REPORT_DATASETS}
    return {
        "kpis": read["kpis"],
        "fisher_gap": read["fisher_gap"]
        .select("entity", "date", "dgs10", "inflation_yoy", "real_rate_10y")
        .orderBy("entity", "date"),
        "deposit_vs_loan": read["deposit_vs_loan"].select(
            "entity", "product", "nominal_yield", "real_yield"
        ),
        "trend": read["trend"].select(
            "entity", "recent_6m_avg", "prior_6m_avg", "trend_delta", "trend_direction"
        ),
    }


def report_datasets_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish a run, read its four datasets back and describe each: rows and columns."""
    out_dir = run_folder(spark, "real-rates-report")
    run_report(spark, tables_dir, out_dir)
    frames = report_datasets(spark, out_dir)
    parts = [
        df.agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("dataset"), "rows", F.lit(",".join(df.columns)).alias("columns")
        )
        for name, df in frames.items()
    ]
    result = parts[0]
    for part in parts[1:]:
        result = result.unionByName(part)
    return result


# --- one panel ------------------------------------------------------------------------

EMPTY_TREND_ROW = (None, None, None, "down")


def single_panel_run(
    observations: DataFrame,
    catalog: DataFrame,
    entity: int,
    out_dir: str,
    start_date: date = DEFAULTS.start_date,
) -> DataFrame:
    """The monitor run for one panel: four datasets written, its kpis row returned.

    Only the panel's rows count. When it has no usable rows the datasets are
    written empty with their types and ``trend`` holds its single
    (NULL, NULL, NULL, 'down') row; the kpi_summary display row is written
    when there is a kpis row.
    """
    spark = observations.sparkSession
    params = replace(DEFAULTS, start_date=start_date)
    one = observations.where(F.col("entity") == F.lit(entity).cast("long"))
    raw = views.selected_raw(one, catalog, params.series, params.start_date)
    metrics = metrics_from_monthly(calendar.monthly_last(raw), params)
    checkpoint_root(spark)
    metrics = metrics.checkpoint(eager=True)
    frames = report_frames(metrics)
    unkeyed = {name: df.drop("entity") for name, df in frames.items()}
    trend = unkeyed["trend"]
    if trend.isEmpty():
        unkeyed["trend"] = spark.createDataFrame([EMPTY_TREND_ROW], trend.schema)
    for name in REPORT_DATASETS:
        datasets.publish(unkeyed[name], out_dir, name)
    summary = reports.kpi_summary(frames["kpis"]).drop("entity")
    datasets.publish(summary, out_dir, "kpi_summary")
    # One panel has at most one kpis row, so this reads back a single row.
    shown = datasets.read(spark, out_dir, "kpi_summary").first()
    if shown is not None:
        LOG.info("kpi summary for panel %s: %s", entity, " | ".join(str(v) for v in shown))
    return unkeyed["kpis"]


def single_panel_report(
    spark: SparkSession,
    tables_dir: str,
    entity: int | None = None,
    start_date: date = DEFAULTS.start_date,
) -> DataFrame:
    """The one-panel run into a new output folder; without ``entity``, the smallest panel id."""
    if entity is None:
        entity = tables.panels(spark, tables_dir).agg(F.min("entity")).first()[0]
    return single_panel_run(
        tables.observations(spark, tables_dir),
        tables.series_catalog(spark, tables_dir),
        entity,
        run_folder(spark, "single-panel-report"),
        start_date,
    )


# --- incremental refresh --------------------------------------------------------------

MARK = "_mark"


def _read_mark(spark: SparkSession, state_dir: str) -> int | None:
    """The stored mark: greatest ``loaded_at`` processed, in microseconds since the epoch."""
    names = [n for n in storage.list_names(spark, f"{state_dir}/{MARK}") if n.endswith(".json")]
    if not names:
        return None
    return int(json.loads(storage.read_text(spark, f"{state_dir}/{MARK}/{names[-1]}"))["loaded_at_us"])


def loaded_after(observations: DataFrame, mark: int) -> DataFrame:
    """Rows loaded after the mark; the bare column is compared, so the scan can skip row groups."""
    return observations.where(F.col("loaded_at") > F.timestamp_micros(F.lit(mark)))


def refresh_kpis(
    spark: SparkSession,
    observations: DataFrame,
    catalog: DataFrame,
    state_dir: str,
    params: MonitorParams = DEFAULTS,
) -> DataFrame:
    """Refresh the published kpis after new observations arrived.

    The state folder keeps the monthly state of all rows processed so far
    (per panel, series and month: the greatest (date, vintage, load) pick and
    its value) and the mark, the greatest ``loaded_at`` processed. A refresh
    reads only rows loaded after the mark (a predicate that reaches the scan),
    merges their monthly state into the stored one, and recomputes the kpis of
    the panels whose selected rows changed; the other panels keep theirs. The
    result equals a full recompute. The mark is stored last, so a run stopped
    midway is repeated from the old mark, and merging the same rows twice
    changes nothing (the merge is a maximum).
    """
    mark = _read_mark(spark, state_dir)
    stored_state = datasets.latest(spark, state_dir, "monthly_state")
    stored_kpis = datasets.latest(spark, state_dir, "kpis")
    incremental = mark is not None and stored_state is not None and stored_kpis is not None
    new_rows = loaded_after(observations, mark) if incremental else observations
    high = new_rows.agg(F.unix_micros(F.max("loaded_at")).alias("m")).first()["m"]
    if high is None and incremental:
        return datasets.read(spark, state_dir, "kpis")
    raw = views.selected_raw(new_rows, catalog, params.series, params.start_date)
    partial = calendar.monthly_last_state(raw, params.keys)
    if incremental:
        state = calendar.merge_monthly_states(
            datasets.read(spark, state_dir, "monthly_state"), partial, params.keys
        )
    else:
        state = partial
    datasets.publish(state, state_dir, "monthly_state")
    state = datasets.read(spark, state_dir, "monthly_state")
    touched = partial.select(*params.keys).distinct()
    changed = state.join(touched, list(params.keys), "left_semi")
    fresh = reports.kpi_snapshot(
        metrics_from_monthly(calendar.monthly_from_state(changed, params.keys), params)
    )
    if incremental:
        kept = datasets.read(spark, state_dir, "kpis").join(touched, list(params.keys), "left_anti")
        fresh = kept.unionByName(fresh)
    datasets.publish(fresh, state_dir, "kpis")
    if high is not None:
        storage.write_text_atomically(
            spark, f"{state_dir}/{MARK}/{int(high):020d}.json", json.dumps({"loaded_at_us": int(high)})
        )
    return datasets.read(spark, state_dir, "kpis")


def incremental_report_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A refresh into a new state folder (the first run of a new deployment)."""
    state_dir = run_folder(spark, "kpi-refresh")
    return refresh_kpis(
        spark,
        tables.observations(spark, tables_dir),
        tables.series_catalog(spark, tables_dir),
        state_dir,
    )
