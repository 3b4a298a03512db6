"""Queries over the panel table and its ownership tree."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ratelens.operators import hierarchy
from ratelens.plans import monitor
from ratelens.sources import tables


def panel_parameters(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hierarchy.panel_parameters(tables.panels(spark, tables_dir))


def panel_directory(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hierarchy.panel_directory(tables.panels(spark, tables_dir))


def panel_ancestry(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hierarchy.panel_ancestry(tables.panels(spark, tables_dir))


def hierarchy_real_rate_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    ancestry = hierarchy.resolve_ancestry(tables.panels(spark, tables_dir))
    return hierarchy.subtree_real_rate_rollup(ancestry, monitor.kpi_snapshot(spark, tables_dir))


def country_kpi_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    ancestry = hierarchy.panel_ancestry(tables.panels(spark, tables_dir))
    return hierarchy.root_kpi_rollup(ancestry, monitor.kpi_snapshot(spark, tables_dir))


def real_rate_by_currency(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hierarchy.currency_kpi_rollup(
        tables.panels(spark, tables_dir), monitor.kpi_snapshot(spark, tables_dir)
    )
