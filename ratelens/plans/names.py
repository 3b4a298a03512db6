"""The queries that can be asked for by name, for jobs that publish any of them."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from ratelens.operators import reports
from ratelens.plans import analyses, history, monitor, panels

Query = Callable[[SparkSession, str], DataFrame]


def _takes_tables(function: object) -> bool:
    return inspect.isfunction(function) and list(inspect.signature(function).parameters)[:2] == ["spark", "tables_dir"]


def named_queries() -> dict[str, Query]:
    """Every query over a folder of tables under its own name, and the datasets under theirs."""
    found = {
        name: function for module in (monitor, analyses, panels, history) for name, function in vars(module).items()
        if _takes_tables(function) and not name.startswith("_")
    }
    return found | {
        "monthly_panel": monitor.monthly_panel_query,
        "real_rate_metrics": monitor.metrics,
        # Datasets are written unordered; whoever shows one sorts it.
        "fisher_gap": lambda spark, tables_dir: reports.fisher_gap(monitor.metrics(spark, tables_dir)),
        "kpis": monitor.kpi_snapshot,
        "trend": monitor.rate_trend,
    }
