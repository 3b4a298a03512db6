"""Physical plans: pushed-down filters, no Python in the path, few shuffles."""

from __future__ import annotations

import contextlib
import io

from ratelens.plans import monitor, report
from ratelens.sources import tables


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_scan_filters_are_pushed_down(spark, sf001):
    plan = _plan(monitor.series_scan(spark, sf001))
    pushed = [line for line in plan.splitlines() if "PushedFilters" in line]
    assert pushed and "GreaterThanOrEqual(date" in pushed[0] and "In(series_id" in pushed[0]


def test_refresh_mark_reaches_the_scan(spark, sf001):
    rows = tables.observations(spark, sf001)
    plan = _plan(report.loaded_after(rows, 1_600_000_000_123_456))
    assert "GreaterThan(loaded_at," in next(line for line in plan.splitlines() if "PushedFilters" in line)


def test_scan_reads_only_needed_columns(spark, sf001):
    plan = _plan(monitor.latest_date(spark, sf001))
    read_schema = [line for line in plan.splitlines() if "ReadSchema" in line]
    assert read_schema and all("source" not in line for line in read_schema)


def test_metrics_plan_has_no_python_and_no_single_partition(spark, sf001):
    plan = _plan(monitor.metrics(spark, sf001))
    for marker in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas"):
        assert marker not in plan
    assert "SinglePartition" not in plan


def test_metrics_plan_shuffles_twice(spark, sf001):
    """Raw rows shuffle once on the fine monthly key; everything after reuses one
    shuffle by panel. (The fixed-size catalog has its own tiny exchange.)"""
    plan = _plan(monitor.metrics(spark, sf001))
    keyed = [
        line
        for line in plan.splitlines()
        if line.startswith("Arguments: hashpartitioning(entity")
    ]
    assert len(keyed) == 2, plan


def test_split_size_may_be_given_with_a_unit(spark, sf001):
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "256m")
    try:
        assert "RoundRobinPartitioning" not in _plan(monitor.metrics(spark, sf001))
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_feed_and_quality_plans_stay_in_the_jvm(spark, sf001):
    from ratelens.plans import analyses

    for df in (analyses.feed_ingest(spark, sf001), analyses.observation_quality_report(spark, sf001)):
        plan = _plan(df)
        for marker in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas"):
            assert marker not in plan
