"""Properties of the monthly alignment that hold for any input."""

from __future__ import annotations

from pyspark.sql import functions as F

from frames import assert_same_rows, rows_of_spark
from ratelens.operators import calendar
from ratelens.plans.monitor import build_metrics, monthly_panel, monthly_values
from ratelens.sources import tables


def _inputs(spark, sf001):
    return tables.observations(spark, sf001), tables.series_catalog(spark, sf001)


def test_input_order_and_partitioning_change_nothing(spark, sf001):
    obs, catalog = _inputs(spark, sf001)
    shuffled = obs.repartition(13, F.rand(seed=3)).orderBy(F.rand(seed=5))
    assert_same_rows(
        rows_of_spark(build_metrics(shuffled, catalog)), rows_of_spark(build_metrics(obs, catalog))
    )


def test_spine_has_no_gaps(spark, sf001):
    panel = monthly_panel(monthly_values(*_inputs(spark, sf001)))
    stats = panel.groupBy("entity").agg(
        F.count(F.lit(1)).alias("n"), F.min("date").alias("lo"), F.max("date").alias("hi")
    )
    for r in stats.collect():
        months = (r.hi.year - r.lo.year) * 12 + r.hi.month - r.lo.month + 1
        assert r.n == months


def test_fill_is_idempotent(spark, sf001):
    panel = monthly_panel(monthly_values(*_inputs(spark, sf001)))
    columns = ["dgs10", "cpiaucsl", "fedfunds", "mortgage30us", "mmnrnj"]
    again = calendar.forward_fill_wide(panel, columns, order="date")
    assert_same_rows(rows_of_spark(again.select(*panel.columns)), rows_of_spark(panel))


def test_keyed_run_equals_one_run_per_panel(spark, sf001):
    obs, catalog = _inputs(spark, sf001)
    together = build_metrics(obs, catalog)
    ids = [r.entity for r in obs.select("entity").distinct().collect()]
    apart = None
    for e in ids:
        one = build_metrics(obs.where(F.col("entity") == e), catalog)
        apart = one if apart is None else apart.unionByName(one)
    assert_same_rows(rows_of_spark(apart), rows_of_spark(together))
