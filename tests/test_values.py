"""Results worked out step by step in Python; rows built here are made up."""

from __future__ import annotations

import datetime as dt
import json
import math
from collections import defaultdict

from builders import catalog, d, observations
from ratelens.operators import analytics
from ratelens.plans import analyses, monitor, storage_jobs
from ratelens.sources import tables


def test_purchasing_power_compounds_yields_against_prices(spark):
    nan = float("nan")
    months = [(100.0, 6.0), (101.0, 12.0), (None, 12.0), (103.0, 3.0), (104.0, None), (0.0, 1.0), (105.0, 1.0), (106.0, 2.4)]
    panels = {1: months, 2: [*months[:2], (102.0, nan), (103.0, 1.0)]}
    rows, expected = [], {}
    for entity, values in panels.items():
        worth, before = 100.0, None
        for i, (index, deposit) in enumerate(values):
            day = dt.date(2020 + i // 4, 1 + i % 4, 1)  # with gaps between the years
            if i and before and index:
                worth *= (1 + (deposit or 0.0) / 1200) * before / index
            before = index
            rows.append((entity, day, index, deposit))
            expected[entity, day] = worth
    frame = spark.createDataFrame(rows, "entity long, date date, cpiaucsl double, mmnrnj double")
    found = {(r.entity, r.date): r.real_value for r in analytics.purchasing_power_index(frame).collect()}
    assert found.keys() == expected.keys()
    for key, value in expected.items():
        assert math.isclose(found[key], value, rel_tol=1e-12) or (math.isnan(found[key]) and math.isnan(value))


def test_overlap_of_deliveries_with_the_current_view(spark, tmp_path):
    nan = float("nan")
    observations(spark, [
        ("2020-01-01", "DGS10", 1.0), ("2020-01-01", "DGS10", 2.0, "2020-03-01"), ("2020-01-02", "DGS10", None), ("2020-01-03", "DGS10", nan),
    ]).write.parquet(f"{tmp_path}/observations.parquet")
    catalog(spark).write.parquet(f"{tmp_path}/series_catalog.parquet")
    batches = {
        1: [("2020-01-01", "DGS10", 2.0), ("2020-01-01", "DGS10", 1.0), ("2020-01-02", "DGS10", None), ("2020-01-09", "DGS10", 1.0)],
        2: [("2020-01-03", "DGS10", 5.0), ("2020-01-01", "FEDFUNDS", 2.0), ("2020-01-01", "FEDFUNDS", 2.0)],
        3: [("2020-01-01", "OTHER", 2.0)],
    }
    payload = lambda rows: json.dumps([dict(zip(("date", "series_id", "value"), row, strict=True)) for row in rows])
    feed = [(i, 1, dt.datetime(2021, 1, i), "records", None, payload(rows)) for i, rows in batches.items()]
    spark.createDataFrame(feed, tables.FEED_BATCHES_SCHEMA).write.parquet(f"{tmp_path}/feed_batches.parquet")
    found = {tuple(r) for r in analyses.feed_overlap_report(spark, str(tmp_path)).collect()}
    assert found == {(1, 1, 1, 2, 1), (2, 1, 2, 0, 1)}


def test_query_results_and_staged_tables_are_read_by_name(spark, sf0001):
    start = monitor.DEFAULTS.start_date
    rows = tables.observations(spark, sf0001).select("date", "series_id", "value").collect()
    counts = defaultdict(int)
    for r in rows:
        counts[r.series_id] += r.date is not None and r.date >= start and r.series_id in monitor.DEFAULTS.series
    bound = storage_jobs.query_to_table_example(spark, sf0001).groupBy("series_id").count().collect()
    assert {r.series_id: r["count"] for r in bound} == {name: n for name, n in counts.items() if n}

    first = spark.createDataFrame([(1, d("2020-01-01"))], "n int, day date")
    storage_jobs.staged_table(spark, first, "a_step")
    storage_jobs.staged_table(spark, first.where("n > 1"), "a_step")
    assert spark.table("a_step").schema == first.schema and spark.table("a_step").count() == 0
    assert storage_jobs.drop_staged(spark, "a_step") and not spark.catalog.tableExists("a_step")
    assert not storage_jobs.drop_staged(spark, "a_step")
