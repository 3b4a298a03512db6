"""The daily run and the effect of defects, on small tables built here (all values are made up)."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from builders import GOLDEN, catalog, observations
from frames import assert_same_rows, rows_of_spark
from ratelens.operators import reports
from ratelens.plans import daily, monitor, report
from ratelens.session import run_folder
from ratelens.sinks import datasets
from ratelens.sources import tables


def panels(spark, starts=((1, None),)):
    rows = [{"entity": e, "name": f"p{e}", "kind": "bank", "start_date": start, "created_at": dt.datetime(2020, 1, 1)} for e, start in starts]
    names = tables.SCHEMAS["panels"].fieldNames()
    return spark.createDataFrame([tuple(row.get(n) for n in names) for row in rows], tables.SCHEMAS["panels"])


def deliveries(spark, *payloads, entity=1):
    """Record-format deliveries, received one hour apart long after all observations."""
    names = tables.SCHEMAS["feed_batches"].fieldNames()
    rows = [
        {"batch_id": i, "entity": entity, "format": "records", "payload": payload, "received_at": dt.datetime(2030, 1, 1, i)}
        for i, payload in enumerate(payloads)
    ]
    return spark.createDataFrame([tuple(row.get(n) for n in names) for row in rows], tables.SCHEMAS["feed_batches"])


def element(day, series, value):
    return {"date": day, "series_id": series, "value": value}


def test_daily_run_publishes_what_the_deliveries_change(spark):
    obs, codes, out = observations(spark, GOLDEN), catalog(spark), run_folder(spark, "daily-test")
    without = daily.run_day(obs, codes, panels(spark), deliveries(spark, "broken", "[7]"), out)
    assert_same_rows(rows_of_spark(without), rows_of_spark(reports.kpi_snapshot(monitor.build_metrics(obs, codes))))
    first = datasets.current_run(spark, out)
    assert {r.reason for r in datasets.read(spark, first, "feed_quarantine").collect()} == {"bad_json", "bad_element"}

    newer = json.dumps([element("2012-01-13", "DGS10", 2.5), element("2012-02-10", "DGS10", None), element("x", "DGS10", 99)])
    older, other = json.dumps([element("2012-01-13", "DGS10", 9.0)]), json.dumps([element("2012-01-13", "NOPE", 1.0)])
    feed = deliveries(spark, older, newer, other)
    kpis = daily.run_day(obs, codes, panels(spark), feed, out)
    merged = [row for row in GOLDEN if row[:2] != ("2012-01-13", "DGS10")] + [("2012-01-13", "DGS10", 2.5), ("2012-02-10", "DGS10", None)]
    expected = reports.kpi_snapshot(monitor.build_metrics(observations(spark, merged), codes))
    assert_same_rows(rows_of_spark(kpis), rows_of_spark(expected))
    assert kpis.first().current_dgs10 == 2.5
    again = daily.run_day(obs, codes, panels(spark), feed.orderBy("batch_id", ascending=False), out)
    assert_same_rows(rows_of_spark(again), rows_of_spark(kpis))
    counts = {r.dataset: r.rows for r in datasets.read(spark, datasets.current_run(spark, out), "row_counts").collect()}
    assert (counts["kpis"], counts["feed_observations"], counts["feed_quarantine"], counts["rejected_panels"]) == (1, 4, 1, 0)


def test_readers_keep_the_old_datasets_until_a_daily_run_is_complete(spark, monkeypatch):
    obs, codes, out = observations(spark, GOLDEN), catalog(spark), run_folder(spark, "daily-stop")
    assert datasets.current_run(spark, out) is None
    daily.run_day(obs, codes, panels(spark), deliveries(spark), out)
    before, publish = datasets.current_run(spark, out), datasets.publish

    def stops(frame, folder, name, *args, **kwargs):
        if name == "trend":
            raise RuntimeError("stopped")
        return publish(frame, folder, name, *args, **kwargs)

    monkeypatch.setattr(report.datasets, "publish", stops)
    with pytest.raises(RuntimeError):
        daily.run_day(obs, codes, panels(spark), deliveries(spark), out)
    assert datasets.current_run(spark, out) == before


def test_daily_run_leaves_out_panels_with_an_invalid_start(spark):
    both = observations(spark, GOLDEN).union(observations(spark, GOLDEN, entity=2))
    out = run_folder(spark, "daily-panels")
    kpis = daily.run_day(both, catalog(spark), panels(spark, [(1, None), (2, "31 May")]), deliveries(spark), out)
    assert [r.entity for r in kpis.collect()] == [1]
    assert [r.entity for r in datasets.read(spark, datasets.current_run(spark, out), "rejected_panels").collect()] == [2]
