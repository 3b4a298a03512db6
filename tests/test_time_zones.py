"""Rules stated in UTC give the same answers whatever the session time zone."""

from __future__ import annotations

import pytest

from frames import assert_same_rows, rows_of_spark
from ratelens.plans import analyses, monitor
from ratelens.sources import tables
from ratelens.streaming import jobs as streaming


@pytest.fixture
def elsewhere(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    yield lambda: spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    spark.conf.set("spark.sql.session.timeZone", before)


def _stream_late(spark, sf):
    return streaming.late_rows(tables.observations(spark, sf))


def _arrivals(spark, sf):
    obs = tables.observations(spark, sf)
    return streaming.arrival_counts(obs)


def _merge(spark, sf):
    from ratelens.operators import views
    from ratelens.plans import storage_jobs

    obs, catalog = tables.observations(spark, sf), tables.series_catalog(spark, sf)
    feed = storage_jobs.feed_rows_for_catalog(tables.feed_batches(spark, sf), catalog)
    current = views.current_view(obs, catalog, vintages=False)
    return storage_jobs.merge_newest(storage_jobs.upsert_candidates(current, feed))


@pytest.mark.parametrize(
    "query",
    [
        _stream_late,
        _arrivals,
        _merge,
        analyses.arrival_lag_quantiles,
        monitor.kpi_snapshot,
    ],
)
def test_same_answers_in_another_zone(spark, sf001, elsewhere, query):
    in_utc = rows_of_spark(query(spark, sf001))
    elsewhere()
    assert_same_rows(rows_of_spark(query(spark, sf001)), in_utc)
