"""Gaps in series, real costs of loans, publishing by name, streams without input. All rows are made up."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from ratelens.operators.loans import mortgage_real_cost
from ratelens.plans import monitor, storage_jobs
from ratelens.sources import tables
from ratelens.streaming import jobs

D = dt.date


def periods(frequency, start, end):
    """Days of each whole period between two days."""
    found, day = {}, start - dt.timedelta(days=100)
    while day <= end + dt.timedelta(days=100):
        key = {"D": day, "W": day - dt.timedelta(days=day.weekday()), "M": day.replace(day=1), "Q": D(day.year, (day.month - 1) // 3 * 3 + 1, 1)}[frequency]
        if frequency != "D" or day.weekday() < 5:
            found.setdefault(key, []).append(day)
        day += dt.timedelta(days=1)
    return [days for _, days in sorted(found.items())[1:-1] if start <= days[0] and days[-1] <= end]


def test_loans_equal_a_schedule_of_payments(spark):
    draw, months = random.Random(9), [D(2001 + i // 12, i % 12 + 1, 1) for i in range(400)]
    rate = lambda: draw.choice([3.0, 6.5, 0.0, None, float("nan")])
    index = lambda i: draw.choice([None if i == 0 else 0.0, -1.0, float("nan")]) if draw.random() < 0.05 else 100.0 + i
    rows = [(1, m, 2.0, index(i), rate()) for i, m in enumerate(months)]
    found = {r.signed: r for r in mortgage_real_cost(spark.createDataFrame(rows, "entity long, date date, dgs10 double, cpiaucsl double, mortgage30us double")).collect()}
    prices, price = [], None
    for row in rows:
        price = row[3] if row[3] is not None and row[3] > 0 else price
        prices.append(price)
    expected = set()
    for i, (_, month, _, cpi, percent) in enumerate(rows[:-1]):
        before = rows[i - 12][3] if i >= 12 else None
        if before is None or before <= 0 or cpi is None or not cpi > 0 or percent is None or percent != percent:
            continue
        expected.add(month)
        monthly, debt, paid = percent / 1200, 100.0, 0.0
        payment = 100 / 360 if monthly == 0 else 100 * monthly / (1 - (1 + monthly) ** -360)
        later = range(i + 1, min(len(rows), i + 361))
        for j in later:
            debt = debt * (1 + monthly) - payment
            paid += payment * cpi / prices[j]
        debt *= cpi / prices[later[-1]]
        got = found[month]
        assert got.payments == len(later) and [got.payment, got.real_paid] == pytest.approx([payment, paid])
        assert got.real_debt == pytest.approx(debt, abs=1e-6) and got.real_cost == pytest.approx(paid + debt - 100, abs=1e-6)
    assert set(found) == expected and len(expected) > 100


@pytest.mark.parametrize("name", ["monthly_panel", "real_rate_metrics", "fill_age", "trend"])
def test_any_query_can_be_published_by_name(spark, sf0001, name):
    row = storage_jobs.parquet_sink(spark, sf0001, name).first()
    assert row.dataset == name and row.rows > 0


def test_row_counts_equal_the_results(spark, sf0001):
    counts = {r.result: r.rows for r in storage_jobs.row_count(spark, sf0001).collect()}
    selected = monitor.views.selected_rows(tables.observations(spark, sf0001), tables.series_catalog(spark, sf0001))
    assert counts["selected"] == selected.count() and counts["monthly_last"] == monitor.monthly_last(spark, sf0001).count()
    assert counts["metrics"] == monitor.metrics(spark, sf0001).count()


def test_streams_without_input_give_typed_empty_results(spark, sf0001, tmp_path):
    for name in ("observations", "feed_batches"):
        (tmp_path / f"{name}.parquet").mkdir()
    tables.series_catalog(spark, sf0001).write.parquet(f"{tmp_path}/series_catalog.parquet")
    for query in (jobs.streaming_monthly_last, jobs.streaming_kpi_snapshot, jobs.streaming_late_rows, jobs.streaming_arrival_counts, jobs.streaming_feed_ingest):
        empty = query(spark, str(tmp_path))
        assert empty.count() == 0 and "entity" in empty.columns or "day" in empty.columns
