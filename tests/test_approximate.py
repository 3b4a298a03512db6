"""Sketch-based queries stay within their stated error against exact answers."""

from __future__ import annotations

import math

from frames import duck
from ratelens.plans import analyses


def _within_rank(values, got, p, slack):
    """``got`` is one of ``values`` and its rank is within ``slack`` of ceil(p * n)."""
    ordered = sorted(values)
    n = len(ordered)
    exact = max(1, math.ceil(p * n))
    ranks = [i + 1 for i, v in enumerate(ordered) if v == got]
    return ranks and min(abs(r - exact) for r in ranks) <= slack * n


def test_arrival_lag_quantiles(spark, sf001):
    con = duck(sf001)
    lags = {}
    for series, h in con.execute(
        "SELECT series_id, (epoch_us(loaded_at) - epoch_us(CAST(realtime_start AS TIMESTAMP)))"
        " / 3600000000.0 FROM observations"
        " WHERE series_id IN (SELECT series_id FROM series_catalog)"
    ).fetchall():
        lags.setdefault(series, []).append(h)
    rows = analyses.arrival_lag_quantiles(spark, sf001).collect()
    assert {r.series_id for r in rows} == set(lags)
    for r in rows:
        assert r.rows == len(lags[r.series_id])
        assert _within_rank(lags[r.series_id], r.p50_hours, 0.5, 0.01)
        assert _within_rank(lags[r.series_id], r.p99_hours, 0.99, 0.01)


def test_inflation_quantiles_and_medians_are_exact_on_small_groups(spark, sf001):
    for r in analyses.inflation_quantiles_by_month(spark, sf001).collect():
        assert r.panels >= 1 and r.p10 <= r.p50 <= r.p90
    medians = analyses.daily_yield_median_by_month(spark, sf001).collect()
    con = duck(sf001)
    exact = dict(
        ((e, m), v)
        for e, m, v in con.execute(
            """
            WITH r AS (
              SELECT entity, CAST(date_trunc('month', date) AS DATE) AS month, value,
                     ROW_NUMBER() OVER (PARTITION BY entity, date_trunc('month', date),
                                        series_id ORDER BY value) AS pos,
                     COUNT(*) OVER (PARTITION BY entity, date_trunc('month', date), series_id) AS n
              FROM (SELECT * FROM observations
                    WHERE series_id = 'DGS10' AND date >= DATE '2010-01-01'
                    QUALIFY ROW_NUMBER() OVER (PARTITION BY entity, series_id, date
                      ORDER BY realtime_start DESC, loaded_at DESC, (value IS NOT NULL) DESC,
                               value DESC NULLS LAST) = 1)
              WHERE value IS NOT NULL AND NOT isnan(value)
            )
            SELECT entity, month, value FROM r WHERE pos = GREATEST(1, CAST(ceil(0.5 * n) AS BIGINT))
            """
        ).fetchall()
    )
    assert {(r.entity, r.month): r.median_value for r in medians} == exact


def test_distinct_codes_within_five_percent(spark, sf001):
    con = duck(sf001)
    exact = dict(
        con.execute("SELECT entity, COUNT(DISTINCT series_id) FROM observations GROUP BY 1").fetchall()
    )
    for r in analyses.distinct_series_per_panel(spark, sf001).collect():
        assert abs(r.distinct_codes - exact[r.entity]) <= 0.05 * exact[r.entity]


def test_regimes_cover_every_panel(spark, sf001):
    rows = analyses.real_rate_regime_clusters(spark, sf001).collect()
    metrics_panels = {r.entity for r in analyses._metrics(spark, sf001).select("entity").distinct().collect()}
    assert {r.entity for r in rows} == metrics_panels
    assert all(1 <= r.regime <= 3 for r in rows)
