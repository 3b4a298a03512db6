"""Panel ownership chains and rollups checked against a direct walk in Python."""

from __future__ import annotations

import datetime as dt
import math

import pytest

from ratelens.operators import hierarchy
from ratelens.sources import tables

# A made-up ownership forest: a deep chain, a cycle with a tail, a self-parent,
# a missing parent, an orphan and a small country/bank/portfolio tree.
PARENTS = {
    1: None, 2: 1, 3: 2, 4: 3, 5: 4, 6: 5, 7: 6, 8: 7, 9: 8, 10: 9,
    20: 21, 21: 22, 22: 20, 23: 20, 24: 23,
    30: 30, 31: 30,
    40: 999, 41: 40,
    50: None,
    60: None, 61: 60, 62: 60, 63: 61, 64: 61,
}

RATES = {2: 1.0, 4: -2.0, 10: 0.5, 21: 3.0, 24: 4.0, 31: 1.5, 41: -1.0, 61: 2.0, 63: float("nan"), 64: 1.0}


def _panels(spark):
    rows = [
        (e, f"panel {e}", "bank", p, "EUR", None, dt.datetime(2020, 1, 1)) for e, p in PARENTS.items()
    ]
    return spark.createDataFrame(rows, tables.PANELS_SCHEMA)


def _kpis(spark):
    rows = [(e, r, 2.0, 3.0, None, dt.date(2025, 1, 1)) for e, r in RATES.items()]
    return spark.createDataFrame(
        rows,
        "entity bigint, current_real_rate_10y double, current_inflation_yoy double, "
        "current_dgs10 double, deposit_loan_gap_pct double, last_observation_date date",
    )


def walk(entity):
    """(root, depth, path) following parents; root and depth None on a revisit."""
    seen, cur, depth = [entity], entity, 0
    while True:
        parent = PARENTS.get(cur)
        if parent is None or parent not in PARENTS:
            return cur, depth, seen
        if parent in seen:
            return None, None, seen + [parent]
        seen.append(parent)
        cur, depth = parent, depth + 1


def test_ancestry_matches_walk(spark):
    got = {r.entity: (r.root_entity, r.depth) for r in hierarchy.panel_ancestry(_panels(spark)).collect()}
    assert got == {e: walk(e)[:2] for e in PARENTS}


def test_cycle_members_are_found(spark):
    resolved = hierarchy.resolve_ancestry(_panels(spark)).collect()
    on_cycle = {r.entity for r in resolved if r.on_cycle}
    assert on_cycle == {20, 21, 22, 30}


def _subtree(p, on_cycle):
    if p in on_cycle:
        return {p}
    return {x for x in PARENTS if p in walk(x)[2][: _stop(walk(x)[2])]}


def _stop(path):
    """Length of the path before its first repeated panel (the whole path if none)."""
    seen = set()
    for i, e in enumerate(path):
        if e in seen:
            return i
        seen.add(e)
    return len(path)


def test_subtree_rollup_matches_walk(spark):
    ancestry = hierarchy.resolve_ancestry(_panels(spark))
    on_cycle = {r.entity for r in ancestry.collect() if r.on_cycle}
    got = {
        r.entity: (r.subtree_panels, r.with_kpis, r.avg_real_rate)
        for r in hierarchy.subtree_real_rate_rollup(ancestry, _kpis(spark)).collect()
    }
    for p in PARENTS:
        members = _subtree(p, on_cycle)
        rates = [RATES[m] for m in members if m in RATES]
        assert got[p][0] == len(members), p
        assert got[p][1] == len(rates), p
        if not rates:
            assert got[p][2] is None
        elif any(math.isnan(r) for r in rates):
            assert math.isnan(got[p][2])
        else:
            assert got[p][2] == pytest.approx(sum(rates) / len(rates))


def test_root_rollup_counts_members(spark):
    ancestry = hierarchy.panel_ancestry(_panels(spark))
    got = {r.root_entity: r for r in hierarchy.root_kpi_rollup(ancestry, _kpis(spark)).collect()}
    assert got[1].members == 10 and got[1].with_kpis == 3
    assert got[1].min_real_rate == -2.0 and got[1].max_real_rate == 1.0
    assert got[60].members == 5 and math.isnan(got[60].max_real_rate)
    assert 20 not in got and 30 not in got
