"""What the monitor knew on past days: its panels rebuilt day by day from the raw observations.

A day's knowledge is every row published (or arrived) by then. Each panel is
replayed on its own: rows come in the order of their days, change the monthly last
values, and after each day the filled series and the metrics follow from them. So
a history of thousands of days costs one pass over a panel's rows, not a run of the
monitor per day.

Copies and rows that lose against another of the same day are gone before a panel
comes together (``daily_events``), so its size is bounded by the calendar and the
number of revisions, not by how often rows were delivered.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratelens.operators.rates import DEFAULT_LAG
from ratelens.operators.views import MONITOR_SERIES, pick_order

# Tasks carry this module's code with them, so executors need no installed copy.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Months are counted from January of year 0, days from 1970-01-01.
YIELD, INDEX, MORTGAGE, DEPOSIT = (MONITOR_SERIES.index(s) for s in ("DGS10", "CPIAUCSL", "MORTGAGE30US", "MMNRNJ"))
#: A forecast needs so many pairs of successive months.
LEAST_PAIRS = 3


def daily_events(rows: DataFrame, day: str | Column) -> DataFrame:
    """The row that counts for each panel, series and date among those of one day.

    ``day`` is the day on which a row becomes known: its vintage, or its arrival.
    """
    events = rows.withColumn("day", F.col(day) if isinstance(day, str) else day).where("day is not null")
    picked = events.groupBy("entity", "series_id", "date", "day").agg(F.max(pick_order()).alias("pick"))
    series = F.array_position(F.array(*map(F.lit, MONITOR_SERIES)), F.col("series_id")) - 1
    return picked.select(
        "entity", F.unix_date("day").alias("day"), series.cast("int").alias("series"), F.unix_date("date").alias("date"),
        (F.year("date") * 12 + F.month("date") - 1).alias("month"), F.unix_date("pick.vintage").alias("vintage"),
        F.unix_micros("pick.loaded_at").alias("loaded"), "pick.has_value", F.coalesce("pick.value", F.lit(0.0)).alias("value"),
    )


@dataclass
class Knowledge:
    """A panel's months as known from ``day`` on; one column per month from ``first`` to the last one."""

    day: int
    first: int
    values: np.ndarray
    known: np.ndarray
    inflation: np.ndarray = field(init=False)
    #: Months with metrics: a positive index a year before (NaN passes) and a known yield.
    valid: np.ndarray = field(init=False)

    def __post_init__(self) -> None:
        months = np.arange(self.values.shape[1])
        source = np.maximum.accumulate(np.where(self.known, months, -1), axis=1)
        self.known = source >= 0
        self.values = np.take_along_axis(self.values, np.maximum(source, 0), 1)
        index, lag = self.values[INDEX], np.zeros(len(months))
        lag[DEFAULT_LAG:] = index[:-DEFAULT_LAG] if len(months) > DEFAULT_LAG else 0
        a_year_before = np.zeros(len(months), bool)
        a_year_before[DEFAULT_LAG:] = self.known[INDEX][: max(0, len(months) - DEFAULT_LAG)]
        self.valid = a_year_before & ~(lag <= 0) & self.known[YIELD]
        self.inflation = 100.0 * (index / np.where(self.valid, lag, 1.0) - 1.0)


def replay(events: pa.Table, first: int) -> Iterator[Knowledge]:
    """The panel's knowledge after each day that brought something."""
    order = np.lexsort([events["date"].to_numpy(), events["day"].to_numpy()])
    columns = [events[name].to_numpy(zero_copy_only=False)[order].tolist() for name in ("day", "series", "date", "month", "vintage", "loaded", "has_value", "value")]
    width = max(columns[3], default=first) - first + 1
    values, known = np.zeros((len(MONITOR_SERIES), width)), np.zeros((len(MONITOR_SERIES), width), bool)
    best: dict[tuple[int, int], tuple] = {}
    last_date: dict[tuple[int, int], int] = {}
    end, today = 0, None
    for day, series, date, month, vintage, loaded, has_value, value in zip(*columns, strict=True):
        if today is not None and day != today:
            yield Knowledge(today, first, values[:, :end], known[:, :end])
        today = day
        # NaN counts as the greatest value.
        rank = (vintage, loaded, has_value, value != value, value)
        if (series, date) in best and rank <= best[series, date]:
            continue
        best[series, date] = rank
        month -= first
        end = max(end, month + 1)
        if date >= last_date.get((series, month), date):
            last_date[series, month] = date
            values[series, month], known[series, month] = value, has_value
    if today is not None:
        yield Knowledge(today, first, values[:, :end], known[:, :end])


def month_dates(months: np.ndarray) -> pa.Array:
    """Dates of the first days of months."""
    return pa.array((np.asarray(months, np.int64) - 1970 * 12).astype("datetime64[M]").astype("datetime64[D]"))


def days(numbers: list[int | None]) -> pa.Array:
    return pa.array(numbers, pa.int32()).cast(pa.date32())


def by_panel(events: DataFrame, first: int, rows_of: Callable[[Iterator[Knowledge]], dict[str, pa.Array]], fields: str) -> DataFrame:
    """Apply a function to the replay of every panel; adds the panel's id."""

    def run(panel: pa.Table) -> pa.Table:
        columns = rows_of(replay(panel, first))
        size = len(next(iter(columns.values())))
        return pa.table({"entity": pa.array([panel["entity"][0].as_py()] * size, pa.int64()), **columns})

    return events.groupBy("entity").applyInArrow(run, f"entity long, {fields}")


def same(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return (a == b) | (np.isnan(a) & np.isnan(b))


def inflation_changes(states: Iterator[Knowledge]) -> dict[str, pa.Array]:
    """Every figure that a month's inflation has had, with the day on which it was new."""
    months, vintages, figures, steps, changes = [], [], [], [], []
    shown, before = np.zeros(0, bool), np.zeros(0)
    latest: dict[int, tuple[int, float]] = {}
    for state in states:
        width = len(state.valid)
        shown, before = (np.append(a[:width], np.zeros(max(0, width - len(a)), a.dtype)) for a in (shown, before))
        for place in np.flatnonzero(state.valid & ~(shown & same(before, state.inflation))).tolist():
            figure = float(state.inflation[place])
            step, previous = latest.get(place, (0, None))
            latest[place] = step + 1, figure
            months.append(place + state.first)
            vintages.append(state.day)
            figures.append(figure)
            steps.append(step + 1)
            changes.append(None if previous is None else figure - previous)
        shown, before = state.valid, state.inflation
    return {
        "date": month_dates(months), "vintage": days(vintages), "inflation_yoy": pa.array(figures, pa.float64()),
        "step": pa.array(steps, pa.int64()), "change": pa.array(changes, pa.float64()),
    }


def next_month_forecast(state: Knowledge) -> float | None | bool:
    """Inflation after the latest month by a first-order autoregression; False if too little is known to fit one."""
    real = state.valid & ~np.isnan(state.inflation)
    pairs = np.flatnonzero(real[:-1] & real[1:])
    x, y = state.inflation[pairs], state.inflation[pairs + 1]
    if len(pairs) < LEAST_PAIRS or x.var() == 0:
        return False
    slope = ((x - x.mean()) * (y - y.mean())).mean() / x.var()
    latest = state.inflation[np.flatnonzero(state.valid)[-1]]
    return None if np.isnan(latest) else float(y.mean() + slope * (latest - x.mean()))


def month_ends(first_day: int, last_day: int) -> list[int]:
    """Last days of months in a range of days, its end excluded."""
    months = np.arange(np.datetime64(first_day + 1, "D").astype("datetime64[M]"), np.datetime64(last_day, "D").astype("datetime64[M]") + 1)
    ends = months.astype("datetime64[D]").astype(np.int64) - 1
    return ends[(ends >= first_day) & (ends < last_day)].tolist()


def forecasts_at_month_ends(states: Iterator[Knowledge]) -> dict[str, pa.Array]:
    """The forecasts that each past month-end would have given, beside what came.

    After the last day nothing is left to compare a forecast with.
    """
    made: list[tuple[int, int, float | None, float]] = []
    previous = None
    for state in states:
        if previous is not None and previous.valid.any() and (ends := month_ends(previous.day, state.day)):
            forecast = next_month_forecast(previous)
            latest = int(np.flatnonzero(previous.valid)[-1])
            if forecast is not False:
                made += [(end, latest + 1, forecast, float(previous.inflation[latest])) for end in ends]
        previous = state
    kept = [row for row in made if row[1] < len(previous.valid) and previous.valid[row[1]]]
    return {
        "as_of": days([row[0] for row in kept]), "forecast_month": month_dates([row[1] + previous.first for row in kept]),
        "forecast": pa.array([row[2] for row in kept], pa.float64()), "no_change": pa.array([row[3] for row in kept], pa.float64()),
        "actual": pa.array([float(previous.inflation[row[1]]) for row in kept], pa.float64()),
    }


def kpis_of(state: Knowledge) -> tuple | None:
    """Real rate, inflation, yield, loan-deposit gap and month of the latest month with metrics."""
    if not state.valid.any():
        return None
    at = int(np.flatnonzero(state.valid)[-1])
    rate, mortgage, deposit = (float(state.values[s, at]) for s in (YIELD, MORTGAGE, DEPOSIT))
    inflation = float(state.inflation[at])
    gap = mortgage - deposit if state.known[MORTGAGE, at] and state.known[DEPOSIT, at] else None
    return rate - inflation, inflation, rate, gap, at + state.first


def kpi_spans(states: Iterator[Knowledge]) -> dict[str, pa.Array]:
    """The kpis shown over time: one row per run of days with the same ones."""
    spans: list[list] = []
    current = None
    for state in states:
        kpis = kpis_of(state)
        if repr(kpis) == repr(current):  # NaN equals NaN
            continue
        if current is not None:
            spans[-1][1] = state.day - 1
        if kpis is not None:
            spans.append([state.day, None, *kpis])
        current = kpis
    columns = list(zip(*spans, strict=True)) if spans else [()] * 7
    names = ["current_real_rate_10y", "current_inflation_yoy", "current_dgs10", "deposit_loan_gap_pct"]
    figures = {name: pa.array(column, pa.float64()) for name, column in zip(names, columns[2:6], strict=True)}
    return {"shown_from": days(columns[0]), "shown_until": days(columns[1]), **figures, "last_observation_date": month_dates(columns[6])}
