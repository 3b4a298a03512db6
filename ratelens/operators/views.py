"""Views of the raw observation feed: the current, first-release and as-of views.

The raw table repeats ``(entity, series_id, date)``: exact copies, re-deliveries
of one vintage and revisions with a later ``realtime_start``. A view picks one
row per key with a total order, so the pick never depends on file order:

1. latest (or earliest) ``realtime_start``,
2. then latest ``loaded_at``,
3. then a non-NULL value over NULL,
4. then the greater value, NaN above every number.

The pick is one hash-partitioned aggregation on the fine-grained key, with a
map-side partial aggregate, so a hot series or panel spreads over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

KEYS = ("entity",)

# The five series the real-rate monitor reads, in column order.
MONITOR_SERIES = ("DGS10", "CPIAUCSL", "FEDFUNDS", "MORTGAGE30US", "MMNRNJ")
DEFAULT_START = date(2010, 1, 1)


def catalog_codes(catalog: DataFrame) -> DataFrame:
    """The clean series codes. The catalog has a fixed, small size, so it is broadcast."""
    return F.broadcast(catalog.select("series_id").distinct())


def catalog_rows(observations: DataFrame, catalog: DataFrame) -> DataFrame:
    """Rows with a date and a series code equal to a catalog code, exactly."""
    return observations.where(F.col("date").isNotNull()).join(
        catalog_codes(catalog), "series_id", "left_semi"
    )


def pick_order(first_vintage: bool = False) -> Column:
    """Sort key whose maximum is the row a view keeps for one key and date."""
    vintage = F.col("realtime_start")
    if first_vintage:
        # Negated day number: the earliest vintage compares greatest.
        vintage = -F.unix_date(vintage)
    return F.struct(
        vintage.alias("vintage"),
        F.col("loaded_at").alias("loaded_at"),
        F.col("value").isNotNull().alias("has_value"),
        F.col("value").alias("value"),
    )


def _pick(
    rows: DataFrame, keys: Sequence[str], first_vintage: bool, vintages: bool = True
) -> DataFrame:
    """One row per key and date; ``vintages`` adds the count of distinct vintages.

    Without the count the pick is a single aggregation with a map-side step;
    the distinct count adds one more (partial aggregation by key and vintage).
    """
    counts = [F.count_distinct("realtime_start").alias("vintages")] if vintages else []
    picked = rows.groupBy(*keys, "series_id", "date").agg(
        F.max(
            F.struct(
                pick_order(first_vintage).alias("order"),
                F.col("value"),
                F.col("realtime_start"),
                F.col("loaded_at"),
            )
        ).alias("pick"),
        *counts,
    )
    return picked.select(
        *keys,
        "series_id",
        "date",
        F.col("pick.value").alias("value"),
        F.col("pick.realtime_start").alias("realtime_start"),
        F.col("pick.loaded_at").alias("loaded_at"),
        *(["vintages"] if vintages else []),
    )


def current_view(
    observations: DataFrame,
    catalog: DataFrame,
    keys: Sequence[str] = KEYS,
    vintages: bool = True,
) -> DataFrame:
    """One row per (entity, series_id, date): the latest published vintage.

    Rows without a date or with a damaged series code are dropped. ``vintages``
    counts the distinct ``realtime_start`` values seen for the key (skip it
    with ``vintages=False`` when it is not needed).
    """
    return _pick(catalog_rows(observations, catalog), keys, False, vintages)


def first_release_view(
    observations: DataFrame, catalog: DataFrame, keys: Sequence[str] = KEYS
) -> DataFrame:
    """One row per key at its earliest vintage, tie rules as the current view."""
    return _pick(catalog_rows(observations, catalog), keys, first_vintage=True)


def vintage_intervals(observations: DataFrame, catalog: DataFrame, keys: Sequence[str] = KEYS) -> DataFrame:
    """Every value an observation has had, with the days on which it was current.

    ``realtime_end`` is the day before the next value came, NULL for today's.
    Vintages that repeat the value before them extend its interval, so the row
    whose interval holds a day is the current view's row as of that day.
    """
    vintages = catalog_rows(observations, catalog).groupBy(*keys, "series_id", "date", "realtime_start").agg(
        F.max(F.struct("loaded_at", F.col("value").isNotNull().alias("has_value"), "value")).alias("pick")
    )
    history = Window.partitionBy(*keys, "series_id", "date").orderBy("realtime_start")
    before = F.lag("pick").over(history)
    compared = vintages.withColumn("before", before)
    # A missing earlier vintage differs from one whose value is NULL.
    same = F.col("before").isNotNull() & F.col("pick.value").eqNullSafe(F.col("before.value"))
    changes = compared.where(~same)
    return changes.select(
        *keys,
        "series_id",
        "date",
        "realtime_start",
        F.date_sub(F.lead("realtime_start").over(history), 1).alias("realtime_end"),
        F.col("pick.value").alias("value"),
    )


def as_of(observations: DataFrame, as_of_date: date | str) -> DataFrame:
    """Only the rows published (``realtime_start``) on or before a past date."""
    return observations.where(F.col("realtime_start") <= F.lit(as_of_date).cast("date"))


def series_scan(
    observations: DataFrame,
    series: Sequence[str] = MONITOR_SERIES,
    start_date: date | str = DEFAULT_START,
) -> DataFrame:
    """Raw rows of the listed series (exact code match) on or after a date.

    Copies and every vintage stay. Both predicates are on bare columns, so they
    reach the Parquet scan as pushed filters.
    """
    return observations.where(
        F.col("series_id").isin(list(series)) & (F.col("date") >= F.lit(start_date).cast("date"))
    ).select("entity", "date", "series_id", "value", "realtime_start", "loaded_at")


def selected_raw(
    observations: DataFrame,
    catalog: DataFrame,
    series: Sequence[str] | None = MONITOR_SERIES,
    start_date: date | str = DEFAULT_START,
) -> DataFrame:
    """Raw rows behind the selected rows: listed catalog series on or after the start.

    ``series=None`` selects every catalog code.
    """
    rows = observations.where(F.col("date") >= F.lit(start_date).cast("date"))
    if series is not None:
        rows = rows.where(F.col("series_id").isin(list(series)))
    return rows.join(catalog_codes(catalog), "series_id", "left_semi")


def selected_rows(
    observations: DataFrame,
    catalog: DataFrame,
    series: Sequence[str] = MONITOR_SERIES,
    start_date: date | str = DEFAULT_START,
    keys: Sequence[str] = KEYS,
) -> DataFrame:
    """Current-view rows of the listed series on or after the start date."""
    return _pick(selected_raw(observations, catalog, series, start_date), keys, False, False)
