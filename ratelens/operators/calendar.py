"""Monthly alignment: month-end downsampling, the month spine, pivot and forward fill.

Raw observations arrive daily, weekly, monthly or quarterly. The monitor puts
every series on one gap-free monthly calendar per panel:

* ``monthly_last`` keeps each series' last observation of each month (even a
  NULL one), reading the raw rows once with one partial aggregation;
* the spine runs from a fixed origin to the month of the panel's latest
  selected observation;
* a value missing in a month is carried from the latest earlier month that
  had one, without an age limit and never backwards.

Only ``monthly_last`` touches raw rows. Everything after it works on at most a
few hundred rows per panel, so it is partitioned by panel once and every later
window reuses that partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratelens.functions.columns import month_start
from ratelens.operators.views import KEYS, MONITOR_SERIES, pick_order

DEFAULT_ORIGIN = date(2010, 1, 1)


def one_month() -> Column:
    """A one-month step for ``sequence``."""
    return F.expr("INTERVAL 1 MONTH")


def series_column(series_id: str) -> str:
    """Wide column name of a series code."""
    return series_id.lower()


def monthly_last_state(
    rows: DataFrame, keys: Sequence[str] = KEYS, first_vintage: bool = False
) -> DataFrame:
    """Per (panel, series, month) the maximum of (date, view pick order) with its value.

    The maximum is associative, so states of separate row batches merge with
    :func:`merge_monthly_states` into the state of all rows together.
    """
    order = F.struct(F.col("date").alias("date"), pick_order(first_vintage).alias("pick"))
    return rows.groupBy(*keys, "series_id", month_start("date").alias("month")).agg(
        F.max(F.struct(order.alias("order"), F.col("value").alias("value"))).alias("last")
    )


def merge_monthly_states(a: DataFrame, b: DataFrame, keys: Sequence[str] = KEYS) -> DataFrame:
    """The monthly state of the rows of both inputs."""
    return (
        a.unionByName(b)
        .groupBy(*keys, "series_id", "month")
        .agg(F.max("last").alias("last"))
    )


def monthly_from_state(
    state: DataFrame, keys: Sequence[str] = KEYS, with_date: bool = False
) -> DataFrame:
    """Monthly last values (and optionally the day they came from) of a monthly state."""
    extra = [F.col("last.order.date").alias("last_date")] if with_date else []
    return state.select(
        *keys, "month", "series_id", F.col("last.value").alias("month_value"), *extra
    )


def monthly_last(
    rows: DataFrame,
    keys: Sequence[str] = KEYS,
    first_vintage: bool = False,
    with_date: bool = False,
) -> DataFrame:
    """Last observation of each (panel, series, month), keeping a NULL last value.

    ``rows`` may be raw observation rows or a view with one row per date: the
    maximum of (date, view pick order) is the latest date's view row, so the
    current (or first-release) pick and the month-end pick happen in one
    aggregation with a map-side partial step. ``with_date`` adds ``last_date``,
    the day of the row kept, which lets a later per-panel start date filter
    months after the aggregation instead of raw rows before it.
    """
    return monthly_from_state(monthly_last_state(rows, keys, first_vintage), keys, with_date)


def latest_date(rows: DataFrame, keys: Sequence[str] = KEYS) -> DataFrame:
    """Latest observation date per panel; NULL and NaN values count."""
    return rows.groupBy(*keys).agg(F.max("date").alias("max_date"))


def spine_months(first: Column, last: Column) -> Column:
    """Array of first-of-month dates from ``first`` to ``last``; empty when reversed."""
    return F.when(last >= first, F.sequence(first, last, one_month())).otherwise(
        F.array().cast("array<date>")
    )


def month_spine(
    latest: DataFrame, origin: date = DEFAULT_ORIGIN, keys: Sequence[str] = KEYS
) -> DataFrame:
    """Gap-free months per panel from the origin to the month of ``max_date``."""
    start = F.lit(origin).cast("date")
    return latest.select(
        *keys, F.explode(spine_months(start, month_start("max_date"))).alias("month")
    )


def spine_join(spine: DataFrame, monthly: DataFrame, keys: Sequence[str] = KEYS) -> DataFrame:
    """Left join of monthly last values onto the spine; empty months keep one NULL row."""
    return spine.join(monthly, [*keys, "month"], "left").select(
        *keys, "month", "series_id", "month_value"
    )


def monthly_on_spine(
    monthly: DataFrame, origin: date = DEFAULT_ORIGIN, keys: Sequence[str] = KEYS
) -> DataFrame:
    """The result of :func:`spine_join` for the spine that ``monthly`` itself spans.

    Each observed month, with its few series side by side, also emits the empty
    months between the one before and itself, so no second read finds the spine.
    """
    in_range = monthly.where(F.col("month") >= F.lit(origin).cast("date"))
    if keys:
        in_range = in_range.repartition(*keys)
    observed = in_range.groupBy(*keys, "month").agg(
        F.collect_list(F.struct("series_id", "month_value")).alias("values")
    )
    previous = F.lag("month").over(Window.partitionBy(*keys).orderBy("month"))
    first = F.coalesce(F.add_months(previous, 1), F.lit(origin).cast("date"))
    spine = observed.withColumn("first", first).select(
        *keys, "month", "values", F.explode(F.sequence("first", "month", one_month())).alias("spine_month")
    )
    present = F.when(F.col("spine_month") == F.col("month"), F.col("values"))
    return spine.select(*keys, F.col("spine_month").alias("month"), F.inline_outer(present))


def pivot_columns(
    series: Sequence[str], series_col: str = "series_id", value_col: str = "month_value"
) -> list[Column]:
    """Conditional aggregates turning long rows into one column per series.

    One ``groupBy`` with conditional maxima plans a single aggregation; a
    ``pivot()`` would add a pass to find the distinct values.
    """
    return [
        F.max(F.when(F.col(series_col) == s, F.col(value_col))).alias(series_column(s))
        for s in series
    ]


def series_pivot(
    joined: DataFrame, series: Sequence[str] = MONITOR_SERIES, keys: Sequence[str] = KEYS
) -> DataFrame:
    """One row per panel and month with one column per series, without filling."""
    return joined.groupBy(*keys, "month").agg(*pivot_columns(series))


def _running_last(c: Column, window) -> Column:
    return F.last(c, ignorenulls=True).over(window)


def forward_fill_wide(
    wide: DataFrame, columns: Sequence[str], keys: Sequence[str] = KEYS, order: str = "month"
) -> DataFrame:
    """Replace each NULL by the column's latest earlier non-NULL value (NaN is a value)."""
    w = Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    return wide.withColumns({c: _running_last(F.col(c), w) for c in columns})


def dense_monthly_panel(
    monthly: DataFrame,
    series: Sequence[str] = MONITOR_SERIES,
    origin: date = DEFAULT_ORIGIN,
    keys: Sequence[str] = KEYS,
) -> DataFrame:
    """The dense, forward-filled wide panel from monthly last values.

    Equivalent to spine -> left join -> pivot -> fill, but without a join:
    the observed months are pivoted and filled, then each observed month is
    exploded over the months until the next observed one (the values cannot
    change in between). The first observed month also emits the all-NULL
    months back to the origin. Months before the origin neither add rows nor
    seed the fill. One shuffle by panel serves the pivot and both windows.
    """
    columns = [series_column(s) for s in series]
    origin_col = F.lit(origin).cast("date")
    in_range = monthly.where(F.col("month") >= origin_col)
    if keys:
        in_range = in_range.repartition(*keys)
    observed = in_range.groupBy(*keys, "month").agg(*pivot_columns(series))
    by_month = Window.partitionBy(*keys).orderBy("month")
    running = by_month.rowsBetween(Window.unboundedPreceding, 0)
    filled = observed.select(
        *keys,
        "month",
        *[_running_last(F.col(c), running).alias(c) for c in columns],
        F.lag("month").over(by_month).alias("prev_month"),
        F.lead("month").over(by_month).alias("next_month"),
    )
    first = F.when(F.col("prev_month").isNull(), origin_col).otherwise(F.col("month"))
    last = F.coalesce(F.add_months("next_month", -1), F.col("month"))
    dense = filled.select(
        *keys, "month", *columns, F.explode(F.sequence(first, last, one_month())).alias("date")
    )
    before_first = F.col("date") < F.col("month")
    return dense.select(
        *keys,
        "date",
        *[F.when(~before_first, F.col(c)).alias(c) for c in columns],
    )


def long_forward_fill(
    monthly: DataFrame,
    origin: date = DEFAULT_ORIGIN,
    keys: Sequence[str] = KEYS,
) -> DataFrame:
    """Forward fill in long form: one row per panel, spine month and series.

    ``monthly`` holds (keys, month, series_id, month_value); the latest month of a
    panel, whatever its value, ends its spine. Only series with at least one
    non-NULL month inside the spine appear. ``source_month`` is the month the
    value came from. Each non-NULL month is exploded over the months until the
    series' next non-NULL month (or the spine's end); the first one also emits
    the NULL months back to the origin.
    """
    origin_col = F.lit(origin).cast("date")
    in_range = monthly.where(F.col("month") >= origin_col)
    if keys:
        in_range = in_range.repartition(*keys)
    end_month = F.max("month").over(Window.partitionBy(*keys))
    usable = in_range.withColumn("end_month", end_month).where(F.col("month_value").isNotNull())
    w = Window.partitionBy(*keys, "series_id").orderBy("month")
    spans = usable.select(
        *keys,
        "series_id",
        "month",
        "month_value",
        "end_month",
        F.lag("month").over(w).alias("prev_month"),
        F.lead("month").over(w).alias("next_month"),
    )
    first = F.when(F.col("prev_month").isNull(), origin_col).otherwise(F.col("month"))
    last = F.coalesce(F.add_months("next_month", -1), F.col("end_month"))
    dense = spans.select(
        *keys,
        "series_id",
        "month_value",
        F.col("month").alias("from_month"),
        F.explode(F.sequence(first, last, one_month())).alias("month"),
    )
    carried = F.col("month") >= F.col("from_month")
    return dense.select(
        *keys,
        "month",
        "series_id",
        F.when(carried, F.col("month_value")).alias("value"),
        F.when(carried, F.col("from_month")).alias("source_month"),
    )


def spine_end(monthly: DataFrame, origin: date = DEFAULT_ORIGIN, keys: Sequence[str] = KEYS):
    """Last spine month per panel: the latest observed month, if not before the origin."""
    return (
        monthly.groupBy(*keys)
        .agg(F.max("month").alias("end_month"))
        .where(F.col("end_month") >= F.lit(origin).cast("date"))
    )
