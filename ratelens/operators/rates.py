"""Inflation and real rates on the dense monthly panel.

The order of steps matters and is kept: densify, fill, lag, then filter. The
lag counts spine rows, which are calendar months only because the spine has no
gaps; a month without a price index release compares the carried-forward
index with the one a year back. Real rates are plain differences
(nominal - inflation), not the exact Fisher ratio, and nothing is rounded.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratelens.operators.views import KEYS

DEFAULT_LAG = 12

# Nominal column -> real column derived from it.
REAL_RATE_COLUMNS = {
    "dgs10": "real_rate_10y",
    "mortgage30us": "real_mortgage_30y",
    "mmnrnj": "real_deposit_yield",
}

METRICS_COLUMNS = (
    "date",
    "dgs10",
    "cpiaucsl",
    "fedfunds",
    "mortgage30us",
    "mmnrnj",
    "cpi_lag_12",
    "inflation_yoy",
    "real_rate_10y",
    "real_mortgage_30y",
    "real_deposit_yield",
)


def period_lag(
    panel: DataFrame,
    column: str = "cpiaucsl",
    periods: int = DEFAULT_LAG,
    keys: Sequence[str] = KEYS,
    out: str = "cpi_lag_12",
) -> DataFrame:
    """Adds the value ``periods`` spine rows earlier; NULL for the first ones."""
    w = Window.partitionBy(*keys).orderBy("date")
    return panel.withColumn(out, F.lag(column, periods).over(w))


def valid_months(lagged: DataFrame) -> DataFrame:
    """Months with a positive lagged index (NaN passes) and a known 10-year yield."""
    return lagged.where((F.col("cpi_lag_12") > 0) & F.col("dgs10").isNotNull())


def yoy_inflation(index: Column, lagged_index: Column) -> Column:
    """Year-over-year change in percent: 100 * (index / lag - 1)."""
    return F.lit(100.0) * (F.try_divide(index, lagged_index) - F.lit(1.0))


def real_rates(df: DataFrame, inflation: str = "inflation_yoy") -> DataFrame:
    """Nominal rate minus inflation for the 10-year, mortgage and deposit rates."""
    return df.withColumns(
        {real: F.col(nominal) - F.col(inflation) for nominal, real in REAL_RATE_COLUMNS.items()}
    )


def real_rate_metrics(
    panel: DataFrame, keys: Sequence[str] = KEYS, lag: int = DEFAULT_LAG
) -> DataFrame:
    """The metrics table: valid months with lag, inflation and the three real rates."""
    lagged = valid_months(period_lag(panel, periods=lag, keys=keys))
    with_inflation = lagged.withColumn(
        "inflation_yoy", yoy_inflation(F.col("cpiaucsl"), F.col("cpi_lag_12"))
    )
    return real_rates(with_inflation).select(*keys, *METRICS_COLUMNS)
