"""The monitor's published datasets, derived from the metrics table.

``fisher_gap``, ``deposit_vs_loan``, ``trend`` and ``kpis`` are small per panel
(one row per month, product or panel). Metrics arrive partitioned by panel,
and every step here is a window or an aggregate keyed by panel, so none of
them shuffles again. The kpis and product rows come from one aggregate per
panel (:func:`latest_by_panel`), not from joins.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratelens.functions.columns import two_decimals
from ratelens.operators.views import KEYS

# Product name -> (nominal column, real column) in metrics.
PRODUCTS = {
    "mortgage_30y": ("mortgage30us", "real_mortgage_30y"),
    "deposit_savings": ("mmnrnj", "real_deposit_yield"),
}

TREND_LENGTH = 6


def fisher_gap(metrics: DataFrame, keys: Sequence[str] = KEYS) -> DataFrame:
    """Nominal 10-year yield, inflation and real 10-year rate per month."""
    return metrics.select(*keys, "date", "dgs10", "inflation_yoy", "real_rate_10y")


def chronological(df: DataFrame, keys: Sequence[str] = KEYS, order: str = "date") -> DataFrame:
    """Rows in time order per panel; used only where a result is returned or shown."""
    return df.orderBy(*keys, order)


def latest_valid_row(
    metrics: DataFrame, required: Sequence[str] = ("real_rate_10y",), keys: Sequence[str] = KEYS
) -> DataFrame:
    """The newest row per panel in which every required column is non-NULL.

    NaN counts as a value, which is why this is not ``dropna``. A row-number
    filter of 1 plans a per-partition group limit, with no extra shuffle.
    """
    complete = metrics
    for c in required:
        complete = complete.where(F.col(c).isNotNull())
    w = Window.partitionBy(*keys).orderBy(F.col("date").desc())
    return (
        complete.withColumn("_newest", F.row_number().over(w))
        .where(F.col("_newest") == 1)
        .drop("_newest")
    )


def latest_by_panel(metrics: DataFrame, keys: Sequence[str] = KEYS) -> DataFrame:
    """One row per panel with its newest complete rows, picked in one aggregation.

    ``latest``: the newest month with a real 10-year rate; ``mortgage`` and
    ``deposit``: the newest month where the product's nominal and real yields
    are both present (each NULL when there is none). Metrics arrive partitioned
    by panel, so this aggregate adds no shuffle, and the kpis need no join.
    """

    def newest(when, *columns):
        return F.max_by(F.struct("date", *columns), F.when(when, F.col("date")))

    present = {
        product: F.col(nominal).isNotNull() & F.col(real).isNotNull()
        for product, (nominal, real) in PRODUCTS.items()
    }
    return metrics.groupBy(*keys).agg(
        newest(F.col("real_rate_10y").isNotNull(), "real_rate_10y", "inflation_yoy", "dgs10").alias(
            "latest"
        ),
        newest(present["mortgage_30y"], *PRODUCTS["mortgage_30y"]).alias("mortgage"),
        newest(present["deposit_savings"], *PRODUCTS["deposit_savings"]).alias("deposit"),
    )


_PRODUCT_FIELDS = {"mortgage_30y": "mortgage", "deposit_savings": "deposit"}


def product_union(metrics: DataFrame, keys: Sequence[str] = KEYS) -> DataFrame:
    """Each panel's latest mortgage and latest deposit month, stacked and tagged."""
    latest = latest_by_panel(metrics, keys)
    entries = [
        F.struct(
            F.lit(product).alias("product"),
            F.col(f"{field}.date").alias("month"),
            F.col(f"{field}.{PRODUCTS[product][0]}").alias("nominal_yield"),
            F.col(f"{field}.{PRODUCTS[product][1]}").alias("real_yield"),
        )
        for product, field in _PRODUCT_FIELDS.items()
    ]
    stacked = latest.select(*keys, F.inline(F.array(*entries)))
    return stacked.where(F.col("month").isNotNull())


def deposit_vs_loan(metrics: DataFrame, keys: Sequence[str] = KEYS) -> DataFrame:
    """Latest nominal and real yield of the mortgage and of savings deposits."""
    return product_union(metrics, keys).drop("month")


def product_pivot(products: DataFrame, keys: Sequence[str] = KEYS) -> DataFrame:
    """Product rows side by side: nominal mortgage and nominal deposit yields."""

    def nominal(product: str):
        return F.max(F.when(F.col("product") == product, F.col("nominal_yield")))

    return products.groupBy(*keys).agg(
        nominal("mortgage_30y").alias("mortgage_nominal"),
        nominal("deposit_savings").alias("deposit_nominal"),
    )


def rate_spread(products: DataFrame, keys: Sequence[str] = KEYS) -> DataFrame:
    """Latest nominal mortgage minus latest nominal deposit rate, in points."""
    pivot = product_pivot(products, keys)
    return pivot.select(
        *keys, (F.col("mortgage_nominal") - F.col("deposit_nominal")).alias("deposit_loan_gap_pct")
    )


def snapshot_join(metrics: DataFrame, keys: Sequence[str] = KEYS) -> DataFrame:
    """The latest month with a real 10-year rate, beside the products' nominal yields."""
    latest = latest_by_panel(metrics, keys)
    return latest.where(F.col("latest").isNotNull()).select(
        *keys,
        F.col("latest.date").alias("date"),
        F.col("latest.real_rate_10y").alias("real_rate_10y"),
        F.col("latest.inflation_yoy").alias("inflation_yoy"),
        F.col("latest.dgs10").alias("dgs10"),
        F.col("mortgage.mortgage30us").alias("mortgage_nominal"),
        F.col("deposit.mmnrnj").alias("deposit_nominal"),
    )


def kpi_snapshot(metrics: DataFrame, keys: Sequence[str] = KEYS) -> DataFrame:
    """The published kpis: current real rate, inflation, yield, gap and month."""
    snap = snapshot_join(metrics, keys)
    return snap.select(
        *keys,
        F.col("real_rate_10y").alias("current_real_rate_10y"),
        F.col("inflation_yoy").alias("current_inflation_yoy"),
        F.col("dgs10").alias("current_dgs10"),
        (F.col("mortgage_nominal") - F.col("deposit_nominal")).alias("deposit_loan_gap_pct"),
        F.col("date").alias("last_observation_date"),
    )


def recency_rank(
    metrics: DataFrame, column: str = "real_rate_10y", keys: Sequence[str] = KEYS
) -> DataFrame:
    """Rows with a value numbered from newest (1) to oldest per panel."""
    w = Window.partitionBy(*keys).orderBy(F.col("date").desc())
    return metrics.where(F.col(column).isNotNull()).select(
        *keys, "date", column, F.row_number().over(w).cast("bigint").alias("rn")
    )


def window_averages(
    ranked: DataFrame,
    column: str = "real_rate_10y",
    length: int = TREND_LENGTH,
    keys: Sequence[str] = KEYS,
) -> DataFrame:
    """Mean over ranks 1..length and over the ``length`` ranks before them."""
    rn = F.col("rn")
    return (
        ranked.where(rn <= 2 * length)
        .groupBy(*keys)
        .agg(
            F.avg(F.when(rn <= length, F.col(column))).alias("recent_6m_avg"),
            F.avg(F.when(rn > length, F.col(column))).alias("prior_6m_avg"),
        )
    )


def rate_trend(metrics: DataFrame, keys: Sequence[str] = KEYS) -> DataFrame:
    """Recent against prior mean real rate: delta and 'up' or 'down'.

    A tie or a missing prior mean gives 'down'.
    """
    means = window_averages(recency_rank(metrics, keys=keys), keys=keys)
    recent, prior = F.col("recent_6m_avg"), F.col("prior_6m_avg")
    return means.select(
        *keys,
        "recent_6m_avg",
        "prior_6m_avg",
        (recent - prior).alias("trend_delta"),
        F.when(recent > prior, F.lit("up")).otherwise(F.lit("down")).alias("trend_direction"),
    )


def kpi_summary(kpis: DataFrame, keys: Sequence[str] = KEYS) -> DataFrame:
    """Display row per panel: five text cells with two decimals, N/A when missing."""
    return kpis.select(
        *keys,
        F.date_format("last_observation_date", "yyyy-MM-dd").alias("last_obs"),
        two_decimals("current_dgs10").alias("nominal_10y_pct"),
        two_decimals("current_inflation_yoy").alias("inflation_yoy_pct"),
        two_decimals("current_real_rate_10y").alias("real_rate_10y_pct"),
        two_decimals("deposit_loan_gap_pct").alias("deposit_loan_gap_pp"),
    )
