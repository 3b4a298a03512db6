"""Analyses over the metrics table and the monthly panel.

Metrics hold one row per panel and valid month, partitioned by panel. Per-panel
statistics are aggregates or windows keyed by panel; cross-panel statistics per
month are aggregates keyed by month, whose partial (map-side) step keeps a
month shared by millions of panels from landing whole on one task. Quantiles
and distinct counts use Spark's mergeable sketches.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratelens.functions.columns import is_real, months_between_labels, real_or_null
from ratelens.operators.calendar import DEFAULT_ORIGIN
from ratelens.operators.views import KEYS

# Rank accuracy of percentile sketches: the returned value's rank is within
# n / QUANTILE_ACCURACY of the exact rank, so groups under that size are exact.
QUANTILE_ACCURACY = 10_000


def month_index(c: str = "date", origin: date = DEFAULT_ORIGIN):
    """Whole months from the origin's month to a month label."""
    return months_between_labels(F.col(c), F.lit(origin).cast("date"))


def negative_real_rate_spells(metrics: DataFrame, keys: Sequence[str] = KEYS) -> DataFrame:
    """Maximal runs of consecutive calendar months with a real 10-year rate below 0.

    Gaps and islands: among qualifying months, month number minus row number is
    constant within a run of consecutive months.
    """
    negative = metrics.where(F.col("real_rate_10y") < 0)
    w = Window.partitionBy(*keys).orderBy("date")
    runs = negative.withColumn("run", month_index() - F.row_number().over(w))
    return runs.groupBy(*keys, "run").agg(
        F.min("date").alias("start_month"),
        F.max("date").alias("end_month"),
        F.count(F.lit(1)).cast("int").alias("months"),
        F.min("real_rate_10y").alias("min_real_rate"),
    ).drop("run")


def rolling_real_rate_12m(metrics: DataFrame, keys: Sequence[str] = KEYS) -> DataFrame:
    """Mean real 10-year rate over the twelve calendar months ending at each row."""
    w = Window.partitionBy(*keys).orderBy(month_index()).rangeBetween(-11, 0)
    return metrics.select(
        *keys,
        "date",
        F.avg("real_rate_10y").over(w).alias("avg_12m"),
        F.count("real_rate_10y").over(w).cast("int").alias("months_used"),
    )


def real_rate_yearly_summary(metrics: DataFrame, keys: Sequence[str] = KEYS) -> DataFrame:
    """Per panel and calendar year: real-rate mean, range, mean inflation, negative months."""
    real = F.col("real_rate_10y")
    return metrics.groupBy(*keys, F.year("date").alias("year")).agg(
        F.count(F.lit(1)).cast("int").alias("months"),
        F.avg(real).alias("avg_real_rate"),
        F.min(real).alias("min_real_rate"),
        F.max(real).alias("max_real_rate"),
        F.avg("inflation_yoy").alias("avg_inflation"),
        F.count(F.when(real < 0, 1)).cast("int").alias("negative_months"),
    )


def quarterly_panel(panel: DataFrame, keys: Sequence[str] = KEYS) -> DataFrame:
    """The filled values of the last spine month of each calendar quarter."""
    values = [c for c in panel.columns if c not in (*keys, "date")]
    last = panel.groupBy(*keys, F.trunc("date", "quarter").alias("quarter_start")).agg(
        F.max(F.struct("date", *values)).alias("last")
    )
    return last.select(*keys, "quarter_start", "last.date", *[f"last.{c}" for c in values])


def fedfunds_real_rate(metrics: DataFrame, keys: Sequence[str] = KEYS) -> DataFrame:
    """Policy rate minus year-over-year inflation per valid month."""
    return metrics.select(
        *keys,
        "date",
        "fedfunds",
        "inflation_yoy",
        (F.col("fedfunds") - F.col("inflation_yoy")).alias("real_policy_rate"),
    )


def deposit_loan_gap_history(metrics: DataFrame, keys: Sequence[str] = KEYS) -> DataFrame:
    """Filled nominal mortgage rate minus filled deposit yield per valid month."""
    return metrics.select(
        *keys,
        "date",
        "mortgage30us",
        "mmnrnj",
        (F.col("mortgage30us") - F.col("mmnrnj")).alias("gap_pct"),
    )


def purchasing_power_index(metrics: DataFrame, keys: Sequence[str] = KEYS) -> DataFrame:
    """Real worth of 100 units in savings deposits, compounded month by month.

    Each row after the first multiplies the previous worth by the month's
    deposit earnings (yield / 1200, nothing when NULL) and the price ratio of
    the previous row to this one; when either index is NULL, 0 or below the
    worth carries over unchanged. The running product is a window aggregate.
    """
    w = Window.partitionBy(*keys).orderBy("date")
    previous_cpi = F.lag("cpiaucsl").over(w)
    staged = metrics.select(*keys, "date", "cpiaucsl", "mmnrnj", previous_cpi.alias("prev_cpi"))
    usable = (F.col("prev_cpi") > 0) & (F.col("cpiaucsl") > 0)
    earning = F.lit(1.0) + F.coalesce(F.col("mmnrnj"), F.lit(0.0)) / F.lit(1200.0)
    factor = (
        F.when(F.col("prev_cpi").isNull(), F.lit(1.0))
        .when(usable, earning * F.col("prev_cpi") / F.col("cpiaucsl"))
        .otherwise(F.lit(1.0))
    )
    running = w.rowsBetween(Window.unboundedPreceding, 0)
    return staged.select(
        *keys, "date", (F.lit(100.0) * F.product(factor).over(running)).alias("real_value")
    )


def daily_yield_monthly_stats(dgs10_rows: DataFrame, keys: Sequence[str] = KEYS) -> DataFrame:
    """Per panel and month: count, mean, range and last of the real daily yields.

    ``dgs10_rows`` are current-view rows (one per date) of the 10-year yield.
    """
    v = real_or_null("value")
    return dgs10_rows.groupBy(*keys, F.trunc("date", "month").alias("month")).agg(
        F.count(v).cast("int").alias("days"),
        F.avg(v).alias("mean_value"),
        F.min(v).alias("min_value"),
        F.max(v).alias("max_value"),
        F.max_by(v, F.when(is_real("value"), F.col("date"))).alias("last_value"),
    )


def daily_yield_median_by_month(dgs10_rows: DataFrame, keys: Sequence[str] = KEYS) -> DataFrame:
    """Median of the real daily yields per panel and month, from a rank sketch."""
    real = dgs10_rows.where(is_real("value"))
    return real.groupBy(*keys, F.trunc("date", "month").alias("month")).agg(
        F.count(F.lit(1)).cast("int").alias("days"),
        F.percentile_approx("value", 0.5, QUANTILE_ACCURACY).alias("median_value"),
    )


def lowest_real_rate_panels(kpis: DataFrame, k: int = 10) -> DataFrame:
    """The k panels with the lowest current real rate (ties by panel id).

    ``orderBy(...).limit(k)`` plans a per-partition top-k merged on one task,
    so only k rows per partition move.
    """
    top = (
        kpis.where(is_real("current_real_rate_10y"))
        .orderBy("current_real_rate_10y", "entity")
        .limit(k)
    )
    w = Window.orderBy("current_real_rate_10y", "entity")
    return top.select(
        F.row_number().over(w).cast("int").alias("rank"),
        "entity",
        "current_real_rate_10y",
        "last_observation_date",
    )


def inflation_quantiles_by_month(metrics: DataFrame) -> DataFrame:
    """10th, 50th and 90th percentiles of inflation across panels, per month."""
    real = metrics.where(is_real("inflation_yoy"))
    q = F.percentile_approx("inflation_yoy", [0.1, 0.5, 0.9], QUANTILE_ACCURACY)
    return real.groupBy("date").agg(F.count(F.lit(1)).alias("panels"), q.alias("q")).select(
        "date",
        "panels",
        F.col("q")[0].alias("p10"),
        F.col("q")[1].alias("p50"),
        F.col("q")[2].alias("p90"),
    )


def inflation_dispersion_by_month(metrics: DataFrame) -> DataFrame:
    """Across panels per month: count, mean, sample deviation and range of inflation."""
    v = real_or_null("inflation_yoy")
    return metrics.groupBy("date").agg(
        F.count(v).alias("panels"),
        F.avg(v).alias("mean_inflation"),
        F.stddev_samp(v).alias("stddev_inflation"),
        F.min(v).alias("min_inflation"),
        F.max(v).alias("max_inflation"),
    )


def dgs10_inflation_correlation(metrics: DataFrame, keys: Sequence[str] = KEYS) -> DataFrame:
    """Pearson correlation of the 10-year yield and inflation per panel."""
    both = is_real("dgs10") & is_real("inflation_yoy")
    x = F.when(both, F.col("dgs10"))
    y = F.when(both, F.col("inflation_yoy"))
    stats = metrics.groupBy(*keys).agg(
        F.count(x).alias("pairs"),
        F.corr(x, y).alias("r"),
        F.var_pop(x).alias("vx"),
        F.var_pop(y).alias("vy"),
    )
    defined = (F.col("pairs") >= 2) & (F.col("vx") > 0) & (F.col("vy") > 0)
    return stats.select(*keys, "pairs", F.when(defined, F.col("r")).alias("correlation"))


def real_rate_linear_trend(
    metrics: DataFrame, keys: Sequence[str] = KEYS, origin: date = DEFAULT_ORIGIN
) -> DataFrame:
    """Least-squares line of the real 10-year rate on months since the origin.

    The slope is reported per year (12 times the monthly slope); the intercept
    is the fitted value at the origin's month.
    """
    ok = is_real("real_rate_10y")
    t = F.when(ok, month_index(origin=origin).cast("double"))
    y = F.when(ok, F.col("real_rate_10y"))
    stats = metrics.groupBy(*keys).agg(
        F.count(y).alias("points"),
        F.covar_pop(t, y).alias("cty"),
        F.var_pop(t).alias("vt"),
        F.avg(t).alias("mt"),
        F.avg(y).alias("my"),
    )
    slope = F.col("cty") / F.col("vt")
    defined = F.col("vt") > 0
    return stats.select(
        *keys,
        "points",
        F.when(defined, F.lit(12.0) * slope).alias("slope_per_year"),
        F.when(defined, F.col("my") - slope * F.col("mt")).alias("intercept"),
    )


def inflation_forecast_ar1(metrics: DataFrame, keys: Sequence[str] = KEYS) -> DataFrame:
    """AR(1) fit of monthly inflation per panel and a one-month-ahead forecast.

    Pairs are (this month, next calendar month) when both are metrics rows with
    real inflation values. ``b = cov(x, y) / var(x)``, ``a = mean(y) - b mean(x)``.
    """
    w = Window.partitionBy(*keys).orderBy("date")
    nxt_date = F.lead("date").over(w)
    nxt = F.lead("inflation_yoy").over(w)
    paired = metrics.select(
        *keys,
        "date",
        "inflation_yoy",
        F.when(nxt_date == F.add_months("date", 1), nxt).alias("next_inflation"),
    )
    ok = is_real("inflation_yoy") & is_real("next_inflation")
    x = F.when(ok, F.col("inflation_yoy"))
    y = F.when(ok, F.col("next_inflation"))
    fit = paired.groupBy(*keys).agg(
        F.count(x).alias("pairs"),
        F.covar_pop(x, y).alias("cxy"),
        F.var_pop(x).alias("vx"),
        F.avg(x).alias("mx"),
        F.avg(y).alias("my"),
        F.max_by(F.struct("date", "inflation_yoy"), "date").alias("latest"),
    )
    b = F.col("cxy") / F.col("vx")
    a = F.col("my") - b * F.col("mx")
    latest_x = F.col("latest.inflation_yoy")
    return (
        fit.where((F.col("pairs") >= 3) & (F.col("vx") != 0))
        .select(
            *keys,
            "pairs",
            a.alias("a"),
            b.alias("b"),
            F.add_months("latest.date", 1).alias("forecast_month"),
            F.when(is_real(latest_x), a + b * latest_x).alias("forecast"),
        )
    )


def fisher_real_rate(metrics: DataFrame, keys: Sequence[str] = KEYS) -> DataFrame:
    """Exact Fisher real 10-year rate beside the published difference.

    ``fisher_real_rate_10y = 100 * ((1 + dgs10/100) / (1 + inflation/100) - 1)``;
    NULL when inflation is -100 % or below (no price level to divide by).
    ``approximation_gap`` is the published difference minus the exact rate.
    """
    growth = F.lit(1.0) + F.col("inflation_yoy") / F.lit(100.0)
    exact = F.when(
        growth > 0,
        F.lit(100.0) * ((F.lit(1.0) + F.col("dgs10") / F.lit(100.0)) / growth - F.lit(1.0)),
    )
    return metrics.select(
        *keys,
        "date",
        "dgs10",
        "inflation_yoy",
        "real_rate_10y",
        exact.alias("fisher_real_rate_10y"),
        (F.col("real_rate_10y") - exact).alias("approximation_gap"),
    )
