"""Data-quality reports on the raw feed and on the monthly alignment.

They explain the numbers the monitor publishes: copies and revisions in the
raw rows, damaged series codes, cadence drift, month-ends whose last value is
empty, and values carried far past their month.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratelens.functions.columns import is_real, month_start, months_between_labels, strip_space
from ratelens.operators.views import KEYS, catalog_codes, catalog_rows, pick_order

# Day-gap ranges that match each catalog frequency.
CADENCE_GAPS = {"D": (1, 3), "W": (7, 7), "M": (28, 31), "Q": (89, 92)}

RAW_COLUMNS = ("entity", "date", "series_id", "value", "realtime_start", "loaded_at", "source")


def normalized_code(c: str | Column = "series_id") -> Column:
    """A series code with edge white space removed and upper-cased."""
    c = F.col(c) if isinstance(c, str) else c
    return F.upper(strip_space(c))


def _code_lookup(catalog: DataFrame) -> DataFrame:
    """Catalog codes keyed by their normalized form (fixed size, broadcast)."""
    return F.broadcast(
        catalog.select(
            normalized_code("series_id").alias("norm_code"), F.col("series_id").alias("matched_code")
        ).distinct()
    )


def classify_codes(observations: DataFrame, catalog: DataFrame) -> DataFrame:
    """Adds ``is_catalog`` (exact match) and ``matched_code`` (match after cleaning)."""
    exact = F.broadcast(
        catalog.select(F.col("series_id").alias("code"), F.lit(True).alias("is_catalog")).distinct()
    )
    flagged = observations.join(exact, observations["series_id"] == exact["code"], "left").drop(
        "code"
    )
    cleaned = flagged.withColumn("norm_code", normalized_code("series_id"))
    return cleaned.join(_code_lookup(catalog), "norm_code", "left").withColumn(
        "is_catalog", F.coalesce(F.col("is_catalog"), F.lit(False))
    ).drop("norm_code")


def observation_quality_report(observations: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per panel: copies, missing dates and values, NaN, bad codes, revisions, bad levels.

    Every count is a function of a row's content, so the raw rows are read and
    shuffled once: one partial aggregation turns them into distinct rows with
    their multiplicity ``n`` (NULL equals NULL and NaN equals NaN in grouping).
    The rest is a single chain over those distinct rows: counts per
    (panel, series, date), with the number of distinct vintages of catalog
    observations, then totals per panel.
    """
    distinct = observations.groupBy(*RAW_COLUMNS).agg(F.count(F.lit(1)).alias("n"))
    coded = classify_codes(distinct, catalog)
    n = F.col("n")
    damaged = ~F.col("is_catalog") & F.col("matched_code").isNotNull()
    unknown = ~F.col("is_catalog") & F.col("matched_code").isNull()
    conditions = {
        "null_dates": F.col("date").isNull(),
        "null_values": F.col("value").isNull(),
        "nan_values": F.isnan("value"),
        "damaged_codes": damaged,
        "unknown_codes": unknown,
        "bad_index_levels": (F.col("series_id") == "CPIAUCSL") & (F.col("value") <= 0),
    }
    dated_catalog_row = F.col("is_catalog") & F.col("date").isNotNull()
    sums = [F.sum(n).alias("rows"), F.sum(n - 1).alias("exact_copies")] + [
        F.sum(F.when(c, n)).alias(name) for name, c in conditions.items()
    ]
    # Vintages are counted as groups, one level at a time, so no row is expanded.
    per_vintage = coded.groupBy("entity", "series_id", "date", "realtime_start").agg(
        *sums, F.max(dated_catalog_row).alias("dated_catalog")
    )
    counted = ["rows", "exact_copies", *conditions]
    per_key = per_vintage.groupBy("entity", "series_id", "date").agg(
        *[F.sum(c).alias(c) for c in counted],
        F.count(F.when(F.col("dated_catalog"), 1)).alias("vintages"),
    )
    totals = per_key.groupBy("entity").agg(
        F.sum("rows").cast("bigint").alias("rows"),
        F.sum("exact_copies").cast("bigint").alias("exact_copies"),
        *[F.coalesce(F.sum(name), F.lit(0)).cast("bigint").alias(name) for name in conditions],
        F.count(F.when(F.col("vintages") >= 2, 1)).alias("revised_keys"),
    )
    return totals.select(
        "entity",
        "rows",
        "exact_copies",
        "null_dates",
        "null_values",
        "nan_values",
        "damaged_codes",
        "unknown_codes",
        "revised_keys",
        "bad_index_levels",
    )


def damaged_series_codes(observations: DataFrame, catalog: DataFrame) -> DataFrame:
    """Every non-catalog code string with its likely catalog code, rows and panels."""
    counts = (
        observations.join(catalog_codes(catalog), "series_id", "left_anti")
        .groupBy(F.col("series_id").alias("raw_code"))
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct("entity").alias("entities"),
        )
    )
    matched = counts.withColumn("norm_code", normalized_code("raw_code")).join(
        _code_lookup(catalog), "norm_code", "left"
    )
    return matched.select("raw_code", "matched_code", "rows", "entities")


def series_coverage(current: DataFrame, keys: Sequence[str] = KEYS) -> DataFrame:
    """Per panel and series: span, count, NULLs and last date with a real value."""
    return current.groupBy(*keys, "series_id").agg(
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.count(F.lit(1)).alias("observations"),
        F.count(F.when(F.col("value").isNull(), 1)).alias("null_values"),
        F.max(F.when(is_real("value"), F.col("date"))).alias("last_value_date"),
    )


def series_cadence_check(
    current: DataFrame, catalog: DataFrame, keys: Sequence[str] = KEYS
) -> DataFrame:
    """Most frequent day gap between consecutive dates against the catalog frequency.

    The current view has one row per date, so a window per (panel, series)
    holds at most one row per calendar day whatever the raw volume.
    """
    w = Window.partitionBy(*keys, "series_id").orderBy("date")
    gaps = current.select(
        *keys, "series_id", F.datediff("date", F.lag("date").over(w)).alias("gap")
    ).where(F.col("gap").isNotNull())
    counted = gaps.groupBy(*keys, "series_id", "gap").agg(F.count(F.lit(1)).alias("n"))
    modal = counted.groupBy(*keys, "series_id").agg(
        F.max(F.struct(F.col("n"), (-F.col("gap")).alias("neg_gap"))).alias("top")
    )
    freq = F.broadcast(catalog.select("series_id", "frequency"))
    joined = modal.join(freq, "series_id", "left").withColumn(
        "modal_gap", (-F.col("top.neg_gap")).cast("int")
    )
    matches = F.lit(False)
    for code, (low, high) in CADENCE_GAPS.items():
        matches = F.when(
            F.col("frequency") == code, F.col("modal_gap").between(low, high)
        ).otherwise(matches)
    return joined.select(
        *keys, "series_id", "frequency", "modal_gap", matches.alias("matches")
    )


def revision_history(
    observations: DataFrame, catalog: DataFrame, keys: Sequence[str] = KEYS
) -> DataFrame:
    """First and latest published value of every observation published more than once."""
    rows = catalog_rows(observations, catalog)
    per_vintage = rows.groupBy(*keys, "series_id", "date", "realtime_start").agg(
        F.max(F.struct(pick_order().alias("order"), F.col("value"))).alias("pick")
    )
    per_key = per_vintage.groupBy(*keys, "series_id", "date").agg(
        F.count(F.lit(1)).alias("vintages"),
        F.min(F.struct("realtime_start", F.col("pick.value").alias("value"))).alias("first"),
        F.max(F.struct("realtime_start", F.col("pick.value").alias("value"))).alias("latest"),
    )
    return per_key.where(F.col("vintages") >= 2).select(
        *keys,
        "series_id",
        "date",
        "vintages",
        F.col("first.realtime_start").alias("first_realtime_start"),
        F.col("first.value").alias("first_value"),
        F.col("latest.realtime_start").alias("latest_realtime_start"),
        F.col("latest.value").alias("latest_value"),
        (F.col("latest.value") - F.col("first.value")).alias("revision"),
    )


def most_revised_series(history: DataFrame, k: int = 10) -> DataFrame:
    """The k series with the most revisions, counted exactly (ties by code)."""
    counts = history.groupBy("series_id").agg(F.count(F.lit(1)).alias("revisions"))
    top = counts.orderBy(F.desc("revisions"), "series_id").limit(k)
    w = Window.orderBy(F.desc("revisions"), "series_id")
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "series_id", "revisions")


def month_ends(current: DataFrame, keys: Sequence[str] = KEYS) -> DataFrame:
    """Per panel, series and month: the last row of the current view, and the last value that is not NULL."""
    known = F.when(F.col("value").isNotNull(), F.col("date"))
    return current.groupBy(*keys, "series_id", month_start("date").alias("month")).agg(
        F.max(F.struct("date", "value")).alias("last"), F.max_by("value", known).alias("last_known")
    )


def null_month_end_yields(
    ends: DataFrame,
    spine_end: DataFrame,
    panel: DataFrame,
    origin_col: Column,
    keys: Sequence[str] = KEYS,
) -> DataFrame:
    """Spine months whose last 10-year yield is NULL although the month had values.

    ``ends`` are the series' :func:`month_ends`; ``spine_end`` holds each panel's
    last spine month; ``panel`` is the filled monthly panel.
    """
    per_month = ends.where(F.col("series_id") == "DGS10").withColumnRenamed("last_known", "dropped_value")
    empty_end = per_month.where(
        F.col("last.value").isNull()
        & F.col("dropped_value").isNotNull()
        & (F.col("month") >= origin_col)
    ).join(spine_end, list(keys))
    inside = empty_end.where(F.col("month") <= F.col("end_month"))
    filled = panel.select(*keys, F.col("date").alias("month"), F.col("dgs10").alias("filled_value"))
    return inside.join(filled, [*keys, "month"], "left").select(
        *keys,
        "month",
        F.col("last.date").alias("last_date"),
        "dropped_value",
        "filled_value",
    )


def cpi_gap_months(
    filled_long: DataFrame, metrics: DataFrame, keys: Sequence[str] = KEYS
) -> DataFrame:
    """Spine months whose price index was carried from an earlier month."""
    carried = filled_long.where(
        (F.col("series_id") == "CPIAUCSL") & (F.col("source_month") < F.col("month"))
    )
    in_metrics = metrics.select(*keys, F.col("date").alias("month"), F.lit(True).alias("hit"))
    return carried.join(in_metrics, [*keys, "month"], "left").select(
        *keys,
        "month",
        F.col("value").alias("cpiaucsl"),
        "source_month",
        F.coalesce(F.col("hit"), F.lit(False)).alias("in_metrics"),
    )


def fill_age(filled_long: DataFrame, keys: Sequence[str] = KEYS):
    """Age in months of the value each series carries into the panel's last month.

    Filled series all reach that month, so it is the last one of each.
    """
    last = filled_long.groupBy(*keys, "series_id").agg(
        F.max(F.struct("month", "source_month")).alias("last")
    )
    return last.select(*keys, "series_id", "last.*").select(
        *keys,
        "series_id",
        F.col("month").alias("last_month"),
        "source_month",
        months_between_labels("month", "source_month").cast("int").alias("months_stale"),
    )


def feed_overlap_report(
    ingested: DataFrame, current: DataFrame, catalog: DataFrame, keys: Sequence[str] = KEYS
) -> DataFrame:
    """Per delivery: parsed rows new to, equal to, or different from the current view.

    Values compare with NULL equal to NULL and NaN equal to NaN (null-safe
    equality on doubles, where Spark treats NaN as equal to NaN).
    """
    rows = ingested.join(catalog_codes(catalog), "series_id", "left_semi")
    known = current.select(
        *keys, "series_id", "date", F.col("value").alias("current_value"), F.lit(True).alias("known")
    )
    compared = rows.join(known, [*keys, "series_id", "date"], "left")
    is_known = F.col("known").isNotNull()
    same = is_known & F.col("value").eqNullSafe(F.col("current_value"))
    return compared.groupBy("batch_id").agg(
        F.first("entity").alias("entity"),
        F.count(F.when(~is_known, 1)).alias("new_rows"),
        F.count(F.when(same, 1)).alias("same_rows"),
        F.count(F.when(is_known & ~same, 1)).alias("changed_rows"),
    )


def stale_series_alert(ages: DataFrame, max_months: int = 12) -> DataFrame:
    """Series whose value in the panel's last month is older than ``max_months``.

    ``ages`` is the result of :func:`fill_age`; a discontinued series that is
    still carried into current figures shows up here.
    """
    return ages.where(F.col("months_stale") > F.lit(max_months))
