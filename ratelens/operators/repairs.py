"""Repair of raw observations, and what their defects do to the published figures."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratelens.functions.columns import is_real
from ratelens.operators.quality import normalized_code
from ratelens.operators.views import KEYS

#: Index levels of 0 or below cannot be right.
PRICE_INDEX = "CPIAUCSL"

SIDES = ("published", "repaired")


def judge_observations(observations: DataFrame, catalog: DataFrame) -> DataFrame:
    """Adds ``repaired_code`` and ``reason``, which is NULL for usable rows.

    A code that is not in the catalog stands for the one catalog code that it
    equals without white space around it and in upper case. Reasons, the first
    that applies: ``unknown_code``, ``ambiguous_code``, ``no_date``, ``no_value``
    (NULL or NaN) and ``impossible_level``. The catalog has a fixed, small size
    and is broadcast, so the raw rows are not shuffled.
    """
    clean = normalized_code("series_id").alias("_clean")
    alike = catalog.groupBy(clean).agg(F.collect_set("series_id").alias("_alike"))
    matched = observations.select("*", clean).join(F.broadcast(alike), "_clean", "left")
    code = F.when(F.array_contains("_alike", F.col("series_id")), F.col("series_id")).when(
        F.size("_alike") == 1, F.get("_alike", 0)
    )
    reason = (
        F.when(F.col("_alike").isNull(), "unknown_code")
        .when(F.col("repaired_code").isNull(), "ambiguous_code")
        .when(F.col("date").isNull(), "no_date")
        .when(~is_real("value"), "no_value")
        .when((F.col("repaired_code") == PRICE_INDEX) & (F.col("value") <= 0), "impossible_level")
    )
    return matched.withColumn("repaired_code", code).withColumn("reason", reason).drop("_clean", "_alike")


def on_both_sides(judged: DataFrame, keys: Sequence[str] = KEYS) -> DataFrame:
    """Every row as it was delivered and, if usable, as repaired; ``side`` tells which.

    With ``side`` as a further key, one pass over the rows computes the figures of both.
    """
    side = lambda name, code: F.struct(F.lit(name).alias("side"), F.col(code).alias("series_id"))
    published, repaired = side(SIDES[0], "series_id"), F.when(F.col("reason").isNull(), side(SIDES[1], "repaired_code"))
    return judged.select(
        *keys, "date", "value", "realtime_start", "loaded_at", F.inline(F.array_compact(F.array(published, repaired)))
    )


def compare_sides(figures: DataFrame, keys: Sequence[str] = KEYS) -> DataFrame:
    """Inflation and real 10-year rate of both sides next to each other, per month."""
    of = lambda side, column: F.max(F.when(F.col("side") == side, F.col(column)))
    columns = {"inflation": "inflation_yoy", "real_rate": "real_rate_10y"}
    compared = figures.groupBy(*keys, "date").agg(
        *[of(side, column).alias(f"{side}_{name}") for name, column in columns.items() for side in SIDES]
    )
    return compared.withColumn("distortion", F.col("published_real_rate") - F.col("repaired_real_rate"))
