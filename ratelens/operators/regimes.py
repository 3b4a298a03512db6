"""Grouping panels into real-rate regimes with k-means.

Each panel is described by the shape of its real-rate history: level, spread,
range, slope over time, share of months below zero and latest value of the real
10-year rate. Spark ML's distributed k-means groups these vectors; regimes are then numbered from the lowest to the highest average
real rate, so the labels do not depend on the clustering's internal order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratelens.functions.columns import is_real
from ratelens.operators.views import KEYS

SHAPE = ("avg_real_rate", "real_rate_volatility", "lowest", "highest", "slope_per_year", "share_negative", "latest")


def regime_features(metrics: DataFrame, keys: Sequence[str] = KEYS) -> DataFrame:
    """One row per panel: number of months and the measures named in SHAPE."""
    rate, years = F.col("real_rate_10y"), F.datediff("date", F.lit("2000-01-01").cast("date")) / 365.25
    return metrics.where(is_real("real_rate_10y")).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("months"),
        F.avg(rate).alias("avg_real_rate"),
        F.stddev_samp(rate).alias("real_rate_volatility"),
        F.min(rate).alias("lowest"),
        F.max(rate).alias("highest"),
        F.regr_slope(rate, years).alias("slope_per_year"),
        F.avg((rate < 0).cast("double")).alias("share_negative"),
        F.max_by(rate, "date").alias("latest"),
    )


def real_rate_regime_clusters(
    metrics: DataFrame, k: int = 3, seed: int = 7, keys: Sequence[str] = KEYS
) -> DataFrame:
    """Regime number (1 = lowest average real rate) per panel, with its summary."""
    features = regime_features(metrics, keys=keys).checkpoint()
    if features.isEmpty():
        return features.select(*keys, F.lit(1).alias("regime"), F.col("months").cast("int"), *SHAPE[:2])
    # One month has no spread and no slope; both count as 0 for the distance only.
    measures = features.select("*", *[F.coalesce(name, F.lit(0.0)).alias(f"shape_{name}") for name in SHAPE])
    assembler = VectorAssembler(inputCols=[f"shape_{name}" for name in SHAPE], outputCol="features")
    assembled = assembler.transform(measures)
    # With fewer distinct panels than k, the row solver finds fewer regimes by itself.
    means = KMeans(k=k, seed=seed, solver="row", featuresCol="features", predictionCol="cluster")
    clustered = means.fit(assembled).transform(assembled)
    centers = clustered.groupBy("cluster").agg(F.avg("avg_real_rate").alias("center_rate"))
    order = Window.orderBy("center_rate", "cluster")
    # k rows at most, so the unpartitioned window is a single tiny task.
    numbered = centers.select("cluster", F.row_number().over(order).cast("int").alias("regime"))
    return clustered.join(F.broadcast(numbered), "cluster").select(
        *keys,
        "regime",
        F.col("months").cast("int").alias("months"),
        "avg_real_rate",
        "real_rate_volatility",
    )
