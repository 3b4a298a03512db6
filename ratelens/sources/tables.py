"""Declared schemas and readers of the monitor's input tables.

Every read names its schema, so a folder of Parquet files (one or many) loads
with the same types whatever the writer inferred, and column pruning and filter
pushdown reach the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


OBSERVATIONS_SCHEMA = T.StructType(
    [
        T.StructField("entity", T.LongType()),
        T.StructField("date", T.DateType()),
        T.StructField("series_id", T.StringType()),
        T.StructField("value", T.DoubleType()),
        T.StructField("realtime_start", T.DateType()),
        T.StructField("loaded_at", T.TimestampType()),
        T.StructField("source", T.StringType()),
    ]
)

PANELS_SCHEMA = T.StructType(
    [
        T.StructField("entity", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("kind", T.StringType()),
        T.StructField("parent_entity", T.LongType()),
        T.StructField("currency", T.StringType()),
        T.StructField("start_date", T.StringType()),
        T.StructField("created_at", T.TimestampType()),
    ]
)

FEED_BATCHES_SCHEMA = T.StructType(
    [
        T.StructField("batch_id", T.LongType()),
        T.StructField("entity", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("format", T.StringType()),
        T.StructField("columns", T.ArrayType(T.StringType())),
        T.StructField("payload", T.StringType()),
    ]
)

SERIES_CATALOG_SCHEMA = T.StructType(
    [
        T.StructField("series_id", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("units", T.StringType()),
        T.StructField("frequency", T.StringType()),
        T.StructField("frequency_long", T.StringType()),
        T.StructField("seasonal_adjustment", T.StringType()),
        T.StructField("observation_start", T.DateType()),
        T.StructField("observation_end", T.DateType()),
        T.StructField("last_updated", T.TimestampType()),
        T.StructField("popularity", T.IntegerType()),
        T.StructField("notes", T.StringType()),
    ]
)

SCHEMAS = {
    "observations": OBSERVATIONS_SCHEMA,
    "panels": PANELS_SCHEMA,
    "feed_batches": FEED_BATCHES_SCHEMA,
    "series_catalog": SERIES_CATALOG_SCHEMA,
}


def table_path(tables_dir: str, name: str) -> str:
    """Location of table ``name`` in a folder of ``<name>.parquet`` datasets."""
    return os.path.join(tables_dir, f"{name}.parquet")


def read_parquet(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read one Parquet file or a folder of them with a declared schema."""
    return spark.read.schema(schema).parquet(path)


def read_observations(spark: SparkSession, path: str) -> DataFrame:
    """Observations stored as Parquet under ``path``: every row, copies included."""
    return read_parquet(spark, path, OBSERVATIONS_SCHEMA)


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One of the monitor's tables from a folder of ``<name>.parquet`` datasets."""
    return read_parquet(spark, table_path(tables_dir, name), SCHEMAS[name])


def observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "observations")


def panels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "panels")


def feed_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "feed_batches")


def series_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "series_catalog")


# Fields of an observation record as delivered in JSON files.
JSON_RECORD_SCHEMA = T.StructType(
    [
        T.StructField("date", T.DateType()),
        T.StructField("series_id", T.StringType()),
        T.StructField("value", T.DoubleType()),
    ]
)


def read_json_records(
    spark: SparkSession,
    path: str,
    schema: T.StructType = JSON_RECORD_SCHEMA,
    array_file: bool = True,
) -> DataFrame:
    """Records from JSON files with a declared schema (no inference).

    ``array_file=True`` reads files that each hold one JSON array of objects
    (an empty array gives no rows); ``False`` reads JSON Lines, which Spark can
    split across tasks. Fields that do not cast to their type become NULL.
    """
    reader = spark.read.schema(schema).option("mode", "PERMISSIVE").option("dateFormat", "yyyy-MM-dd")
    if array_file:
        reader = reader.option("multiLine", True)
    return reader.json(path)
