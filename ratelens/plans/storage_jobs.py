"""Jobs that read, stage and write tables: sinks, catalog tables, upserts, archive.

Every job writes into a folder it is given (or a fresh folder under the shared
``spark.checkpoint.dir``) and never removes data it did not write itself.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ratelens.functions.columns import utc_date, utc_midnight
from ratelens.operators import views
from ratelens.plans import monitor
from ratelens.plans.names import named_queries
from ratelens.session import checkpoint_root, run_folder
from ratelens.sinks import datasets
from ratelens.sources import feeds, positional, tables

CURRENT_VIEW_COLUMNS = ("entity", "series_id", "date", "value", "realtime_start", "loaded_at")


# --- sources and sinks ----------------------------------------------------------------


def parquet_path_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Observations read from a Parquet file or folder with the declared schema."""
    return tables.read_observations(spark, tables.table_path(tables_dir, "observations"))


def parquet_sink(
    spark: SparkSession,
    tables_dir: str,
    name: str = "fisher_gap",
    out_dir: str | None = None,
    queries: dict[str, Callable[[SparkSession, str], DataFrame]] | None = None,
) -> DataFrame:
    """Write the result of query ``name`` as a dataset; one row (dataset, rows).

    Datasets are written unordered (readers sort, as the dashboard does), so
    no global sort runs before the write.
    """
    query = (queries or named_queries())[name]
    out_dir = out_dir or run_folder(spark, "datasets")
    published = datasets.publish(query(spark, tables_dir), out_dir, name)
    return datasets.counts_frame(spark, [published])


def positional_rows_sink(spark: SparkSession, tables_dir: str, out_dir: str | None = None):
    """Row-format feed payloads as typed columns, written as a dataset and read back."""
    rows = feeds.positional_rows(tables.feed_batches(spark, tables_dir))
    out_dir = out_dir or run_folder(spark, "datasets")
    datasets.publish(rows, out_dir, "positional_rows")
    return datasets.read(spark, out_dir, "positional_rows")


def publish_typed_rows(rows: DataFrame, name: str, fields: StructType, out_dir: str | None = None) -> DataFrame:
    """Publish JSON arrays (column ``row``) as dataset ``name`` with the given columns; read it back."""
    spark = rows.sparkSession
    out_dir = out_dir or run_folder(spark, "datasets")
    datasets.publish(positional.typed_rows(rows, fields), out_dir, name)
    return datasets.read(spark, out_dir, name)


def query_to_table(spark: SparkSession, sql: str, name: str, args: dict | None = None):
    """Run SQL over registered tables and bind the result, even an empty one, to a name."""
    result = spark.sql(sql, args=args or {})
    result.createOrReplaceTempView(name)
    return spark.table(name)


def register_tables(spark: SparkSession, tables_dir: str, prefix: str = "") -> dict[str, str]:
    """Temp views of the four monitor tables; returns table -> view name."""
    names = {}
    for table in tables.SCHEMAS:
        view = f"{prefix}{table}"
        tables.read_table(spark, tables_dir, table).createOrReplaceTempView(view)
        names[table] = view
    return names


def query_to_table_example(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bind the selected raw rows of a start date given as a bound parameter."""
    views_ = register_tables(spark, tables_dir, prefix=f"t{uuid.uuid4().hex[:8]}_")
    sql = (
        f"SELECT date, series_id, value FROM {views_['observations']} "
        "WHERE series_id IN ('DGS10', 'CPIAUCSL', 'FEDFUNDS', 'MORTGAGE30US', 'MMNRNJ') "
        "AND date >= :start_date"
    )
    return query_to_table(
        spark, sql, f"selected_observations_{uuid.uuid4().hex[:8]}", {"start_date": monitor.DEFAULTS.start_date}
    )


def staged_table(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Create or replace a named intermediate that later steps read by name."""
    df.createOrReplaceTempView(name)
    return spark.table(name)


def drop_staged(spark: SparkSession, name: str) -> bool:
    return spark.catalog.dropTempView(name)


def staged_table_example(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stage the monthly last values under a name, then read the name back."""
    name = f"monthly_last_{uuid.uuid4().hex[:8]}"
    staged = staged_table(spark, monitor.monthly_last(spark, tables_dir), name)
    return staged


def row_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row counts of each intermediate and published result of the monitor.

    One pass over the raw rows gives the monthly values and how many selected
    rows each stands for; they are checkpointed, and every result is counted from
    them.
    The spine ends at the month of the latest selected date, which is the
    latest monthly row.
    """
    obs, catalog = tables.observations(spark, tables_dir), tables.series_catalog(spark, tables_dir)
    checkpoint_root(spark)
    months = views.selected_rows(obs, catalog).groupBy("entity", "series_id", F.trunc("date", "month").alias("month"))
    counted = months.agg(F.max_by("value", "date").alias("month_value"), F.count("*").alias("days")).checkpoint()
    monthly = counted.drop("days")
    latest = monthly.groupBy("entity").agg(F.max("month").alias("max_date"))
    metrics = monitor.metrics_from_monthly(monthly).checkpoint(eager=True)
    reports = monitor.reports
    results = {
        "monthly_last": monthly,
        "month_spine": monitor.calendar.month_spine(latest),
        "monthly_panel": monitor.monthly_panel(monthly),
        "metrics": metrics,
        "fisher_gap": reports.fisher_gap(metrics),
        "deposit_vs_loan": reports.deposit_vs_loan(metrics),
        "trend": reports.rate_trend(metrics),
        "kpis": reports.kpi_snapshot(metrics),
    }
    selected = counted.agg(F.sum("days")).first()[0] or 0
    counts = [("selected", selected), *((name, df.count()) for name, df in results.items())]
    return spark.createDataFrame(counts, "result string, rows bigint")


# --- catalog tables, upsert, archive --------------------------------------------------


def publish_feeds(batches: DataFrame, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """Parse deliveries once; publish valid rows and the quarantine; read both back."""
    judged = feeds.judge_feed(batches).persist()
    try:
        datasets.publish(feeds.valid_rows(judged), out_dir, "feed_observations")
        datasets.publish(feeds.rejected_rows(judged), out_dir, "feed_quarantine")
    finally:
        judged.unpersist()
    spark = batches.sparkSession
    return (
        datasets.read(spark, out_dir, "feed_observations"),
        datasets.read(spark, out_dir, "feed_quarantine"),
    )


def feed_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest the feed deliveries into a new folder; the valid rows read back."""
    valid, _ = publish_feeds(tables.feed_batches(spark, tables_dir), run_folder(spark, "feeds"))
    return valid


def feed_rows_for_catalog(batches: DataFrame, catalog: DataFrame) -> DataFrame:
    """Valid feed rows whose series code is a catalog code, exactly."""
    return feeds.feed_ingest(batches).join(views.catalog_codes(catalog), "series_id", "left_semi")


def replace_table(spark: SparkSession, df: DataFrame, table: str, base_location: str) -> None:
    """Replace a catalog table's content without deleting the previous files.

    The new content is written to a fresh version folder under
    ``base_location``; a new table is created there, or an existing one is
    pointed at it, so readers switch from the old complete content to the new.
    """
    version = f"{base_location.rstrip('/')}/v-{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    df.write.mode("errorifexists").parquet(version)
    if spark.catalog.tableExists(table):
        spark.sql(f"ALTER TABLE {table} SET LOCATION '{version}'")
        spark.catalog.refreshTable(table)
    else:
        spark.catalog.createTable(table, path=version, source="parquet", schema=df.schema)


def write_current_table(
    spark: SparkSession, current: DataFrame, feed_rows: DataFrame, table: str, location: str
) -> DataFrame:
    """Replace a catalog table's content with the current view, then append feed rows."""
    replace_table(spark, current.select(*CURRENT_VIEW_COLUMNS), table, location)
    appended = feed_rows.select(
        "entity",
        "series_id",
        "date",
        "value",
        utc_date("received_at").alias("realtime_start"),
        F.col("received_at").alias("loaded_at"),
    )
    appended.write.insertInto(table)
    return spark.table(table)


def table_write(spark: SparkSession, tables_dir: str) -> DataFrame:
    obs, catalog = tables.observations(spark, tables_dir), tables.series_catalog(spark, tables_dir)
    feed_rows = feed_rows_for_catalog(tables.feed_batches(spark, tables_dir), catalog)
    name = f"current_observations_{uuid.uuid4().hex[:12]}"
    location = run_folder(spark, name)
    current = views.current_view(obs, catalog, vintages=False)
    return write_current_table(spark, current, feed_rows, name, location)


def upsert_candidates(observations: DataFrame, feed_rows: DataFrame) -> DataFrame:
    """Both inputs as merge candidates with their publication and load times."""
    observed = observations.select(
        "entity",
        "series_id",
        "date",
        "value",
        utc_midnight("realtime_start").alias("published_at"),
        F.col("loaded_at"),
        F.lit(False).alias("from_feed"),
        F.lit(None).cast("bigint").alias("batch_id"),
        F.lit(None).cast("int").alias("position"),
    )
    from_feed = feed_rows.select(
        "entity",
        "series_id",
        "date",
        "value",
        F.col("received_at").alias("published_at"),
        F.col("received_at").alias("loaded_at"),
        F.lit(True).alias("from_feed"),
        "batch_id",
        "position",
    )
    return observed.unionByName(from_feed)


def merge_newest(candidates: DataFrame) -> DataFrame:
    """One row per key: latest publication, then load; a feed row wins ties, then batch, position."""
    order = F.struct("published_at", "loaded_at", "from_feed", "batch_id", "position", "value")
    picked = candidates.groupBy("entity", "series_id", "date").agg(F.max(order).alias("p"))
    return picked.select(
        "entity",
        "series_id",
        "date",
        F.col("p.value").alias("value"),
        F.col("p.published_at").alias("published_at"),
        F.col("p.loaded_at").alias("loaded_at"),
        F.col("p.from_feed").alias("from_feed"),
        F.col("p.batch_id").alias("batch_id"),
        F.col("p.position").alias("position"),
    )


def merge_deliveries(observations: DataFrame, catalog: DataFrame, valid_rows: DataFrame) -> DataFrame:
    """The current view of the observations with valid feed rows merged in.

    Raw rows compete directly: among them the merge order is that of the current
    view, so one aggregation picks the view's row and merges it.
    """
    known = valid_rows.join(views.catalog_codes(catalog), "series_id", "left_semi")
    return merge_newest(upsert_candidates(views.catalog_rows(observations, catalog), known))


def upsert_observations(curated: DataFrame, feed_rows: DataFrame) -> DataFrame:
    """Merge feed rows into a curated table that keeps its merge-order columns.

    Merging the same feed rows again reproduces the same winners, so the merge
    is idempotent.
    """
    again = curated.select(
        "entity", "series_id", "date", "value", "published_at", "loaded_at", "from_feed",
        "batch_id", "position",
    )
    feed = feed_rows.select(
        "entity",
        "series_id",
        "date",
        "value",
        F.col("received_at").alias("published_at"),
        F.col("received_at").alias("loaded_at"),
        F.lit(True).alias("from_feed"),
        "batch_id",
        "position",
    )
    return merge_newest(again.unionByName(feed))


def observations_upsert(spark: SparkSession, tables_dir: str, out_dir: str | None = None):
    """Merge valid feed rows into the current view and publish the curated table."""
    obs, catalog = tables.observations(spark, tables_dir), tables.series_catalog(spark, tables_dir)
    merged = merge_deliveries(obs, catalog, feeds.feed_ingest(tables.feed_batches(spark, tables_dir)))
    out_dir = out_dir or run_folder(spark, "curated")
    datasets.publish(merged, out_dir, "curated_observations")
    curated = datasets.read(spark, out_dir, "curated_observations")
    return curated.select(
        "entity",
        "series_id",
        "date",
        "value",
        "from_feed",
        F.col("published_at").alias("updated_at"),
    )


def archive_rows(observations: DataFrame) -> DataFrame:
    """Distinct raw rows plus their calendar year, laid out for a partitioned write.

    Range partitioning on (series, year, panel) gives each task a contiguous
    slice, so a task writes into few series/year folders, while a hot
    series-year is still split across several tasks at panel boundaries.
    """
    distinct = observations.dropDuplicates(list(tables.OBSERVATIONS_SCHEMA.fieldNames()))
    with_year = distinct.withColumn("year", F.year("date"))
    order = ["series_id", "year", "entity", "date"]
    return with_year.repartitionByRange(*order).sortWithinPartitions(*order)


def observation_archive_write(spark: SparkSession, tables_dir: str, out_dir: str | None = None):
    """Write the de-duplicated archive partitioned by series and year, then read it back."""
    rows = archive_rows(tables.observations(spark, tables_dir))
    out_dir = out_dir or run_folder(spark, "archive")
    datasets.publish(rows, out_dir, "observations_archive", partition_by=["series_id", "year"])
    archive = datasets.read(spark, out_dir, "observations_archive")
    # An empty code names no folder, so it reads back as NULL; codes are never NULL.
    coded = archive.withColumn("series_id", F.coalesce("series_id", F.lit("")))
    return coded.select(*tables.OBSERVATIONS_SCHEMA.fieldNames(), "year")

