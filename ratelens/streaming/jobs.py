"""Structured Streaming versions of the monitor's jobs.

Sources are Parquet folders read as streams with declared schemas. Progress
lives in each query's checkpoint folder (offsets, commits and aggregation
state), so a stopped stream resumes where it left off. No job uses a
watermark: late rows and revisions must still change their month, so state is
kept for every key (its size is the size of the result itself: one row per
panel, series and month, or per day and channel).

Each job has three entry points: ``start_*`` starts the stream and returns the
running query (a processing-time trigger by default, for continuous use),
``current_*`` reads what has been committed so far, and ``run_*`` consumes the
input available at start (``availableNow``) and returns the output read back,
which is how a scheduled job or a test uses it.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ratelens.functions.columns import utc_date, utc_midnight_micros
from ratelens.operators import calendar, reports, views
from ratelens.plans.monitor import DEFAULTS, MonitorParams, metrics_from_monthly
from ratelens.session import run_folder
from ratelens.sinks import storage
from ratelens.sources import feeds, tables
from ratelens.streaming.batch_log import BatchLog

MONTHLY_KEYS = ("entity", "series_id", "month")


def _file_stream(spark: SparkSession, schema, folder: str, pattern: str, files_per_trigger):
    reader = spark.readStream.schema(schema).option("pathGlobFilter", pattern)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(folder)


def observation_stream(
    spark: SparkSession,
    folder: str,
    pattern: str = "*.parquet",
    files_per_trigger: int | None = None,
) -> DataFrame:
    """Observation files arriving in a folder, as a stream with the declared schema."""
    return _file_stream(spark, tables.OBSERVATIONS_SCHEMA, folder, pattern, files_per_trigger)


def feed_stream(
    spark: SparkSession,
    folder: str,
    pattern: str = "*.parquet",
    files_per_trigger: int | None = None,
) -> DataFrame:
    """Feed delivery files arriving in a folder, as a stream with the declared schema."""
    return _file_stream(spark, tables.FEED_BATCHES_SCHEMA, folder, pattern, files_per_trigger)


def _no_observations(spark: SparkSession) -> DataFrame:
    """An empty table, for the columns of results that have no rows yet."""
    return spark.createDataFrame([], tables.OBSERVATIONS_SCHEMA)


# Trigger interval of a stream left running.
INTERVAL = "1 minute"


def _run(writer, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=INTERVAL)
    return writer.start()


# --- late rows (stateless) -----------------------------------------------------------


def late_rows(stream: DataFrame, days: int = 30) -> DataFrame:
    """Rows loaded more than ``days`` days after midnight UTC of their vintage."""
    delay_micros = F.unix_micros("loaded_at") - utc_midnight_micros("realtime_start")
    limit = F.lit(days * 86_400_000_000)
    return stream.where(delay_micros > limit).select(
        "entity",
        "series_id",
        "date",
        "realtime_start",
        "loaded_at",
        F.floor(delay_micros / F.lit(86_400_000_000)).cast("int").alias("delay_days"),
    )


def start_late_rows(
    source: DataFrame, out_dir: str, days: int = 30, available_now: bool = False
) -> StreamingQuery:
    """Flag late rows into a Parquet file sink (exactly-once); returns the running query."""
    flagged = late_rows(source, days)
    return _run(
        flagged.writeStream.format("parquet").option("path", f"{out_dir}/late_rows"),
        f"{out_dir}/_checkpoint",
        available_now,
    )


def current_late_rows(spark: SparkSession, out_dir: str) -> DataFrame:
    """The late rows committed so far (the file sink's log lists committed files only)."""
    schema, path = late_rows(_no_observations(spark)).schema, f"{out_dir}/late_rows"
    return spark.read.schema(schema).parquet(path) if storage.exists(spark, path) else spark.createDataFrame([], schema)


def run_late_rows(
    spark: SparkSession, source: DataFrame, out_dir: str, days: int = 30
) -> DataFrame:
    """Consume the input available now, then read the flagged rows back."""
    start_late_rows(source, out_dir, days, available_now=True).awaitTermination()
    return current_late_rows(spark, out_dir)


# --- keyed aggregations in update mode -----------------------------------------------


# Fold a keyed log into a snapshot after this many micro-batches.
COMPACT_EVERY = 20


def _keyed_stream(
    spark: SparkSession,
    aggregated: DataFrame,
    log: BatchLog,
    keys: Sequence[str],
    checkpoint: str,
    available_now: bool,
    after_batch: Callable[[DataFrame, int], None] | None = None,
) -> StreamingQuery:
    """Run an aggregation in update mode, committing each batch's changed keys."""

    def commit(batch: DataFrame, batch_id: int) -> None:
        log.write(batch, batch_id)
        if after_batch is not None:
            after_batch(batch, batch_id)
        if batch_id % COMPACT_EVERY == COMPACT_EVERY - 1:
            log.compact(keys, batch_id)

    writer = aggregated.writeStream.outputMode("update").foreachBatch(commit)
    return _run(writer, checkpoint, available_now)


def arrival_counts(stream: DataFrame) -> DataFrame:
    """Rows and NULL values per UTC day of arrival and delivery channel.

    Tumbling windows are aligned to the epoch, so each one is a UTC day.
    """
    return stream.groupBy(F.window("loaded_at", "1 day").alias("w"), "source").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("value").isNull(), 1)).alias("null_values"),
    ).select(utc_date("w.start").alias("day"), "source", "rows", "null_values")


def start_arrival_counts(
    spark: SparkSession, source: DataFrame, out_dir: str, available_now: bool = False
) -> StreamingQuery:
    log = BatchLog(spark, f"{out_dir}/arrival_counts")
    return _keyed_stream(
        spark, arrival_counts(source), log, ("day", "source"), f"{out_dir}/_checkpoint",
        available_now,
    )


def current_arrival_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    schema = arrival_counts(_no_observations(spark)).schema
    return BatchLog(spark, f"{out_dir}/arrival_counts").read_latest(("day", "source"), schema)


def run_arrival_counts(spark: SparkSession, source: DataFrame, out_dir: str) -> DataFrame:
    """Consume the input available now, then read the counts back."""
    start_arrival_counts(spark, source, out_dir, available_now=True).awaitTermination()
    return current_arrival_counts(spark, out_dir)


def monthly_last_stream(
    stream: DataFrame, catalog: DataFrame, params: MonitorParams = DEFAULTS
) -> DataFrame:
    """Streaming monthly last values; the static catalog is a broadcast lookup."""
    raw = views.selected_raw(stream, catalog, params.series, params.start_date)
    return calendar.monthly_last(raw, params.keys)


def start_monthly_last(
    spark: SparkSession,
    source: DataFrame,
    catalog: DataFrame,
    out_dir: str,
    available_now: bool = False,
) -> StreamingQuery:
    log = BatchLog(spark, f"{out_dir}/monthly_last")
    return _keyed_stream(
        spark,
        monthly_last_stream(source, catalog),
        log,
        MONTHLY_KEYS,
        f"{out_dir}/_checkpoint",
        available_now,
    )


def current_monthly_last(spark: SparkSession, out_dir: str) -> DataFrame:
    schema = calendar.monthly_last(_no_observations(spark)).schema
    return BatchLog(spark, f"{out_dir}/monthly_last").read_latest(MONTHLY_KEYS, schema)


def run_monthly_last(
    spark: SparkSession, source: DataFrame, catalog: DataFrame, out_dir: str
) -> DataFrame:
    """Consume the input available now, then read the monthly values back."""
    start_monthly_last(spark, source, catalog, out_dir, available_now=True).awaitTermination()
    return current_monthly_last(spark, out_dir)


def start_kpi_snapshot(
    spark: SparkSession,
    source: DataFrame,
    catalog: DataFrame,
    out_dir: str,
    available_now: bool = False,
) -> StreamingQuery:
    """Keep each panel's kpis current as observations stream in.

    Monthly last values are maintained by the stream's state; after each batch
    the panels it touched are recomputed from their full monthly state and
    their kpis rows committed (a panel that lost its kpis gets a tombstone).
    """
    monthly_log = BatchLog(spark, f"{out_dir}/monthly_last")
    kpi_log = BatchLog(spark, f"{out_dir}/kpis")
    monthly = monthly_last_stream(source, catalog)

    def recompute(batch: DataFrame, batch_id: int) -> None:
        if kpi_log.committed(batch_id):
            return
        touched = batch.select("entity").distinct()
        state = monthly_log.read_latest(MONTHLY_KEYS, monthly.schema)
        mine = state.join(touched, "entity", "left_semi")
        kpis = reports.kpi_snapshot(metrics_from_monthly(mine))
        present = kpis.withColumn("present", F.lit(True))
        gone = touched.join(kpis.select("entity"), "entity", "left_anti")
        tombstones = gone.select(
            "entity",
            *[F.lit(None).cast(f.dataType).alias(f.name) for f in kpis.schema.fields[1:]],
            F.lit(False).alias("present"),
        )
        kpi_log.write(present.unionByName(tombstones), batch_id)
        if batch_id % COMPACT_EVERY == COMPACT_EVERY - 1:
            kpi_log.compact(("entity",), batch_id)

    return _keyed_stream(
        spark, monthly, monthly_log, MONTHLY_KEYS, f"{out_dir}/_checkpoint", available_now, recompute
    )


def current_kpis(spark: SparkSession, out_dir: str) -> DataFrame:
    """The kpis committed so far (tombstoned panels left out)."""
    none = reports.kpi_snapshot(metrics_from_monthly(calendar.monthly_last(_no_observations(spark))))
    schema = none.withColumn("present", F.lit(True)).schema
    current = BatchLog(spark, f"{out_dir}/kpis").read_latest(("entity",), schema)
    return current.where(F.col("present")).drop("present")


def run_kpi_snapshot(
    spark: SparkSession, source: DataFrame, catalog: DataFrame, out_dir: str
) -> DataFrame:
    """Consume the input available now, then read the kpis back."""
    start_kpi_snapshot(spark, source, catalog, out_dir, available_now=True).awaitTermination()
    return current_kpis(spark, out_dir)


# --- feed ingest ----------------------------------------------------------------------


def start_feed_ingest(
    spark: SparkSession, source: DataFrame, out_dir: str, available_now: bool = False
) -> StreamingQuery:
    """Parse deliveries as they arrive; valid rows and rejects are committed per batch."""
    valid_log = BatchLog(spark, f"{out_dir}/feed_rows")
    reject_log = BatchLog(spark, f"{out_dir}/feed_quarantine")

    def commit(batch: DataFrame, batch_id: int) -> None:
        # One parse per micro-batch serves both outputs.
        judged = feeds.judge_feed(batch).persist()
        reject_log.write(feeds.rejected_rows(judged), batch_id)
        valid_log.write(feeds.valid_rows(judged), batch_id)
        judged.unpersist()

    return _run(source.writeStream.foreachBatch(commit), f"{out_dir}/_checkpoint", available_now)


def current_feed_outputs(spark: SparkSession, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """(valid rows, rejects) committed so far."""
    none = feeds.judge_feed(spark.createDataFrame([], tables.FEED_BATCHES_SCHEMA))
    valid = BatchLog(spark, f"{out_dir}/feed_rows").read_all(feeds.valid_rows(none).schema)
    rejects = BatchLog(spark, f"{out_dir}/feed_quarantine").read_all(feeds.rejected_rows(none).schema)
    return valid.drop("_batch"), rejects.drop("_batch")


def run_feed_ingest(
    spark: SparkSession, source: DataFrame, out_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Consume the deliveries available now, then read both outputs back."""
    start_feed_ingest(spark, source, out_dir, available_now=True).awaitTermination()
    return current_feed_outputs(spark, out_dir)


# --- queries over a folder of tables ---------------------------------------------------


# Files of a table that a micro-batch takes at most.
FILES_PER_TRIGGER = 200


def _dataset(tables_dir: str, name: str) -> str:
    """A path that a file stream takes for one file as well as for a folder of them.

    Streams accept a single file only through a glob; this one matches exactly
    the table's own name.
    """
    return f"{tables_dir}/{name}.parque[t]"


def _observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return observation_stream(spark, _dataset(tables_dir, "observations"), files_per_trigger=FILES_PER_TRIGGER)


def streaming_late_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return run_late_rows(spark, _observations(spark, tables_dir), run_folder(spark, "late-rows"))


def streaming_arrival_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return run_arrival_counts(
        spark, _observations(spark, tables_dir), run_folder(spark, "arrivals")
    )


def streaming_monthly_last(spark: SparkSession, tables_dir: str) -> DataFrame:
    return run_monthly_last(
        spark,
        _observations(spark, tables_dir),
        tables.series_catalog(spark, tables_dir),
        run_folder(spark, "monthly-last-stream"),
    ).select("entity", "month", "series_id", "month_value")


def streaming_kpi_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    return run_kpi_snapshot(
        spark,
        _observations(spark, tables_dir),
        tables.series_catalog(spark, tables_dir),
        run_folder(spark, "kpi-stream"),
    )


def streaming_feed_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    valid, _ = run_feed_ingest(
        spark, feed_stream(spark, _dataset(tables_dir, "feed_batches"), files_per_trigger=FILES_PER_TRIGGER), run_folder(spark, "feed-stream")
    )
    return valid
