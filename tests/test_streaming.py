"""Streams equal their batch counterparts, also across a stop and a restart."""

from __future__ import annotations

import glob
import shutil

from pyspark.sql import Window
from pyspark.sql import functions as F

from frames import assert_same_rows, rows_of_spark
from ratelens.plans import monitor
from ratelens.session import run_folder
from ratelens.sources import tables
from ratelens.streaming import jobs as streaming


def arrival_part(parts):
    """Arrival slice of each row: the observations ordered by load time, cut in equal parts."""
    return F.ntile(parts).over(Window.orderBy("loaded_at"))


def _stage(spark, sf001):
    """Three arrival files cut from the observations by load time."""
    src = run_folder(spark, "arrivals-src")
    obs = tables.observations(spark, sf001).withColumn("_part", arrival_part(3))
    for i in range(3):
        obs.where(f"_part = {i + 1}").drop("_part").coalesce(1).write.parquet(f"{src}/p{i}")
    return src


def test_monthly_last_stream_survives_restart(spark, sf001):
    src = _stage(spark, sf001)
    landing = run_folder(spark, "landing")
    out = run_folder(spark, "monthly-stream")
    catalog = tables.series_catalog(spark, sf001)

    def land(i):
        for f in glob.glob(f"{src}/p{i}/*.parquet"):
            shutil.copy(f, f"{landing}/p{i}-{f.rsplit('/', 1)[1]}")

    land(0)
    first = streaming.run_monthly_last(
        spark, streaming.observation_stream(spark, landing, files_per_trigger=1), catalog, out
    )
    assert first.count() > 0
    land(1)
    land(2)
    final = streaming.run_monthly_last(
        spark, streaming.observation_stream(spark, landing, files_per_trigger=1), catalog, out
    )
    expected = monitor.monthly_last(spark, sf001)
    assert_same_rows(
        rows_of_spark(final.select(*expected.columns)), rows_of_spark(expected)
    )


def test_kpi_stream_equals_batch(spark, sf001):
    got = streaming.streaming_kpi_snapshot(spark, sf001)
    want = monitor.kpi_snapshot(spark, sf001)
    assert_same_rows(rows_of_spark(got.select(*want.columns)), rows_of_spark(want))


def test_late_rows_are_flagged_with_whole_days(spark, sf001):
    got = streaming.streaming_late_rows(spark, sf001).collect()
    assert got and all(r.delay_days >= 30 for r in got)


def test_keyed_log_compaction_keeps_the_latest_rows(spark):
    from ratelens.streaming.batch_log import BatchLog

    log = BatchLog(spark, run_folder(spark, "log"))
    schema = "k bigint, v string"
    log.write(spark.createDataFrame([(1, "a"), (2, "b")], schema), 0)
    log.write(spark.createDataFrame([(1, "c")], schema), 1)
    log.compact(("k",), 1)
    log.write(spark.createDataFrame([(2, "d"), (3, "e")], schema), 2)
    log.write(spark.createDataFrame([(9, "replayed")], schema), 1)
    got = sorted(tuple(r) for r in log.read_latest(("k",)).collect())
    assert got == [(1, "c"), (2, "d"), (3, "e")]


def test_kpi_stream_survives_restart(spark, sf001):
    src = _stage(spark, sf001)
    landing = run_folder(spark, "landing-kpi")
    out = run_folder(spark, "kpi-restart")
    catalog = tables.series_catalog(spark, sf001)

    def land(i):
        for f in glob.glob(f"{src}/p{i}/*.parquet"):
            shutil.copy(f, f"{landing}/p{i}-{f.rsplit('/', 1)[1]}")

    def run():
        source = streaming.observation_stream(spark, landing, files_per_trigger=1)
        return streaming.run_kpi_snapshot(spark, source, catalog, out)

    land(0)
    land(1)
    run()
    land(2)
    final = run()
    want = monitor.kpi_snapshot(spark, sf001)
    assert_same_rows(rows_of_spark(final.select(*want.columns)), rows_of_spark(want))


def test_a_started_stream_keeps_running_until_stopped(spark, sf001):
    out = run_folder(spark, "late-running")
    query = streaming.start_late_rows(streaming.observation_stream(spark, sf001, "observations.parquet"), out)
    try:
        assert query.isActive
        query.processAllAvailable()
    finally:
        query.stop()
    running = streaming.current_late_rows(spark, out)
    assert_same_rows(rows_of_spark(running), rows_of_spark(streaming.streaming_late_rows(spark, sf001)))
