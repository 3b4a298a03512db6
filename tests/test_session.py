"""The environment's cluster settings survive the library's session set-up."""

from __future__ import annotations

from ratelens.session import build_session
from ratelens.streaming import jobs


def test_preset_master_and_partitions_stay(spark):
    before = spark.conf.get("spark.sql.shuffle.partitions"), spark.sparkContext.master
    spark.conf.set("spark.sql.shuffle.partitions", "13")
    try:
        again = build_session()
        assert again.conf.get("spark.sql.shuffle.partitions") == "13"
        assert again.sparkContext.master == before[1]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before[0])


def test_streams_read_tables_stored_as_folders(spark, sf0001, tmp_path):
    for table in ("observations", "series_catalog"):
        spark.read.parquet(f"{sf0001}/{table}.parquet").repartition(5).write.parquet(f"{tmp_path}/{table}.parquet")
    whole = {tuple(r) for r in jobs.streaming_arrival_counts(spark, sf0001).collect()}
    parts = {tuple(r) for r in jobs.streaming_arrival_counts(spark, str(tmp_path)).collect()}
    assert whole and parts == whole
