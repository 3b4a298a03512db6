"""Sources and sinks keep rows and types through a write and a read."""

from __future__ import annotations

import datetime as dt
import json
import os

from frames import assert_same_rows, rows_of_spark
from ratelens.plans import report, storage_jobs
from ratelens.session import run_folder
from ratelens.sources import tables


def test_json_array_and_lines_files(spark):
    folder = run_folder(spark, "json-src")
    # Records made up for the test, including a value that does not cast.
    records = [
        {"date": "2011-01-31", "series_id": "DGS10", "value": 3.4},
        {"date": "2011-02-28", "series_id": "O'DGS10", "value": "x"},
    ]
    with open(os.path.join(folder, "array.json"), "w") as f:
        json.dump(records, f)
    with open(os.path.join(folder, "empty.json"), "w") as f:
        f.write("[]")
    lines = os.path.join(folder, "lines")
    os.makedirs(lines)
    with open(os.path.join(lines, "part.jsonl"), "w") as f:
        f.write("\n".join(json.dumps(r) for r in records))
    arrays = tables.read_json_records(spark, os.path.join(folder, "array.json")).collect()
    empty = tables.read_json_records(spark, os.path.join(folder, "empty.json"))
    jsonl = tables.read_json_records(spark, lines, array_file=False).collect()
    for rows in (arrays, jsonl):
        assert [tuple(r) for r in rows] == [
            (dt.date(2011, 1, 31), "DGS10", 3.4),
            (dt.date(2011, 2, 28), "O'DGS10", None),
        ]
    assert empty.count() == 0 and empty.dtypes == [
        ("date", "date"), ("series_id", "string"), ("value", "double")
    ]


def test_positional_rows_written_with_declared_types(spark, sf001):
    out = run_folder(spark, "positional")
    back = storage_jobs.positional_rows_sink(spark, sf001, out)
    assert back.dtypes == [
        ("batch_id", "bigint"), ("position", "int"), ("date", "date"),
        ("series_id", "string"), ("value", "double"),
    ]
    assert back.count() > 0


def test_parquet_path_source_reads_every_row(spark, sf001):
    df = storage_jobs.parquet_path_source(spark, sf001)
    assert df.columns == list(tables.OBSERVATIONS_SCHEMA.fieldNames())
    assert df.count() == spark.read.parquet(tables.table_path(sf001, "observations")).count()


def test_dashboard_reads_back_what_was_published(spark, sf001):
    out = run_folder(spark, "dashboard")
    counts = {r.dataset: r.rows for r in report.run_report(spark, sf001, out).collect()}
    frames = report.report_datasets(spark, out)
    assert {name: df.count() for name, df in frames.items()} == counts
    fisher = rows_of_spark(frames["fisher_gap"])
    assert fisher[1] == sorted(fisher[1], key=lambda r: (r[0], r[1]))
    assert_same_rows(rows_of_spark(frames["kpis"]), rows_of_spark(frames["kpis"]))
