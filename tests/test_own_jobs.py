"""Callers' own typed rows and SQL jobs, and the history of values. All rows are made up."""

import datetime as dt

from builders import catalog, d, observations
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ratelens.operators import views
from ratelens.plans import monitor, sql_jobs, storage_jobs
from ratelens.sinks import datasets


def test_typed_rows_keep_only_values_of_their_type(spark, tmp_path):
    rows = [
        '["a ", 9007199254740993, 1.5, "2024-02-29", true, "2024-01-01T10:00:00.000001Z", "extra"]',
        '[1, "2", "3", "2023-02-29", 1, "yesterday"]',
        '[null, 1.5, 2]',
        "[]",
        "no array",
    ]
    fields = StructType.fromDDL("name string, n bigint, x double, day date, ok boolean, at timestamp")
    frame = spark.createDataFrame([(r,) for r in rows], "row string")
    result = storage_jobs.publish_typed_rows(frame, "mine", fields, str(tmp_path))
    assert result.schema == fields
    found = result.withColumn("at", F.unix_micros("at")).collect()
    none = (None,) * 6
    assert sorted(map(tuple, found), key=repr) == sorted(
        [("a ", 9007199254740993, 1.5, dt.date(2024, 2, 29), True, 1704103200000001), none, (None, None, 2.0, None, None, None), none, none],
        key=repr,
    )


def test_sql_steps_build_on_each_other(spark, sf0001, tmp_path):
    steps = [
        sql_jobs.Step("a", "SELECT id FROM range(10)"),
        sql_jobs.Step("a", "SELECT id * 2 AS twice FROM a WHERE id > 6", publish=True),
        sql_jobs.Step("none", "SELECT twice, 'x' AS label FROM a WHERE twice < 0", publish=True),
        sql_jobs.Step("a", "SELECT max(twice) AS most FROM a", publish=True),
    ]
    rows = sql_jobs.run_steps(spark, sf0001, steps, str(tmp_path)).collect()
    assert {tuple(map(str, r)) for r in rows} == {("a", "['most']", "1"), ("none", "['twice', 'label']", "0")}
    assert datasets.read(spark, str(tmp_path), "a").collect()[0].most == 18
    assert datasets.read(spark, str(tmp_path), "none").columns == ["twice", "label"]
    assert not spark.catalog.tableExists("a")


def test_intervals_join_equal_values_and_leave_no_gap(spark):
    day, nan = "2020-01-01", float("nan")
    published = [("2020-02-01", None), ("2020-03-01", None), ("2020-04-01", 1.0), ("2020-05-01", nan), ("2020-06-01", nan), ("2020-07-01", 1.0)]
    raw = observations(spark, [(day, "CPIAUCSL", value, vintage) for vintage, value in published])
    rows = views.vintage_intervals(raw, catalog(spark)).orderBy("realtime_start").collect()
    assert [(r.realtime_start, r.realtime_end, str(r.value)) for r in rows] == [
        (d("2020-02-01"), d("2020-03-31"), "None"),
        (d("2020-04-01"), d("2020-04-30"), "1.0"),
        (d("2020-05-01"), d("2020-06-30"), "nan"),
        (d("2020-07-01"), None, "1.0"),
    ]


def test_intervals_that_hold_a_day_are_the_view_of_that_day(spark, sf0001):
    raw, codes = monitor._inputs(spark, sf0001)
    day = F.lit("2021-06-15").cast("date")
    held = monitor.vintage_intervals(spark, sf0001).where((F.col("realtime_start") <= day) & (F.col("realtime_end").isNull() | (F.col("realtime_end") >= day)))
    columns = ["entity", "series_id", "date", "value"]
    view = views.current_view(views.as_of(raw, "2021-06-15"), codes, vintages=False).select(columns)
    assert view.count() > 0
    assert held.select(columns).exceptAll(view).isEmpty() and view.exceptAll(held.select(columns)).isEmpty()


def test_filled_months_need_one_read_of_the_raw_rows(spark, sf0001):
    for query in (monitor.forward_fill, monitor.spine_join, monitor.series_pivot):
        plan = query(spark, sf0001)._jdf.queryExecution().optimizedPlan().toString()
        assert plan.count("realtime_start#") and plan.count("Relation [entity") == 1
