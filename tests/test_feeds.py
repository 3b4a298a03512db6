"""Feed parsing checked against a plain Python reading of the same rules."""

from __future__ import annotations

import datetime as dt
import json
import math
import os
import re

import pytest

from ratelens.sources import tables

DECIMAL = re.compile(r"[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?")
ISO = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2}")


def _date(v):
    if not isinstance(v, str) or not ISO.fullmatch(v):
        return None
    try:
        return dt.date.fromisoformat(v)
    except ValueError:
        return None


def _number(v):
    if isinstance(v, bool):
        return None
    if isinstance(v, (int, float)):
        return float(v)
    if isinstance(v, str) and DECIMAL.fullmatch(v):
        return float(v)
    return None


def judge(batch_id, fmt, columns, payload):
    """(valid rows, rejects) of one delivery, element by element."""
    try:
        elements = json.loads(payload)
    except (ValueError, TypeError):
        return [], [(batch_id, None, "bad_json")]
    if not isinstance(elements, list):
        return [], [(batch_id, None, "bad_json")]
    valid, rejects = [], []
    for pos, e in enumerate(elements):
        if fmt == "rows":
            if not isinstance(e, list):
                rejects.append((batch_id, pos, "bad_element"))
                continue
            if len(e) < len(columns):
                rejects.append((batch_id, pos, "short_row"))
                continue
            fields = {name: e[i] for i, name in enumerate(columns)}
        else:
            if not isinstance(e, dict):
                rejects.append((batch_id, pos, "bad_element"))
                continue
            fields = e
        if "value" not in fields:
            rejects.append((batch_id, pos, "missing_value"))
            continue
        day = _date(fields.get("date"))
        if day is None:
            rejects.append((batch_id, pos, "bad_date"))
            continue
        series = fields.get("series_id")
        if not isinstance(series, str):
            rejects.append((batch_id, pos, "bad_series"))
            continue
        v = fields["value"]
        if v is None or v == ".":
            value = None
        else:
            value = _number(v)
            if value is None:
                rejects.append((batch_id, pos, "bad_value"))
                continue
        valid.append((batch_id, pos, day, series, value))
    return valid, rejects


# Deliveries made up for the test, one per rule and a few combinations.
CRAFTED = [
    (1, "records", None, '[{"date": "2021-01-04", "series_id": "DGS10", "value": 1.5}]'),
    (2, "records", None, '[{"date": "2021-01-04", "series_id": "O\'DGS10 ", "value": "2.25"}]'),
    (3, "records", None, '[null, 5, "x", [1], {"date": "2021/01/04", "series_id": "A", "value": 1}]'),
    (4, "records", None, '[{"date": "2021-02-30", "series_id": "A", "value": 1}]'),
    (5, "records", None, '[{"date": "2021-01-04", "series_id": 7, "value": 1}]'),
    (6, "records", None, '[{"date": "2021-01-04", "series_id": "A", "value": "abc"}]'),
    (7, "records", None, '[{"date": "2021-01-04", "series_id": "A"}]'),
    (8, "records", None, '[{"date": "2021-01-04", "series_id": "A", "value": null, "x": {}}]'),
    (9, "records", None, '[{"date": "2021-01-04", "series_id": "A", "value": "."}]'),
    (10, "records", None, '[{"date": "2021-01-04", "series_id": "A", "value": true}]'),
    (11, "records", None, '[{"date": "2021-01-04", "series_id": "A", "value": 1}'),
    (12, "records", None, ""),
    (13, "records", None, "[]"),
    (14, "records", None, '{"date": "2021-01-04"}'),
    (15, "rows", ["series_id", "date", "value"], '[["A", "2021-01-04", 2.5], ["A", "2021-01-05"]]'),
    (16, "rows", ["date", "series_id", "value"], '[["2021-01-04", "A", 1, "extra"], null, {}]'),
    (17, "rows", ["date", "value", "series_id"], '[["2021-01-04T00:00:00", 1, "A"]]'),
    (18, "rows", ["date", "series_id"], '[["2021-01-04", "A"]]'),
    (19, "records", None, '[{"date": "2021-01-04", "series_id": "A", "value": -1.5e2}]'),
]


def _crafted_batches(spark):
    rows = [
        (bid, 100 + bid, dt.datetime(2025, 7, 1, 0, 0, bid), fmt, cols, payload)
        for bid, fmt, cols, payload in CRAFTED
    ]
    return spark.createDataFrame(rows, tables.FEED_BATCHES_SCHEMA)


def _expected(batch_rows):
    valid, rejects = [], []
    for r in batch_rows:
        v, j = judge(r.batch_id, r.format, r.columns or [], r.payload)
        valid += v
        rejects += j
    return valid, rejects


def _norm(value):
    return "NaN" if isinstance(value, float) and math.isnan(value) else value


def test_typed_rows_take_whole_arrays_only(spark):
    """Made-up rows: text after the array spoils a row, a repeated key in an ignored position does not."""
    from pyspark.sql.types import StructType

    from ratelens.sources.positional import typed_rows

    cases = {'[1,"a"]': (1, "a"), '[1,"a"] junk': (None, None), '[1,"a"][2]': (None, None), '[2,"b",{"k":1,"k":2}]': (2, "b"), '["1",3]': (None, None)}
    rows = spark.createDataFrame([(k,) for k in cases], "row string")
    assert [tuple(r) for r in typed_rows(rows, StructType.fromDDL("n long, t string")).collect()] == list(cases.values())
