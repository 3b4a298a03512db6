"""Small input tables built by the tests themselves (all values are made up)."""

from __future__ import annotations

import datetime as dt

from ratelens.sources import tables

CATALOG_CODES = ("DGS10", "CPIAUCSL", "FEDFUNDS", "MORTGAGE30US", "MMNRNJ", "UNRATE")


def d(text: str) -> dt.date:
    return dt.date.fromisoformat(text)


def observations(spark, rows, entity: int = 1):
    """Observations from (date, series_id, value[, realtime_start[, loaded_at]]) tuples."""
    full = []
    for i, row in enumerate(rows):
        date_text, series, value = row[:3]
        day = d(date_text) if date_text else None
        vintage = d(row[3]) if len(row) > 3 and row[3] else (day or d("2010-01-01"))
        loaded = row[4] if len(row) > 4 else dt.datetime.combine(vintage, dt.time(12, 0)) + dt.timedelta(seconds=i)
        full.append((entity, day, series, value, vintage, loaded, "api"))
    return spark.createDataFrame(full, tables.OBSERVATIONS_SCHEMA)


def catalog(spark, codes=CATALOG_CODES):
    frequency = {"DGS10": "D", "MORTGAGE30US": "W", "MMNRNJ": "W"}
    rows = [
        (
            c, c, "Percent", frequency.get(c, "M"), "", None, d("2000-01-01"), d("2026-01-01"),
            dt.datetime(2026, 1, 1), 50, None,
        )
        for c in codes
    ]
    return spark.createDataFrame(rows, tables.SERIES_CATALOG_SCHEMA)


# The golden case: fourteen observations whose published results are worked out by hand.
GOLDEN = [
    ("2010-01-01", "CPIAUCSL", 200.0),
    ("2011-01-01", "CPIAUCSL", 204.0),
    ("2011-07-01", "CPIAUCSL", 210.0),
    ("2010-01-29", "DGS10", 3.60),
    ("2011-01-14", "DGS10", 3.30),
    ("2011-01-31", "DGS10", 3.40),
    ("2011-04-28", "DGS10", 9.99),
    ("2011-04-29", "DGS10", None),
    ("2011-07-29", "DGS10", 2.80),
    ("2012-01-13", "DGS10", 1.90),
    ("2011-03-03", "MORTGAGE30US", 3.90),
    ("2009-12-28", "MMNRNJ", 0.50),
    ("2010-06-28", "MMNRNJ", 0.25),
    ("2012-06-01", "UNRATE", 8.20),
]
