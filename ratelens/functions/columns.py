"""Column expressions shared by the operators.

All are built from Spark's own functions, so they stay inside whole-stage code
generation. Spark orders NaN above every number and treats NaN as equal to NaN,
which is the ordering the monitor's rules are written in.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Strict calendar dates as delivered in feeds and panel settings.
ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"

# Decimal numbers accepted inside JSON strings: optional sign, digits with an
# optional fraction (or a bare fraction), optional exponent.
DECIMAL_TEXT_PATTERN = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?\z"


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_real(c: str | Column) -> Column:
    """True for a value that is neither NULL nor NaN."""
    c = col_of(c)
    return c.isNotNull() & ~F.isnan(c)


def real_or_null(c: str | Column) -> Column:
    """The value, or NULL when it is NULL or NaN."""
    c = col_of(c)
    return F.when(is_real(c), c)


def strict_date(text: str | Column) -> Column:
    """A date from text of exactly the form YYYY-MM-DD naming a real day, else NULL."""
    text = col_of(text)
    return F.when(text.rlike(ISO_DATE_PATTERN), F.try_to_date(text, "yyyy-MM-dd"))


def month_start(c: str | Column) -> Column:
    """First day of the month of a date."""
    return F.trunc(col_of(c), "month")


def months_between_labels(later: str | Column, earlier: str | Column) -> Column:
    """Whole calendar months from one month label to another."""
    later, earlier = col_of(later), col_of(earlier)
    return (F.year(later) - F.year(earlier)) * 12 + (F.month(later) - F.month(earlier))


MICROS_PER_DAY = 86_400_000_000


def utc_midnight_micros(d: str | Column) -> Column:
    """Microseconds since the epoch at midnight UTC of a date (any session time zone)."""
    return F.unix_date(col_of(d)).cast("long") * F.lit(MICROS_PER_DAY)


def utc_midnight(d: str | Column) -> Column:
    """Midnight UTC at the start of a date, as a timestamp (any session time zone)."""
    return F.timestamp_micros(utc_midnight_micros(d))


def utc_date(ts: str | Column) -> Column:
    """The UTC calendar date of a timestamp (any session time zone)."""
    return F.date_from_unix_date(F.floor(F.unix_micros(col_of(ts)) / F.lit(MICROS_PER_DAY)).cast("int"))


def two_decimals(c: str | Column) -> Column:
    """Display text with exactly two decimals, as Python's ``format(x, '.2f')``.

    The exact binary value is rounded half to even, negatives keep their sign
    (-0.001 shows -0.00) and there is no grouping separator. NULL shows 'N/A',
    NaN 'nan' and infinities 'inf' / '-inf'.
    """
    c = col_of(c)
    return (
        F.when(c.isNull(), F.lit("N/A"))
        .when(F.isnan(c), F.lit("nan"))
        .when(c == float("inf"), F.lit("inf"))
        .when(c == float("-inf"), F.lit("-inf"))
        # DecimalFormat with the pattern 0.00 rounds the exact binary value
        # half to even and adds no separators.
        .otherwise(F.call_function("format_number", c, F.lit("0.00")))
    )


# Leading and trailing white space, including no-break and other Unicode spaces.
EDGE_SPACE_PATTERN = r"^[\s\p{Z}\u0085\uFEFF]+|[\s\p{Z}\u0085\uFEFF]+$"
INNER_SPACE_PATTERN = r"[\s\p{Z}\u0085\uFEFF]+"


def strip_space(c: str | Column) -> Column:
    """Text without leading and trailing white space (Unicode spaces included)."""
    return F.regexp_replace(col_of(c), EDGE_SPACE_PATTERN, "")


def squeeze_space(c: str | Column) -> Column:
    """Text with edge white space removed and each inner run replaced by one space."""
    return F.regexp_replace(strip_space(c), INNER_SPACE_PATTERN, " ")
