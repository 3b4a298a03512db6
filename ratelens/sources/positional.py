"""Rows delivered as JSON arrays, named and typed by the caller.

Types are judged strictly: a value of another JSON type than its column asks for
becomes NULL, so a number is never read from text nor text from a number.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ratelens.functions.columns import strict_date
from ratelens.sources.feeds import with_json_array

# Variant type names of JSON numbers without and with a fraction.
WHOLE_NUMBER = r"^(BIGINT|DECIMAL\([0-9]+,0\))\z"
NUMBER = r"^(BIGINT|DECIMAL|DOUBLE|FLOAT)"
# ISO 8601 date and time; without an offset, the time is UTC.
ISO_TIME = r"^([0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}(:[0-9]{2}([.][0-9]{1,6})?)?)(Z|[+-][0-9]{2}:[0-9]{2})?\z"


def typed_item(item: Column, kind: T.DataType) -> Column:
    """A variant as a value of the given type, or NULL if it is not one."""
    found = F.schema_of_variant(item)
    text = F.when(found == "STRING", F.try_variant_get(item, "$", "string"))
    if isinstance(kind, T.StringType):
        return text
    if isinstance(kind, T.DateType):
        return strict_date(text)
    if isinstance(kind, T.TimestampType):
        zone = F.regexp_extract(text, ISO_TIME, 4)
        zoned = F.when(zone == "", F.concat(text, F.lit("Z"))).otherwise(text)
        return F.when(text.rlike(ISO_TIME), zoned.try_cast("timestamp"))
    value = F.try_variant_get(item, "$", kind.simpleString())
    if isinstance(kind, T.BooleanType):
        return F.when(found == "BOOLEAN", value)
    if isinstance(kind, T.IntegralType):
        return F.when(found.rlike(WHOLE_NUMBER), value)
    if isinstance(kind, T.NumericType):
        return F.when(found.rlike(NUMBER), value)
    return value


def typed_rows(rows: DataFrame, fields: T.StructType, column: str = "row") -> DataFrame:
    """One typed row per JSON array in ``column``; the first field takes its first item.

    Items past the last field are ignored and missing ones are NULL, as are all
    fields of a text that is not a JSON array.
    """
    parsed = with_json_array(rows.select(column), column, "items")
    return parsed.select(*[typed_item(F.get("items", i), f.dataType).alias(f.name) for i, f in enumerate(fields)])
