"""Counts the values of all columns of a table in one pass.

Whatever is then worked out about values is worked out once for each different
one, not once for each row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

VALUE = ("text", "whole", "number")
DAY = 86_400_000_000


def _microseconds(c: Column) -> Column:
    """A timestamp without time zone as microseconds, in no zone."""
    seconds = F.hour(c) * 3600 + F.minute(c) * 60 + F.extract(F.lit("SECOND"), c)
    return F.unix_date(c.cast("date")).cast("long") * DAY + (seconds * 1_000_000).cast("long")


def _value(field: T.StructField, signed_zeros: bool) -> Column:
    """A column's value as one of text, whole number or floating-point number."""
    c = F.col(f"`{field.name}`")
    kind = field.dataType
    if isinstance(kind, T.StringType):
        found = {"text": c}
    elif isinstance(kind, T.DateType):
        found = {"whole": F.unix_date(c)}
    elif isinstance(kind, (T.TimestampType, T.TimestampNTZType)):
        found = {"whole": _microseconds(c)}
    elif isinstance(kind, (T.IntegralType, T.BooleanType)):
        found = {"whole": c}
    else:
        found = {"number": c}
        if signed_zeros:
            found["whole"] = F.when(c == 0, F.when(c.cast("string").startswith("-"), 0))
    types = dict(zip(VALUE, ("string", "long", "double")))
    return F.struct(F.lit(field.name).alias("column_name"), *(found.get(v, F.lit(None)).cast(types[v]).alias(v) for v in VALUE))


def value_counts(df: DataFrame, by: Sequence[str] = (), signed_zeros: bool = False) -> DataFrame:
    """``column_name``, its value in one of ``VALUE`` (all NULL for a NULL) and ``n``, the rows that have it.

    ``by`` names columns that are grouped by in front and not counted.  Dates are days
    and timestamps microseconds since 1970.  Grouping takes -0.0 for 0.0; with
    ``signed_zeros`` it is counted by itself, marked by a whole number beside it.
    """
    values = F.inline(F.array(*(_value(f, signed_zeros) for f in df.schema.fields if f.name not in by)))
    return df.select(*by, values).groupBy(*by, "column_name", *VALUE).agg(F.count(F.lit(1)).alias("n"))
