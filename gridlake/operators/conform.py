"""Projection operators: stamping, renaming, padding, stacking and schema enforcement."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridlake.functions import month_from_period, year_from_period
from gridlake.specs import MONTH_COL, PERIOD_COL, TS_COL, YEAR_COL


def stamp_batch(df: DataFrame, year: str, month: str, ts: str) -> DataFrame:
    """Adds the batch's year, month and processing time, all as text."""
    return df.withColumns(
        {YEAR_COL: F.lit(str(year)), MONTH_COL: F.lit(str(month)), TS_COL: F.lit(ts)}
    )


def stamp_from_period(df: DataFrame, ts: str | None = None, period_col: str = PERIOD_COL) -> DataFrame:
    """Stamps each row with the year and month of its own delivery period.

    ``ts`` is the processing time; when None, the current timestamp as text.
    """
    ts_col = F.lit(ts) if ts is not None else F.current_timestamp().cast("string")
    return df.withColumns(
        {
            YEAR_COL: year_from_period(period_col),
            MONTH_COL: month_from_period(period_col),
            TS_COL: ts_col,
        }
    )


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Renames source columns to standard names; absent ones are skipped, others pass."""
    present = {k: v for k, v in mapping.items() if k in df.columns}
    return df.withColumnsRenamed(present)


def drop_columns(df: DataFrame, names: Sequence[str]) -> DataFrame:
    return df.drop(*names)


def pad_missing_columns(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Adds every column of ``schema`` the frame lacks, as a typed NULL."""
    missing = {f.name: F.lit(None).cast(f.dataType) for f in schema.fields if f.name not in df.columns}
    return df.withColumns(missing) if missing else df


def conform_schema(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Brings a frame to the declared names, order and types.

    Missing columns become typed NULLs and extra columns are dropped.  Casts
    use ``try_cast``, so a value that does not fit becomes NULL instead of
    failing the load under ANSI mode.
    """
    df = pad_missing_columns(df, schema)
    cols = []
    for f in schema.fields:
        c = F.col(f.name)
        current = df.schema[f.name].dataType
        cols.append((c if current == f.dataType else c.try_cast(f.dataType)).alias(f.name))
    return df.select(*cols)


def stack(frames: Sequence[DataFrame]) -> DataFrame:
    """UNION ALL by column name; columns one side lacks become NULL."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)


def tag_constant(df: DataFrame, column: str, value, first: bool = True) -> DataFrame:
    """Adds a constant column, by default as the first column."""
    tagged = df.withColumn(column, F.lit(value))
    if first:
        return tagged.select(column, *[c for c in df.columns if c != column])
    return tagged
