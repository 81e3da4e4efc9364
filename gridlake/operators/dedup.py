"""De-duplication and current-state operators.

All of them are ``row_number() == 1`` over a window or a ``distinct``.  With a
``row_number() == 1`` filter Spark plans a partial ``WindowGroupLimit`` before
the shuffle, so a key holding a third of all rows is cut to one row per map
task before it is exchanged; ``distinct`` aggregates map-side in the same way.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridlake.specs import PERIOD_COL

_RN = "__rn"


def dedup_rows(df: DataFrame) -> DataFrame:
    """Removes rows equal in every column, NULLs counting as equal."""
    return df.distinct()


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Keeps the first row per key under ``order``; a NULL key is one key value."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(_RN, F.row_number().over(w)).where(F.col(_RN) == 1).drop(_RN)


def other_columns(df: DataFrame, keys: Sequence[str], exclude: Sequence[str] = ()) -> list[str]:
    skip = set(keys) | set(exclude)
    return [c for c in df.columns if c not in skip]


def smallest_per_key(
    df: DataFrame, keys: Sequence[str], exclude: Sequence[str] = ()
) -> DataFrame:
    """One row per key: the smallest by the other columns in table order, NULLs last.

    This makes de-duplication by key repeatable: the same input always keeps
    the same row, whatever the partitioning or row order.
    """
    order = [F.col(c).asc_nulls_last() for c in other_columns(df, keys, exclude)]
    return first_per_key(df, keys, order)


def current_state(
    df: DataFrame,
    keys: Sequence[str],
    period_col: str = PERIOD_COL,
    exclude: Sequence[str] = (),
) -> DataFrame:
    """Per key, the row of its latest period; within it the smallest by the other columns.

    Equals loading each period in ascending order and upserting the
    de-duplicated batch by key, computed in one pass over the whole history.
    """
    rest = [c for c in other_columns(df, keys, exclude) if c != period_col]
    order = [F.col(period_col).desc_nulls_last()] + [F.col(c).asc_nulls_last() for c in rest]
    return first_per_key(df, keys, order)


def state_as_of(
    df: DataFrame, keys: Sequence[str], as_of: str, period_col: str = PERIOD_COL,
    exclude: Sequence[str] = (),
) -> DataFrame:
    """``current_state`` over the periods up to and including ``as_of``."""
    return current_state(df.where(F.col(period_col) <= F.lit(as_of)), keys, period_col, exclude)
