"""The relational half of an upsert: which rows the new current state holds.

Parquet tables have no MERGE, so stored and new rows are put together and
shuffled once by their keys, with NULL as a key value like any other; of each
key the new row stays if there is one.  The batch is computed only once.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

IS_NEW = "__is_new"
WAS_STORED = "__was_stored"
GONE = "__gone"


class DuplicateKeyError(ValueError):
    """A batch holds a key more than once, so an upsert would be ambiguous."""


def null_safe_key_match(left: str, right: str, keys: Sequence[str]) -> Column:
    return reduce(and_, [F.col(f"{left}.{k}").eqNullSafe(F.col(f"{right}.{k}")) for k in keys])


def duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keys (NULL being one value) that occur in more than one row, with their counts."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("rows")).where(F.col("rows") > 1)


def marked_merge(
    target: DataFrame, source: DataFrame, keys: Sequence[str],
    order: Sequence[Column] | None = None, unless_equal_but: Sequence[str] | None = None, whole: bool = False,
) -> DataFrame:
    """The rows of ``merge_by_key`` with ``IS_NEW`` (it is the source's row) and ``WAS_STORED`` (its key was there).

    With ``order``, the row of a key that sorts first stays, wherever it comes from.
    With ``unless_equal_but``, a stored row stays if the new one differs in these columns only.
    If the source is the ``whole`` new state, stored keys that it lacks are left out.
    """
    columns = target.columns + [c for c in source.columns if c not in target.columns]
    lacking = [c for c in target.columns if c not in source.columns]
    rows = source.withColumn(IS_NEW, F.lit(True)).unionByName(
        target.withColumn(IS_NEW, F.lit(False)), allowMissingColumns=True
    )
    same_key = Window.partitionBy(*keys)
    beside = {"__any_new": F.max(IS_NEW).over(same_key), WAS_STORED: ~F.min(IS_NEW).over(same_key)}
    if lacking:
        stored = F.when(~F.col(IS_NEW), F.struct(*lacking))
        beside["__stored"] = F.first(stored, ignorenulls=True).over(same_key)
    stays = F.col(IS_NEW) == F.col("__any_new")
    if order is not None:
        beside["__place"] = F.row_number().over(same_key.orderBy(*order, IS_NEW))
        stays = F.col("__place") == 1
    elif unless_equal_but is not None:
        compared = F.struct(*[c for c in columns if c not in unless_equal_but])
        for side, mine in (("__new_row", F.col(IS_NEW)), ("__old_row", ~F.col(IS_NEW))):
            beside[side] = F.first(F.when(mine, compared), ignorenulls=True).over(same_key)
        same = F.col("__new_row").isNotNull() & F.col("__new_row").eqNullSafe(F.col("__old_row"))
        stays = F.when(same, ~F.col(IS_NEW)).otherwise(stays)
    if whole:
        stays = stays & F.col("__any_new")
    kept = rows.withColumns(beside).where(stays)
    return kept.withColumns(
        {c: F.when(F.col(IS_NEW), F.col("__stored")[c]).otherwise(F.col(c)) for c in lacking}
    ).select(*columns, IS_NEW, WAS_STORED)


def merge_by_key(target: DataFrame, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """New state after upserting ``source`` into ``target`` by ``keys``.

    A stored row whose key is in the source takes the source's values, new keys
    are inserted and stored keys absent from the source stay.  Columns that the
    source lacks keep their stored values.  The result has the target's
    columns, in its order, followed by any columns only the source has.
    """
    return marked_merge(target, source, keys).drop(IS_NEW, WAS_STORED)


def row_digests(columns: Sequence[str]) -> dict[str, Column]:
    """128 bits that tell rows apart by ``columns``, as two hashes that start differently.  NULLs are equal, and so are NaNs."""
    values = [v for c in columns for v in (F.col(c), F.col(c).isNull())]
    return {f"h{n}": F.xxhash64(F.lit(n), *values) for n in (1, 2)}


def changed_keys(old: DataFrame | None, new: DataFrame, keys: Sequence[str], apart_from: Sequence[str] = ()) -> DataFrame:
    """Keys whose row differs between two states, with ``change``: insert, update or delete.

    Each state has one row per key.  NULLs are equal, and so are NaNs.  ``old`` is None for an empty state.
    Rows are told apart by their digests, so only these are shuffled with the keys.
    """
    digests = row_digests([c for c in new.columns if c not in apart_from])

    def side(df: DataFrame, is_new: bool) -> DataFrame:
        return df.select(*keys, F.lit(is_new).alias(IS_NEW), *(d.alias(h) for h, d in digests.items()))

    rows = side(new, True) if old is None else side(new, True).unionAll(side(old, False))
    found = rows.groupBy(*keys).agg(*(
        F.max(F.when(mine, F.col(h))).alias(f"{name}_{h}")
        for name, mine in (("after", F.col(IS_NEW)), ("before", ~F.col(IS_NEW))) for h in digests
    ))
    same = reduce(and_, (F.col(f"after_{h}").eqNullSafe(F.col(f"before_{h}")) for h in digests))
    change = F.when(F.col("before_h1").isNull(), "insert").when(F.col("after_h1").isNull(), "delete").otherwise("update")
    return found.where(~same).select(*keys, change.alias("change"))
