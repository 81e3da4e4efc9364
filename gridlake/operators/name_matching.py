"""Suggests standard names for the columns of an unknown delivery by their values alone.

Each column is described by how its rows spread over exact values and over
coarse ones (the shape of a text, the magnitude of a number, the year of a
date).  Two columns of one type are as alike as the shares they have in common.
Spark counts and compares the values; only one number per pair of columns
reaches the driver, which then gives each name to one column.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridlake.operators.value_counts import DAY, VALUE, value_counts

WEIGHTS = {"exact": 0.5, "coarse": 0.3, "empty": 0.2}


def _number() -> Column:
    """A floating-point number with its sign, also that of zero."""
    return F.when(F.col("whole").isNotNull(), -F.col("number")).otherwise(F.col("number"))


def _coarse(kind: Column) -> Column:
    """The shape of a text, the year of a date, or the sign and magnitude of a number."""
    shape = F.regexp_replace(F.regexp_replace("text", r"\p{L}", "a"), r"\p{N}", "9")
    days = F.when(kind == "date", F.col("whole")).otherwise((F.col("whole") - F.pmod("whole", F.lit(DAY))) / DAY)
    number = F.coalesce(_number(), F.col("whole").cast("double"))
    magnitude = F.when(number != 0, F.floor(F.log2(F.abs(number)) * 4))
    return (
        F.when(F.col("text").isNotNull(), shape)
        .when(kind.isin("date", "timestamp", "timestamp_ntz"), F.year(F.date_from_unix_date(days.cast("int"))).cast("string"))
        .otherwise(F.concat_ws(" ", F.signum(number).cast("string"), magnitude.cast("string")))
    )


def value_shares(df: DataFrame) -> DataFrame:
    """``column``, ``type``, ``measure``, ``value`` and the share of the column's rows that have it.

    For the measures ``exact`` and ``coarse`` shares are of filled rows; for
    ``empty`` they are of all rows, which are either NULL or not.  Rows are counted by
    their values first, so each different value is described once.
    """
    filled = reduce(or_, (F.col(v).isNotNull() for v in VALUE))
    types = F.create_map(*(F.lit(x) for f in df.schema.fields for x in (f.name, f.dataType.simpleString())))
    exact = F.coalesce("text", _number().cast("string"), F.col("whole").cast("string"))
    values = {"exact": exact, "coarse": _coarse(types[F.col("column_name")]), "empty": filled}
    measured = F.array(*(
        F.struct(F.lit(m).alias("measure"), F.xxhash64(v).alias("value"), (filled | F.lit(m == "empty")).alias("counted"))
        for m, v in values.items()
    ))
    key = ["column", "measure"]
    counts = value_counts(df, signed_zeros=True).select(F.col("column_name").alias("column"), "n", F.inline(measured)).where("counted").groupBy(
        *key, "value").agg(F.sum("n").alias("n"))
    totals = counts.groupBy(*key).agg(F.sum("n").alias("total"))  # a few rows per column
    kind = F.coalesce(types[F.col("column")], F.lit(""))  # never NULL, so both uses of ``counts`` are one plan
    return counts.join(F.broadcast(totals), key).select(
        "column", kind.alias("type"), "measure", "value", (F.col("n") / F.col("total")).alias("share")
    )


def column_likeness(unknown: DataFrame, known: DataFrame) -> DataFrame:
    """``unknown_column``, ``standard_name`` and ``likeness`` (0 to 1) of all pairs of columns of one type that share a value."""
    ours = value_shares(known).withColumnsRenamed({"column": "standard_name", "share": "known_share"})
    theirs = value_shares(unknown).withColumnsRenamed({"column": "unknown_column"})
    weight = F.create_map(*(F.lit(x) for pair in WEIGHTS.items() for x in pair))[F.col("measure")]
    return theirs.join(ours, ["type", "measure", "value"]).groupBy("unknown_column", "standard_name").agg(
        F.round(F.sum(weight * F.least("share", "known_share")), 9).alias("likeness")
    )


def suggest_names(unknown: DataFrame, known: DataFrame) -> DataFrame:
    """``unknown_column``, ``standard_name`` and ``confidence`` for each column of ``unknown``.

    The most alike pair is matched first, and each name is used once.  Names
    and order of the unknown columns do not matter: equally alike columns are
    told apart by their likeness to all other names.  A column like none that
    is left has no name and confidence 0.
    """
    likeness = {(r.unknown_column, r.standard_name): r.likeness for r in column_likeness(unknown, known).collect()}
    profile = {u: [likeness.get((u, name), 0.0) for name in sorted(known.columns)] for u in unknown.columns}
    found, used = {}, set()
    for (column, name), value in sorted(likeness.items(), key=lambda p: (-p[1], p[0][1], profile[p[0][0]])):
        if column not in found and name not in used:
            found[column] = (name, value)
            used.add(name)
    rows = [(c, *found.get(c, (None, 0.0))) for c in unknown.columns]
    return unknown.sparkSession.createDataFrame(rows, "unknown_column string, standard_name string, confidence double")
