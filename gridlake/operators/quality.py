"""Load checks: schema differences, key and row statistics, conversion failures."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

SCHEMA_ISSUE_DDL = "issue string, column_name string, expected string, found string"


class LandingSchemaError(ValueError):
    """A delivered feed does not have its declared columns and types."""


def schema_differences(found: T.StructType, declared: T.StructType) -> list[tuple]:
    """Every difference between a delivered schema and the declared one.

    Names compare exactly (case counts).  Each difference is
    ``(issue, column, expected type, found type)`` with issue ``missing``,
    ``extra`` or ``type``; types are lower-case names.
    """
    have = {f.name: f.dataType for f in found.fields}
    want = {f.name: f.dataType for f in declared.fields}
    out = []
    for name, dtype in want.items():
        if name not in have:
            out.append(("missing", name, dtype.simpleString(), None))
        elif have[name] != dtype:
            out.append(("type", name, dtype.simpleString(), have[name].simpleString()))
    for name, dtype in have.items():
        if name not in want:
            out.append(("extra", name, None, dtype.simpleString()))
    return out


def schema_report(spark: SparkSession, found: T.StructType, declared: T.StructType) -> DataFrame:
    return spark.createDataFrame(schema_differences(found, declared), SCHEMA_ISSUE_DDL)


def check_landing_schema(df: DataFrame, declared: T.StructType, feed: str) -> None:
    """Stops a load when the delivered columns or types differ from the declaration."""
    diffs = schema_differences(df.schema, declared)
    if diffs:
        raise LandingSchemaError(f"{feed}: " + "; ".join(f"{d[0]} {d[1]} ({d[2]} / {d[3]})" for d in diffs))


def distinct_row_count(columns: Sequence[str]) -> Column:
    """Distinct rows over ``columns`` with NULLs equal (``count(DISTINCT struct)``)."""
    return F.count_distinct(F.struct(*[F.col(c) for c in columns]))


def feed_key_stats(df: DataFrame, key: str, by: Sequence[str]) -> DataFrame:
    """Per group: rows, distinct rows (NULLs equal), distinct non-NULL keys, NULL keys.

    Whole rows are shuffled once, after repeats are counted together; keys are
    counted from a scan of their own column.
    """
    whole = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("n")).groupBy(*by).agg(
        F.sum("n").alias("rows"), F.count(F.lit(1)).alias("distinct_rows")
    )
    keys = df.groupBy(*by, F.col(key).alias("__key")).agg(F.count(F.lit(1)).alias("n")).groupBy(*by).agg(
        F.count("__key").alias("distinct_keys"),
        F.coalesce(F.sum(F.when(F.col("__key").isNull(), F.col("n"))), F.lit(0)).alias("null_keys"),
    )
    counts = ("rows", "distinct_rows", "distinct_keys", "null_keys")
    return whole.unionByName(keys, allowMissingColumns=True).groupBy(*by).agg(*(F.max(c).alias(c) for c in counts))


def count_failures(df: DataFrame, failed: dict[str, Column]) -> dict[str, int]:
    """Rows that meet each condition, in one pass over the columns that the conditions read."""
    if not failed:
        return {}
    return df.agg(*(F.count_if(condition).alias(name) for name, condition in failed.items())).first().asDict()
