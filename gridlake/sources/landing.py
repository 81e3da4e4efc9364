"""Landing feeds as delivered: Parquet tables, or CSV files read with a declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridlake.specs import PERIOD_COL

CORRUPT_COL = "_corrupt_record"
# The CSV parser hands this text back for an empty unquoted field, and Spark
# turns it into NULL; a quoted empty field ("") stays an empty string.
NULL_MARK = "\u0000"


def read_feed(spark: SparkSession, landing_dir: str, feed_name: str) -> DataFrame:
    """A landing feed (or the registry) stored as ``<landing_dir>/<feed_name>.parquet``."""
    return spark.read.parquet(f"{landing_dir.rstrip('/')}/{feed_name}.parquet")


def feed_periods(df: DataFrame, period_col: str = PERIOD_COL) -> list[str]:
    """Delivered periods of a feed, ascending.  Only distinct period labels reach the driver.

    A row without a period would belong to no monthly load, so it is an error.
    """
    periods = [r[0] for r in df.select(period_col).distinct().orderBy(period_col).collect()]
    if not all(periods):
        raise ValueError(f"rows with an empty or NULL {period_col} belong to no month")
    return periods


def read_feed_csv(
    spark: SparkSession,
    folder: str,
    schema: T.StructType,
    timestamp_format: str = "yyyy-MM-dd HH:mm:ss",
    set_aside: bool = False,
    line_breaks: bool = True,
):
    """Reads delivered CSV files with a header and a declared schema, never inferring types.

    Quoted fields keep their spaces, case and non-ASCII text; an empty unquoted
    field is NULL and ``""`` is an empty string.  A line whose field count or
    values do not fit the schema is never dropped silently: by default the
    read fails on it; with ``set_aside=True`` the result is ``(good,
    malformed)`` and such lines go to ``malformed`` with the raw text in
    ``_corrupt_record`` (count them with ``count_malformed``).

    Quoted fields may hold line breaks, so each file is read by one task.  Give
    ``line_breaks=False`` for a feed without them: large files are then split.
    """
    fields = schema.fields + ([T.StructField(CORRUPT_COL, T.StringType(), True)] if set_aside else [])
    reader = (
        spark.read.schema(T.StructType(fields))
        .option("header", True)
        .option("enforceSchema", False)
        .option("multiLine", line_breaks)
        .option("encoding", "UTF-8")
        .option("quote", '"')
        .option("escape", '"')
        .option("nullValue", NULL_MARK)
        .option("emptyValue", "")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("timestampNTZFormat", timestamp_format)
        .option("recursiveFileLookup", True)
    )
    if not set_aside:
        return reader.option("mode", "FAILFAST").csv(folder)
    df = reader.option("mode", "PERMISSIVE").option("columnNameOfCorruptRecord", CORRUPT_COL).csv(folder)
    bad = F.col(CORRUPT_COL).isNotNull()
    return df.where(~bad).drop(CORRUPT_COL), df.where(bad)


def count_malformed(malformed: DataFrame) -> int:
    """Number of lines set aside by ``read_feed_csv``.

    The count reads every column: the CSV reader parses only the columns a
    query needs, and a line is malformed only if some parsed field fails.
    """
    row = malformed.agg(F.count(F.lit(1)).alias("n"), F.max(F.hash(*malformed.columns)).alias("_")).first()
    return row["n"]
