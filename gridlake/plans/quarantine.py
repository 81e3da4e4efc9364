"""Delivered rows that the monthly loads cannot keep, stored with the reason.

A row is set aside for the first reason that applies:

- ``period``: its delivery period is no month, so no monthly load takes it;
- ``no_key``: bronze keeps one row per key of its feed, and the row has none;
- ``conflict``: bronze keeps another row of the same key and month.

Equal rows are one row with its number of ``copies``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlake.functions import parse_date_prefix
from gridlake.operators.conform import stack
from gridlake.operators.dedup import first_per_key
from gridlake.operators.upsert import null_safe_key_match
from gridlake.plans.jobs import period_parts, side_by_side
from gridlake.sources.lake import Lake, LoadReport
from gridlake.sources.landing import read_feed
from gridlake.specs import FEEDS, MONTH_COL, PERIOD_COL, RECEIVED_COL, UTILITIES, YEAR_COL, FeedSpec

MONTH_PATTERN = r"^[0-9]{4}-(0[1-9]|1[0-2])\z"
NO_MONTH = ("none", "none")  # year and month under which rows of no month are stored


def is_month(period: str = PERIOD_COL) -> Column:
    return F.coalesce(F.col(period).rlike(MONTH_PATTERN), F.lit(False))


def bronze_choice(feed: FeedSpec, rows: DataFrame) -> DataFrame:
    """The landing row that bronze keeps of each key and month.

    Bronze compares dates after their conversion; of rows that differ only in
    the text around a date, the first text counts as kept.
    """
    others = [c for c in rows.columns if c not in (feed.key, PERIOD_COL)]
    dates = [c for c in others if feed.renames.get(c, c) in feed.date_prefix_columns]
    order = [(parse_date_prefix(c) if c in dates else F.col(c)).asc_nulls_last() for c in others]
    return first_per_key(rows, [feed.key, PERIOD_COL], order + [F.col(c).asc_nulls_last() for c in dates])


def rejected_rows(feed: FeedSpec, landing: DataFrame) -> DataFrame:
    """The landing rows set aside, with all their columns, ``reason`` and ``copies``.

    Repeats are counted before anything is shuffled by key, and conflicts are
    found by comparing whole rows, so that a frequent key is not one task's work.
    """
    rows = landing.groupBy(*landing.columns).agg(F.count(F.lit(1)).alias("copies"))
    reason = F.when(~is_month(), "period")
    if feed.bronze_mode != "upsert":  # bronze keeps every distinct row
        return rows.withColumn("reason", reason).where("reason IS NOT NULL")
    reason = reason.when(F.col(feed.key).isNull(), "no_key")
    marked = rows.withColumn("reason", reason)
    usable = marked.where("reason IS NULL").select(*rows.columns)
    kept = bronze_choice(feed, usable.drop("copies"))
    conflicts = usable.alias("u").join(kept.alias("k"), null_safe_key_match("u", "k", landing.columns), "left_anti")
    return marked.where("reason IS NOT NULL").unionByName(conflicts.withColumn("reason", F.lit("conflict")))


def quarantine_table(feed: FeedSpec) -> str:
    return f"quarantine_{feed.utility}_{feed.kind}"


def quarantine_month(lake: Lake, feed: FeedSpec, landing: DataFrame, period: str | None) -> LoadReport:
    """Replaces the rows set aside of one month, or with None those that belong to no month."""
    rows = landing.where(~is_month() if period is None else F.col(PERIOD_COL) == period)
    year, month = NO_MONTH if period is None else period_parts(period)
    batch = rejected_rows(feed, rows).withColumns({YEAR_COL: F.lit(year), MONTH_COL: F.lit(month)})
    return lake.replace_period(feed.utility, quarantine_table(feed), batch, year, month, validate=False)


def quarantine_feed(lake: Lake, feed: FeedSpec, landing: DataFrame) -> DataFrame:
    """Sets aside the rejected rows of every delivered month of a feed and returns its quarantine table."""
    months = [r[0] for r in landing.where(is_month()).select(PERIOD_COL).distinct().collect()]
    for period in [None, *sorted(months)]:
        quarantine_month(lake, feed, landing, period)
    return lake.read(feed.utility, quarantine_table(feed))


def quarantine_rejected_rows(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Every delivered row of the six feeds that no bronze table keeps, with the reason."""
    lake = Lake.fresh(spark, "quarantine")
    for utility in UTILITIES:
        lake.database(utility)
    tables = side_by_side([lambda f=f: quarantine_feed(lake, f, read_feed(spark, landing_dir, f.name)) for f in FEEDS])
    return stack([
        table.select(
            F.lit(feed.name).alias("table_name"), PERIOD_COL, RECEIVED_COL,
            (F.col(feed.key) if feed.bronze_mode == "upsert" else F.lit(None)).cast("string").alias("key_text"), "reason", "copies",
        )
        for feed, table in zip(FEEDS, tables)
    ])
