"""Keeping stored tables small: removing versions that nobody needs any more, and merging small files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlake.operators.conform import stack
from gridlake.plans import loads
from gridlake.plans.jobs import side_by_side
from gridlake.sources.lake import Lake
from gridlake.sources.months import compact_months
from gridlake.specs import GOLD_DER_TABLE, GOLD_NETWORK_TABLE, MONTH_COL, PLATINUM_TABLES, UTILITIES, YEAR_COL


def versioned_tables(lake: Lake) -> list[tuple[str, str]]:
    """Namespace and name of each stored table that keeps versions."""
    tables = [("gold", GOLD_NETWORK_TABLE), ("gold", GOLD_DER_TABLE)] + [("platinum", t) for t in PLATINUM_TABLES.values()]
    for utility in UTILITIES.values():
        tables += [(utility.name, f.bronze_table) for f in utility.feeds if f.bronze_mode == "upsert"]
        tables += [(utility.name, utility.silver_circuits_table), (utility.name, utility.silver_der_table)]
    return [t for t in tables if lake.exists(*t)]


def expire_versions(lake: Lake, keep: int = 2) -> DataFrame:
    """Keeps the newest ``keep`` months of each table; returns the month and row count of each version left.

    Works on versions that any session wrote, and frees the storage of removed
    versions and of writes that were stopped.  No load may run meanwhile.
    """
    if keep < 1:
        raise ValueError("the current version must stay")
    left = []
    for namespace, table in versioned_tables(lake):
        lake.expire_versions(namespace, table, keep)
        left += [(table, v.period, v.rows) for v in lake.versions(namespace).all(table)]
    return lake.spark.createDataFrame(left, "table_name string, period string, rows bigint")


def expire_table_versions(spark: SparkSession, landing_dir: str, keep: int = 2, lake: Lake | None = None) -> DataFrame:
    """Loads every delivered month and then removes all but the newest versions of the stored tables."""
    lake = lake or Lake.fresh(spark)
    loads.backfill_all_periods(spark, landing_dir, lake)
    return expire_versions(lake, keep)


def compact_raw_months(lake: Lake, target_mb: int = 128) -> DataFrame:
    """Merges the small files of all raw tables; returns the rows and files of each stored month."""
    tables = [(u.name, f.raw_table) for u in UTILITIES.values() for f in u.feeds if lake.exists(u.name, f.raw_table)]
    found = side_by_side([lambda n=n, t=t: compact_months(lake, n, t, target_mb * 2**20) for n, t in tables])
    return stack([
        months.select(F.lit(table).alias("table_name"), YEAR_COL, MONTH_COL, "rows", "files")
        for (_, table), months in zip(tables, found)
    ])
