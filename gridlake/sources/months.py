"""Replacing and compacting the months of a partitioned table while it can be read.

A month's new rows are written as a partition of a table beside the stored one.
The catalog then points the month at that folder, in one step, so whoever starts
to read sees the old files or the new ones.  The table beside it also lists the
folders that months leave behind.  ``remove_replaced`` drops each of its partitions
that no month points at, so a run that was stopped at any point is cleared up by the next.
"""

from __future__ import annotations

import hashlib
import uuid
from typing import TYPE_CHECKING

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridlake.schemas import to_ddl
from gridlake.specs import MONTH_COL, PARTITION_COLS, YEAR_COL

if TYPE_CHECKING:
    from gridlake.sources.lake import Lake

FOLDER = "__folder"


def month_files(table: DataFrame, target_bytes: int) -> DataFrame:
    """Per stored month: ``rows``, ``files`` that hold them, their ``bytes``, and ``small`` files of under half the target."""
    months = [F.col(YEAR_COL), F.col(MONTH_COL)]
    files = table.groupBy(*months, F.col("_metadata.file_path").alias("path")).agg(
        F.count(F.lit(1)).alias("rows"), F.max("_metadata.file_size").alias("size")
    )
    return files.groupBy(*months).agg(
        F.sum("rows").alias("rows"), F.count(F.lit(1)).alias("files"), F.sum("size").alias("bytes"),
        F.count_if(F.col("size") * 2 < target_bytes).alias("small"),
    )


def _location(lake: Lake, name: str, partition: str) -> str:
    rows = lake.spark.sql(f"DESCRIBE FORMATTED {name} PARTITION ({partition})").collect()
    return next(r["data_type"] for r in rows if r["col_name"] == "Location")


def _month(year: str, month: str) -> str:
    return f"{YEAR_COL}='{year}', {MONTH_COL}='{month}'"


def switch_month(lake: Lake, namespace: str, table: str, year: str, month: str, rows: DataFrame) -> None:
    """Gives a stored month the given rows, which hold the table's columns in order but for year and month.

    Readers see the old rows until all new ones are written.  The old files stay until ``remove_replaced``.
    """
    name, beside = lake.name(namespace, table), lake.name(namespace, f"{table}__folders")
    columns = to_ddl(lake.read(namespace, table).drop(*PARTITION_COLS).schema)
    lake.spark.sql(f"CREATE TABLE IF NOT EXISTS {beside} ({columns}, `{FOLDER}` string) USING parquet PARTITIONED BY (`{FOLDER}`)")
    new = f"`{FOLDER}`='{uuid.uuid4().hex}'"
    view, session = f"gridlake_month_{uuid.uuid4().hex}", rows.sparkSession
    rows.createOrReplaceTempView(view)
    try:
        session.sql(f"INSERT INTO {beside} PARTITION ({new}) SELECT * FROM {view}")
    finally:
        session.catalog.dropTempView(view)
    old = _location(lake, name, _month(year, month))
    listed = {_location(lake, beside, f"`{FOLDER}`='{f}'") for f in _folders(lake, beside)}
    if old not in listed:
        label = hashlib.sha256(old.encode()).hexdigest()[:32]
        lake.spark.sql(f"ALTER TABLE {beside} ADD IF NOT EXISTS PARTITION (`{FOLDER}`='{label}') LOCATION '{old}'")
    lake.spark.sql(f"ALTER TABLE {name} PARTITION ({_month(year, month)}) SET LOCATION '{_location(lake, beside, new)}'")


def _folders(lake: Lake, beside: str) -> list[str]:
    return [r[0].partition("=")[2] for r in lake.spark.sql(f"SHOW PARTITIONS {beside}").collect()]


def remove_replaced(lake: Lake, namespace: str, table: str) -> int:
    """Removes the folders of replaced months and of stopped runs; returns how many.

    No load or compaction of the table may be under way, nor a query that began before the last one ended.
    """
    if not lake.exists(namespace, f"{table}__folders"):
        return 0
    name, beside = lake.name(namespace, table), lake.name(namespace, f"{table}__folders")
    lake.spark.sql(f"ALTER TABLE {beside} RECOVER PARTITIONS")  # finds folders of stopped writes, too
    used = {_location(lake, name, _month(*m)) for m in lake.partitions(namespace, table)}
    old = [f for f in _folders(lake, beside) if _location(lake, beside, f"`{FOLDER}`='{f}'") not in used]
    for folder in old:
        lake.spark.sql(f"ALTER TABLE {beside} DROP PARTITION (`{FOLDER}`='{folder}')")
    return len(old)


def compact_months(lake: Lake, namespace: str, table: str, target_bytes: int, remove: bool = True) -> DataFrame:
    """Merges a table's small files month by month; returns ``month_files`` of the result.

    A month of less than ``target_bytes`` ends up in one file, a larger one in
    files of at least half that size, but for one.  Months that are so already stay as
    they are.  No load of the table may run meanwhile.  With ``remove=False`` the
    replaced files stay for queries that still read them, until ``remove_replaced``.
    """
    while True:
        found = month_files(lake.read(namespace, table), target_bytes)
        split = [m for m in found.collect() if m["files"] > 1 and (m["bytes"] < target_bytes or m["small"] > 1)]
        if not split:
            break
        for m in split:
            # Fewer files each time, since rows may take less room once they lie together.
            # Each task writes the rows of the files it reads, so none are shuffled.
            files = max(1, min(m["files"] - 1, m["bytes"] // target_bytes))
            rows = lake.read_period(namespace, table, m[YEAR_COL], m[MONTH_COL]).drop(*PARTITION_COLS)
            switch_month(lake, namespace, table, m[YEAR_COL], m[MONTH_COL], rows.coalesce(files))
    if remove:
        remove_replaced(lake, namespace, table)
    return found
