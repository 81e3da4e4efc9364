"""Load jobs run over a landing folder, returning the table they leave behind.

Each function takes a session and the folder holding the landing feeds, loads
every delivered month (or the final state where a job starts from final
tables) into a lake, and returns the resulting table.  Pass ``lake`` to load
into an existing lake; by default a fresh one is made under the session's
shared storage folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlake import specs
from gridlake.operators.conform import stack
from gridlake.plans import jobs, layers
from gridlake.sources.lake import Lake, LoadReport
from gridlake.sources.landing import feed_periods, read_feed
from gridlake.specs import (
    DEFAULT_TS,
    GOLD_DER_TABLE,
    GOLD_NETWORK_TABLE,
    PLATINUM_TABLES,
    REGISTRY_TABLE,
    UTILITIES,
    UTILITY1,
    UTILITY2,
    FeedSpec,
)

RELOAD_TS = "2025-03-15 08:00:00"
RESTRICTED_COLUMNS = ("circuit_id", "color", "feeder_max_hc", "feeder_min_hc", "hca_refresh_date")


def _lake(spark: SparkSession, lake: Lake | None) -> Lake:
    return lake if lake is not None else Lake.fresh(spark)


def raw_columns(df: DataFrame) -> DataFrame:
    """A raw table with the stamp columns in their documented order (partitions come last on disk)."""
    data = [c for c in df.columns if c not in (specs.YEAR_COL, specs.MONTH_COL, specs.TS_COL)]
    return df.select(*data, specs.YEAR_COL, specs.MONTH_COL, specs.TS_COL)


# -- raw ------------------------------------------------------------------------------


def load_feed_raw(spark: SparkSession, lake: Lake, landing_dir: str, feed: FeedSpec, ts: str) -> list[LoadReport]:
    """Every delivered month of one feed into its raw table, in ascending order."""
    periods = feed_periods(read_feed(spark, landing_dir, feed.name))
    try:
        return [jobs.load_raw_feed(spark, lake, landing_dir, feed, p, ts) for p in periods]
    finally:
        lake.flush_log(f"raw {feed.name}")


def raw_ingest(spark: SparkSession, landing_dir: str, utility: str, ts: str = DEFAULT_TS, lake: Lake | None = None):
    lake = _lake(spark, lake)
    spec = UTILITIES[utility]
    for feed in spec.feeds:
        load_feed_raw(spark, lake, landing_dir, feed, ts)
    return lake


def raw_ingest_utility1(spark: SparkSession, landing_dir: str, ts: str = DEFAULT_TS, lake: Lake | None = None) -> DataFrame:
    """Lands utility 1's three feeds month by month; returns the raw circuits table."""
    lake = raw_ingest(spark, landing_dir, "utility1", ts, lake)
    return raw_columns(lake.read("utility1", UTILITY1.circuits.raw_table))


def raw_ingest_utility2(spark: SparkSession, landing_dir: str, ts: str = DEFAULT_TS, lake: Lake | None = None) -> DataFrame:
    """Lands utility 2's three feeds month by month; returns the raw circuits table."""
    lake = raw_ingest(spark, landing_dir, "utility2", ts, lake)
    return raw_columns(lake.read("utility2", UTILITY2.circuits.raw_table))


def scan_period(
    spark: SparkSession,
    landing_dir: str,
    year: str | None = "2025",
    month: str | None = "1",
    ts: str = DEFAULT_TS,
    lake: Lake | None = None,
) -> DataFrame:
    """One stored month of the raw utility 2 queue-request table (both or neither of year, month)."""
    if (year is None) != (month is None):
        raise ValueError("give both year and month, or neither")
    lake = _lake(spark, lake)
    feed = UTILITY2.planned
    load_feed_raw(spark, lake, landing_dir, feed, ts)
    return raw_columns(lake.read_period(feed.utility, feed.raw_table, year, month))


def archive_old_periods(
    spark: SparkSession, landing_dir: str, keep_from: str = "2024-12", ts: str = DEFAULT_TS,
    lake: Lake | None = None,
) -> DataFrame:
    """Drops raw months older than ``keep_from`` from all six raw tables; reports what remains."""
    lake = _lake(spark, lake)
    for name in ("utility1", "utility2"):
        raw_ingest(spark, landing_dir, name, ts, lake)
    return archive_raw_months(spark, lake, keep_from)


def archive_raw_months(spark: SparkSession, lake: Lake, keep_from: str) -> DataFrame:
    """Removes stored months before ``keep_from`` ('YYYY-MM') and counts rows per remaining month."""
    keep_year, keep_month = (int(x) for x in keep_from.split("-"))
    frames = []
    for utility in (UTILITY1, UTILITY2):
        for feed in utility.feeds:
            if not lake.exists(utility.name, feed.raw_table):
                continue
            for year, month in lake.partitions(utility.name, feed.raw_table):
                if (int(year), int(month)) < (keep_year, keep_month):
                    lake.drop_period(utility.name, feed.raw_table, year, month)
            frames.append(
                lake.read(utility.name, feed.raw_table)
                .groupBy(specs.YEAR_COL, specs.MONTH_COL)
                .agg(F.count(F.lit(1)).alias("rows"))
                .select(F.lit(feed.raw_table).alias("table_name"), specs.YEAR_COL, specs.MONTH_COL, "rows")
            )
    return stack(frames)


def registry_load(spark: SparkSession, landing_dir: str, selected: list[str] | None = None,
                  lake: Lake | None = None) -> DataFrame:
    """Writes the registry table (replacing it whole) and returns the selected active utilities."""
    lake = _lake(spark, lake)
    jobs.load_registry(spark, lake, landing_dir)
    return jobs.select_utilities(lake.read("registry", REGISTRY_TABLE), selected)


# -- bronze ------------------------------------------------------------------------------


def load_feed_bronze(spark: SparkSession, lake: Lake, landing_dir: str, feed: FeedSpec, ts: str,
                     periods: list[str] | None = None) -> list[LoadReport]:
    """Loads a feed's bronze table month by month from its stamped landing rows."""
    landing = read_feed(spark, landing_dir, feed.name)
    reports = []
    try:
        for period in periods or feed_periods(landing):
            reports.append(jobs.load_bronze_batch(lake, feed, layers.raw_batch(landing, period, ts), period))
    finally:
        lake.flush_log(f"bronze {feed.name}")
    return reports


def _bronze(spark, landing_dir, feed, ts, lake) -> DataFrame:
    lake = _lake(spark, lake)
    load_feed_bronze(spark, lake, landing_dir, feed, ts)
    return lake.read(feed.utility, feed.bronze_table)


def bronze_utility1_circuits(spark: SparkSession, landing_dir: str, ts: str = DEFAULT_TS, lake: Lake | None = None) -> DataFrame:
    """Utility 1 segments renamed, exact repeats removed, one partition per month."""
    return raw_columns(_bronze(spark, landing_dir, UTILITY1.circuits, ts, lake))


def bronze_utility1_installed(spark: SparkSession, landing_dir: str, ts: str = DEFAULT_TS, lake: Lake | None = None) -> DataFrame:
    """Current utility 1 installed projects, one row per project id, upserted month by month."""
    return _bronze(spark, landing_dir, UTILITY1.installed, ts, lake)


def bronze_utility1_planned(spark: SparkSession, landing_dir: str, ts: str = DEFAULT_TS, lake: Lake | None = None) -> DataFrame:
    """Current utility 1 planned projects, one row per project id, upserted month by month."""
    return _bronze(spark, landing_dir, UTILITY1.planned, ts, lake)


def bronze_utility2_circuits(spark: SparkSession, landing_dir: str, ts: str = DEFAULT_TS, lake: Lake | None = None) -> DataFrame:
    """Current utility 2 circuits, one row per circuit id, with a typed refresh date."""
    return _bronze(spark, landing_dir, UTILITY2.circuits, ts, lake)


def bronze_utility2_installed(spark: SparkSession, landing_dir: str, ts: str = DEFAULT_TS, lake: Lake | None = None) -> DataFrame:
    """Current utility 2 installed resources, one row per resource id."""
    return _bronze(spark, landing_dir, UTILITY2.installed, ts, lake)


def bronze_utility2_planned(spark: SparkSession, landing_dir: str, ts: str = DEFAULT_TS, lake: Lake | None = None) -> DataFrame:
    """Current utility 2 queue requests, one row per request id."""
    return _bronze(spark, landing_dir, UTILITY2.planned, ts, lake)


def reload_period_upsert(
    spark: SparkSession, landing_dir: str, period: str = "2024-10", ts: str = DEFAULT_TS,
    ts2: str = RELOAD_TS, lake: Lake | None = None,
) -> DataFrame:
    """Bronze utility 1 installed after all months, then ``period`` loaded again (twice).

    Nothing checks recency: keys of the reloaded month take that month's row.
    The second reload changes nothing further.
    """
    lake = _lake(spark, lake)
    feed = UTILITY1.installed
    load_feed_bronze(spark, lake, landing_dir, feed, ts)
    for _ in range(2):
        load_feed_bronze(spark, lake, landing_dir, feed, ts2, periods=[period])
    return lake.read(feed.utility, feed.bronze_table)


# -- silver -----------------------------------------------------------------------------------


def silver_utility1_circuits(spark: SparkSession, landing_dir: str, ts: str = DEFAULT_TS, lake: Lake | None = None) -> DataFrame:
    """Utility 1 sections summarised month by month and upserted by section id."""
    lake = _lake(spark, lake)
    feed = UTILITY1.circuits
    landing = read_feed(spark, landing_dir, feed.name)
    for period in feed_periods(landing):
        segments = layers.bronze_batch(feed, layers.raw_batch(landing, period, ts))
        jobs.load_silver_segments(lake, UTILITY1, segments, ts)
    lake.flush_log("silver utility1 circuits")
    return lake.read("utility1", UTILITY1.silver_circuits_table)


def silver_utility1_circuits_all_months(
    spark: SparkSession, landing_dir: str, ts: str = DEFAULT_TS, lake: Lake | None = None
) -> DataFrame:
    """Utility 1 sections summarised over every stored bronze month at once, upserted by id."""
    lake = _lake(spark, lake)
    feed = UTILITY1.circuits
    load_feed_bronze(spark, lake, landing_dir, feed, ts)
    segments = lake.read("utility1", feed.bronze_table)
    jobs.load_silver_segments(lake, UTILITY1, segments, ts)
    lake.flush_log("silver utility1 circuits, all months")
    return lake.read("utility1", UTILITY1.silver_circuits_table)


def _silver(spark, landing_dir, utility: str, table: str, ts, lake) -> DataFrame:
    lake = _lake(spark, lake)
    jobs.build_silver_from_history(spark, lake, landing_dir, [utility], ts, tables=(table,))
    lake.flush_log(f"silver {utility} {table}")
    spec = UTILITIES[utility]
    return lake.read(utility, spec.silver_der_table if table == "der" else spec.silver_circuits_table)


def silver_utility1_der(spark: SparkSession, landing_dir: str, ts: str = DEFAULT_TS, lake: Lake | None = None) -> DataFrame:
    """Utility 1 projects classified by main technology, installed and planned stacked."""
    return _silver(spark, landing_dir, "utility1", "der", ts, lake)


def silver_utility2_circuits(spark: SparkSession, landing_dir: str, ts: str = DEFAULT_TS, lake: Lake | None = None) -> DataFrame:
    """Utility 2 circuits conformed to the shared circuit schema."""
    return _silver(spark, landing_dir, "utility2", "circuits", ts, lake)


def silver_utility2_der(spark: SparkSession, landing_dir: str, ts: str = DEFAULT_TS, lake: Lake | None = None) -> DataFrame:
    """Utility 2 installed resources and queue requests in one resource table."""
    return _silver(spark, landing_dir, "utility2", "der", ts, lake)


# -- gold and platinum ---------------------------------------------------------------------------


def build_marts_inputs(spark: SparkSession, landing_dir: str, selected, ts: str, lake: Lake,
                       tables: tuple[str, ...] = ("circuits", "der")) -> list[str]:
    """Registry plus each active utility's final silver tables, written from history."""
    jobs.load_registry(spark, lake, landing_dir)
    names = jobs.active_utilities(lake.read("registry", REGISTRY_TABLE), selected)
    jobs.build_silver_from_history(spark, lake, landing_dir, names, ts, tables)
    return names


def gold_network_details(spark: SparkSession, landing_dir: str, selected: list[str] | None = None,
                         ts: str = DEFAULT_TS, lake: Lake | None = None) -> DataFrame:
    """All selected utilities' circuits in one table, upserted by (utility, circuit)."""
    lake = _lake(spark, lake)
    names = build_marts_inputs(spark, landing_dir, selected, ts, lake, ("circuits",))
    jobs.refresh_gold_network(lake, names)
    lake.flush_log("gold network")
    return lake.read("gold", GOLD_NETWORK_TABLE)


def gold_der_details(spark: SparkSession, landing_dir: str, selected: list[str] | None = None,
                     ts: str = DEFAULT_TS, lake: Lake | None = None) -> DataFrame:
    """Resource count, charges and mean rating per utility, type and status."""
    lake = _lake(spark, lake)
    names = build_marts_inputs(spark, landing_dir, selected, ts, lake, ("der",))
    jobs.refresh_gold_der(lake, names, ts)
    lake.flush_log("gold der")
    return lake.read("gold", GOLD_DER_TABLE)


def platinum_publish(spark: SparkSession, landing_dir: str, selected: list[str] | None = None,
                     ts: str = DEFAULT_TS, lake: Lake | None = None) -> DataFrame:
    """Both gold tables copied whole into serving tables; returns the resource one.

    The utility selection is accepted for the marts and ignored by the copy.
    """
    lake = _lake(spark, lake)
    build_marts_inputs(spark, landing_dir, None, ts, lake)
    jobs.refresh_marts_run(spark, lake, landing_dir, None, ts)
    return lake.read("platinum", PLATINUM_TABLES[GOLD_DER_TABLE])


def refresh_utility(spark: SparkSession, landing_dir: str, utility: str = "utility1",
                    ts: str = DEFAULT_TS, lake: Lake | None = None) -> DataFrame:
    """Entry point: raw, bronze and silver for one utility, month by month; row count per table."""
    lake = _lake(spark, lake)
    spec = jobs.active_utility(read_feed(spark, landing_dir, jobs.REGISTRY_TABLE), utility)
    jobs.load_registry(spark, lake, landing_dir)
    for period in jobs.utility_periods(spark, landing_dir, spec):
        jobs.refresh_utility_period(spark, lake, landing_dir, utility, period, ts)
    return jobs.table_counts(spark, lake, [(utility, t) for t in jobs.utility_tables(spec)])


def refresh_marts(spark: SparkSession, landing_dir: str, selected: list[str] | None = None,
                  ts: str = DEFAULT_TS, lake: Lake | None = None) -> DataFrame:
    """Entry point: both gold tables for the active utilities, then platinum; row count per table."""
    lake = _lake(spark, lake)
    build_marts_inputs(spark, landing_dir, selected, ts, lake)
    jobs.refresh_marts_run(spark, lake, landing_dir, selected, ts)
    tables = [("gold", GOLD_NETWORK_TABLE), ("gold", GOLD_DER_TABLE)] + [
        ("platinum", PLATINUM_TABLES[t]) for t in (GOLD_NETWORK_TABLE, GOLD_DER_TABLE)
    ]
    return jobs.table_counts(spark, lake, tables)


def backfill_all_periods(spark: SparkSession, landing_dir: str, lake: Lake | None = None) -> DataFrame:
    """Every delivered month in order for all active utilities, marts after each; final gold resources."""
    lake = _lake(spark, lake)
    jobs.backfill(spark, lake, landing_dir, ts_for_period=lambda p: f"{p}-28 00:00:00")
    return lake.read("gold", GOLD_DER_TABLE)


def preview_rows(spark: SparkSession, landing_dir: str, n: int = 10, ts: str = DEFAULT_TS,
                 lake: Lake | None = None) -> DataFrame:
    """First ``n`` published circuits by utility and circuit id (NULLs first)."""
    gold = gold_network_details(spark, landing_dir, None, ts, lake)
    return gold.orderBy(F.col("utility_name").asc_nulls_first(), F.col("circuit_id").asc_nulls_first()).limit(n)


def restricted_gold_view(
    spark: SparkSession, landing_dir: str, utility: str = "utility1",
    columns: tuple[str, ...] = RESTRICTED_COLUMNS, ts: str = DEFAULT_TS, lake: Lake | None = None,
) -> DataFrame:
    """A view over gold circuits with one utility's rows and only the listed columns."""
    lake = _lake(spark, lake)
    gold_network_details(spark, landing_dir, None, ts, lake)
    return create_restricted_view(lake, utility, columns)


def create_restricted_view(lake: Lake, utility: str, columns, view: str | None = None) -> DataFrame:
    """Defines (not copies) a filtered, projected view of gold circuits and returns it."""
    allowed = set(lake.read("gold", GOLD_NETWORK_TABLE).columns)
    unknown = [c for c in columns if c not in allowed]
    if unknown or any(ch in utility for ch in "'\\"):
        raise ValueError(f"bad view request: columns {unknown}, utility {utility!r}")
    name = lake.name("gold", view or f"{GOLD_NETWORK_TABLE}_{utility}_restricted")
    cols = ", ".join(f"`{c}`" for c in columns)
    lake.spark.sql(
        f"CREATE OR REPLACE VIEW {name} AS SELECT {cols} FROM {lake.name('gold', GOLD_NETWORK_TABLE)} "
        f"WHERE utility_name = '{utility}'"
    )
    return lake.spark.table(name)
