"""Taking back a delivery that should not have been loaded.

``withdraw`` leaves every layer as if one utility's feeds had never held rows of
that month.  Raw tables keep every month, so they tell what each key's row was
without it.  From bronze on, only keys whose row came from the month change.  Each
step works from the tables as they are, so a stopped withdrawal is run again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlake.operators.upsert import null_safe_key_match
from gridlake.plans import history, jobs, layers, loads
from gridlake.sources.lake import Lake, LoadReport
from gridlake.specs import (
    DEFAULT_TS,
    GOLD_DER_TABLE,
    GOLD_NETWORK_TABLE,
    PERIOD_COL,
    TS_COL,
    UTILITIES,
    FeedSpec,
    UtilitySpec,
)


def _replace_state(lake: Lake, ns: str, table: str, rows: DataFrame, keys: list[str], among: DataFrame) -> LoadReport:
    """Upserts ``rows`` and removes the keys of ``among`` that they lack; rows stored as they are stay untouched."""
    gone = among.alias("s").join(rows.alias("n"), null_safe_key_match("s", "n", keys), "left_anti").select(*keys)
    return lake.upsert(ns, table, rows, keys, check_unique=False, unless_equal_but=[TS_COL], gone=gone)


def withdraw_from_bronze(lake: Lake, feed: FeedSpec, period: str) -> None:
    """Gives each key whose stored row came from ``period`` the row of its latest other delivery, or none."""
    ns, key = feed.utility, feed.bronze_key
    stored = lake.read(ns, feed.bronze_table)
    hit = stored.where(F.col(PERIOD_COL) == period).select(F.col(key).alias("__key"))
    if hit.isEmpty():
        return
    raw = lake.read(ns, feed.raw_table).where(F.col(PERIOD_COL) != period)
    others = raw.join(hit, raw[feed.key].eqNullSafe(hit["__key"]), "left_semi")
    _replace_state(lake, ns, feed.bronze_table, layers.bronze_state(feed, others), [key],
                   hit.withColumnRenamed("__key", key))


def withdraw_from_silver(lake: Lake, utility: UtilitySpec, ts: str) -> None:
    """Brings the silver tables in line with bronze."""
    ns, circuits = utility.name, utility.circuits
    rule = layers.CIRCUIT_MODELS[utility.circuit_model]
    if circuits.bronze_mode == "period":
        rows = rule(lake.read(ns, circuits.bronze_table), ts)
        lake.upsert(ns, utility.silver_circuits_table, rows, list(jobs.CIRCUIT_KEYS), check_unique=False,
                    unless_equal_but=[TS_COL], whole=True)
    else:
        jobs.update_silver(lake, utility, utility.silver_circuits_table, [circuits], jobs.CIRCUIT_KEYS, lambda c: rule(c, ts))
    jobs.load_silver_der(lake, utility, ts)


def withdraw_from_gold(lake: Lake, utility: UtilitySpec, ts: str) -> None:
    """Brings the utility's published rows in line with its silver circuits and its delivered resources."""
    ns = utility.name
    network = layers.gold_network_rows({ns: lake.read(ns, utility.silver_circuits_table)})
    resources = [lake.read(ns, f.raw_table) for f in (utility.installed, utility.planned)]
    summary = history.last_summaries(utility, *resources, ts)
    for table, rows, keys in (
        (GOLD_NETWORK_TABLE, network, jobs.GOLD_NETWORK_KEYS), (GOLD_DER_TABLE, summary, jobs.GOLD_DER_KEYS)
    ):
        _replace_state(lake, "gold", table, rows, keys, lake.read("gold", table).where(F.col("utility_name") == ns))


def withdraw(lake: Lake, utility_name: str, period: str, ts: str) -> None:
    """Leaves all tables as if ``utility_name`` had never delivered rows of ``period``.

    Withdrawing a month twice, or one that was never delivered, changes nothing.
    """
    utility, (year, month) = UTILITIES[utility_name], jobs.period_parts(period)
    loaded = lake.versions("gold").current(GOLD_DER_TABLE).period
    with jobs.utility_lock(lake, utility_name), lake.logged(f"withdraw {utility_name} {period}", loaded):
        for feed in utility.feeds:
            lake.drop_period(feed.utility, feed.raw_table, year, month)
            if feed.bronze_mode == "period":
                lake.drop_period(feed.utility, feed.bronze_table, year, month)
            else:
                withdraw_from_bronze(lake, feed, period)
        withdraw_from_silver(lake, utility, ts)
        withdraw_from_gold(lake, utility, ts)
        jobs.publish_platinum(lake)


def withdraw_period(
    spark: SparkSession, landing_dir: str, utility: str = "utility2", period: str = "2025-01", ts: str = DEFAULT_TS,
    lake: Lake | None = None,
) -> DataFrame:
    """Loads every delivered month, then takes back one month of one utility; returns the gold resources."""
    lake = lake or Lake.fresh(spark)
    loads.backfill_all_periods(spark, landing_dir, lake)
    withdraw(lake, utility, period, ts)
    return lake.read("gold", GOLD_DER_TABLE).drop(TS_COL)
