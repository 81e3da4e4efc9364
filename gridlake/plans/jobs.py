"""The pipeline's jobs: monthly loads that read and write lake tables.

``refresh_utility_period`` runs one utility's raw, bronze and silver loads for
one month, each stage only after the previous one succeeded.  ``refresh_marts``
rebuilds both gold tables for the selected utilities (side by side) and then
publishes the serving copies.  ``backfill`` runs both for every delivered
month in order and can resume after a stop.

``build_silver_from_history`` is the bulk alternative to replaying months one
by one: it computes each silver table's final state from the whole landing
history in one pass and writes it as a first load.
"""

from __future__ import annotations

import threading
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from dataclasses import dataclass, field
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlake import specs
from gridlake.operators.conform import stack
from gridlake.operators.quality import check_landing_schema
from gridlake.plans import layers
from gridlake.schemas import landing_schema
from gridlake.sources.lake import Lake, LoadReport
from gridlake.sources.landing import feed_periods, read_feed
from gridlake.specs import (
    GOLD_DER_TABLE,
    GOLD_NETWORK_TABLE,
    PLATINUM_TABLES,
    REGISTRY_TABLE,
    UTILITIES,
    UtilitySpec,
)

GOLD_NETWORK_KEYS = ["utility_name", "circuit_id"]
GOLD_DER_KEYS = ["utility_name", "der_type", "der_status"]
CIRCUIT_KEYS = ("circuit_id",)

_utility_locks: dict[tuple[str, str], threading.Lock] = {}
_locks_guard = threading.Lock()


class InactiveUtilityError(ValueError):
    """A refresh was asked for a utility that is unknown or not active."""


def utility_lock(lake: Lake, utility: str) -> threading.Lock:
    with _locks_guard:
        return _utility_locks.setdefault((lake.root, utility), threading.Lock())


def period_parts(period: str) -> tuple[str, str]:
    """('2025', '2') from '2025-02': year as text, month without leading zero."""
    year, month = period.split("-")
    return year, str(int(month))


# -- registry ------------------------------------------------------------------


def load_registry(spark: SparkSession, lake: Lake, landing_dir: str) -> LoadReport:
    """Writes the utility registry as a table, replacing any earlier copy whole."""
    return lake.publish("registry", REGISTRY_TABLE, read_feed(spark, landing_dir, REGISTRY_TABLE))


def select_utilities(registry: DataFrame, selected: list[str] | None = None) -> DataFrame:
    """Active registry rows, optionally only those named in ``selected`` (exact match)."""
    df = registry.where(F.col("active_status") == 1)
    if selected is not None:
        df = df.where(F.col("utility_name").isin(list(selected)))
    return df.select("id", "utility_name")


def active_utilities(registry: DataFrame, selected: list[str] | None = None) -> list[str]:
    """Names of the selected active utilities.  The registry is a small dimension table."""
    rows = select_utilities(registry, selected).orderBy("id").collect()
    return [r.utility_name for r in rows]


def active_utility(registry: DataFrame, name: str) -> UtilitySpec:
    """The feeds and tables of a utility; an error if it is unknown or inactive."""
    if name not in UTILITIES or name not in active_utilities(registry, [name]):
        raise InactiveUtilityError(f"{name} is not an active utility")
    return UTILITIES[name]


def _registry(spark: SparkSession, lake: Lake, landing_dir: str) -> DataFrame:
    if lake.exists("registry", REGISTRY_TABLE):
        return lake.read("registry", REGISTRY_TABLE)
    return read_feed(spark, landing_dir, REGISTRY_TABLE)


# -- one utility, one month ---------------------------------------------------------


def load_raw_feed(
    spark: SparkSession, lake: Lake, landing_dir: str, feed: specs.FeedSpec, period: str, ts: str
) -> LoadReport:
    """Lands one feed's month unchanged in its raw table, after checking its schema."""
    year, month = period_parts(period)
    landing = read_feed(spark, landing_dir, feed.name)
    check_landing_schema(landing, landing_schema(feed.name), feed.name)
    return lake.replace_period(feed.utility, feed.raw_table, layers.raw_batch(landing, period, ts), year, month)


def side_by_side(tasks) -> list:
    """Runs independent Spark jobs from driver threads so they share the cluster; returns results in order.

    The first failure is raised after all tasks have finished.
    """
    with ThreadPoolExecutor(max_workers=max(1, len(tasks))) as pool:
        futures = [pool.submit(copy_context().run, t) for t in tasks]
        return [f.result() for f in futures]


def load_raw(
    spark: SparkSession, lake: Lake, landing_dir: str, utility: UtilitySpec, period: str, ts: str
) -> list[LoadReport]:
    """Lands the utility's three feeds for one month, unchanged, in its raw tables (side by side)."""
    lake.database(utility.name)
    return side_by_side(
        [lambda f=feed: load_raw_feed(spark, lake, landing_dir, f, period, ts) for feed in utility.feeds]
    )


def load_bronze_batch(lake: Lake, feed: specs.FeedSpec, raw: DataFrame, period: str) -> LoadReport:
    """One month of a feed into bronze: a month partition of distinct rows, or a key upsert.

    The report counts the raw rows, those removed as repeats (``removed``) and
    dates that failed to convert.
    """
    batch = layers.bronze_batch(feed, raw)
    if feed.bronze_mode == "upsert":
        report = lake.upsert(feed.utility, feed.bronze_table, batch, [feed.bronze_key], check_unique=False)
    else:
        year, month = period_parts(period)
        report = lake.replace_period(feed.utility, feed.bronze_table, batch, year, month, validate=False)
    raw_rows = raw.count()
    report.metrics.update({"raw.rows": raw_rows, "removed": raw_rows - report.rows_in, **layers.failed_dates(feed, raw)})
    return report


def load_bronze(lake: Lake, utility: UtilitySpec, period: str) -> list[LoadReport]:
    """Bronze loads of one month from the raw tables, in turn; the first failure stops them."""
    year, month = period_parts(period)
    lake.database(utility.name)
    return [
        load_bronze_batch(lake, f, lake.read_period(utility.name, f.raw_table, year, month), period)
        for f in utility.feeds
    ]


def load_silver_segments(lake: Lake, utility: UtilitySpec, segments: DataFrame, ts: str) -> LoadReport:
    """Upserts circuit sections from a batch of bronze segments; counts ids dropped for a second colour."""
    circuits = layers.silver_u1_circuits(segments, ts)
    report = lake.upsert(utility.name, utility.silver_circuits_table, circuits, list(CIRCUIT_KEYS), check_unique=False)
    groups = segments.select(*layers.SEGMENT_GROUP).distinct().count()
    report.metrics["sections_dropped"] = groups - report.rows_in
    return report


def update_silver(
    lake: Lake, utility: UtilitySpec, table: str, feeds: list[specs.FeedSpec], keys: tuple[str, ...],
    build: Callable[..., DataFrame],
) -> LoadReport:
    """Brings a silver table up to date from the keys that changed in its bronze tables.

    Each silver version records the bronze versions it was made from.  The next
    load takes up everything since then, so a load that failed is made good by the
    next one.  Where these versions have no rows in common with the bronze tables of
    now, all silver rows are worked out.  Either way, rows that come out as they are
    stored stay untouched, and keys that bronze no longer holds are removed.  ``build``
    makes silver rows from rows of the bronze tables, in the order of ``feeds``.
    """
    ns, store = utility.name, lake.versions(utility.name)
    stored = store.current(table)
    sources = {f.bronze_table: store.current(f.bronze_table).number for f in feeds}
    bronze = [lake.read(ns, f.bronze_table) for f in feeds]
    since = stored.sources if stored else {}
    if not all(lake.shares_rows(ns, f.bronze_table, since.get(f.bronze_table)) for f in feeds):
        return lake.upsert(ns, table, build(*bronze), list(keys), check_unique=False, unless_equal_but=[specs.TS_COL],
                           whole=True, sources=sources)
    changes = [lake.changed_keys(ns, f.bronze_table, [f.bronze_key], since[f.bronze_table], [specs.TS_COL]) for f in feeds]
    schema = lake.read(ns, table).select(*keys).schema

    def silver_keys(rows: DataFrame) -> DataFrame:
        return rows.withColumns({k: F.lit(None).cast(schema[k].dataType) for k in keys if k not in rows.columns})

    changed = stack([silver_keys(c) for c in changes]).groupBy(*keys).agg(
        F.max(F.col("change") == "delete").alias("deleted")
    ).persist()
    wanted = changed.select(*(F.col(k).alias(f"__{k}") for k in keys))
    same = reduce(and_, (F.col(k).eqNullSafe(F.col(f"__{k}")) for k in keys))
    rows = build(*(silver_keys(b).join(wanted, same, "left_semi").select(*b.columns) for b in bronze))
    gone = None
    if not changed.where("deleted").isEmpty():
        gone = wanted.join(rows, same, "left_anti").select(*(F.col(f"__{k}").alias(k) for k in keys))
    try:
        return lake.upsert(ns, table, rows, list(keys), check_unique=False, unless_equal_but=[specs.TS_COL],
                           gone=gone, sources=sources)
    finally:
        changed.unpersist()


def load_silver_der(lake: Lake, utility: UtilitySpec, ts: str) -> LoadReport:
    """Updates a utility's silver resources from its bronze tables."""
    model = layers.RESOURCE_MODELS[utility.resource_model]
    failures: dict[str, int] = {}

    def build(installed: DataFrame, planned: DataFrame) -> DataFrame:
        failures.update(model.failures(installed, planned))
        return model.rows(installed, planned, ts)

    report = update_silver(lake, utility, utility.silver_der_table, [utility.installed, utility.planned], model.keys, build)
    report.metrics.update(failures)
    return report


def load_silver(lake: Lake, utility: UtilitySpec, period: str, ts: str) -> list[LoadReport]:
    """Silver circuits, then silver resources, updated from the utility's bronze tables."""
    ns = utility.name
    if utility.circuits.bronze_mode == "period":
        segments = lake.read_period(ns, utility.circuits.bronze_table, *period_parts(period))
        circuits = load_silver_segments(lake, utility, segments, ts)
    else:
        rule = layers.CIRCUIT_MODELS[utility.circuit_model]
        circuits = update_silver(
            lake, utility, utility.silver_circuits_table, [utility.circuits], CIRCUIT_KEYS, lambda rows: rule(rows, ts)
        )
    return [circuits, load_silver_der(lake, utility, ts)]


def refresh_utility_period(
    spark: SparkSession, lake: Lake, landing_dir: str, utility_name: str, period: str, ts: str
) -> list[LoadReport]:
    """Raw, then bronze, then silver for one utility and month.

    An unknown or inactive utility fails before anything is written.  A stage
    that fails stops the run; rerunning the month repeats every stage and
    leaves the same tables as one clean run, as each stage is idempotent.
    Runs for the same utility and lake wait for each other.
    """
    utility = active_utility(_registry(spark, lake, landing_dir), utility_name)
    with utility_lock(lake, utility_name), lake.logged(f"refresh_utility {utility_name} {period}", period):
        reports = load_raw(spark, lake, landing_dir, utility, period, ts)
        reports += load_bronze(lake, utility, period)
        reports += load_silver(lake, utility, period, ts)
    return reports


def utility_periods(spark: SparkSession, landing_dir: str, utility: UtilitySpec) -> list[str]:
    frames = [read_feed(spark, landing_dir, f.name).select(specs.PERIOD_COL) for f in utility.feeds]
    return feed_periods(frames[0].union(frames[1]).union(frames[2]))


def utility_tables(utility: UtilitySpec) -> list[str]:
    return (
        [f.raw_table for f in utility.feeds]
        + [f.bronze_table for f in utility.feeds]
        + [utility.silver_circuits_table, utility.silver_der_table]
    )


def table_counts(spark: SparkSession, lake: Lake, namespace_tables: list[tuple[str, str]]) -> DataFrame:
    """One row per table with its row count."""
    rows = [(t, lake.read(ns, t).count()) for ns, t in namespace_tables]
    return spark.createDataFrame(rows, "table_name string, rows bigint")


# -- marts ---------------------------------------------------------------------------


def refresh_gold_network(lake: Lake, utilities: list[str]) -> LoadReport:
    """Stacks the utilities' silver circuits and upserts them by (utility, circuit)."""
    silver = {u: lake.read(u, UTILITIES[u].silver_circuits_table) for u in utilities}
    return lake.upsert("gold", GOLD_NETWORK_TABLE, layers.gold_network_rows(silver), GOLD_NETWORK_KEYS, check_unique=False)


def refresh_gold_der(lake: Lake, utilities: list[str], ts: str) -> LoadReport:
    """Summarises each utility's silver resources and upserts by (utility, type, status)."""
    summaries = [layers.der_summary(u, lake.read(u, UTILITIES[u].silver_der_table)) for u in utilities]
    report = lake.upsert("gold", GOLD_DER_TABLE, layers.gold_der_rows(summaries, ts), GOLD_DER_KEYS, check_unique=False)
    report.metrics["groups"] = report.rows_in
    return report


def publish_platinum(lake: Lake) -> list[LoadReport]:
    """Copies both gold tables whole into their serving tables."""
    return [lake.publish("platinum", PLATINUM_TABLES[t], lake.read("gold", t)) for t in PLATINUM_TABLES]


@dataclass
class MartsRun:
    utilities: list[str]
    reports: list[LoadReport] = field(default_factory=list)


def refresh_marts_run(
    spark: SparkSession, lake: Lake, landing_dir: str, selected: list[str] | None, ts: str, period: str | None = None
) -> MartsRun:
    """Both gold tables for the selected active utilities, side by side; then platinum.

    Platinum is published only after both gold loads succeeded.  ``period`` is the month
    just loaded, if any; the tables' versions carry it.
    """
    utilities = active_utilities(_registry(spark, lake, landing_dir), selected)
    run = MartsRun(utilities)
    with lake.logged("refresh_marts", period):
        lake.database("gold")
        run.reports += side_by_side([
            lambda: refresh_gold_network(lake, utilities),
            lambda: refresh_gold_der(lake, utilities, ts),
        ])
        run.reports += publish_platinum(lake)
    return run


# -- bulk loads from history -------------------------------------------------------


def delivered(spark: SparkSession, landing_dir: str, feed: specs.FeedSpec, as_of: str | None = None) -> DataFrame:
    """A feed's landing rows of all months, or of those up to ``as_of``."""
    landing = read_feed(spark, landing_dir, feed.name)
    return landing if as_of is None else landing.where(F.col(specs.PERIOD_COL) <= F.lit(as_of))


def final_bronze(
    spark: SparkSession, landing_dir: str, feed: specs.FeedSpec, ts: str, as_of: str | None = None
) -> DataFrame:
    """A feed's bronze table after all delivered months (or those up to ``as_of``), in one pass."""
    return layers.landing_to_bronze_state(feed, delivered(spark, landing_dir, feed, as_of), ts)


def final_silver(
    spark: SparkSession, landing_dir: str, utility: UtilitySpec, ts: str, as_of: str | None = None,
    tables: tuple[str, ...] = ("circuits", "der"),
) -> dict[str, DataFrame]:
    """A utility's silver circuits and resources after all delivered months (or up to ``as_of``).

    Only the ``tables`` asked for are planned.
    """
    out = {}
    if "der" in tables:
        installed = final_bronze(spark, landing_dir, utility.installed, ts, as_of)
        planned = final_bronze(spark, landing_dir, utility.planned, ts, as_of)
        out["der"] = layers.resource_model(utility.name).rows(installed, planned, ts)
    if "circuits" in tables:
        if utility.circuits.bronze_mode == "period":
            landing = delivered(spark, landing_dir, utility.circuits, as_of)
            circuits = layers.distinct_segments(utility.circuits, layers.raw_history(landing, ts))
        else:
            circuits = final_bronze(spark, landing_dir, utility.circuits, ts, as_of)
        out["circuits"] = layers.CIRCUIT_MODELS[utility.circuit_model](circuits, ts)
    return out


def build_silver_from_history(
    spark: SparkSession, lake: Lake, landing_dir: str, utilities: list[str], ts: str,
    tables: tuple[str, ...] = ("circuits", "der"),
) -> list[LoadReport]:
    """Writes each utility's final silver tables (``circuits``, ``der``) straight from its landing history.

    Keys are unique by construction (one row per key is kept), so the
    duplicate check of a monthly load is skipped.  The tables are written
    side by side.
    """
    tasks = []
    for name in utilities:
        utility = UTILITIES[name]
        lake.database(name)
        silver = final_silver(spark, landing_dir, utility, ts, tables=tables)
        der_keys = list(layers.resource_model(name).keys)
        if "circuits" in tables:
            tasks.append(lambda n=name, u=utility, df=silver["circuits"]: lake.upsert(
                n, u.silver_circuits_table, df, list(CIRCUIT_KEYS), check_unique=False))
        if "der" in tables:
            tasks.append(lambda n=name, u=utility, df=silver["der"], k=der_keys: lake.upsert(
                n, u.silver_der_table, df, k, check_unique=False))
    return side_by_side(tasks)


def final_gold_network(spark: SparkSession, landing_dir: str, ts: str, selected: list[str] | None = None) -> DataFrame:
    """Gold circuit rows for the selected active utilities, computed without writing."""
    names = active_utilities(read_feed(spark, landing_dir, REGISTRY_TABLE), selected)
    return layers.gold_network_rows(
        {u: final_silver(spark, landing_dir, UTILITIES[u], ts, tables=("circuits",))["circuits"] for u in names}
    )


def final_gold_der(spark: SparkSession, landing_dir: str, ts: str, selected: list[str] | None = None) -> DataFrame:
    """Gold resource summary for the selected active utilities, computed without writing."""
    names = active_utilities(read_feed(spark, landing_dir, REGISTRY_TABLE), selected)
    summaries = [
        layers.der_summary(u, final_silver(spark, landing_dir, UTILITIES[u], ts, tables=("der",))["der"]) for u in names
    ]
    return layers.gold_der_rows(summaries, ts)


# -- backfill --------------------------------------------------------------------------


def backfill(
    spark: SparkSession,
    lake: Lake,
    landing_dir: str,
    ts_for_period=lambda period: specs.DEFAULT_TS,
    selected: list[str] | None = None,
) -> list[str]:
    """Loads every delivered month in order: the active utilities side by side, then the marts.

    Progress is recorded in a ``backfill_progress`` table after each month, so
    a rerun resumes at the first month not yet finished.  Returns the months
    loaded by this call.
    """
    load_registry(spark, lake, landing_dir)
    registry = lake.read("registry", REGISTRY_TABLE)
    names = active_utilities(registry, selected)
    periods = sorted(set().union(*[utility_periods(spark, landing_dir, UTILITIES[u]) for u in names]))
    done: set[str] = set()
    if lake.exists("registry", "backfill_progress"):
        done = {r[0] for r in lake.read("registry", "backfill_progress").collect()}
    loaded = []
    for period in periods:
        if period in done:
            continue
        ts = ts_for_period(period)
        side_by_side([
            lambda n=name: refresh_utility_period(spark, lake, landing_dir, n, period, ts) for name in names
        ])
        refresh_marts_run(spark, lake, landing_dir, names, ts, period)
        progress = spark.createDataFrame([(period,)], "period string")
        lake.upsert("registry", "backfill_progress", progress, ["period"])
        loaded.append(period)
    return loaded
