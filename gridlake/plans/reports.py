"""Load checks and data-quality reports over the landing feeds and the layer tables.

Every report is one Spark plan over whole tables: aggregates run partially on
the map side before their shuffle, and the only rows that reach the driver
are scalars or catalog metadata.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridlake.functions import composite_circuit_id, is_plain_decimal, is_slash_date_prefix, parse_decimal
from gridlake.operators.candidate_keys import candidate_keys
from gridlake.operators.conform import rename_columns, stack
from gridlake.operators.dedup import current_state, dedup_rows
from gridlake.operators.drift import column_drift
from gridlake.operators.quality import distinct_row_count, feed_key_stats, schema_report
from gridlake.plans import jobs, layers, loads
from gridlake.schemas import landing_schema
from gridlake.sources.lake import Lake
from gridlake.sources.landing import read_feed
from gridlake.specs import DEFAULT_TS, FEEDS, KEYED_FEEDS, PERIOD_COL, RECEIVED_COL, UTILITY1, FeedSpec

REFERENCE_TIME = "2025-03-01 00:00:00"


def _u1_segments(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Utility 1 segments renamed, with exact repeats removed per delivered month."""
    landing = read_feed(spark, landing_dir, UTILITY1.circuits.name)
    return dedup_rows(rename_columns(landing, UTILITY1.circuits.renames))


def row_counts(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Per feed and delivered month: rows, distinct rows, distinct keys and NULL keys."""
    frames = []
    for feed in FEEDS:
        df = read_feed(spark, landing_dir, feed.name)
        stats = feed_key_stats(df, feed.key, [PERIOD_COL])
        frames.append(stats.select(F.lit(feed.name).alias("table_name"), PERIOD_COL,
                                   "rows", "distinct_rows", "distinct_keys", "null_keys"))
    return stack(frames)


def duplicate_key_report(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Utility 1 section ids claimed by more than one segment group in a month."""
    groups = _u1_segments(spark, landing_dir).select(PERIOD_COL, *layers.SEGMENT_GROUP).distinct()
    ids = groups.select(
        PERIOD_COL, composite_circuit_id("circuits_phase3_circuit", "nyhcpv_csv_nsection").alias("circuit_id")
    )
    return (
        ids.groupBy(PERIOD_COL, "circuit_id")
        .agg(F.count(F.lit(1)).alias("n_groups"))
        .where(F.col("n_groups") > 1)
        .orderBy(PERIOD_COL, "circuit_id")
    )


def column_mismatch_report(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Utility 1 segments whose circuit id is greater than their feeder id."""
    segments = _u1_segments(spark, landing_dir)
    return segments.where(F.col("circuits_phase3_circuit") > F.col("nyhcpv_csv_ffeeder")).select(
        "circuits_phase3_circuit", "nyhcpv_csv_ffeeder", PERIOD_COL
    )


CONVERSION_CHECKS = {
    "utility_1_install_der": (
        ("NamePlateRating", "number"),
        ("TotalChargesCESIR", "number"),
        ("TotalChargesConstruction", "number"),
        ("CESIR_EST", "number"),
        ("SystemUpgrade_EST", "number"),
    ),
    "utility_1_planned_der": (("NamePlateRating", "number"),),
    "utility_2_circuits": (("hca_refresh_date", "date"),),
}


def conversion_failures(df: DataFrame, table_name: str, checks) -> DataFrame:
    """Per checked column: non-NULL values and those failing to convert, in one scan."""
    aggs = []
    for column, kind in checks:
        ok = is_plain_decimal(column) if kind == "number" else is_slash_date_prefix(column)
        aggs += [
            F.count(column).alias(f"{column}__n"),
            F.count_if(F.col(column).isNotNull() & ~F.coalesce(ok, F.lit(False))).alias(f"{column}__f"),
        ]
    one = df.agg(*aggs)
    pairs = [
        F.struct(F.lit(c).alias("column_name"), F.col(f"{c}__n").alias("non_null"), F.col(f"{c}__f").alias("failed"))
        for c, _ in checks
    ]
    return one.select(F.inline(F.array(*pairs))).select(F.lit(table_name).alias("table_name"), "*")


def conversion_failure_report(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Delivered text values that would silently become NULL when typed."""
    return stack(
        [conversion_failures(read_feed(spark, landing_dir, t), t, checks) for t, checks in CONVERSION_CHECKS.items()]
    )


def segment_group_summary(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Utility 1 segments per month, circuit, section and colour, before any group is dropped."""
    groups = layers.segment_groups(_u1_segments(spark, landing_dir), by=(PERIOD_COL,))
    return groups.select(
        PERIOD_COL,
        F.col("circuits_phase3_circuit").alias("circuit"),
        F.col("nyhcpv_csv_nsection").alias("section"),
        F.col("nyhcpv_csv_nmapcolor").alias("color"),
        "feeder_voltage", "feeder_max_hc", "feeder_min_hc", "hca_refresh_date", "shape_length", "n_segments",
    )


def late_rows(df: DataFrame) -> DataFrame:
    """Per delivered month with a next month: rows, rows received after the next month began, last receipt.

    The per-month cutoffs form a table of one row per delivered month, so it
    is broadcast to the rows.
    """
    firsts = df.groupBy(PERIOD_COL).agg(F.min(RECEIVED_COL).alias("first_received"))
    cutoffs = firsts.select(
        PERIOD_COL, F.lead("first_received").over(Window.orderBy(PERIOD_COL)).alias("cutoff")
    ).where(F.col("cutoff").isNotNull())
    return (
        df.select(PERIOD_COL, RECEIVED_COL)
        .join(F.broadcast(cutoffs), PERIOD_COL)
        .groupBy(PERIOD_COL)
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(F.col(RECEIVED_COL) > F.col("cutoff")).alias("late_rows"),
            F.max(RECEIVED_COL).alias("last_received_at"),
        )
    )


def late_delivery_report(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Rows of each month that arrived after the next month's delivery had started."""
    frames = []
    for feed in FEEDS:
        stats = late_rows(read_feed(spark, landing_dir, feed.name))
        frames.append(stats.select(F.lit(feed.name).alias("table_name"), PERIOD_COL, "rows", "late_rows", "last_received_at"))
    return stack(frames)


def batch_duplicate_keys(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Keys (NULL included) occurring twice or more in one delivered month: exact repeats or conflicts."""
    frames = []
    for feed in KEYED_FEEDS:
        df = read_feed(spark, landing_dir, feed.name)
        stats = (
            df.groupBy(PERIOD_COL, feed.key)
            .agg(F.count(F.lit(1)).alias("rows"), distinct_row_count(df.columns).alias("distinct_rows"))
            .where(F.col("rows") >= 2)
        )
        frames.append(stats.select(F.lit(feed.name).alias("table_name"), PERIOD_COL,
                                   F.col(feed.key).cast("string").alias("key_text"), "rows", "distinct_rows"))
    return stack(frames)


def landing_schema_check(spark: SparkSession, delivered: DataFrame, feed_name: str = "utility_2_planned_der") -> DataFrame:
    """Every difference between a delivered feed's schema and its declaration (metadata only)."""
    return schema_report(spark, delivered.schema, landing_schema(feed_name))


def segment_state(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Per-month utility 1 section rows, before upsert: one row per section id and month."""
    return layers.section_rows(layers.segment_groups(_u1_segments(spark, landing_dir), by=(PERIOD_COL,)), by=(PERIOD_COL,))


def section_colour_changes(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Sections whose map colour differs between consecutive months in which they appear."""
    rows = segment_state(spark, landing_dir).select("circuit_id", PERIOD_COL, "color")
    w = Window.partitionBy("circuit_id").orderBy(PERIOD_COL)
    paired = rows.select(
        "circuit_id",
        F.lag(PERIOD_COL).over(w).alias("from_period"),
        F.col(PERIOD_COL).alias("to_period"),
        F.lag("color").over(w).alias("from_color"),
        F.col("color").alias("to_color"),
    )
    return paired.where(F.col("from_period").isNotNull() & ~F.col("from_color").eqNullSafe(F.col("to_color")))


def layer_reconciliation(spark: SparkSession, landing_dir: str, ts: str = DEFAULT_TS, lake: Lake | None = None) -> DataFrame:
    """Row counts of utility 1's feeds in landing, raw, bronze and silver after a full load."""
    lake = lake if lake is not None else Lake.fresh(spark)
    loads.refresh_utility(spark, landing_dir, "utility1", ts, lake)
    silver_der = lake.read("utility1", UTILITY1.silver_der_table).count()
    rows = []
    for feed in UTILITY1.feeds:
        silver = lake.read("utility1", UTILITY1.silver_circuits_table).count() if feed.kind == "circuits" else silver_der
        rows.append((
            feed.kind,
            read_feed(spark, landing_dir, feed.name).count(),
            lake.read("utility1", feed.raw_table).count(),
            lake.read("utility1", feed.bronze_table).count(),
            silver,
        ))
    return spark.createDataFrame(rows, "feed string, landing_rows bigint, raw_rows bigint, bronze_rows bigint, silver_rows bigint")


def installed_planned_overlap(spark: SparkSession, landing_dir: str, ts: str = DEFAULT_TS) -> DataFrame:
    """Utility 1 projects current in both installed and planned bronze tables."""
    inst = jobs.final_bronze(spark, landing_dir, UTILITY1.installed, ts)
    plan = jobs.final_bronze(spark, landing_dir, UTILITY1.planned, ts)
    return (
        inst.where(F.col("project_id").isNotNull())
        .select("project_id", F.col(PERIOD_COL).alias("installed_period"))
        .join(plan.select("project_id", F.col(PERIOD_COL).alias("planned_period"),
                          F.col("project_status").alias("planned_status")), "project_id")
    )


def stale_hosting_analysis(spark: SparkSession, landing_dir: str, max_age_days: int = 365,
                           reference_time: str = REFERENCE_TIME, ts: str = DEFAULT_TS) -> DataFrame:
    """Published circuits whose hosting-capacity analysis is older than ``max_age_days``."""
    gold = jobs.final_gold_network(spark, landing_dir, ts)
    ref = F.lit(reference_time).cast("timestamp_ntz")
    aged = gold.where(F.col("hca_refresh_date").isNotNull()).select(
        "utility_name", "circuit_id", "hca_refresh_date",
        F.timestamp_diff("DAY", F.col("hca_refresh_date"), ref).cast("int").alias("age_days"),
    )
    return aged.where(F.col("age_days") > max_age_days)


def state_as_of_period(spark: SparkSession, landing_dir: str, as_of: str = "2024-12") -> DataFrame:
    """Utility 1 planned projects' current-state table as it stood after ``as_of``."""
    feed = UTILITY1.planned
    landing = read_feed(spark, landing_dir, feed.name).where(F.col(PERIOD_COL) <= F.lit(as_of))
    return current_state(rename_columns(landing, feed.renames), [feed.bronze_key])


def approx_distinct_keys(spark: SparkSession, landing_dir: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct non-NULL keys per feed and month."""
    frames = []
    for feed in FEEDS:
        df = read_feed(spark, landing_dir, feed.name)
        frames.append(
            df.groupBy(PERIOD_COL)
            .agg(F.approx_count_distinct(feed.key, rsd).cast("double").alias("est_keys"))
            .select(F.lit(feed.name).alias("table_name"), PERIOD_COL, "est_keys")
        )
    return stack(frames)


def candidate_key_search(
    spark: SparkSession, landing_dir: str, min_percent: float = 95, max_columns: int = 3
) -> DataFrame:
    """Per feed, the smallest sets of columns that identify a delivered row, to choose keys from.

    ``min_percent`` below 100 allows for faulty deliveries.  The time of receipt is left out.
    """
    def search(feed: FeedSpec) -> list[tuple]:
        keys, total = candidate_keys(read_feed(spark, landing_dir, feed.name).drop(RECEIVED_COL), min_percent, max_columns)
        return [(feed.name, ",".join(columns), n, total) for columns, n in keys.items()]

    found = sum(jobs.side_by_side([lambda f=feed: search(f) for feed in FEEDS]), [])
    return spark.createDataFrame(found, "table_name string, column_set string, distinct_values bigint, distinct_rows bigint")


def delivery_drift_report(spark: SparkSession, landing_dir: str) -> DataFrame:
    """How far each delivered column's values shifted since the month before, for every feed.

    A changed unit, code or default shows as a drift close to 1 before the
    month is published.  Numbers that arrive as text count as numbers, or as
    NULL where they fail to convert.  Delivering every row twice changes nothing.
    """
    reports = []
    for feed in FEEDS:
        numbers = [c for c, kind in CONVERSION_CHECKS.get(feed.name, ()) if kind == "number"]
        rows = read_feed(spark, landing_dir, feed.name).drop(RECEIVED_COL).withColumns({c: parse_decimal(c) for c in numbers})
        reports.append(column_drift(rows, PERIOD_COL).select(F.lit(feed.name).alias("table_name"), "*"))
    return stack(reports)
