"""Tables as they stood after every delivered month, from one pass over the landing history.

Each delivered row holds from its month until the next delivery of its key.
Spreading such intervals over the months gives every month's table without
recomputing it from the history up to that month.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridlake import schemas
from gridlake.functions import composite_circuit_id
from gridlake.operators.conform import conform_schema, stack
from gridlake.operators.dedup import dedup_rows, smallest_per_key
from gridlake.plans import analytics, jobs, layers
from gridlake.sources.landing import feed_periods, read_feed
from gridlake.specs import (
    DEFAULT_TS,
    PERIOD_COL,
    REGISTRY_TABLE,
    TS_COL,
    U1_CIRCUITS,
    U1_INSTALLED,
    U1_PLANNED,
    U2_CIRCUITS,
    U2_INSTALLED,
    U2_PLANNED,
    UTILITIES,
    UTILITY1,
    UTILITY2,
    FeedSpec,
)


def monthly_deliveries(spark: SparkSession, landing_dir: str, feed: FeedSpec) -> DataFrame:
    """The bronze row of each key (NULL is one) and delivered month of a keyed feed."""
    rows = layers.bronze_rows(feed, layers.raw_history(read_feed(spark, landing_dir, feed.name), DEFAULT_TS))
    return smallest_per_key(rows, [feed.bronze_key, PERIOD_COL])


def held_until(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Adds ``valid_until``, the month of the key's next row; NULL for its last."""
    return rows.withColumn("valid_until", F.lead(PERIOD_COL).over(Window.partitionBy(*keys).orderBy(PERIOD_COL)))


def resource_states(stacked: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The months in which each installed or planned row stands in the silver table.

    A planned row gives way for good once its key is delivered as installed.
    """
    since = F.min(F.when(F.col("__installed") == 1, F.col(PERIOD_COL))).over(Window.partitionBy(*keys))
    shown = (F.col("__installed") == 1) | F.col("__since").isNull() | (F.col(PERIOD_COL) < F.col("__since"))
    return held_until(stacked.withColumn("__since", since).where(shown).drop("__since", "__installed"), keys)


def after_each_month(states: DataFrame, periods: Sequence[str]) -> DataFrame:
    """One row per month in which a state holds, with that month as its delivery period."""
    holds = F.filter(
        F.array(*[F.lit(p) for p in periods]),
        lambda p: (p >= F.col(PERIOD_COL)) & (F.col("valid_until").isNull() | (p < F.col("valid_until"))),
    )
    return states.withColumn(PERIOD_COL, F.explode(holds)).drop("valid_until")


def project_states(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Utility 1's silver project rows with the months between which each holds."""
    feeds = [monthly_deliveries(spark, landing_dir, f) for f in (U1_INSTALLED, U1_PLANNED)]
    return resource_states(layers.u1_project_rows(*feeds, keep=(PERIOD_COL,)), ["project_id"])


def project_history(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Every past state of utility 1's projects, from queue to installation.

    A version starts in the month after which any value differs from the
    project's state before, and ends where the next one starts.
    """
    schema = schemas.ddl_schema(f"{PERIOD_COL} string, {schemas.SILVER_U1_DER_DDL}")
    states = conform_schema(project_states(spark, landing_dir), schema).drop(TS_COL)
    values = [c for c in states.columns if c not in ("project_id", PERIOD_COL)]
    w = Window.partitionBy("project_id").orderBy(PERIOD_COL)
    now = F.struct(*values)
    starts = states.withColumn("__same", now.eqNullSafe(F.lag(now).over(w))).where(~F.col("__same"))
    return starts.select(
        "project_id", F.col(PERIOD_COL).alias("valid_from"), F.lead(PERIOD_COL).over(w).alias("valid_to"), *values
    )


def monthly_silver(spark: SparkSession, landing_dir: str, periods: Sequence[str]) -> dict[str, dict[str, DataFrame]]:
    """Both utilities' silver circuits and resources after each of ``periods``."""
    segments = jobs.final_bronze(spark, landing_dir, U1_CIRCUITS, DEFAULT_TS)
    sections = layers.section_rows(layers.segment_groups(segments, by=(PERIOD_COL,)), by=(PERIOD_COL,))
    u2_feeds = [monthly_deliveries(spark, landing_dir, f) for f in (U2_INSTALLED, U2_PLANNED)]
    u2_rows = layers.u2_resource_rows(*u2_feeds, keep=(PERIOD_COL,))
    states = {
        "utility1": {
            "circuits": held_until(sections, ["circuit_id"]),
            "der": project_states(spark, landing_dir),
        },
        "utility2": {
            "circuits": held_until(monthly_deliveries(spark, landing_dir, U2_CIRCUITS), ["circuit_id"]),
            "der": resource_states(u2_rows, layers.U2_DER_KEYS),
        },
    }
    return {u: {t: after_each_month(df, periods) for t, df in tables.items()} for u, tables in states.items()}


def circuit_der_headroom_history(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Each circuit's headroom after every month since its first delivery, and the capacity added in it."""
    periods = sorted({p for u in (UTILITY1, UTILITY2) for p in jobs.utility_periods(spark, landing_dir, u)})
    rows = analytics.headroom(monthly_silver(spark, landing_dir, periods), (PERIOD_COL,))
    total = F.col("installed_kw") + F.col("queued_kw")
    before = F.lag(total).over(Window.partitionBy("utility_name", "circuit").orderBy(PERIOD_COL))
    return rows.withColumn("added_kw", F.round(total - before, 3))


def delivered_circuits(spark: SparkSession, landing_dir: str, utility: str) -> DataFrame:
    """The published circuit ids that each delivered month of a utility's circuit feed holds."""
    feed = read_feed(spark, landing_dir, UTILITIES[utility].circuits.name)
    if UTILITIES[utility].circuit_model == "segments":
        circuit_id = composite_circuit_id("Circuits_Phase3_CIRCUIT", "NYHCPV_csv_NSECTION")
    else:
        circuit_id = F.col(UTILITIES[utility].circuits.key)
    return dedup_rows(feed.select(circuit_id.alias("circuit_id"), PERIOD_COL))


def stale_gold_network_rows(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Published circuits that their utility's latest delivery no longer holds.

    Gold rows are never deleted.  ``missed_periods`` counts the deliveries
    since the last one with the circuit, to tell a pause from a retired one.
    """
    frames = []
    for name in jobs.active_utilities(read_feed(spark, landing_dir, REGISTRY_TABLE)):
        delivered = delivered_circuits(spark, landing_dir, name)
        periods = F.array(*[F.lit(p) for p in feed_periods(delivered)]).cast("array<string>")
        last = delivered.groupBy("circuit_id").agg(F.max(PERIOD_COL).alias("last_period"))
        missed = F.size(F.filter(periods, lambda p: p > F.col("last_period"))).cast("bigint")
        frames.append(last.select(F.lit(name).alias("utility_name"), "circuit_id", "last_period", missed.alias("missed_periods")))
    return stack(frames).where(F.col("missed_periods") > 0)


def queue_position_gaps(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Blank, non-numeric, repeated and missing queue positions per utility 2 circuit and month.

    Looks at the requests that a queue walk would meet after each month: those
    not yet installed, at a circuit delivered by then.
    """
    requests = monthly_deliveries(spark, landing_dir, U2_PLANNED).where(F.col(U2_PLANNED.bronze_key).isNotNull())
    periods = feed_periods(read_feed(spark, landing_dir, U2_PLANNED.name))
    waiting = after_each_month(held_until(requests, [U2_PLANNED.bronze_key]), periods).where(
        ~F.coalesce(F.col("der_status") == "Installed", F.lit(False))
    )
    position = F.trim("interconnection_queue_position")
    number = F.when(position.rlike(r"^[0-9]{1,18}\z"), position.try_cast("bigint"))
    kind = F.when(F.coalesce(position, F.lit("")) == "", "blank").when(number.isNull(), "non_numeric")
    place = [PERIOD_COL, "circuit_id"]
    counts = waiting.groupBy(
        PERIOD_COL, F.trim("der_interconnection_location").alias("circuit_id"), kind.alias("kind"), number.alias("number")
    ).agg(F.count(F.lit(1)).alias("n"))
    first = (
        read_feed(spark, landing_dir, U2_CIRCUITS.name)
        .groupBy(F.col(U2_CIRCUITS.key).alias("circuit_id")).agg(F.min(PERIOD_COL).alias("first_period"))
    )
    counts = counts.join(first, "circuit_id").where(F.col("first_period") <= F.col(PERIOD_COL))
    # NULL positions form a window of their own, so a number's next one is always a number.
    following = F.lead("number").over(Window.partitionBy(*place, F.col("kind")).orderBy("number"))

    def finding(holds, issue, low, high, n):
        return F.when(holds, F.struct(
            issue.alias("issue"), low.cast("bigint").alias("from_position"), high.cast("bigint").alias("to_position"),
            n.cast("bigint").alias("requests"),
        ))

    nothing, held = F.lit(None), F.col("number")
    findings = F.array_compact(F.array(
        finding(F.col("kind").isNotNull(), F.col("kind"), nothing, nothing, F.col("n")),
        finding(F.col("kind").isNull() & (F.col("n") > 1), F.lit("repeated"), held, held, F.col("n")),
        finding(F.col("following") > held + 1, F.lit("gap"), held + 1, F.col("following") - 1, F.lit(0)),
    ))
    return counts.withColumn("following", following).select(*place, F.inline(findings))
