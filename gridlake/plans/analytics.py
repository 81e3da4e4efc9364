"""Analyses of the resource and circuit history across deliveries.

They read the landing history (or the current silver and gold state derived
from it) and answer questions the layer tables alone do not: how resources
change between deliveries, how queues convert into installations, and how
much hosting capacity is left per circuit.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridlake.functions import circuit_reference, exact_sum, exact_avg, first_nonzero_label, parse_decimal, period_index
from gridlake.operators.conform import rename_columns, stack
from gridlake.operators.dedup import first_per_key, smallest_per_key
from gridlake.plans import jobs
from gridlake.sources.landing import read_feed
from gridlake.specs import (
    DEFAULT_TS,
    PERIOD_COL,
    RESOURCE_FEEDS,
    TECHNOLOGY_COLUMNS,
    U1_INSTALLED,
    U1_PLANNED,
    U2_CIRCUITS,
    U2_INSTALLED,
    U2_PLANNED,
    UTILITY1,
    UTILITY2,
    FeedSpec,
)

LARGE_RATING = 1e15  # ratings from here on are summed as doubles


def _keyed_deliveries(df: DataFrame, key: str) -> DataFrame:
    """One row per non-NULL key and delivered month: the smallest by the other columns."""
    return smallest_per_key(df.where(F.col(key).isNotNull()), [key, PERIOD_COL])


def der_monthly_additions(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Per resource feed and month: keys delivered for the first time and keys delivered again."""
    frames = []
    for feed in RESOURCE_FEEDS:
        keys = read_feed(spark, landing_dir, feed.name).where(F.col(feed.key).isNotNull()).select(feed.key, PERIOD_COL).distinct()
        first = F.min(PERIOD_COL).over(Window.partitionBy(feed.key))
        flagged = keys.withColumn("is_new", F.col(PERIOD_COL) == first)
        frames.append(
            flagged.groupBy(PERIOD_COL)
            .agg(F.count_if("is_new").alias("new_keys"), F.count_if(~F.col("is_new")).alias("repeat_keys"))
            .select(F.lit(feed.name).alias("table_name"), PERIOD_COL, "new_keys", "repeat_keys")
        )
    return stack(frames)


def project_status_transitions(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Counts of status changes between consecutive deliveries of planned projects and requests."""
    frames = []
    for utility, feed, status in (("utility1", U1_PLANNED, "ProjectStatus"), ("utility2", U2_PLANNED, "DER_STATUS")):
        rows = _keyed_deliveries(read_feed(spark, landing_dir, feed.name), feed.key)
        w = Window.partitionBy(feed.key).orderBy(PERIOD_COL)
        pairs = rows.select(
            F.lag(status).over(w).alias("from_status"),
            F.col(status).alias("to_status"),
            F.lag(PERIOD_COL).over(w).alias("prev_period"),
        ).where(F.col("prev_period").isNotNull() & ~F.col("from_status").eqNullSafe(F.col("to_status")))
        frames.append(
            pairs.groupBy("from_status", "to_status")
            .agg(F.count(F.lit(1)).alias("n"))
            .select(F.lit(utility).alias("utility_name"), "from_status", "to_status", "n")
        )
    return stack(frames)


def planned_to_installed_conversion(spark: SparkSession, landing_dir: str) -> DataFrame:
    """By month first planned: planned projects, those later installed, mean months to installation."""
    planned = (
        read_feed(spark, landing_dir, U1_PLANNED.name)
        .where(F.col("ProjectID").isNotNull())
        .groupBy("ProjectID")
        .agg(F.min(PERIOD_COL).alias("first_planned"))
    )
    installed = (
        read_feed(spark, landing_dir, U1_INSTALLED.name)
        .where(F.col("ProjectID").isNotNull())
        .select("ProjectID", F.col(PERIOD_COL).alias("installed_period"))
        .distinct()
    )
    converted = (
        planned.join(installed, "ProjectID")
        .where(F.col("installed_period") >= F.col("first_planned"))
        .groupBy("ProjectID")
        .agg(F.min("installed_period").alias("installed_period"))
    )
    per_project = planned.join(converted, "ProjectID", "left").withColumn(
        "months", period_index("installed_period") - period_index("first_planned")
    )
    return per_project.groupBy("first_planned").agg(
        F.count(F.lit(1)).alias("planned_projects"),
        F.count("installed_period").alias("converted"),
        F.avg("months").alias("mean_months"),
    )


def delivery_change_report(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Per month: utility 2 resources that are new, changed or unchanged, and those not re-delivered."""
    df = _keyed_deliveries(read_feed(spark, landing_dir, U2_INSTALLED.name), "DER_ID")
    compared = [c for c in df.columns if c not in ("DER_ID", PERIOD_COL, "received_at")]
    w = Window.partitionBy("DER_ID").orderBy(PERIOD_COL)
    same = F.lit(True)
    for c in compared:
        same = same & F.col(c).eqNullSafe(F.lag(c).over(w))
    classified = df.select(
        PERIOD_COL,
        F.when(F.lag(PERIOD_COL).over(w).isNull(), "new").when(same, "unchanged").otherwise("changed").alias("kind"),
    )
    per_period = classified.groupBy(PERIOD_COL).agg(
        F.count_if(F.col("kind") == "new").alias("new_keys"),
        F.count_if(F.col("kind") == "changed").alias("changed_keys"),
        F.count_if(F.col("kind") == "unchanged").alias("unchanged_keys"),
    )
    # Ids delivered before a month = new ids of all earlier months (one row per month here).
    earlier = F.coalesce(
        F.sum("new_keys").over(Window.orderBy(PERIOD_COL).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
    )
    return per_period.select(
        PERIOD_COL, "new_keys", "changed_keys", "unchanged_keys",
        (earlier - F.col("changed_keys") - F.col("unchanged_keys")).cast("bigint").alias("not_redelivered"),
    )


def cumulative_installed_capacity(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Per utility and month: installed resources reported so far and their current total rating.

    Each key's rating is turned into changes (its first value, then the
    difference to its previous delivery), which are summed per month and
    accumulated over months.  Work grows with the rows, not with keys × months.
    Sums use exact decimals so that adding and removing a value cancels exactly;
    ratings too large for them are summed apart.
    """
    frames = []
    for utility, feed, rating in (
        ("utility1", U1_INSTALLED, parse_decimal("NamePlateRating")),
        ("utility2", U2_INSTALLED, F.col("DER_NAMEPLATE_RATING")),
    ):
        rows = _keyed_deliveries(read_feed(spark, landing_dir, feed.name), feed.key).select(
            feed.key, PERIOD_COL, rating.alias("rating")
        )
        exact = F.when(F.abs("rating") < LARGE_RATING, F.col("rating")).cast("decimal(38,10)")
        rows = rows.withColumns({"exact": exact, "large": F.when(F.abs("rating") >= LARGE_RATING, F.col("rating"))})
        w = Window.partitionBy(feed.key).orderBy(PERIOD_COL)
        prev = F.lag("rating").over(w)
        first = F.lag(PERIOD_COL).over(w).isNull()

        def change(c: str) -> Column:
            return F.coalesce(F.col(c), F.lit(0)) - F.coalesce(F.lag(c).over(w), F.lit(0))

        changes = rows.select(
            PERIOD_COL,
            F.when(first, 1).otherwise(0).alias("d_keys"),
            change("exact").alias("d_kw"),
            change("large").alias("d_large"),
            (F.when(F.col("rating").isNotNull(), 1).otherwise(0) - F.when(first | prev.isNull(), 0).otherwise(1)).alias("d_rated"),
        )
        per_period = changes.groupBy(PERIOD_COL).agg(
            F.sum("d_keys").alias("d_keys"), F.sum("d_kw").alias("d_kw"), F.sum("d_large").alias("d_large"),
            F.sum("d_rated").alias("d_rated"),
        )
        run = Window.orderBy(PERIOD_COL).rowsBetween(Window.unboundedPreceding, 0)
        frames.append(
            per_period.select(
                F.lit(utility).alias("utility_name"),
                PERIOD_COL,
                F.sum("d_keys").over(run).cast("bigint").alias("resources"),
                F.when(
                    F.sum("d_rated").over(run) > 0, F.sum("d_kw").over(run).cast("double") + F.sum("d_large").over(run)
                ).alias("total_kw"),
            )
        )
    return stack(frames)


def hosting_capacity_change(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Utility 2 circuits delivered in two or more months: first and latest maximum hosting capacity."""
    rows = _keyed_deliveries(read_feed(spark, landing_dir, U2_CIRCUITS.name), "Master_CDF")
    per = rows.groupBy("Master_CDF").agg(
        F.count(F.lit(1)).alias("n"),
        F.min(PERIOD_COL).alias("first_period"),
        F.max(PERIOD_COL).alias("last_period"),
        F.min_by("feeder_max_hc", PERIOD_COL).alias("first_max_hc"),
        F.max_by("feeder_max_hc", PERIOD_COL).alias("last_max_hc"),
    )
    return per.where(F.col("n") >= 2).select(
        F.col("Master_CDF").alias("circuit_id"), "first_period", "last_period", "first_max_hc", "last_max_hc",
        (F.col("last_max_hc") - F.col("first_max_hc")).alias("change"),
    )


def hybrid_projects_report(spark: SparkSession, landing_dir: str, ts: str = DEFAULT_TS) -> DataFrame:
    """Per main technology: projects holding two or more technologies and their uncounted capacity."""
    inst = jobs.final_bronze(spark, landing_dir, U1_INSTALLED, ts).withColumn("__installed", F.lit(1))
    plan = jobs.final_bronze(spark, landing_dir, U1_PLANNED, ts).withColumn("__installed", F.lit(0))
    cols = ["project_id", "__installed", *TECHNOLOGY_COLUMNS]
    kept = first_per_key(stack([inst.select(*cols), plan.select(*cols)]), ["project_id"], [F.col("__installed").desc()])
    present = [F.when(F.col(c) != 0, 1).otherwise(0) for c in TECHNOLOGY_COLUMNS]
    values = [F.when(F.col(c) != 0, F.col(c).cast("double")).otherwise(0.0) for c in TECHNOLOGY_COLUMNS]
    label = first_nonzero_label(TECHNOLOGY_COLUMNS)
    main_value = F.coalesce(*[F.when(F.col(c) != 0, F.col(c).cast("double")) for c in TECHNOLOGY_COLUMNS], F.lit(0.0))
    scored = kept.select(
        label.alias("der_type"),
        (sum(present[1:], present[0]) >= 2).alias("hybrid"),
        (sum(values[1:], values[0]) - main_value).alias("secondary"),
    )
    return scored.groupBy("der_type").agg(
        F.count_if("hybrid").alias("hybrid_projects"),
        exact_sum(F.when(F.col("hybrid"), F.col("secondary"))).alias("secondary_total"),
    )


# -- circuits and resources -------------------------------------------------------------


def _final_silver_both(spark: SparkSession, landing_dir: str, ts: str):
    return {u.name: jobs.final_silver(spark, landing_dir, u, ts) for u in (UTILITY1, UTILITY2)}


def circuits_of(silver: dict, by: tuple[str, ...] = ()) -> DataFrame:
    """One row per utility and circuit with its largest maximum hosting capacity.

    Utility 1 section ids ('3001_7') are grouped under their circuit ('3001').
    ``by`` adds grouping columns, such as the month a state belongs to.
    """
    u1 = silver["utility1"]["circuits"].select(
        F.lit("utility1").alias("utility_name"), *by, F.substring_index("circuit_id", "_", 1).alias("circuit"), "feeder_max_hc"
    )
    u2 = silver["utility2"]["circuits"].select(
        F.lit("utility2").alias("utility_name"), *by, F.col("circuit_id").alias("circuit"), "feeder_max_hc"
    )
    return u1.unionByName(u2).groupBy("utility_name", *by, "circuit").agg(F.max("feeder_max_hc").alias("max_hc_mw"))


def resources_of(silver: dict, by: tuple[str, ...] = ()) -> DataFrame:
    """Current resources of both utilities with their circuit reference, status and rating."""
    u1 = silver["utility1"]["der"].select(
        F.lit("utility1").alias("utility_name"),
        *by,
        F.col("project_id").alias("resource_id"),
        F.col("project_status").alias("der_status"),
        circuit_reference("project_circuit_id", cut_at_underscore=True).alias("reference"),
        F.col("name_plate_rating").alias("rating"),
    )
    u2 = silver["utility2"]["der"].select(
        F.lit("utility2").alias("utility_name"),
        *by,
        F.coalesce("der_id", "interconnection_queue_request_id").alias("resource_id"),
        "der_status",
        circuit_reference("der_interconnection_location", cut_at_underscore=False).alias("reference"),
        F.col("der_nameplate_rating").alias("rating"),
    )
    return u1.unionByName(u2)


def headroom(silver: dict, by: tuple[str, ...] = ()) -> DataFrame:
    """Installed and queued resource capacity against hosting capacity, per circuit (and ``by``).

    Resources are summed per circuit reference before the join, so a circuit
    referenced by a large share of all resources costs one row in the join.
    """
    installed = F.coalesce(F.col("der_status") == "Installed", F.lit(False))
    per_ref = resources_of(silver, by).groupBy("utility_name", *by, F.col("reference").alias("circuit")).agg(
        F.count_if(installed).alias("installed_count"),
        exact_sum(F.when(installed, F.col("rating"))).alias("installed_kw"),
        F.count_if(~installed).alias("queued_count"),
        exact_sum(F.when(~installed, F.col("rating"))).alias("queued_kw"),
    )
    joined = circuits_of(silver, by).join(per_ref, ["utility_name", *by, "circuit"], "left")
    zero = F.lit(0)
    out = joined.select(
        "utility_name", "circuit", *by, "max_hc_mw",
        F.coalesce("installed_count", zero).cast("bigint").alias("installed_count"),
        F.coalesce("installed_kw", zero.cast("double")).alias("installed_kw"),
        F.coalesce("queued_count", zero).cast("bigint").alias("queued_count"),
        F.coalesce("queued_kw", zero.cast("double")).alias("queued_kw"),
    )
    return out.withColumn("headroom_mw", F.col("max_hc_mw") - (F.col("installed_kw") + F.col("queued_kw")) / 1000)


def circuit_der_headroom(spark: SparkSession, landing_dir: str, ts: str = DEFAULT_TS) -> DataFrame:
    """Per circuit: installed and queued resource capacity against its hosting capacity."""
    return headroom(_final_silver_both(spark, landing_dir, ts))


def charge_estimate_accuracy(spark: SparkSession, landing_dir: str, ts: str = DEFAULT_TS) -> DataFrame:
    """Per resource type of utility 1: costs estimated for installed projects against those charged.

    Study and construction are compared apart, each over the projects that
    have both amounts.  The median ratio leaves out estimates of zero.
    """
    der = jobs.final_silver(spark, landing_dir, UTILITY1, ts, tables=("der",))["der"]
    amounts = [
        F.struct(F.lit(charge).alias("charge"), F.col(estimate).alias("estimate"), F.col(charged).alias("amount"))
        for charge, estimate, charged in (
            ("study", "cesir_est", "total_charge_cesir"),
            ("construction", "system_upgrade_est", "total_charges_construction"),
        )
    ]
    compared = der.where(F.col("project_status") == "Installed").select("der_type", F.inline(F.array(*amounts)))
    return compared.where(F.col("estimate").isNotNull() & F.col("amount").isNotNull()).groupBy("der_type", "charge").agg(
        F.count(F.lit(1)).alias("projects"),
        exact_sum("estimate").alias("estimated"),
        exact_sum("amount").alias("charged"),
        F.count_if(F.col("amount") > F.col("estimate")).alias("above_estimate"),
        F.median(F.when(F.col("estimate") > 0, F.col("amount") / F.col("estimate"))).alias("median_ratio"),
    )


def unmatched_der_references(spark: SparkSession, landing_dir: str, ts: str = DEFAULT_TS) -> DataFrame:
    """Current resources whose circuit reference is missing or names no circuit of their utility."""
    silver = _final_silver_both(spark, landing_dir, ts)
    circuits = circuits_of(silver).select("utility_name", F.col("circuit").alias("reference"))
    res = resources_of(silver)
    return res.join(circuits, ["utility_name", "reference"], "left_anti").select(
        "utility_name", "resource_id", "der_status", "reference"
    )


def top_queue_locations(spark: SparkSession, landing_dir: str, n: int = 20, ts: str = DEFAULT_TS) -> DataFrame:
    """The ``n`` utility 2 interconnection points with the most queued nameplate capacity."""
    der = jobs.final_silver(spark, landing_dir, UTILITY2, ts, tables=("der",))["der"]
    queued = der.where(~F.coalesce(F.col("der_status") == "Installed", F.lit(False)))
    loc = F.trim("der_interconnection_location")
    per = (
        queued.where(loc.isNotNull() & (loc != ""))
        .groupBy(loc.alias("location"))
        .agg(F.count(F.lit(1)).alias("requests"), F.coalesce(exact_sum("der_nameplate_rating"), F.lit(0.0)).alias("queued_kw"))
    )
    top = per.orderBy(F.col("queued_kw").desc(), F.col("location").asc()).limit(n)
    return top.select(
        F.row_number().over(Window.orderBy(F.col("queued_kw").desc(), F.col("location").asc())).alias("rank"),
        "location", "requests", "queued_kw",
    )


# -- queue walk ----------------------------------------------------------------------------

QUEUE_OUTPUT = "interconnection_queue_request_id bigint, circuit_id string, accepted boolean, remaining_kw double"


def queue_capacity_allocation(spark: SparkSession, landing_dir: str, ts: str = DEFAULT_TS) -> DataFrame:
    """Walks each utility 2 circuit's queue in order, accepting requests that still fit.

    Capacity is the circuit's maximum hosting capacity (kW) minus its installed
    ratings.  Requests are ordered by queue position (digits; others last),
    then request id.  The walk is sequential per circuit, so rows are
    hash-partitioned by circuit, sorted, and streamed through ``mapInPandas``.
    """
    silver = jobs.final_silver(spark, landing_dir, UTILITY2, ts)
    circuits, der = silver["circuits"], silver["der"]
    loc = F.trim("der_interconnection_location")
    is_installed = F.coalesce(F.col("der_status") == "Installed", F.lit(False))
    installed_kw = der.where(is_installed).groupBy(loc.alias("circuit_id")).agg(
        exact_sum("der_nameplate_rating").alias("installed_kw")
    )
    capacity = (
        circuits.where(F.col("circuit_id").isNotNull())
        .select("circuit_id", (F.coalesce("feeder_max_hc", F.lit(0.0)) * 1000).alias("hc_kw"))
        .join(installed_kw, "circuit_id", "left")
        .select("circuit_id", (F.col("hc_kw") - F.coalesce("installed_kw", F.lit(0.0))).alias("capacity_kw"))
    )
    pos = F.trim("interconnection_queue_position")
    requests = der.where(~is_installed & F.col("interconnection_queue_request_id").isNotNull()).select(
        F.col("interconnection_queue_request_id").alias("request_id"),
        loc.alias("circuit_id"),
        F.when(pos.rlike("^[0-9]+$"), pos.try_cast("decimal(38,0)")).alias("position"),
        F.col("der_nameplate_rating").alias("rating"),
    )
    ordered = (
        requests.join(capacity, "circuit_id")
        .repartition("circuit_id")
        .sortWithinPartitions("circuit_id", F.col("position").asc_nulls_last(), "request_id")
    )
    def walk_queues(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Greedy acceptance over rows sorted by circuit and queue order.

        Rows of one circuit are contiguous; the remaining capacity is carried
        across Arrow batches, so a circuit of any size streams through in
        constant memory.
        """
        circuit, remaining = None, 0.0
        for pdf in batches:
            ids = pdf["request_id"].to_numpy()
            circuits = pdf["circuit_id"].to_numpy()
            caps = pdf["capacity_kw"].to_numpy(dtype="float64")
            ratings = pdf["rating"].fillna(0.0).to_numpy(dtype="float64")
            accepted = [False] * len(pdf)
            left = [0.0] * len(pdf)
            for i in range(len(pdf)):
                if circuits[i] != circuit:
                    circuit, remaining = circuits[i], float(caps[i])
                if ratings[i] <= remaining:
                    remaining -= ratings[i]
                    accepted[i] = True
                left[i] = remaining
            yield pd.DataFrame(
                {"interconnection_queue_request_id": ids, "circuit_id": circuits, "accepted": accepted, "remaining_kw": left}
            )

    return ordered.mapInPandas(walk_queues, QUEUE_OUTPUT)


# -- vocabulary and linkage -------------------------------------------------------------------

# Shared vocabulary for resource types: normalised source label -> shared label.
TYPE_VOCABULARY = {
    "solar": "solar", "solar pv": "solar", "solar_pv": "solar", "pv": "solar",
    "battery": "storage", "energy storage": "storage", "energy_storage_system": "storage", "storage": "storage",
    "solar+battery": "solar_storage", "solar + battery": "solar_storage",
    "wind": "wind", "fuel cell": "fuel_cell", "fuel_cell": "fuel_cell",
    "chp": "chp", "combined_heat_and_power": "chp", "combined heat and power": "chp",
    "hydro": "hydro", "farm_waste": "farm_waste", "micro_turbine": "micro_turbine",
    "gasturbine": "gas_turbine", "gas turbine": "gas_turbine",
    "synchronous_generator": "synchronous_generator", "induction_generator": "induction_generator",
    "internal_combustion_engine": "combustion_engine", "steam_turbine": "steam_turbine",
    "other": "other", "unknown": "unknown",
}
# Shared vocabulary for statuses: normalised source label -> shared label.
STATUS_VOCABULARY = {
    "installed": "installed", "approved": "approved",
    "in study": "in_study", "study in progress": "in_study",
    "cesir complete": "study_complete", "study complete": "study_complete",
    "application received": "queued", "in queue": "queued", "queued": "queued",
    "construction": "construction", "under construction": "construction",
    "withdrawn": "withdrawn", "planned": "planned",
}


def _normalise(c: Column) -> Column:
    return F.lower(F.regexp_replace(F.trim(c), r"\s+", " "))


def harmonise(c: Column, vocabulary: dict[str, str]) -> Column:
    """Shared label of a free-text label: known labels map, others keep their normalised text.

    NULL and empty text become 'unknown'.
    """
    norm = _normalise(c)
    mapping = F.create_map(*[F.lit(x) for kv in vocabulary.items() for x in kv])
    return F.when(norm.isNull() | (norm == ""), "unknown").otherwise(
        F.coalesce(mapping[norm], F.regexp_replace(norm, " ", "_"))
    )


def label_harmonisation(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Each utility's distinct type and status labels with their shared label and row count."""
    u1_inst = rename_columns(read_feed(spark, landing_dir, U1_INSTALLED.name), U1_INSTALLED.renames)
    u1_plan = rename_columns(read_feed(spark, landing_dir, U1_PLANNED.name), U1_PLANNED.renames)
    u2_inst = read_feed(spark, landing_dir, U2_INSTALLED.name)
    u2_plan = read_feed(spark, landing_dir, U2_PLANNED.name)
    tech = first_nonzero_label(TECHNOLOGY_COLUMNS)
    labels = stack([
        u1_inst.select(F.lit("utility1").alias("utility_name"), F.lit("der_type").alias("field"), tech.alias("raw_label")),
        u1_plan.select(F.lit("utility1").alias("utility_name"), F.lit("der_type").alias("field"), tech.alias("raw_label")),
        u1_inst.select(F.lit("utility1").alias("utility_name"), F.lit("der_status").alias("field"), F.lit("Installed").alias("raw_label")),
        u1_plan.select(F.lit("utility1").alias("utility_name"), F.lit("der_status").alias("field"), F.col("project_status").alias("raw_label")),
        u2_inst.select(F.lit("utility2").alias("utility_name"), F.lit("der_type").alias("field"), F.col("DER_TYPE").alias("raw_label")),
        u2_plan.select(F.lit("utility2").alias("utility_name"), F.lit("der_type").alias("field"), F.col("DER_TYPE").alias("raw_label")),
        u2_inst.select(F.lit("utility2").alias("utility_name"), F.lit("der_status").alias("field"), F.lit("Installed").alias("raw_label")),
        u2_plan.select(F.lit("utility2").alias("utility_name"), F.lit("der_status").alias("field"), F.col("DER_STATUS").alias("raw_label")),
    ])
    counted = labels.groupBy("utility_name", "field", "raw_label").agg(F.count(F.lit(1)).alias("rows"))
    shared = F.when(
        F.col("field") == "der_type", harmonise(F.col("raw_label"), TYPE_VOCABULARY)
    ).otherwise(harmonise(F.col("raw_label"), STATUS_VOCABULARY))
    return counted.select("utility_name", "field", "raw_label", shared.alias("shared_label"), "rows")


RATING_STEP = 1.1  # ratings in one band differ by less than this factor


def request_to_installation_linkage(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Links utility 2 installed resources to the earlier queue requests they may have come from.

    The two share no identifier, so a link rests on evidence: the same
    interconnection point, type and rating band, and a request last seen in
    the queue before the installation was first delivered.  Each side is used
    once, in order of time.  Rows without a location or a positive rating are
    not linked.
    """

    def described(feed: FeedSpec, installed: bool) -> DataFrame:
        rows = read_feed(spark, landing_dir, feed.name).where(F.col(feed.key).isNotNull())
        others = [F.col(c).asc_nulls_last() for c in rows.columns if c not in (feed.key, PERIOD_COL)]
        latest = first_per_key(rows, [feed.key], [F.col(PERIOD_COL).desc(), *others])
        seen = rows.groupBy(feed.key).agg(F.min(PERIOD_COL).alias("first_period"), F.max(PERIOD_COL).alias("last_period"))
        return latest.join(seen, feed.key).select(
            F.lit(installed).alias("installed"),
            F.col(feed.key).alias("id"),
            F.trim("DER_INTERCONNECTION_LOCATION").alias("location"),
            harmonise(F.col("DER_TYPE"), TYPE_VOCABULARY).alias("shared_type"),
            F.col("DER_NAMEPLATE_RATING").alias("rating"),
            "first_period", "last_period",
            F.col("first_period" if installed else "last_period").alias("time"),
        ).where((F.col("location") != "") & (F.col("rating") > 0))

    place = ["location", "shared_type", "band"]
    events = described(U2_INSTALLED, True).unionByName(described(U2_PLANNED, False)).withColumn(
        "band", F.floor(F.log("rating") / F.log(F.lit(RATING_STEP)))
    )
    # Requests queue up and installations take the longest waiting one.  An installation finds the
    # queue empty where the balance of the two falls below all of its earlier values.
    in_time = Window.partitionBy(*place).orderBy("time", F.col("installed").desc(), "id")
    so_far = in_time.rowsBetween(Window.unboundedPreceding, 0)
    earlier = in_time.rowsBetween(Window.unboundedPreceding, -1)
    balance = F.sum(F.when(F.col("installed"), -1).otherwise(1)).over(so_far)
    served = (
        events.withColumn("balance", balance)
        .withColumn("least", F.least(F.coalesce(F.min("balance").over(earlier), F.lit(0)), F.lit(0)))
        .where(~F.col("installed") | (F.col("balance") >= F.col("least")))
    )
    turn = F.row_number().over(Window.partitionBy(*place, "installed").orderBy("time", "id"))
    event = F.struct("id", "first_period", "last_period", "rating")
    pairs = served.withColumn("turn", turn).groupBy(*place, "turn").agg(
        F.max(F.when(F.col("installed"), event)).alias("i"), F.max(F.when(~F.col("installed"), event)).alias("r")
    )
    return pairs.where(F.col("i").isNotNull() & F.col("r").isNotNull()).select(
        F.col("i.id").alias("der_id"),
        F.col("r.id").alias("interconnection_queue_request_id"),
        "location", "shared_type",
        F.col("r.first_period").alias("request_period"),
        F.col("r.last_period").alias("last_queued_period"),
        F.col("i.first_period").alias("installed_period"),
        F.col("r.rating").alias("requested_kw"),
        F.col("i.rating").alias("installed_kw"),
    )


def approx_heavy_locations(spark: SparkSession, landing_dir: str, share: float = 0.0075) -> DataFrame:
    """Utility 2 interconnection points holding at least ``share`` of all queue-request rows.

    Counts are aggregated map-side per location; only the total row count
    reaches the driver.  The counts are exact, which is within any error bound.
    """
    df = read_feed(spark, landing_dir, U2_PLANNED.name).where(F.col("DER_INTERCONNECTION_LOCATION").isNotNull())
    counts = df.groupBy(F.col("DER_INTERCONNECTION_LOCATION").alias("location")).agg(F.count(F.lit(1)).alias("n"))
    total = df.count()
    return counts.where(F.col("n") >= F.lit(share * total)).select("location", F.col("n").cast("double").alias("est_rows"))


def approx_hosting_capacity_quantiles(spark: SparkSession, landing_dir: str, accuracy: int = 10000,
                                      ts: str = DEFAULT_TS) -> DataFrame:
    """10th, 50th and 90th percentile of feeder maximum hosting capacity per utility (approximate)."""
    gold = jobs.final_gold_network(spark, landing_dir, ts)
    qs = [0.1, 0.5, 0.9]
    per = gold.where(F.col("feeder_max_hc").isNotNull()).groupBy("utility_name").agg(
        F.percentile_approx("feeder_max_hc", qs, accuracy).alias("values")
    )
    return per.select("utility_name", F.inline(F.arrays_zip(F.array(*[F.lit(q) for q in qs]).alias("q"), F.col("values").alias("value"))))


def hosting_capacity_by_voltage(spark: SparkSession, landing_dir: str, ts: str = DEFAULT_TS) -> DataFrame:
    """Published circuits per utility and feeder voltage: count, mean capacities, total length."""
    gold = jobs.final_gold_network(spark, landing_dir, ts)
    return gold.groupBy("utility_name", "feeder_voltage").agg(
        F.count(F.lit(1)).alias("circuits"),
        exact_avg("feeder_max_hc").alias("mean_max_hc"),
        exact_avg("feeder_min_hc").alias("mean_min_hc"),
        exact_sum("shape_length").alias("total_length"),
    )

