"""The layer transforms, as pure ``DataFrame -> DataFrame`` functions.

Each function states one layer's rules; the jobs in ``gridlake.plans.jobs``
decide where the input comes from and where the output is written.  Keeping
them pure lets the same rule serve a monthly load (one batch) and a replay of
the whole history (every batch at once, in one shuffle).
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridlake import schemas
from gridlake.functions import (
    composite_circuit_id,
    default_status,
    exact_avg,
    exact_sum,
    first_nonzero_label,
    first_nonzero_value,
    parse_date_prefix,
    parse_decimal,
    total_charges,
)
from gridlake.operators.conform import (
    conform_schema,
    drop_columns,
    rename_columns,
    stack,
    stamp_batch,
    stamp_from_period,
    tag_constant,
)
from gridlake.operators.dedup import current_state, dedup_rows, first_per_key, smallest_per_key
from gridlake.operators.quality import count_failures
from gridlake.operators.upsert import row_digests
from gridlake.specs import MONTH_COL, PERIOD_COL, TECHNOLOGY_COLUMNS, TS_COL, UTILITIES, YEAR_COL, FeedSpec

# -- raw ---------------------------------------------------------------------


def raw_batch(landing: DataFrame, period: str, ts: str) -> DataFrame:
    """One delivered month as the raw layer stores it: landing rows plus year, month, time."""
    year, month = period.split("-")
    return stamp_batch(landing.where(F.col(PERIOD_COL) == F.lit(period)), year, str(int(month)), ts)


def raw_history(landing: DataFrame, ts: str) -> DataFrame:
    """Every delivered month stamped at once; equals loading each month in turn."""
    return stamp_from_period(landing, ts)


# -- bronze ------------------------------------------------------------------


def bronze_rows(feed: FeedSpec, raw: DataFrame) -> DataFrame:
    """Renames a feed's columns to standard names and types the U2 refresh date.

    Keyed feeds drop the period partition columns; circuit segments keep them,
    as their bronze table stays partitioned by month.
    """
    df = rename_columns(raw, feed.renames)
    for c in feed.date_prefix_columns:
        df = df.withColumn(c, parse_date_prefix(c))
    if feed.bronze_mode == "upsert":
        df = drop_columns(df, (YEAR_COL, MONTH_COL))
    else:
        df = df.select(*[c for c in df.columns if c not in (YEAR_COL, MONTH_COL, TS_COL)],
                       YEAR_COL, MONTH_COL, TS_COL)
    return df


def failed_dates(feed: FeedSpec, raw: DataFrame) -> dict[str, int]:
    """Raw values per date column that hold no date and become NULL in bronze."""
    return count_failures(rename_columns(raw, feed.renames), {
        f"failed_{c}": F.col(c).isNotNull() & parse_date_prefix(c).isNull() for c in feed.date_prefix_columns
    })


def bronze_batch(feed: FeedSpec, raw: DataFrame) -> DataFrame:
    """One month's bronze batch: renamed, then one row per key (or per distinct row)."""
    df = bronze_rows(feed, raw)
    if feed.bronze_mode == "upsert":
        return smallest_per_key(df, [feed.bronze_key])
    return dedup_rows(df)


def bronze_state(feed: FeedSpec, raw_all: DataFrame) -> DataFrame:
    """The bronze table after loading every month of ``raw_all`` in ascending order.

    Keyed feeds: per key the row of its latest month, smallest by the other
    columns.  Circuit segments: every distinct row of every month.
    """
    df = bronze_rows(feed, raw_all)
    if feed.bronze_mode == "upsert":
        return current_state(df, [feed.bronze_key])
    return dedup_rows(df)


# -- silver: circuits ----------------------------------------------------------

SEGMENT_GROUP = ("circuits_phase3_circuit", "nyhcpv_csv_nsection", "nyhcpv_csv_nmapcolor")


# What circuit sections are made from, beside the columns they are grouped by.
SEGMENT_VALUES = (
    "nyhcpv_csv_fvoltage", "nyhcpv_csv_fmaxhc", "nyhcpv_csv_fminhc", "nyhcpv_csv_fhcadate", "shape_length",
)


def distinct_segments(feed: FeedSpec, raw_all: DataFrame) -> DataFrame:
    """The distinct segments of ``bronze_state``, with only the columns that circuit sections are made from.

    Whole rows are told apart by their digests, so tasks hold less than half as much.
    """
    df = bronze_rows(feed, raw_all)
    digests = row_digests([c for c in df.columns if c not in (YEAR_COL, MONTH_COL, TS_COL)])
    return dedup_rows(df.select(PERIOD_COL, *SEGMENT_GROUP, *SEGMENT_VALUES, *(d.alias(h) for h, d in digests.items())))


def segment_groups(bronze_circuits: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Utility 1 segments per circuit, section and map colour (NULL is a group value).

    Means of the feeder voltage and hosting capacities skip NULLs, the
    analysis date is the latest, lengths add up.  Sums run over exact
    decimals so results do not depend on partitioning.  ``by`` adds grouping columns
    (such as the delivery period) in front.
    """
    return bronze_circuits.groupBy(*by, *SEGMENT_GROUP).agg(
        exact_avg("nyhcpv_csv_fvoltage").alias("feeder_voltage"),
        exact_avg("nyhcpv_csv_fmaxhc").alias("feeder_max_hc"),
        exact_avg("nyhcpv_csv_fminhc").alias("feeder_min_hc"),
        F.max("nyhcpv_csv_fhcadate").alias("hca_refresh_date"),
        exact_sum("shape_length").alias("shape_length"),
        F.count(F.lit(1)).alias("n_segments"),
    )


def section_tie_order() -> list:
    """Latest analysis date, then longest, then first colour by name; NULLs last in each."""
    return [
        F.col("hca_refresh_date").desc_nulls_last(),
        F.col("shape_length").desc_nulls_last(),
        F.col("color").asc_nulls_last(),
    ]


def section_rows(groups: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """One row per circuit section id from segment groups.

    A section drawn in two colours forms two groups with the same id; the one
    with the latest analysis date, then the longest, then the first colour by
    name (NULLs last in each) is kept.
    """
    rows = groups.select(
        *by,
        composite_circuit_id("circuits_phase3_circuit", "nyhcpv_csv_nsection").alias("circuit_id"),
        F.col("nyhcpv_csv_nmapcolor").alias("color"),
        "feeder_voltage",
        "feeder_max_hc",
        "feeder_min_hc",
        "hca_refresh_date",
        "shape_length",
    )
    return first_per_key(rows, [*by, "circuit_id"], section_tie_order())


def silver_u1_circuits(bronze_circuits: DataFrame, ts: str) -> DataFrame:
    """Silver rows of utility 1 from one batch of bronze segments (or all months together)."""
    rows = section_rows(segment_groups(bronze_circuits)).withColumn(TS_COL, F.lit(ts))
    return conform_schema(rows, schemas.ddl_schema(schemas.SILVER_CIRCUITS_DDL))


def silver_u1_circuits_state(bronze_circuits: DataFrame, ts: str) -> DataFrame:
    """Silver utility 1 circuits after loading each month's bronze in ascending order.

    Per month: segment groups, then one row per section id; across months the
    latest month holding an id wins.
    """
    per_period = section_rows(segment_groups(bronze_circuits, by=(PERIOD_COL,)), by=(PERIOD_COL,))
    state = first_per_key(per_period, ["circuit_id"], [F.col(PERIOD_COL).desc()])
    return conform_schema(state.withColumn(TS_COL, F.lit(ts)), schemas.ddl_schema(schemas.SILVER_CIRCUITS_DDL))


def silver_u2_circuits(bronze_u2_circuits: DataFrame) -> DataFrame:
    """Utility 2 circuits in the shared circuit schema; the refresh date becomes a midnight timestamp."""
    df = bronze_u2_circuits.withColumn("hca_refresh_date", F.col("hca_refresh_date").cast("timestamp_ntz"))
    return conform_schema(df, schemas.ddl_schema(schemas.SILVER_CIRCUITS_DDL))


# -- silver: resources -----------------------------------------------------------

U1_AMOUNTS = ("total_charge_cesir", "total_charges_construction", "cesir_est", "system_upgrade_est")


def classify_technology(df: DataFrame) -> DataFrame:
    """Adds ``der_type`` (first present technology, else 'unknown') and ``der_count`` (its value)."""
    return df.withColumns(
        {"der_type": first_nonzero_label(TECHNOLOGY_COLUMNS), "der_count": first_nonzero_value(TECHNOLOGY_COLUMNS)}
    )


def _failed(c: str):
    return F.col(c).isNotNull() & parse_decimal(c).isNull()


def u1_project_rows(bronze_installed: DataFrame, bronze_planned: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Utility 1's installed and planned rows in the silver columns, classified and with typed amounts.

    Installed rows are marked 'Installed'; planned rows keep their status with
    NULL becoming 'Planned' and carry no amounts.  ``keep`` names further text
    columns to pass through, and ``__installed`` is 1 for installed rows.
    """
    installed = classify_technology(bronze_installed).withColumns(
        {
            "name_plate_rating": parse_decimal("name_plate_rating"),
            **{c: parse_decimal(c) for c in U1_AMOUNTS},
            "project_status": F.lit("Installed"),
            "in_service_date": F.lit(None).cast("date"),
            "completion_date": F.lit(None).cast("date"),
            "__installed": F.lit(1),
        }
    )
    planned = classify_technology(bronze_planned).withColumns(
        {
            "name_plate_rating": parse_decimal("name_plate_rating"),
            **{c: F.lit(None).cast("double") for c in U1_AMOUNTS},
            "project_status": default_status("project_status"),
            "__installed": F.lit(0),
        }
    )
    schema = schemas.ddl_schema(schemas.SILVER_U1_DER_DDL)
    cols = [f.name for f in schema.fields if f.name != TS_COL] + [*keep, "__installed"]
    return stack([installed.select(*cols), planned.select(*cols)])


def failed_amounts(bronze_installed: DataFrame, bronze_planned: DataFrame) -> dict[str, int]:
    """Utility 1 text values per feed and column that are no numbers and become NULL in silver."""
    return count_failures(
        bronze_installed, {f"installed.failed_{c}": _failed(c) for c in ("name_plate_rating", *U1_AMOUNTS)}
    ) | count_failures(bronze_planned, {"planned.failed_name_plate_rating": _failed("name_plate_rating")})


def silver_u1_der(bronze_installed: DataFrame, bronze_planned: DataFrame, ts: str) -> DataFrame:
    """Utility 1 projects, one row each; a project in both feeds keeps only its installed row."""
    one = first_per_key(u1_project_rows(bronze_installed, bronze_planned), ["project_id"], [F.col("__installed").desc()])
    return conform_schema(one.withColumn(TS_COL, F.lit(ts)), schemas.ddl_schema(schemas.SILVER_U1_DER_DDL))


U2_DER_KEYS = ("der_id", "interconnection_queue_request_id")


def u2_resource_rows(bronze_installed: DataFrame, bronze_planned: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Utility 2's installed resources and queue requests in the silver columns.

    ``keep`` names further text columns to pass through, and ``__installed``
    is 1 for installed rows.
    """
    schema = schemas.ddl_schema(", ".join([schemas.SILVER_U2_DER_DDL, *(f"{c} string" for c in keep)]))
    installed = conform_schema(bronze_installed.withColumn("der_status", F.lit("Installed")), schema)
    planned = conform_schema(bronze_planned, schema)
    return stack([installed.withColumn("__installed", F.lit(1)), planned.withColumn("__installed", F.lit(0))])


def silver_u2_der(bronze_installed: DataFrame, bronze_planned: DataFrame) -> DataFrame:
    """Utility 2 installed resources and queue requests in one table.

    The key is the pair (der_id, interconnection_queue_request_id); installed
    rows fill the first half and requests the second, so an id equal in value
    to a request id gives two rows.  When both feeds give (NULL, NULL) the
    installed row is kept.
    """
    stacked = u2_resource_rows(bronze_installed, bronze_planned)
    return first_per_key(stacked, U2_DER_KEYS, [F.col("__installed").desc()]).drop("__installed")


# -- gold ----------------------------------------------------------------------


def gold_network_rows(silver_by_utility: dict[str, DataFrame]) -> DataFrame:
    """Silver circuits of the selected utilities, tagged with the utility and stacked by name."""
    schema = schemas.ddl_schema(schemas.GOLD_NETWORK_DDL)
    frames = [conform_schema(tag_constant(df, "utility_name", u), schema) for u, df in silver_by_utility.items()]
    return stack(frames)


def project_summary(silver_der: DataFrame) -> DataFrame:
    """Sums the technology values and both charge columns of projects."""
    agg = silver_der.groupBy("der_type", F.col("project_status").alias("der_status")).agg(
        exact_sum("der_count").alias("total_count"),
        exact_sum("total_charge_cesir").alias("_cesir"),
        exact_sum("total_charges_construction").alias("_construction"),
        exact_avg("name_plate_rating").alias("avg_nameplate_rating"),
    )
    return agg.withColumn("total_charges", total_charges("_cesir", "_construction"))


def resource_summary(silver_der: DataFrame) -> DataFrame:
    """Counts resources and sums their interconnection cost."""
    return silver_der.groupBy("der_type", "der_status").agg(
        F.count(F.lit(1)).cast("double").alias("total_count"),
        exact_sum("interconnection_cost").alias("total_charges"),
        exact_avg("der_nameplate_rating").alias("avg_nameplate_rating"),
    )


@dataclass(frozen=True)
class ResourceModel:
    """How a utility's installed and planned bronze rows become silver resources and their summary.

    The bronze keys of both feeds carry the names of silver ``keys``; a row has
    NULL in those it lacks.  ``rows`` takes the installed and planned rows and the
    processing time, ``stacked`` gives them before one row per key is kept.
    ``status`` is the silver column that the summary groups by beside ``der_type``.
    """

    keys: tuple[str, ...]
    status: str
    rows: Callable[[DataFrame, DataFrame, str], DataFrame]
    stacked: Callable[..., DataFrame]
    summary: Callable[[DataFrame], DataFrame]
    failures: Callable[[DataFrame, DataFrame], dict[str, int]]


RESOURCE_MODELS = {
    "projects": ResourceModel(
        ("project_id",), "project_status", silver_u1_der, u1_project_rows, project_summary, failed_amounts
    ),
    "resources": ResourceModel(
        U2_DER_KEYS, "der_status", lambda installed, planned, ts: silver_u2_der(installed, planned), u2_resource_rows,
        resource_summary, lambda installed, planned: {},
    ),
}

# From a utility's whole bronze circuits table and the processing time to its silver circuits.
CIRCUIT_MODELS = {
    "segments": silver_u1_circuits_state,
    "circuits": lambda circuits, ts: silver_u2_circuits(circuits),
}


def resource_model(utility: str) -> ResourceModel:
    return RESOURCE_MODELS[UTILITIES[utility].resource_model]


def der_summary(utility: str, silver_der: DataFrame) -> DataFrame:
    """Per type and status (NULL a group value): total count, total charges, mean rating, by the utility's rules."""
    return tag_constant(resource_model(utility).summary(silver_der), "utility_name", utility)


def gold_der_rows(summaries: list[DataFrame], ts: str) -> DataFrame:
    """Stacked per-utility summaries in the gold schema, stamped with ``ts``."""
    schema = schemas.ddl_schema(schemas.GOLD_DER_DDL)
    return conform_schema(stack(summaries).withColumn(TS_COL, F.lit(ts)), schema)


def landing_to_bronze_state(feed: FeedSpec, landing: DataFrame, ts: str) -> DataFrame:
    """Final bronze table of a feed computed straight from its landing history."""
    return bronze_state(feed, raw_history(landing, ts))
