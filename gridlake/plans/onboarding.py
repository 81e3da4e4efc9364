"""Adding a utility by declaring it.

A utility is declared by its three feeds (their columns, renames and keys) and by
the rules, shared with other utilities, that make its silver and gold rows.  From
then on every job knows it, and it needs no code of its own.
"""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from gridlake.plans import jobs, layers
from gridlake.schemas import LANDING_DDL
from gridlake.sources.lake import Lake
from gridlake.specs import FEEDS_BY_NAME, REGISTRY_TABLE, UTILITIES, UtilitySpec


def declare_utility(utility: UtilitySpec, columns: dict[str, str]) -> None:
    """Makes a utility known to all jobs of this process.

    ``columns`` gives each feed's delivered columns and types by feed name.
    Declaring the same utility again changes nothing; another one under a name
    that is taken, or with unknown rules, is an error.
    """
    if utility.resource_model not in layers.RESOURCE_MODELS or utility.circuit_model not in layers.CIRCUIT_MODELS:
        raise ValueError(f"{utility.name} names rules that do not exist")
    if any(f.utility != utility.name or f.name not in columns for f in utility.feeds):
        raise ValueError(f"each feed of {utility.name} needs its columns and the utility's name")
    taken = [f.name for f in utility.feeds if FEEDS_BY_NAME.get(f.name, f) != f]
    if taken or UTILITIES.get(utility.name, utility) != utility:
        raise ValueError(f"{utility.name} or one of its feeds is declared in another way: {taken}")
    LANDING_DDL.update(columns)
    FEEDS_BY_NAME.update({f.name: f for f in utility.feeds})
    UTILITIES[utility.name] = utility


def activate_utility(lake: Lake, name: str) -> None:
    """Marks a utility as active in the stored registry; one that is not in it yet gets the next id."""
    registry = lake.read("registry", REGISTRY_TABLE)
    if registry.where(F.col("utility_name") == name).isEmpty():
        new = registry.agg((F.coalesce(F.max("id"), F.lit(0)) + 1).alias("id")).select(
            "id", F.lit(name).alias("utility_name"), F.lit(0).cast("bigint").alias("active_status")
        )
        registry = registry.unionByName(new)
    status = F.when(F.col("utility_name") == name, F.lit(1)).otherwise(F.col("active_status"))
    lake.publish("registry", REGISTRY_TABLE, registry.withColumn("active_status", status.cast("bigint")))


def onboard(spark: SparkSession, lake: Lake, landing_dir: str, utility: UtilitySpec, columns: dict[str, str], ts: str) -> None:
    """Declares and activates a utility and loads all its delivered months into tables of its own, up to silver.

    The next refresh of the marts publishes it beside the others.
    """
    declare_utility(utility, columns)
    activate_utility(lake, utility.name)
    for period in jobs.utility_periods(spark, landing_dir, utility):
        jobs.refresh_utility_period(spark, lake, landing_dir, utility.name, period, ts)
