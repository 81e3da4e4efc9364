"""The list of changed silver rows, for readers that keep copies of their own.

Every silver version shows what its load changed, compared with the version
before.  ``list_changes`` stores these keys, version by version, and can be run
again at any time before the versions expire.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlake.plans import jobs, layers
from gridlake.sources.lake import Lake
from gridlake.sources.landing import feed_periods, read_feed
from gridlake.specs import DEFAULT_TS, KEYED_FEEDS, PERIOD_COL, TS_COL, UTILITY1, UTILITY2, UtilitySpec

CHANGES_TABLE = "silver_changes"
KEY_TYPES = {
    "project_id": "bigint", "circuit_id": "string", "der_id": "bigint", "interconnection_queue_request_id": "bigint"
}


def list_changes(lake: Lake, utility: UtilitySpec, table: str, keys: list[str]) -> None:
    """Adds the changes of each silver version that is not in the list yet."""
    name = lake.name("registry", CHANGES_TABLE)
    columns = ", ".join(f"{k} {t}" for k, t in KEY_TYPES.items())
    lake.spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} ({PERIOD_COL} string, {columns}, change string, table_name string, version int) "
        "USING parquet PARTITIONED BY (table_name, version)"
    )
    parts = [dict(p.split("=") for p in r[0].split("/")) for r in lake.spark.sql(f"SHOW PARTITIONS {name}").collect()]
    listed = max((int(p["version"]) for p in parts if p["table_name"] == table), default=0)
    for version in lake.versions(utility.name).all(table):
        if version.number <= listed:
            continue
        changed = lake.changed_keys(utility.name, table, keys, since=listed, apart_from=[TS_COL], until=version.number)
        wanted = [F.col(k) if k in keys else F.lit(None).cast(t).alias(k) for k, t in KEY_TYPES.items()]
        changed.select(F.lit(version.period).alias(PERIOD_COL), *wanted, "change").createOrReplaceTempView("listed_changes")
        lake.spark.sql(
            f"INSERT OVERWRITE TABLE {name} PARTITION (table_name = '{table}', version = {version.number}) "
            "SELECT * FROM listed_changes"
        )
        lake.spark.catalog.dropTempView("listed_changes")
        listed = version.number


def silver_tables() -> list[tuple[UtilitySpec, str, list[str]]]:
    """The silver tables that are kept up to date from changed keys, with these keys."""
    return [
        (UTILITY1, UTILITY1.silver_der_table, list(layers.resource_model(UTILITY1.name).keys)),
        (UTILITY2, UTILITY2.silver_circuits_table, list(jobs.CIRCUIT_KEYS)),
        (UTILITY2, UTILITY2.silver_der_table, list(layers.resource_model(UTILITY2.name).keys)),
    ]


def load_changes(lake: Lake, ts: str) -> None:
    """Updates the silver tables from what changed in bronze, and then the list of changes."""
    rule = layers.CIRCUIT_MODELS[UTILITY2.circuit_model]
    jobs.side_by_side([
        lambda: jobs.load_silver_der(lake, UTILITY1, ts),
        lambda: jobs.load_silver_der(lake, UTILITY2, ts),
        lambda: jobs.update_silver(lake, UTILITY2, UTILITY2.silver_circuits_table, [UTILITY2.circuits], jobs.CIRCUIT_KEYS,
                                   lambda rows: rule(rows, ts)),
    ])
    for table in silver_tables():
        list_changes(lake, *table)


def incremental_silver_load(
    spark: SparkSession, landing_dir: str, ts: str = DEFAULT_TS, lake: Lake | None = None
) -> DataFrame:
    """Loads every delivered month through silver; returns which silver rows each month added or changed."""
    lake = lake or Lake.fresh(spark)
    landing = [(f, read_feed(spark, landing_dir, f.name)) for f in KEYED_FEEDS]
    for namespace in (UTILITY1.name, UTILITY2.name, "registry"):
        lake.database(namespace)
    for period in sorted(set().union(*(feed_periods(df) for _, df in landing))):
        with lake.logged(f"silver changes {period}", period):
            jobs.side_by_side([
                lambda f=feed, df=df: jobs.load_bronze_batch(lake, f, layers.raw_batch(df, period, ts), period)
                for feed, df in landing
            ])
            load_changes(lake, ts)
    return lake.read("registry", CHANGES_TABLE).select("table_name", PERIOD_COL, *KEY_TYPES, "change")
