"""Reruns leave the same tables: a month refreshed twice, marts rebuilt with a new time."""

import os

from pyspark.sql import functions as F

from gridlake.plans import jobs
from gridlake.sources.lake import Lake
from gridlake.specs import GOLD_DER_TABLE, GOLD_NETWORK_TABLE, UTILITY1


def _snapshot(lake, tables, drop=()):
    out = {}
    for ns, t in tables:
        df = lake.read(ns, t)
        out[t] = sorted((tuple(r) for r in df.drop(*[c for c in drop if c in df.columns]).collect()), key=str)
    return out


def test_rerunning_a_month_changes_nothing(spark, data_dir):
    landing = os.path.join(data_dir, "odd")
    lake = Lake.fresh(spark, "t")
    jobs.load_registry(spark, lake, landing)
    periods = jobs.utility_periods(spark, landing, UTILITY1)[:3]
    for p in periods:
        jobs.refresh_utility_period(spark, lake, landing, "utility1", p, "t1")
    tables = [("utility1", t) for t in jobs.utility_tables(UTILITY1)]
    before = _snapshot(lake, tables)
    jobs.refresh_utility_period(spark, lake, landing, "utility1", periods[-1], "t1")
    assert _snapshot(lake, tables) == before


def test_rebuilding_marts_changes_only_processing_time(spark, data_dir):
    landing = os.path.join(data_dir, "odd")
    lake = Lake.fresh(spark, "t")
    jobs.load_registry(spark, lake, landing)
    jobs.build_silver_from_history(spark, lake, landing, ["utility1", "utility2"], "t0")
    jobs.refresh_marts_run(spark, lake, landing, None, "t1")
    tables = [("gold", GOLD_NETWORK_TABLE), ("gold", GOLD_DER_TABLE)]
    first = _snapshot(lake, tables, drop=["processed_timestamp"])
    jobs.refresh_marts_run(spark, lake, landing, None, "t2")
    assert _snapshot(lake, tables, drop=["processed_timestamp"]) == first
    stamps = {r[0] for r in lake.read("gold", GOLD_DER_TABLE).select("processed_timestamp").distinct().collect()}
    assert stamps == {"t2"}
    served = lake.read("platinum", "gold_der_materialized_view").where(F.col("processed_timestamp") == "t2").count()
    assert served == lake.read("gold", GOLD_DER_TABLE).count()
