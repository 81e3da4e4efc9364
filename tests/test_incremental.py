"""Silver updates from changed keys, withdrawn months and expired versions, against loads from scratch."""

import os

import pytest
from pyspark.sql import functions as F

from gridlake.operators.upsert import changed_keys
from gridlake.plans import changes, corrections, jobs, loads, upkeep
from gridlake.sources.lake import Lake
from gridlake.sources.landing import read_feed
from gridlake.specs import DEFAULT_TS, FEEDS, GOLD_DER_TABLE, GOLD_NETWORK_TABLE, TS_COL, UTILITIES, UTILITY2


def rows(df, drop=(TS_COL,)):
    found = [[round(v, 6) if isinstance(v, float) else v for v in r] for r in df.drop(*drop).collect()]
    return sorted(map(str, found))


@pytest.fixture(scope="module")
def landing(spark, data_dir, tmp_path_factory):
    """The last three delivered months of the odd tables."""
    folder = str(tmp_path_factory.mktemp("landing"))
    write_feeds(spark, os.path.join(data_dir, "odd"), folder, lambda name: F.col("delivery_period") >= "2024-12")
    return folder


def write_feeds(spark, source, folder, wanted):
    read_feed(spark, source, jobs.REGISTRY_TABLE).write.parquet(f"{folder}/{jobs.REGISTRY_TABLE}.parquet")
    for feed in FEEDS:
        read_feed(spark, source, feed.name).where(wanted(feed.name)).write.parquet(f"{folder}/{feed.name}.parquet")


def test_listed_changes_equal_states_compared_month_by_month(spark, landing):
    lake = Lake.fresh(spark, "t", bucket_rows=200)
    got = changes.incremental_silver_load(spark, landing, lake=lake)
    periods = jobs.utility_periods(spark, landing, UTILITY2)
    expected = []
    for utility, table, keys in changes.silver_tables():
        kind = "circuits" if table == utility.silver_circuits_table else "der"
        before = None
        for period in periods:
            after = jobs.final_silver(spark, landing, utility, DEFAULT_TS, period, (kind,))[kind]
            found = changed_keys(before, after, keys, [TS_COL]).collect()
            expected += [str([table, period, *(r[k] if k in keys else None for k in changes.KEY_TYPES), r.change]) for r in found]
            before = after
        assert rows(lake.read(utility.name, table)) == rows(before)
    assert rows(got) == sorted(expected)
    with lake.logged("again", periods[-1]):
        changes.load_changes(lake, "later")
    assert got.count() == len(expected)
    assert lake.read(UTILITY2.name, UTILITY2.silver_der_table).where(F.col(TS_COL) == "later").isEmpty()


def test_a_failed_silver_load_is_made_good_by_the_next(spark, landing, monkeypatch):
    lake = Lake.fresh(spark, "t", bucket_rows=200)
    jobs.load_registry(spark, lake, landing)
    periods = jobs.utility_periods(spark, landing, UTILITY2)
    for period in periods[:3]:
        with monkeypatch.context() as broken:
            if period == periods[1]:
                broken.setattr(jobs, "load_silver", lambda *_: 1 / 0)
                with pytest.raises(ZeroDivisionError):
                    jobs.refresh_utility_period(spark, lake, landing, "utility2", period, DEFAULT_TS)
                continue
            jobs.refresh_utility_period(spark, lake, landing, "utility2", period, DEFAULT_TS)
    whole = jobs.final_silver(spark, landing, UTILITY2, DEFAULT_TS, periods[2])
    assert rows(lake.read("utility2", UTILITY2.silver_der_table)) == rows(whole["der"])
    assert rows(lake.read("utility2", UTILITY2.silver_circuits_table)) == rows(whole["circuits"])


def test_withdrawn_months_leave_no_trace(spark, landing, tmp_path, monkeypatch):
    taken, without = {"utility1": "2024-12", "utility2": "2025-01"}, str(tmp_path)
    period = {f.name: taken[f.utility] for f in FEEDS}
    write_feeds(spark, landing, without, lambda name: F.col("delivery_period") != period[name])
    lake, clean = Lake.fresh(spark, "t", bucket_rows=500), Lake.fresh(spark, "t")
    loads.backfill_all_periods(spark, without, clean)
    loads.backfill_all_periods(spark, landing, lake)
    with monkeypatch.context() as stopped:  # between silver and gold
        stopped.setattr(corrections, "withdraw_from_gold", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            corrections.withdraw(lake, "utility2", taken["utility2"], DEFAULT_TS)
    for utility in ("utility2", "utility1", "utility1"):
        corrections.withdraw(lake, utility, taken[utility], DEFAULT_TS)
    tables = [(u, t) for u in taken for t in jobs.utility_tables(UTILITIES[u])]
    tables += [("gold", GOLD_NETWORK_TABLE), ("gold", GOLD_DER_TABLE)] + [("platinum", t) for t in jobs.PLATINUM_TABLES.values()]
    for namespace, table in tables:
        assert rows(lake.read(namespace, table)) == rows(clean.read(namespace, table)), table
    # Each month left one version; expiring them from another session keeps the newest ones as they are.
    other = Lake(spark, lake.root, lake.prefix)
    left = upkeep.expire_versions(other, keep=2).collect()
    assert len(left) == 26 and {r.period for r in left} == {"2025-01", "2025-02"}
    current = {r.table_name: r.rows for r in left if r.period == "2025-02"}
    assert all(lake.read(ns, t).count() == current[t] for ns, t in tables if t in current)
    assert sorted(upkeep.expire_versions(lake, keep=9).collect()) == sorted(left)
