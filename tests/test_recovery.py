"""Stopped writes and streams leave nothing behind that harms the next run; sums and merges lose no value."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from gridlake.functions import exact_avg, exact_sum
from gridlake.operators.upsert import merge_by_key
from gridlake.plans import jobs as load_jobs
from gridlake.plans import loads
from gridlake.sources.lake import LOAD_LOG_TABLE, Lake
from gridlake.sources.landing import feed_periods, read_feed
from gridlake.specs import DEFAULT_TS, U2_INSTALLED, U2_PLANNED
from gridlake.streaming import jobs


def test_sums_keep_values_too_large_for_decimals(spark):
    values = spark.createDataFrame([(1e30,), (2.0,), (None,)], "x double")
    assert values.agg(exact_sum("x"), exact_avg("x")).first()[:] == (1e30 + 2, (1e30 + 2) / 2)
    assert values.where("x < 5").agg(exact_sum("x"), exact_avg("x")).first()[:] == (2.0, 2.0)


def test_merge_keeps_stored_columns_that_the_source_lacks(spark):
    target = spark.createDataFrame([(1, "a", "keep"), (2, "b", "stay"), (None, "c", "null key")], "k int, v string, w string")
    source = spark.createDataFrame([(1, "b"), (3, "new"), (None, "d")], "k int, v string")
    rows = {tuple(r) for r in merge_by_key(target, source, ["k"]).collect()}
    assert rows == {(1, "b", "keep"), (2, "b", "stay"), (3, "new", None), (None, "d", "null key")}


def test_rows_without_a_period_are_an_error(spark):
    with pytest.raises(ValueError):
        feed_periods(spark.createDataFrame([("2024-09",), ("",)], "delivery_period string"))


def test_versions_expire_and_a_leftover_folder_blocks_nothing(spark):
    lake = Lake.fresh(spark, "v")
    for i in range(3):
        lake.upsert("gold", "t", spark.createDataFrame([(i, i)], "k int, v int"), ["k"])
    folder = f"{lake.root}/gold".removeprefix("file:")
    os.makedirs(os.path.join(folder, "t__v000004"))  # as a stopped write would leave it
    lake.upsert("gold", "t", spark.createDataFrame([(3, 3)], "k int, v int"), ["k"])
    assert lake.expire_versions("gold", "t", keep=2) == 2
    assert lake.read("gold", "t").count() == 4


def test_unknown_utility_fails_before_any_write(spark, data_dir):
    lake = Lake.fresh(spark, "u")
    with pytest.raises(load_jobs.InactiveUtilityError):
        loads.refresh_utility(spark, os.path.join(data_dir, "sf0.001"), "utility9", lake=lake)
    assert not lake.exists("registry", load_jobs.REGISTRY_TABLE)


def test_runs_side_by_side_log_their_own_writes(spark):
    lake = Lake.fresh(spark, "log")
    lake.database("registry")
    rows = spark.createDataFrame([(1,)], "k int")

    def run(name):
        with lake.logged(name):
            load_jobs.side_by_side([lambda: lake.publish(name, "t", rows), lambda: lake.publish(name, "s", rows)])

    load_jobs.side_by_side([lambda: run("one"), lambda: run("two")])
    logged = lake.read("registry", LOAD_LOG_TABLE).groupBy("job").count().collect()
    assert sorted(map(tuple, logged)) == [("one", 2), ("two", 2)]


@pytest.mark.parametrize("stop_at", range(1, 6))
def test_summary_stream_stopped_between_writes_loses_nothing(spark, data_dir, monkeypatch, stop_at):
    landing = os.path.join(data_dir, "sf0.001")
    root = tempfile.mkdtemp(prefix="stream-test-")
    paths = []
    for feed in (U2_INSTALLED, U2_PLANNED):
        source = os.path.join(root, feed.name)
        rows = read_feed(spark, landing, feed.name)
        for months in (rows.where(F.col("delivery_period") <= "2024-11"), rows.where(F.col("delivery_period") > "2024-11")):
            months.coalesce(1).write.mode("append").parquet(source)
        paths.append(jobs.StreamPaths(source, os.path.join(root, f"{feed.name}-ckpt")))
    lake = Lake.fresh(spark, "s")
    publish, calls = Lake.publish, []

    def failing(self, namespace, table, df):
        calls.append(table)
        if len(calls) == 5 + stop_at:  # in the second batch
            raise RuntimeError("stopped for the test")
        return publish(self, namespace, table, df)

    monkeypatch.setattr(Lake, "publish", failing)
    with pytest.raises(Exception, match="stopped for the test"):
        jobs.stream_der_summary(spark, *paths, lake, DEFAULT_TS, max_files=1)
    got = jobs.stream_der_summary(spark, *paths, lake, DEFAULT_TS, max_files=1)
    expected = loads.gold_der_details(spark, landing).where("utility_name = 'utility2'").select(*got.columns)
    assert sorted(map(str, got.collect())) == sorted(map(str, expected.collect()))
