"""Writes: month replacement, upserts and whole-table publishing."""

import pytest
from pyspark.sql import functions as F

from gridlake.operators.conform import stamp_batch
from gridlake.operators.upsert import DuplicateKeyError
from gridlake.sources.lake import Lake, PeriodMismatchError

SCHEMA = "k bigint, v string, delivery_period string"


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_replace_period_keeps_other_months(spark):
    lake = Lake.fresh(spark, "t")
    m1 = spark.createDataFrame([(1, "a", "2025-01")], SCHEMA)
    m2 = spark.createDataFrame([(2, "b", "2025-02"), (3, "c", "2025-02")], SCHEMA)
    lake.replace_period("u", "raw", stamp_batch(m1, "2025", "1", "t1"), "2025", "1")
    lake.replace_period("u", "raw", stamp_batch(m2, "2025", "2", "t1"), "2025", "2")
    empty = spark.createDataFrame([], SCHEMA)
    lake.replace_period("u", "raw", stamp_batch(empty, "2025", "2", "t2"), "2025", "2")
    assert _rows(lake.read("u", "raw").select("k", "month_of_data")) == [(1, "1")]


def test_replace_period_rejects_foreign_rows(spark):
    lake = Lake.fresh(spark, "t")
    good = spark.createDataFrame([(1, "a", "2025-02")], SCHEMA)
    lake.replace_period("u", "raw", stamp_batch(good, "2025", "2", "t"), "2025", "2")
    bad = spark.createDataFrame([(2, "b", "2025-02"), (3, "c", "2025-03")], SCHEMA)
    with pytest.raises(PeriodMismatchError):
        lake.replace_period("u", "raw", stamp_batch(bad, "2025", "2", "t"), "2025", "2")
    assert _rows(lake.read("u", "raw").select("k")) == [(1,)]


def test_read_period_needs_both_parts(spark):
    lake = Lake.fresh(spark, "t")
    with pytest.raises(ValueError):
        lake.read_period("u", "raw", "2025", None)


def test_upsert_replaces_inserts_and_keeps(spark):
    lake = Lake.fresh(spark, "t")
    target = spark.createDataFrame([(1, "a"), (2, "b"), (None, "n")], "k bigint, v string")
    source = spark.createDataFrame([(2, None), (3, "c"), (None, "m")], "k bigint, v string")
    lake.upsert("u", "cur", target, ["k"])
    report = lake.upsert("u", "cur", source, ["k"])
    assert _rows(lake.read("u", "cur")) == sorted([(1, "a"), (2, None), (3, "c"), (None, "m")], key=str)
    assert (report.rows_in, report.rows_before, report.rows_after) == (3, 3, 4)
    lake.upsert("u", "cur", source, ["k"])
    assert lake.read("u", "cur").count() == 4


def test_upsert_rejects_repeated_key(spark):
    lake = Lake.fresh(spark, "t")
    lake.upsert("u", "cur", spark.createDataFrame([(1, "a")], "k bigint, v string"), ["k"])
    with pytest.raises(DuplicateKeyError):
        lake.upsert("u", "cur", spark.createDataFrame([(2, "a"), (2, "b")], "k bigint, v string"), ["k"])
    assert _rows(lake.read("u", "cur")) == [(1, "a")]


def test_composite_key_keeps_both_utilities(spark):
    lake = Lake.fresh(spark, "t")
    rows = spark.createDataFrame([("utility1", "solar", "x", 1.0), ("utility2", "solar", "x", 2.0)],
                                 "utility_name string, der_type string, der_status string, n double")
    lake.upsert("gold", "g", rows, ["utility_name", "der_type", "der_status"])
    assert lake.read("gold", "g").count() == 2


def test_publish_switches_readers_to_new_copy(spark):
    lake = Lake.fresh(spark, "t")
    lake.publish("p", "serving", spark.range(3).withColumn("x", F.lit(1)))
    lake.publish("p", "serving", spark.range(5).withColumn("x", F.lit(2)))
    assert lake.read("p", "serving").count() == 5


def test_unvalidated_empty_batch_still_empties_the_month(spark):
    lake = Lake.fresh(spark, "t")
    m1 = spark.createDataFrame([(1, "a", "2025-01")], SCHEMA)
    m2 = spark.createDataFrame([(2, "b", "2025-02")], SCHEMA)
    lake.replace_period("u", "raw", stamp_batch(m1, "2025", "1", "t"), "2025", "1", validate=False)
    lake.replace_period("u", "raw", stamp_batch(m2, "2025", "2", "t"), "2025", "2", validate=False)
    empty = spark.createDataFrame([], SCHEMA)
    lake.replace_period("u", "raw", stamp_batch(empty, "2025", "2", "t"), "2025", "2", validate=False)
    assert _rows(lake.read("u", "raw").select("k", "month_of_data")) == [(1, "1")]


def test_refresh_logs_load_counts(spark, data_dir):
    import json
    import os

    from gridlake.plans import jobs

    landing = os.path.join(data_dir, "odd")
    lake = Lake.fresh(spark, "t")
    jobs.load_registry(spark, lake, landing)
    jobs.refresh_utility_period(spark, lake, landing, "utility1", "2024-09", "t1")
    log = {r.table_name: json.loads(r.metrics) for r in lake.read("registry", "load_log").collect()}
    bronze = log["bronze_utility1_circuits/2024-9"]
    assert bronze["removed"] == bronze["raw.rows"] - lake.read("utility1", "bronze_utility1_circuits").count()
    assert log["silver_utility1_circuits"]["sections_dropped"] >= 0
    assert "installed.failed_name_plate_rating" in log["silver_utility1_der"]
    with pytest.raises(jobs.InactiveUtilityError):
        jobs.refresh_utility_period(spark, lake, landing, "utility3", "2024-09", "t1")


def test_upsert_counts_every_batch(spark):
    lake = Lake.fresh(spark, "t")
    counts = []
    for keys in ([1, 2], [], [2, None, 3]):
        batch = spark.createDataFrame([(k, "a") for k in keys], "k int, v string").distinct()
        report = lake.upsert("u", "t", batch, ["k"], check_unique=False)
        counts.append((report.rows_in, report.rows_before, report.rows_after))
    assert counts == [(2, 0, 2), (0, 2, 2), (3, 2, 4)]


def test_upsert_computes_its_batch_once(spark):
    from gridlake.operators.upsert import merge_by_key

    stored = spark.range(5).selectExpr("id AS k", "'old' AS v")
    batch = spark.range(3, 8).groupBy("id").count().selectExpr("id AS k", "string(count) AS v")
    plan = merge_by_key(stored, batch, ["k"])._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Aggregate") == 1 and "Join" not in plan


def test_bronze_load_counts_dates_that_do_not_convert(spark):
    from gridlake import specs
    from gridlake.plans import layers

    feed = next(f for u in specs.UTILITIES.values() for f in u.feeds if f.date_prefix_columns)
    column = feed.date_prefix_columns[0]
    raw = spark.createDataFrame([("2024/05/01 00:00:00",), ("soon",), (None,)], f"{column} string")
    assert layers.failed_dates(feed, raw) == {f"failed_{column}": 1}


def test_csv_reader_sets_malformed_lines_aside(spark, tmp_path):
    from gridlake.schemas import ddl_schema
    from gridlake.sources.landing import count_malformed, read_feed_csv

    # Made-up delivery with one line whose number does not parse and one with a missing field.
    (tmp_path / "part.csv").write_text('id,name,amount\n1," a ",2.5\n2,"",x\n3,c\n4,,7\n', encoding="utf-8")
    schema = ddl_schema("id bigint, name string, amount double")
    good, bad = read_feed_csv(spark, str(tmp_path), schema, set_aside=True)
    assert sorted(tuple(r) for r in good.collect()) == [(1, " a ", 2.5), (4, None, 7.0)]
    assert count_malformed(bad) == 2
    with pytest.raises(Exception):
        read_feed_csv(spark, str(tmp_path), schema).collect()


def test_csv_files_without_line_breaks_are_split(spark, tmp_path):
    from gridlake.schemas import ddl_schema
    from gridlake.sources.landing import read_feed_csv

    (tmp_path / "feed.csv").write_text("k,v\n" + "".join(f"{i},row {i}\n" for i in range(20_000)))
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "32k")
    try:
        whole, split = (
            read_feed_csv(spark, str(tmp_path), ddl_schema("k int, v string"), line_breaks=b) for b in (True, False)
        )
        assert whole.rdd.getNumPartitions() == 1 < split.rdd.getNumPartitions()
        assert whole.exceptAll(split).isEmpty() and split.count() == 20_000
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)


def test_small_batch_rewrites_only_its_bucket(spark):
    lake = Lake.fresh(spark, "t", bucket_rows=100)
    rows = spark.range(1000).selectExpr("id AS k", "'old' AS v")
    for _ in range(2):  # the second load spreads the rows over buckets
        lake.upsert("u", "t", rows, ["k"])
    before = lake.versions("u").current("t")
    report = lake.upsert("u", "t", spark.createDataFrame([(7, "new")], "k bigint, v string"), ["k"])
    after = lake.versions("u").current("t")
    assert (before.buckets, len(set(after.parts) - set(before.parts))) == (16, 1)
    assert (report.rows_in, report.rows_before, report.rows_after) == (1, 1000, 1000)
    assert _rows(lake.read("u", "t").where("v = 'new'")) == [(7, "new")] and lake.read("u", "t").count() == 1000
    changed = lake.changed_keys("u", "t", ["k"], since=before.number)
    assert _rows(changed) == [(7, "update")]


def test_upsert_removes_keys_and_leaves_equal_rows(spark):
    lake = Lake.fresh(spark, "t", bucket_rows=2)
    schema = "k int, v double, ts string"
    for _ in range(2):
        lake.upsert("u", "t", spark.createDataFrame([(i, float("nan"), "1") for i in range(8)] + [(None, None, "1")], schema), ["k"])
    start = lake.versions("u").current("t").number
    batch = spark.createDataFrame([(1, float("nan"), "2"), (2, 0.5, "2"), (9, 0.5, "2"), (None, None, "2")], schema)
    gone = spark.createDataFrame([(3,), (77,)], "k int")
    report = lake.upsert("u", "t", batch, ["k"], unless_equal_but=["ts"], gone=gone)
    assert (report.rows_in, report.rows_before, report.rows_after) == (2, 9, 9)
    assert _rows(lake.read("u", "t").where("ts = '2'").select("k")) == [(2,), (9,)]
    assert lake.read("u", "t").where("k = 3").isEmpty()
    assert _rows(lake.changed_keys("u", "t", ["k"], start, ["ts"])) == [(2, "update"), (3, "delete"), (9, "insert")]


def test_columns_that_change_keep_all_rows(spark):
    lake = Lake.fresh(spark, "t", bucket_rows=2)
    for _ in range(2):
        lake.upsert("u", "t", spark.range(9).selectExpr("int(id) AS k", "'a' AS v"), ["k"])
    lake.upsert("u", "t", spark.createDataFrame([(1, "b", 5)], "k bigint, v string, w int"), ["k"])
    assert lake.read("u", "t").count() == 9 and _rows(lake.read("u", "t").where("w = 5")) == [(1, "b", 5)]


def test_any_session_removes_old_versions_and_leftovers(spark, monkeypatch):
    from gridlake.sources.versions import Versions

    lake = Lake.fresh(spark, "t", bucket_rows=10)
    for period, rows in (("2025-01", 40), ("2025-02", 41), ("2025-02", 42), ("2025-03", 43)):
        with lake.logged("load", period):
            lake.upsert("u", "t", spark.range(rows).selectExpr("id AS k", "'a' AS v"), ["k"])
    with monkeypatch.context() as stopped:
        stopped.setattr(Versions, "publish", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            lake.upsert("u", "t", spark.range(50).selectExpr("id AS k", "'b' AS v"), ["k"])
    other = Lake(spark, lake.root, lake.prefix)
    store = other.versions("u")
    assert other.read("u", "t").where("v = 'b'").isEmpty()
    assert other.expire_versions("u", "t", keep=2) == 2  # February was loaded twice
    assert [(v.period, v.rows, store.read(v).count()) for v in store.all("t")] == [("2025-02", 42, 42), ("2025-03", 43, 43)]
    stored = {r[0] for v in store.all("t") for r in spark.sql(f"SHOW PARTITIONS `{store.database}`.`{v.data}`").collect()}
    assert {p.partition("=")[2] for p in stored} <= {p for v in store.all("t") for p in v.parts}
    assert other.expire_versions("u", "t", keep=5) == 0
    with pytest.raises(ValueError):
        other.expire_versions("u", "t", keep=0)
