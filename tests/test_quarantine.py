import os

from pyspark.sql import functions as F

from gridlake.plans import quarantine
from gridlake.sources.lake import Lake
from gridlake.sources.landing import read_feed
from gridlake.specs import FEEDS, U1_CIRCUITS, U2_CIRCUITS

SCHEMA = "Master_CDF string, color string, hca_refresh_date string, delivery_period string"


def test_each_reason_on_hand_made_rows(spark):
    rows = [
        ("a", "red", "2024/05/02", "2024-09"),
        ("a", "red", "2024/05/01", "2024-09"),  # kept: the earlier date
        ("a", "red", "2024/05/02", "2024-10"),  # another month
        ("b", "blue", "n/a", "2024-09"), ("b", "blue", "n/a", "2024-09"),  # repeats are no conflict
        ("b", None, "2024/05/01", "2024-09"), ("b", None, "2024/05/01", "2024-09"),
        (None, "red", None, "2024-09"),
        (None, "red", None, "2024-13"), ("c", "red", None, None), ("c", "red", None, ""), ("c", "red", None, "2024-09\n"),
    ]
    found = quarantine.rejected_rows(U2_CIRCUITS, spark.createDataFrame(rows, SCHEMA))
    assert {(r.Master_CDF, r.delivery_period, r.reason, r.copies) for r in found.collect()} == {
        ("a", "2024-09", "conflict", 1), ("b", "2024-09", "conflict", 2), (None, "2024-09", "no_key", 1),
        (None, "2024-13", "period", 1), ("c", None, "period", 1), ("c", "", "period", 1), ("c", "2024-09\n", "period", 1),
    }


def test_loading_a_month_again_replaces_its_rows(spark):
    lake = Lake.fresh(spark, "t")
    bad = spark.createDataFrame([(None, "red", None, "2024-09"), (None, "red", None, "2024-10")], SCHEMA)
    assert quarantine.quarantine_feed(lake, U2_CIRCUITS, bad).count() == 2
    mended = spark.createDataFrame([("a", "red", None, "2024-09")], SCHEMA)
    quarantine.quarantine_month(lake, U2_CIRCUITS, mended, "2024-09")
    left = lake.read(U2_CIRCUITS.utility, quarantine.quarantine_table(U2_CIRCUITS))
    assert [r.delivery_period for r in left.collect()] == ["2024-10"]


def test_kept_and_rejected_rows_are_all_rows(spark, data_dir):
    folder = os.path.join(data_dir, "odd")
    found = quarantine.quarantine_rejected_rows(spark, folder)
    copies = {r[0]: r[1] for r in found.groupBy("table_name").agg(F.sum("copies")).collect()}
    for feed in FEEDS:
        rows = read_feed(spark, folder, feed.name)
        usable = rows.where(quarantine.is_month())
        if feed.name != U1_CIRCUITS.name:
            usable = usable.where(F.col(feed.key).isNotNull())
            usable = usable.join(quarantine.bronze_choice(feed, usable.distinct()).select(
                F.struct(*rows.columns).alias("kept")), F.struct(*(F.col(c) for c in rows.columns)).eqNullSafe(F.col("kept")))
        assert usable.count() + copies.get(feed.name, 0) == rows.count()
