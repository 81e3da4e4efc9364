"""Identifying column sets, against every set counted in plain Python."""

import os

import pytest
from pyspark.sql import functions as F
from gridlake.plans import analytics
from gridlake.sources.landing import read_feed
from gridlake.specs import FEEDS, U1_INSTALLED, U2_INSTALLED


def test_capacity_holds_ratings_of_any_size(spark, data_dir, tmp_path):
    for feed in FEEDS:
        if feed in (U1_INSTALLED, U2_INSTALLED):
            rows = read_feed(spark, os.path.join(data_dir, "odd"), feed.name)
            if feed == U2_INSTALLED:  # one made-up rating beyond every decimal type
                extra = rows.limit(1).withColumns({"DER_ID": F.lit(-1).cast("long"), "DER_NAMEPLATE_RATING": F.lit(1e40)})
                rows = rows.unionByName(extra.withColumn("delivery_period", F.lit("2025-01")))
            rows.write.parquet(f"{tmp_path}/{feed.name}.parquet")
    found = analytics.cumulative_installed_capacity(spark, str(tmp_path)).where("utility_name = 'utility2'").collect()
    assert {r.delivery_period: r.total_kw > 1e39 for r in found}["2025-01"] and min(r.total_kw for r in found) < 1e15
