"""Queries whose result SQL cannot state, checked by brute force or by their properties."""

import os

import pandas as pd
from pyspark.sql import functions as F

from gridlake.plans import analytics, jobs, reports
from gridlake.sources.landing import read_feed
from gridlake.specs import DEFAULT_TS, FEEDS, UTILITY2


def test_queue_walk_matches_sequential_replay(spark, data_dir):
    landing = os.path.join(data_dir, "sf0.001")
    got = analytics.queue_capacity_allocation(spark, landing).toPandas()
    silver = jobs.final_silver(spark, landing, UTILITY2, DEFAULT_TS)
    circuits = silver["circuits"].toPandas()
    der = silver["der"].toPandas()
    der["loc"] = der["der_interconnection_location"].str.strip(" ")
    installed = der["der_status"] == "Installed"
    cap = {}
    for _, c in circuits.dropna(subset=["circuit_id"]).iterrows():
        hc = 0.0 if pd.isna(c["feeder_max_hc"]) else c["feeder_max_hc"]
        used = der[installed & (der["loc"] == c["circuit_id"])]["der_nameplate_rating"].sum(skipna=True)
        cap[c["circuit_id"]] = hc * 1000 - used
    req = der[~installed & der["interconnection_queue_request_id"].notna() & der["loc"].isin(cap.keys())].copy()
    pos = req["interconnection_queue_position"].str.strip(" ")
    req["pos"] = [int(p) if isinstance(p, str) and p.isdigit() else None for p in pos]
    req["last"] = req["pos"].isna()
    req = req.sort_values(["loc", "last", "pos", "interconnection_queue_request_id"])
    expected = {}
    for loc, group in req.groupby("loc", sort=False):
        left = cap[loc]
        for _, r in group.iterrows():
            rating = 0.0 if pd.isna(r["der_nameplate_rating"]) else r["der_nameplate_rating"]
            ok = rating <= left
            if ok:
                left -= rating
            expected[int(r["interconnection_queue_request_id"])] = (loc, ok, left)
    assert len(got) == len(expected)
    for _, r in got.iterrows():
        loc, ok, left = expected[int(r["interconnection_queue_request_id"])]
        assert (r["circuit_id"], bool(r["accepted"])) == (loc, ok)
        assert abs(r["remaining_kw"] - left) < 1e-6


def test_approx_distinct_keys_within_five_percent(spark, data_dir):
    landing = os.path.join(data_dir, "sf0.01")
    est = {(r.table_name, r.delivery_period): r.est_keys for r in reports.approx_distinct_keys(spark, landing).collect()}
    for feed in FEEDS:
        exact = read_feed(spark, landing, feed.name).groupBy("delivery_period").agg(F.count_distinct(feed.key).alias("n"))
        for r in exact.collect():
            assert abs(est[(feed.name, r.delivery_period)] - r.n) <= 0.05 * r.n


def test_approx_quantiles_rank_within_one_percent(spark, data_dir):
    landing = os.path.join(data_dir, "sf0.01")
    got = analytics.approx_hosting_capacity_quantiles(spark, landing).collect()
    gold = jobs.final_gold_network(spark, landing, DEFAULT_TS).where(F.col("feeder_max_hc").isNotNull()).toPandas()
    for r in got:
        values = sorted(gold[gold.utility_name == r.utility_name]["feeder_max_hc"])
        n = len(values)
        lo = sum(v < r.value for v in values) + 1
        hi = sum(v <= r.value for v in values)
        target = r.q * n
        assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1


def test_heavy_locations_threshold(spark, data_dir):
    landing = os.path.join(data_dir, "sf0.01")
    df = read_feed(spark, landing, "utility_2_planned_der").where(F.col("DER_INTERCONNECTION_LOCATION").isNotNull())
    n = df.count()
    counts = {r[0]: r[1] for r in df.groupBy("DER_INTERCONNECTION_LOCATION").count().collect()}
    got = {r.location: r.est_rows for r in analytics.approx_heavy_locations(spark, landing).collect()}
    for loc, c in counts.items():
        if c >= 0.01 * n:
            assert loc in got and abs(got[loc] - c) <= 0.001 * n
        if c < 0.005 * n:
            assert loc not in got


def test_linkage_rests_on_evidence(spark, data_dir):
    landing = os.path.join(data_dir, "sf0.01")
    links = analytics.request_to_installation_linkage(spark, landing).toPandas()
    assert len(links) > 0
    assert links["der_id"].is_unique and links["interconnection_queue_request_id"].is_unique
    assert (links["last_queued_period"] < links["installed_period"]).all()
    ratio = links["installed_kw"] / links["requested_kw"]
    assert ratio.between(1 / analytics.RATING_STEP, analytics.RATING_STEP).all()


def test_linkage_takes_the_longest_waiting_request(spark, tmp_path):
    """Rows made up for the test: two requests, an installation before either, and two after them."""
    installed = [(1, "2024-09"), (2, "2024-12"), (3, "2025-01"), (4, "2025-01")]
    planned = [(11, "2024-09"), (12, "2024-10"), (13, "2025-01")]
    for name, key, rows in (("utility_2_install_der", "DER_ID", installed),
                            ("utility_2_planned_der", "INTERCONNECTION_QUEUE_REQUEST_ID", planned)):
        df = spark.createDataFrame([(i, p, " A_1 ", "Solar", 100.0) for i, p in rows],
                                   f"{key} bigint, delivery_period string, DER_INTERCONNECTION_LOCATION string, "
                                   "DER_TYPE string, DER_NAMEPLATE_RATING double")
        df.write.parquet(str(tmp_path / f"{name}.parquet"))
    links = analytics.request_to_installation_linkage(spark, str(tmp_path)).collect()
    assert sorted((r.der_id, r.interconnection_queue_request_id) for r in links) == [(2, 11), (3, 12)]


def test_label_harmonisation_covers_every_row(spark, data_dir):
    landing = os.path.join(data_dir, "odd")
    labels = analytics.label_harmonisation(spark, landing).toPandas()
    assert labels["shared_label"].notna().all()
    u2_types = labels[(labels.utility_name == "utility2") & (labels.field == "der_type")]
    total = sum(read_feed(spark, landing, f).count() for f in ("utility_2_install_der", "utility_2_planned_der"))
    assert u2_types["rows"].sum() == total
    solar = u2_types[u2_types.raw_label.fillna("").str.strip().str.lower() == "solar"]
    assert set(solar["shared_label"]) <= {"solar"}
