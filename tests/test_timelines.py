"""Month-by-month tables agree with the tables computed from the history up to each month."""

import os

import pytest
from pyspark.sql import functions as F

from gridlake.plans import analytics, jobs, timelines
from gridlake.sources.landing import feed_periods, read_feed
from gridlake.specs import DEFAULT_TS, U2_PLANNED, UTILITY1, UTILITY2


def rows(df):
    return sorted((tuple(round(v, 6) if isinstance(v, float) else v for v in r) for r in df.collect()), key=str)


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_project_history_reads_back_every_month(spark, data_dir, folder):
    landing = os.path.join(data_dir, folder)
    history = timelines.project_history(spark, landing).cache()
    for period in jobs.utility_periods(spark, landing, UTILITY1):
        held = history.where((F.col("valid_from") <= period) & (F.col("valid_to").isNull() | (F.col("valid_to") > period)))
        silver = jobs.final_silver(spark, landing, UTILITY1, DEFAULT_TS, as_of=period, tables=("der",))["der"]
        assert rows(held.drop("valid_from", "valid_to")) == rows(silver.drop("processed_timestamp"))


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_headroom_history_equals_each_months_headroom(spark, data_dir, folder):
    landing = os.path.join(data_dir, folder)
    history = timelines.circuit_der_headroom_history(spark, landing).cache()
    periods = sorted({p for u in (UTILITY1, UTILITY2) for p in jobs.utility_periods(spark, landing, u)})
    for period in (periods[1], periods[-1]):
        silver = {u.name: jobs.final_silver(spark, landing, u, DEFAULT_TS, as_of=period) for u in (UTILITY1, UTILITY2)}
        assert rows(history.where(F.col("delivery_period") == period).drop("delivery_period", "added_kw")) == rows(
            analytics.headroom(silver))
    last = {}
    for r in history.orderBy("delivery_period").collect():
        key, total = (r.utility_name, r.circuit), r.installed_kw + r.queued_kw
        assert r.added_kw is None if key not in last else abs(r.added_kw - (total - last[key])) < 1e-3
        last[key] = total


def test_stale_circuits_and_latest_deliveries_make_up_gold(spark, data_dir):
    landing = os.path.join(data_dir, "sf0.001")
    stale = timelines.stale_gold_network_rows(spark, landing).count()
    latest = 0
    for name in ("utility1", "utility2"):
        delivered = timelines.delivered_circuits(spark, landing, name)
        latest += delivered.where(F.col("delivery_period") == feed_periods(delivered)[-1]).count()
    assert stale > 0
    assert stale + latest == jobs.final_gold_network(spark, landing, DEFAULT_TS).count()


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_queue_position_findings_match_a_count_by_hand(spark, data_dir, folder):
    landing = os.path.join(data_dir, folder)
    expected = []
    for period in feed_periods(read_feed(spark, landing, U2_PLANNED.name)):
        silver = jobs.final_silver(spark, landing, UTILITY2, DEFAULT_TS, as_of=period)
        circuits = {r.circuit_id for r in silver["circuits"].collect()} - {None}
        queues = {}
        for r in silver["der"].where("interconnection_queue_request_id is not null").collect():
            place = (r.der_interconnection_location or "").strip(" ")
            if r.der_status != "Installed" and place in circuits:
                queues.setdefault(place, []).append((r.interconnection_queue_position or "").strip(" "))
        for place, positions in queues.items():
            numbers = sorted(int(p) for p in positions if p.isdigit() and len(p) <= 18)
            blank = positions.count("")
            other = len(positions) - len(numbers) - blank
            expected += [(period, place, "blank", None, None, blank)] * (blank > 0)
            expected += [(period, place, "non_numeric", None, None, other)] * (other > 0)
            expected += [(period, place, "repeated", n, n, numbers.count(n)) for n in set(numbers) if numbers.count(n) > 1]
            expected += [(period, place, "gap", a + 1, b - 1, 0) for a, b in zip(numbers, numbers[1:]) if b > a + 1]
    assert expected
    assert rows(timelines.queue_position_gaps(spark, landing)) == sorted(expected, key=str)


def test_charge_estimates_match_a_count_by_hand(spark, data_dir):
    landing = os.path.join(data_dir, "sf0.001")
    der = jobs.final_silver(spark, landing, UTILITY1, DEFAULT_TS, tables=("der",))["der"].toPandas()
    der = der[der.project_status == "Installed"]
    expected = []
    for charge, estimate, charged in (("study", "cesir_est", "total_charge_cesir"),
                                      ("construction", "system_upgrade_est", "total_charges_construction")):
        for der_type, group in der.dropna(subset=[estimate, charged]).groupby("der_type"):
            known = group[group[estimate] > 0]
            ratio = (known[charged] / known[estimate]).median() if len(known) else None
            expected.append((der_type, charge, len(group), group[estimate].sum(), group[charged].sum(),
                             int((group[charged] > group[estimate]).sum()), ratio))
    got = {r[:2]: r[2:] for r in rows(analytics.charge_estimate_accuracy(spark, landing))}
    assert got.keys() == {r[:2] for r in expected}
    for r in expected:
        assert got[r[:2]] == pytest.approx(r[2:], abs=1e-5)
