"""Physical-plan properties that matter at scale."""

import os

from gridlake.plans import analytics, jobs, loads


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scan_period_prunes_partitions(spark, data_dir):
    df = loads.scan_period(spark, os.path.join(data_dir, "sf0.001"))
    plan = _plan(df)
    assert "PartitionFilters: [isnotnull(year_of_data" in plan and "(month_of_data" in plan


def test_current_state_limits_before_the_shuffle(spark, data_dir):
    df = jobs.final_gold_der(spark, os.path.join(data_dir, "sf0.001"), "ts")
    plan = df._jdf.queryExecution().sparkPlan().toString()
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_no_python_or_cartesian_in_relational_queries(spark, data_dir):
    landing = os.path.join(data_dir, "sf0.001")
    for df in (
        jobs.final_gold_der(spark, landing, "ts"),
        jobs.final_gold_network(spark, landing, "ts"),
        analytics.circuit_der_headroom(spark, landing),
        analytics.unmatched_der_references(spark, landing),
    ):
        plan = _plan(df)
        for node in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
            assert node not in plan, node


def test_partition_count_does_not_change_results(spark, data_dir):
    landing = os.path.join(data_dir, "odd")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        results = []
        for n in ("3", "17"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            rows = jobs.final_gold_der(spark, landing, "ts").collect()
            results.append(sorted((tuple(r) for r in rows), key=str))
        assert results[0] == results[1]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
