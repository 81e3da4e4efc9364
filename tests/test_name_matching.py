"""Suggested column names, on rows made up for the tests."""

import datetime as dt
import math
import random

from gridlake.operators.name_matching import suggest_names, value_shares

SCHEMA = {"site": "string", "code": "string", "rating": "double", "cost": "double", "requests": "long", "agreed": "date"}


def deliveries(seed, n):
    made = random.Random(seed)
    return [
        (f"{made.randrange(100, 999)} Elm St", made.choice(["PV", "PV", "ESS", None]), made.uniform(1, 20),
         made.choice([0.0, math.nan, math.inf, made.uniform(1e4, 1e5)]), made.randrange(50), dt.date(2023, 1, 1) + dt.timedelta(made.randrange(400)))
        for _ in range(n)
    ]


def table(spark, rows, names, order):
    columns = list(SCHEMA)
    return spark.createDataFrame(
        [tuple(r[i] for i in order) for r in rows], ", ".join(f"{names[i]} {SCHEMA[columns[i]]}" for i in order)
    )


def test_names_follow_values_not_names_or_order(spark):
    standard = list(SCHEMA)
    known = table(spark, deliveries(1, 400), standard, range(6))
    for names, order in ((["c1", "c2", "c3", "c4", "c5", "c6"], range(6)), (["code", "site", "type", "column", "value", "x"], (5, 3, 1, 0, 2, 4))):
        found = suggest_names(table(spark, deliveries(2, 150), names, order), known).collect()
        assert {r.unknown_column: r.standard_name for r in found} == dict(zip(names, standard))
        assert all(0 < r.confidence <= 1 for r in found)


def test_a_column_like_no_other_has_no_name(spark):
    known = table(spark, deliveries(1, 50), list(SCHEMA), range(6))
    unknown = spark.createDataFrame([(True, 5), (None, 7)], "flag boolean, n long")
    assert sorted(map(tuple, suggest_names(unknown, known).select("unknown_column", "standard_name").collect())) == [("flag", None), ("n", "requests")]
    assert suggest_names(unknown.limit(0), known).where("standard_name is null and confidence = 0").count() == 2


def test_values_are_described_after_they_are_counted(spark, capsys):
    known = table(spark, deliveries(1, 50), list(SCHEMA), range(6))
    value_shares(known).explain()
    plan = capsys.readouterr().out  # from the last step up to the first
    assert 0 < plan.rindex("regexp_replace") < plan.rindex("HashAggregate")
