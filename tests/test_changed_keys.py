"""Which keys changed between two states of a table, on rows made up for the tests."""

import math

from gridlake.operators.upsert import changed_keys

SCHEMA = "id long, name string, note string, rating double, loaded string"


def test_changes_are_found_from_short_digests(spark, capsys):
    old = [(1, "a", None, 0.0, "x"), (2, "a", None, math.nan, "x"), (3, "c", "d", None, "x"), (None, "e", None, 1.0, "x")]
    new = [(1, None, "a", 0.0, "y"), (2, "a", None, math.nan, "y"), (4, None, None, None, "y"), (None, "e", None, 2.0, "y")]
    found = changed_keys(spark.createDataFrame(old, SCHEMA), spark.createDataFrame(new, SCHEMA), ["id"], ["loaded"])
    assert {tuple(r) for r in found.collect()} == {(1, "update"), (3, "delete"), (4, "insert"), (None, "update")}
    found.explain()
    plan = capsys.readouterr().out
    assert "HashAggregate" in plan and "SortAggregate" not in plan  # whole rows would be sorted and shuffled


def test_every_key_of_a_first_state_is_new(spark):
    rows = spark.createDataFrame([(1, None, None, None, "x"), (None, "a", "b", -0.0, "x")], SCHEMA)
    assert {tuple(r) for r in changed_keys(None, rows, ["id"]).collect()} == {(1, "insert"), (None, "insert")}
    assert changed_keys(rows, rows, ["id"]).isEmpty()
