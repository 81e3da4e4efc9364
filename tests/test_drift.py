"""Drift of delivered columns, against shares counted value by value in plain Python."""

import datetime as dt
import math
import os
import re
from collections import Counter

import pytest

from gridlake.operators.drift import column_drift
from gridlake.plans.reports import CONVERSION_CHECKS, delivery_drift_report
from gridlake.sources.landing import read_feed
from gridlake.specs import FEEDS

NUMBER = re.compile(r"[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?")


def plain_drift(values, previous):
    """Null shares and drift of two lists of values."""
    now, before = (Counter(v for v in side if v is not None) for side in (values, previous))
    shares = tuple(side.count(None) / len(side) for side in (values, previous))
    n, m = sum(now.values()), sum(before.values())
    if not n or not m:
        return (*shares, None)
    every = set(now) | set(before)
    if isinstance(next(iter(every)), str):
        return (*shares, sum(abs(now[v] * m - before[v] * n) for v in every) / (2 * n * m))
    most = running = 0
    for v in sorted(every):
        running += now[v] * m - before[v] * n
        most = max(most, abs(running))
    return (*shares, most / (n * m))


def close(a, b):
    return all(x == y or (x is not None and y is not None and math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-12)) for x, y in zip(a, b))


def test_drift_of_all_feeds_equals_brute_force(spark, data_dir):
    folder = os.path.join(data_dir, "odd")
    expected = {}
    for feed in FEEDS:
        rows = read_feed(spark, folder, feed.name).collect()
        numbers = {c for c, kind in CONVERSION_CHECKS.get(feed.name, ()) if kind == "number"}
        periods = sorted({r.delivery_period for r in rows})
        for c in set(rows[0].asDict()) - {"delivery_period", "received_at"}:
            by_period = {p: [] for p in periods}
            for r in rows:
                v = r[c]
                if c in numbers:
                    v = float(v) if v is not None and NUMBER.fullmatch(v.strip(" ")) else None
                by_period[r.delivery_period].append(math.inf if v != v else v)  # NaN is above all numbers
            for before, now in zip(periods, periods[1:]):
                expected[feed.name, c, now] = plain_drift(by_period[now], by_period[before])
    found = {(r.table_name, r.column_name, r.delivery_period): (r.null_share, r.previous_null_share, r.drift)
             for r in delivery_drift_report(spark, folder).collect()}
    assert found.keys() == expected.keys()
    assert not {k: (found[k], expected[k]) for k in found if not close(found[k], expected[k])}


MADE_UP = [  # a changed unit (kW to W), a changed code, a column that stops, and odd numbers
    ("1", 5.0, "a", 1, dt.datetime(2024, 1, 1, 0, 0, 0, 1), -0.0), ("1", 6.0, "b", 2, dt.datetime(2024, 1, 1), 1.0),
    ("2", 5000.0, "A", None, dt.datetime(2024, 1, 1), 0.0), ("2", 6000.0, "b", None, dt.datetime(2024, 1, 1), math.nan),
]
SCHEMA = "period string, rating double, code string, text long, number timestamp_ntz, whole double"


@pytest.mark.parametrize("copies", [1, 2])
def test_changed_units_and_codes_show(spark, copies):
    found = {r.column_name: (r.null_share, r.previous_null_share, r.drift)
             for r in column_drift(spark.createDataFrame(MADE_UP * copies, SCHEMA), "period").collect()}
    assert found == {"rating": (0, 0, 1), "code": (0, 0, 0.5), "text": (1, 0, None), "number": (0, 0, 0.5), "whole": (0, 0, 0.5)}


def test_nothing_to_compare(spark):
    assert column_drift(spark.createDataFrame(MADE_UP[:2], SCHEMA), "period").count() == 0
    assert column_drift(spark.createDataFrame([], SCHEMA), "period").count() == 0


def test_values_are_not_counted_again_for_each_kind(spark, capsys):
    column_drift(spark.createDataFrame(MADE_UP, SCHEMA), "period").explain()
    plan = capsys.readouterr().out
    assert "Generate inline" in plan
    assert not re.search(r"Filter .*is(not)?null\(text", plan)
