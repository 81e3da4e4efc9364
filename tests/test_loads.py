"""Load jobs: month scans, archiving and the registry."""

import os

import pytest

from gridlake.plans import loads
from gridlake.sources.lake import Lake


def test_scan_period_needs_both_parts(spark, data_dir):
    with pytest.raises(ValueError):
        loads.scan_period(spark, os.path.join(data_dir, "odd"), year="2025", month=None)


def test_scan_period_with_padded_month_matches_nothing(spark, data_dir):
    assert loads.scan_period(spark, os.path.join(data_dir, "odd"), year="2025", month="02").count() == 0


def test_archiving_twice_changes_nothing_more(spark, data_dir):
    landing = os.path.join(data_dir, "odd")
    lake = Lake.fresh(spark, "t")
    first = loads.archive_old_periods(spark, landing, lake=lake)
    rows_first = sorted(tuple(r) for r in first.collect())
    again = sorted(tuple(r) for r in loads.archive_raw_months(spark, lake, "2024-12").collect())
    assert rows_first == again
    assert all((int(r[1]), int(r[2])) >= (2024, 12) for r in rows_first)


def test_registry_selection_is_exact(spark, data_dir):
    landing = os.path.join(data_dir, "odd")
    got = loads.registry_load(spark, landing, selected=["utility2", "Utility1", "utility3", "nope"])
    assert [tuple(r) for r in got.collect()] == [(2, "utility2")]
