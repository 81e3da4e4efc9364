"""Replacing stored months and merging their small files, also after a stop halfway."""

from collections import Counter
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from gridlake.sources import months
from gridlake.sources.lake import Lake

TARGET = 2**20


@pytest.fixture
def lake(spark):
    """Two months of a table with repeated and NULL rows, one spread over seven files."""
    lake = Lake.fresh(spark)
    for month, files in (("1", 7), ("2", 1)):
        rows = [(i % 40 or None, f"text {i % 40}", "2025", month) for i in range(200)]
        df = spark.createDataFrame(rows, "id bigint, note string, year_of_data string, month_of_data string")
        lake.replace_period("u", "t", df.repartition(files), "2025", month, validate=False)
    return lake


def content(lake):
    return Counter(map(tuple, lake.read("u", "t").collect()))


def files(lake, target=TARGET):
    return {r["month_of_data"]: (r["rows"], r["files"]) for r in months.month_files(lake.read("u", "t"), target).collect()}


def paths(lake):
    return {r[0] for r in lake.read("u", "t").select("_metadata.file_path").distinct().collect()}


def test_small_files_are_merged_and_removed(lake):
    before, old = content(lake), paths(lake)
    assert files(lake) == {"1": (200, 7), "2": (200, 1)}
    months.compact_months(lake, "u", "t", TARGET)
    assert files(lake) == {"1": (200, 1), "2": (200, 1)}
    assert content(lake) == before
    now = paths(lake)
    assert len(now & old) == 1  # the month that was in one file already
    assert not any(Path(urlparse(p).path).exists() for p in old - now)
    months.compact_months(lake, "u", "t", TARGET)
    assert paths(lake) == now


@pytest.mark.parametrize("stop", ["SET LOCATION", "ADD IF NOT EXISTS PARTITION", "DROP PARTITION"])
def test_a_stopped_run_leaves_every_month_readable(lake, monkeypatch, stop):
    before, sql = content(lake), lake.spark.sql

    def stopping(text, *args, **kwargs):
        if stop in text:
            raise RuntimeError("stopped")
        return sql(text, *args, **kwargs)

    with monkeypatch.context() as patch:
        patch.setattr(lake.spark, "sql", stopping)
        with pytest.raises(RuntimeError, match="stopped"):
            months.compact_months(lake, "u", "t", TARGET)
    assert content(lake) == before
    months.compact_months(lake, "u", "t", TARGET)
    assert content(lake) == before
    assert files(lake)["1"] == (200, 1)
    stored = [p for p in Path(urlparse(lake.root).path, "u").rglob("*.parquet")]
    assert len(stored) == 2


def test_a_month_can_be_loaded_and_dropped_after_it_was_merged(lake):
    months.compact_months(lake, "u", "t", TARGET)
    rows = lake.spark.createDataFrame([(i, "new", "2025", "1") for i in range(5)], lake.read("u", "t").schema)
    lake.replace_period("u", "t", rows, "2025", "1", validate=False)
    assert files(lake)["1"][0] == 5
    lake.drop_period("u", "t", "2025", "1")
    assert set(files(lake)) == {"2"}
    assert months.remove_replaced(lake, "u", "t") == 1
    assert set(files(lake)) == {"2"}


def test_a_stopped_load_leaves_the_month_as_it_was(lake):
    before = content(lake)
    rows = lake.spark.createDataFrame([(i, "new", "2025", "1") for i in range(50)], lake.read("u", "t").schema)
    failing = rows.withColumn("note", F.when(F.col("id") == 49, F.raise_error("stopped")).otherwise(F.col("note")))
    with pytest.raises(Exception, match="stopped"):
        lake.replace_period("u", "t", failing, "2025", "1", validate=False)
    assert content(lake) == before
    lake.replace_period("u", "t", rows, "2025", "1", validate=False)
    assert files(lake)["1"][0] == 50 and files(lake)["2"] == (200, 1)


def test_merging_shuffles_no_rows(lake, monkeypatch, capsys):
    switch = months.switch_month

    def explained(*args):
        args[-1].explain()
        switch(*args)

    monkeypatch.setattr(months, "switch_month", explained)
    months.compact_months(lake, "u", "t", TARGET)
    plan = capsys.readouterr().out
    assert "Scan parquet" in plan and "Exchange" not in plan
