"""Streams stopped and restarted on their checkpoint neither lose nor repeat rows."""

import os
import tempfile

from pyspark.sql import functions as F

from gridlake.plans import analytics, layers
from gridlake.sources.lake import Lake
from gridlake.sources.landing import read_feed
from gridlake.specs import DEFAULT_TS, U1_INSTALLED, U2_INSTALLED, U2_PLANNED
from gridlake.streaming import jobs


def _write_files(df, folder, start):
    """Writes each delivered month as one file into the watched folder (made up arrival order)."""
    periods = sorted(r[0] for r in df.select("delivery_period").distinct().collect())
    for i, p in enumerate(periods):
        out = os.path.join(folder, "_tmp", f"{start + i:04d}")
        df.where(F.col("delivery_period") == p).coalesce(1).write.parquet(out)
        for name in os.listdir(out):
            if name.endswith(".parquet"):
                target = os.path.join(folder, f"{start + i:04d}-{p}.parquet")
                os.rename(os.path.join(out, name), target)
                os.utime(target, (1_700_000_000 + (start + i) * 60,) * 2)


def _rows(df, drop=()):
    return sorted((tuple(r) for r in df.drop(*drop).collect()), key=str)


def test_raw_stream_restart_loses_and_repeats_nothing(spark, data_dir):
    landing = os.path.join(data_dir, "odd")
    feed = read_feed(spark, landing, U1_INSTALLED.name)
    root = tempfile.mkdtemp(prefix="stream-test-")
    source = os.path.join(root, "in")
    os.makedirs(source)
    paths = jobs.StreamPaths(source, os.path.join(root, "ckpt"))
    sink = os.path.join(root, "raw")
    _write_files(feed.where(F.col("delivery_period") <= "2024-11"), source, 0)
    first = jobs.stream_raw_ingest(spark, paths, sink, U1_INSTALLED.name, max_files=1).count()
    _write_files(feed.where(F.col("delivery_period") > "2024-11"), source, 100)
    again = jobs.stream_raw_ingest(spark, paths, sink, U1_INSTALLED.name, max_files=2)
    expected = layers.raw_history(feed, DEFAULT_TS)
    assert 0 < first < again.count()
    assert _rows(again, ["processed_timestamp"]) == _rows(expected, ["processed_timestamp"])


def test_bronze_stream_ignores_late_older_months(spark, data_dir):
    landing = os.path.join(data_dir, "odd")
    feed = read_feed(spark, landing, U2_INSTALLED.name)
    root = tempfile.mkdtemp(prefix="stream-test-")
    source = os.path.join(root, "in")
    os.makedirs(source)
    paths = jobs.StreamPaths(source, os.path.join(root, "ckpt"))
    lake = Lake.fresh(spark, "t")
    # Newest months arrive first, the oldest last: older rows must not win.
    _write_files(feed.where(F.col("delivery_period") >= "2024-12"), source, 0)
    jobs.stream_bronze_upsert(spark, paths, lake, U2_INSTALLED, max_files=1)
    _write_files(feed.where(F.col("delivery_period") < "2024-12"), source, 100)
    got = jobs.stream_bronze_upsert(spark, paths, lake, U2_INSTALLED, max_files=3)
    expected = layers.bronze_state(U2_INSTALLED, layers.raw_history(feed, DEFAULT_TS))
    assert _rows(got, ["processed_timestamp"]) == _rows(expected, ["processed_timestamp"])


def test_segment_stream_restart_keeps_one_row_per_distinct_row(spark, data_dir):
    from gridlake.specs import U1_CIRCUITS

    landing = os.path.join(data_dir, "odd")
    feed = read_feed(spark, landing, U1_CIRCUITS.name)
    root = tempfile.mkdtemp(prefix="stream-test-")
    source = os.path.join(root, "in")
    os.makedirs(source)
    paths = jobs.StreamPaths(source, os.path.join(root, "ckpt"))
    sink = os.path.join(root, "bronze")
    _write_files(feed.where(F.col("delivery_period") <= "2024-10"), source, 0)
    jobs.stream_circuit_segments(spark, paths, sink, U1_CIRCUITS, max_files=1)
    state = spark.read.format("statestore").load(paths.checkpoint)
    assert state.select("key.*").dtypes == [("h1", "bigint"), ("h2", "bigint")]  # digests, not whole rows
    # The whole feed arrives again after the restart: months already seen add nothing.
    _write_files(feed, source, 100)
    got = jobs.stream_circuit_segments(spark, paths, sink, U1_CIRCUITS, max_files=2)
    expected = layers.bronze_state(U1_CIRCUITS, layers.raw_history(feed, DEFAULT_TS))
    assert _rows(got, ["processed_timestamp"]) == _rows(expected, ["processed_timestamp"])


def test_running_stream_takes_up_new_files_until_it_is_stopped(spark, data_dir):
    landing = os.path.join(data_dir, "odd")
    feed = read_feed(spark, landing, U2_PLANNED.name)
    root = tempfile.mkdtemp(prefix="stream-test-")
    source, sink = os.path.join(root, "in"), os.path.join(root, "queue")
    os.makedirs(source)
    paths = jobs.StreamPaths(source, os.path.join(root, "ckpt"))
    query = jobs.start_raw_ingest(spark, paths, sink, U2_PLANNED.name)
    try:
        assert jobs.queue_status_changes(spark, sink).count() == 0
        _write_files(feed.where(F.col("delivery_period") != "2024-11"), source, 0)
        query.processAllAvailable()
        assert jobs.queue_status_changes(spark, sink).count() > 0
    finally:
        query.stop()
    # A month left out before comes late, after a restart.
    _write_files(feed.where(F.col("delivery_period") == "2024-11"), source, 100)
    changes = jobs.stream_queue_status_changes(spark, paths, sink)
    got = changes.groupBy("from_status", "to_status").count()
    expected = analytics.project_status_transitions(spark, landing).where("utility_name = 'utility2'").drop("utility_name")
    assert _rows(got) == _rows(expected)


def test_running_upsert_can_be_read_before_any_file_comes(spark, data_dir):
    feed = read_feed(spark, os.path.join(data_dir, "odd"), U2_INSTALLED.name)
    root = tempfile.mkdtemp(prefix="stream-test-")
    source = os.path.join(root, "in")
    os.makedirs(source)
    lake = Lake.fresh(spark, "t")
    query = jobs.start_bronze_upsert(spark, jobs.StreamPaths(source, os.path.join(root, "ckpt")), lake)
    try:
        assert lake.read("utility2", U2_INSTALLED.bronze_table).count() == 0
        _write_files(feed, source, 0)
        query.processAllAvailable()
        assert lake.read("utility2", U2_INSTALLED.bronze_table).count() == feed.select("DER_ID").distinct().count()
    finally:
        query.stop()
