"""Structured Streaming versions of the loads, for feeds whose files arrive continuously.

All streams read new files from a landing folder with the feed's declared
schema, keep their progress in a checkpoint folder, and write so that a
restart neither loses nor repeats rows:

* ``stream_raw_ingest`` appends to a Parquet file sink partitioned by the
  month each row was delivered for; the sink's commit log makes it
  exactly-once.
* ``stream_circuit_segments`` drops rows already written, keeping digests of
  seen rows as streaming state, so that a row counts however late it comes.
* ``stream_bronze_upsert`` merges each micro-batch into a current-state table
  keeping, per key, the row of the latest month.  That merge is idempotent
  and order-independent, so replayed or late batches cannot roll a key back.
* ``stream_der_summary`` keeps both utility 2 resource tables current the same
  way and republishes the type/status summary after each micro-batch, so a
  resource whose group changes leaves its old group.
* ``stream_queue_status_changes`` appends queue requests as they arrive and
  works the status changes out when they are read.

Each ``stream_*`` function takes up the files that are there and returns the
table.  The ``start_*`` functions run until the returned query is stopped.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from gridlake.operators.conform import rename_columns, stamp_from_period
from gridlake.operators.dedup import first_per_key, smallest_per_key
from gridlake.operators.upsert import row_digests
from gridlake.schemas import landing_schema
from gridlake.sources.lake import Lake
from gridlake.specs import MONTH_COL, PERIOD_COL, TS_COL, U2_INSTALLED, U2_PLANNED, YEAR_COL, FeedSpec

KEPT_VERSIONS = 2  # of each table that a stream maintains, so that readers can finish on the last one


@dataclass(frozen=True)
class StreamPaths:
    """Where a stream reads files and keeps its checkpoint (both shared folders)."""

    source: str
    checkpoint: str


def _read(spark: SparkSession, source: str, feed_name: str, max_files: int) -> DataFrame:
    return (
        spark.readStream.schema(landing_schema(feed_name))
        .option("maxFilesPerTrigger", max_files)
        .parquet(source)
    )


def _start(writer: DataStreamWriter, keep_running: bool) -> StreamingQuery:
    """Starts a stream that runs until it is stopped, or one that ends with the files that are there."""
    trigger = {"processingTime": "1 minute"} if keep_running else {"availableNow": True}
    return writer.trigger(**trigger).start()


def _batch_time() -> Column:
    return F.current_timestamp().cast("string")


def _append_by_month(rows: DataFrame, paths: StreamPaths, sink: str, keep_running: bool) -> StreamingQuery:
    """Appends stamped rows to a folder partitioned by their month; the folder can be read at once."""
    rows.sparkSession.createDataFrame([], rows.schema).write.mode("ignore").partitionBy(YEAR_COL, MONTH_COL).parquet(sink)
    writer = (
        rows.writeStream.format("parquet")
        .partitionBy(YEAR_COL, MONTH_COL)
        .option("path", sink)
        .option("checkpointLocation", paths.checkpoint)
        .outputMode("append")
    )
    return _start(writer, keep_running)


def _stamped(rows: DataFrame) -> DataFrame:
    return stamp_from_period(rows, ts=None).withColumn(TS_COL, _batch_time())


def _stamped_schema(columns: T.StructType) -> T.StructType:
    return T.StructType([*columns.fields, *(T.StructField(c, T.StringType()) for c in (YEAR_COL, MONTH_COL, TS_COL))])


def start_raw_ingest(
    spark: SparkSession, paths: StreamPaths, sink: str, feed_name: str = "utility_1_install_der",
    max_files: int = 8, keep_running: bool = True,
) -> StreamingQuery:
    """Appends each arriving row to the raw table under its own delivered month."""
    return _append_by_month(_stamped(_read(spark, paths.source, feed_name, max_files)), paths, sink, keep_running)


def stream_raw_ingest(
    spark: SparkSession, paths: StreamPaths, sink: str, feed_name: str = "utility_1_install_der", max_files: int = 8
) -> DataFrame:
    """Ingests the files that are there; returns the sink as a table (only committed files are read)."""
    start_raw_ingest(spark, paths, sink, feed_name, max_files, keep_running=False).awaitTermination()
    return read_partitioned_sink(spark, sink, _stamped_schema(landing_schema(feed_name)))


def queue_status_changes(spark: SparkSession, sink: str) -> DataFrame:
    """Status changes between consecutive deliveries of each queue request ingested into ``sink``.

    They are worked out from all rows ingested so far, so a late row adds its
    changes and takes back those that it makes untrue.
    """
    key = "INTERCONNECTION_QUEUE_REQUEST_ID"
    rows = read_partitioned_sink(spark, sink, _stamped_schema(landing_schema(U2_PLANNED.name)))
    rows = rows.drop(YEAR_COL, MONTH_COL, TS_COL).where(F.col(key).isNotNull())
    w = Window.partitionBy(key).orderBy(PERIOD_COL)
    steps = smallest_per_key(rows, [key, PERIOD_COL]).select(
        F.col(key).alias(U2_PLANNED.bronze_key),
        F.lag(PERIOD_COL).over(w).alias("from_period"),
        F.col(PERIOD_COL).alias("to_period"),
        F.lag("DER_STATUS").over(w).alias("from_status"),
        F.col("DER_STATUS").alias("to_status"),
    )
    return steps.where(F.col("from_period").isNotNull() & ~F.col("from_status").eqNullSafe(F.col("to_status")))


def stream_queue_status_changes(spark: SparkSession, paths: StreamPaths, sink: str, max_files: int = 8) -> DataFrame:
    """Ingests the queue files that are there and lists every status change.

    ``start_raw_ingest`` with the queue feed keeps the same list growing until it is stopped.
    """
    start_raw_ingest(spark, paths, sink, U2_PLANNED.name, max_files, keep_running=False).awaitTermination()
    return queue_status_changes(spark, sink)


def read_partitioned_sink(spark: SparkSession, sink: str, schema: T.StructType) -> DataFrame:
    """Reads a month-partitioned sink with text partition values, stamp columns last."""
    data = [f for f in schema.fields if f.name not in (YEAR_COL, MONTH_COL)]
    ordered = T.StructType(data + [T.StructField(YEAR_COL, T.StringType()), T.StructField(MONTH_COL, T.StringType())])
    df = spark.read.schema(ordered).parquet(sink)
    names = [f.name for f in data if f.name != TS_COL]
    return df.select(*names, YEAR_COL, MONTH_COL, TS_COL)


def start_circuit_segments(
    spark: SparkSession, paths: StreamPaths, sink: str, feed: FeedSpec, max_files: int = 8, keep_running: bool = True
) -> StreamingQuery:
    """Appends utility 1 segments to bronze, skipping rows equal to one already written.

    Seen rows are kept as streaming state, as digests of all landing columns (which
    include the month).  Nothing expires, so every row counts whatever its delay.
    """
    renamed = rename_columns(_read(spark, paths.source, feed.name, max_files), feed.renames)
    digests = row_digests(renamed.columns)
    unseen = renamed.withColumns(digests).dropDuplicates(list(digests)).drop(*digests)
    return _append_by_month(_stamped(unseen), paths, sink, keep_running)


def stream_circuit_segments(
    spark: SparkSession, paths: StreamPaths, sink: str, feed: FeedSpec, max_files: int = 8
) -> DataFrame:
    """Takes up the segment files that are there; returns the bronze table."""
    start_circuit_segments(spark, paths, sink, feed, max_files, keep_running=False).awaitTermination()
    renamed = T.StructType([
        T.StructField(feed.renames.get(f.name, f.name), f.dataType) for f in landing_schema(feed.name).fields
    ])
    return read_partitioned_sink(spark, sink, _stamped_schema(renamed))


def newest_first(columns: list[str], key: str) -> list[Column]:
    """Latest month first, then the smallest by the other columns (NULLs last)."""
    rest = [c for c in columns if c not in (key, PERIOD_COL, TS_COL)]
    return [F.col(PERIOD_COL).desc_nulls_last()] + [F.col(c).asc_nulls_last() for c in rest]


def upsert_newer(lake: Lake, namespace: str, table: str, batch: DataFrame, key: str) -> None:
    """Merges a micro-batch into a current-state table; a row wins only if it sorts first."""
    order = newest_first(batch.columns, key)
    lake.upsert(namespace, table, first_per_key(batch, [key], order), [key], check_unique=False, order=order)


def start_bronze_upsert(
    spark: SparkSession, paths: StreamPaths, lake: Lake, feed: FeedSpec = U2_INSTALLED,
    max_files: int = 8, keep_running: bool = True,
) -> StreamingQuery:
    """Keeps a keyed feed's bronze table current as files arrive, whatever their order."""
    renamed = rename_columns(_read(spark, paths.source, feed.name, max_files), feed.renames)
    stamped = renamed.withColumn(TS_COL, _batch_time())
    if not lake.exists(feed.utility, feed.bronze_table):
        lake.publish(feed.utility, feed.bronze_table, spark.createDataFrame([], stamped.schema))

    def merge(batch: DataFrame, batch_id: int) -> None:
        upsert_newer(lake, feed.utility, feed.bronze_table, batch, feed.bronze_key)
        lake.expire_versions(feed.utility, feed.bronze_table, keep=KEPT_VERSIONS)

    return _start(stamped.writeStream.foreachBatch(merge).option("checkpointLocation", paths.checkpoint), keep_running)


def stream_bronze_upsert(
    spark: SparkSession, paths: StreamPaths, lake: Lake, feed: FeedSpec = U2_INSTALLED, max_files: int = 8
) -> DataFrame:
    """Merges the files that are there into the feed's bronze table and returns it."""
    start_bronze_upsert(spark, paths, lake, feed, max_files, keep_running=False).awaitTermination()
    return lake.read(feed.utility, feed.bronze_table)


SUMMARY_TABLE = "stream_der_summary"
SUMMARY_STATE_TABLE = "stream_der_summary_state"
SUMMARY_PROGRESS_TABLE = "stream_der_summary_progress"
GROUP = ["utility_name", "der_type", "der_status"]
_SUM_TYPE = "decimal(38,9)"


def _state_table(feed: FeedSpec) -> str:
    return f"stream_{feed.bronze_table}"


def contributions(rows: DataFrame, feed: FeedSpec, sign: int) -> DataFrame:
    """What current resource rows add to (sign 1) or take from (sign -1) their summary group."""
    status = F.lit("Installed") if feed is U2_INSTALLED else F.col("der_status")
    cost = F.col("interconnection_cost") if feed is U2_INSTALLED else F.lit(None).cast("double")
    rating = F.col("der_nameplate_rating")
    return rows.select(
        F.lit("utility2").alias("utility_name"),
        F.col("der_type"),
        status.alias("der_status"),
        F.lit(sign).cast("bigint").alias("n"),
        (rating.try_cast(_SUM_TYPE) * sign).alias("rating_sum"),
        F.when(rating.try_cast(_SUM_TYPE).isNull(), rating * sign).alias("rating_large"),
        F.when(rating.isNotNull(), sign).otherwise(0).cast("bigint").alias("rating_n"),
        (cost.try_cast(_SUM_TYPE) * sign).alias("cost_sum"),
        F.when(cost.try_cast(_SUM_TYPE).isNull(), cost * sign).alias("cost_large"),
        F.when(cost.isNotNull(), sign).otherwise(0).cast("bigint").alias("cost_n"),
    )


def fold_contributions(parts: list[DataFrame]) -> DataFrame:
    """Adds contributions per group, dropping groups left with no resource."""
    total = parts[0]
    for p in parts[1:]:
        total = total.unionByName(p)
    return total.groupBy(*GROUP).agg(
        F.sum("n").alias("n"),
        F.sum("rating_sum").cast(_SUM_TYPE).alias("rating_sum"),
        F.sum("rating_large").alias("rating_large"),
        F.sum("rating_n").alias("rating_n"),
        F.sum("cost_sum").cast(_SUM_TYPE).alias("cost_sum"),
        F.sum("cost_large").alias("cost_large"),
        F.sum("cost_n").alias("cost_n"),
    ).where(F.col("n") != 0)


def merge_batch(lake: Lake, feed: FeedSpec, rows: DataFrame, stored: DataFrame | None) -> list[DataFrame]:
    """Merges a micro-batch of one feed into its current-state table, ``stored`` before it (None: empty).

    Returns the summary contributions of the change: minus the stored rows
    that were replaced, plus the rows replacing them.  Only keys in the batch
    are compared; rows with a NULL key are left to ``null_key_contributions``.
    """
    key = feed.bronze_key
    order = newest_first(rows.columns, key)
    table = _state_table(feed)
    candidates = first_per_key(rows, [key], order).withColumn("__new", F.lit(1))
    if stored is None:
        lake.publish(feed.utility, table, candidates.drop("__new"))
        return [contributions(candidates.where(F.col(key).isNotNull()), feed, 1)]
    keys = candidates.select(F.col(key).alias("__k"))
    touched = stored.join(keys, stored[key].eqNullSafe(keys["__k"]), "left_semi").withColumn("__new", F.lit(0))
    winners = first_per_key(touched.unionByName(candidates), [key], order)
    changed = winners.where(F.col("__new") == 1).drop("__new")
    changed_keys = changed.select(F.col(key).alias("__k"))
    replaced = touched.join(changed_keys, touched[key].eqNullSafe(changed_keys["__k"]), "left_semi").drop("__new")
    kept = stored.join(changed_keys, stored[key].eqNullSafe(changed_keys["__k"]), "left_anti")
    lake.publish(feed.utility, table, kept.unionByName(changed))
    return [
        contributions(replaced.where(F.col(key).isNotNull()), feed, -1),
        contributions(changed.where(F.col(key).isNotNull()), feed, 1),
    ]


def null_key_contributions(lake: Lake) -> list[DataFrame]:
    """Contributions of the rows whose key is NULL (at most one per feed).

    A request without id shares the silver key (NULL, NULL) with an installed
    row without id, which wins; so such a request counts only while no
    installed row without id exists.
    """
    parts = []
    inst_table, plan_table = _state_table(U2_INSTALLED), _state_table(U2_PLANNED)
    has_inst = lake.exists("utility2", inst_table)
    if has_inst:
        parts.append(contributions(lake.read("utility2", inst_table).where(F.col("der_id").isNull()), U2_INSTALLED, 1))
    shadowed = has_inst and bool(
        lake.read("utility2", inst_table).where(F.col("der_id").isNull()).limit(1).collect()
    )
    if lake.exists("utility2", plan_table) and not shadowed:
        plan = lake.read("utility2", plan_table).where(F.col("interconnection_queue_request_id").isNull())
        parts.append(contributions(plan, U2_PLANNED, 1))
    return parts


def _whole_sum(name: str) -> Column:
    """A group's exact sum plus the values that were too large for it."""
    return F.coalesce(F.col(f"{name}_sum").cast("double"), F.lit(0.0)) + F.coalesce(f"{name}_large", F.lit(0.0))


def publish_summary(lake: Lake, state: DataFrame) -> None:
    """Publishes the summary table from the group state plus NULL-key rows."""
    totals = fold_contributions([state, *null_key_contributions(lake)])
    lake.publish("gold", SUMMARY_TABLE, totals.select(
        *GROUP,
        F.col("n").cast("double").alias("total_count"),
        F.when(F.col("cost_n") > 0, _whole_sum("cost")).alias("total_charges"),
        F.when(F.col("rating_n") > 0, _whole_sum("rating") / F.col("rating_n")).alias("avg_nameplate_rating"),
    ))


class SummaryProgress:
    """Which versions of the stream's tables hold the result of its last finished micro-batch.

    The versions are recorded together, after all tables of a batch are
    written.  A batch that was stopped in between is run again from the
    recorded ones, so its changes are neither lost nor counted twice.
    """

    TABLES = [(f.utility, _state_table(f)) for f in (U2_INSTALLED, U2_PLANNED)] + [("gold", SUMMARY_STATE_TABLE)]

    def __init__(self, lake: Lake, stream: str):
        self.lake, self.stream, self.batch_id, self.versions = lake, stream, -1, {}
        if lake.exists("gold", SUMMARY_PROGRESS_TABLE):
            for r in lake.read("gold", SUMMARY_PROGRESS_TABLE).collect():  # one row per table
                self.versions[r.table_name] = r.version
                self.batch_id = r.batch_id if r.stream == stream else -1

    def read(self, namespace: str, table: str) -> DataFrame | None:
        version = self.versions.get(table)
        return self.lake.read(namespace, version) if version else None

    def record(self, spark: SparkSession, batch_id: int) -> None:
        rows = [(self.stream, batch_id, t, self.lake.version_name(ns, t)) for ns, t in self.TABLES]
        schema = "stream string, batch_id bigint, table_name string, version string"
        self.lake.publish("gold", SUMMARY_PROGRESS_TABLE, spark.createDataFrame(rows, schema))

    def expire(self) -> None:
        """Removes old versions, once the newest ones are recorded."""
        for namespace, table in [*self.TABLES, ("gold", SUMMARY_TABLE), ("gold", SUMMARY_PROGRESS_TABLE)]:
            self.lake.expire_versions(namespace, table, keep=KEPT_VERSIONS)


def start_der_summary(
    spark: SparkSession, installed: StreamPaths, planned: StreamPaths, lake: Lake, ts: str | None = None,
    max_files: int = 8, keep_running: bool = True,
) -> StreamingQuery:
    """Utility 2's resource summary by type and status, maintained while both feeds stream in.

    The two feeds are read as one stream (tagged by feed).  Each micro-batch
    updates both current-state tables keeping the latest month per key, and
    turns only the keys that changed into group deltas: the replaced row is
    retracted from its old group and the new row added to its group.  Sums
    are exact decimals, so retracting a value cancels it exactly.  The
    summary is republished after every micro-batch.
    """
    frames = {}
    for feed, paths in ((U2_INSTALLED, installed), (U2_PLANNED, planned)):
        frames[feed.name] = rename_columns(_read(spark, paths.source, feed.name, max_files), feed.renames)
    both = (
        frames[U2_INSTALLED.name].withColumn("__feed", F.lit(U2_INSTALLED.name))
        .unionByName(frames[U2_PLANNED.name].withColumn("__feed", F.lit(U2_PLANNED.name)), allowMissingColumns=True)
    )
    columns = {name: df.columns for name, df in frames.items()}

    checkpoint = installed.checkpoint + "-both"

    def merge(batch: DataFrame, batch_id: int) -> None:
        progress = SummaryProgress(lake, checkpoint)
        if batch_id <= progress.batch_id:
            return
        batch = batch.persist()
        try:
            state = progress.read("gold", SUMMARY_STATE_TABLE)
            parts = [] if state is None else [state]
            for feed in (U2_INSTALLED, U2_PLANNED):
                rows = batch.where(F.col("__feed") == feed.name).select(*columns[feed.name])
                rows = rows.withColumn(TS_COL, F.lit(ts) if ts else _batch_time())
                parts += merge_batch(lake, feed, rows, progress.read(feed.utility, _state_table(feed)))
            lake.publish("gold", SUMMARY_STATE_TABLE, fold_contributions(parts))
            publish_summary(lake, lake.read("gold", SUMMARY_STATE_TABLE))
            progress.record(spark, batch_id)
            progress.expire()
        finally:
            batch.unpersist()

    return _start(both.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint), keep_running)


def stream_der_summary(
    spark: SparkSession, installed: StreamPaths, planned: StreamPaths, lake: Lake, ts: str | None = None, max_files: int = 8
) -> DataFrame:
    """Brings the summary up to date with the files that are there and returns it."""
    start_der_summary(spark, installed, planned, lake, ts, max_files, keep_running=False).awaitTermination()
    return lake.read("gold", SUMMARY_TABLE)
