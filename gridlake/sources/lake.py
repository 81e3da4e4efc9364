"""Tables of the lake: raw, bronze, silver, gold and platinum, on plain Parquet.

A ``Lake`` is a storage folder plus a catalog namespace per layer owner (one
per utility, plus ``gold``, ``platinum`` and ``registry``).  It offers the
writes the pipeline needs:

* ``replace_period``: a table partitioned by ``year_of_data``/``month_of_data``
  where a load replaces exactly one month, after checking that every row belongs
  to it.  Readers switch to the new rows in one step (``gridlake.sources.months``).
* ``upsert``: a current-state table keyed by one or more columns.  Each load
  merges its batch (``gridlake.operators.upsert``) into the hash buckets that it
  touches and leaves a new version (``gridlake.sources.versions``), to which
  readers switch in one step.
* ``publish``: the same versioned write for a whole-table replacement.

Storage must be a folder every executor sees.  ``storage_root`` takes it from
the session's ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import json
import tempfile
import threading
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from gridlake.functions import month_from_period, year_from_period
from gridlake.operators.upsert import (
    GONE,
    IS_NEW,
    WAS_STORED,
    DuplicateKeyError,
    changed_keys,
    duplicate_keys,
    marked_merge,
)
from gridlake.schemas import to_ddl
from gridlake.sources.months import remove_replaced, switch_month
from gridlake.sources.versions import Version, Versions, bucket_count, bucket_of
from gridlake.specs import MONTH_COL, PARTITION_COLS, PERIOD_COL, YEAR_COL


class PeriodMismatchError(ValueError):
    """A batch for one month holds rows of another month."""


def storage_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    When the setting is absent and Spark runs in local mode (tests, a laptop),
    a fresh temporary folder is made and set as the checkpoint folder.  On a
    cluster the setting is required, since a machine-local folder would not be
    seen by the executors.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        root = tempfile.mkdtemp(prefix="gridlake-")
        spark.sparkContext.setCheckpointDir(root)
        root = spark.sparkContext.getCheckpointDir() or root
    return root.rstrip("/")


@dataclass
class LoadReport:
    """What one write did: rows in the batch, in the table (or month) before and after; -1 if not counted.

    ``metrics`` holds counts particular to a load, such as rows removed as
    repeats or values that failed to convert.
    """

    table: str
    rows_in: int
    rows_before: int
    rows_after: int
    metrics: dict[str, int] = field(default_factory=dict)

    def as_row(self) -> tuple:
        return (self.table, self.rows_in, self.rows_before, self.rows_after, json.dumps(self.metrics, sort_keys=True))


# Reports of the run that the current thread belongs to; unset outside ``Lake.logged``.
_RUN_REPORTS: ContextVar[list[LoadReport]] = ContextVar("run_reports")
# The month that the current run loads; versions written meanwhile carry it.
_PERIOD: ContextVar[str | None] = ContextVar("period")

LOAD_LOG_TABLE = "load_log"
LOAD_LOG_DDL = (
    "job string, table_name string, rows_in bigint, rows_before bigint, rows_after bigint, "
    "metrics string, logged_at timestamp"
)


BUCKET_ROWS = 4_000_000


class Lake:
    """``bucket_rows`` is how many rows of an upserted table share a bucket, the least that a load rewrites."""

    def __init__(self, spark: SparkSession, root: str, prefix: str = "", bucket_rows: int = BUCKET_ROWS):
        self.spark = spark
        self.bucket_rows = bucket_rows
        self.root = root.rstrip("/")
        self.prefix = prefix
        self._databases: set[str] = set()
        self.pending: list[LoadReport] = []
        self._log_lock = threading.Lock()

    @classmethod
    def fresh(cls, spark: SparkSession, name: str = "gridlake", bucket_rows: int = BUCKET_ROWS) -> Lake:
        """A new, empty lake under the session's shared storage folder."""
        token = uuid.uuid4().hex[:10]
        return cls(spark, f"{storage_root(spark)}/{name}-{token}", f"{name}_{token}_", bucket_rows)

    # -- names -------------------------------------------------------------

    def database(self, namespace: str) -> str:
        db = f"{self.prefix}{namespace}"
        if db not in self._databases:
            self.spark.sql(
                f"CREATE DATABASE IF NOT EXISTS `{db}` LOCATION '{self.root}/{namespace}'"
            )
            self._databases.add(db)
        return db

    def name(self, namespace: str, table: str) -> str:
        return f"`{self.database(namespace)}`.`{table}`"

    def exists(self, namespace: str, table: str) -> bool:
        return self.spark.catalog.tableExists(f"`{self.database(namespace)}`.`{table}`")

    # -- reads -------------------------------------------------------------

    def read(self, namespace: str, table: str) -> DataFrame:
        """A whole table (or the current version of a versioned one)."""
        return self.spark.table(self.name(namespace, table))

    def read_period(
        self, namespace: str, table: str, year: str | None = None, month: str | None = None
    ) -> DataFrame:
        """One stored month, compared as text, or the whole table when both are None.

        Giving only one of year and month is an error.  The filter is on the
        partition columns, so only that month's files are read.
        """
        if (year is None) != (month is None):
            raise ValueError("give both year and month, or neither")
        df = self.read(namespace, table)
        if year is None:
            return df
        return df.where((F.col(YEAR_COL) == F.lit(str(year))) & (F.col(MONTH_COL) == F.lit(str(month))))

    def partitions(self, namespace: str, table: str) -> list[tuple[str, str]]:
        """Stored (year, month) partitions, from the catalog only."""
        rows = self.spark.sql(f"SHOW PARTITIONS {self.name(namespace, table)}").collect()
        out = []
        for r in rows:
            parts = dict(p.split("=", 1) for p in r[0].split("/"))
            out.append((parts[YEAR_COL], parts[MONTH_COL]))
        return out

    # -- month-partitioned tables -----------------------------------------

    def replace_period(
        self,
        namespace: str,
        table: str,
        batch: DataFrame,
        year: str,
        month: str,
        period_col: str = PERIOD_COL,
        validate: bool = True,
    ) -> LoadReport:
        """Replaces one month of a partitioned table with ``batch``; other months stay.

        Every row's ``period_col`` must name that month, else nothing is written.
        An empty batch leaves the month empty.  The first load creates the table.
        A load that stops leaves the month as it was.  ``validate=False`` skips
        the month check (and the row count) for batches selected by their month
        already; an empty batch still empties the month.
        """
        year, month = str(year), str(month)
        rows = -1
        if validate:
            same = (year_from_period(period_col) == F.lit(year)) & (
                month_from_period(period_col) == F.lit(month)
            )
            check = batch.agg(
                F.count(F.lit(1)).alias("rows"),
                F.count_if(~F.coalesce(same, F.lit(False))).alias("foreign"),
            ).first()
            if check["foreign"]:
                raise PeriodMismatchError(
                    f"{check['foreign']} rows of the batch for {year}-{month} belong to another month"
                )
            rows = check["rows"]
        data_cols = [c for c in batch.columns if c not in PARTITION_COLS]
        name = self.name(namespace, table)
        if not self.exists(namespace, table):
            schema = batch.select(*data_cols, *PARTITION_COLS).schema
            self.spark.sql(
                f"CREATE TABLE {name} ({to_ddl(schema)}) USING parquet "
                f"PARTITIONED BY ({', '.join(PARTITION_COLS)})"
            )
        spec = f"{YEAR_COL}='{year}', {MONTH_COL}='{month}'"
        if rows == 0:
            self.spark.sql(f"ALTER TABLE {name} DROP IF EXISTS PARTITION ({spec})")
        else:
            if (year, month) in self.partitions(namespace, table):
                switch_month(self, namespace, table, year, month, batch.select(*data_cols))
                remove_replaced(self, namespace, table)
            else:
                self._add_period(name, spec, batch.select(*data_cols))
            rows = self.read_period(namespace, table, year, month).count()
        return self._report(LoadReport(f"{table}/{year}-{month}", rows, -1, rows))

    def _add_period(self, name: str, spec: str, rows: DataFrame) -> None:
        """Writes a month that is not stored yet; the catalog lists it once all rows are written."""
        view = f"gridlake_batch_{uuid.uuid4().hex}"
        rows.createOrReplaceTempView(view)
        try:
            self.spark.sql(f"INSERT OVERWRITE TABLE {name} PARTITION ({spec}) SELECT * FROM {view}")
        finally:
            self.spark.catalog.dropTempView(view)

    def drop_period(self, namespace: str, table: str, year: str, month: str) -> None:
        spec = f"{YEAR_COL}='{year}', {MONTH_COL}='{month}'"
        self.spark.sql(f"ALTER TABLE {self.name(namespace, table)} DROP IF EXISTS PARTITION ({spec})")

    # -- versioned current-state tables --------------------------------------

    def versions(self, namespace: str) -> Versions:
        return Versions(self.spark, self.database(namespace))

    def version_name(self, namespace: str, table: str) -> str:
        """The newest version of a table; it stays readable under this name until it expires."""
        return self.versions(namespace).current(table).name

    def expire_versions(self, namespace: str, table: str, keep: int = 1) -> int:
        """Removes all versions of a table but the newest ``keep``, whoever wrote them; returns how many.

        Also removes what stopped writes left behind, so no write to the table may be under way.
        """
        return len(self.versions(namespace).expire(table, keep))

    def upsert(
        self, namespace: str, table: str, batch: DataFrame, keys: list[str], check_unique: bool = True,
        order: Sequence[Column] | None = None, unless_equal_but: Sequence[str] | None = None,
        gone: DataFrame | None = None, whole: bool = False, sources: dict[str, int] | None = None,
    ) -> LoadReport:
        """Upserts ``batch`` by ``keys`` (NULL-safe); rejects a batch repeating a key.

        ``check_unique=False`` skips the duplicate check for batches whose keys
        are unique by construction (a group-by or a one-row-per-key filter).
        Only the hash buckets that hold keys of the batch are read and written.
        Readers switch to the new state at the end, so a failure at any point
        leaves the previous one readable.

        With ``order``, a stored row that sorts first stays.  With
        ``unless_equal_but``, so does one that differs in these columns only.
        Keys in ``gone`` are removed; if the batch is the ``whole`` new state, so are all keys that it lacks.
        ``sources`` is recorded with the version.
        """
        if check_unique:
            most = duplicate_keys(batch, keys).agg(F.max("rows")).first()[0]
            if most:
                raise DuplicateKeyError(f"batch for {table} repeats a key, {most} times at most")
        store = self.versions(namespace)
        now = store.current(table)
        if gone is not None:
            batch = batch.withColumn(GONE, F.lit(False)).unionByName(
                gone.select(*keys).withColumn(GONE, F.lit(True)), allowMissingColumns=True
            )

        def merged(stored: DataFrame) -> DataFrame:
            if gone is not None:
                stored = stored.withColumn(GONE, F.lit(False))
            return marked_merge(stored, batch, keys, order, unless_equal_but, whole)

        buckets = bucket_count(now.rows if now else 0, self.bucket_rows)
        touched = None
        if now is None:
            new = batch.withColumns({IS_NEW: F.lit(True), WAS_STORED: F.lit(False)})
            now = Version(table, 0, "", [], 0)
        else:
            new = merged(store.read(now))
            same_columns = new.drop(GONE, IS_NEW, WAS_STORED).schema.simpleString() == store.read(now).schema.simpleString()
            if not whole and same_columns and now.keys == keys and 1 < now.buckets >= buckets:
                batch = batch.persist()
                buckets = now.buckets
                found = batch.select(bucket_of(keys, buckets)).distinct().collect()  # bucket numbers
                touched = sorted(r[0] for r in found)
                new = merged(store.read(now, now.parts_of(touched)))
        # Counted at the root of the written plan, which no optimisation leaves out.
        counts = Observation()
        removed = F.col(GONE) if gone is not None else F.lit(False)
        counted = new.observe(
            counts, F.count_if(~removed).alias("all"), F.count_if(F.col(IS_NEW) & ~removed).alias("new"),
            F.count_if(F.col(IS_NEW) & ~removed & ~F.col(WAS_STORED)).alias("inserted"),
            F.count_if(F.col(IS_NEW) & removed & F.col(WAS_STORED)).alias("removed"),
        )
        version = replace(now, buckets=buckets, keys=list(keys), period=_PERIOD.get(None), sources=sources or {})
        version = store.write(version, counted.where(~removed).drop(GONE, IS_NEW, WAS_STORED), touched)
        rows = counts.get["all"]
        if touched is not None:
            batch.unpersist()
            rows = now.rows + counts.get["inserted"] - counts.get["removed"]
        store.publish(replace(version, rows=rows))
        return self._report(LoadReport(table, counts.get["new"], now.rows, rows))

    def publish(self, namespace: str, table: str, df: DataFrame, sources: dict[str, int] | None = None) -> LoadReport:
        """Replaces a whole table; readers see the old or the new copy, never a half-written one."""
        store = self.versions(namespace)
        now = store.current(table) or Version(table, 0, "", [], 0)
        counts = Observation()
        version = replace(now, buckets=1, keys=[], period=_PERIOD.get(None), sources=sources or {})
        version = store.write(version, df.observe(counts, F.count(F.lit(1)).alias("rows")))
        rows = counts.get["rows"]
        store.publish(replace(version, rows=rows))
        return self._report(LoadReport(table, rows, now.rows, rows))

    def shares_rows(self, namespace: str, table: str, since: int | None) -> bool:
        """Whether version ``since`` is still there and has parts in common with the newest one."""
        store = self.versions(namespace)
        before = store.version(table, since) if since else None
        return before is not None and not set(before.parts).isdisjoint(store.current(table).parts)

    def changed_keys(
        self, namespace: str, table: str, keys: list[str], since: int, apart_from: Sequence[str] = (),
        until: int | None = None,
    ) -> DataFrame | None:
        """Keys whose rows differ between version ``since`` (0: none yet) and ``until`` or now, with the kind of change.

        Reads only the parts that the two versions do not share.  None if one of
        the versions is no longer there.
        """
        store = self.versions(namespace)
        now = store.current(table) if until is None else store.version(table, until)
        if since == 0 and now:
            return changed_keys(None, store.read(now), keys, apart_from)
        before = store.version(table, since)
        if before is None or now is None:
            return None
        new = store.read(now, sorted(set(now.parts) - set(before.parts)))
        old = store.read(before, sorted(set(before.parts) - set(now.parts)))
        return changed_keys(old, new, keys, apart_from)

    # -- load log -------------------------------------------------------------------

    def _report(self, report: LoadReport) -> LoadReport:
        _RUN_REPORTS.get(self.pending).append(report)
        return report

    @contextmanager
    def logged(self, job: str, period: str | None = None) -> Iterator[None]:
        """Logs the writes made inside under ``job``, also if they end in an error.

        Table versions written inside carry ``period``, the month being loaded.

        Runs side by side each keep their own reports; threads started with a
        copy of the context report to the run that started them.
        """
        token, month = _RUN_REPORTS.set([]), _PERIOD.set(period)
        try:
            yield
        finally:
            _PERIOD.reset(month)
            reports = _RUN_REPORTS.get()
            _RUN_REPORTS.reset(token)
            self._append_log(job, reports)

    def flush_log(self, job: str) -> int:
        """Appends the reports of writes since the last flush to the ``load_log`` table.

        The reports are a handful of counters per write, built on the driver.
        """
        reports, self.pending = self.pending, []
        return self._append_log(job, reports)

    def _append_log(self, job: str, reports: list[LoadReport]) -> int:
        if not reports:
            return 0
        rows = [(job, *r.as_row()) for r in reports]
        df = self.spark.createDataFrame(rows, "job string, table_name string, rows_in bigint, rows_before bigint, "
                                              "rows_after bigint, metrics string")
        df = df.withColumn("logged_at", F.current_timestamp())
        with self._log_lock:
            df.write.mode("append").format("parquet").saveAsTable(self.name("registry", LOAD_LOG_TABLE))
        return len(rows)
