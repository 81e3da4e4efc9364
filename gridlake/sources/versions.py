"""Versions of a stored table that share the rows which no load has changed.

A table's rows lie in *parts*: the rows that one load wrote into one hash bucket of
the key.  A version is a list of parts, kept with its row count, keys, bucket count and
month as a property of a catalog view over them.  A load writes only the buckets it
touches, makes a view for the new version and then points the table's own view at it,
so readers switch in one step and a stopped load leaves the last version in place.

Everything is recorded in the catalog, so any session that sees it can read old
versions, list them and remove them.  Parts are partitions of a catalog table; removing
a version drops the partitions that no other version needs.
"""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Sequence
from dataclasses import asdict, dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlake.schemas import to_ddl

PART = "__part"
RECORD = "gridlake.version"
MAX_BUCKETS = 1024


@dataclass(frozen=True)
class Version:
    """One state of a table.  ``sources`` names the versions of other tables that it was made from."""

    table: str
    number: int
    data: str
    parts: list[str]
    rows: int
    buckets: int = 1
    keys: list[str] = field(default_factory=list)
    period: str | None = None
    sources: dict[str, int] = field(default_factory=dict)

    @property
    def name(self) -> str:
        """The view that shows this version, in the table's database."""
        return f"{self.table}__v{self.number:06d}"

    def parts_of(self, buckets: Sequence[int]) -> list[str]:
        wanted = set(buckets)
        return [p for p in self.parts if int(p.rpartition("_")[2]) in wanted]


def bucket_count(rows: int, bucket_rows: int) -> int:
    """The power of two that leaves at most ``bucket_rows`` rows in a bucket, within ``MAX_BUCKETS``."""
    return min(MAX_BUCKETS, 1 << max(0, -(-rows // bucket_rows) - 1).bit_length())


def bucket_of(keys: Sequence[str], buckets: int):
    """A row's bucket.  Spark shuffles by the same hash, so a task's rows lie in few buckets."""
    return F.pmod(F.hash(*keys), F.lit(buckets)) if buckets > 1 else F.lit(0)


class Versions:
    """The versions of the tables of one database."""

    def __init__(self, spark: SparkSession, database: str):
        self.spark, self.database = spark, database

    def _name(self, table: str) -> str:
        return f"`{self.database}`.`{table}`"

    def _record(self, view: str) -> Version | None:
        properties = dict(self.spark.sql(f"SHOW TBLPROPERTIES {self._name(view)}").collect())
        return Version(**json.loads(properties[RECORD])) if RECORD in properties else None

    def current(self, table: str) -> Version | None:
        return self._record(table) if self.spark.catalog.tableExists(self._name(table)) else None

    def version(self, table: str, number: int) -> Version | None:
        view = f"{table}__v{number:06d}"
        return self._record(view) if self.spark.catalog.tableExists(self._name(view)) else None

    def all(self, table: str) -> list[Version]:
        """Every version that can be read, oldest first."""
        now = self.current(table)
        views = self._beside(table, r"__v\d+")
        records = sorted((self._record(v) for v in views), key=lambda v: v.number)
        return [v for v in records if now and v.number <= now.number]

    def _beside(self, table: str, ending: str) -> list[str]:
        """Tables and views of the database that belong to ``table``, by the ending of their names."""
        names = (t.name for t in self.spark.catalog.listTables(self.database, pattern=f"{table.lower()}__*"))
        return [n for n in names if re.fullmatch(re.escape(table.lower()) + ending, n.lower())]

    def read(self, version: Version, parts: Sequence[str] | None = None) -> DataFrame:
        """The rows of a version, or of some of its parts."""
        wanted = version.parts if parts is None else list(parts)
        return self.spark.table(self._name(version.data)).where(F.col(PART).isin(wanted)).drop(PART)

    def write(self, version: Version, rows: DataFrame, buckets: Sequence[int] | None = None) -> Version:
        """Adds ``rows`` as new parts of ``version``, which nobody sees before ``publish``.

        ``buckets`` are those that the rows fall into; all of them if not given.
        A table whose columns differ from the stored ones starts anew.
        """
        load = uuid.uuid4().hex[:8]
        data = version.data
        if not data or self.spark.table(self._name(data)).drop(PART).schema.simpleString() != rows.schema.simpleString():
            data = f"{version.table}__data_{load}"
            self.spark.sql(
                f"CREATE TABLE {self._name(data)} ({to_ddl(rows.schema)}, `{PART}` string) "
                f"USING parquet PARTITIONED BY (`{PART}`)"
            )
        if version.buckets == 1:
            batch, session = f"gridlake_part_{load}", rows.sparkSession  # a stream's batches have a session of their own
            rows.createOrReplaceTempView(batch)
            try:
                session.sql(f"INSERT INTO {self._name(data)} PARTITION (`{PART}` = '{load}_0') SELECT * FROM {batch}")
            finally:
                session.catalog.dropTempView(batch)
        else:
            part = F.concat(F.lit(f"{load}_"), bucket_of(version.keys, version.buckets).cast("string"))
            rows.withColumn(PART, part).write.insertInto(self._name(data))
        written = [f"{load}_{b}" for b in (range(version.buckets) if buckets is None else buckets)]
        kept = [] if buckets is None else [p for p in version.parts if p not in version.parts_of(buckets)]
        return replace(version, data=data, parts=kept + written)

    def publish(self, version: Version) -> Version:
        """Makes ``version`` the newest one and shows it to readers."""
        now = self.current(version.table)
        version = replace(version, number=now.number + 1 if now else 1)
        record = json.dumps(asdict(version)).replace("\\", "\\\\").replace("'", "\\'")
        columns = ", ".join(f"`{c}`" for c in self.spark.table(self._name(version.data)).columns if c != PART)
        parts = ", ".join(f"'{p}'" for p in version.parts)
        properties = f"TBLPROPERTIES ('{RECORD}' = '{record}')"
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {self._name(version.name)} {properties} AS "
            f"SELECT {columns} FROM {self._name(version.data)} WHERE `{PART}` IN ({parts})"
        )
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {self._name(version.table)} {properties} AS SELECT * FROM {self._name(version.name)}"
        )
        return version

    def expire(self, table: str, keep: int) -> list[Version]:
        """Removes all but the newest ``keep`` versions, and what stopped loads left behind.

        Several versions of one month count as one, the newest.  No load of the
        table may run meanwhile.  Returns the removed versions.
        """
        if keep < 1:
            raise ValueError("the current version must stay")
        versions = self.all(table)
        if not versions:
            return []
        kept: list[Version] = []
        for version in reversed(versions):
            if len(kept) < keep and (version.period is None or version.period not in {k.period for k in kept}):
                kept.append(version)
        stay = {v.name.lower() for v in kept}
        for view in self._beside(table, r"__v\d+"):
            if view.lower() not in stay:
                self.spark.sql(f"DROP VIEW {self._name(view)}")
        needed = {v.data.lower(): set() for v in kept}
        for version in kept:
            needed[version.data.lower()].update(version.parts)
        for data in self._beside(table, r"__data_[0-9a-f]+"):
            if data.lower() not in needed:
                self.spark.sql(f"DROP TABLE {self._name(data)}")
                continue
            self.spark.sql(f"ALTER TABLE {self._name(data)} RECOVER PARTITIONS")  # finds parts of stopped loads, too
            stored = [r[0].partition("=")[2] for r in self.spark.sql(f"SHOW PARTITIONS {self._name(data)}").collect()]
            old = [f"PARTITION (`{PART}` = '{p}')" for p in stored if p not in needed[data.lower()]]
            if old:
                self.spark.sql(f"ALTER TABLE {self._name(data)} DROP {', '.join(old)}")
        return [v for v in versions if v not in kept]
