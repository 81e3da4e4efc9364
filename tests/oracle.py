"""Compares a Spark result with DuckDB SQL run over the same landing tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

LANDING_TABLES = (
    "utility_list",
    "utility_1_circuits",
    "utility_1_install_der",
    "utility_1_planned_der",
    "utility_2_circuits",
    "utility_2_install_der",
    "utility_2_planned_der",
)


def duckdb_rows(landing_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in LANDING_TABLES:
        path = os.path.join(landing_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return float(f"{v:.10g}")
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    if hasattr(v, "is_integer") and not isinstance(v, (int, bool)):
        return round(float(v), 6)
    if isinstance(v, int) and not isinstance(v, bool):
        return v
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def normalised(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


def compare(spark_df, landing_dir: str, sql: str, ordered: bool = False) -> list[str]:
    """Differences between the Spark rows and the SQL rows (empty when equal)."""
    names, expected = duckdb_rows(landing_dir, sql)
    got_rows = [tuple(r) for r in spark_df.collect()]
    problems = []
    if [n.lower() for n in spark_df.columns] != [n.lower() for n in names]:
        problems.append(f"columns {spark_df.columns} != {names}")
    if ordered:
        g = [tuple(_norm(v) for v in r) for r in got_rows]
        e = [tuple(_norm(v) for v in r) for r in expected]
    else:
        g, e = normalised(got_rows), normalised(expected)
    if len(g) != len(e):
        problems.append(f"row count {len(g)} != {len(e)}")
    bad = [(a, b) for a, b in zip(g, e) if not _rows_close(a, b)]
    if bad:
        problems.append(f"{len(bad)} rows differ, e.g. spark {bad[0][0]} / sql {bad[0][1]}")
    return problems


def _rows_close(a: tuple, b: tuple) -> bool:
    if len(a) != len(b):
        return False
    for x, y in zip(a, b):
        if isinstance(x, float) and isinstance(y, float):
            if not math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-6):
                return False
        elif isinstance(x, (int, float)) and isinstance(y, (int, float)) and not isinstance(x, bool):
            if not math.isclose(float(x), float(y), rel_tol=1e-9, abs_tol=1e-6):
                return False
        elif x != y:
            return False
    return True
