"""DuckDB SQL stating what each query returns, over views named as the landing tables.

Each ``<query>.sql`` file in this folder computes one query's full result
from the landing tables alone; the tests run it in DuckDB and compare it
with the Spark result.  Processing-time literals equal ``specs.DEFAULT_TS``.
"""

from __future__ import annotations

from importlib import resources


def oracle_queries() -> dict[str, str]:
    """Query name -> SQL text, for every ``.sql`` file in this package."""
    out = {}
    for item in resources.files(__name__).iterdir():
        if item.name.endswith(".sql"):
            out[item.name[: -len(".sql")]] = item.read_text(encoding="utf-8")
    return dict(sorted(out.items()))
