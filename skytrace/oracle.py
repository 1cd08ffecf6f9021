"""Reference SQL for the queries whose result plain SQL can state.

Each ``skytrace/sql/<query>.sql`` holds the final part of one query (a SELECT, or further common
table expressions introduced by a comma, then a SELECT); ``_base.sql`` holds the shared definitions (latest positions, chosen payloads, attached and enriched flights) written as common
table expressions. The SQL targets DuckDB over views named after the landed tables and is used by the
tests to check the Spark jobs against an independent statement of the same result.
"""

from __future__ import annotations

from importlib import resources


def _read(name: str) -> str:
    return resources.files("skytrace").joinpath("sql", name).read_text(encoding="utf-8")


def oracle_sql() -> dict[str, str]:
    """Full SQL statement per query name."""
    base = _read("_base.sql").strip()
    out = {}
    for entry in sorted(resources.files("skytrace").joinpath("sql").iterdir(), key=lambda p: p.name):
        if not entry.name.endswith(".sql") or entry.name.startswith("_"):
            continue
        body = entry.read_text(encoding="utf-8").strip()
        out[entry.name[:-4]] = f"WITH {base}\n{body}"
    return out
