"""Reference SQL (DuckDB dialect) for queries whose result SQL can state.

Each ``<query>.sql`` file beside the plan modules computes the same rows as
the query of that name, over views named after the input tables.  Tests
compare the Spark result with DuckDB's.
"""

from __future__ import annotations

from importlib import resources


def reference_sql() -> dict[str, str]:
    """Map of query name to its reference SQL text."""
    out: dict[str, str] = {}
    for item in resources.files("patronage.plans").iterdir():
        name = item.name
        if name.endswith(".sql"):
            out[name[: -len(".sql")]] = item.read_text()
    return dict(sorted(out.items()))
