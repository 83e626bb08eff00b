"""DuckDB reference SQL, one file per query, stating what the query returns.

Each file reads the source tables as views under their own names. The SQL is
written independently of the Spark plans and serves as their test: the same
tables through both must give the same rows.
"""

from __future__ import annotations

from importlib import resources


def reference_sql() -> dict[str, str]:
    """Query name -> SQL text, for every ``.sql`` file of this package."""
    out = {}
    for entry in sorted(resources.files(__name__).iterdir(), key=lambda e: e.name):
        if entry.name.endswith(".sql"):
            out[entry.name[: -len(".sql")]] = entry.read_text(encoding="utf-8")
    return out
