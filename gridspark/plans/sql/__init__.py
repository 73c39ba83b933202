"""DuckDB SQL stating what each query returns, one ``<query>.sql`` file per query.

The SQL runs over the same tables registered as views under their table names. It is
written independently of the Spark jobs (dense joins over the 8 offsets, explicit chains
of passes) so that tests comparing the two catch mistakes in either.
"""

from __future__ import annotations

from importlib import resources


def sql_by_query() -> dict[str, str]:
    """Every query's SQL text, by query name."""
    folder = resources.files(__name__)
    return {
        entry.name[: -len(".sql")]: entry.read_text(encoding="utf-8")
        for entry in folder.iterdir()
        if entry.name.endswith(".sql")
    }
