"""Helpers to compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime
import decimal
import math
import os

import duckdb

TABLES = [
    "grids", "cell_records", "cell_edits", "gateway_requests", "engine_runs",
    "run_marks", "engine_responses", "log_events", "rule_presets",
]


def data_root() -> str:
    """The folder holding sf0.001, sf0.01, sf0.1 and odd, from TEST_DATA_DIR."""
    return os.environ["TEST_DATA_DIR"]


def duckdb_over(data_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with each table registered as a view under its name."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(data_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(value):
    if value is None:
        return None
    if isinstance(value, datetime.datetime):
        if value.tzinfo is None:
            value = value.replace(tzinfo=datetime.timezone.utc)
        return ("ts", int(round(value.timestamp() * 1_000_000)))
    if isinstance(value, bool):
        return value
    if isinstance(value, (float, decimal.Decimal)):
        f = float(value)
        if math.isnan(f):
            return ("nan",)
        return ("f", float(f"{f:.9g}"))
    if isinstance(value, int):
        return ("f", float(f"{float(value):.9g}")) if abs(value) > 2**53 else ("i", value)
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    return value


def _key(row):
    return tuple((0, "") if v is None else (1, repr(v)) for v in row)


def normalise(rows) -> list[tuple]:
    """Rows as sorted tuples of comparable values."""
    out = []
    for row in rows:
        out.append(tuple(_norm(v) for v in row))
    return sorted(out, key=_key)


def _close(a, b) -> bool:
    if a == b:
        return True
    if isinstance(a, tuple) and isinstance(b, tuple) and a and b and a[0] in ("f", "i") and b[0] in ("f", "i"):
        x, y = float(a[1]), float(b[1])
        return abs(x - y) <= 1e-6 * max(1.0, abs(x), abs(y))
    if isinstance(a, tuple) and isinstance(b, tuple) and len(a) == len(b):
        return all(_close(x, y) for x, y in zip(a, b))
    return False


def diff(spark_rows, sql_rows, limit: int = 5) -> str | None:
    """None when both row multisets agree, else a short description of the difference."""
    left, right = normalise(spark_rows), normalise(sql_rows)
    if len(left) != len(right):
        only_l = [r for r in left if r not in set(right)][:limit]
        only_r = [r for r in right if r not in set(left)][:limit]
        return f"row counts differ: spark {len(left)} vs sql {len(right)}; spark only {only_l}; sql only {only_r}"
    bad = [(a, b) for a, b in zip(left, right) if not _close(a, b)]
    if bad:
        return f"{len(bad)} rows differ, e.g. {bad[:limit]}"
    return None


def _rounded(con, relation: str) -> str:
    cols = con.execute(f"DESCRIBE {relation}").fetchall()
    parts = []
    for name, dtype, *_ in cols:
        q = f'"{name}"'
        if dtype in ("DOUBLE", "FLOAT"):
            parts.append(
                f"CASE WHEN {q} IS NULL OR {q} = 0 OR isnan({q}) THEN {q} "
                f"ELSE round({q}, 9 - ceil(log10(abs({q})))::INTEGER) END"
            )
        else:
            parts.append(q)
    return ", ".join(parts)


def diff_in_duckdb(con, spark_parquet: str, sql: str, limit: int = 5) -> str | None:
    """Compare a Spark result written as Parquet with SQL, as multisets, inside DuckDB.

    Doubles are compared to 9 significant digits; columns are matched by position.
    """
    con.execute(f"CREATE OR REPLACE TEMP TABLE got AS SELECT * FROM read_parquet('{spark_parquet}/*.parquet')")
    con.execute(f"CREATE OR REPLACE TEMP TABLE want AS {sql}")
    g, w = _rounded(con, "got"), _rounded(con, "want")
    n_got = con.execute("SELECT count(*) FROM got").fetchone()[0]
    n_want = con.execute("SELECT count(*) FROM want").fetchone()[0]
    extra = con.execute(f"SELECT {g} FROM got EXCEPT ALL SELECT {w} FROM want LIMIT {limit}").fetchall()
    missing = con.execute(f"SELECT {w} FROM want EXCEPT ALL SELECT {g} FROM got LIMIT {limit}").fetchall()
    if not extra and not missing and n_got == n_want:
        return None
    return f"spark {n_got} rows, sql {n_want} rows; only in spark {extra}; only in sql {missing}"
