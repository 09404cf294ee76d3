"""Comparison of a Spark result with a SQL statement run by DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

STATE_AND_LOGS = (
    "venue", "sponsor", "showing", "user_account", "participant", "booking",
    "registration", "sponsorship", "ticket_requests", "contract_requests",
    "credential_changes", "gate_scans",
)


def duck(sf_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in STATE_AND_LOGS:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{sf_dir}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 9)
    if isinstance(v, decimal.Decimal):
        return str(v.quantize(decimal.Decimal("0.01")))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist())
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def rows_of_spark(df) -> list[tuple]:
    return sorted((tuple(_norm(x) for x in r) for r in df.collect()), key=repr)


def rows_of_duck(con, sql: str) -> tuple[list[str], list[tuple]]:
    rel = con.sql(sql)
    cols = rel.columns
    return cols, sorted((tuple(_norm(x) for x in r) for r in rel.fetchall()), key=repr)


def compare(df, con, sql: str) -> str | None:
    """None when Spark and the SQL statement give the same columns and rows."""
    cols, expected = rows_of_duck(con, sql)
    if [c.lower() for c in df.columns] != [c.lower() for c in cols]:
        return f"columns differ: {df.columns} vs {cols}"
    got = rows_of_spark(df)
    if got == expected:
        return None
    gs, es = set(got), set(expected)
    return (f"rows differ: spark {len(got)} sql {len(expected)}; "
            f"only spark {sorted(gs - es, key=repr)[:3]}; only sql {sorted(es - gs, key=repr)[:3]}")
