"""Helpers that compare a Spark result with a reference SQL result as multisets of rows."""

from __future__ import annotations

import datetime
import math

import duckdb
import pandas as pd


def duckdb_over(folder: str, tables: list[str]) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with each table of ``folder`` registered as a view of its name."""
    con = duckdb.connect()
    for name in tables:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return ("~null",)
    if isinstance(v, float):
        if math.isnan(v):
            return ("~null",)
        return ("f", round(v, 9) if abs(v) < 1e12 else float(f"{v:.12g}"))
    if hasattr(v, "tolist"):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return ("l", tuple(_norm(x) for x in v))
    if isinstance(v, (pd.Timestamp, datetime.datetime, datetime.date)):
        ts = pd.Timestamp(v)
        if ts.tzinfo is not None:
            ts = ts.tz_convert("UTC").tz_localize(None)
        return ("t", ts.value // 1000)
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, int):
        return ("i", v)
    return ("s", str(v))


def rows_of(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in df[columns].itertuples(index=False, name=None):
        out.append(tuple(_norm(x) for x in rec))
    return sorted(out)


def spark_rows(sdf, columns: list[str]) -> list[tuple]:
    rows = sdf.select(*columns).collect()
    return sorted(tuple(_norm(r[c]) for c in columns) for r in rows)


def compare(sdf, con, sql: str, columns: list[str] | None = None) -> tuple[bool, str]:
    """(equal, message) for a Spark DataFrame against SQL run on ``con``."""
    columns = columns or sdf.columns
    ref = con.execute(sql).df()
    missing = [c for c in columns if c not in ref.columns]
    if missing:
        return False, f"reference lacks columns {missing}"
    a = spark_rows(sdf, columns)
    b = rows_of(ref, columns)
    if a == b:
        return True, f"{len(a)} rows equal"
    sa, sb = set(a), set(b)
    only_a = [r for r in a if r not in sb][:5]
    only_b = [r for r in b if r not in sa][:5]
    return False, f"spark {len(a)} rows, reference {len(b)} rows; only spark: {only_a}; only reference: {only_b}"
