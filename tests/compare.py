"""Helpers that compare a Spark result with DuckDB SQL over the same tables."""

from __future__ import annotations

import math
import os
from datetime import datetime, timezone

import duckdb

TABLES = ["house_records", "house_changes", "extract_lines", "service_companies", "region_directory"]


def data_dir(scale: str) -> str:
    """Folder of one scale (``sf0.001``, ``sf0.01``, ``sf0.1``) or ``odd``."""
    root = os.environ["TEST_DATA_DIR"]
    return os.path.join(root, scale)


def odd_dir() -> str:
    """The small copy of the tables with nulls and repeated rows and keys."""
    root = os.environ["TEST_DATA_DIR"]
    cand = os.path.join(root, "odd")
    return cand if os.path.isdir(cand) else os.path.join(os.path.dirname(root.rstrip("/")), "odd")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every input table of ``folder`` as a view."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return float(f"{v:.10g}")  # sums differ in their last digits with the order of the rows
    if isinstance(v, datetime):
        if v.tzinfo is not None:
            v = v.astimezone(timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    return v


def normalise(rows) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in rows]


def sort_key(row):
    return tuple((v is None, repr(v)) for v in row)


def same_rows(spark_df, con, sql: str, ordered: bool = False) -> tuple[bool, list, list]:
    """Compare a Spark DataFrame with DuckDB SQL as bags (or lists) of rows."""
    a = normalise(spark_df.collect())
    b = normalise(con.execute(sql).fetchall())
    if not ordered:
        a, b = sorted(a, key=sort_key), sorted(b, key=sort_key)
    return a == b, a, b
