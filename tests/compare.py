"""Row comparison of Spark results with DuckDB results."""

from __future__ import annotations

import math
from datetime import datetime, timezone
from decimal import Decimal

import duckdb

TABLES = [
    "feed_events", "order_book", "order_lines", "diners", "stores", "brand_rules", "region_rules",
    "product_aliases", "product_costs", "recipes", "channel_fees", "invoices",
]


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='America/New_York'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con


def norm(x):
    if isinstance(x, Decimal):
        return round(float(x), 6)
    if isinstance(x, float):
        return None if math.isnan(x) else round(x, 6)
    if isinstance(x, datetime):
        if x.tzinfo is not None:
            x = x.astimezone(timezone.utc).replace(tzinfo=None)
        return x
    if isinstance(x, (list, tuple)):
        return tuple(norm(v) for v in x)
    return x


def rows_of_spark(df) -> tuple[list[str], list[tuple]]:
    cols = df.columns
    return cols, [tuple(norm(r[c]) for c in cols) for r in df.collect()]


def rows_of_duck(con, sql: str, cols: list[str]) -> list[tuple]:
    rel = con.sql(sql)
    names = rel.columns
    idx = [names.index(c) for c in cols]
    return [tuple(norm(r[i]) for i in idx) for r in rel.fetchall()]


def close(a, b, tol: float = 1e-6) -> bool:
    if isinstance(a, float) and isinstance(b, (int, float)) or isinstance(b, float) and isinstance(a, (int, float)):
        return abs(float(a) - float(b)) <= tol * max(1.0, abs(float(a)))
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(close(x, y, tol) for x, y in zip(a, b))
    return a == b


def _sort_key(row: tuple) -> str:
    return repr(tuple(round(x, 2) if isinstance(x, float) else x for x in row))


def same_rows(left: list[tuple], right: list[tuple]) -> tuple[bool, str]:
    key = _sort_key
    lsorted, rsorted = sorted(left, key=key), sorted(right, key=key)
    if len(lsorted) != len(rsorted):
        return False, f"row counts differ: {len(lsorted)} vs {len(rsorted)}"
    for a, b in zip(lsorted, rsorted):
        if not close(a, b):
            return False, f"first difference: {a} vs {b}"
    return True, ""
