"""Result comparison helpers shared by the tests."""

from __future__ import annotations

import math

import duckdb
import pandas as pd

TABLES = (
    "categories", "products", "companies", "customers", "company_products", "b2b_orders",
    "b2b_order_items", "b2c_orders", "b2c_order_items", "weblogs", "agent_pool", "events", "customer_versions",
)


def duckdb_views(source_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{source_dir}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 9)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            return _norm(v.item())
        except (ValueError, AttributeError):
            pass
    if isinstance(v, bool):
        return int(v)
    return v


def rows_of(records) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in records]


def sort_key(row):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


def compare(spark_df, con, sql: str, ordered: bool = False) -> tuple[bool, str]:
    got = rows_of(r for r in spark_df.collect())
    res = con.execute(sql)
    want = rows_of(res.fetchall())
    cols = list(spark_df.columns)
    if not ordered:
        got, want = sorted(got, key=sort_key), sorted(want, key=sort_key)
    if len(got) != len(want):
        return False, f"row count {len(got)} != {len(want)}"
    for i, (g, w) in enumerate(zip(got, want)):
        if len(g) != len(w):
            return False, f"width {len(g)} != {len(w)}"
        for c, a, b in zip(cols, g, w):
            if isinstance(a, float) or isinstance(b, float):
                if a is None or b is None or abs(float(a) - float(b)) > 1e-6 * max(1.0, abs(float(b))):
                    if not (a is None and b is None):
                        return False, f"row {i} col {c}: {a!r} != {b!r}\n got {g}\n want {w}"
            elif a != b:
                return False, f"row {i} col {c}: {a!r} != {b!r}\n got {g}\n want {w}"
    return True, f"{len(got)} rows"
