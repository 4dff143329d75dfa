"""Order-insensitive comparison of a Spark result with DuckDB reference SQL."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from pathlib import Path

TABLES = ("markets", "products", "shoppers", "shop_orders", "order_lines", "web_events", "fx_rates", "inventory_snapshots")


def duckdb_rows(base: str, sql: str) -> tuple[list[str], list[tuple]]:
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = Path(base) / f"{name}.parquet"
        if path.exists():
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v)
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, decimal.Decimal):
        return ("n", v.normalize() if v != 0 else decimal.Decimal(0))
    if isinstance(v, float):
        return ("f", v)
    if isinstance(v, int):
        return ("n", decimal.Decimal(v))
    if isinstance(v, (list, tuple)):
        return ("l", tuple(_norm(x) for x in v))
    return ("o", v)


def _key(row):
    out = []
    for kind, v in row:
        if kind == "f":
            out.append((kind, round(v, 6) if not math.isnan(v) else "nan"))
        elif v is None:
            out.append((kind, ""))
        else:
            out.append((kind, str(v)))
    return tuple(out)


def _close(a, b) -> bool:
    (ka, va), (kb, vb) = a, b
    if va is None or vb is None:
        return va is None and vb is None
    if ka == "f" or kb == "f":
        fa, fb = float(va), float(vb)
        return math.isclose(fa, fb, rel_tol=1e-9, abs_tol=1e-9)
    if ka == "l" and kb == "l":
        return len(va) == len(vb) and all(_close(x, y) for x, y in zip(va, vb))
    return va == vb


def assert_same(spark_df, base: str, sql: str, check_columns: bool = True) -> int:
    """Assert the Spark DataFrame equals the SQL result as a multiset of rows."""
    cols, expected = duckdb_rows(base, sql)
    if check_columns:
        assert spark_df.columns == cols, (spark_df.columns, cols)
    got = [tuple(_norm(v) for v in r) for r in spark_df.collect()]
    exp = [tuple(_norm(v) for v in r) for r in expected]
    assert len(got) == len(exp), f"{len(got)} rows from Spark, {len(exp)} from SQL"
    got.sort(key=_key)
    exp.sort(key=_key)
    for g, e in zip(got, exp):
        assert all(_close(a, b) for a, b in zip(g, e)), f"Spark {g}\n  SQL {e}"
    return len(got)
