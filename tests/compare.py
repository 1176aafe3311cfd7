"""Order-insensitive comparison of a Spark result with DuckDB reference SQL."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ["listings", "listing_lines", "listing_updates", "listing_scrapes"]


def duck_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v.isoformat())
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, (int, float)) and not isinstance(v, bool):
        f = float(v)
        return ("n", f)
    if isinstance(v, (list, tuple)):
        return ("l", tuple(_norm(x) for x in v))
    if hasattr(v, "__float__") and not isinstance(v, str):
        return ("n", float(v))
    return ("s", v)


def _close(a, b, rel=1e-9) -> bool:
    if a[0] != b[0]:
        return False
    if a[0] == "n":
        x, y = a[1], b[1]
        if math.isnan(x) or math.isnan(y):
            return math.isnan(x) and math.isnan(y)
        return x == y or abs(x - y) <= rel * max(abs(x), abs(y), 1e-300) or abs(x - y) < 1e-12
    if a[0] == "l":
        return len(a[1]) == len(b[1]) and all(_close(x, y, rel) for x, y in zip(a[1], b[1]))
    return a == b


def _key(row):
    out = []
    for v in row:
        if v is None:
            out.append(("~", ""))
        elif v[0] == "n":
            out.append((v[0], round(v[1], 6) if math.isfinite(v[1]) else v[1]))
        else:
            out.append((v[0], repr(v[1])))
    return tuple(out)


def normalise(rows) -> list[tuple]:
    return [tuple((None if v is None else _norm(v)) for v in r) for r in rows]


def diff(spark_rows, duck_rows_, ordered: bool = False, limit: int = 5) -> list[str]:
    """Describe differences between two row lists (empty when they agree)."""
    a = normalise(spark_rows)
    b = normalise(duck_rows_)
    if len(a) != len(b):
        return [f"row count {len(a)} != {len(b)}"]
    if not ordered:
        a = sorted(a, key=_key)
        b = sorted(b, key=_key)
    out = []
    for x, y in zip(a, b):
        same = len(x) == len(y) and all(
            (u is None and w is None) or (u is not None and w is not None and _close(u, w)) for u, w in zip(x, y)
        )
        if not same:
            out.append(f"spark {x} != duckdb {y}")
            if len(out) >= limit:
                break
    return out
