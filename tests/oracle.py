"""Compare a Spark result with the same question answered by DuckDB SQL."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal
import os

import duckdb

TABLES = (
    "game_releases", "players", "item_purchases", "shows", "show_offers", "ticket_orders", "fx_rates",
    "ab_participants", "ab_events", "venues", "startups", "funding_rounds", "listings",
)


def data_dir(sf: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)


def duck(src_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(src_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def _key(row):
    return tuple((x is None, str(type(x).__name__) if x is not None else "", x if x is not None else 0) for x in row)


def _close(a, b, rel=1e-6, abs_=1e-6):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    return a == b


def rows_of_spark(df):
    return [tuple(_norm(x) for x in r) for r in df.collect()]


def rows_of_duck(con, sql):
    return [tuple(_norm(x) for x in r) for r in con.execute(sql).fetchall()]


def assert_same(spark_rows, duck_rows, columns=None):
    assert len(spark_rows) == len(duck_rows), f"row count {len(spark_rows)} != {len(duck_rows)}"
    # Sort on the non-float fields first so float noise cannot reorder rows.
    def sort_key(row):
        return tuple(
            (0, "", 0) if isinstance(x, float) else k for x, k in zip(row, _key(row))
        ) + _key(tuple(round(x, 6) if isinstance(x, float) else x for x in row))

    a = sorted(spark_rows, key=sort_key)
    b = sorted(duck_rows, key=sort_key)
    for ra, rb in zip(a, b):
        assert len(ra) == len(rb)
        for i, (x, y) in enumerate(zip(ra, rb)):
            name = columns[i] if columns else i
            assert _close(x, y), f"column {name}: {x!r} != {y!r} in {ra} vs {rb}"
