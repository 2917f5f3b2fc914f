"""Compare a Spark DataFrame with the rows of a DuckDB query, order-insensitively."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ("agency", "routes", "stops", "trips", "stop_times", "transfers", "calendar",
          "calendar_dates", "delay_observations", "ridership", "route_requests",
          "delay_scenarios")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        r = round(v, 6)
        return 0.0 if r == 0 else r
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def _plain(v):
    """Like :func:`_norm` but keeps floats whole, for the comparison itself."""
    if isinstance(v, float):
        return "nan" if math.isnan(v) else v
    if isinstance(v, (list, tuple)):
        return tuple(_plain(x) for x in v)
    if isinstance(v, dict):
        return tuple(_plain(x) for x in v.values())
    return _norm(v)


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row[0])


def normalized(rows, columns):
    """Rows sorted by their values rounded to six places, each kept with its exact values."""
    out = [(tuple(_norm(r[c]) for c in columns), tuple(_plain(r[c]) for c in columns))
           for r in rows]
    return [exact for _, exact in sorted(out, key=_key)]


def _same(a, b) -> bool:
    """Equal, with floats equal to within 1e-9 (absolute or relative).

    Two engines may add doubles in different orders and differ in the last
    bits; rounding both to six places would still disagree when the exact
    value lies on a rounding boundary.
    """
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_same(x, y) for x, y in zip(a, b))
    return a == b


def assert_same(spark_df, con, sql: str) -> None:
    cols = spark_df.columns
    got = normalized([r.asDict() for r in spark_df.collect()], cols)
    rel = con.sql(sql)
    names = rel.columns
    assert sorted(names) == sorted(cols), (names, cols)
    want = normalized([dict(zip(names, r)) for r in rel.fetchall()], cols)
    assert len(got) == len(want), (len(got), len(want))
    for a, b in zip(got, want):
        assert _same(a, b), (a, b)
