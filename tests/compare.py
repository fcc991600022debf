"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import json
import math
import os

import duckdb


def duck(tables_dir: str, time_zone: str = "UTC"):
    """DuckDB with a view per table; ``time_zone`` must not change any result."""
    con = duckdb.connect()
    con.execute(f"SET TimeZone = '{time_zone}'")
    for path in glob.glob(os.path.join(tables_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            # Every statement returns zone-less UTC timestamps; a zoned value is a mistake.
            return ("zoned", v.isoformat())
        return ("ts", v.isoformat())
    if isinstance(v, bool):
        return v
    if isinstance(v, (int,)):
        return v
    if isinstance(v, (float, decimal.Decimal)):
        f = float(v)
        return round(f, 6) if not math.isnan(f) else "nan"
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, bytes):
        return v
    return v


def _key(row):
    return tuple((x is None, repr(x)) for x in row)


def assert_same(df, tables_dir, sql, json_cols=(), time_zone: str = "UTC"):
    """Assert the Spark DataFrame and the SQL give the same multiset of rows."""
    con = duck(tables_dir, time_zone)
    got = df.collect()
    want = con.execute(sql).fetchall()
    names = df.columns
    idx = [names.index(c) for c in json_cols]

    def prep(rows):
        out = []
        for r in rows:
            vals = list(r)
            for i in idx:
                vals[i] = json.dumps(json.loads(vals[i]), sort_keys=True) if vals[i] is not None else None
            out.append(tuple(_norm(v) for v in vals))
        return sorted(out, key=_key)

    g, w = prep(got), prep(want)
    assert len(g) == len(w), f"row count {len(g)} != {len(w)}"
    if g != w:
        missing = [r for r in w if r not in g][:5]
        extra = [r for r in g if r not in w][:5]
        raise AssertionError(f"rows differ; missing {missing}; extra {extra}")
