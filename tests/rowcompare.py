"""Row-multiset comparison of a Spark result with the same query stated in SQL and run on DuckDB."""

import datetime as dt
import decimal
import math
import os
from collections import Counter

import duckdb

TABLES = ["rate_feed", "daily_rates", "inspections", "usage_daily", "load_readings", "file_blobs",
          "commit_log", "version_rows", "documents", "events", "orders", "customer", "nation"]


def _norm(v, digits):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.{digits}g}") if v != 0 else 0.0
    if isinstance(v, decimal.Decimal):
        return str(v.normalize()) if v == v else "nan"
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist(), digits)
    if isinstance(v, (bytes, bytearray)):
        return bytes(v)
    return v


def duck_rows(data_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def assert_same_rows(df, data_dir: str, sql: str, digits: int = 9):
    """The Spark result equals the SQL result on DuckDB as a multiset of rows, with the same columns."""
    cols, expected = duck_rows(data_dir, sql)
    assert df.columns == cols, (df.columns, cols)
    got = [tuple(_norm(v, digits) for v in r) for r in df.collect()]
    want = [tuple(_norm(v, digits) for v in r) for r in expected]
    cg, cw = Counter(got), Counter(want)
    missing = list((cw - cg).elements())[:5]
    extra = list((cg - cw).elements())[:5]
    assert not missing and not extra, f"rows {len(got)} vs {len(want)}; missing {missing}; extra {extra}"
