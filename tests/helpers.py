"""Comparison helpers: Spark results against DuckDB SQL over the same tables."""

import datetime as dt
import decimal
import glob
import os

import duckdb

TABLES = [
    "customer_snapshots",
    "account_snapshots",
    "account_store",
    "change_records",
    "cluster_status_events",
    "person_feed",
    "person_feed_lines",
    "snapshot_manifests",
]


def duck(root):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(root, f"{name}.parquet")
        if glob.glob(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def plain(v):
    if v is None:
        return None
    if hasattr(v, "asDict"):
        return tuple(plain(x) for x in v)
    if isinstance(v, dict):
        return tuple(plain(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(plain(x) for x in v)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    return v


def _key(row):
    return tuple((v is None, str(v)) for v in row)


def spark_rows(df):
    return sorted((tuple(plain(v) for v in r) for r in df.collect()), key=_key)


def duck_rows(con, sql):
    return sorted((tuple(plain(v) for v in r) for r in con.execute(sql).fetchall()), key=_key)


def assert_same(df, con, sql):
    got = spark_rows(df)
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    want = sorted((tuple(plain(v) for v in r) for r in cur.fetchall()), key=_key)
    assert df.columns == names, (df.columns, names)
    assert len(got) == len(want), (len(got), len(want))
    for g, w in zip(got, want):
        assert g == w, (g, w)
