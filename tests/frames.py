"""Comparing a Spark result with a DuckDB reference result."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os

import duckdb
import pandas as pd


def duckdb_over(root: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every table under ``root`` as a view."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(root, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 9)
    if isinstance(v, decimal.Decimal):
        return format(v.normalize(), "f") if v == v else None
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (bool,)):
        return v
    if hasattr(v, "item"):
        return _norm(v.item())
    if isinstance(v, int):
        return v
    return v


def rows_of(records, columns) -> list[tuple]:
    out = [tuple(_norm(r[c]) for c in columns) for r in records]
    return sorted(out, key=lambda t: tuple((x is None, str(x)) for x in t))


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    cols = df.columns
    return cols, rows_of([r.asDict() for r in df.collect()], cols)


def duck_rows(con, sql: str) -> tuple[list[str], list[tuple]]:
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    recs = [dict(zip(cols, r)) for r in rel.fetchall()]
    return cols, rows_of(recs, cols)


def assert_same(df, con, sql: str, ignore: tuple = ()) -> None:
    scols, srows = spark_rows(df)
    dcols, _ = duck_rows(con, sql)
    assert scols == dcols, f"columns differ:\n spark {scols}\n duck  {dcols}"
    keep = [c for c in scols if c not in ignore]
    idx = [scols.index(c) for c in keep]
    _, drows_all = duck_rows(con, sql)
    s = sorted([tuple(r[i] for i in idx) for r in srows], key=lambda t: tuple((x is None, str(x)) for x in t))
    d = sorted([tuple(r[i] for i in idx) for r in drows_all], key=lambda t: tuple((x is None, str(x)) for x in t))
    if s != d:
        sset, dset = set(s), set(d)
        only_s = [r for r in s if r not in dset][:5]
        only_d = [r for r in d if r not in sset][:5]
        raise AssertionError(f"{len(s)} spark rows vs {len(d)} reference rows\n"
                             f" only spark: {only_s}\n only reference: {only_d}\n columns {keep}")
