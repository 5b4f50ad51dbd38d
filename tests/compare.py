"""Compare a DataFrame with the result of reference SQL run by DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import os
from collections import Counter

from pyspark.sql import DataFrame


def duckdb_views(data_dir: str):
    """A DuckDB connection with every Parquet dataset of ``data_dir`` as a view of its name."""
    import duckdb

    con = duckdb.connect()
    for path in sorted(glob.glob(os.path.join(data_dir, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return v.normalize() if v == v.to_integral() else v.quantize(decimal.Decimal("0.000001")).normalize()
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def rows_of(df: DataFrame) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in df.collect())


def sql_rows(con, sql: str) -> tuple[list[str], Counter]:
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, Counter(tuple(_norm(v) for v in r) for r in cur.fetchall())


def diff(df: DataFrame, con, sql: str) -> str | None:
    """None when columns and rows (as multisets) agree, else a short description."""
    names, expected = sql_rows(con, sql)
    if [n.lower() for n in names] != [c.lower() for c in df.columns]:
        return f"columns differ: {df.columns} vs {names}"
    got = rows_of(df)
    if got == expected:
        return None
    extra = list((got - expected).items())[:3]
    missing = list((expected - got).items())[:3]
    return f"rows differ: {sum(got.values())} vs {sum(expected.values())}; extra {extra}; missing {missing}"
