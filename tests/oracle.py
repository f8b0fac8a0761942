"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import collections
import datetime
import decimal
import glob
import os

import duckdb


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(os.path.join(root, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return float(f"{v:.11g}")
    if isinstance(v, decimal.Decimal):
        return v.normalize() if v == v.to_integral_value() else v
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x)) for k, x in v.items()))
    if isinstance(v, (datetime.datetime, datetime.date, str, int, bool)):
        return v
    return v


def rows_of(table) -> tuple[list[str], collections.Counter]:
    cols = table.column_names
    data = table.to_pylist()
    return cols, collections.Counter(tuple(norm(r[c]) for c in cols) for r in data)


def spark_rows(df):
    return rows_of(df.toArrow())


def duck_rows(con, sql):
    return rows_of(con.sql(sql).to_arrow_table())


def assert_same(df, con, sql, require_rows: bool = True):
    s_cols, s = spark_rows(df)
    d_cols, d = duck_rows(con, sql)
    assert s_cols == d_cols, f"columns differ: {s_cols} vs {d_cols}"
    if require_rows:
        assert sum(s.values()) > 0, "empty result"
    only_s = s - d
    only_d = d - s
    assert not only_s and not only_d, (
        f"{sum(only_s.values())} rows only in Spark, e.g. {list(only_s)[:3]}; "
        f"{sum(only_d.values())} only in DuckDB, e.g. {list(only_d)[:3]}"
    )
