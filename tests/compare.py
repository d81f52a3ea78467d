"""Comparison of Spark results with DuckDB reference SQL over the same tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLE_NAMES = ("rate_rows", "rate_files", "rate_requests", "scoring_models", "prediction_log")


def duck_connection(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLE_NAMES:
        path = os.path.join(data_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, places: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        if math.isinf(v):
            return v
        return round(v, places) + 0.0
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if hasattr(v, "asDict"):
        return _norm(v.asDict(recursive=True), places)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x, places)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, places) for x in v)
    return v


def rows_of_spark(df, places: int = 6) -> list[tuple]:
    cols = df.columns
    return sorted(
        (tuple(_norm(r[c], places) for c in cols) for r in df.collect()), key=_sort_key
    )


def rows_of_duck(con, sql: str, places: int = 6) -> tuple[list[str], list[tuple]]:
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    rows = sorted((tuple(_norm(v, places) for v in r) for r in cur.fetchall()), key=_sort_key)
    return cols, rows


def _sort_key(row):
    return tuple((x is None, str(type(x)), str(x)) for x in row)


def diff(spark_df, con, sql: str, places: int = 6, show: int = 5) -> list[str]:
    """Problems found; empty when the two results agree."""
    problems = []
    cols, want = rows_of_duck(con, sql, places)
    if [c.lower() for c in cols] != [c.lower() for c in spark_df.columns]:
        problems.append(f"columns differ: {spark_df.columns} vs {cols}")
        return problems
    got = rows_of_spark(spark_df, places)
    if len(got) != len(want):
        problems.append(f"row counts differ: spark {len(got)} vs sql {len(want)}")
    gs, ws = set(got), set(want)
    only_g = [r for r in got if r not in ws][:show]
    only_w = [r for r in want if r not in gs][:show]
    if (only_g or only_w) and not _close_rows(
        rows_of_spark(spark_df, 12), rows_of_duck(con, sql, 12)[1]
    ):
        problems.append(f"only in spark: {only_g}")
        problems.append(f"only in sql: {only_w}")
    return problems


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9) or a == b
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def _close_rows(got: list[tuple], want: list[tuple]) -> bool:
    """Rows equal up to float rounding, for values that fall on a rounding boundary."""
    return len(got) == len(want) and all(_close(g, w) for g, w in zip(got, want))
