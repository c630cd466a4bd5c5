"""Multiset comparison of Spark results with DuckDB results."""

import os

import duckdb


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for f in sorted(os.listdir(folder)):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{folder}/{f}')")
    return con


def _norm(v):
    return round(v, 6) if isinstance(v, float) else v


def _key(row):
    return tuple((x is None, type(x).__name__, str(x)) for x in row)


def rows(records) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in records), key=_key)


def assert_same_rows(actual, expected, label=""):
    a, e = rows(actual), rows(expected)
    if a != e:
        sa, se = set(a), set(e)
        raise AssertionError(
            f"{label}: {len(a)} rows vs {len(e)} expected; "
            f"unexpected {sorted(sa - se, key=_key)[:5]}; missing {sorted(se - sa, key=_key)[:5]}"
        )
