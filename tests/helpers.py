"""Comparison helpers for the tests."""

import math

import duckdb
import pandas as pd


def duck(data_dir: str, tables: list[str]) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if hasattr(v, "to_pydatetime"):
        return v.to_pydatetime()
    if isinstance(v, float):
        return round(v, 6)
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def rows_of(df) -> list[tuple]:
    if isinstance(df, pd.DataFrame):
        records = df.astype(object).where(df.notna(), None).itertuples(index=False, name=None)
    else:
        records = (tuple(r) for r in df.collect())
    return sorted((tuple(_norm(v) for v in r) for r in records), key=repr)


def assert_same_rows(got, expected, columns=None):
    """Multiset equality of rows, floats to 1e-6."""
    g = got if columns is None else got[columns] if isinstance(got, pd.DataFrame) else got.select(*columns)
    e = expected if columns is None else expected[columns]
    gr, er = rows_of(g), rows_of(e)
    assert len(gr) == len(er), f"{len(gr)} rows, expected {len(er)}"
    for a, b in zip(gr, er):
        assert a == b, f"\n got {a}\nwant {b}"
