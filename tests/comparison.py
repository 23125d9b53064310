"""Table folders, a DuckDB runner and row comparison for the tests."""

from __future__ import annotations

import math
import os

import pandas as pd

TABLES = ["support_messages", "lexicon", "labelled_posts", "stop_words"]


def data_dir(name: str) -> str:
    root = os.environ["TEST_DATA_DIR"]
    return os.path.join(root, name)


def duck(sql: str, folder: str) -> pd.DataFrame:
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    import datetime as dt

    if v is None:
        return None
    if type(v) is dt.date:
        return dt.datetime.combine(v, dt.time())
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_pydatetime()
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            return v.item()
        except Exception:
            return v
    return v


def rows_of(df: pd.DataFrame, columns):
    df = df[list(columns)].astype(object).where(df[list(columns)].notna(), None)
    return [tuple(_norm(v) for v in row) for row in df.itertuples(index=False, name=None)]


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame, tol: float = 1e-9):
    """The two frames hold the same multiset of rows (floats within tol)."""
    assert list(actual.columns) == list(expected.columns), (list(actual.columns), list(expected.columns))
    cols = list(actual.columns)
    a = sorted(rows_of(actual, cols), key=_key)
    e = sorted(rows_of(expected, cols), key=_key)
    assert len(a) == len(e), f"row counts differ: {len(a)} vs {len(e)}"
    for ra, re_ in zip(a, e):
        for ca, ce, name in zip(ra, re_, cols):
            if isinstance(ca, float) or isinstance(ce, float):
                assert ca is not None and ce is not None and abs(ca - ce) <= tol, (name, ra, re_)
            else:
                assert ca == ce, (name, ra, re_)
