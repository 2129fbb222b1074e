"""Compare a Spark result with DuckDB running the expected-result SQL over the same
Parquet tables, ignoring row order."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os
import re

import duckdb
import numpy as np
import pandas as pd


def duck_frame(sql: str, folder: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    # Tables are loaded into memory: DuckDB's Parquet statistics do not
    # account for NaN, so a pushed-down NaN filter could skip row groups.
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        if re.search(rf"\b{name}\b", sql):
            con.execute(f"CREATE TABLE {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def norm(v, digits: int = 9):
    """One comparable form per value: numbers as rounded floats, null and NaN
    as None, dates and timestamps as ISO text, arrays as tuples."""
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, bool | np.bool_):
        return bool(v)
    if isinstance(v, int | np.integer):
        v = float(v)
    if isinstance(v, float | np.floating):
        v = float(v)
        if math.isnan(v):
            return None
        return 0.0 if v == 0 else float(f"{v:.{digits}g}")
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(v, dt.date):
        return dt.datetime(v.year, v.month, v.day).isoformat(sep=" ")
    if isinstance(v, list | tuple | np.ndarray):
        return tuple(norm(x, digits) for x in v)
    return v


def normalized_rows(pdf: pd.DataFrame, digits: int = 9) -> list[tuple]:
    rows = [tuple(norm(x, digits) for x in rec) for rec in pdf.astype(object).itertuples(index=False, name=None)]
    return sorted(rows, key=repr)


def assert_same_rows(spark_df, sql: str, folder: str, digits: int = 9) -> int:
    left = spark_df.toPandas()
    right = duck_frame(sql, folder)
    assert list(left.columns) == list(right.columns), (list(left.columns), list(right.columns))
    lrows, rrows = normalized_rows(left, digits), normalized_rows(right, digits)
    assert len(lrows) == len(rrows), f"row counts differ: spark {len(lrows)} vs expected {len(rrows)}"
    for a, b in zip(lrows, rrows):
        assert a == b, f"first difference:\n spark     {a}\n expected  {b}"
    return len(lrows)
