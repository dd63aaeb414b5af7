"""Comparing a Spark result with a DuckDB query as multisets of rows."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = ["click_events", "click_feed", "shop_orders", "timed_numbers", "text_lines",
          "latest_url_store"]


def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = f"{folder}/{t}.parquet"
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float | np.floating):
        if math.isnan(v):
            return None
        if float(v).is_integer() and abs(v) < 2 ** 53:
            return int(v)
        return float(f"{float(v):.12g}")
    if isinstance(v, np.integer | int) and not isinstance(v, bool | np.bool_):
        return int(v)
    if isinstance(v, bool | np.bool_):
        return bool(v)
    if isinstance(v, pd.Timestamp | dt.datetime | np.datetime64):
        ts = pd.Timestamp(v)
        if ts.tzinfo is not None:
            ts = ts.tz_convert("UTC").tz_localize(None)
        return ts.value // 1000
    if isinstance(v, list | tuple | np.ndarray):
        return tuple(_norm(x) for x in v)
    if v is pd.NaT:
        return None
    return v


def rows_of(pdf: pd.DataFrame) -> list[tuple]:
    out = []
    for rec in pdf.astype(object).itertuples(index=False, name=None):
        out.append(tuple(_norm(x) for x in rec))
    return sorted(out, key=repr)


def compare(spark_df, con, sql: str) -> tuple[bool, str]:
    """(equal, message) for a Spark DataFrame and a DuckDB query."""
    got = spark_df.toPandas()
    want = con.execute(sql).df()
    if list(got.columns) != list(want.columns):
        return False, f"columns {list(got.columns)} != {list(want.columns)}"
    g, w = rows_of(got), rows_of(want)
    if g == w:
        return True, f"{len(g)} rows"
    gs, ws = set(g), set(w)
    return False, (f"{len(g)} vs {len(w)} rows; only spark {list(gs - ws)[:3]}; "
                   f"only duckdb {list(ws - gs)[:3]}")
