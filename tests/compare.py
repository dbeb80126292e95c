"""Compare a Spark result with a DuckDB query over the same Parquet tables."""

from __future__ import annotations

import datetime
import math
import os
import re

import duckdb
import pandas as pd


def data_dir(sf: str = "sf0.01") -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)


def duck(sql: str, base: str) -> pd.DataFrame:
    con = duckdb.connect()
    for f in os.listdir(base):
        if f.endswith(".parquet"):
            con.execute(f"create view {f[:-8]} as select * from read_parquet('{os.path.join(base, f)}')")
    return con.execute(sql).df()


def _norm(v, digits: int):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if hasattr(v, "item") and not hasattr(v, "__len__"):
        v = v.item()
    if isinstance(v, float):
        if math.isnan(v):
            return None
        if v == 0:
            return 0.0
        return float(f"{v:.{digits}g}")
    if hasattr(v, "tolist"):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, datetime.date) and not isinstance(v, datetime.datetime):
        return datetime.datetime(v.year, v.month, v.day)
    return v


def canon(df: pd.DataFrame, digits: int = 9, ordered: bool = False) -> list[tuple]:
    rows = [tuple(_norm(v, digits) for v in r) for r in df.itertuples(index=False, name=None)]
    rows = [tuple(None if (isinstance(x, float) and math.isnan(x)) else x for x in r) for r in rows]
    if ordered:
        return rows
    return sorted(rows, key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0) for x in r))


def spark_rows(sdf) -> pd.DataFrame:
    return pd.DataFrame([tuple(r) for r in sdf.collect()], columns=sdf.columns, dtype=object)


def assert_same(sdf, sql: str, base: str, digits: int = 9, ordered: bool = False) -> None:
    got = spark_rows(sdf)
    want = duck(sql, base)
    assert list(got.columns) == list(want.columns), (list(got.columns), list(want.columns))
    a, b = canon(got, digits, ordered), canon(want, digits, ordered)
    assert len(a) == len(b), f"row count {len(a)} != {len(b)}"
    bad = [(x, y) for x, y in zip(a, b) if x != y]
    assert not bad, f"{len(bad)} rows differ, first: {bad[:3]}"


def snake(name: str) -> str:
    return re.sub(r"(?<!^)(?=[A-Z])", "_", name).lower()
