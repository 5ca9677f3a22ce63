"""Multiset comparison of a Spark result with a DuckDB reference result."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb
import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

TABLES = ("trip_records", "trip_text_rows", "taxi_zones", "demand_history")


def duckdb_result(data_dir: str, sql: str) -> pd.DataFrame:
    """The reference rows as Python values (NULL stays None, NaN stays NaN)."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return pd.DataFrame(cur.fetchall(), columns=cols, dtype=object)


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, (float, np.floating)):
        if math.isnan(v):
            return "nan"
        if v == 0:
            return 0.0
        return float(f"{float(v):.{digits}g}")
    if isinstance(v, (pd.Timestamp, dt.datetime)):
        return pd.Timestamp(v).to_pydatetime().replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (np.bool_, bool)):
        return bool(v)
    if isinstance(v, (np.integer, int)):
        return int(v)
    if v is pd.NaT:
        return None
    return v


def rows_of(pdf: pd.DataFrame, columns: list[str], digits: dict[str, int]) -> Counter:
    out = Counter()
    for rec in pdf[columns].astype(object).itertuples(index=False, name=None):
        out[tuple(_norm(v, digits.get(c, 9)) for c, v in zip(columns, rec))] += 1
    return out


def spark_pandas(df: DataFrame) -> tuple[pd.DataFrame, dict[str, int]]:
    rows = df.collect()
    cols = df.columns
    pdf = pd.DataFrame([tuple(r) for r in rows], columns=cols, dtype=object) if rows else pd.DataFrame(columns=cols)
    digits = {f.name: (6 if f.dataType.simpleString() == "float" else 9) for f in df.schema.fields}
    return pdf, digits


def compare(df: DataFrame, data_dir: str, sql: str) -> tuple[bool, str]:
    """True when both results hold the same rows, values within float tolerance."""
    got, digits = spark_pandas(df)
    want = duckdb_result(data_dir, sql)
    cols = list(got.columns)
    if sorted(cols) != sorted(want.columns):
        return False, f"columns differ: {cols} vs {list(want.columns)}"
    a, b = rows_of(got, cols, digits), rows_of(want, cols, digits)
    if a == b:
        return True, f"{sum(a.values())} rows match"
    extra, missing = a - b, b - a
    return False, (
        f"{sum(a.values())} vs {sum(b.values())} rows; only in spark: {list(extra.items())[:3]}; "
        f"only in reference: {list(missing.items())[:3]}"
    )
