"""Comparison of a Spark result with DuckDB over the same Parquet tables."""

from __future__ import annotations

import math
from datetime import date, datetime
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import types as T

TABLES = ["locations", "weather_hourly", "air_hourly", "forecast_responses", "api_records", "csv_export_lines"]


def duck_result(base_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = Path(base_dir) / f"{t}.parquet"
        if path.exists():
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm_value(v):
    if v is None or v is pd.NA:
        return None
    if isinstance(v, (list, np.ndarray)):
        return tuple(_norm_value(x) for x in v)
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return float(f"{v:.9g}")
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.isoformat()
    if hasattr(v, "isoformat"):
        return v.isoformat()
    if hasattr(v, "item"):
        return _norm_value(v.item())
    return v


def _rows(df: pd.DataFrame, date_columns: set[str]) -> list[tuple]:
    out = []
    positions = {i for i, c in enumerate(df.columns) if c in date_columns}
    for rec in df.itertuples(index=False, name=None):
        row = []
        for i, x in enumerate(rec):
            if (isinstance(x, float) and math.isnan(x)) or x is pd.NaT:
                x = None
            if i in positions and x is not None and hasattr(x, "date"):
                x = x.date() if not isinstance(x, date) or isinstance(x, datetime) else x
            row.append(_norm_value(x))
        out.append(tuple(row))
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def spark_rows(df: DataFrame) -> pd.DataFrame:
    rows = df.collect()
    return pd.DataFrame([r.asDict() if hasattr(r, "asDict") else r for r in rows], columns=df.columns).astype(object)


def compare(spark_df: DataFrame, base_dir: str, sql: str, rel: float = 1e-9) -> list[str]:
    """Differences between the two results as messages; empty when they agree."""
    got = spark_rows(spark_df)
    want = duck_result(base_dir, sql).astype(object)
    problems = []
    if list(got.columns) != list(want.columns):
        problems.append(f"columns differ: {list(got.columns)} vs {list(want.columns)}")
        return problems
    if len(got) != len(want):
        problems.append(f"row counts differ: {len(got)} vs {len(want)}")
        return problems
    dates = {f.name for f in spark_df.schema.fields if isinstance(f.dataType, T.DateType)}
    g, w = _rows(got, dates), _rows(want, dates)
    bad = 0
    for a, b in zip(g, w):
        for x, y in zip(a, b):
            if isinstance(x, float) and isinstance(y, (float, int)):
                if not math.isclose(x, float(y), rel_tol=rel, abs_tol=1e-9):
                    bad += 1
            elif isinstance(y, float) and isinstance(x, int):
                if not math.isclose(float(x), y, rel_tol=rel, abs_tol=1e-9):
                    bad += 1
            elif x != y:
                bad += 1
        if bad and len(problems) < 3:
            problems.append(f"rows differ: {a} vs {b}")
            bad = 0
    return problems
