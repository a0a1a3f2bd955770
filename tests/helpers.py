"""Compare a Spark result with DuckDB SQL over the same Parquet tables (order-insensitive).

Doubles are compared rounded to 6 decimals, timestamps as UTC, NaN equal to NaN."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = ("student_habits", "habit_csv_files", "feed_runs", "habit_messages", "scoring_models", "documents")


def duckdb_frame(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchdf()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 6)
    if isinstance(v, pd.Timestamp):
        ts = v.tz_convert("UTC").tz_localize(None) if v.tzinfo else v
        return ts.isoformat()
    if hasattr(v, "isoformat"):
        try:
            ts = pd.Timestamp(v)
            ts = ts.tz_convert("UTC").tz_localize(None) if ts.tzinfo else ts
            return ts.isoformat()
        except Exception:
            return str(v)
    if isinstance(v, (list, tuple)) or hasattr(v, "tolist"):
        seq = v.tolist() if hasattr(v, "tolist") else v
        return tuple(_norm(x) for x in seq)
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def rows_of(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in df[columns].itertuples(index=False, name=None):
        out.append(tuple(_norm(x) for x in rec))
    return sorted(out, key=repr)


def compare(spark_df, data_dir: str, sql: str) -> tuple[bool, str]:
    got = spark_df.toPandas()
    want = duckdb_frame(data_dir, sql)
    if list(got.columns) != list(want.columns):
        return False, f"columns differ: {list(got.columns)} vs {list(want.columns)}"
    a, b = rows_of(got, list(got.columns)), rows_of(want, list(want.columns))
    if len(a) != len(b):
        return False, f"row counts differ: {len(a)} vs {len(b)}"
    bad = [(x, y) for x, y in zip(a, b) if x != y]
    if bad:
        return False, f"{len(bad)} rows differ, first: {bad[0]}"
    return True, f"{len(a)} rows equal"
