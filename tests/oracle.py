"""Helpers that compare a Spark job with reference SQL run in DuckDB over the same tables."""

from __future__ import annotations

import os

import duckdb
import pandas as pd

TABLES = (
    "access_log",
    "text_lines",
    "number_lines",
    "student_lines",
    "member_aliases",
    "member_places",
    "domain_owners",
)


def data_dir(scale: str) -> str:
    """Folder of one scale of the test tables, under ``$TEST_DATA_DIR``."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def run_sql(sql: str, folder: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _normalize(df: pd.DataFrame) -> pd.DataFrame:
    out = df.copy()
    for c in out.columns:
        s = out[c]
        if isinstance(s.dtype, pd.DatetimeTZDtype):
            out[c] = s.dt.tz_convert("UTC").dt.tz_localize(None).astype("datetime64[us]")
        elif pd.api.types.is_datetime64_any_dtype(s):
            out[c] = s.astype("datetime64[us]")
        elif s.dtype == object:
            out[c] = s.map(lambda v: tuple(v) if hasattr(v, "__len__") and not isinstance(v, str) else v)
        elif pd.api.types.is_integer_dtype(s) or pd.api.types.is_bool_dtype(s):
            out[c] = s.astype("object")
        elif pd.api.types.is_float_dtype(s):
            out[c] = s.map(lambda v: None if pd.isna(v) else int(v) if float(v).is_integer() else v).astype("object")
    out = out.astype("object").where(out.notna(), None)
    key = out.map(lambda v: (v is None, repr(v)))
    order = sorted(range(len(out)), key=lambda i: tuple(key.iloc[i]))
    return out.iloc[order].reset_index(drop=True)


def assert_same_rows(spark_df, expected: pd.DataFrame) -> None:
    """Spark result equals the expected rows as a multiset, with the same column names."""
    got = spark_df.toPandas()
    assert list(got.columns) == list(expected.columns), (list(got.columns), list(expected.columns))
    assert len(got) == len(expected), (len(got), len(expected))
    g, e = _normalize(got), _normalize(expected)
    diff = [i for i in range(len(g)) if list(g.iloc[i]) != list(e.iloc[i])]
    assert not diff, f"{len(diff)} rows differ, first: {list(g.iloc[diff[0]])} vs {list(e.iloc[diff[0]])}"
