"""Test tables by name, DuckDB answers over them, and comparison of rows regardless of order."""

import os

import duckdb
import pandas as pd

TABLES = ("accident_reports", "zip_places", "weather_log")


def data_dir(name: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def duck_query(source_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{source_dir}/{t}.parquet')")
    return con.execute(sql).df()


def _normalise(df: pd.DataFrame) -> pd.DataFrame:
    out = df.copy()
    for c in out.columns:
        col = out[c]
        if pd.api.types.is_float_dtype(col):
            out[c] = col.round(6)
        elif pd.api.types.is_datetime64_any_dtype(col):
            out[c] = col.astype("datetime64[us]").astype("string")
        elif col.dtype == object:
            out[c] = col.map(lambda v: tuple(v) if hasattr(v, "__len__") and not isinstance(v, str) else v)
    out = out.astype(object).where(out.notna(), None)
    return out


def rows_of(df: pd.DataFrame) -> list:
    norm = _normalise(df)
    return sorted((tuple(r) for r in norm.itertuples(index=False)), key=repr)


def assert_same_rows(spark_df, expected: pd.DataFrame):
    got = spark_df.toPandas()
    assert list(got.columns) == list(expected.columns), (list(got.columns), list(expected.columns))
    g, e = rows_of(got), rows_of(expected[got.columns])
    if g != e:
        gs, es = set(g), set(e)
        missing = [r for r in e if r not in gs][:5]
        extra = [r for r in g if r not in es][:5]
        raise AssertionError(f"{len(g)} rows, expected {len(e)}\nmissing {missing}\nextra {extra}")
