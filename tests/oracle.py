"""Compare a Spark DataFrame with reference SQL run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os

import duckdb
import pandas as pd


def duckdb_result(sql: str, source_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for path in glob.glob(os.path.join(source_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW \"{name}\" AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchdf()


def _norm(v):
    """Engine-neutral form: numbers as rounded floats, times as ISO text, dates without time."""
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if hasattr(v, "item") and not hasattr(v, "tolist") or type(v).__module__ == "numpy":
        if hasattr(v, "tolist") and not hasattr(v, "__len__"):
            v = v.item()
        elif hasattr(v, "item") and getattr(v, "ndim", 0) == 0:
            v = v.item()
    if isinstance(v, bool):
        return v
    if isinstance(v, (int, float, decimal.Decimal)):
        f = float(v)
        return None if math.isnan(f) else round(f, 6)
    if isinstance(v, (pd.Timestamp, dt.datetime)):
        t = pd.Timestamp(v)
        if t.tzinfo is not None:
            t = t.tz_convert("UTC").tz_localize(None)
        if t == t.normalize():
            return t.date().isoformat()
        return t.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return _norm(v.asDict())
    if isinstance(v, (list, tuple)) or hasattr(v, "tolist"):
        seq = v.tolist() if hasattr(v, "tolist") else list(v)
        return tuple(_norm(x) for x in seq)
    if isinstance(v, (bytes, bytearray)):
        return bytes(v)
    return v


def rows_of(pdf: pd.DataFrame, columns: list[str]) -> list[tuple]:
    pdf = pdf[columns].astype(object).where(pdf[columns].notna(), None)
    return sorted((tuple(_norm(x) for x in row) for row in pdf.itertuples(index=False, name=None)),
                  key=repr)


def assert_same(spark_df, sql: str, source_dir: str) -> None:
    expected = duckdb_result(sql, source_dir)
    got = spark_df.toPandas()
    assert list(got.columns) == list(expected.columns), (list(got.columns), list(expected.columns))
    cols = list(got.columns)
    g, e = rows_of(got, cols), rows_of(expected, cols)
    assert len(g) == len(e), f"row count {len(g)} != {len(e)}"
    mismatches = [(a, b) for a, b in zip(g, e) if a != b]
    assert not mismatches, f"{len(mismatches)} rows differ, first: {mismatches[:3]}"
