"""Helpers to compare a Spark result with DuckDB expected-result SQL over the same tables."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = ("topic_messages", "log_lines", "doc_store", "visitor_state", "consumer_offsets")


def duck(sql: str, tables_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm_value(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_pydatetime()
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            return _norm_value(v.item())
        except (ValueError, AttributeError):
            pass
    if isinstance(v, dict):
        return tuple(sorted(v.items()))
    if isinstance(v, (list, tuple)) and v and isinstance(v[0], tuple) and len(v[0]) == 2:
        return tuple(sorted(dict(v).items()))
    if isinstance(v, (list, tuple)):
        return tuple(v)
    import datetime as dt
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, dt.date) and not isinstance(v, dt.datetime):
        return dt.datetime(v.year, v.month, v.day)
    if isinstance(v, int) and not isinstance(v, bool):
        return v
    return v


def rows(pdf: pd.DataFrame, columns) -> list[tuple]:
    out = []
    sub = pdf[list(columns)].astype(object).where(pdf[list(columns)].notna(), None)
    for rec in sub.itertuples(index=False, name=None):
        out.append(tuple(_norm_value(v) for v in rec))
    return sorted(out, key=lambda r: tuple((x is None, str(type(x)), str(x)) for x in r))


def spark_pdf(df) -> pd.DataFrame:
    import datetime as dt
    recs = [r.asDict(recursive=True) for r in df.collect()]
    pdf = pd.DataFrame.from_records(recs, columns=df.columns)
    return pdf


def assert_same(spark_df, sql: str, tables_dir: str, columns=None, exclude=()):
    got = spark_pdf(spark_df)
    want = duck(sql, tables_dir)
    cols = [c for c in (columns or spark_df.columns) if c not in exclude]
    assert list(want.columns[: len(spark_df.columns)]) == list(spark_df.columns) or set(cols) <= set(want.columns), (
        f"columns differ: {list(want.columns)} vs {spark_df.columns}")
    g, w = rows(got, cols), rows(want, cols)
    assert len(g) == len(w), f"row count {len(g)} != {len(w)}"
    if g != w:
        diffs = [(a, b) for a, b in zip(g, w) if a != b][:3]
        raise AssertionError(f"{sum(1 for a, b in zip(g, w) if a != b)} rows differ, e.g. {diffs}")
