"""Comparison of Spark results with DuckDB SQL or pandas over the same tables."""

from __future__ import annotations

import datetime as dt
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = ("readings", "devices", "decoder_lines", "destinations", "provider_stations", "delivery_responses", "log_events", "archive_versions")


def duck(sql: str, base: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{os.path.join(base, t + '.parquet')}'")
    return con.execute(sql).fetchdf()


def _dates_as_timestamps(col: pd.Series) -> pd.Series:
    first = col.dropna().head(1)
    if len(first) and isinstance(first.iloc[0], dt.date) and not isinstance(first.iloc[0], dt.datetime):
        return pd.to_datetime(col)
    return col


def assert_frames_match(spark_pdf: pd.DataFrame, other: pd.DataFrame, key: list[str], atol: float = 1e-9) -> None:
    assert len(spark_pdf) == len(other), (len(spark_pdf), len(other))
    a = spark_pdf.sort_values(key).reset_index(drop=True)
    b = other.sort_values(key).reset_index(drop=True)
    for c in a.columns:
        x, y = _dates_as_timestamps(a[c]), _dates_as_timestamps(b[c])
        if x.dtype.kind in "fiub" and y.dtype.kind in "fiub" or (x.dtype.kind in "fi" or y.dtype.kind in "fi"):
            xf, yf = x.astype(float), y.astype(float)
            bad = ~(np.isclose(xf, yf, rtol=0, atol=atol) | (xf.isna() & yf.isna()))
        else:
            xs = x.astype(object).where(x.notna(), None).astype(str)
            ys = y.astype(object).where(y.notna(), None).astype(str)
            bad = xs != ys
        assert not bad.any(), f"{c}: {list(zip(x[bad][:5], y[bad][:5]))}"
