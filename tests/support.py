"""Helpers shared by the tests: data folders, DuckDB reference runs, frame comparison."""

from __future__ import annotations

import os

import duckdb
import numpy as np
import pandas as pd

TABLES = ["sites", "door_sensors", "flow_counts", "meal_sales", "head_counts", "weather_readings",
          "count_pages", "calendar_days", "calendar_ranges"]


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        raise RuntimeError("TEST_DATA_DIR must name the folder holding sf0.001, sf0.01 and sf0.1")
    return root


def sf_dir(sf: str = "sf0.01") -> str:
    return os.path.join(data_root(), sf)


def run_duckdb(sql: str, data_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _numbers(values) -> tuple:
    """Elements of an array column, None where one is missing."""
    values = np.ma.filled(np.ma.asarray(values, dtype=float), np.nan)
    return tuple(None if np.isnan(v) else round(float(v), 9) for v in values)


def _normalise(frame: pd.DataFrame) -> pd.DataFrame:
    out = frame.copy()
    for c in out.columns:
        s = out[c]
        if isinstance(s.dtype, pd.DatetimeTZDtype):
            out[c] = s.dt.tz_convert("UTC").dt.tz_localize(None).astype("datetime64[us]")
        elif pd.api.types.is_datetime64_any_dtype(s):
            out[c] = s.astype("datetime64[us]")
        elif s.dtype == object:
            sample = s.dropna()
            if len(sample) and isinstance(sample.iloc[0], (list, np.ndarray)):
                out[c] = s.map(lambda v: None if v is None else _numbers(v))
            elif len(sample) and hasattr(sample.iloc[0], "isoformat") and not isinstance(sample.iloc[0], str):
                out[c] = pd.to_datetime(s).astype("datetime64[us]")
    return out


def assert_frames_match(actual: pd.DataFrame, expected: pd.DataFrame, keys: list[str] | None = None,
                        rtol: float = 1e-6, atol: float = 1e-9) -> None:
    """Same columns (in order), same rows (as a multiset), doubles compared with a tolerance."""
    assert list(actual.columns) == list(expected.columns), (list(actual.columns), list(expected.columns))
    assert len(actual) == len(expected), f"row count {len(actual)} != {len(expected)}"
    a, e = _normalise(actual), _normalise(expected)
    keys = keys or list(a.columns)
    a = a.sort_values(keys, na_position="first", kind="mergesort").reset_index(drop=True)
    e = e.sort_values(keys, na_position="first", kind="mergesort").reset_index(drop=True)
    for c in a.columns:
        x, y = a[c], e[c]
        if pd.api.types.is_float_dtype(x) or pd.api.types.is_float_dtype(y):
            xv = pd.to_numeric(x, errors="coerce").to_numpy(dtype=float)
            yv = pd.to_numeric(y, errors="coerce").to_numpy(dtype=float)
            both_nan = np.isnan(xv) & np.isnan(yv)
            close = np.isclose(xv, yv, rtol=rtol, atol=atol) | both_nan
            bad = np.where(~close)[0]
            assert len(bad) == 0, f"column {c}: {len(bad)} mismatches, first rows\n{a.iloc[bad[:5]]}\n{e.iloc[bad[:5]]}"
        else:
            xs = x.astype(object).where(x.notna(), None).tolist()
            ys = y.astype(object).where(y.notna(), None).tolist()
            xs = [v.item() if hasattr(v, "item") else v for v in xs]
            ys = [v.item() if hasattr(v, "item") else v for v in ys]
            bad = [i for i, (p, q) in enumerate(zip(xs, ys)) if p != q]
            assert not bad, f"column {c}: {len(bad)} mismatches, first {[(xs[i], ys[i]) for i in bad[:5]]}"


def spark_to_pandas(df) -> pd.DataFrame:
    return df.toPandas()
