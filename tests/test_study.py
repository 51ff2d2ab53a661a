"""The rate study and the per-series report, against NumPy."""

from __future__ import annotations

import duckdb
import numpy as np
import pandas as pd
import pytest
from lendlens.plans import series as se
from lendlens.plans import study


def adf(x):
    """The t-ratio of the level in the regression of differences with constant, trend and lagged differences."""
    x = np.asarray(x, float)
    if len(x) < 3 or np.ptp(x) == 0:
        return None
    k = int((len(x) - 1) ** (1 / 3) + 1e-9)
    d = np.diff(x)
    y = d[k:]
    columns = [np.ones(len(y)), np.arange(len(y)), x[k:-1]] + [d[k - i : len(d) - i] for i in range(1, k + 1)]
    a = np.column_stack(columns)
    if len(y) <= a.shape[1] or np.linalg.matrix_rank(a) < a.shape[1]:
        return None
    b, *_ = np.linalg.lstsq(a, y, rcond=None)
    s2 = ((y - a @ b) ** 2).sum() / (len(y) - a.shape[1])
    return b[2] / np.sqrt(s2 * np.linalg.inv(a.T @ a)[2, 2])


def kpss(x):
    x = np.asarray(x, float)
    n = len(x)
    if not n or np.ptp(x) == 0:
        return None
    e = x - x.mean()
    lags = int(4 * (n / 100) ** 0.25)
    s2 = (e @ e + 2 * sum((1 - s / (lags + 1)) * (e[s:] @ e[: n - s]) for s in range(1, lags + 1))) / n
    return (np.cumsum(e) ** 2).sum() / (n**2 * s2)


def close(got, want):
    return (got is None) == (want is None) and (want is None or got == pytest.approx(want, rel=1e-5, abs=1e-9))


def smoothed(values):
    level = np.convolve(values, np.full(7, 1 / 7), "valid") if len(values) > 6 else np.empty(0)
    return level, np.diff(np.log(level)) if len(level) else level


def test_report_matches_numpy(spark, small_dir):
    series = pd.read_parquet(f"{small_dir}/rate_series.parquet").drop_duplicates(["series_id", "obs_date"]).dropna()
    found = {(r.series_id, r.transform): r for r in se.stationarity_report(spark, small_dir).collect()}
    for name, rows in list(series.sort_values("obs_date").groupby("series_id"))[:25]:
        values = rows["value"].to_numpy()
        row = found.get((name, "centered_mean7"))
        level, _ = smoothed(values)
        assert (row is None) == (len(level) == 0)
        if row:
            assert row.n == len(level)
            assert np.ptp(level) < 1e-9 or (close(row.adf_stat, adf(level)) and close(row.kpss_stat, kpss(level)))
