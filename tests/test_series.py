"""Rate-series jobs against DuckDB SQL, and statistics against NumPy."""

from __future__ import annotations

import numpy as np
import pytest
from lendlens.plans import series as se
from tests.conftest import assert_same, duck

CASES = [
    (se.moving_average, se.MOVING_AVERAGE_SQL),
    (se.centered_mean, se.CENTERED_MEAN_SQL),
    (se.seasonal_difference, se.SEASONAL_DIFFERENCE_SQL),
    (se.log_return, se.LOG_RETURN_SQL),
    (se.sliding_max, se.SLIDING_MAX_SQL),
    (se.best_trade, se.BEST_TRADE_SQL),
    (se.max_run_sum, se.MAX_RUN_SUM_SQL),
    (se.nth_latest_observation, se.NTH_LATEST_OBSERVATION_SQL),
    (se.series_gaps, se.SERIES_GAPS_SQL),
    (se.quote_day_positions, se.QUOTE_DAY_POSITIONS_SQL),
    (se.acf, se.ACF_SQL),
    (se.kpss_test, se.KPSS_TEST_SQL),
]
IDS = [c[0].__name__ for c in CASES]


@pytest.mark.parametrize("job,sql", CASES, ids=IDS)
def test_matches_duckdb_sql(spark, small_dir, job, sql):
    assert_same(job(spark, small_dir), small_dir, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=IDS)
def test_matches_duckdb_sql_on_odd_rows(spark, odd_dir, job, sql):
    assert_same(job(spark, odd_dir), odd_dir, sql)


def _series(folder):
    rows = duck(folder).sql(f"SELECT series_id, list(value ORDER BY obs_date) FROM ({se.VALUES_SQL}) GROUP BY 1").fetchall()
    return {s: np.array(v, dtype=float) for s, v in rows}


def test_pacf_matches_yule_walker(spark, small_dir):
    got = {(r.series_id, r.lag): r.pacf for r in se.pacf(spark, small_dir).collect()}
    for sid, x in sorted(_series(small_dir).items())[:5]:
        e = x - x.mean()
        if not np.any(e):
            continue
        r = np.array([np.dot(e[k:], e[: len(e) - k]) for k in range(min(100, len(x) - 1) + 1)]) / np.dot(e, e)
        for k in (1, 2, 5):
            if k < len(r):
                toeplitz = np.array([[r[abs(i - j)] for j in range(k)] for i in range(k)])
                phi = np.linalg.solve(toeplitz, r[1 : k + 1])
                assert got[(sid, k)] == pytest.approx(phi[-1], abs=1e-8)


def test_adf_matches_least_squares(spark, small_dir):
    got = {r.series_id: r for r in se.adf_test(spark, small_dir).collect()}
    checked = [(sid, x) for sid, x in sorted(_series(small_dir).items()) if got[sid].statistic is not None]
    for sid, x in checked[:5]:
        n = len(x)
        k = int(np.trunc((n - 1) ** (1 / 3)))
        d = np.diff(x)
        y = d[k:]
        X = np.column_stack([np.ones(len(y)), np.arange(len(y)), x[k:-1]] + [d[k - j : len(d) - j] for j in range(1, k + 1)])
        beta, *_ = np.linalg.lstsq(X, y, rcond=None)
        resid = y - X @ beta
        se_ = np.sqrt(resid @ resid / (len(y) - X.shape[1]) * np.linalg.inv(X.T @ X)[2, 2])
        assert got[sid].lag_order == k
        assert got[sid].statistic == pytest.approx(beta[2] / se_, rel=1e-6)
        assert 0.01 <= got[sid].p_value <= 0.99


def test_pp_and_report_run(spark, odd_dir):
    rows = se.pp_test(spark, odd_dir).collect()
    assert rows and all(r.n >= 1 for r in rows)
    report = se.stationarity_report(spark, odd_dir).collect()
    assert {r.transform for r in report} == {"centered_mean7", "log_return"}
