"""ADF test: planted signals and a direct least-squares check."""

import math

import numpy as np
import pytest

from corvid.operators import adf as A
from corvid.plans import sales


def test_adf_statistic_equals_direct_fit_and_separates_walks():
    rng = np.random.default_rng(7)
    noise = rng.normal(size=120)
    walk = np.cumsum(rng.normal(size=120))
    r_noise, r_walk = A.adf_test(noise), A.adf_test(walk)
    assert r_noise["status"] == "ok" and r_noise["should_diff"] is False
    assert r_walk["should_diff"] is True
    # Direct fit with the same design, independent of the helper's layout.
    x, p = walk, r_walk["lags"]
    dx = np.diff(x)
    rows = [[1.0, t, x[t - 1]] + [dx[t - 1 - j] for j in range(1, p + 1)] for t in range(p + 1, len(x))]
    X, y = np.array(rows), np.array([dx[t - 1] for t in range(p + 1, len(x))])
    b = np.linalg.solve(X.T @ X, X.T @ y)
    res = y - X @ b
    se = math.sqrt(res @ res / (len(y) - X.shape[1]) * np.linalg.inv(X.T @ X)[2, 2])
    assert r_walk["statistic"] == pytest.approx(b[2] / se)
    assert A.adf_test(np.ones(30))["status"] == "constant"
    assert A.adf_test(np.arange(4.0))["status"] == "too_short"


def test_pvalue_table_edges():
    assert A.df_pvalue(-10, 100) == pytest.approx(0.01)
    assert A.df_pvalue(0, 100) == pytest.approx(0.99)
    assert A.df_pvalue(-3.45, 100) == pytest.approx(0.05)


def test_lag_count_is_an_exact_cube_root():
    assert A.adf_test(np.random.default_rng(1).normal(size=65))["lags"] == 4


def test_exact_line_is_tested_without_a_statistic():
    found = A.adf_test(np.arange(60.0))
    assert found["status"] == "ok" and found["statistic"] is None


def test_sales_jobs_run_per_series(spark, small):
    adf = sales.sales_adf_test(spark, small)
    n_series = sales.prepared_series(spark, small).select("series_id").distinct().count()
    assert adf.count() == n_series
    assert {r["status"] for r in adf.select("status").distinct().collect()} <= {"ok", "too_short", "constant"}
