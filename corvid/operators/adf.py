"""Unit-root test of one monthly series, in NumPy.

It runs inside ``groupBy(series).applyInPandas`` tasks: one series (at most a few
hundred months) per call, and Spark spreads the series across the cluster.
"""

from __future__ import annotations

import math

import numpy as np

# Critical values of the Dickey-Fuller t statistic with constant and trend
# (Fuller 1976, Table 10.A.2): rows are sample sizes, columns cumulative
# probabilities.
DF_SAMPLE_SIZES = [25, 50, 100, 250, 500, 100000]
DF_PROBABILITIES = [0.01, 0.025, 0.05, 0.10, 0.90, 0.95, 0.975, 0.99]
DF_CRITICAL_CT = [
    [-4.38, -3.95, -3.60, -3.24, -1.14, -0.80, -0.50, -0.15],
    [-4.15, -3.80, -3.50, -3.18, -1.19, -0.87, -0.58, -0.24],
    [-4.04, -3.73, -3.45, -3.15, -1.22, -0.90, -0.62, -0.28],
    [-3.99, -3.69, -3.43, -3.13, -1.23, -0.92, -0.64, -0.31],
    [-3.98, -3.68, -3.42, -3.13, -1.24, -0.93, -0.65, -0.32],
    [-3.96, -3.66, -3.41, -3.12, -1.25, -0.94, -0.66, -0.33],
]


def df_pvalue(stat: float, n: int) -> float:
    """P-value of a Dickey-Fuller (constant and trend) statistic by linear
    interpolation in the table, first across sample sizes, then across
    probabilities; clamped to [0.01, 0.99]."""
    table = np.asarray(DF_CRITICAL_CT)
    crit = np.array([np.interp(n, DF_SAMPLE_SIZES, table[:, j]) for j in range(table.shape[1])])
    return float(np.interp(stat, crit, DF_PROBABILITIES))


def adf_test(x: np.ndarray, alpha: float = 0.05) -> dict:
    """Augmented Dickey-Fuller test with constant and linear trend.

    Lags ``p = floor((n - 1) ** (1/3))``; least squares of the first
    difference on a constant, a trend, the lagged level and ``p`` lagged
    differences; the statistic is the lagged level's t-ratio.
    """
    x = np.asarray(x, dtype=float)
    n = len(x)
    lags = 0
    while (lags + 1) ** 3 <= n - 1:  # whole numbers: a floating-point cube root can fall short
        lags += 1
    out = {"n": n, "lags": lags, "statistic": None, "p_value": None, "should_diff": None}
    rows = n - 1 - lags
    k = 3 + lags
    if n < 3 or rows <= k:
        return {**out, "status": "too_short"}
    if np.all(x == x[0]):
        return {**out, "status": "constant"}
    dx = np.diff(x)
    t_idx = np.arange(lags + 1, n)  # positions t of x whose difference is explained
    y = dx[t_idx - 1]
    cols = [np.ones(rows), t_idx.astype(float), x[t_idx - 1]]
    cols += [dx[t_idx - 1 - j] for j in range(1, lags + 1)]
    X = np.column_stack(cols)
    beta, _, rank, _ = np.linalg.lstsq(X, y, rcond=None)
    resid = y - X @ beta
    dof = rows - k
    s2 = float(resid @ resid) / dof
    if rank < k or s2 <= 0:
        return {**out, "status": "ok"}  # an exact fit leaves no error to test against
    cov = s2 * np.linalg.inv(X.T @ X)
    stat = float(beta[2] / math.sqrt(cov[2, 2]))
    p = df_pvalue(stat, n - 1)
    return {**out, "statistic": stat, "p_value": p, "should_diff": bool(p > alpha), "status": "ok"}
