"""Scalar statistical helpers used inside vectorised pandas UDFs."""

from __future__ import annotations

import math
from statistics import NormalDist

import numpy as np

_NORMAL = NormalDist()


def chi2_sf(x: float, dof: int) -> float:
    """Upper tail probability of a chi-square variable with integer ``dof`` at ``x``
    (closed form for integer degrees of freedom)."""
    if x is None or dof is None or math.isnan(x) or dof < 1:
        return float("nan")
    if x <= 0:
        return 1.0
    half = x / 2.0
    if dof % 2 == 0:
        term, total = 1.0, 1.0
        for i in range(1, dof // 2):
            term *= half / i
            total += term
        return math.exp(-half) * total
    total = math.erfc(math.sqrt(half))
    term = math.sqrt(half) * math.exp(-half) / math.gamma(1.5)
    for i in range(1, (dof - 1) // 2 + 1):
        total += term
        term *= half / (i + 0.5)
    return min(max(total, 0.0), 1.0)


def normal_quantile(p: float) -> float:
    """Standard normal quantile; NaN outside (0, 1)."""
    if p is None or not (0.0 < p < 1.0):
        return float("nan")
    return _NORMAL.inv_cdf(p)


def durbin_levinson(r: np.ndarray) -> np.ndarray:
    """Partial autocorrelations ``pacf[0..K]`` from autocorrelations ``r[0..K]`` by the
    Durbin-Levinson recursion for the Yule-Walker equations."""
    k_max = len(r) - 1
    out = np.full(k_max + 1, np.nan)
    if k_max < 0:
        return out
    out[0] = 1.0
    phi = np.zeros(0)
    v = 1.0
    for k in range(1, k_max + 1):
        if v <= 0:
            break
        a = (r[k] - np.dot(phi, r[k - 1:0:-1])) / v
        phi = np.append(phi - a * phi[::-1], a)
        v *= 1.0 - a * a
        out[k] = a
    return out


def ols_with_se(x: np.ndarray, y: np.ndarray):
    """Least squares coefficients, residual sum of squares and coefficient standard
    errors (``s^2 (X'X)^-1`` with ``s^2 = RSS / (n - k)``)."""
    beta, *_ = np.linalg.lstsq(x, y, rcond=None)
    resid = y - x @ beta
    rss = float(resid @ resid)
    n, k = x.shape
    se = np.full(k, np.nan)
    if n > k:
        try:
            cov = rss / (n - k) * np.linalg.inv(x.T @ x)
            se = np.sqrt(np.clip(np.diag(cov), 0, None))
        except np.linalg.LinAlgError:
            pass
    return beta, rss, se
