"""Small numerical routines for seasonal time-series models, written from the
literature: Nelder-Mead simplex search (Nelder and Mead 1965), regression with
seasonal ARIMA errors by conditional sum of squares (Box and Jenkins 1970),
Holt-Winters exponential smoothing (Winters 1960) and STL decomposition (Cleveland et
al. 1990).

They work on one short daily series at a time and are called from grouped Spark
jobs, one series (or one block of forecast origins) per group.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np


# ----------------------------------------------------------------------------- search

def nelder_mead(f, x0, step: float = 0.2, tol: float = 1e-10, max_iter: int = 3000, xtol: float = 1e-6):
    """Minimise ``f`` from ``x0``; returns ``(x, f(x), iterations)``."""
    x0 = np.asarray(x0, dtype=float)
    n = x0.size
    if n == 0:
        return x0, float(f(x0)), 0
    simplex = np.vstack([x0] + [x0 + step * np.eye(n)[i] for i in range(n)])
    values = np.array([f(v) for v in simplex])
    it = 0
    for it in range(max_iter):
        order = np.argsort(values)
        simplex, values = simplex[order], values[order]
        if abs(values[-1] - values[0]) <= tol * (abs(values[0]) + tol) and \
                np.max(np.abs(simplex[1:] - simplex[0])) <= xtol:
            break
        centroid = simplex[:-1].mean(axis=0)
        worst = simplex[-1]
        xr = centroid + (centroid - worst)
        fr = f(xr)
        if fr < values[0]:
            xe = centroid + 2.0 * (centroid - worst)
            fe = f(xe)
            simplex[-1], values[-1] = (xe, fe) if fe < fr else (xr, fr)
        elif fr < values[-2]:
            simplex[-1], values[-1] = xr, fr
        else:
            xc = centroid + 0.5 * (worst - centroid) if fr >= values[-1] else centroid + 0.5 * (xr - centroid)
            fc = f(xc)
            if fc < min(fr, values[-1]):
                simplex[-1], values[-1] = xc, fc
            else:
                simplex[1:] = simplex[0] + 0.5 * (simplex[1:] - simplex[0])
                values[1:] = [f(v) for v in simplex[1:]]
    best = int(np.argmin(values))
    return simplex[best], float(values[best]), it


# ----------------------------------------------------------------------------- SARIMAX

def difference_poly(d: int, big_d: int, period: int) -> np.ndarray:
    """Coefficients of ``(1 - B)^d (1 - B^period)^D``."""
    poly = np.array([1.0])
    for _ in range(d):
        poly = np.convolve(poly, [1.0, -1.0])
    seasonal = np.zeros(period + 1)
    seasonal[0], seasonal[-1] = 1.0, -1.0
    for _ in range(big_d):
        poly = np.convolve(poly, seasonal)
    return poly


def apply_difference(x: np.ndarray, poly: np.ndarray) -> np.ndarray:
    """``poly(B) x``; the first ``len(poly) - 1`` values are dropped."""
    k = len(poly) - 1
    kept = max(len(x) - k, 0)
    return sum((c * x[k - lag:k - lag + kept] for lag, c in enumerate(poly) if c != 0.0), np.zeros((kept, *x.shape[1:])))


@dataclass
class SarimaxFit:
    order: tuple
    seasonal_order: tuple
    params: dict
    sse: float
    n_eff: int
    aic: float
    residuals: np.ndarray  # aligned with the input series; NaN where undefined
    fitted: np.ndarray
    converged: bool
    state: dict


def _lag_polys(theta, p, q, big_p, big_q, s):
    phi = np.tanh(theta[:p])
    th = np.tanh(theta[p:p + q])
    sphi = np.tanh(theta[p + q:p + q + big_p])
    sth = np.tanh(theta[p + q + big_p:p + q + big_p + big_q])
    ar = np.concatenate([[1.0], -phi])
    sar = np.zeros(s * big_p + 1)
    sar[0] = 1.0
    for i, v in enumerate(sphi, start=1):
        sar[i * s] = -v
    ma = np.concatenate([[1.0], th])
    sma = np.zeros(s * big_q + 1)
    sma[0] = 1.0
    for i, v in enumerate(sth, start=1):
        sma[i * s] = v
    return np.convolve(ar, sar), np.convolve(ma, sma)


def _css(u, ar: np.ndarray, ma: np.ndarray):
    """Conditional residuals ``e_t = sum a_k u_{t-k} - sum_{k>=1} m_k e_{t-k}`` for
    ``t >= len(ar) - 1``; earlier residuals are taken as 0.  The AR part is a
    vectorised convolution; only the MA recursion runs step by step."""
    u = np.asarray(u, dtype=float)
    start = len(ar) - 1
    n = len(u)
    v = np.zeros(n)
    for k, c in enumerate(ar):
        if c != 0.0 and start < n:
            v[start:] += c * u[start - k:n - k]
    m = [(k, float(c)) for k, c in enumerate(ma) if k > 0 and c != 0.0]
    if not m:
        tail = v[start:]
        return v, float(tail @ tail), start
    vl = v.tolist()
    e = [0.0] * n
    sse = 0.0
    for t in range(start, n):
        x = vl[t]
        for k, c in m:
            if t >= k:
                x -= c * e[t - k]
        e[t] = x
        sse += x * x
    return np.asarray(e), sse, start


def _fit_ar_by_least_squares(w: np.ndarray, p: int):
    """Conditional least squares of a pure AR(p) with a constant is ordinary least
    squares of ``w_t`` on ``1, w_{t-1}, ..., w_{t-p}``; returns (const, phi)."""
    t = np.arange(p, len(w))
    x = np.column_stack([np.ones(len(t))] + [w[t - k] for k in range(1, p + 1)])
    beta = np.linalg.lstsq(x, w[t], rcond=None)[0]
    phi = beta[1:]
    denom = 1.0 - phi.sum()
    return (beta[0] / denom if abs(denom) > 1e-12 else 0.0), phi


def fit_sarimax(y: np.ndarray, exog: np.ndarray | None, order=(1, 0, 1), seasonal_order=(0, 1, 1, 5),
                start: np.ndarray | None = None) -> SarimaxFit:
    """Regression on ``exog`` (plus a constant, a drift once differenced) with seasonal
    ARIMA errors, fitted by conditional sum of squares.  AR and MA coefficients are
    kept inside (-1, 1) through a tanh transform."""
    p, d, q = order
    big_p, big_d, big_q, s = seasonal_order
    y = np.asarray(y, dtype=float)
    x = np.zeros((len(y), 0)) if exog is None else np.asarray(exog, dtype=float).reshape(len(y), -1)
    if not (np.all(np.isfinite(y)) and np.all(np.isfinite(x))):
        raise ValueError("series holds missing or infinite values")
    dpoly = difference_poly(d, big_d, s)
    w = apply_difference(y, dpoly)
    z = apply_difference(x, dpoly)
    design = np.column_stack([np.ones(len(w)), z]) if len(w) else np.zeros((0, 1 + x.shape[1]))
    k_reg = design.shape[1]
    n_arma = p + q + big_p + big_q
    if len(w) <= k_reg + n_arma + (p + big_p * s) + 1:
        raise ValueError("series too short for this order")
    beta0, *_ = np.linalg.lstsq(design, w, rcond=None)
    # Columns that are constant zero after differencing carry no information: keep them at 0.
    active = np.any(design != 0, axis=0)

    def unpack(theta):
        beta = np.zeros(k_reg)
        beta[active] = theta[:int(active.sum())]
        return beta, theta[int(active.sum()):]

    def objective(theta):
        beta, arma = unpack(theta)
        ar, ma = _lag_polys(arma, p, q, big_p, big_q, s)
        _, sse, _ = _css(list(w - design @ beta), ar, ma)
        return sse

    x0 = np.concatenate([beta0[active], np.zeros(n_arma)]) if start is None else np.asarray(start, float)
    budget = 200 * (len(x0) + 1)
    pure_ar = q == 0 and big_p == 0 and big_q == 0 and x.shape[1] == 0 and p > 0
    if pure_ar:
        # Exact conditional least squares in closed form; |phi| < 1 is not enforced by
        # OLS, so keep the search path when the estimate leaves the transform's range.
        const, phi = _fit_ar_by_least_squares(w, p)
        if np.all(np.abs(phi) < 0.999):
            x0 = np.concatenate([[const] if active[0] else [], np.arctanh(phi)])
    theta, sse, iters = nelder_mead(objective, x0, step=0.02 if pure_ar else 0.1, max_iter=budget)
    iters2 = 0
    if not pure_ar:
        theta, sse, iters2 = nelder_mead(objective, theta, step=0.02, max_iter=budget // 2)
    beta, arma = unpack(theta)
    ar, ma = _lag_polys(arma, p, q, big_p, big_q, s)
    e, sse, e_start = _css(list(w - design @ beta), ar, ma)
    n_eff = len(w) - e_start
    sigma2 = sse / max(n_eff, 1)
    k = int(active.sum()) + n_arma + 1
    aic = n_eff * (math.log(2 * math.pi * sigma2) + 1) + 2 * k if sigma2 > 0 else -math.inf
    lag = len(dpoly) - 1
    resid = np.full(len(y), np.nan)
    resid[lag + e_start:] = np.asarray(e[e_start:])
    names = (["const"] + [f"x{j}" for j in range(x.shape[1])] + [f"ar{i}" for i in range(1, p + 1)]
             + [f"ma{i}" for i in range(1, q + 1)] + [f"sar{i}" for i in range(1, big_p + 1)]
             + [f"sma{i}" for i in range(1, big_q + 1)])
    values = list(beta) + list(np.tanh(arma))
    return SarimaxFit(order=order, seasonal_order=seasonal_order, params=dict(zip(names, values)), sse=sse,
                      n_eff=n_eff, aic=aic, residuals=resid, fitted=y - resid,
                      converged=iters < budget - 1 and iters2 < budget // 2 - 1,
                      state={"theta": theta, "beta": beta, "ar": ar, "ma": ma, "dpoly": dpoly, "w": w,
                             "e": np.asarray(e), "y": y, "x": x})


def forecast_sarimax(fit: SarimaxFit, future_exog: np.ndarray | None, horizon: int) -> np.ndarray:
    """``horizon`` forecasts beyond the fitted series given future regressors."""
    st = fit.state
    x_all = st["x"] if future_exog is None or st["x"].shape[1] == 0 else \
        np.vstack([st["x"], np.asarray(future_exog, dtype=float).reshape(horizon, -1)])
    if st["x"].shape[1] == 0:
        x_all = np.zeros((len(st["y"]) + horizon, 0))
    dpoly, beta, ar, ma = st["dpoly"], st["beta"], st["ar"], st["ma"]
    lag = len(dpoly) - 1
    z_all = apply_difference(x_all, dpoly)
    design_all = np.column_stack([np.ones(len(z_all)), z_all])
    reg = design_all @ beta
    n_w = len(st["w"])
    u = list(st["w"] - reg[:n_w])
    e = list(st["e"])
    y = list(st["y"])
    out = []
    for h in range(horizon):
        t = n_w + h
        u_next = 0.0
        for k in range(1, len(ar)):
            if ar[k] != 0.0 and t - k >= 0:
                u_next -= ar[k] * u[t - k]
        for k in range(1, len(ma)):
            if ma[k] != 0.0 and 0 <= t - k < len(e):
                u_next += ma[k] * e[t - k]
        u.append(u_next)
        e.append(0.0)
        w_next = u_next + reg[t]
        y_next = w_next - sum(dpoly[k] * y[len(y) - k] for k in range(1, lag + 1))
        y.append(y_next)
        out.append(y_next)
    return np.asarray(out)


# ----------------------------------------------------------------------------- Holt-Winters

def _logit(p):
    return math.log(p / (1 - p))


def _sigmoid(x):
    return 0.5 * (1.0 + math.tanh(0.5 * x))  # never overflows


def holt_winters(y: np.ndarray, period: int = 5, seasonal: str = "add", horizon: int = 5):
    """Additive-trend Holt-Winters with additive or multiplicative season.

    Smoothing weights in (0, 1) minimise the one-step squared error.  Returns a dict
    with ``alpha``, ``beta``, ``gamma``, ``sse``, one-step ``fitted`` values (NaN for the
    first period) and ``forecast`` (``horizon`` values)."""
    y = np.asarray(y, dtype=float)
    m = period
    if len(y) < 2 * m + 2:
        raise ValueError("series too short")
    mul = seasonal == "mul"
    if mul and np.any(y <= 0):
        raise ValueError("multiplicative season needs positive values")
    l0 = y[:m].mean()
    b0 = (y[m:2 * m].mean() - y[:m].mean()) / m
    s0 = y[:m] / l0 if mul else y[:m] - l0
    ys = [float(v) for v in y]

    def run(a, b, g):
        level, trend = l0, b0
        season = list(s0)
        fitted = [math.nan] * m
        sse = 0.0
        for t in range(m, len(ys)):
            s_prev = season[t - m]
            pred = (level + trend) * s_prev if mul else level + trend + s_prev
            fitted.append(pred)
            err = ys[t] - pred
            sse += err * err
            new_level = a * (ys[t] / s_prev if mul else ys[t] - s_prev) + (1 - a) * (level + trend)
            trend = b * (new_level - level) + (1 - b) * trend
            level = new_level
            season.append(g * (ys[t] / level if mul else ys[t] - level) + (1 - g) * s_prev)
        return sse, fitted, level, trend, season

    def objective(v):
        sse = run(_sigmoid(v[0]), _sigmoid(v[1]), _sigmoid(v[2]))[0]
        return sse if math.isfinite(sse) else 1e300

    best = None
    for start in ([0.3, 0.1, 0.1], [0.7, 0.05, 0.3], [0.1, 0.01, 0.5]):
        v, val, _ = nelder_mead(objective, [_logit(s) for s in start], step=0.5, max_iter=2000)
        if best is None or val < best[1]:
            best = (v, val)
    a, b, g = (_sigmoid(best[0][i]) for i in range(3))
    sse, fitted, level, trend, season = run(a, b, g)
    n = len(ys)
    forecast = []
    for h in range(1, horizon + 1):
        s_idx = n - m + ((h - 1) % m)
        forecast.append((level + h * trend) * season[s_idx] if mul else level + h * trend + season[s_idx])
    return {"alpha": a, "beta": b, "gamma": g, "sse": sse, "fitted": np.asarray(fitted),
            "forecast": np.asarray(forecast)}


# ----------------------------------------------------------------------------- STL

def _next_odd(x: float) -> int:
    k = int(math.ceil(x))
    return k if k % 2 == 1 else k + 1


def _loess(y: np.ndarray, weights: np.ndarray, x_eval: np.ndarray, window: int, degree: int) -> np.ndarray:
    """Locally weighted regression of ``y`` (at positions ``0..n-1``) evaluated at
    ``x_eval``, using the ``window`` nearest positions with tricube weights times
    ``weights``; vectorised over evaluation points."""
    n = len(y)
    q = min(window, n)
    x = np.arange(n, dtype=float)
    start = np.clip(np.floor(x_eval - (q - 1) / 2.0 + 0.5).astype(int), 0, n - q)
    idx = start[:, None] + np.arange(q)[None, :]
    dist = np.abs(x[idx] - x_eval[:, None])
    h = dist.max(axis=1)
    if window > n:
        h = h + (window - n) / 2.0
    h = np.where(h > 0, h, 1.0)
    u = np.clip(dist / h[:, None], 0.0, 1.0)
    w = (1 - u ** 3) ** 3 * weights[idx]
    sw = w.sum(axis=1)
    if not np.all(sw > 0):
        # Where robustness weights zero a whole window, fall back to the plain kernel.
        plain = (1 - u ** 3) ** 3
        w = np.where((sw > 0)[:, None], w, plain)
        sw = w.sum(axis=1)
    out = np.full(len(x_eval), np.nan)
    ok = sw > 0
    yw = (w * y[idx]).sum(axis=1)
    if degree == 0:
        out[ok] = yw[ok] / sw[ok]
        return out
    xm = np.where(ok, (w * x[idx]).sum(axis=1) / np.where(ok, sw, 1), 0.0)
    xc = x[idx] - xm[:, None]
    sxx = (w * xc * xc).sum(axis=1)
    sxy = (w * xc * y[idx]).sum(axis=1)
    slope = np.where(sxx > 1e-12 * np.maximum(sw, 1e-300) * (q ** 2), sxy / np.where(sxx > 0, sxx, 1), 0.0)
    out[ok] = yw[ok] / sw[ok] + slope[ok] * (x_eval[ok] - xm[ok])
    return out


def _moving_average(x: np.ndarray, k: int) -> np.ndarray:
    c = np.cumsum(np.concatenate([[0.0], x]))
    return (c[k:] - c[:-k]) / k


def stl(y: np.ndarray, period: int = 5, seasonal: int = 13, robust: bool = True,
        inner: int | None = None, outer: int | None = None) -> dict:
    """STL decomposition into trend, season and remainder with robustness weights."""
    y = np.asarray(y, dtype=float)
    n = len(y)
    if n < 2 * period + 1:
        raise ValueError("series too short")
    ns = _next_odd(seasonal)
    nt = _next_odd(1.5 * period / (1 - 1.5 / ns))
    nl = _next_odd(period)
    inner = inner if inner is not None else (2 if robust else 5)
    outer = outer if outer is not None else (15 if robust else 0)
    trend = np.zeros(n)
    season = np.zeros(n)
    rw = np.ones(n)
    for it in range(outer + 1):
        for _ in range(inner):
            detr = y - trend
            cycle = np.zeros(n + 2 * period)
            for j in range(period):
                sub = detr[j::period]
                sub_w = rw[j::period]
                m = len(sub)
                smooth = _loess(sub, sub_w, np.arange(-1, m + 1, dtype=float), ns, 1)
                cycle[j::period][:m + 2] = smooth
            low = _moving_average(_moving_average(_moving_average(cycle, period), period), 3)
            low = _loess(low, np.ones(len(low)), np.arange(len(low), dtype=float), nl, 1)
            season = cycle[period:period + n] - low
            trend = _loess(y - season, rw, np.arange(n, dtype=float), nt, 1)
        if it < outer:
            resid = y - trend - season
            h = 6.0 * np.median(np.abs(resid))
            u = np.abs(resid) / h if h > 0 else np.zeros(n)
            rw = np.where(u < 1, (1 - u * u) ** 2, 0.0)
    remainder = y - trend - season
    return {"trend": trend, "seasonal": season, "remainder": remainder, "weights": rw}
