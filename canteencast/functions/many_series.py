"""The fits of :mod:`canteencast.functions.timeseries` for many short series at once.

A *lane* is one fit: a series and the number of its first rows that the fit may use.  All lanes take each step of a
search together, as one array operation, which costs far less than fitting one after the other.  Methods and stopping
rules are those of the single fits.
"""

from __future__ import annotations

import functools
import math
from dataclasses import dataclass

import numpy as np

from canteencast.functions import timeseries as ts


def nelder_mead(f, x0: np.ndarray, data: list[np.ndarray], step: float = 0.2, tol: float = 1e-10, max_iter: int = 3000,
                xtol: float = 1e-6) -> tuple[np.ndarray, np.ndarray]:
    """Minimise ``f(points, *data)`` for each column of ``x0``; returns the points and values.

    The last axis of all arrays is the lane.  Lanes that have settled leave the search.
    """
    n, count = x0.shape
    found, lowest, lanes = x0.copy(), np.full(count, np.nan), np.arange(count)
    simplex = np.stack([x0, *(x0 + step * np.eye(n)[i][:, None] for i in range(n))])
    values = np.stack([f(point, *data) for point in simplex])
    settled = np.zeros(count, dtype=bool)
    for _ in range(max_iter):
        order = np.argsort(values, axis=0)
        values, simplex = np.take_along_axis(values, order, 0), np.take_along_axis(simplex, order[:, None], 0)
        done = ((np.abs(values[-1] - values[0]) <= tol * (np.abs(values[0]) + tol))
                & (np.abs(simplex[1:] - simplex[0]).max(axis=(0, 1)) <= xtol) & ~settled)
        if done.any():
            found[:, lanes[done]], lowest[lanes[done]] = simplex[0][:, done], values[0][done]
            settled |= done
            if settled.all():
                return found, lowest
            if settled.mean() > 0.15:
                left = ~settled
                lanes, values, simplex, settled = lanes[left], values[:, left], simplex[..., left], settled[left]
                data = [np.ascontiguousarray(part[..., left]) for part in data]
        centroid, worst = simplex[:-1].mean(axis=0), simplex[-1]
        reflected = centroid + (centroid - worst)
        at_reflected = f(reflected, *data)
        expand, keep = at_reflected < values[0], at_reflected < values[-2]
        away = np.where(expand, 2.0, np.where(at_reflected >= values[-1], -0.5, 0.5))
        second = centroid + away * (centroid - worst)
        at_second = f(second, *data)
        better = np.where(expand, at_second < at_reflected, ~keep & (at_second < np.minimum(at_reflected, values[-1])))
        shrink = ~(expand | keep | better)
        simplex[-1] = np.where(better, second, np.where(shrink, worst, reflected))
        values[-1] = np.where(better, at_second, np.where(shrink, values[-1], at_reflected))
        shrink &= ~settled
        if shrink.any():
            some = [part[..., shrink] for part in data]
            simplex[1:, :, shrink] = simplex[0][:, shrink] + 0.5 * (simplex[1:, :, shrink] - simplex[0][:, shrink])
            values[1:, shrink] = np.stack([f(point, *some) for point in simplex[1:, :, shrink]])
    best, left = np.argmin(values, axis=0), ~settled
    found[:, lanes[left]] = np.take_along_axis(simplex, best[None, None], 0)[0][:, left]
    lowest[lanes[left]] = np.take_along_axis(values, best[None], 0)[0][left]
    return found, lowest


# ----------------------------------------------------------------------------- SARIMAX

def _lag_product(a: dict, b: dict) -> dict:
    out: dict = {}
    for i, left in a.items():
        for j, right in b.items():
            out[i + j] = out[i + j] + left * right if i + j in out else left * right
    return out


def _lag_polys(theta: np.ndarray, p: int, q: int, big_p: int, big_q: int, s: int) -> tuple[dict, dict]:
    """Coefficients of the autoregressive and the moving-average side by lag, one per lane."""
    phi, th, sphi, sth = np.split(np.tanh(theta), np.cumsum([p, q, big_p]))
    one = np.ones(theta.shape[1])
    return (_lag_product({0: one} | {i + 1: -v for i, v in enumerate(phi)}, {0: one} | {(i + 1) * s: -v for i, v in enumerate(sphi)}),
            _lag_product({0: one} | {i + 1: v for i, v in enumerate(th)}, {0: one} | {(i + 1) * s: v for i, v in enumerate(sth)}))


def _undo_lag(u: np.ndarray, c: np.ndarray, lag: int) -> np.ndarray:
    """``e`` with ``e[t] = u[t] - c * e[t - lag]`` for each lane.

    Stretches of rows are solved side by side as if nothing came before them; then each takes over from the one before.
    """
    n, count = u.shape
    length = max(math.isqrt(-(-n // lag)), 1)
    stretches = -(-n // (lag * length))
    held = np.zeros((stretches * length * lag, count))
    held[:n] = u
    e = held.reshape(stretches, length, lag, count)
    for i in range(1, length):
        e[:, i] -= c * e[:, i - 1]
    passed_on = np.cumprod(np.broadcast_to(-c, (length, count)), axis=0)[:, None]
    for i in range(1, stretches):
        e[i] += passed_on * e[i - 1, -1]
    return held[:n]


def _residuals(u: np.ndarray, inside: np.ndarray, ar: dict, ma: dict, s: int) -> np.ndarray:
    """Conditional residuals of each lane; ``inside`` is 0 where they are taken as 0."""
    n, top = len(u), max(ma)
    held = np.zeros((top + n, u.shape[1]))
    e = held[top:]
    e[:] = u
    if len(ar) > 1:
        for k, c in ar.items():
            if 0 < k < n:
                e[k:] += c * u[:n - k]
        e *= inside
    # With seasonal terms on both sides the loss has several minima, and rounding can decide which one is found: such fits
    # go row by row, as single fits do.  Others with at most one near and one seasonal factor undo these one by one.
    if max(ar) < s and set(ma) in ({0, 1}, {0, s}, {0, 1, s, s + 1}):
        for k in ma.keys() & {1, s}:
            e = _undo_lag(e, ma[k], k)
        return e
    near, far = [k for k in ma if 0 < k < s], [k for k in ma if k >= s]
    if near or far:
        for first in range(0, n, s):  # one season needs only residuals of earlier seasons at the far lags
            last = min(first + s, n)
            for k in far:
                held[top + first:top + last] -= ma[k] * held[top + first - k:top + last - k]
            for t in range(top + first, top + last) if near else ():
                for k in near:
                    held[t] -= ma[k] * held[t - k]
    return e


#: So few lanes are fitted sooner one after the other.
FEW = 8


@dataclass
class PreparedSeries:
    y: np.ndarray
    x: np.ndarray
    w: np.ndarray  # differenced series
    design: np.ndarray  # constant and differenced regressors
    active_from: np.ndarray  # number of differenced rows from which a regressor is not constantly 0
    finite: int  # rows before the first missing or infinite value


def prepare(y: np.ndarray, exog: np.ndarray | None, order: tuple, seasonal_order: tuple) -> PreparedSeries:
    y = np.asarray(y, dtype=float)
    x = np.zeros((len(y), 0)) if exog is None else np.asarray(exog, dtype=float).reshape(len(y), -1)
    poly = ts.difference_poly(order[1], seasonal_order[1], seasonal_order[3])
    w, z = ts.apply_difference(y, poly), ts.apply_difference(x, poly)
    design = np.column_stack([np.ones(len(w)), z])
    used = design != 0
    bad = ~(np.isfinite(y) & np.isfinite(x).all(axis=1))
    return PreparedSeries(y, x, w, design, np.where(used.any(axis=0), used.argmax(axis=0) + 1, len(y) + 1) if len(w) else np.ones(x.shape[1] + 1),
                          int(bad.argmax()) if bad.any() else len(y))


@dataclass
class LaneFits:
    theta: list  # (regressors in use, parameters) of each lane, None where it could not be fitted
    aic: np.ndarray
    residuals: list
    forecast: np.ndarray  # lanes x steps


def fit_sarimax(series: list[PreparedSeries], lanes: list[tuple[int, int]], order: tuple, seasonal_order: tuple,
                starts: list | None = None, horizon: int = 0) -> LaneFits:
    """:func:`timeseries.fit_sarimax` for lanes ``(series, rows)``, with ``horizon`` forecasts after those rows.

    ``starts`` are the ``theta`` of earlier fits; a lane whose regressors in use have changed since starts afresh.
    """
    (p, d, q), (big_p, big_d, big_q, s) = order, seasonal_order
    lag, n_arma, warm_up = d + big_d * s, p + q + big_p + big_q, p + big_p * s
    if len(lanes) < FEW and not starts and not horizon:
        return _one_by_one(series, lanes, order, seasonal_order)
    out = LaneFits([None] * len(lanes), np.full(len(lanes), np.nan), [np.zeros(0)] * len(lanes), np.full((len(lanes), horizon), np.nan))
    groups: dict[tuple, list[int]] = {}
    for at, (number, rows) in enumerate(lanes):
        one = series[number]
        if rows <= one.finite and rows - lag > one.design.shape[1] + n_arma + warm_up + 1:
            groups.setdefault(tuple(one.active_from <= rows - lag), []).append(at)
    for active, members in groups.items():
        _fit_group(series, lanes, np.array(active), members, order, seasonal_order, starts, horizon, out)
    return out


def _one_by_one(series: list[PreparedSeries], lanes: list[tuple[int, int]], order: tuple, seasonal_order: tuple) -> LaneFits:
    out = LaneFits([None] * len(lanes), np.full(len(lanes), np.nan), [np.zeros(0)] * len(lanes), np.zeros((len(lanes), 0)))
    for at, (number, rows) in enumerate(lanes):
        one = series[number]
        try:
            fit = ts.fit_sarimax(one.y[:rows], one.x[:rows], order, seasonal_order)
        except ValueError:
            continue
        active = (one.active_from <= len(fit.state["w"]))
        out.theta[at], out.aic[at], out.residuals[at] = (tuple(active), fit.state["theta"]), fit.aic, fit.residuals[~np.isnan(fit.residuals)]
    return out


def _fit_group(series, lanes, active, members, order, seasonal_order, starts, horizon, out) -> None:
    (p, d, q), (big_p, big_d, big_q, s) = order, seasonal_order
    poly = ts.difference_poly(d, big_d, s)
    lag, k, n_arma, warm_up = len(poly) - 1, int(active.sum()), p + q + big_p + big_q, p + big_p * s
    lengths = np.array([lanes[at][1] - lag for at in members])
    n, count = int(lengths.max()), len(members)
    pure_ar = q == 0 and big_p == 0 and big_q == 0 and len(active) == 1 and p > 0
    # Lanes end together.  Rows before a shorter lane are 0 and leave its residuals at 0.
    parts, theta = np.zeros((count, 1 + k, n)), np.zeros((k + n_arma, count))
    for lane, at in enumerate(members):
        one, rows = series[lanes[at][0]], lengths[lane]
        parts[lane, 0, n - rows:], parts[lane, 1:, n - rows:] = one.w[:rows], one.design[:rows, active].T
        start = starts[at] if starts else None
        if pure_ar:
            const, phi = ts._fit_ar_by_least_squares(one.w[:rows], p)
            if np.all(np.abs(phi) < 0.999):
                theta[:, lane] = [const, *np.arctanh(phi)]
                continue
        if start is not None and start[0] == tuple(active):
            theta[:, lane] = start[1]
        else:
            theta[:k, lane] = np.linalg.lstsq(one.design[:rows], one.w[:rows], rcond=None)[0][active]
    parts = np.ascontiguousarray(parts.transpose(1, 2, 0))
    inside = (np.arange(n)[:, None] >= n - lengths + warm_up).astype(float)

    def residuals(theta, w, inside, *columns):
        u = w.copy()
        for beta, column in zip(theta, columns):
            u -= beta * column
        ar, ma = _lag_polys(theta[k:], p, q, big_p, big_q, s)
        return u, _residuals(u, inside, ar, ma, s), ar, ma

    def loss(theta, *data):
        e = residuals(theta, *data)[1]
        return np.einsum("tl,tl->l", e, e)

    data, budget = [parts[0], inside, *parts[1:]], 200 * (len(theta) + 1)
    theta, sse = nelder_mead(loss, theta, data, step=0.02 if pure_ar else 0.1, max_iter=budget)
    if not pure_ar:
        theta, sse = nelder_mead(loss, theta, data, step=0.02, max_iter=budget // 2)
    u, e, ar, ma = residuals(theta, *data)
    sse, n_eff = np.einsum("tl,tl->l", e, e), lengths - warm_up
    with np.errstate(divide="ignore"):
        out.aic[members] = n_eff * (np.log(2 * math.pi * sse / n_eff) + 1) + 2 * (k + n_arma + 1)
    for lane, at in enumerate(members):
        out.theta[at], out.residuals[at] = (tuple(active), theta[:, lane]), e[n - n_eff[lane]:, lane]
    if horizon:
        ends = [(series[lanes[at][0]], lanes[at][1]) for at in members]
        y = np.stack([one.y[rows - lag:rows] for one, rows in ends], axis=1)
        for step in range(horizon):
            ahead = sum((-c * u[-i] for i, c in ar.items() if 0 < i <= len(u)), np.zeros(count))
            ahead = ahead + sum(c * e[-i] for i, c in ma.items() if 0 < i <= len(e))
            known = np.stack([one.design[rows - lag + step, active] if rows + step < len(one.y)
                              else np.full(k, np.nan if len(active) > 1 else 1.0) for one, rows in ends])
            value = ahead + np.einsum("lk,kl->l", known, theta[:k]) - sum(poly[i] * y[-i] for i in range(1, lag + 1))
            u, e, y = np.vstack([u, ahead]), np.vstack([e, np.zeros(count)]), np.vstack([y, value])
            out.forecast[members, step] = value


def walk_forward_sarimax(series: list[tuple], origins: list[range], order: tuple, seasonal_order: tuple, horizon: int = 1,
                         block: int = 10, lanes: int = 768) -> list[np.ndarray]:
    """Forecasts of each series from each of its origins, fitted on the rows before the origin (origins x ``horizon``).

    The first origin of a ``block`` starts afresh, the others from the fit before.
    """
    ready = [prepare(y, x, order, seasonal_order) for y, x in series]
    out = [np.full((len(own), horizon), np.nan) for own in origins]
    chains = [(number, first) for number, own in enumerate(origins) for first in range(0, len(own), block)]
    for begin in range(0, len(chains), lanes):
        some = chains[begin:begin + lanes]
        warm: dict = {}
        for step in range(block):
            now = [(number, first) for number, first in some if first + step < len(origins[number])]
            if not now:
                break
            fits = fit_sarimax(ready, [(number, origins[number][first + step]) for number, first in now], order, seasonal_order,
                               [warm.get(chain) for chain in now], horizon)
            warm |= {chain: theta for chain, theta in zip(now, fits.theta) if theta is not None}
            for (number, first), forecast in zip(now, fits.forecast):
                out[number][first + step] = forecast
    return out


# ----------------------------------------------------------------------------- Holt-Winters

def holt_winters_next(series: list[np.ndarray], lanes: list[tuple[int, int]], period: int = 5) -> np.ndarray:
    """The value after the rows of each lane by additive Holt-Winters smoothing; NaN where they are too few."""
    out = np.full(len(lanes), np.nan)
    fits = [at for at, (_, rows) in enumerate(lanes) if rows >= 2 * period + 2]
    if not fits:
        return out
    n, m = max(lanes[at][1] for at in fits), period
    y, inside = np.zeros((len(fits), n)), np.zeros((len(fits), n))
    for lane, at in enumerate(fits):
        number, rows = lanes[at]
        y[lane, :rows], inside[lane, :rows] = series[number][:rows], 1.0
    y, inside = np.ascontiguousarray(y.T), np.ascontiguousarray(inside.T)
    level0 = y[:m].mean(axis=0)
    trend0 = (y[m:2 * m].mean(axis=0) - level0) / m

    def run(theta, y, inside, level0, trend0):
        a, b, g = 0.5 * (1.0 + np.tanh(0.5 * theta))
        to_trend, to_season = a * b, g * (1 - a)
        base, trend, season, sse = level0 + trend0, trend0.copy(), y[:m] - level0, np.zeros(len(a))
        err = np.empty_like(season)
        for first in range(m, len(y), m):
            now = min(m, len(y) - first)
            gap = y[first:first + now] - season[:now]
            for j in range(now):  # rows after a shorter lane's end count as predicted exactly, which leaves its season as it is
                np.subtract(gap[j], base, out=err[j])
                err[j] *= inside[first + j]
                trend += to_trend * err[j] * inside[first + j]
                base += (a * err[j] + trend) * inside[first + j]
            season[:now] += to_season * err[:now]
            sse += np.einsum("tl,tl->l", err[:now], err[:now])
        return sse, base, season

    def loss(theta, *data):
        with np.errstate(over="ignore", invalid="ignore"):
            sse = run(theta, *data)[0]
        return np.where(np.isfinite(sse), sse, 1e300)

    data, best, low = [y, inside, level0, trend0], None, None
    for start in ([0.3, 0.1, 0.1], [0.7, 0.05, 0.3], [0.1, 0.01, 0.5]):
        x0 = np.repeat(np.array([[ts._logit(v)] for v in start]), len(fits), axis=1)
        theta, value = nelder_mead(loss, x0, data, step=0.5, max_iter=2000)
        best, low = (theta, value) if best is None else (np.where(value < low, theta, best), np.fmin(low, value))
    _, base, season = run(best, *data)
    after = np.array([lanes[at][1] for at in fits]) % m
    out[fits] = base + season[after, np.arange(len(fits))]
    return out


# ----------------------------------------------------------------------------- STL

@functools.lru_cache(maxsize=64)
def _loess_sums(n: int, first: int, last: int, window: int) -> list[tuple]:
    """For stretches of the positions ``first .. last - 1``: the rows they use, and what sums up the kernel's weights there,
    alone and times the first two powers of the distance."""
    q = min(window, n)
    parts = []
    for begin in range(first, last, 64):
        x = np.arange(begin, min(begin + 64, last), dtype=float)
        start = np.clip(np.floor(x - (q - 1) / 2.0 + 0.5).astype(int), 0, n - q)
        idx = start[:, None] + np.arange(q)
        away = idx - x[:, None]
        h = np.abs(away).max(axis=1) + (max(window - n, 0) / 2.0)
        kernel = (1 - np.clip(np.abs(away) / np.where(h > 0, h, 1.0)[:, None], 0.0, 1.0) ** 3) ** 3
        low, high = idx.min(), idx.max() + 1
        sums = np.zeros((3, high - low, len(x)))
        for power in range(3):
            sums[power, idx - low, np.arange(len(x))[:, None]] = kernel * away ** power
        parts.append((slice(begin - first, begin - first + len(x)), slice(low, high), np.hstack(sums), np.hstack(sums[:2])))
    return parts


def _loess(y: np.ndarray, weights: np.ndarray, first: int, last: int, window: int) -> np.ndarray:
    """Locally linear fit of each row of ``y`` at the positions ``first .. last - 1``."""
    n, out, weighted = y.shape[1], np.empty((len(y), last - first)), weights * y
    q = min(window, n)
    for to, rows, sums, first_sums in _loess_sums(n, first, last, window):
        s0, s1, s2 = np.split(weights[:, rows] @ sums, 3, axis=1)
        t0, t1 = np.split(weighted[:, rows] @ first_sums, 2, axis=1)
        empty = ~(s0 > 0)
        if empty.any():  # where robustness weights are 0 in a whole window, the kernel alone counts
            p0, p1, p2 = np.split(np.ones((1, rows.stop - rows.start)) @ sums, 3, axis=1)
            r0, r1 = np.split(y[:, rows] @ first_sums, 2, axis=1)
            s0, s1, s2, t0, t1 = [np.where(empty, plain, own) for plain, own in zip((p0, p1, p2, r0, r1), (s0, s1, s2, t0, t1))]
        mean = s1 / s0
        sxx, sxy = s2 - mean * s1, t1 - mean * t0
        slope = np.where(sxx > 1e-12 * s0 * q ** 2, sxy / np.where(sxx > 0, sxx, 1.0), 0.0)
        out[:, to] = t0 / s0 - slope * mean
    return out


def _moving_average(x: np.ndarray, k: int) -> np.ndarray:
    return sum(x[:, i:x.shape[1] - k + 1 + i] for i in range(k)) / k


@functools.lru_cache(maxsize=16)
def _low_pass(n: int, period: int, window: int) -> np.ndarray:
    """What turns the cycles of ``n`` rows and a period on both sides into their slow part, as one matrix."""
    x = _moving_average(_moving_average(_moving_average(np.eye(n + 2 * period), period), period), 3)
    return _loess(x, np.ones_like(x), 0, n, window)


def stl_season(y: np.ndarray, period: int = 5, seasonal: int = 13, inner: int = 2, outer: int = 15) -> np.ndarray:
    """Season of each row of ``y`` (series of one length) by robust STL, as in :func:`timeseries.stl`."""
    n = y.shape[1]
    if n < 2 * period + 1:
        raise ValueError("series too short")
    ns, nl = ts._next_odd(seasonal), ts._next_odd(period)
    nt = ts._next_odd(1.5 * period / (1 - 1.5 / ns))
    trend, season, weights = np.zeros_like(y), np.zeros_like(y), np.ones_like(y)
    cycle, low_pass = np.zeros((len(y), n + 2 * period)), _low_pass(n, period, nl)
    for turn in range(outer + 1):
        for _ in range(inner):
            rest = y - trend
            for days in (range(n % period), range(n % period, period)):  # weekdays with as many rows are smoothed together
                if days:
                    own, sure = (np.concatenate([part[:, j::period] for j in days]) for part in (rest, weights))
                    smooth = _loess(own, sure, -1, own.shape[1] + 1, ns)
                    for j, part in zip(days, np.split(smooth, len(days))):
                        cycle[:, j::period] = part
            season = cycle[:, period:period + n] - cycle @ low_pass
            trend = _loess(y - season, weights, 0, n, nt)
        if turn < outer:
            rest = np.abs(y - trend - season)
            h = 6.0 * np.median(rest, axis=1, keepdims=True)
            u = np.where(h > 0, rest / np.where(h > 0, h, 1.0), 0.0)
            weights = np.where(u < 1, (1 - u * u) ** 2, 0.0)
    return season
