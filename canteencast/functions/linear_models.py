"""Small dense solvers for linear models, vectorised over many problems at once.

They run inside Spark tasks on sufficient statistics (a few numbers per series and
split), never on raw rows.
"""

from __future__ import annotations

import numpy as np


def _active_set_solution(cxx, cxy, b, lam1, lam2):
    """Exact elastic-net solution on each problem's current active set and signs.

    On the active set ``A`` with signs ``s`` the optimum solves
    ``(C_AA + lam2 I) b_A = c_A - lam1 s``; it is accepted only where the signs hold
    and every inactive coordinate satisfies ``|c_j - (C b)_j| <= lam1``, which are the
    optimality conditions, so an accepted solution is the optimum.  Problems sharing
    an active pattern are solved as one batch.  Returns ``(solutions, accepted)``.
    """
    n_prob, p = b.shape
    out, accepted = b.copy(), np.zeros(n_prob, dtype=bool)
    mask = b != 0
    codes = mask.astype(np.int64) @ (np.int64(1) << np.arange(p, dtype=np.int64))
    for code in np.unique(codes):
        rows = np.where(codes == code)[0]
        act = mask[rows[0]]
        sol = np.zeros((rows.size, p))
        ok = np.ones(rows.size, dtype=bool)
        if act.any():
            m = int(act.sum())
            sub = cxx[rows][:, act][:, :, act] + lam2[rows][:, act][:, :, None] * np.eye(m)
            signs = np.sign(b[rows][:, act])
            rhs = cxy[rows][:, act] - lam1[rows, 0][:, None] * signs
            try:
                sol_a = np.linalg.solve(sub, rhs[..., None])[..., 0]
            except np.linalg.LinAlgError:
                continue
            sol[:, act] = sol_a
            ok &= np.all(np.isfinite(sol_a), axis=1) & np.all(np.sign(sol_a) == signs, axis=1)
        grad = cxy[rows] - np.einsum("kjl,kl->kj", cxx[rows], sol)
        slack = lam1[rows] * (1 + 1e-9) + 1e-14
        ok &= np.all(act[None, :] | (np.abs(grad) <= slack), axis=1)
        out[rows[ok]] = sol[ok]
        accepted[rows[ok]] = True
    return out, accepted


def elastic_net_cd(cxx: np.ndarray, cxy: np.ndarray, alpha: np.ndarray, l1_ratio: np.ndarray,
                   tol: float = 1e-14, max_sweeps: int = 200_000, check_every: int = 10,
                   copies: np.ndarray | None = None, start: np.ndarray | None = None) -> np.ndarray:
    """Coordinate descent for ``P`` elastic-net problems given centred moments.

    Minimises ``(1/2n)|yc - Xc b|^2 + alpha*l1*|b|_1 + alpha*(1-l1)/2*|b|^2`` where
    ``cxx = Xc'Xc/n`` (shape ``P x p x p``) and ``cxy = Xc'yc/n`` (``P x p``).

    Every ``check_every`` sweeps the unfinished problems try the exact solution on
    their current active set (:func:`_active_set_solution`); correlated features make
    plain coordinate descent crawl, while the active set settles after a few sweeps.

    With ``copies`` a feature stands for that many equal ones, and its coefficient is their sum.  The optimum gives equal
    features equal shares, which costs the square penalty ``copies`` times less.

    ``start`` holds the coefficients of similar problems (``P x p``).  Where the same features count with the same signs, the
    exact solution is found at once; the other problems go on from there.
    """
    n_prob, p = cxy.shape
    b = np.zeros((n_prob, p)) if start is None else start.copy()
    lam1 = (alpha * l1_ratio)[:, None]
    lam2 = (alpha * (1.0 - l1_ratio))[:, None] / (np.ones(p) if copies is None else copies)
    diag = np.einsum("kii->ki", cxx) + lam2
    idx, left = np.arange(n_prob), None
    if start is not None:
        b, done = _active_set_solution(cxx, cxy, b, lam1, lam2)
        idx = np.flatnonzero(~done)
    for sweep in range(max_sweeps):
        if idx.size == 0:
            break
        if left is None:  # the unfinished problems side by side, with one block for each feature
            left = np.ascontiguousarray(cxx[idx].transpose(1, 0, 2)), cxy[idx].T.copy(), diag[idx].T.copy(), lam1[idx, 0], b[idx]
        rows, target, scales, penalty, now = left
        before = now.copy()
        with np.errstate(divide="ignore", invalid="ignore"):
            for j in range(p):
                rho = target[j] - np.einsum("kj,kj->k", rows[j], now) + rows[j, :, j] * now[:, j]
                num = np.sign(rho) * np.maximum(np.abs(rho) - penalty, 0.0)
                now[:, j] = np.where(scales[j] > 0, num / scales[j], 0.0)
        change = np.max(np.abs(now - before), axis=1)
        active = ~(change <= tol * (1.0 + np.max(np.abs(now), axis=1)))
        b[idx] = now
        if check_every and sweep % check_every == check_every - 1 and active.any():
            at = idx[active]
            sol, done = _active_set_solution(cxx[at], cxy[at], b[at], lam1[at], lam2[at])
            b[at[done]] = sol[done]
            active[np.flatnonzero(active)[done]] = False
        if not active.all():
            idx, left = idx[active], None
    return b


def elastic_net_objective(cxx, cxy, cyy, b, alpha, l1_ratio):
    """Objective value at ``b`` (per problem), up to the intercept already profiled out."""
    quad = 0.5 * (cyy - 2 * np.einsum("kj,kj->k", cxy, b) + np.einsum("kj,kjl,kl->k", b, cxx, b))
    return quad + alpha * l1_ratio * np.abs(b).sum(1) + 0.5 * alpha * (1 - l1_ratio) * (b * b).sum(1)


def ols_solve(xtx: np.ndarray, xty: np.ndarray, rcond: float = 1e-12) -> tuple[np.ndarray, np.ndarray]:
    """Least squares per problem from normal equations; returns (coefficients, ok).

    ``ok`` is False where the system is rank deficient (coefficients are NaN there).
    """
    n_prob, p = xty.shape
    coef = np.full((n_prob, p), np.nan)
    ok = np.zeros(n_prob, dtype=bool)
    for k in range(n_prob):
        a = xtx[k]
        if not np.all(np.isfinite(a)):
            continue
        s = np.linalg.svd(a, compute_uv=False)
        if s.size == 0 or s[-1] <= rcond * max(s[0], 1e-300):
            continue
        coef[k] = np.linalg.solve(a, xty[k])
        ok[k] = True
    return coef, ok


def least_norm_solve(xtx: np.ndarray, xty: np.ndarray, rcond: float = 1e-10) -> np.ndarray:
    """Least squares per problem from normal equations, redundant columns allowed.

    Columns are put on one scale first; of all best coefficients there, the shortest are returned.
    """
    scale = np.sqrt(np.einsum("kii->ki", xtx))
    scale = np.where(scale > 0, scale, 1.0)
    inverse = np.linalg.pinv(xtx / (scale[:, :, None] * scale[:, None, :]), rcond=rcond, hermitian=True)
    return np.einsum("kij,kj->ki", inverse, xty / scale) / scale
