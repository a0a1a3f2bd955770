"""Exact elastic-net solve from second moments.

The objective, in original units with residual ``e = y - intercept - w.x``, is

    sum(e^2) / (2n) + L*A*sum|b_j| + L*(1-A) / (2*sy) * sum(b_j^2),   b_j = w_j * sx_j

with population deviations ``sx_j`` and ``sy`` and a free intercept. Features with zero
deviation get ``w_j = 0``; a constant label gives all-zero weights. This is the objective of
Spark MLlib's ``LinearRegression`` with its default feature standardization.

With the intercept profiled out, the problem depends on the data only through the means, the
correlation matrix ``R`` of the features and the scaled covariances ``c_j = cov(x_j, y)/sx_j``:

    minimize 1/2 b'Qb - c'b + tau*|b|_1,   Q = R + mu*I,  tau = L*A,  mu = L*(1-A)/sy.

The solve is a small dense problem (width x width) run inside executor tasks. A pure L2
penalty is a linear solve; with an L1 part the feature-sign search of Lee et al. (NIPS 2006)
finds the exact active set and signs, and proximal-gradient iterations back it up.
"""

from __future__ import annotations

import numpy as np

CONSTANT_TOL = 1e-12


def _objective(Q: np.ndarray, c: np.ndarray, tau: float, b: np.ndarray) -> float:
    return 0.5 * b @ Q @ b - c @ b + tau * np.abs(b).sum()


def _linear_solve(A: np.ndarray, rhs: np.ndarray) -> np.ndarray:
    try:
        x = np.linalg.solve(A, rhs)
        if np.all(np.isfinite(x)):
            return x
    except np.linalg.LinAlgError:
        pass
    return np.linalg.lstsq(A, rhs, rcond=None)[0]


def _kkt_violation(Q: np.ndarray, c: np.ndarray, tau: float, b: np.ndarray) -> float:
    g = Q @ b - c
    nz = b != 0
    v_nz = np.abs(g[nz] + tau * np.sign(b[nz])).max(initial=0.0)
    v_z = np.maximum(np.abs(g[~nz]) - tau, 0.0).max(initial=0.0)
    return float(max(v_nz, v_z))


def _warm_start(Q: np.ndarray, c: np.ndarray, tau: float) -> np.ndarray:
    """A sign-consistent starting point: solve on the signs of the L2-only solution, keep the
    coordinates whose sign agrees and zero the rest."""
    theta = np.sign(_linear_solve(Q, c))
    active = theta != 0
    b = np.zeros(len(c))
    if active.any():
        A = np.flatnonzero(active)
        sol = _linear_solve(Q[np.ix_(A, A)], c[A] - tau * theta[A])
        agree = np.sign(sol) == theta[A]
        b[A[agree]] = sol[agree]
    return b


def _feature_sign(Q: np.ndarray, c: np.ndarray, tau: float, tol: float, max_iter: int, start: np.ndarray | None = None) -> np.ndarray:
    p = len(c)
    b = np.zeros(p) if start is None else start.copy()
    theta = np.sign(b)
    active = b != 0
    left = 4 * max_iter  # with more features than rows the search can go in circles
    for _ in range(max_iter):
        g = Q @ b - c
        zero = ~active
        viol = np.where(zero, np.abs(g), 0.0)
        i = int(np.argmax(viol))
        if viol[i] > tau + tol:
            theta[i] = -np.sign(g[i])
            active[i] = True
        elif not active.any():
            return b
        for _ in range(max_iter):
            left -= 1
            if left < 0:
                return b
            A = np.flatnonzero(active)
            b_old = b[A].copy()
            b_new = _linear_solve(Q[np.ix_(A, A)], c[A] - tau * theta[A])
            d = b_new - b_old
            ts = [1.0]
            for k in range(len(A)):
                if b_old[k] != 0 and np.sign(b_new[k]) != np.sign(b_old[k]) and d[k] != 0:
                    t = -b_old[k] / d[k]
                    if 0 < t < 1:
                        ts.append(t)
            best_t, best_f = 1.0, np.inf
            for t in ts:
                cand = b.copy()
                cand[A] = b_old + t * d
                f = _objective(Q, c, tau, cand)
                if f < best_f - 1e-18 or (f <= best_f and t == 1.0):
                    best_t, best_f = t, f
            b[A] = b_old + best_t * d
            if best_t < 1.0:
                for k in range(len(A)):
                    if b_old[k] != 0 and d[k] != 0 and abs(-b_old[k] / d[k] - best_t) < 1e-14:
                        b[A[k]] = 0.0
            active = b != 0
            theta = np.sign(b)
            A = np.flatnonzero(active)
            g = Q @ b - c
            if np.abs(g[A] + tau * theta[A]).max(initial=0.0) <= tol:
                break
        g = Q @ b - c
        if np.maximum(np.abs(g[~active]) - tau, 0.0).max(initial=0.0) <= tol and (
            np.abs(g[active] + tau * theta[active]).max(initial=0.0) <= tol
        ):
            return b
    return b


def _proximal_gradient(Q: np.ndarray, c: np.ndarray, tau: float, b: np.ndarray, iters: int, tol: float) -> np.ndarray:
    """Accelerated proximal gradient (FISTA with restarts) from a starting point."""
    lip = float(np.linalg.eigvalsh(Q).max()) or 1.0
    step = 1.0 / lip
    x = b.copy()
    y = b.copy()
    t = 1.0
    f_prev = _objective(Q, c, tau, x)
    for _ in range(iters):
        z = y - step * (Q @ y - c)
        x_new = np.sign(z) * np.maximum(np.abs(z) - step * tau, 0.0)
        f_new = _objective(Q, c, tau, x_new)
        if f_new > f_prev:
            y, t = x.copy(), 1.0
            continue
        t_new = 0.5 * (1 + np.sqrt(1 + 4 * t * t))
        y = x_new + ((t - 1) / t_new) * (x_new - x)
        x, t, f_prev = x_new, t_new, f_new
        if _kkt_violation(Q, c, tau, x) <= tol:
            break
    return x


def solve_standardized(R: np.ndarray, c: np.ndarray, tau: float, mu: float, tol: float = 1e-11) -> np.ndarray:
    """Minimize 1/2 b'(R + mu I)b - c'b + tau*|b|_1."""
    p = len(c)
    if p == 0:
        return np.zeros(0)
    Q = R + mu * np.eye(p)
    scale = max(1.0, float(np.abs(c).max()))
    tol = tol * scale
    if tau == 0.0 and mu == 0.0:
        # The indicators of a column's levels add up to one, so without a penalty Q is often singular
        # but for rounding, where a plain solve gives huge weights. This gives the shortest ones.
        return np.linalg.lstsq(Q, c, rcond=1e-12)[0]
    if tau == 0.0:
        return _linear_solve(Q, c)
    b = _feature_sign(Q, c, tau, tol, max_iter=4 * p + 20, start=_warm_start(Q, c, tau))
    if _kkt_violation(Q, c, tau, b) > tol:
        b = _feature_sign(Q, c, tau, tol, max_iter=4 * p + 20)
    if _kkt_violation(Q, c, tau, b) > 1e3 * tol:
        b = _proximal_gradient(Q, c, tau, b, iters=20000, tol=tol)
    return b


def fit_from_moments(
    n: float,
    x_mean: np.ndarray,
    y_mean: float,
    cov_xx: np.ndarray,
    cov_xy: np.ndarray,
    var_y: float,
    reg_param: float,
    elastic_net_param: float,
) -> tuple[float, np.ndarray]:
    """Intercept and weights (in the units of the inputs) from population moments."""
    p = len(x_mean)
    w = np.zeros(p)
    if n <= 0:
        return float("nan"), w
    sy = float(np.sqrt(max(var_y, 0.0)))
    if not sy > CONSTANT_TOL * max(1.0, abs(y_mean)):
        return float(y_mean), w
    sx = np.sqrt(np.maximum(np.diag(cov_xx), 0.0))
    keep = sx > CONSTANT_TOL * np.maximum(1.0, np.abs(x_mean))
    if keep.any():
        sk = sx[keep]
        R = cov_xx[np.ix_(keep, keep)] / np.outer(sk, sk)
        np.fill_diagonal(R, 1.0)
        c = cov_xy[keep] / sk
        tau = reg_param * elastic_net_param
        mu = reg_param * (1.0 - elastic_net_param) / sy
        b = solve_standardized(R, c, tau, mu)
        w[keep] = b / sk
    intercept = float(y_mean - w @ x_mean)
    return intercept, w


def fit_from_rows(X: np.ndarray, y: np.ndarray, reg_param: float, elastic_net_param: float) -> tuple[float, np.ndarray]:
    """Fit on an in-memory block of rows (centered moments, for precision)."""
    n = len(y)
    if n == 0:
        return float("nan"), np.zeros(X.shape[1])
    xm = X.mean(axis=0)
    ym = float(y.mean())
    Xc = X - xm
    yc = y - ym
    return fit_from_moments(n, xm, ym, Xc.T @ Xc / n, Xc.T @ yc / n, float(yc @ yc / n), reg_param, elastic_net_param)
