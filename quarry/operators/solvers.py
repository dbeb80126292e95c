"""Small dense solvers for assets x assets problems (NumPy only).

Spark does all the row-scale work (returns, moments). These functions get a covariance
matrix whose size is set by the universe, not by the row count, and they run inside
``applyInPandas``, one universe per group.
"""

from __future__ import annotations

import numpy as np


def _solved(kkt: np.ndarray, rhs: np.ndarray) -> np.ndarray | None:
    """The solution of a linear system, or None if it is singular or close to it."""
    try:
        sol = np.linalg.solve(kkt, rhs)
    except np.linalg.LinAlgError:
        return None
    return sol if np.abs(sol).max() < 1e8 and np.abs(kkt @ sol - rhs).max() < 1e-10 else None


def qp_on_hyperplane(Q: np.ndarray, a: np.ndarray, linear: np.ndarray | None = None) -> np.ndarray:
    """Minimise ``x'Qx - linear'x`` subject to ``a'x = 1`` and ``x >= 0`` (Q positive semi-definite).

    Needs some ``a_i > 0``.
    """
    pos = np.where(a > 0)[0]
    if len(pos) == 0:
        raise ValueError("no coordinate with a positive constraint coefficient")
    k = pos[np.argmin(np.diag(Q)[pos] / a[pos] ** 2)]
    start = np.zeros(len(a))
    start[k] = 1.0 / a[k]
    return qp_from(start, Q, a[None], linear)


def qp_from(start: np.ndarray, Q: np.ndarray, A: np.ndarray, linear: np.ndarray | None = None) -> np.ndarray:
    """Minimise ``x'Qx - linear'x`` over all ``x >= 0`` with the same ``Ax`` as ``start``, which is such a point.

    Primal active-set method: each step solves the KKT system on the free coordinates and
    either moves to that solution or stops at the first coordinate that would turn
    negative. Coordinates with a negative multiplier are released, at most as many at once as are free,
    so few steps are needed however many end up free.
    """
    m, n = A.shape
    half = np.zeros(n) if linear is None else linear / 2
    x, b = start.copy(), A @ start
    free = x > 0
    scale = max(float(np.max(np.abs(Q))), 1e-300)
    released = np.zeros(0, int)  # by growing multiplier
    for _ in range(1000 + 20 * n):
        f = np.where(free)[0]
        kkt = np.zeros((len(f) + m, len(f) + m))
        kkt[: len(f), : len(f)] = Q[np.ix_(f, f)] / scale
        kkt[: len(f), len(f):] = -A[:, f].T
        kkt[len(f):, : len(f)] = A[:, f]
        rhs = np.concatenate([half[f] / scale, b])
        sol = _solved(kkt, rhs)
        if sol is None:
            still = released[free[released] & (x[released] == 0)]
            if len(still) > 1:  # they depend on one another: release the first alone
                free[still[1:]] = False
                continue
            sol = np.linalg.lstsq(kkt, rhs, rcond=None)[0]
        xf, nu = sol[: len(f)], sol[len(f):] * scale
        if np.all(xf >= -1e-14):
            x = np.zeros(n)
            x[f] = np.maximum(xf, 0.0)
            mult = Q @ x - half - nu @ A
            mult[f] = 0.0
            released = np.argsort(mult, kind="stable")[: len(f)]
            released = released[mult[released] < -1e-12 * scale]
            if not len(released):
                return x
            free[released] = True
        else:
            p = np.zeros(n)
            p[f] = xf - x[f]
            falling = f[p[f] < 0]
            ratios = -x[falling] / p[falling]
            alpha = max(float(ratios.min()), 0.0)
            blocking = falling[ratios <= alpha]
            x = x + alpha * p
            x[blocking] = 0.0
            free[blocking] = False
    raise RuntimeError("the active set does not settle")


def min_variance(S: np.ndarray) -> np.ndarray:
    w = qp_on_hyperplane(S, np.ones(len(S)))
    return w / w.sum()


def _project_simplex(v: np.ndarray) -> np.ndarray:
    u = np.sort(v)[::-1]
    css = np.cumsum(u)
    rho = np.nonzero(u * np.arange(1, len(v) + 1) > (css - 1))[0][-1]
    theta = (css[rho] - 1) / (rho + 1.0)
    return np.maximum(v - theta, 0.0)


def sharpe(w: np.ndarray, mu: np.ndarray, S: np.ndarray) -> float:
    var = float(w @ S @ w)
    return float(w @ mu) / np.sqrt(var) if var > 0 else -np.inf


def max_sharpe(mu: np.ndarray, S: np.ndarray) -> np.ndarray:
    """Long-only, fully invested weights with the largest ``w'mu / sqrt(w'Sw)``.

    With some positive mean this is the convex problem ``min y'Sy, mu'y = 1, y >= 0`` with
    ``w = y / sum(y)``. Otherwise every portfolio has a negative ratio, and projected gradient
    ascent on the ratio itself is used.
    """
    n = len(mu)
    if np.any(mu > 0):
        y = qp_on_hyperplane(S, mu)
        if y.sum() > 0:
            return y / y.sum()
    w = np.full(n, 1.0 / n)
    step = 0.1
    best = sharpe(w, mu, S)
    for _ in range(20000):
        var = float(w @ S @ w)
        if var <= 0:
            break
        sd = np.sqrt(var)
        grad = mu / sd - (w @ mu) * (S @ w) / sd**3
        cand = _project_simplex(w + step * grad)
        val = sharpe(cand, mu, S)
        if val > best + 1e-15:
            w, best = cand, val
            step *= 1.2
        else:
            step *= 0.5
            if step < 1e-14:
                break
    return w


def risk_parity(S: np.ndarray) -> np.ndarray:
    """Weights whose risk contributions ``w_i (Sw)_i / sqrt(w'Sw)`` are all equal.

    Assets with zero variance get 0. For the rest, Newton's method minimises the convex
    function ``y'Sy / 2 - sum(log y) / m``, whose minimiser has ``y_i (Sy)_i = 1/m``, then
    ``w = y / sum(y)``.
    """
    n = len(S)
    keep = np.where(np.diag(S) > 0)[0]
    w = np.zeros(n)
    if len(keep) == 0:
        return np.full(n, 1.0 / n)
    s = S[np.ix_(keep, keep)]
    m = len(keep)
    y = 1.0 / np.sqrt(np.diag(s)) / m
    for _ in range(200):
        sy = s @ y
        grad = sy - 1.0 / (m * y)
        hess = s + np.diag(1.0 / (m * y * y))
        step = np.linalg.solve(hess, grad)
        t = 1.0
        obj = 0.5 * y @ sy - np.log(y).sum() / m
        while True:
            cand = y - t * step
            if np.all(cand > 0):
                cobj = 0.5 * cand @ s @ cand - np.log(cand).sum() / m
                if cobj <= obj - 1e-4 * t * (grad @ step) or t < 1e-12:
                    break
            t *= 0.5
        y = cand
        if np.max(np.abs(grad * y)) < 1e-15:
            break
    w[keep] = y / y.sum()
    return w


def eigen_weights(S: np.ndarray) -> np.ndarray:
    """Leading eigenvector, signed so its largest-magnitude entry is positive, clipped, normalised."""
    n = len(S)
    vals, vecs = np.linalg.eigh(S)
    v = vecs[:, int(np.argmax(vals))]
    if v[int(np.argmax(np.abs(v)))] < 0:
        v = -v
    v = np.maximum(v, 0.0)
    return v / v.sum() if v.sum() > 0 else np.full(n, 1.0 / n)


def hierarchical_risk_parity(S: np.ndarray) -> np.ndarray:
    """Risk shared out down a tree of assets that single linkage joins by correlation.

    Assets without variance get 0. The tree only sets an order, in which the part with the first asset comes
    first; the order is then halved again and again, and each half gets weight in inverse proportion to
    the variance of its inverse-variance portfolio.
    """
    n = len(S)
    keep = np.where(np.diag(S) > 0)[0]
    if len(keep) == 0:
        return np.full(n, 1.0 / n)
    s = S[np.ix_(keep, keep)]
    sd = np.sqrt(np.diag(s))
    distance = np.sqrt((1 - np.clip(s / np.outer(sd, sd), -1, 1)) / 2)
    a, b = np.triu_indices(len(keep), 1)
    group = {k: [k] for k in range(len(keep))}
    for pair in np.lexsort((b, a, distance[a, b])):
        one, other = group[a[pair]], group[b[pair]]
        if one is not other:
            joined = one + other if min(one) < min(other) else other + one
            group |= dict.fromkeys(joined, joined)
            if len(joined) == len(keep):
                break
    w = np.zeros(n)

    def variance(part: list[int]) -> float:
        u = 1 / np.diag(s)[part]
        u = u / u.sum()
        return float(u @ s[np.ix_(part, part)] @ u)

    parts = [(group[0], 1.0)]
    while parts:
        part, share = parts.pop()
        if len(part) == 1:
            w[keep[part[0]]] = share
            continue
        left, right = part[:len(part) // 2], part[len(part) // 2:]
        risk = variance(left), variance(right)
        first = 0.5 if sum(risk) == 0 else risk[1] / sum(risk)
        parts += [(left, share * first), (right, share * (1 - first))]
    return w


def efficient_frontier(S: np.ndarray, mu: np.ndarray, points: int = 20) -> list[tuple[float, np.ndarray]]:
    """Mean returns from that of the least variance to the greatest, and the least risky long-only weights
    that reach each.

    The search for a point starts from the one before it, mixed with the greatest return so that it has the new mean.
    """
    n, ones = len(mu), np.ones(len(mu))
    size, scale = max(float(np.abs(mu).max()), 1e-12), max(float(np.abs(S).max()), 1e-12)
    # fewer days than assets leave mixes without any risk; a trace of it keeps every search bounded
    S = S + 1e-12 * scale * np.eye(n)
    # of several portfolios with the least variance, the one with the highest mean
    least = qp_on_hyperplane(S, ones, 1e-9 * scale / size * mu)
    least = least / least.sum()
    low, high = float(least @ mu), float(mu.max())
    best = np.flatnonzero(mu >= high - 1e-12 * abs(high))
    top = np.zeros(n)
    top[best] = min_variance(S[np.ix_(best, best)])
    found = [(low, least)]
    for target in np.linspace(low, high, points)[1:-1]:
        w = found[-1][1]
        gap = high - w @ mu
        if gap > 1e-12 * size:
            share = min(max((target - w @ mu) / gap, 0.0), 1.0)
            w = qp_from(w + share * (top - w), S, np.stack([ones, mu / size]))
        found.append((float(target), w))
    return [*found, (high, top)]
