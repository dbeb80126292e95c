"""Optimality laws of the allocation solvers, checked on random and degenerate matrices."""

import numpy as np
import pytest

from quarry.operators import solvers


def _cov(n, seed):
    rng = np.random.default_rng(seed)
    a = rng.normal(size=(3 * n, n))
    return a.T @ a / (3 * n)


@pytest.mark.parametrize("n,seed", [(2, 0), (5, 1), (12, 2), (30, 3)])
def test_min_variance_kkt(n, seed):
    S = _cov(n, seed)
    w = solvers.min_variance(S)
    g, v = S @ w, w @ S @ w
    m = 1e-4 * S.diagonal().max()
    assert abs(w.sum() - 1) < 1e-9 and (w >= 0).all()
    assert all(abs(g[i] - v) <= m for i in range(n) if w[i] > 1e-6)
    assert all(g[i] >= v - m for i in range(n) if w[i] <= 1e-6)


def test_min_variance_zero_variance_asset_takes_all():
    S = _cov(4, 7)
    S[2, :] = 0
    S[:, 2] = 0
    w = solvers.min_variance(S)
    assert w[2] == pytest.approx(1.0)


@pytest.mark.parametrize("n,seed", [(3, 4), (8, 5), (15, 6)])
def test_max_sharpe_not_beaten_by_random_portfolios(n, seed):
    S = _cov(n, seed) * 0.01
    mu = np.random.default_rng(seed).normal(0.01, 0.05, size=n)
    w = solvers.max_sharpe(mu, S)
    best = solvers.sharpe(w, mu, S)
    rng = np.random.default_rng(99)
    for _ in range(3000):
        c = rng.dirichlet(np.ones(n) * rng.choice([0.1, 1.0]))
        assert solvers.sharpe(c, mu, S) <= best + 1e-4 * abs(best)


@pytest.mark.parametrize("n,seed", [(3, 8), (10, 9), (25, 10)])
def test_risk_parity_equal_contributions(n, seed):
    S = _cov(n, seed)
    w = solvers.risk_parity(S)
    sd = np.sqrt(w @ S @ w)
    c = w * (S @ w) / sd
    assert np.allclose(c, sd / n, rtol=1e-4)
    assert abs(w.sum() - 1) < 1e-9


def test_risk_parity_drops_zero_variance():
    S = _cov(4, 11)
    S[0, :] = 0
    S[:, 0] = 0
    w = solvers.risk_parity(S)
    assert w[0] == 0 and abs(w.sum() - 1) < 1e-9


def test_eigen_weights_sign_and_sum():
    S = _cov(6, 12)
    w = solvers.eigen_weights(S)
    assert abs(w.sum() - 1) < 1e-12 and (w >= 0).all()
