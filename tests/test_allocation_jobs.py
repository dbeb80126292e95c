"""Allocation jobs end to end: the minimum-variance and risk-parity laws on the job's own
covariance."""

import numpy as np

from quarry.plans import portfolio


def _cov(spark, base):
    rows = portfolio.return_moments(spark, base).collect()
    names = sorted({r.asset_i for r in rows})
    idx = {a: i for i, a in enumerate(names)}
    S = np.zeros((len(names), len(names)))
    for r in rows:
        S[idx[r.asset_i], idx[r.asset_j]] = r.covariance
    return names, S


def test_min_variance_and_risk_parity_laws(spark, base):
    names, S = _cov(spark, base)
    w = {r.asset: r.weight for r in portfolio.min_variance_weights(spark, base).collect()}
    x = np.array([w[a] for a in names])
    assert abs(x.sum() - 1) < 1e-9 and (x >= -1e-12).all()
    g, v = S @ x, x @ S @ x
    m = 1e-4 * S.diagonal().max()
    for i in range(len(names)):
        assert (abs(g[i] - v) <= m) if x[i] > 1e-6 else (g[i] >= v - m)
    rp = {r.asset: r.weight for r in portfolio.risk_parity_weights(spark, base).collect()}
    y = np.array([rp[a] for a in names])
    keep = S.diagonal() > 0
    Sk, yk = S[np.ix_(keep, keep)], y[keep]
    sd = np.sqrt(yk @ Sk @ yk)
    c = yk * (Sk @ yk) / sd
    assert np.allclose(c, sd / keep.sum(), rtol=1e-4)
    assert abs(y.sum() - 1) < 1e-9 and np.all(y[~keep] == 0)


def test_max_sharpe_not_beaten(spark, base):
    from pyspark.sql import functions as F

    from quarry.operators import portfolio as pf

    ins = portfolio.Inputs(spark, base)
    excess = ins.analysis.join(ins.rf, "trade_date").withColumn("ret", F.col("ret") - F.col("rf_daily")).drop("rf_daily")
    rows = pf.moments(excess).collect()
    names = sorted({r.asset_i for r in rows})
    idx = {a: i for i, a in enumerate(names)}
    S = np.zeros((len(names), len(names)))
    mu = np.zeros(len(names))
    for r in rows:
        S[idx[r.asset_i], idx[r.asset_j]] = r.covariance
        mu[idx[r.asset_i]] = r.mean_i
    w = {r.asset: r.weight for r in portfolio.max_sharpe_weights(spark, base).collect()}
    x = np.array([w[a] for a in names])

    def sharpe(v):
        var = v @ S @ v
        return v @ mu / np.sqrt(var) if var > 0 else -np.inf

    best = sharpe(x)
    rng = np.random.default_rng(7)
    for _ in range(5000):
        c = rng.dirichlet(np.ones(len(names)) * rng.choice([0.05, 0.5, 2.0]))
        assert sharpe(c) <= best + 1e-4 * abs(best)
