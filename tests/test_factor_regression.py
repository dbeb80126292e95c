"""Factor regression against a direct NumPy OLS with Newey-West errors (5 lags, Bartlett)."""

import math

import numpy as np
import pytest

from quarry.plans import portfolio


def test_matches_numpy_newey_west(spark, base):
    ins = portfolio.Inputs(spark, base)
    port = {r.trade_date: r.port_ret for r in ins.daily(("equal",)).collect()}
    fac = {r.trade_date: r for r in spark.read.parquet(f"{base}/factor_days.parquet").collect()}
    days = sorted(d for d in port if d in fac)
    y = np.array([port[d] - fac[d].rf / 100 for d in days])
    X = np.array([[1.0, fac[d].mkt_rf / 100, fac[d].smb / 100, fac[d].hml / 100] for d in days])
    beta = np.linalg.solve(X.T @ X, X.T @ y)
    u = y - X @ beta
    g = X * u[:, None]
    S = g.T @ g
    for lag in range(1, 6):
        m = g[lag:].T @ g[:-lag]
        S += (1 - lag / 6) * (m + m.T)
    inv = np.linalg.inv(X.T @ X)
    se = np.sqrt(np.diag(inv @ S @ inv))
    r2 = 1 - (u @ u) / ((y - y.mean()) @ (y - y.mean()))
    got = {r.term: r for r in portfolio.factor_regression(spark, base).collect()}
    for i, term in enumerate(["const", "mkt_rf", "smb", "hml"]):
        t = beta[i] / se[i]
        assert got[term].coef == pytest.approx(beta[i], rel=1e-6, abs=1e-12)
        assert got[term].std_err == pytest.approx(se[i], rel=1e-6)
        assert got[term].t_stat == pytest.approx(t, rel=1e-6)
        assert got[term].p_value == pytest.approx(math.erfc(abs(t) / math.sqrt(2)), rel=1e-6, abs=1e-12)
        assert got[term].r_squared == pytest.approx(r2, rel=1e-6)
