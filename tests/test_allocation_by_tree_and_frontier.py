"""Hierarchical risk parity against its definition, the efficient frontier against random portfolios, and yearly refits."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.operators import portfolio as pf
from quarry.operators import solvers
from quarry.plans import portfolio


def plain_risk_parity(S):
    keep = [k for k in range(len(S)) if S[k, k] > 0]
    far = lambda i, j: np.sqrt(max(0, 1 - S[i, j] / np.sqrt(S[i, i] * S[j, j])) / 2)
    groups = [[k] for k in keep]
    while len(groups) > 1:
        _, a, b = min((min(far(i, j) for i in p for j in q), a, b) for a, p in enumerate(groups) for b, q in enumerate(groups) if a < b)
        p, q = sorted((groups[a], groups[b]), key=min)
        groups = [g for k, g in enumerate(groups) if k not in (a, b)] + [p + q]
    w = np.zeros(len(S))

    def variance(part):
        u = np.array([1 / S[k, k] for k in part])
        return (u / u.sum()) @ S[np.ix_(part, part)] @ (u / u.sum())

    def share(part, weight):
        if len(part) == 1:
            w[part[0]] = weight
            return
        left, right = part[:len(part) // 2], part[len(part) // 2:]
        v, u = variance(left), variance(right)
        share(left, weight * u / (u + v))
        share(right, weight * v / (u + v))

    share(groups[0], 1.0)
    return w


@pytest.mark.parametrize("seed", range(6))
def test_hierarchical_risk_parity(seed):
    rng = np.random.default_rng(seed)
    S = np.cov(rng.normal(size=(300, 4)) @ rng.normal(size=(4, 17)) + rng.normal(size=(300, 17)), rowvar=False)
    S[5] = S[:, 5] = 0
    assert np.allclose(solvers.hierarchical_risk_parity(S), plain_risk_parity(S))
    assert np.allclose(solvers.hierarchical_risk_parity(np.zeros((4, 4))), 0.25)


@pytest.mark.parametrize("seed,constant", [(0, False), (1, True), (2, False), (3, True)])
def test_frontier_is_feasible_and_not_beaten(seed, constant):
    rng = np.random.default_rng(seed)
    S, mu = np.cov(rng.normal(size=(400, 3)) @ rng.normal(size=(3, 12)) / 5 + rng.normal(size=(400, 12)) / 5, rowvar=False), rng.normal(0.05, 0.1, 12)
    if constant:
        S[2] = S[:, 2] = mu[2] = 0
    line = solvers.efficient_frontier(S, mu)
    risk = [np.sqrt(w @ S @ w) for _, w in line]
    assert len(line) == 20 and abs(line[-1][0] - mu.max()) < 1e-12 and all(b >= a - 1e-9 for a, b in zip(risk, risk[1:]))
    assert abs(line[0][1] @ S @ line[0][1] - (w := solvers.min_variance(S)) @ S @ w) < 1e-9
    tries = np.vstack([rng.dirichlet(np.full(12, a), 20_000) for a in (0.1, 0.5)] + [rng.dirichlet(np.maximum(w, 1e-3) * 200, 2000) for _, w in line])
    returns, risks = tries @ mu, np.sqrt(np.einsum("ij,jk,ik->i", tries, S, tries))
    for (target, w), own in zip(line, risk):
        assert w.min() > -1e-9 and abs(w.sum() - 1) < 1e-9 and w @ mu > target - 1e-7
        assert own <= risks[returns >= target].min(initial=np.inf) + 1e-6


@pytest.mark.parametrize("days,copies", [(900, False), (60, False), (900, True)])
def test_frontier_of_many_assets_takes_few_steps(monkeypatch, days, copies):
    rng = np.random.default_rng(5)
    returns = rng.normal(0, 0.02, (days, 3)) @ rng.normal(size=(3, 150)) / 2 + rng.normal(0.0005, 0.02, (days, 150))
    if copies:
        returns[:, 75:] = returns[:, :75]
    S, mu = np.cov(returns, rowvar=False) * 252, returns.mean(axis=0) * 252
    steps = []
    for name in ("solve", "lstsq"):
        plain = getattr(np.linalg, name)
        monkeypatch.setattr(np.linalg, name, lambda *a, plain=plain, **k: steps.append(1) or plain(*a, **k))
    line = solvers.efficient_frontier(S, mu)
    assert len(steps) < 10 * 150
    for target, w in line:
        assert w.min() > -1e-9 and abs(w.sum() - 1) < 1e-9 and w @ mu > target - 1e-7
        # no move towards another asset and back to this mean lowers the risk: the multipliers of the optimum
        held = w > 1e-9
        slope = S @ w
        price = np.linalg.lstsq(np.stack([np.ones(held.sum()), mu[held]], 1), slope[held], rcond=None)[0]
        if held.sum() > 2:
            assert np.all(slope - price[0] - price[1] * mu > -1e-6)


def test_frontier_job(spark, base):
    rows = portfolio.efficient_frontier(spark, base).toPandas()
    assert sorted(set(rows["point"])) == list(range(1, 21))
    assert np.allclose(rows.groupby("point")["weight"].sum(), 1)
    tree = portfolio.hierarchical_risk_parity(spark, base).toPandas()
    assert abs(tree["weight"].sum() - 1) < 1e-9 and set(tree["asset"]) == set(rows["asset"])


def test_yearly_refits(spark, base, tmp_path):
    ins = portfolio.Inputs(spark, base)
    result = portfolio.walk_forward_backtest(spark, base, str(tmp_path)).toPandas()
    written = spark.read.parquet(f"{tmp_path}/weights")
    assert len(result) == len(result.groupby(["test_year", "strategy"])) and set(result["strategy"]) == set(portfolio.STRATEGIES)
    # one year by the single-window rules
    ins.__dict__["windows"] = pf.split_windows(ins.returns, {"analysis": ("2018-01-01", "2019-12-31"), "backtest": ("2020-01-01", "2020-12-31")}).checkpoint()
    want = ins.strategy_weights(portfolio.STRATEGIES)
    both = want.join(written.filter("test_year = 2020").withColumnRenamed("weight", "found"), ["strategy", "asset"], "full").toPandas()
    assert np.allclose(both["weight"], both["found"], atol=1e-6)
    totals = pf.portfolio_returns(ins.backtest, want).groupBy("strategy").agg(F.product(F.col("port_ret") + 1).alias("growth"))
    found = dict(result[result["test_year"] == 2020][["strategy", "total_return"]].itertuples(index=False))
    assert all(abs(r.growth - 1 - found[r.strategy]) < 1e-6 for r in totals.collect())
    # other prices within a test year change its result but not its weights
    changed = ins.returns.withColumn("ret", F.when(F.year("trade_date") == 2022, F.col("ret") / 2).otherwise(F.col("ret")))
    caps = spark.read.parquet(f"{base}/asset_caps.parquet")
    again = pf.walk_forward(pf.yearly_windows(changed, 2022, 2022), ins.rf, caps)
    assert again.join(written.withColumnRenamed("weight", "old"), ["test_year", "strategy", "asset"]).filter("abs(weight - old) > 1e-12").isEmpty()
