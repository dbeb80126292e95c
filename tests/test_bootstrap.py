"""Bootstrap Sharpe interval laws against the full-sample Sharpe of the same excess returns."""

import math

from quarry.plans import portfolio


def test_bootstrap_interval_laws(spark, base):
    ins = portfolio.Inputs(spark, base)
    e = [r.e for r in portfolio._excess_equal(ins).collect()]
    n = len(e)
    mean = sum(e) / n
    sd = math.sqrt(sum((x - mean) ** 2 for x in e) / (n - 1))
    full = mean / sd * math.sqrt(252)
    r = portfolio.bootstrap_sharpe(spark, base).first()
    assert r.n_used == 2000
    assert abs(r.mean_sharpe - full) <= 0.1
    assert r.p2_5 <= full <= r.p97_5
    width = 3.92 * math.sqrt(252 / n)
    assert abs((r.p97_5 - r.p2_5) - width) <= 0.2 * width
