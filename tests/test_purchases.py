import pytest

from quarry.plans import purchases as p

def test_expression_filter_unknown_column_raises(spark, base):
    with pytest.raises(Exception):
        p.purchase_expression_filter(spark, base, "no_such_column = 1")


def test_approx_quantiles_within_rank_error(spark, base):
    import duckdb
    out = p.approx_purchase_quantiles(spark, base).toPandas()
    con = duckdb.connect()
    vals = con.execute(
        f"select state, purchase from (select distinct purchase_id, state, purchase from '{base}/purchases.parquet') where purchase is not null"
    ).df()
    for _, r in out.iterrows():
        g = vals[vals.state.isna()] if r.state is None else vals[vals.state == r.state]
        n = len(g)
        assert r.n_values == n
        for q, x in ((0.5, r.p50), (0.99, r.p99)):
            lo, hi = (g.purchase < x).sum(), (g.purchase <= x).sum()
            assert lo - 0.01 * n <= q * n <= hi + 0.01 * n
