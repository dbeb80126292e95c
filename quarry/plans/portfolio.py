"""Portfolio construction and backtesting over daily closing prices.

Returns come from ``daily_prices``. Seven allocation rules are fitted on the analysis window
(2015-2021) and scored on the backtest window (2022-2024). The risk-free rate comes from
``factor_days``. Returns and moments are computed on Spark, and only the assets x assets
solves run in Python, one universe per ``applyInPandas`` group.
"""

from __future__ import annotations

import math
from functools import cached_property

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.operators import portfolio as pf
from quarry.operators import solvers
from quarry.session import checkpoint_root, scratch_path
from quarry.sources.writers import write_tables
from quarry.tables import load

WINDOWS = {"analysis": ("2015-01-01", "2021-12-31"), "backtest": ("2022-01-01", "2024-12-31")}
STRATEGIES = ["equal", "min_variance", "max_sharpe", "risk_parity", "market_cap", "eigen", "momentum"]
SCENARIOS = [("shock", "shock", -0.10), ("scale_1.3", "scale", 1.3), ("scale_1.0", "scale", 1.0)]


class Inputs:
    """The shared inputs of one portfolio job, each computed at most once.

    Returns, windows and the aligned risk-free rate are checkpointed to the shared checkpoint
    folder, so the seven allocation rules and the scoring read one materialised copy instead
    of recomputing the price lineage.
    """

    def __init__(self, spark: SparkSession, base: str):
        self.spark, self.base = spark, base
        checkpoint_root(spark)

    @cached_property
    def returns(self) -> DataFrame:
        return pf.asset_returns(load(self.spark, self.base, "daily_prices")).checkpoint()

    @cached_property
    def windows(self) -> DataFrame:
        return pf.split_windows(self.returns, WINDOWS).checkpoint()

    @property
    def analysis(self) -> DataFrame:
        return self.windows.filter(F.col("window") == "analysis")

    @property
    def backtest(self) -> DataFrame:
        return self.windows.filter(F.col("window") == "backtest")

    @cached_property
    def rf(self) -> DataFrame:
        rates = load(self.spark, self.base, "factor_days").select("trade_date", (F.col("rf") / 100).alias("rf_daily"))
        return pf.align_rates(self.returns, rates, "rf_daily").checkpoint()

    @cached_property
    def moments(self) -> DataFrame:
        return pf.moments(self.analysis).checkpoint()

    @property
    def kept(self) -> DataFrame:
        return self.analysis.select("asset").distinct()

    def weights(self, name: str) -> DataFrame:
        if name == "equal":
            return pf.equal_weights(self.kept)
        if name == "min_variance":
            return pf.solve_weights(self.moments, lambda S, mu: solvers.min_variance(S))
        if name == "max_sharpe":
            excess = self.analysis.join(self.rf, "trade_date").withColumn("ret", F.col("ret") - F.col("rf_daily"))
            return pf.solve_weights(pf.moments(excess.drop("rf_daily")), lambda S, mu: solvers.max_sharpe(mu, S))
        if name == "risk_parity":
            return pf.solve_weights(self.moments, lambda S, mu: solvers.risk_parity(S))
        if name == "eigen":
            return pf.solve_weights(self.moments, lambda S, mu: solvers.eigen_weights(S))
        if name == "market_cap":
            return pf.market_cap_weights(self.kept, load(self.spark, self.base, "asset_caps"))
        if name == "momentum":
            return pf.momentum_weights(self.analysis)
        raise ValueError(f"unknown strategy {name!r}")

    def strategy_weights(self, names) -> DataFrame:
        out = None
        for n in names:
            w = self.weights(n).select(F.lit(n).alias("strategy"), "asset", "weight")
            out = w if out is None else out.unionByName(w)
        return out.checkpoint()

    def daily(self, names=("equal", "momentum", "market_cap")) -> DataFrame:
        return pf.portfolio_returns(self.backtest, self.strategy_weights(names)).select(
            "strategy", "trade_date", "port_ret", "cum_return"
        )


def asset_returns(spark: SparkSession, base: str) -> DataFrame:
    return pf.asset_returns(load(spark, base, "daily_prices"))


ASSET_RETURNS_SQL = """
with px as (select distinct on (asset, trade_date) asset, trade_date, close from daily_prices),
     panel as (select distinct trade_date from px where close is not null),
     firsts as (select asset, min(trade_date) as d0 from px where close is not null group by asset),
     grid as (select f.asset, p.trade_date from firsts f join panel p on p.trade_date >= f.d0),
     g as (select grid.asset, grid.trade_date, px.close from grid left join px using (asset, trade_date)),
     f as (select asset, trade_date, last_value(close ignore nulls) over (partition by asset order by trade_date
             rows between unbounded preceding and current row) as fc from g)
select asset, trade_date, fc / lag(fc) over (partition by asset order by trade_date) - 1 as ret from f
qualify ret is not null
"""


def backtest_windows(spark: SparkSession, base: str) -> DataFrame:
    return Inputs(spark, base).windows


BACKTEST_WINDOWS_SQL = f"""
with r as ({ASSET_RETURNS_SQL}),
w as (select case when trade_date between date '2015-01-01' and date '2021-12-31' then 'analysis'
                  when trade_date between date '2022-01-01' and date '2024-12-31' then 'backtest' end as "window", *
      from r),
w2 as (select * from w where "window" is not null),
nd as (select "window", count(distinct trade_date) as n from w2 group by "window"),
ok as (select asset from (select "window", asset, count(distinct trade_date) as n from w2 group by "window", asset) a
       join nd using ("window", n) group by asset having count(*) = 2)
select "window", asset, trade_date, ret from w2 where asset in (select asset from ok)
"""


def aligned_risk_free_rate(spark: SparkSession, base: str) -> DataFrame:
    return Inputs(spark, base).rf


ALIGNED_RISK_FREE_RATE_SQL = f"""
with r as ({ASSET_RETURNS_SQL}),
t as (select distinct trade_date from r),
j as (select t.trade_date, f.rf / 100 as rate from t left join factor_days f using (trade_date))
select trade_date, coalesce(
  last_value(rate ignore nulls) over (order by trade_date rows between unbounded preceding and current row),
  first_value(rate ignore nulls) over (order by trade_date rows between current row and unbounded following), 0.0) as rf_daily
from j
"""


def return_moments(spark: SparkSession, base: str) -> DataFrame:
    return Inputs(spark, base).moments


RETURN_MOMENTS_SQL = f"""
with b as ({BACKTEST_WINDOWS_SQL}),
a as (select asset, trade_date, ret from b where "window" = 'analysis')
select x.asset as asset_i, y.asset as asset_j, covar_samp(x.ret, y.ret) * 252 as covariance, avg(x.ret) * 252 as mean_i
from a x join a y using (trade_date) group by x.asset, y.asset
"""


def equal_weights(spark: SparkSession, base: str) -> DataFrame:
    return Inputs(spark, base).weights("equal")


def min_variance_weights(spark: SparkSession, base: str) -> DataFrame:
    return Inputs(spark, base).weights("min_variance")


def max_sharpe_weights(spark: SparkSession, base: str) -> DataFrame:
    return Inputs(spark, base).weights("max_sharpe")


def risk_parity_weights(spark: SparkSession, base: str) -> DataFrame:
    return Inputs(spark, base).weights("risk_parity")


def eigen_weights(spark: SparkSession, base: str) -> DataFrame:
    return Inputs(spark, base).weights("eigen")


def market_cap_weights(spark: SparkSession, base: str) -> DataFrame:
    return Inputs(spark, base).weights("market_cap")


def momentum_weights(spark: SparkSession, base: str) -> DataFrame:
    return Inputs(spark, base).weights("momentum")


def hierarchical_risk_parity(spark: SparkSession, base: str) -> DataFrame:
    """Weights that share out risk down a tree of correlated assets."""
    return pf.solve_weights(Inputs(spark, base).moments, lambda S, mu: solvers.hierarchical_risk_parity(S))


def efficient_frontier(spark: SparkSession, base: str) -> DataFrame:
    """The least volatility for each of 20 returns between the safest portfolio's and the greatest, and who reaches it."""
    return pf.efficient_frontier(Inputs(spark, base).moments)


def walk_forward_backtest(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Total return of the seven rules in every year from 2017, each fitted on the two years before.

    Writes every year's weights to ``out_dir``, by default a new folder under the checkpoint root.
    """
    ins = Inputs(spark, base)
    windows = pf.yearly_windows(ins.returns, 2017, 2024).checkpoint()
    out_dir = out_dir or scratch_path(spark, "walk-forward")
    write_tables({"weights": pf.walk_forward(windows, ins.rf, load(spark, base, "asset_caps"))}, out_dir)
    weights = spark.read.parquet(f"{out_dir}/weights")
    daily = windows.filter("not analysis").join(weights, ["test_year", "asset"]).groupBy("test_year", "strategy", "trade_date").agg(
        F.sum(F.col("weight") * F.col("ret")).alias("port_ret"), F.count("*").alias("n_assets"))
    return daily.groupBy("test_year", "strategy").agg(
        F.max("n_assets").alias("n_assets"), (F.product(F.lit(1.0) + F.col("port_ret")) - 1).alias("total_return"))


def portfolio_daily_returns(spark: SparkSession, base: str) -> DataFrame:
    return Inputs(spark, base).daily()


def asset_max_drawdown(spark: SparkSession, base: str) -> DataFrame:
    return pf.max_drawdown(asset_returns(spark, base), "asset", "ret")


ASSET_MAX_DRAWDOWN_SQL = f"""
with r as ({ASSET_RETURNS_SQL}),
c as (select asset, trade_date, product(1 + ret) over (partition by asset order by trade_date
        rows between unbounded preceding and current row) as cum from r),
k as (select *, max(cum) over (partition by asset order by trade_date
        rows between unbounded preceding and current row) as pk from c)
select asset, min(cum / pk - 1) as max_drawdown from k group by asset
"""


def strategy_performance(spark: SparkSession, base: str) -> DataFrame:
    ins = Inputs(spark, base)
    return pf.performance(ins.daily(), ins.rf)


def _equal_series(ins: Inputs) -> DataFrame:
    return ins.daily(("equal",))


def stress_test(spark: SparkSession, base: str) -> DataFrame:
    """Backtest total return of the equal-weight portfolio under a first-day shock and scaled returns."""
    r = _equal_series(Inputs(spark, base))
    first = r.select(F.min("trade_date")).scalar()
    aggs = []
    for name, kind, k in SCENARIOS:
        adj = F.col("port_ret") + F.when(F.col("trade_date") == first, F.lit(k)).otherwise(F.lit(0.0)) if kind == "shock" \
            else F.col("port_ret") * F.lit(k)
        aggs.append((F.product(F.lit(1.0) + adj) - 1).alias(name))
    one = r.agg(*aggs)
    rows = [F.struct(F.lit(n).alias("scenario"), F.col(f"`{n}`").alias("total_return")) for n, _, _ in SCENARIOS]
    return one.select(F.explode(F.array(*rows)).alias("s")).select("s.*")


def _excess_equal(ins: Inputs) -> DataFrame:
    return _equal_series(ins).join(ins.rf, "trade_date", "left").select(
        "trade_date", (F.col("port_ret") - F.coalesce(F.col("rf_daily"), F.lit(0.0))).alias("e")
    )


def bootstrap_sharpe(spark: SparkSession, base: str, n_samples: int = 2000, seed: int = 42) -> DataFrame:
    """Sharpe ratios of ``n_samples`` resamples (with replacement) of the backtest days.

    Draw ``j`` of sample ``s`` takes day ``pmod(xxhash64(seed, s, j), n)``, which does not
    depend on partitioning. The days table has one row per backtest day and is broadcast.
    """
    e = _excess_equal(Inputs(spark, base)).checkpoint()
    # One row per backtest day: the unkeyed window is bounded by the calendar.
    days = e.withColumn("k", F.row_number().over(Window.orderBy("trade_date")) - 1).select("k", "e")
    n = e.select(F.count(F.lit(1))).scalar()
    draws = spark.range(n_samples).withColumnRenamed("id", "sample").select(
        "sample", F.explode(F.sequence(F.lit(0), n - 1)).alias("j")
    ).withColumn("k", F.pmod(F.xxhash64(F.lit(seed), F.col("sample"), F.col("j")), n))
    stats = draws.join(F.broadcast(days), "k").groupBy("sample").agg(F.avg("e").alias("m"), F.stddev_samp("e").alias("sd"))
    sharpe = stats.filter(F.col("sd") > 0).select((F.col("m") / F.col("sd") * math.sqrt(pf.YEAR)).alias("sr"))
    return sharpe.agg(
        F.count(F.lit(1)).alias("n_used"),
        F.avg("sr").alias("mean_sharpe"),
        F.percentile("sr", 0.025).alias("p2_5"),
        F.percentile("sr", 0.975).alias("p97_5"),
    )


def factor_regression(spark: SparkSession, base: str, lags: int = 5) -> DataFrame:
    """OLS of the equal portfolio's excess return on three factors with Newey-West errors.

    ``X'X``, ``X'y`` and the lagged score sums are aggregates on Spark. Only the 4 x 4
    algebra runs on the driver.
    """
    port = _equal_series(Inputs(spark, base)).select("trade_date", "port_ret")
    fac = load(spark, base, "factor_days")
    d = port.join(fac, "trade_date").select(
        "trade_date",
        (F.col("port_ret") - F.col("rf") / 100).alias("y"),
        F.lit(1.0).alias("x0"), (F.col("mkt_rf") / 100).alias("x1"), (F.col("smb") / 100).alias("x2"), (F.col("hml") / 100).alias("x3"),
    )
    xs = ["x0", "x1", "x2", "x3"]
    first = d.agg(
        *[F.sum(F.col(a) * F.col(b)).alias(f"xx_{a}_{b}") for a in xs for b in xs],
        *[F.sum(F.col(a) * F.col("y")).alias(f"xy_{a}") for a in xs],
        F.sum("y").alias("sy"), F.sum(F.col("y") * F.col("y")).alias("syy"), F.count(F.lit(1)).alias("n"),
    ).first()
    XtX = np.array([[first[f"xx_{a}_{b}"] for b in xs] for a in xs])
    Xty = np.array([first[f"xy_{a}"] for a in xs])
    beta = np.linalg.solve(XtX, Xty)
    n = first["n"]
    fitted = sum(F.lit(float(beta[i])) * F.col(x) for i, x in enumerate(xs))
    u = d.withColumn("u", F.col("y") - fitted)
    # One row per date: the unkeyed window is bounded by the calendar.
    u = u.withColumn("t", F.row_number().over(Window.orderBy("trade_date")))
    score = u.select("t", *[(F.col("u") * F.col(x)).alias(f"g{i}") for i, x in enumerate(xs)])
    lagged = score.select(
        F.explode(F.sequence(F.lit(0), F.lit(lags))).alias("lag"), *[F.col(c) for c in score.columns]
    ).withColumn("t", F.col("t") + F.col("lag"))
    other = score.select("t", *[F.col(f"g{i}").alias(f"h{i}") for i in range(4)])
    pairs = lagged.join(other, "t")
    sums = pairs.groupBy("lag").agg(*[F.sum(F.col(f"h{i}") * F.col(f"g{j}")).alias(f"m{i}{j}") for i in range(4) for j in range(4)])
    S = np.zeros((4, 4))
    for r in sums.collect():  # one row per lag: lags + 1 rows
        m = np.array([[r[f"m{i}{j}"] for j in range(4)] for i in range(4)])
        if r["lag"] == 0:
            S += m
        else:
            S += (1 - r["lag"] / (lags + 1)) * (m + m.T)
    inv = np.linalg.inv(XtX)
    cov = inv @ S @ inv
    ss_res = float(u.select(F.sum(F.col("u") * F.col("u"))).first()[0])
    ss_tot = first["syy"] - first["sy"] ** 2 / n
    r2 = 1 - ss_res / ss_tot if ss_tot else None
    rows = []
    for i, term in enumerate(["const", "mkt_rf", "smb", "hml"]):
        se = math.sqrt(cov[i, i]) if cov[i, i] > 0 else float("nan")
        t = beta[i] / se if se else float("nan")
        p = math.erfc(abs(t) / math.sqrt(2)) if not math.isnan(t) else float("nan")
        rows.append((term, float(beta[i]), float(se), float(t), float(p), None if r2 is None else float(r2)))
    return spark.createDataFrame(rows, "term string, coef double, std_err double, t_stat double, p_value double, r_squared double")


def best_strategy(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Rank the seven rules by backtest total return.

    Writes the weights of the best to ``out_dir``, by default a new folder under the checkpoint root.
    """
    ins = Inputs(spark, base)
    weights = ins.strategy_weights(STRATEGIES)
    port = pf.portfolio_returns(ins.backtest, weights)
    totals = port.groupBy("strategy").agg((F.product(F.lit(1.0) + F.col("port_ret")) - 1).alias("total_return"))
    # One row per strategy: the unkeyed window is bounded by the number of rules.
    ranked = totals.withColumn("rank", F.row_number().over(Window.orderBy(F.col("total_return").desc(), "strategy")).cast("int"))
    out = ranked.withColumn("best", F.col("rank") == 1)
    best = out.filter("best").select("strategy")
    chosen = weights.join(best, "strategy", "left_semi").orderBy(F.col("weight").desc())
    write_tables({"best_weights": chosen}, out_dir or scratch_path(spark, "best-strategy"))
    return out


def portfolio_strategy_backtest(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """All seven rules with their backtest performance and rank, best first.

    It also writes the weights, the factor regression, the bootstrap and the stress test as tables of one
    report folder: ``out_dir``, by default a new one under the checkpoint root.
    """
    ins = Inputs(spark, base)
    weights = ins.strategy_weights(STRATEGIES)
    port = pf.portfolio_returns(ins.backtest, weights)
    perf = pf.performance(port, ins.rf)
    # One row per strategy: the unkeyed window is bounded by the number of rules.
    ranked = perf.withColumn("rank", F.row_number().over(Window.orderBy(F.col("total_return").desc(), "strategy")).cast("int"))
    out = ranked.withColumn("best", F.col("rank") == 1).orderBy("rank")
    write_tables(
        {
            "performance": out,
            "weights": weights,
            "factor_regression": factor_regression(spark, base),
            "bootstrap_sharpe": bootstrap_sharpe(spark, base),
            "stress_test": stress_test(spark, base),
        },
        out_dir or scratch_path(spark, "strategy-backtest"),
    )
    return out


def asset_rolling_volatility(spark: SparkSession, base: str, days: int = 21) -> DataFrame:
    """Annualised sample volatility of each asset's daily returns over a trailing window.

    Null until the asset has ``days`` returns. The window per asset runs over trading days,
    so it is bounded by the calendar.
    """
    r = asset_returns(spark, base)
    w = Window.partitionBy("asset").orderBy("trade_date")
    frame = w.rowsBetween(-(days - 1), 0)
    return r.select(
        "asset", "trade_date", "ret",
        F.when(F.row_number().over(w) >= days, F.stddev_samp("ret").over(frame) * math.sqrt(pf.YEAR)).alias("volatility"),
    )


ASSET_ROLLING_VOLATILITY_SQL = f"""
with r as ({ASSET_RETURNS_SQL})
select asset, trade_date, ret,
  case when row_number() over (partition by asset order by trade_date) >= 21 then
    stddev_samp(ret) over (partition by asset order by trade_date rows between 20 preceding and current row) * sqrt(252) end
    as volatility
from r
"""
