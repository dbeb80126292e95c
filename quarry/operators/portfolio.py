"""Returns, moments, allocation rules and performance measures on long price tables
``(trade_date, asset, close)``.

A year is 252 trading days, and every standard deviation here is the sample one. Series are
indexed by trading day, so a window per asset is bounded by the calendar rather than by the
row count. Moments are accumulated as per-partition Gram matrices, never by joining every
pair of assets on every date, and only the assets x assets solve runs in Python.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.operators import solvers

YEAR = 252


def asset_returns(prices: DataFrame) -> DataFrame:
    """Simple daily returns per asset on the panel dates, gaps forward-filled.

    Panel dates are the dates with at least one close. Each asset gets a row on every panel
    date after its first close. With forward filling, a day without a new close returns 0,
    and a day with one returns ``close / previous own close - 1``. So the only grid built is
    the output itself: each asset against the panel dates after its first close. The panel
    has one row per trading day, so it is bounded by the calendar and broadcast.
    """
    px = prices.filter(F.col("close").isNotNull()).dropDuplicates(["asset", "trade_date"]).select("asset", "trade_date", "close")
    own = px.withColumn(
        "ret", F.try_divide(F.col("close"), F.lag("close").over(Window.partitionBy("asset").orderBy("trade_date"))) - 1
    )
    firsts = px.groupBy("asset").agg(F.min("trade_date").alias("d0"))
    panel = px.select(F.col("trade_date").alias("day")).distinct()
    grid = firsts.join(F.broadcast(panel), F.col("day") > F.col("d0")).select("asset", F.col("day").alias("trade_date"))
    out = grid.join(own.select("asset", "trade_date", "ret"), ["asset", "trade_date"], "left")
    return out.select("asset", "trade_date", F.coalesce(F.col("ret"), F.lit(0.0)).alias("ret"))


def split_windows(returns: DataFrame, windows: dict[str, tuple[str, str]]) -> DataFrame:
    """Rows of each named inclusive date window, kept only for assets complete in every window."""
    parts = []
    for name, (lo, hi) in windows.items():
        parts.append(returns.filter(F.col("trade_date").between(F.lit(lo).cast("date"), F.lit(hi).cast("date")))
                     .withColumn("window", F.lit(name)))
    rows = parts[0]
    for p in parts[1:]:
        rows = rows.unionByName(p)
    n_dates = rows.groupBy("window").agg(F.countDistinct("trade_date").alias("n_dates"))
    per_asset = rows.groupBy("window", "asset").agg(F.countDistinct("trade_date").alias("n"))
    complete = per_asset.join(n_dates, "window").filter(F.col("n") == F.col("n_dates"))
    kept = complete.groupBy("asset").agg(F.count(F.lit(1)).alias("k")).filter(F.col("k") == len(windows)).select("asset")
    return rows.join(kept, "asset", "left_semi").select("window", "asset", "trade_date", "ret")


def align_rates(targets: DataFrame, rates: DataFrame, value: str) -> DataFrame:
    """Rates on target dates: the same date, else forward fill, else backward fill, else 0.

    A rate dated on a non-target day is ignored, because the rates are reindexed to the
    target dates before they are filled.
    """
    t = targets.select("trade_date").distinct().join(rates.select("trade_date", value), "trade_date", "left")
    w = Window.orderBy("trade_date")  # one row per target day
    ffill = F.last(value, ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, 0))
    bfill = F.first(value, ignorenulls=True).over(w.rowsBetween(0, Window.unboundedFollowing))
    return t.select("trade_date", F.coalesce(ffill, bfill, F.lit(0.0)).alias(value))


_GRAM_SCHEMA = "asset_i string, asset_j string, s double"


def _gram(pdfs):
    """Sum of ``x x'`` over the dates of a task, which arrive in order. The rows of a batch's last date
    wait for the next batch, so a date that two batches share still counts as one."""
    total, rest = None, None

    def add(rows: pd.DataFrame):
        wide = rows.pivot_table(index="trade_date", columns="asset", values="x", aggfunc="sum").fillna(0.0)
        gram = wide.T @ wide
        return gram if total is None else total.add(gram, fill_value=0.0)

    for pdf in pdfs:
        if pdf.empty:
            continue
        rows = pdf if rest is None else pd.concat([rest, pdf])
        last = rows["trade_date"] == rows["trade_date"].iloc[-1]
        rest = rows[last]
        if not last.all():
            total = add(rows[~last])
    if rest is not None:
        total = add(rest).fillna(0.0)
        names = total.index.to_numpy(dtype=object)
        yield pd.DataFrame({"asset_i": np.repeat(names, len(names)), "asset_j": np.tile(names, len(names)), "s": total[names].to_numpy().ravel()})


def moments(rows: DataFrame, value: str = "ret", annualise: int = YEAR) -> DataFrame:
    """Annualised means and sample covariance: ``(asset_i, asset_j, covariance, mean_i)``.

    Rows are centred on their asset means and hash-partitioned by date. Each partition then
    adds up its own ``X'X`` over the dates it holds, and one aggregate sums the partial
    matrices.
    """
    means = rows.groupBy("asset").agg(F.avg(value).alias("mu"))
    n = rows.select(F.countDistinct("trade_date")).scalar()
    centred = rows.join(means, "asset").select("trade_date", "asset", (F.col(value) - F.col("mu")).alias("x"))
    parts = centred.repartition("trade_date").sortWithinPartitions("trade_date").mapInPandas(_gram, _GRAM_SCHEMA)
    cov = parts.groupBy("asset_i", "asset_j").agg(F.sum("s").alias("s"))
    out = cov.join(means.withColumnRenamed("asset", "asset_i"), "asset_i")
    return out.select(
        "asset_i", "asset_j",
        (F.col("s") / (n - 1) * annualise).alias("covariance"),
        (F.col("mu") * annualise).alias("mean_i"),
    )


def _matrix(pdf: pd.DataFrame) -> tuple[list[str], np.ndarray, np.ndarray]:
    names = sorted(set(pdf["asset_i"]))
    idx = {a: k for k, a in enumerate(names)}
    S = np.zeros((len(names), len(names)))
    S[pdf["asset_i"].map(idx).to_numpy(), pdf["asset_j"].map(idx).to_numpy()] = pdf["covariance"].to_numpy()
    mu = np.zeros(len(names))
    first = pdf.drop_duplicates("asset_i")
    mu[first["asset_i"].map(idx).to_numpy()] = first["mean_i"].to_numpy()
    return names, S, mu


def solve_weights(mom: DataFrame, rule: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> DataFrame:
    """Apply an allocation rule ``rule(S, mu) -> w`` to a moments table, one universe per group."""

    def fn(pdf: pd.DataFrame) -> pd.DataFrame:
        names, S, mu = _matrix(pdf)
        return pd.DataFrame({"asset": names, "weight": rule(S, mu)})

    return mom.withColumn("_universe", F.lit(0)).groupBy("_universe").applyInPandas(fn, "asset string, weight double")


def efficient_frontier(mom: DataFrame, points: int = 20) -> DataFrame:
    """``point``, ``asset``, ``target_return``, ``volatility`` and ``weight`` along the efficient frontier."""

    def fn(pdf: pd.DataFrame) -> pd.DataFrame:
        names, S, mu = _matrix(pdf)
        found = [pd.DataFrame({"point": k, "asset": names, "target_return": target, "volatility": math.sqrt(max(w @ S @ w, 0.0)), "weight": w})
                 for k, (target, w) in enumerate(solvers.efficient_frontier(S, mu, points), start=1)]
        return pd.concat(found)

    return mom.withColumn("_universe", F.lit(0)).groupBy("_universe").applyInPandas(
        fn, "point int, asset string, target_return double, volatility double, weight double")


def _fit_rules(year: tuple, pdf: pd.DataFrame) -> pd.DataFrame:
    """Weights of all seven rules from one analysis window: ``asset``, ``trade_date``, ``ret``, ``rf_daily`` and ``market_cap``."""
    panel = pdf.pivot(index="trade_date", columns="asset", values="ret").sort_index()
    n = panel.shape[1]
    shares = lambda x: x / x.sum() if x.sum() > 0 else np.full(n, 1.0 / n)
    square = lambda table: np.atleast_2d(np.cov(table.to_numpy(), rowvar=False)) * YEAR
    S = square(panel)
    excess = panel.sub(pdf.groupby("trade_date")["rf_daily"].first(), axis=0)
    caps = pdf.groupby("asset")["market_cap"].first()
    caps = caps.fillna(caps.median()).clip(lower=1.0) if caps.notna().any() else caps.fillna(1.0)
    rules = {
        "equal": np.full(n, 1.0 / n),
        "min_variance": solvers.min_variance(S),
        "max_sharpe": solvers.max_sharpe(excess.mean().to_numpy() * YEAR, square(excess)),
        "risk_parity": solvers.risk_parity(S),
        "eigen": solvers.eigen_weights(S),
        "market_cap": shares(caps.to_numpy()),
        "momentum": shares(np.maximum((1 + panel.tail(YEAR)).prod().to_numpy() - 1, 0)),
    }
    return pd.concat([pd.DataFrame({"test_year": year[0], "strategy": rule, "asset": panel.columns, "weight": w}) for rule, w in rules.items()])


def yearly_windows(returns: DataFrame, first: int, last: int, before: int = 2) -> DataFrame:
    """Returns by the years that they serve: ``test_year``, ``analysis`` (whether in one of the years before it), ``asset``,
    ``trade_date`` and ``ret``, for assets with a return on every date of both windows."""
    year = F.year("trade_date")
    rows = returns.select("asset", "trade_date", "ret", F.explode(F.sequence(year, year + before)).alias("test_year"))
    rows = rows.filter(F.col("test_year").between(first, last)).withColumn("analysis", year < F.col("test_year"))
    dates = rows.groupBy("test_year").agg(F.countDistinct("trade_date").alias("dates"), F.countDistinct("analysis").alias("windows"))
    complete = rows.groupBy("test_year", "asset").agg(F.countDistinct("trade_date").alias("dates")).join(dates.filter("windows = 2"), ["test_year", "dates"])
    return rows.join(complete.select("test_year", "asset"), ["test_year", "asset"])


def walk_forward(windows: DataFrame, rf: DataFrame, caps: DataFrame) -> DataFrame:
    """``test_year``, ``strategy``, ``asset`` and ``weight`` of the seven rules, each year fitted on the years before.

    All years are fitted at once. A year is one group, which holds as many rows as its window has days and assets.
    """
    rows = windows.filter("analysis").join(rf, "trade_date", "left").join(caps.select("asset", "market_cap"), "asset", "left")
    rows = rows.select("test_year", "asset", "trade_date", "ret", F.coalesce("rf_daily", F.lit(0.0)).alias("rf_daily"), "market_cap")
    return rows.groupBy("test_year").applyInPandas(_fit_rules, "test_year int, strategy string, asset string, weight double")


def equal_weights(assets: DataFrame) -> DataFrame:
    n = assets.select(F.countDistinct("asset")).scalar()
    return assets.select("asset").distinct().select("asset", (F.lit(1.0) / n).alias("weight"))


def market_cap_weights(assets: DataFrame, caps: DataFrame) -> DataFrame:
    """Caps of the kept assets; missing caps take their median, caps below 1 become 1."""
    a = assets.select("asset").distinct().join(caps.select("asset", "market_cap"), "asset", "left")
    med = a.select(F.median("market_cap")).scalar()
    n = a.select(F.count(F.lit(1))).scalar()
    cap = F.greatest(F.coalesce(F.col("market_cap"), med), F.lit(1.0))
    capped = a.withColumn("cap", cap)
    total = capped.select(F.sum("cap")).scalar()
    has_any = a.select(F.count("market_cap")).scalar() > 0
    return capped.select("asset", F.when(has_any, F.col("cap") / total).otherwise(F.lit(1.0) / n).alias("weight"))


def momentum_weights(rows: DataFrame, lookback: int = YEAR) -> DataFrame:
    """Compound return over the last ``min(lookback, n)`` dates, clipped at 0, normalised."""
    dates = rows.select("trade_date").distinct()
    # One row per trading day: the unkeyed window is bounded by the calendar.
    recent = dates.withColumn("back", F.row_number().over(Window.orderBy(F.col("trade_date").desc()))).filter(
        F.col("back") <= lookback
    )
    mom = rows.join(F.broadcast(recent.select("trade_date")), "trade_date").groupBy("asset").agg(
        F.greatest(F.product(F.lit(1.0) + F.col("ret")) - 1, F.lit(0.0)).alias("momentum")
    )
    total = mom.select(F.sum("momentum")).scalar()
    n = mom.select(F.count(F.lit(1))).scalar()
    return mom.select("asset", "momentum", F.when(total > 0, F.col("momentum") / total).otherwise(F.lit(1.0) / n).alias("weight"))


def portfolio_returns(rows: DataFrame, weights: DataFrame) -> DataFrame:
    """``sum(weight * ret)`` per strategy and date, with the cumulative growth so far.

    ``weights`` is ``(strategy, asset, weight)``. It has one row per strategy and asset, so
    it is bounded by the universe and broadcast.
    """
    daily = rows.join(F.broadcast(weights), "asset").groupBy("strategy", "trade_date").agg(
        F.sum(F.col("weight") * F.col("ret")).alias("port_ret")
    )
    w = Window.partitionBy("strategy").orderBy("trade_date").rowsBetween(Window.unboundedPreceding, 0)
    return daily.withColumn("cum_return", F.product(F.lit(1.0) + F.col("port_ret")).over(w) - 1)


def max_drawdown(series: DataFrame, key: str, value: str) -> DataFrame:
    """``min(cum / running peak - 1)`` per key; the peak starts with the first day's growth."""
    w = Window.partitionBy(key).orderBy("trade_date").rowsBetween(Window.unboundedPreceding, 0)
    cum = series.withColumn("_cum", F.product(F.lit(1.0) + F.col(value)).over(w))
    dd = cum.withColumn("_dd", F.col("_cum") / F.max("_cum").over(w) - 1)
    return dd.groupBy(key).agg(F.min("_dd").alias("max_drawdown"))


def _nonzero(c: str):
    return F.when(F.col(c) != 0, F.col(c))


def performance(port: DataFrame, rf: DataFrame) -> DataFrame:
    """Total and annualised return, volatility, Sharpe, Sortino, drawdown and Calmar per strategy.

    A zero or undefined denominator gives null.
    """
    r = port.join(rf, "trade_date", "left").withColumn("e", F.col("port_ret") - F.coalesce(F.col("rf_daily"), F.lit(0.0)))
    s = r.groupBy("strategy").agg(
        (F.product(F.lit(1.0) + F.col("port_ret")) - 1).alias("total_return"),
        F.count(F.lit(1)).alias("n"),
        F.stddev_samp("port_ret").alias("sd_r"),
        F.avg("e").alias("mean_e"),
        F.stddev_samp("e").alias("sd_e"),
        F.stddev_samp(F.when(F.col("e") < 0, F.col("e"))).alias("sd_neg"),
    )
    dd = max_drawdown(port, "strategy", "port_ret")
    root = math.sqrt(YEAR)
    annual = F.pow(F.lit(1.0) + F.col("total_return"), F.lit(float(YEAR)) / F.col("n")) - 1
    out = s.join(dd, "strategy").withColumn("annual_return", annual)
    return out.select(
        "strategy", "total_return", "annual_return",
        (F.col("sd_r") * root).alias("volatility"),
        (F.col("mean_e") / _nonzero("sd_e") * root).alias("sharpe"),
        (F.col("mean_e") / _nonzero("sd_neg") * root).alias("sortino"),
        "max_drawdown",
        (F.col("annual_return") / F.abs(_nonzero("max_drawdown"))).alias("calmar"),
    )
