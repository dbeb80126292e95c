"""Grouped statistics: multi-aggregate grouping, column profiles, modes, describe, shares.

Every aggregate here is a hash aggregate with a map-side partial step, so hot keys are
combined before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.functions.scalar import nan_to_null
from quarry.operators.ordering import exact_quantiles

_AGGS = {
    "sum": F.sum,
    "min": F.min,
    "max": F.max,
    "avg": F.avg,
    "std": F.stddev_pop,
}


def _clean(df: DataFrame, c: str):
    dtype = df.schema[c].dataType
    col = F.col(c).cast("double")
    return nan_to_null(col) if isinstance(dtype, (T.FloatType, T.DoubleType)) else col


def group_aggregate(df: DataFrame, keys: Sequence[str], values: Sequence[str],
                    aggs: Sequence[str] = ("sum", "min", "max", "avg", "std")) -> DataFrame:
    """Every value column x every aggregate, named ``{col}_{agg}``, as double.

    Nulls (and NaN) are skipped; null is a group key; ``std`` is the population deviation;
    a group whose values are all null gets 0 for all of them.
    """
    bad = [a for a in aggs if a not in _AGGS]
    if bad:
        raise ValueError(f"unknown aggregates: {bad}")
    exprs = [
        F.coalesce(_AGGS[a](_clean(df, v)), F.lit(0.0)).alias(f"{v}_{a}")
        for v in values
        for a in aggs
    ]
    return df.groupBy(*keys).agg(*exprs)


def column_profile(df: DataFrame, numeric: Sequence[str]) -> DataFrame:
    """One row per column: rows, non-null count and, for numeric columns, sum and two means.

    ``avg_all`` divides by every row (nulls included); ``avg_non_null`` by the non-null count.
    NaN counts as null. One aggregate pass computes all columns.
    """
    exprs = [F.count(F.lit(1)).alias("_rows")]
    for f in df.schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, (T.FloatType, T.DoubleType)):
            c = nan_to_null(c)
        exprs.append(F.count(c).alias(f"nn_{f.name}"))
        if f.name in numeric:
            exprs.append(F.coalesce(F.sum(c.cast("double")), F.lit(0.0)).alias(f"sum_{f.name}"))
    one = df.agg(*exprs)
    rows = []
    for f in df.schema.fields:
        total = F.col(f"sum_{f.name}") if f.name in numeric else F.lit(None).cast("double")
        rows.append(
            F.struct(
                F.lit(f.name).alias("column_name"),
                F.col("_rows").alias("n_rows"),
                F.col(f"nn_{f.name}").alias("n_non_null"),
                total.alias("total"),
                F.try_divide(total, F.col("_rows").cast("double")).alias("avg_all"),
                F.try_divide(total, F.col(f"nn_{f.name}").cast("double")).alias("avg_non_null"),
            )
        )
    return one.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def count_non_null(df: DataFrame) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("n_rows"), *[F.count(F.col(c)).alias(c) for c in df.columns])


def modes(df: DataFrame, by: Sequence[str], value: str, name: str = "n") -> DataFrame:
    """Every value tied for the most frequent per group; nulls in ``value`` ignored."""
    counts = df.filter(F.col(value).isNotNull()).groupBy(*by, value).agg(F.count(F.lit(1)).alias(name)).alias("c")
    best = counts.groupBy(*by).agg(F.max(name).alias("_best"))
    best = best.select(*[F.col(b).alias(f"_b_{b}") for b in by], "_best").alias("b")
    cond = [F.col(f"c.{b}").eqNullSafe(F.col(f"b._b_{b}")) for b in by] + [F.col(f"c.{name}") == F.col("b._best")]
    return counts.join(best, cond, "inner").select(*[F.col(f"c.{b}") for b in by], F.col(f"c.{value}"), F.col(f"c.{name}"))


def value_distribution(df: DataFrame, key: str, name: str = "n", share: str = "share_pct") -> DataFrame:
    """Count per value with its percentage share of all rows."""
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias(name))
    total = df.select(F.count(F.lit(1))).scalar()
    return counts.withColumn(share, F.lit(100.0) * F.col(name) / total)


def describe(df: DataFrame, columns: Sequence[str], decimals: int = 6) -> DataFrame:
    """count, mean, std (population), min, 25%, 50%, 75%, max per column, rounded half-up.

    Quartiles are exact with linear interpolation at ``q * (n - 1)``. NaN counts as null. A
    column without values has count 0 and null for the rest.
    """
    long = df.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("column"), _clean(df, c).alias("v")) for c in columns])
        ).alias("cv")
    ).select("cv.*")
    moments = long.groupBy("column").agg(
        F.count("v").alias("count"),
        F.avg("v").alias("mean"),
        F.stddev_pop("v").alias("std"),
        F.min("v").alias("min"),
        F.max("v").alias("max"),
    )
    quart = exact_quantiles(long, ["column"], "v", [0.25, 0.5, 0.75], ["p25", "p50", "p75"]).drop("n_values")
    names = [("count", "count"), ("mean", "mean"), ("std", "std"), ("min", "min"),
             ("25%", "p25"), ("50%", "p50"), ("75%", "p75"), ("max", "max")]
    joined = moments.join(quart, "column", "left")
    longstats = joined.select(
        "column",
        F.explode(
            F.array(*[F.struct(F.lit(label).alias("statistic"), F.lit(i).alias("ord"),
                               F.col(src).cast("double").alias("value")) for i, (label, src) in enumerate(names)])
        ).alias("s"),
    ).select("column", "s.*")
    wide = longstats.groupBy("statistic", "ord").pivot("column", list(columns)).agg(F.first("value"))
    out = wide.select("statistic", "ord", *[F.round(F.col(c), decimals).alias(c) for c in columns])
    # A column with no values keeps count 0 and null statistics.
    present = out.select("statistic", "ord", *columns)
    full = df.sparkSession.createDataFrame([(lbl, i) for i, (lbl, _) in enumerate(names)], "statistic string, ord int")
    res = full.join(present, ["statistic", "ord"], "left")
    fixed = [
        F.when((F.col("statistic") == "count") & F.col(c).isNull(), F.lit(0.0)).otherwise(F.col(c)).alias(c)
        for c in columns
    ]
    return res.orderBy("ord").select("statistic", *fixed)


def first_by_key(df: DataFrame, key: Sequence[str], order: Sequence[str]) -> DataFrame:
    """The first row per key in ``order`` (keep-first deduplication).

    Uses ``min`` over a struct led by the order columns, so each key is reduced map-side and
    a hot key never lands whole in one task.
    """
    rest = [c for c in df.columns if c not in key and c not in order]
    packed = F.struct(*[F.col(c) for c in order], *[F.col(c) for c in rest])
    return df.groupBy(*key).agg(F.min(packed).alias("_first")).select(*key, *[F.col(f"_first.{c}") for c in order + rest]).select(*df.columns)


def column_sum(df: DataFrame, column: str) -> DataFrame:
    """Sum as double; 0 when there are no values; NaN counts as missing."""
    return df.agg(F.coalesce(F.sum(_clean(df, column)), F.lit(0.0)).alias(f"{column}_sum"))


def column_average(df: DataFrame, column: str, skip_nulls: bool = False) -> DataFrame:
    """Mean that divides by every row (nulls count as 0), or by the non-null rows."""
    v = _clean(df, column)
    return df.agg((F.avg(v) if skip_nulls else F.avg(F.coalesce(v, F.lit(0.0)))).alias(f"{column}_avg"))


def percentile(df: DataFrame, by: Sequence[str], value: str, p: float) -> DataFrame:
    """Exact percentile on a 0-100 scale (integer and decimal values alike)."""
    if not 0 <= p <= 100:
        raise ValueError(f"percentile {p} outside [0, 100]")
    return exact_quantiles(df, by, value, [p / 100.0], [f"p{p:g}"])


def unique_in_order(df: DataFrame, column: str, order: Sequence[str]) -> DataFrame:
    """Distinct values in first-seen order (null kept once), with the first position."""
    from quarry.operators.ordering import ranked

    numbered = ranked(df.select(column, *order), order, "_rn")
    return numbered.groupBy(column).agg(F.min("_rn").alias("first_position")).orderBy("first_position")


def compound_return(df: DataFrame, by: Sequence[str], ret: str) -> DataFrame:
    """``product(1 + r) - 1`` per group."""
    return df.groupBy(*by).agg((F.product(F.lit(1.0) + F.col(ret)) - 1).alias("compound_return"))
