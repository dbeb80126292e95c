"""Running statistics over ordered rows, optionally per key.

Each function returns a Column for ``df.withColumn`` and takes a ``Window`` spec that the
caller builds with ``Window.partitionBy(keys).orderBy(order)``. Null rules:

- ``percent_change`` is null on the first row, when either value is null, or when the
  previous value is 0;
- ``moving_average`` is null for the first ``n - 1`` rows and wherever the value is null; a
  null inside the frame counts as 0 and the divisor stays ``n``;
- ``running_sum`` and ``running_product`` are null on a null row, and later rows go on
  accumulating the non-null values.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F


def _c(x) -> Column:
    return F.col(x) if isinstance(x, str) else x


def running(w: WindowSpec) -> WindowSpec:
    return w.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def percent_change(value, w: WindowSpec) -> Column:
    v = _c(value).cast("double")
    prev = F.lag(v, 1).over(w)
    return F.when(prev != 0, (v - prev) / prev)


def moving_average(value, n: int, w: WindowSpec) -> Column:
    if n <= 0:
        raise ValueError("window size must be positive")
    v = _c(value).cast("double")
    total = F.sum(F.coalesce(v, F.lit(0.0))).over(w.rowsBetween(-(n - 1), Window.currentRow))
    index = F.row_number().over(w)
    return F.when((index >= n) & v.isNotNull(), total / F.lit(float(n)))


def running_sum(value, w: WindowSpec) -> Column:
    v = _c(value).cast("double")
    return F.when(v.isNotNull(), F.coalesce(F.sum(v).over(running(w)), F.lit(0.0)))


def running_product(value, w: WindowSpec) -> Column:
    v = _c(value).cast("double")
    return F.when(v.isNotNull(), F.product(v).over(running(w)))


def running_max(value, w: WindowSpec) -> Column:
    return F.max(_c(value)).over(running(w))


def growth_index(pct: Column, w: WindowSpec) -> Column:
    """Product of ``1 + pct`` so far, skipping null changes; null on the first row."""
    grown = F.product(F.lit(1.0) + pct).over(running(w))
    return F.when(F.row_number().over(w) > 1, F.coalesce(grown, F.lit(1.0)))


def keyed_running_stats(df: DataFrame, key: str, order: list[str], value: str, n: int = 3,
                        partitions: int | None = None) -> DataFrame:
    """Running sum, trailing ``n``-row mean and change from the previous row, per key.

    The null rules are those of ``running_sum``, ``moving_average`` and ``percent_change``.
    No key is gathered into one task. The rows are range-partitioned on ``(key, order)`` and
    checkpointed, so a hot key spans several partitions. Each (partition, key) segment is
    scanned on its own, and what a segment needs from earlier partitions of the same key
    (rows, sum, last ``n - 1`` values) comes from a per-segment summary. Only a segment that
    starts a partition can continue a key, so the carried values are broadcast with at most
    one row per partition.
    """
    from quarry.session import checkpoint_root

    spark = df.sparkSession
    checkpoint_root(spark)
    parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    cols = [F.col(key).asc_nulls_first()] + [F.col(c).asc_nulls_first() for c in order]
    v = F.col(value).cast("double")
    tagged = (
        df.repartitionByRange(parts, *cols).sortWithinPartitions(*cols)
        .withColumn("_pid", F.spark_partition_id())
        .checkpoint(eager=True)
    )
    seg = Window.partitionBy("_pid", key).orderBy(*order)
    k = n - 1
    local = tagged.select(
        "*",
        F.row_number().over(seg).alias("_i"),
        F.coalesce(F.sum(v).over(seg.rowsBetween(Window.unboundedPreceding, 0)), F.lit(0.0)).alias("_cs"),
        *[F.lag(v, j).over(seg).alias(f"_lag{j}") for j in range(1, k + 1)],
        F.lead(F.lit(1), k).over(seg).isNull().alias("_last"),
    )
    summary = local.groupBy("_pid", key).agg(
        F.count(F.lit(1)).alias("_n"),
        F.coalesce(F.sum(v), F.lit(0.0)).alias("_s"),
        F.array_sort(F.collect_list(F.when(F.col("_last"), F.struct((-F.col("_i")).alias("r"), v.alias("x"))))).alias("_tail"),
    )
    # Per key the summary has at most one row per partition, so this window is bounded.
    before = Window.partitionBy(key).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    carry = summary.select(
        "_pid", key,
        F.sum("_n").over(before).alias("_cn"),
        F.sum("_s").over(before).alias("_csum"),
        # Last values of the k segments before, which have a row each at least; newest last.
        F.flatten(F.collect_list(F.reverse(F.transform("_tail", lambda t: t["x"]))).over(before.rowsBetween(-k, -1))).alias("_prev"),
    ).filter(F.col("_cn") > 0)
    out = local.join(F.broadcast(carry), ["_pid", key], "left")
    gi = F.col("_i") + F.coalesce(F.col("_cn"), F.lit(0))
    carried = F.coalesce(F.col("_prev"), F.array().cast("array<double>"))

    def prev(j: int):
        # Value j rows back: inside the segment when _i > j, else from the carried tail.
        back = j - F.col("_i") + 1  # 1 = the last carried value
        from_carry = F.element_at(carried, F.size(carried) - back + 1)
        return F.when(F.col("_i") > j, F.col(f"_lag{j}")).when(F.size(carried) >= back, from_carry)

    p = [prev(j) for j in range(1, k + 1)]
    total = F.coalesce(v, F.lit(0.0))
    for pj in p:
        total = total + F.coalesce(pj, F.lit(0.0))
    res = out.select(
        *df.columns,
        F.when(v.isNotNull(), F.col("_cs") + F.coalesce(F.col("_csum"), F.lit(0.0))).alias("running_sum"),
        F.when((gi >= n) & v.isNotNull(), total / F.lit(float(n))).alias(f"moving_avg_{n}"),
        F.when(p[0] != 0, (v - p[0]) / p[0]).alias("prev_change"),
    )
    return res
