"""Order-dependent operators: dense row numbers, stable sorts, head/tail, exact quantiles.

Spark has no row order, so every operator here takes the order explicitly.

The shared primitive is :func:`ranked`. It range-partitions the rows on the order keys plus
a per-row tie-breaker, sorts within each partition, and numbers rows with the partition
index and the local position. Per-partition counts give each partition's offset. The
tie-breaker means that a hot key, or a large group of identical copies, still spreads over
many range partitions, so no single task receives a third of the table. The tagged rows are
checkpointed to the shared checkpoint folder before the counts and the numbering read them.
Both then see the same materialised partitioning, and a lost executor cannot make them
disagree.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.session import checkpoint_root

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the record index in its low 33 bits


def _as_sort(c) -> Column:
    return F.col(c).asc_nulls_first() if isinstance(c, str) else c


def ranked(df: DataFrame, order: Sequence, name: str = "row_number", partitions: int | None = None) -> DataFrame:
    """Add a dense 1-based ``name`` column that follows ``order`` (ascending, nulls first by default).

    Rows whose order keys are all equal are numbered in an arbitrary but fixed order.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    sort_cols = [_as_sort(c) for c in order] + [F.col("_rk_tie").asc()]
    n_parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    tagged = (
        df.withColumn("_rk_tie", F.monotonically_increasing_id())
        .repartitionByRange(n_parts, *sort_cols)
        .sortWithinPartitions(*sort_cols)
        .withColumn("_rk_mid", F.monotonically_increasing_id())
        .drop("_rk_tie")
        .checkpoint(eager=True)
    )
    tagged = tagged.withColumn("_rk_pid", F.shiftright("_rk_mid", _LOCAL_BITS)).withColumn(
        "_rk_loc", F.col("_rk_mid").bitwiseAND((1 << _LOCAL_BITS) - 1)
    )
    # One row per partition: the table is as long as the partition count, so the
    # unkeyed window and the broadcast below are bounded by it.
    offsets = (
        tagged.groupBy("_rk_pid")
        .agg(F.count(F.lit(1)).alias("_rk_n"))
        .withColumn(
            "_rk_off",
            F.coalesce(
                F.sum("_rk_n").over(Window.orderBy("_rk_pid").rowsBetween(Window.unboundedPreceding, -1)),
                F.lit(0),
            ),
        )
        .select("_rk_pid", "_rk_off")
    )
    return (
        tagged.join(F.broadcast(offsets), "_rk_pid")
        .withColumn(name, (F.col("_rk_off") + F.col("_rk_loc") + 1).cast("bigint"))
        .drop("_rk_pid", "_rk_loc", "_rk_off", "_rk_mid")
    )


def with_row_number(df: DataFrame, order: Sequence, name: str = "row_number") -> DataFrame:
    """Dense, gap-free row number in the given order, first column of the result."""
    out = ranked(df, order, name)
    return out.select(name, *[c for c in df.columns])


def sort_rows(df: DataFrame, keys: Sequence[tuple[str, bool]], tie_break: Sequence = (), name: str = "position") -> DataFrame:
    """Stable multi-key sort with a direction per key; null is the smallest value.

    ``keys`` is a list of ``(column, ascending)``. Ascending keys put nulls first and
    descending keys put them last, so null always sorts as the smallest value. ``tie_break``
    keeps the input order for rows that are tied on every key.
    """
    missing = [k for k, _ in keys if k not in df.columns]
    if missing:
        raise ValueError(f"unknown sort columns: {missing}")
    order = [F.col(k).asc_nulls_first() if asc else F.col(k).desc_nulls_last() for k, asc in keys]
    order += [_as_sort(c) for c in tie_break]
    return with_row_number(df, order, name)


def head_rows(df: DataFrame, order: Sequence[str], n: int) -> DataFrame:
    """First ``n`` rows in ascending ``order`` with their 1-based position; a top-k, not a full sort."""
    cols = [F.col(c).asc_nulls_first() for c in order]
    w = Window.orderBy(*cols)
    return df.orderBy(*cols).limit(n).withColumn("position", F.row_number().over(w).cast("bigint"))


def tail_rows(df: DataFrame, order: Sequence[str], n: int) -> DataFrame:
    """Last ``n`` rows in ascending ``order``, positioned within the whole table (1-based)."""
    rev = [F.col(c).desc_nulls_last() for c in order]
    total = df.select(F.count(F.lit(1))).scalar()
    w = Window.orderBy(*rev)
    return (
        df.orderBy(*rev)
        .limit(n)
        .withColumn("_back", F.row_number().over(w))
        .withColumn("position", (total - F.col("_back") + 1).cast("bigint"))
        .drop("_back")
    )


def top_n(df: DataFrame, value: str, n: int, largest: bool = True, tie: Sequence[str] = ()) -> DataFrame:
    """The ``n`` largest (or smallest) non-null values with their rank; ties by ``tie``."""
    v = F.col(value).desc() if largest else F.col(value).asc()
    order = [v] + [F.col(t).asc() for t in tie]
    w = Window.orderBy(*order)
    return (
        df.filter(F.col(value).isNotNull())
        .orderBy(*order)
        .limit(n)
        .withColumn("rank", F.row_number().over(w))
    )


def exact_quantiles(
    df: DataFrame,
    by: Sequence[str],
    value: str,
    qs: Sequence[float],
    names: Sequence[str] | None = None,
) -> DataFrame:
    """Exact quantiles per group with linear interpolation at ``h = q * (n - 1)``.

    Nulls are ignored. No group is gathered into one buffer: the rows are ranked once across
    range partitions (see :func:`ranked`), and each quantile reads the two ranked values
    around ``h``. Groups without values are absent.
    """
    for q in qs:
        if not 0.0 <= q <= 1.0:
            raise ValueError(f"quantile {q} outside [0, 1]")
    names = list(names or [f"q{q}" for q in qs])
    vals = df.select(*by, F.col(value).alias("_qv")).filter(F.col("_qv").isNotNull())
    pos = ranked(vals, [*by, "_qv"], "_qrn")
    groups = pos.groupBy(*by).agg(F.min("_qrn").alias("_qstart"), F.count(F.lit(1)).alias("_qn"))
    targets = []
    for i, q in enumerate(qs):
        h = F.lit(q) * (F.col("_qn") - 1)
        lo = F.floor(h)
        targets.append(
            F.struct(
                F.lit(i).alias("qi"),
                (h - lo).alias("frac"),
                (F.col("_qstart") + lo).cast("bigint").alias("rlo"),
                (F.col("_qstart") + F.least(lo + 1, F.col("_qn") - 1)).cast("bigint").alias("rhi"),
            )
        )
    t = groups.select(*by, "_qn", F.explode(F.array(*targets)).alias("t")).select(*by, "_qn", "t.*")
    need = t.select("rlo").union(t.select("rhi")).distinct().withColumnRenamed("rlo", "_qrn")
    picked = pos.join(need, "_qrn", "left_semi").select("_qrn", "_qv")
    lo_v = picked.withColumnRenamed("_qrn", "rlo").withColumnRenamed("_qv", "vlo")
    hi_v = picked.withColumnRenamed("_qrn", "rhi").withColumnRenamed("_qv", "vhi")
    res = (
        t.join(lo_v, "rlo")
        .join(hi_v, "rhi")
        .withColumn("qval", F.col("vlo").cast("double") + F.col("frac") * (F.col("vhi").cast("double") - F.col("vlo").cast("double")))
    )
    aggs = [F.max(F.when(F.col("qi") == i, F.col("qval"))).alias(nm) for i, nm in enumerate(names)]
    return res.groupBy(*by).agg(F.max("_qn").alias("n_values"), *aggs)
