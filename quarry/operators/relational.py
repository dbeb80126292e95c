"""Projections, predicates, joins, set operations and per-column transforms.

All operators return new DataFrames; none mutates its input.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.functions.scalar import nan_to_null

_OPS: dict[str, Callable[[Column, Column], Column]] = {
    "==": lambda a, b: a == b,
    "!=": lambda a, b: a != b,
    "<": lambda a, b: a < b,
    "<=": lambda a, b: a <= b,
    ">": lambda a, b: a > b,
    ">=": lambda a, b: a >= b,
}

NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)


def select_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Keep the named columns in the order given; unknown names are skipped."""
    return df.select(*[c for c in columns if c in df.columns])


def drop_columns(df: DataFrame, *columns, drop_unnamed: bool = True) -> DataFrame:
    """Drop names (or lists of names); also drop columns whose name contains ``Unnamed``."""
    names: list[str] = []
    for c in columns:
        names.extend(c if isinstance(c, (list, tuple)) else [c])
    if drop_unnamed:
        names.extend(c for c in df.columns if "Unnamed" in c)
    return df.drop(*names)


def rename_column(df: DataFrame, old: str, new: str) -> DataFrame:
    if old not in df.columns:
        raise ValueError(f"column {old!r} not found")
    return df.withColumnRenamed(old, new)


def add_column(df: DataFrame, name: str, value: Column) -> DataFrame:
    return df.withColumn(name, value)


def columns_by_type(df: DataFrame) -> tuple[list[str], list[str]]:
    """Split column names into numeric and string columns."""
    num = [f.name for f in df.schema.fields if isinstance(f.dataType, NUMERIC)]
    txt = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    return num, txt


def filter_conditions(df: DataFrame, conditions: Sequence[tuple[str, str, object]]) -> DataFrame:
    """Keep rows meeting every ``(column, op, value)``; a null or NaN never matches.

    Ordering operators compare numerically: a string column is read as double first. The
    predicates stay plain comparisons (a null result already drops the row), so those on
    stored numeric and text columns reach the Parquet scan as pushed filters.
    """
    preds = []
    for col, op, value in conditions:
        if col not in df.columns:
            raise ValueError(f"unknown column {col!r}")
        if op not in _OPS:
            raise ValueError(f"unknown operator {op!r}")
        c = F.col(col)
        dtype = df.schema[col].dataType
        ordering = op in ("<", "<=", ">", ">=")
        if ordering and isinstance(dtype, T.StringType):
            c = c.try_cast("double")
        lit = F.lit(float(value)) if ordering and not isinstance(dtype, NUMERIC) else F.lit(value)
        pred = _OPS[op](c, lit)
        if isinstance(dtype, (T.FloatType, T.DoubleType)) or (ordering and isinstance(dtype, T.StringType)):
            pred = pred & ~F.isnan(c)
        preds.append(pred)
    return df.filter(reduce(and_, preds)) if preds else df


def filter_expression(df: DataFrame, predicate: str) -> DataFrame:
    """Keep rows where a Spark SQL predicate is true (AND binds tighter than OR; SQL nulls).

    Unknown columns raise an analysis error when the plan is resolved.
    """
    out = df.filter(F.expr(predicate))
    out.columns  # resolving the plan makes an unknown column fail here, not at the first action
    return out


def conditional_value(cond: Column, if_true, if_false) -> Column:
    return F.when(cond, if_true).otherwise(if_false)


def bands(value: Column, edges: Sequence[tuple[float | None, str]], below: str | None = None) -> Column:
    """Label by the first upper edge the value is below: ``[(edge, label), ...]``; ``None`` edge is +inf."""
    expr = None
    for edge, label in edges:
        cond = value.isNotNull() if edge is None else value < F.lit(edge)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def drop_na(df: DataFrame) -> DataFrame:
    """Drop rows with any null; NaN in a floating column counts as missing."""
    preds = []
    for f in df.schema.fields:
        c = F.col(f.name)
        p = c.isNotNull()
        if isinstance(f.dataType, (T.FloatType, T.DoubleType)):
            p = p & ~F.isnan(c)
        preds.append(p)
    return df.filter(reduce(and_, preds)) if preds else df


def fill_na(df: DataFrame, values: Mapping[str, object]) -> DataFrame:
    """Fill nulls (and NaN in floating columns) with a constant per column."""
    out = []
    for f in df.schema.fields:
        c = F.col(f.name)
        if f.name in values:
            v = F.lit(values[f.name]).cast(f.dataType)
            if isinstance(f.dataType, (T.FloatType, T.DoubleType)):
                c = F.when(c.isNull() | F.isnan(c), v).otherwise(c)
            else:
                c = F.coalesce(c, v)
        out.append(c.alias(f.name))
    return df.select(*out)


def join_tables(left: DataFrame, right: DataFrame, left_on: str, right_on: str, how: str = "inner",
                null_safe: bool = True) -> DataFrame:
    """Single-key equi-join: the left columns, then the right columns without the right key.

    Null keys match each other unless ``null_safe=False``. In a full outer join, rows found
    only on the right put their key in the left key column. Clashing right names get ``_right``.
    """
    how = {"outer": "full", "full_outer": "full"}.get(how, how)
    if how not in ("inner", "left", "full"):
        raise ValueError(f"unsupported join type {how!r}")
    r = right
    for c in right.columns:
        if c != right_on and c in left.columns:
            r = r.withColumnRenamed(c, f"{c}_right")
    rk = "_jr_key"
    r = r.withColumnRenamed(right_on, rk)
    cond = left[left_on].eqNullSafe(r[rk]) if null_safe else left[left_on] == r[rk]
    joined = left.join(r, cond, how)
    rcols = [c for c in r.columns if c != rk]
    if how == "full":
        key = F.coalesce(left[left_on], r[rk]).alias(left_on)
        return joined.select(*[key if c == left_on else left[c] for c in left.columns], *[r[c] for c in rcols])
    return joined.select(*[left[c] for c in left.columns], *[r[c] for c in rcols])


def concat_tables(left: DataFrame, right: DataFrame) -> DataFrame:
    """UNION ALL by name: left columns first, then new right ones; gaps are null."""
    return left.unionByName(right, allowMissingColumns=True)


def common_keys(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    return left.select(key).intersect(right.select(key))


def apply_string_function(df: DataFrame, column: str, fn: Callable[[Column], Column]) -> DataFrame:
    """Apply a string-to-string column function to a string column; unknown column is a no-op."""
    if column not in df.columns:
        return df
    return df.withColumn(column, fn(F.col(column)))


def update_column(df: DataFrame, column: str, fn: Callable[[Column], Column]) -> DataFrame:
    if column not in df.columns:
        raise ValueError(f"column {column!r} not found")
    return df.withColumn(column, fn(F.col(column)))


def attach_by_position(left: DataFrame, right: DataFrame, left_order, right_order, name: str, value: str) -> DataFrame:
    """Add ``right[value]`` to ``left`` as ``name``, matching rows by position in each order.

    Both sides are numbered with a dense row number and joined on it. Different row counts
    raise an error.
    """
    from quarry.operators.ordering import ranked

    ln = ranked(left, left_order, "_pos")
    rn = ranked(right.select(*[c for c in right.columns]), right_order, "_pos").select("_pos", F.col(value).alias(name))
    nl, nr = ln.count(), rn.count()
    if nl != nr:
        raise ValueError(f"length mismatch: {nl} rows against {nr}")
    return ln.join(rn, "_pos").drop("_pos")


def row_function(fn, columns: Sequence[str], return_type: str) -> Column:
    """A whole-row Python function as a value, applied on Arrow batches of the named columns."""
    import pandas as pd

    @F.pandas_udf(return_type)
    def apply(rows: pd.DataFrame) -> pd.Series:
        return rows.apply(lambda r: fn(r.to_dict()), axis=1)

    return apply(F.struct(*[F.col(c) for c in columns]))
