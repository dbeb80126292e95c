"""Declared-constraint checks and nested-order validation, as reports rather than enforcement.

Each check is one aggregate or one anti-join, so it runs in a single pass over the data.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

NUMERIC_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)


def check_primary_key(df: DataFrame, keys: Sequence[str], name: str = "n_rows") -> DataFrame:
    """Key values that occur more than once or have a null part, with their row counts."""
    null_part = reduce(or_, [F.col(k).isNull() for k in keys])
    counts = df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name), F.max(null_part.cast("int")).alias("_np"))
    return counts.filter((F.col(name) > 1) | (F.col("_np") == 1)).drop("_np")


def check_foreign_key(child: DataFrame, parent: DataFrame, child_key: str, parent_key: str) -> DataFrame:
    """Child rows whose non-null key refers to no parent row (orphans)."""
    keys = parent.select(F.col(parent_key).alias("_fk")).distinct()
    return child.filter(F.col(child_key).isNotNull()).join(keys, F.col(child_key) == F.col("_fk"), "left_anti")


def broken_constraints(df: DataFrame, primary: Sequence[str], foreign: Mapping[str, tuple[DataFrame, str]]) -> DataFrame:
    """Every row with each key constraint that it breaks: ``rule``, ``columns``, ``missing`` (whether a key column is null) and the
    row as JSON.

    ``foreign`` gives for a column its parent table and that one's key. All constraints of the table are checked
    in one pass, after the repeated primary keys were counted. Each row of a repeated key breaks the rule.
    """
    null_part = reduce(or_, [F.col(k).isNull() for k in primary])
    repeated = df.filter(~null_part).groupBy(*primary).agg(F.count("*").alias("_n")).filter("_n > 1").withColumn("_repeated", F.lit(True)).drop("_n")
    rows = df.join(repeated, list(primary), "left")
    broken = lambda rule, columns, missing, bad: F.when(missing | bad, F.struct(
        F.lit(rule).alias("rule"), F.lit(columns).alias("columns"), missing.alias("missing")))
    found = [broken("primary_key", ",".join(primary), null_part, F.col("_repeated").isNotNull())]
    for column, (parent, key) in foreign.items():
        keys = parent.select(F.col(key).alias(f"_in_{column}")).dropna().distinct()
        rows = rows.join(keys, F.col(column) == F.col(f"_in_{column}"), "left")
        found.append(broken("foreign_key", column, F.col(column).isNull(), F.col(f"_in_{column}").isNull()))
    rows = rows.select(F.explode(F.array_compact(F.array(*found))).alias("c"), F.to_json(F.struct(*df.columns)).alias("row"))
    return rows.select("c.*", "row")


def check_columns(df: DataFrame, not_null: Sequence[str] = (), max_length: Mapping[str, int] | None = None) -> DataFrame:
    """Violation counts per rule and column, in one aggregate: ``(rule, column_name, n_violations)``.

    Lengths count characters; a null is not a length violation.
    """
    max_length = dict(max_length or {})
    rules: list[tuple[str, str, Column]] = []
    for c in not_null:
        rules.append(("not_null", c, F.col(c).isNull()))
    for c, n in max_length.items():
        rules.append(("max_length", c, F.char_length(F.col(c)) > n))
    exprs = [F.count_if(F.coalesce(cond, F.lit(False))).alias(f"v{i}") for i, (_, _, cond) in enumerate(rules)]
    one = df.agg(*exprs)
    rows = [
        F.struct(F.lit(rule).alias("rule"), F.lit(col).alias("column_name"), F.col(f"v{i}").cast("bigint").alias("n_violations"))
        for i, (rule, col, _) in enumerate(rules)
    ]
    return one.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def null_columns(df: DataFrame) -> DataFrame:
    """Per column: type family, null count, and whether it is entirely null or has any null."""
    n = F.count(F.lit(1)).alias("_n")
    one = df.agg(n, *[F.count_if(F.col(c).isNull()).alias(f"n_{c}") for c in df.columns])
    rows = []
    for f in df.schema.fields:
        if isinstance(f.dataType, (T.IntegerType, T.LongType, T.DoubleType, T.ShortType, T.FloatType, T.DecimalType)):
            kind = "numeric"
        elif isinstance(f.dataType, T.StringType):
            kind = "text"
        else:
            kind = "other"
        nn = F.col(f"n_{f.name}").cast("bigint")
        rows.append(
            F.struct(
                F.lit(f.name).alias("column_name"), F.lit(kind).alias("data_type"), nn.alias("n_nulls"),
                (nn == F.col("_n")).alias("all_null"), (nn > 0).alias("any_null"),
            )
        )
    return one.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def drop_null_columns(df: DataFrame, how: str = "all") -> DataFrame:
    """Drop columns that are entirely null (``how='all'``) or that have any null (``'any'``)."""
    report = null_columns(df).collect()  # one row per column: bounded by the schema width
    flag = "all_null" if how == "all" else "any_null"
    return df.drop(*[r.column_name for r in report if r[flag]])


ORDER_EMPTY = "Order must contain items"
ORDER_NOT_POSITIVE = "Order total must be positive"
NO_ADDRESS = "No address provided"
NO_ORDERS = "No orders found for user "


def validate_orders(orders: DataFrame) -> DataFrame:
    """Total each order's nested item prices (a null price is 0) and record why it fails.

    ``error`` is set when the item list is null or empty (the total is then null), or else
    when the total is not positive. A null ``user_id`` becomes 0 and a null address becomes
    a placeholder.
    """
    items = F.col("items")
    empty = items.isNull() | (F.size(items) == 0)
    total = F.aggregate(items, F.lit(0.0), lambda acc, it: acc + F.coalesce(it["price"], F.lit(0.0)))
    total = F.when(empty, F.lit(None).cast("double")).otherwise(total)
    return orders.select(
        "order_id",
        F.coalesce(F.col("user_id"), F.lit(0)).cast("bigint").alias("user_id"),
        total.alias("total"),
        F.coalesce(F.col("address"), F.lit(NO_ADDRESS)).alias("address"),
        F.when(empty, F.lit(ORDER_EMPTY)).when(total <= 0, F.lit(ORDER_NOT_POSITIVE)).alias("error"),
        F.col("user_id").alias("_raw_user"),
    )


def user_order_metrics(validated: DataFrame, users: DataFrame) -> DataFrame:
    """Spending per account over valid orders, plus accounts without valid orders flagged.

    Valid orders are reduced per user first (a map-side partial aggregate, so a heavy
    reseller account is combined before the shuffle); only then is the small result outer-
    joined to the accounts.
    """
    valid = validated.filter(F.col("error").isNull() & F.col("_raw_user").isNotNull())
    per_user = valid.groupBy(F.col("_raw_user").alias("user_id")).agg(
        F.sum("total").alias("total_spent"), F.count(F.lit(1)).alias("num_orders")
    )
    ids = users.select("user_id").distinct()
    joined = ids.join(per_user, "user_id", "full")
    return joined.select(
        "user_id",
        "total_spent",
        (F.col("total_spent") / F.col("num_orders")).alias("average_order"),
        F.col("num_orders").cast("bigint").alias("num_orders"),
        F.when(F.col("num_orders").isNull(), F.concat(F.lit(NO_ORDERS), F.col("user_id").cast("string"))).alias("error"),
    )
