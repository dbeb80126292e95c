"""Jobs over shop accounts, nested web orders and daily prices: constraint reports,
order validation and per-account spending.

Web orders are sent at least once, so jobs that count an order once deduplicate on
``order_id`` (copies are identical).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import quality as qc
from quarry.operators import relational as rel
from quarry.session import reliable, scratch_path
from quarry.sources.writers import write_tables
from quarry.tables import load


def users(spark: SparkSession, base: str) -> DataFrame:
    return load(spark, base, "shop_users")


def unique_orders(spark: SparkSession, base: str) -> DataFrame:
    return load(spark, base, "web_orders").dropDuplicates(["order_id"])


def null_column_report(spark: SparkSession, base: str) -> DataFrame:
    return qc.null_columns(users(spark, base))


NULL_COLUMN_REPORT_SQL = "\nunion all\n".join(
    f"select '{c}' as column_name, '{k}' as data_type, count_if({c} is null) as n_nulls, "
    f"count_if({c} is null) = count(*) as all_null, count_if({c} is null) > 0 as any_null from shop_users"
    for c, k in [("user_id", "numeric"), ("user_name", "text"), ("email", "text"), ("region", "text"), ("plan", "text"),
                 ("age", "numeric"), ("monthly_spend", "numeric"), ("visits", "numeric"), ("bio", "text"), ("joined_at", "other")]
)

ACCOUNT_RULES_NOT_NULL = ["email", "region", "plan", "age"]
ACCOUNT_RULES_MAX_LENGTH = {"user_name": 25, "email": 50, "bio": 1000}


def check_account_columns(spark: SparkSession, base: str) -> DataFrame:
    return qc.check_columns(users(spark, base), ACCOUNT_RULES_NOT_NULL, ACCOUNT_RULES_MAX_LENGTH)


CHECK_ACCOUNT_COLUMNS_SQL = "\nunion all\n".join(
    [f"select 'not_null' as rule, '{c}' as column_name, count_if({c} is null) as n_violations from shop_users"
     for c in ACCOUNT_RULES_NOT_NULL]
    + [f"select 'max_length', '{c}', count_if(length({c}) > {n}) from shop_users" for c, n in ACCOUNT_RULES_MAX_LENGTH.items()]
)


def check_price_keys(spark: SparkSession, base: str) -> DataFrame:
    return qc.check_primary_key(load(spark, base, "daily_prices"), ["trade_date", "asset"])


CHECK_PRICE_KEYS_SQL = """
select trade_date, asset, count(*) as n_rows from daily_prices group by trade_date, asset
having count(*) > 1 or bool_or(trade_date is null or asset is null)
"""


def check_order_keys(spark: SparkSession, base: str) -> DataFrame:
    return qc.check_primary_key(load(spark, base, "web_orders"), ["order_id"])


CHECK_ORDER_KEYS_SQL = """
select order_id, count(*) as n_rows from web_orders group by order_id having count(*) > 1 or order_id is null
"""


def check_order_accounts(spark: SparkSession, base: str) -> DataFrame:
    o = unique_orders(spark, base).select("order_id", "user_id")
    return qc.check_foreign_key(o, users(spark, base), "user_id", "user_id").select("order_id", "user_id")


CHECK_ORDER_ACCOUNTS_SQL = """
select distinct order_id, user_id from web_orders o
where user_id is not null and not exists (select 1 from shop_users u where u.user_id = o.user_id)
"""


def orders_accounts_outer_join(spark: SparkSession, base: str) -> DataFrame:
    o = unique_orders(spark, base).select("order_id", "user_id", "placed_at")
    u = users(spark, base).select("user_id", "user_name", "plan")
    # A left join can split the orders of a large account over tasks, which a full join can't.
    with_order = rel.join_tables(o, u, "user_id", "user_id", "left", null_safe=True)
    ordered = o.select(F.col("user_id").alias("_ordered")).distinct()
    idle = u.join(ordered, F.col("user_id").eqNullSafe(F.col("_ordered")), "left_anti")
    return with_order.unionByName(idle, allowMissingColumns=True)


ORDERS_ACCOUNTS_OUTER_JOIN_SQL = """
with o as (select distinct order_id, user_id, placed_at from web_orders)
select o.order_id, coalesce(o.user_id, u.user_id) as user_id, o.placed_at, u.user_name, u.plan
from o full outer join shop_users u on o.user_id is not distinct from u.user_id
"""


def _validated(spark, base) -> DataFrame:
    """Validated orders, one per order_id. Validation runs per row before the deduplication
    (copies are identical), so the shuffle carries the totals, not the item arrays."""
    return qc.validate_orders(load(spark, base, "web_orders")).dropDuplicates(["order_id"])


def order_validation_report(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Each distinct order's total or error.

    Writes valid orders, failed orders and the metrics of every account to
    ``out_dir``, by default a new folder under the checkpoint root.
    """
    validated = reliable(_validated(spark, base))
    result = validated.drop("_raw_user")
    write_tables(
        {
            "valid_orders": result.filter(F.col("error").isNull()),
            "failed_orders": result.filter(F.col("error").isNotNull()),
            "user_metrics": qc.user_order_metrics(validated, users(spark, base)),
        },
        out_dir or scratch_path(spark, "order-validation"),
    )
    return result


ORDER_VALIDATION_REPORT_SQL = """
with o as (select distinct on (order_id) * from web_orders),
     t as (select order_id, coalesce(user_id, 0) as user_id,
                  case when items is null or len(items) = 0 then null
                       else list_sum([coalesce(x.price, 0.0) for x in items]) end as total,
                  coalesce(address, 'No address provided') as address,
                  items is null or len(items) = 0 as empty
           from o)
select order_id, user_id, total, address,
  case when empty then 'Order must contain items' when total <= 0 then 'Order total must be positive' end as error
from t
"""


def user_order_metrics(spark: SparkSession, base: str) -> DataFrame:
    validated = _validated(spark, base)
    return qc.user_order_metrics(validated, users(spark, base))


USER_ORDER_METRICS_SQL = """
with o as (select distinct on (order_id) * from web_orders),
     t as (select user_id, list_sum([coalesce(x.price, 0.0) for x in items]) as total from o
           where items is not null and len(items) > 0 and user_id is not null),
     v as (select user_id, sum(total) as total_spent, count(*) as num_orders from t where total > 0 group by user_id),
     ids as (select user_id from shop_users union select user_id from v)
select ids.user_id, v.total_spent, v.total_spent / v.num_orders as average_order, v.num_orders,
  case when v.num_orders is null then 'No orders found for user ' || ids.user_id end as error
from ids left join v using (user_id)
"""


# Keys of the order database: primary key, and for each foreign key its parent table and column.
ORDER_KEYS = {
    "region": (["r_regionkey"], {}),
    "nation": (["n_nationkey"], {"n_regionkey": ("region", "r_regionkey")}),
    "customer": (["c_custkey"], {"c_nationkey": ("nation", "n_nationkey")}),
    "supplier": (["s_suppkey"], {"s_nationkey": ("nation", "n_nationkey")}),
    "part": (["p_partkey"], {}),
    "orders": (["o_orderkey"], {"o_custkey": ("customer", "c_custkey")}),
    "lineitem": (["l_orderkey", "l_linenumber"], {
        "l_orderkey": ("orders", "o_orderkey"), "l_partkey": ("part", "p_partkey"), "l_suppkey": ("supplier", "s_suppkey")}),
}


def schema_constraint_report(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """For each declared key of the order database, how many rows lack it and how many others break it.

    Writes every offending row, as JSON with the constraint it breaks, to the table ``quarantine`` in ``out_dir``, by
    default a new folder under the checkpoint root.
    """
    tables = {name: load(spark, base, name) for name in ORDER_KEYS}
    broken = [
        qc.broken_constraints(tables[name], primary, {c: (tables[parent], key) for c, (parent, key) in foreign.items()})
        .select(F.lit(name).alias("table_name"), "*") for name, (primary, foreign) in ORDER_KEYS.items()]
    out_dir = out_dir or scratch_path(spark, "constraints")
    write_tables({"quarantine": reduce(DataFrame.union, broken)}, out_dir)
    counts = spark.read.parquet(f"{out_dir}/quarantine").groupBy("table_name", "rule", "columns").agg(
        F.count_if("missing").alias("n_null"), F.count_if(~F.col("missing")).alias("n_bad"))
    declared = [(name, "primary_key", ",".join(primary)) for name, (primary, _) in ORDER_KEYS.items()]
    declared += [(name, "foreign_key", column) for name, (_, foreign) in ORDER_KEYS.items() for column in foreign]
    declared = spark.createDataFrame(declared, "table_name string, rule string, columns string")
    return declared.join(counts, declared.columns, "left").fillna(0, ["n_null", "n_bad"])


SCHEMA_CONSTRAINT_REPORT_SQL = "\nunion all\n".join(
    [f"select '{t}' as table_name, 'primary_key' as rule, '{','.join(p)}' as columns, "
     f"coalesce(sum(n) filter (where {' or '.join(f'{c} is null' for c in p)}), 0)::bigint as n_null, "
     f"coalesce(sum(n) filter (where n > 1 and {' and '.join(f'{c} is not null' for c in p)}), 0)::bigint as n_bad "
     f"from (select {', '.join(p)}, count(*) as n from {t} group by all)" for t, (p, _) in ORDER_KEYS.items()]
    + [f"select '{t}', 'foreign_key', '{c}', count_if({c} is null), "
       f"count_if({c} is not null and not exists (select 1 from {parent} where {key} = {c})) from {t}"
       for t, (_, f) in ORDER_KEYS.items() for c, (parent, key) in f.items()]
)
