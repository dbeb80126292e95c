"""A reporting workload over the order star schema (nation, customer, orders, lineitem, part,
supplier), written with the DataFrame API.

Text literals match regardless of letter case: both sides are lower-cased, with no trimming.
Joins are planned by Catalyst. The dimension tables (nation, supplier, part) are broadcast
when AQE sees that they are small, and fact-to-fact joins stay sort-merge joins on their keys.
Each job has a DuckDB statement of the same answer in a ``*_SQL`` constant.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.tables import load


def _t(spark, base, name):
    return load(spark, base, name)


def _nocase_eq(c, literal: str):
    return F.lower(F.col(c)) == F.lit(literal.lower())


def sql_avg_by_dimension(spark: SparkSession, base: str) -> DataFrame:
    c, n = _t(spark, base, "customer"), _t(spark, base, "nation")
    return (
        c.join(n, c.c_nationkey == n.n_nationkey)
        .groupBy("n_nationkey", "n_name")
        .agg(F.avg("c_acctbal").alias("avg_acctbal"))
        .orderBy(F.col("avg_acctbal").asc_nulls_first(), "n_nationkey")
    )


SQL_AVG_BY_DIMENSION_SQL = """
select n_nationkey, n_name, avg(c_acctbal) as avg_acctbal
from customer join nation on c_nationkey = n_nationkey group by n_nationkey, n_name order by avg_acctbal, n_nationkey
"""


def sql_projection(spark: SparkSession, base: str) -> DataFrame:
    return _t(spark, base, "part").select("p_name", "p_partkey")


SQL_PROJECTION_SQL = "select p_name, p_partkey from part"


def sql_equals_nocase(spark: SparkSession, base: str, segment: str = "building") -> DataFrame:
    return _t(spark, base, "customer").filter(_nocase_eq("c_mktsegment", segment)).select("c_custkey", "c_name", "c_mktsegment")


SQL_EQUALS_NOCASE_SQL = "select c_custkey, c_name, c_mktsegment from customer where lower(c_mktsegment) = 'building'"


def sql_count_by_bridge(spark: SparkSession, base: str) -> DataFrame:
    s, li = _t(spark, base, "supplier"), _t(spark, base, "lineitem")
    return (
        s.join(li, s.s_suppkey == li.l_suppkey)
        .groupBy("s_suppkey")
        .agg(F.countDistinct("l_orderkey").alias("n_orders"))
    )


SQL_COUNT_BY_BRIDGE_SQL = """
select s_suppkey, count(distinct l_orderkey) as n_orders from supplier join lineitem on s_suppkey = l_suppkey group by s_suppkey
"""


def sql_like_exact(spark: SparkSession, base: str, pattern: str = "1-urgent") -> DataFrame:
    return _t(spark, base, "orders").filter(_nocase_eq("o_orderpriority", pattern)).select("o_orderkey", "o_orderpriority")


SQL_LIKE_EXACT_SQL = "select o_orderkey, o_orderpriority from orders where lower(o_orderpriority) = '1-urgent'"


def sql_like_contains(spark: SparkSession, base: str, word: str = "brass") -> DataFrame:
    return _t(spark, base, "part").filter(F.lower("p_type").contains(word.lower())).select("p_partkey", "p_type")


SQL_LIKE_CONTAINS_SQL = "select p_partkey, p_type from part where contains(lower(p_type), 'brass')"


def sql_distinct_join(spark: SparkSession, base: str) -> DataFrame:
    s, li = _t(spark, base, "supplier"), _t(spark, base, "lineitem")
    return s.join(li, s.s_suppkey == li.l_suppkey).groupBy("s_name").agg(F.min("l_orderkey").alias("min_orderkey"))


SQL_DISTINCT_JOIN_SQL = """
select s_name, min(l_orderkey) as min_orderkey from supplier join lineitem on s_suppkey = l_suppkey group by s_name
"""


def sql_computed_order(spark: SparkSession, base: str) -> DataFrame:
    li = _t(spark, base, "lineitem")
    return li.select(
        "l_orderkey", "l_linenumber", (F.col("l_extendedprice") * (1 - F.col("l_discount"))).alias("net_price")
    ).orderBy(F.col("net_price").desc_nulls_last())


SQL_COMPUTED_ORDER_SQL = """
select l_orderkey, l_linenumber, l_extendedprice * (1 - l_discount) as net_price from lineitem order by net_price desc nulls last
"""


def sql_lookup_like(spark: SparkSession, base: str, nation: str = "germany") -> DataFrame:
    c, n = _t(spark, base, "customer"), _t(spark, base, "nation")
    return c.join(n.filter(_nocase_eq("n_name", nation)), c.c_nationkey == n.n_nationkey).select("c_custkey", "c_name")


SQL_LOOKUP_LIKE_SQL = """
select c_custkey, c_name from customer join nation on c_nationkey = n_nationkey where lower(n_name) = 'germany'
"""


def sql_avg_ranked(spark: SparkSession, base: str) -> DataFrame:
    return (
        _t(spark, base, "orders")
        .groupBy("o_orderpriority")
        .agg(F.avg("o_totalprice").alias("avg_totalprice"))
        .orderBy(F.col("avg_totalprice").desc_nulls_last(), F.col("o_orderpriority").asc_nulls_first())
    )


SQL_AVG_RANKED_SQL = """
select o_orderpriority, avg(o_totalprice) as avg_totalprice from orders group by o_orderpriority
order by avg_totalprice desc nulls last, o_orderpriority nulls first
"""


def sql_argmin(spark: SparkSession, base: str) -> DataFrame:
    p = _t(spark, base, "part").filter(F.col("p_retailprice").isNotNull())
    best = p.agg(F.min_by(F.struct("p_partkey", "p_name", "p_retailprice"), F.struct("p_retailprice", "p_partkey")).alias("b"))
    return best.filter(F.col("b").isNotNull()).select("b.p_partkey", "b.p_name", "b.p_retailprice")


SQL_ARGMIN_SQL = """
select p_partkey, p_name, p_retailprice from part where p_retailprice is not null order by p_retailprice, p_partkey limit 1
"""


def sql_filtered_avg(spark: SparkSession, base: str, status: str = "f") -> DataFrame:
    o = _t(spark, base, "orders").filter(_nocase_eq("o_orderstatus", status))
    return o.agg(F.min("o_orderstatus").alias("status_label"), F.avg("o_totalprice").alias("avg_totalprice"))


SQL_FILTERED_AVG_SQL = """
select min(o_orderstatus) as status_label, avg(o_totalprice) as avg_totalprice from orders where lower(o_orderstatus) = 'f'
"""


def sql_or_group(spark: SparkSession, base: str, segments: Sequence[str] = ("building", "automobile")) -> DataFrame:
    c = _t(spark, base, "customer")
    cond = _nocase_eq("c_mktsegment", segments[0])
    for s in segments[1:]:
        cond = cond | _nocase_eq("c_mktsegment", s)
    return (
        c.filter(cond)
        .groupBy("c_nationkey")
        .agg(F.count(F.lit(1)).alias("n_customers"), F.avg("c_acctbal").alias("avg_acctbal"))
        .orderBy(F.col("avg_acctbal").desc_nulls_last(), F.col("c_nationkey").asc_nulls_first())
    )


SQL_OR_GROUP_SQL = """
select c_nationkey, count(*) as n_customers, avg(c_acctbal) as avg_acctbal from customer
where lower(c_mktsegment) = 'building' or lower(c_mktsegment) = 'automobile'
group by c_nationkey order by avg_acctbal desc nulls last
"""


def sql_count_ranked(spark: SparkSession, base: str) -> DataFrame:
    o, li = _t(spark, base, "orders"), _t(spark, base, "lineitem")
    return (
        o.join(li, o.o_orderkey == li.l_orderkey)
        .groupBy("o_orderkey")
        .agg(F.count("l_partkey").alias("n_lines"))
        .orderBy(F.col("n_lines").desc(), "o_orderkey")
    )


SQL_COUNT_RANKED_SQL = """
select o_orderkey, count(l_partkey) as n_lines from orders join lineitem on o_orderkey = l_orderkey
group by o_orderkey order by n_lines desc, o_orderkey
"""


def sql_three_way_join(spark: SparkSession, base: str) -> DataFrame:
    n, c, o = _t(spark, base, "nation"), _t(spark, base, "customer"), _t(spark, base, "orders")
    return (
        n.join(c, n.n_nationkey == c.c_nationkey)
        .join(o, c.c_custkey == o.o_custkey)
        .select("n_name", "o_orderpriority")
        .distinct()
        .orderBy(F.col("n_name").asc_nulls_first(), F.col("o_orderpriority").asc_nulls_first())
    )


SQL_THREE_WAY_JOIN_SQL = """
select distinct n_name, o_orderpriority from nation join customer on n_nationkey = c_nationkey
join orders on c_custkey = o_custkey order by n_name, o_orderpriority
"""


def sql_filtered_group(spark: SparkSession, base: str, status: str = "o") -> DataFrame:
    o = _t(spark, base, "orders").filter(_nocase_eq("o_orderstatus", status))
    return o.groupBy("o_orderpriority").agg(
        F.min("o_orderstatus").alias("status_label"), F.avg("o_totalprice").alias("avg_totalprice")
    )


SQL_FILTERED_GROUP_SQL = """
select o_orderpriority, min(o_orderstatus) as status_label, avg(o_totalprice) as avg_totalprice
from orders where lower(o_orderstatus) = 'o' group by o_orderpriority
"""


def sql_join_is_null(spark: SparkSession, base: str) -> DataFrame:
    o, li = _t(spark, base, "orders"), _t(spark, base, "lineitem")
    missing = li.filter(F.col("l_quantity").isNull()).select(F.col("l_orderkey").alias("o_orderkey"))
    return o.select("o_orderkey").join(missing, "o_orderkey", "left_semi")


SQL_JOIN_IS_NULL_SQL = """
select distinct o_orderkey from orders join lineitem on o_orderkey = l_orderkey where l_quantity is null
"""


def sql_not_exists(spark: SparkSession, base: str) -> DataFrame:
    n, c = _t(spark, base, "nation"), _t(spark, base, "customer").select("c_nationkey").distinct()
    return n.join(c, n.n_nationkey == c.c_nationkey, "left_anti").select("n_nationkey", "n_name")


SQL_NOT_EXISTS_SQL = """
select n_nationkey, n_name from nation where not exists (select 1 from customer where c_nationkey = n_nationkey)
"""


def sql_unused_items(spark: SparkSession, base: str) -> DataFrame:
    p, li = _t(spark, base, "part"), _t(spark, base, "lineitem").select("l_partkey").distinct()
    return p.join(li, p.p_partkey == li.l_partkey, "left_anti").select("p_partkey", "p_retailprice")


SQL_UNUSED_ITEMS_SQL = """
select p_partkey, p_retailprice from part where not exists (select 1 from lineitem where l_partkey = p_partkey)
"""


# Statements run by the batch job: each is plain Spark SQL over tables registered by name.
BATCH_TABLES = ["nation", "customer", "orders", "lineitem", "part", "supplier"]
BATCH_STATEMENTS = [
    "SELECT n_name, count(*) AS n_customers FROM customer JOIN nation ON c_nationkey = n_nationkey GROUP BY n_name",
    "SELECT o_orderpriority, avg(o_totalprice) AS avg_total FROM orders GROUP BY o_orderpriority",
    "SELECT l_returnflag, l_linestatus, sum(l_quantity) AS qty, count(*) AS n FROM lineitem GROUP BY l_returnflag, l_linestatus",
    "SELECT p_brand, max(p_retailprice) AS top_price FROM part GROUP BY p_brand",
    "SELECT * FROM no_such_table",
]


def sql_statement_batch(spark: SparkSession, base: str, statements: Sequence[str] = BATCH_STATEMENTS) -> DataFrame:
    """Register tables by name, run each statement unchanged, and report where its result is and its shape, or its error.

    The statements run as they are given (no lower-casing and no splitting inside literals).
    Each result is written as a table of its own; only its row count and its column list come back
    to the driver.
    """
    from quarry.sources.sql import run_statements

    return run_statements(spark, {t: load(spark, base, t) for t in BATCH_TABLES}, statements)
