"""Jobs over the shop purchase export.

The export is at-least-once: a purchase may appear as several identical copies. Jobs that
say "identical copies count once" deduplicate on ``purchase_id`` first; the others use the
rows as stored. Ingestion order is ``(ingested_at, purchase_id)``.

Each job takes ``(spark, base_dir)`` and returns a DataFrame. Where the answer can be stated
in SQL, a ``*_SQL`` constant beside the job gives it as DuckDB SQL over the same tables; the
tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.scalar import nan_to_null, safe_divide, scale
from quarry.operators import aggregates as agg
from quarry.operators import ordering as od
from quarry.operators import relational as rel
from quarry.operators import windows as win
from quarry.tables import load

INGEST_ORDER = ["ingested_at", "purchase_id"]
PURCHASE_COLUMNS = ["purchase_id", "buyer", "state", "purchase", "revenue", "channel", "booked_at", "ingested_at"]


def purchases(spark: SparkSession, base: str) -> DataFrame:
    return load(spark, base, "purchases")


def unique_purchases(spark: SparkSession, base: str, where=None) -> DataFrame:
    """One row per purchase_id (copies are identical, so any copy will do).

    ``where`` is applied before the deduplication: copies are identical, so the result is the
    same, and the filter reaches the Parquet scan instead of running after a shuffle.
    """
    df = purchases(spark, base)
    if where is not None:
        df = df.filter(where)
    return df.dropDuplicates(["purchase_id"])


# ---------------------------------------------------------------- row numbers and order

def purchase_row_numbers(spark: SparkSession, base: str) -> DataFrame:
    """Dense row number 1..n in ingestion order, without a single-partition window."""
    return od.with_row_number(purchases(spark, base), INGEST_ORDER, "row_number")


PURCHASE_ROW_NUMBERS_SQL = "select row_number() over (order by ingested_at, purchase_id) as row_number, * from purchases"


def sorted_purchases(spark: SparkSession, base: str) -> DataFrame:
    """Stable sort: state ascending, purchase descending, nulls smallest; ties keep ingestion order."""
    return od.sort_rows(purchases(spark, base), [("state", True), ("purchase", False)], INGEST_ORDER, "position")


SORTED_PURCHASES_SQL = """
select row_number() over (order by state asc nulls first, purchase desc nulls last, ingested_at, purchase_id) as position, *
from purchases
"""


def ingest_head_tail(spark: SparkSession, base: str, n: int = 10) -> DataFrame:
    """The first and last ``n`` rows in ingestion order, each with its position in the table."""
    df = purchases(spark, base).select("purchase_id", "ingested_at", "purchase")
    head = od.head_rows(df, INGEST_ORDER, n).withColumn("side", F.lit("head"))
    tail = od.tail_rows(df, INGEST_ORDER, n).withColumn("side", F.lit("tail"))
    cols = ["side", "position", "purchase_id", "ingested_at", "purchase"]
    return head.select(*cols).unionByName(tail.select(*cols))


INGEST_HEAD_TAIL_SQL = """
with o as (select purchase_id, ingested_at, purchase,
                  row_number() over (order by ingested_at, purchase_id) as position,
                  count(*) over () as n from purchases)
select 'head' as side, position, purchase_id, ingested_at, purchase from o where position <= 10
union all
select 'tail' as side, position, purchase_id, ingested_at, purchase from o where position > n - 10
"""


def first_seen_states(spark: SparkSession, base: str) -> DataFrame:
    """Distinct states in first-seen ingestion order, with the first row's position."""
    numbered = od.ranked(purchases(spark, base).select("state", *INGEST_ORDER), INGEST_ORDER, "rn")
    first = numbered.groupBy("state").agg(F.min(F.struct("rn", "ingested_at")).alias("f"))
    return first.select("state", F.col("f.rn").alias("first_position"), F.col("f.ingested_at").alias("first_seen_at"))


FIRST_SEEN_STATES_SQL = """
with o as (select state, ingested_at, row_number() over (order by ingested_at, purchase_id) as rn from purchases)
select state, min(rn) as first_position, arg_min(ingested_at, rn) as first_seen_at from o group by state
"""


def buyer_first_purchase(spark: SparkSession, base: str) -> DataFrame:
    """Each buyer's first purchase by ``(booked_at, purchase_id)``; a null buyer is one key."""
    return agg.first_by_key(purchases(spark, base), ["buyer"], ["booked_at", "purchase_id"])


BUYER_FIRST_PURCHASE_SQL = """
select * exclude (rn) from (
  select *, row_number() over (partition by buyer order by booked_at, purchase_id) as rn from purchases)
where rn = 1
"""


def largest_purchases(spark: SparkSession, base: str, n: int = 100) -> DataFrame:
    df = unique_purchases(spark, base).select("purchase_id", "purchase")
    big = od.top_n(df, "purchase", n, largest=True, tie=["purchase_id"]).withColumn("side", F.lit("largest"))
    small = od.top_n(df, "purchase", n, largest=False, tie=["purchase_id"]).withColumn("side", F.lit("smallest"))
    cols = [F.col("side"), F.col("rank").cast("int"), F.col("purchase_id"), F.col("purchase")]
    return big.select(*cols).unionByName(small.select(*cols))


LARGEST_PURCHASES_SQL = """
with u as (select distinct purchase_id, purchase from purchases where purchase is not null)
select * from (
  select 'largest' as side, cast(row_number() over (order by purchase desc, purchase_id) as int) as rank, purchase_id, purchase from u
  union all
  select 'smallest', cast(row_number() over (order by purchase asc, purchase_id) as int), purchase_id, purchase from u)
where rank <= 100
"""


# ---------------------------------------------------------------- filters and cleaning

def purchase_condition_filter(spark: SparkSession, base: str) -> DataFrame:
    conds = [("state", "==", "Ohio"), ("purchase", ">=", 50000), ("revenue", "<", 20000), ("channel", "!=", "partner")]
    return rel.filter_conditions(purchases(spark, base), conds)


PURCHASE_CONDITION_FILTER_SQL = """
select * from purchases
where state = 'Ohio' and purchase >= 50000 and revenue < 20000 and not isnan(revenue) and channel <> 'partner'
"""

PURCHASE_PREDICATE = "channel = 'web' AND purchase > 100000 OR state = 'Rhode Island'"


def purchase_expression_filter(spark: SparkSession, base: str, predicate: str = PURCHASE_PREDICATE) -> DataFrame:
    return rel.filter_expression(purchases(spark, base), predicate)


PURCHASE_EXPRESSION_FILTER_SQL = """
select * from purchases where (channel = 'web' and purchase > 100000) or state = 'Rhode Island'
"""


def complete_purchases(spark: SparkSession, base: str) -> DataFrame:
    return rel.drop_na(purchases(spark, base))


COMPLETE_PURCHASES_SQL = """
select * from purchases
where purchase_id is not null and buyer is not null and state is not null and purchase is not null
  and revenue is not null and not isnan(revenue) and channel is not null and booked_at is not null and ingested_at is not null
"""


def filled_purchases(spark: SparkSession, base: str) -> DataFrame:
    return rel.fill_na(purchases(spark, base), {"buyer": "unknown", "state": "unknown", "purchase": 0, "revenue": 0.0})


FILLED_PURCHASES_SQL = """
select purchase_id, coalesce(buyer, 'unknown') as buyer, coalesce(state, 'unknown') as state,
       coalesce(purchase, 0) as purchase,
       case when revenue is null or isnan(revenue) then 0.0 else revenue end as revenue,
       channel, booked_at, ingested_at
from purchases
"""


def purchase_size_bands(spark: SparkSession, base: str) -> DataFrame:
    df = unique_purchases(spark, base)
    band = rel.bands(F.col("purchase"), [(0, "refund"), (10000, "small"), (100000, "medium"), (None, "large")])
    return df.select("purchase_id", "purchase", band.alias("band"))


PURCHASE_SIZE_BANDS_SQL = """
select distinct purchase_id, purchase,
  case when purchase < 0 then 'refund' when purchase < 10000 then 'small'
       when purchase < 100000 then 'medium' when purchase >= 100000 then 'large' end as band
from purchases
"""


def purchase_margin_ratio(spark: SparkSession, base: str) -> DataFrame:
    df = unique_purchases(spark, base)
    return df.select(
        "purchase_id",
        safe_divide(nan_to_null("revenue"), "purchase").alias("margin"),
        scale("purchase", 0.001).alias("purchase_k"),
    )


PURCHASE_MARGIN_RATIO_SQL = """
select distinct purchase_id,
  case when revenue is null or isnan(revenue) or purchase is null then null
       when purchase = 0 then 0.0 else revenue / purchase end as margin,
  purchase * 0.001 as purchase_k
from purchases
"""


# ---------------------------------------------------------------- grouped statistics

def purchase_group_stats(spark: SparkSession, base: str) -> DataFrame:
    return agg.group_aggregate(purchases(spark, base), ["state", "channel"], ["purchase", "revenue"])


def _stats_sql(col: str, expr: str) -> str:
    return (f"coalesce(sum({expr}), 0.0) as {col}_sum, coalesce(min({expr}), 0.0) as {col}_min, "
            f"coalesce(max({expr}), 0.0) as {col}_max, coalesce(avg({expr}), 0.0) as {col}_avg, "
            f"coalesce(stddev_pop({expr}), 0.0) as {col}_std")


PURCHASE_GROUP_STATS_SQL = f"""
select state, channel,
  {_stats_sql('purchase', 'cast(purchase as double)')},
  {_stats_sql('revenue', "case when isnan(revenue) then null else revenue end")}
from purchases group by state, channel
"""


def purchase_column_profile(spark: SparkSession, base: str) -> DataFrame:
    return agg.column_profile(purchases(spark, base), ["purchase", "revenue"])


PURCHASE_COLUMN_PROFILE_SQL = "\nunion all\n".join(
    f"select '{c}' as column_name, count(*) as n_rows, count({e}) as n_non_null, "
    + (f"coalesce(sum({e}), 0.0) as total, coalesce(sum({e}), 0.0) / count(*) as avg_all, "
       f"case when count({e}) = 0 then null else coalesce(sum({e}), 0.0) / count({e}) end as avg_non_null"
       if c in ("purchase", "revenue") else
       "cast(null as double) as total, cast(null as double) as avg_all, cast(null as double) as avg_non_null")
    + " from purchases"
    for c, e in [("purchase_id", "purchase_id"), ("buyer", "buyer"), ("state", "state"),
                 ("purchase", "cast(purchase as double)"),
                 ("revenue", "case when isnan(revenue) then null else revenue end"),
                 ("channel", "channel"), ("booked_at", "booked_at"), ("ingested_at", "ingested_at")]
)


def purchase_quantiles(spark: SparkSession, base: str) -> DataFrame:
    df = unique_purchases(spark, base, F.col("purchase").isNotNull())
    q = od.exact_quantiles(df, ["state"], "purchase", [0.25, 0.5, 0.75, 0.99], ["p25", "p50", "p75", "p99"])
    return q.select("state", "p25", "p50", "p75", "p99")


PURCHASE_QUANTILES_SQL = """
with u as (select distinct purchase_id, state, purchase from purchases where purchase is not null)
select state, quantile_cont(purchase, 0.25) as p25, quantile_cont(purchase, 0.5) as p50,
       quantile_cont(purchase, 0.75) as p75, quantile_cont(purchase, 0.99) as p99
from u group by state
"""


def approx_purchase_quantiles(spark: SparkSession, base: str, accuracy: int = 10000) -> DataFrame:
    """Sketch-based median and 99th percentile per state; rank error at most ``1/accuracy``."""
    df = unique_purchases(spark, base, F.col("purchase").isNotNull())
    return df.groupBy("state").agg(
        F.count(F.lit(1)).alias("n_values"),
        F.percentile_approx("purchase", [0.5, 0.99], accuracy).alias("_q"),
    ).select("state", "n_values", F.col("_q")[0].cast("bigint").alias("p50"), F.col("_q")[1].cast("bigint").alias("p99"))


def describe_purchases(spark: SparkSession, base: str) -> DataFrame:
    return agg.describe(purchases(spark, base), ["purchase", "revenue"])


def _describe_sql(e: str) -> str:
    return f"""[count({e}), round(avg({e}), 6), round(stddev_pop({e}), 6), round(min({e}), 6),
      round(quantile_cont({e}, 0.25), 6), round(quantile_cont({e}, 0.5), 6), round(quantile_cont({e}, 0.75), 6),
      round(max({e}), 6)]"""


DESCRIBE_PURCHASES_SQL = f"""
with s as (select {_describe_sql('cast(purchase as double)')} as p,
                  {_describe_sql('case when isnan(revenue) then null else revenue end')} as r from purchases),
     l as (select unnest(['count','mean','std','min','25%','50%','75%','max']) as statistic,
                  unnest(p) as purchase, unnest(r) as revenue from s)
select statistic, cast(purchase as double) as purchase, cast(revenue as double) as revenue from l
"""


def top_buyers_modes(spark: SparkSession, base: str) -> DataFrame:
    df = unique_purchases(spark, base, F.col("buyer").isNotNull())
    return agg.modes(df, ["state"], "buyer", "n_purchases")


TOP_BUYERS_MODES_SQL = """
with u as (select distinct purchase_id, state, buyer from purchases where buyer is not null),
     c as (select state, buyer, count(*) as n_purchases from u group by state, buyer)
select state, buyer, n_purchases from c
where n_purchases = (select max(n_purchases) from c c2 where c2.state is not distinct from c.state)
"""


def channel_shares(spark: SparkSession, base: str) -> DataFrame:
    df = unique_purchases(spark, base)
    return agg.value_distribution(df, "channel", "n_purchases", "share_pct").orderBy("channel")


CHANNEL_SHARES_SQL = """
with u as (select distinct purchase_id, channel from purchases)
select channel, count(*) as n_purchases, 100.0 * count(*) / (select count(*) from u) as share_pct
from u group by channel order by channel
"""


def purchase_state_report(spark: SparkSession, base: str, min_purchase: int = 100000) -> DataFrame:
    """Purchases above ``min_purchase`` summarised per state (as stored), ordered by mean."""
    df = unique_purchases(spark, base, F.col("purchase") > min_purchase)
    v = F.col("purchase").cast("double")
    out = df.groupBy("state").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.sum(v).alias("purchase_sum"),
        F.min(v).alias("purchase_min"),
        F.max(v).alias("purchase_max"),
        F.avg(v).alias("purchase_avg"),
        F.stddev_pop(v).alias("purchase_std"),
    )
    return out.orderBy(F.col("purchase_avg").asc(), F.col("state").asc_nulls_first())


PURCHASE_STATE_REPORT_SQL = """
with u as (select distinct purchase_id, state, purchase from purchases where purchase > 100000)
select state, count(*) as n_rows, sum(purchase)::double as purchase_sum, min(purchase)::double as purchase_min,
       max(purchase)::double as purchase_max, avg(purchase) as purchase_avg, stddev_pop(purchase) as purchase_std
from u group by state order by purchase_avg, state nulls first
"""


# ---------------------------------------------------------------- running statistics

def buyer_running_stats(spark: SparkSession, base: str) -> DataFrame:
    """Running sum, previous-row change and trailing 3-row mean per buyer in booking order.

    Buyers are skewed (one account may hold a large share of all purchases), so the scan is
    split across range partitions rather than run as one window per buyer.
    """
    df = unique_purchases(spark, base, F.col("buyer").isNotNull()).select("purchase_id", "buyer", "booked_at", "purchase")
    return win.keyed_running_stats(df, "buyer", ["booked_at", "purchase_id"], "purchase", 3)


BUYER_RUNNING_STATS_SQL = """
with u as (select distinct purchase_id, buyer, booked_at, purchase from purchases where buyer is not null),
     w as (select *,
       sum(purchase) over (partition by buyer order by booked_at, purchase_id rows between unbounded preceding and current row) as rs,
       sum(coalesce(purchase, 0)) over (partition by buyer order by booked_at, purchase_id rows between 2 preceding and current row) as s3,
       row_number() over (partition by buyer order by booked_at, purchase_id) as rn,
       lag(purchase) over (partition by buyer order by booked_at, purchase_id) as prev
     from u)
select purchase_id, buyer, booked_at, purchase,
  case when purchase is null then null else coalesce(rs, 0)::double end as running_sum,
  case when rn >= 3 and purchase is not null then s3 / 3.0 end as moving_avg_3,
  case when prev is not null and prev <> 0 and purchase is not null then (purchase - prev)::double / prev end as prev_change
from w
"""


def daily_state_growth(spark: SparkSession, base: str) -> DataFrame:
    df = unique_purchases(spark, base, F.col("state").isNotNull() & F.col("purchase").isNotNull())
    daily = df.groupBy("state", F.to_date("booked_at").alias("day")).agg(
        F.sum(F.col("purchase").cast("double")).alias("day_total")
    )
    # One row per state and calendar day: the window is bounded by the calendar, not by rows.
    w = Window.partitionBy("state").orderBy("day")
    pct = win.percent_change("day_total", w)
    return daily.withColumn("pct_change", pct).withColumn("growth_index", win.growth_index(F.col("pct_change"), w))


DAILY_STATE_GROWTH_SQL = """
with u as (select distinct purchase_id, state, booked_at, purchase from purchases where state is not null and purchase is not null),
     d as (select state, cast(booked_at as date) as day, sum(purchase)::double as day_total from u group by all),
     p as (select *, lag(day_total) over (partition by state order by day) as prev,
                  row_number() over (partition by state order by day) as rn from d),
     c as (select *, case when prev <> 0 then (day_total - prev) / prev end as pct_change from p)
select state, day, day_total, pct_change,
  case when rn > 1 then coalesce(product(1 + pct_change) over (partition by state order by day rows between unbounded preceding and current row), 1.0) end as growth_index
from c
"""


# ---------------------------------------------------------------- sources

def combined_purchase_sources(spark: SparkSession, base: str) -> DataFrame:
    """The purchase table plus the purchases parsed from CSV uploads, union by name."""
    from quarry.plans.uploads import ingest_csv_uploads

    up = ingest_csv_uploads(spark, base).select(
        F.col("id").alias("purchase_id"), F.col("name").alias("buyer"), "state", "purchase", "revenue",
        "file_id", "line_no", "member",
    )
    p = purchases(spark, base).withColumn("purchase", F.col("purchase").cast("double"))
    return rel.concat_tables(p, up)


def purchase_export_merge(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    """Merge the export into a table keyed by purchase_id, one ingestion quarter at a time.

    The target defaults to a new folder under the session's checkpoint root. Rerunning with
    the same ``target`` resumes after the last committed batch and leaves the table unchanged.
    """
    from quarry.session import scratch_path
    from quarry.streaming.merge import merge_batches, read_target

    target = target or scratch_path(spark, "purchase-merge")
    quarter = F.concat(F.year("ingested_at").cast("string"), F.lit("-Q"), F.quarter("ingested_at").cast("string"))
    merge_batches(spark, purchases(spark, base), "purchase_id", quarter, target)
    return read_target(spark, target).select(*PURCHASE_COLUMNS)


PURCHASE_EXPORT_MERGE_SQL = "select distinct * from purchases"


# ---------------------------------------------------------------- data-quality reports

def clean_state_totals(spark: SparkSession, base: str) -> DataFrame:
    """Purchase totals per state after folding case and outer spaces, with the spellings seen.

    The state column has variants such as ``ohio`` and ``Ohio ``. The clean key is the
    trimmed, lower-cased text. Copies of a purchase count once, and null states are left out.
    """
    df = unique_purchases(spark, base, F.col("state").isNotNull())
    key = F.lower(F.trim(F.col("state")))
    return df.groupBy(key.alias("state_key")).agg(
        F.count(F.lit(1)).alias("n_purchases"),
        F.coalesce(F.sum(F.col("purchase").cast("double")), F.lit(0.0)).alias("purchase_total"),
        F.countDistinct("state").alias("n_spellings"),
        F.array_sort(F.collect_set("state")).alias("spellings"),
    )


CLEAN_STATE_TOTALS_SQL = """
with u as (select distinct purchase_id, state, purchase from purchases where state is not null)
select lower(trim(state)) as state_key, count(*) as n_purchases, coalesce(sum(purchase)::double, 0.0) as purchase_total,
       count(distinct state) as n_spellings, list_sort(list(distinct state)) as spellings
from u group by 1
"""


def late_ingestion_report(spark: SparkSession, base: str, late_days: int = 7) -> DataFrame:
    """Per channel and booking month: purchases, those ingested more than ``late_days`` days
    after booking, their share, and the longest delay in days."""
    df = unique_purchases(spark, base)
    delay = (F.unix_micros(F.col("ingested_at").cast("timestamp")) - F.unix_micros(F.col("booked_at").cast("timestamp"))) / 86400e6
    month = F.date_trunc("month", F.col("booked_at")).cast("date")
    return df.groupBy("channel", month.alias("month")).agg(
        F.count(F.lit(1)).alias("n_purchases"),
        F.count_if(delay > late_days).alias("n_late"),
        (F.lit(100.0) * F.count_if(delay > late_days) / F.count(F.lit(1))).alias("late_pct"),
        F.max(delay).alias("max_delay_days"),
    )


LATE_INGESTION_REPORT_SQL = """
with u as (select distinct purchase_id, channel, booked_at, ingested_at from purchases),
d as (select channel, date_trunc('month', booked_at)::date as month,
             (epoch_us(ingested_at) - epoch_us(booked_at)) / 86400e6 as delay from u)
select channel, month, count(*) as n_purchases, count_if(delay > 7) as n_late,
       100.0 * count_if(delay > 7) / count(*) as late_pct, max(delay) as max_delay_days
from d group by channel, month
"""


def buyer_cohort_retention(spark: SparkSession, base: str) -> DataFrame:
    """How many buyers of each starting month buy again in later months, and what they spend.

    Any purchase counts as activity, refunds and missing amounts included. Purchases are added up per buyer
    and month first, so a busy buyer has a row for each month from then on.
    """
    once = unique_purchases(spark, base, F.col("buyer").isNotNull())
    monthly = once.groupBy("buyer", F.trunc("booked_at", "month").alias("month")).agg(F.sum("purchase").alias("total"))
    monthly = monthly.withColumn("cohort", F.min("month").over(Window.partitionBy("buyer")))
    month_no = F.months_between("month", "cohort").cast("int")
    cells = monthly.groupBy("cohort", month_no.alias("month_no")).agg(F.count("*").alias("active"), F.sum("total").cast("double").alias("total"))
    size = F.max(F.when(F.col("month_no") == 0, F.col("active"))).over(Window.partitionBy("cohort"))
    return cells.withColumn("cohort_size", size).select(
        "cohort", "month_no", "cohort_size", "active", (F.col("active") / F.col("cohort_size")).alias("retention"), "total")


BUYER_COHORT_RETENTION_SQL = """
with once as (select distinct on (purchase_id) buyer, date_trunc('month', booked_at)::date as month, purchase from purchases
              where buyer is not null),
c as (select buyer, min(month) as cohort from once group by buyer),
s as (select cohort, count(*) as cohort_size from c group by cohort)
select cohort, datediff('month', cohort, month)::int as month_no, cohort_size, count(distinct buyer) as active,
  count(distinct buyer) / cohort_size as retention, sum(purchase)::double as total
from once join c using (buyer) join s using (cohort) group by cohort, month, cohort_size
"""
