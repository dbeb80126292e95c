"""Jobs over company financial statements (long form, see ``quarry.operators.statements``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.operators import statements as st
from quarry.session import reliable, scratch_path
from quarry.sources.writers import write_tables
from quarry.tables import load


def _lines(spark, base):
    return load(spark, base, "statement_lines")


def statement_comparison_period(spark: SparkSession, base: str) -> DataFrame:
    return st.comparison_periods(_lines(spark, base))


_PERIODS_CTE = """
have as (select distinct statement, company, period from statement_lines),
cmp as (select statement, max(period) as comparison_date from
          (select statement, period from have group by statement, period having count(distinct company) >= 2) group by statement),
lat as (select statement, company, max(period) as latest from have group by statement, company),
per as (select l.statement, l.company, c.comparison_date,
          case when exists (select 1 from have h where h.statement = l.statement and h.company = l.company
                            and h.period = c.comparison_date) then c.comparison_date else l.latest end as used_period
        from lat l left join cmp c using (statement))
"""

STATEMENT_COMPARISON_PERIOD_SQL = f"""
with {_PERIODS_CTE}
select statement, company, comparison_date, used_period, coalesce(used_period = comparison_date, false) as shared from per
"""

_BASE_CTE = _PERIODS_CTE + """,
rows as (select distinct company, statement, item, item_pos, period, value from statement_lines),
cand as (select r.*, case
   when r.statement = 'balance_sheet' and item = 'Total Assets' then 0
   when r.statement = 'balance_sheet' and item = 'Total assets' then 1
   when r.statement = 'balance_sheet' and contains(lower(item), 'asset') then 2
   when r.statement = 'income_stmt' and item = 'Total Revenue' then 0
   when r.statement = 'income_stmt' and item = 'Revenue' then 1
   when r.statement = 'income_stmt' and (contains(lower(item), 'revenue') or contains(lower(item), 'sales')) then 2
   when r.statement = 'cash_flow' and item = 'Operating Cash Flow' then 0
   when r.statement = 'cash_flow' and item = 'Cash from Operations' then 1
   when r.statement = 'cash_flow' and contains(lower(item), 'operating') and contains(lower(item), 'cash') then 2
   end as prio
  from rows r join per p on r.statement = p.statement and r.company = p.company and r.period = p.used_period),
best as (select statement, company, arg_min(item, (prio, item_pos, item)) as base_item,
                arg_min(value, (prio, item_pos, item)) as bv from cand where prio is not null group by statement, company),
bases as (select p.statement, p.company, p.used_period, b.base_item,
                 case when b.base_item is null then 1.0 else b.bv end as base_value
          from per p left join best b using (statement, company))
"""

STATEMENT_BASE_VALUES_SQL = f"with {_BASE_CTE} select statement, company, used_period, base_item, base_value from bases"


def statement_base_values(spark: SparkSession, base: str) -> DataFrame:
    lines = _lines(spark, base)
    return st.base_values(lines, st.comparison_periods(lines))


def common_size_statements(spark: SparkSession, base: str) -> DataFrame:
    return st.common_size_table(_lines(spark, base))


COMMON_SIZE_STATEMENTS_SQL = f"""
with {_BASE_CTE}
select r.company, r.statement, r.item, r.item_pos, r.period, r.value,
  case when b.base_value = 0 then r.value else round_even(r.value / abs(b.base_value) * 100, 2) end as common_size
from rows r left join bases b using (statement, company)
"""


def statement_comparison_report(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Comparative and common-size statements.

    Writes them, split by statement type, to ``out_dir``, by default a new folder under the checkpoint root.
    """
    report = reliable(st.comparative_report(_lines(spark, base)))
    write_tables({"comparison_report": report}, out_dir or scratch_path(spark, "statement-comparison"),
                 partition_by={"comparison_report": "statement"})
    return report


STATEMENT_COMPARISON_REPORT_SQL = f"""
with {_BASE_CTE},
items as (select distinct statement, item from rows)
select p.statement, p.company, i.item, p.used_period as period,
  p.company || ' (' || strftime(p.used_period, '%Y-%m-%d') || ')' as label, r.value,
  case when b.base_value = 0 then r.value else round_even(r.value / abs(b.base_value) * 100, 2) end as common_size
from per p join items i using (statement)
left join rows r on r.statement = p.statement and r.company = p.company and r.item = i.item and r.period = p.used_period
left join bases b on b.statement = p.statement and b.company = p.company
"""


def statement_yoy_growth(spark: SparkSession, base: str) -> DataFrame:
    """Change of every statement line from the company's previous reported period.

    One row per company, statement, item and period: the previous period's value, the change,
    and the change relative to the absolute previous value (null when that is 0 or missing).
    A line has at most a handful of periods, so the window per line is small.
    """
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    rows = _lines(spark, base).dropDuplicates(["company", "statement", "item", "period"])
    w = Window.partitionBy("company", "statement", "item").orderBy("period")
    prev = F.lag("value").over(w)
    prev_period = F.lag("period").over(w)
    out = rows.select("company", "statement", "item", "period", "value", prev_period.alias("previous_period"),
                      prev.alias("previous_value"))
    return out.select(
        "*", (F.col("value") - F.col("previous_value")).alias("change"),
        F.try_divide(F.col("value") - F.col("previous_value"), F.abs(F.col("previous_value"))).alias("change_pct"),
    )


STATEMENT_YOY_GROWTH_SQL = """
with r as (select distinct company, statement, item, period, value from statement_lines),
l as (select *, lag(period) over w as previous_period, lag(value) over w as previous_value from r
      window w as (partition by company, statement, item order by period))
select *, value - previous_value as change,
       case when previous_value <> 0 then (value - previous_value) / abs(previous_value) end as change_pct
from l
"""
