"""Comparative and common-size financial statements over a long statement table
``(company, statement, item, item_pos, period, value)``.

- the comparison period of a statement type is the latest period that at least two companies
  report; a company without it uses its own latest period;
- the base (denominator) of a company's statement is chosen by exact line names, then by a
  keyword rule at the lowest line position, else 1;
- the common size is ``round(value / abs(base) * 100, 2)`` (halves to even); a zero base
  leaves the value unchanged, and a null base or value gives null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Base line rules per statement type: exact line names in priority order (case-sensitive),
# then keyword groups matched case-insensitively; every word of a group must occur.
BASE_RULES = {
    "balance_sheet": (["Total Assets", "Total assets"], [["asset"]]),
    "income_stmt": (["Total Revenue", "Revenue"], [["revenue"], ["sales"]]),
    "cash_flow": (["Operating Cash Flow", "Cash from Operations"], [["operating", "cash"]]),
}


def comparison_periods(lines: DataFrame) -> DataFrame:
    """One row per (statement, company): comparison_date, used_period, shared."""
    have = lines.select("statement", "company", "period").distinct()
    shared_dates = (
        have.groupBy("statement", "period")
        .agg(F.countDistinct("company").alias("n"))
        .filter(F.col("n") >= 2)
        .groupBy("statement")
        .agg(F.max("period").alias("comparison_date"))
    )
    per_company = have.groupBy("statement", "company").agg(F.max("period").alias("latest"))
    at_cmp = have.join(shared_dates, "statement").filter(F.col("period") == F.col("comparison_date")).select(
        "statement", "company", F.lit(True).alias("has_cmp")
    )
    out = per_company.join(shared_dates, "statement", "left").join(at_cmp, ["statement", "company"], "left")
    used = F.when(F.col("has_cmp"), F.col("comparison_date")).otherwise(F.col("latest"))
    return out.select(
        "statement", "company", "comparison_date", used.alias("used_period"),
        F.coalesce(used == F.col("comparison_date"), F.lit(False)).alias("shared"),
    )


def _priority(statement: Column, item: Column) -> Column:
    expr = None
    low = F.lower(item)
    for stype, (exact, keywords) in BASE_RULES.items():
        is_type = statement == F.lit(stype)
        for i, name in enumerate(exact):
            cond = is_type & (item == F.lit(name))
            expr = F.when(cond, F.lit(i)) if expr is None else expr.when(cond, F.lit(i))
        kw = None
        for group in keywords:
            g = None
            for word in group:
                c = low.contains(word)
                g = c if g is None else g & c
            kw = g if kw is None else kw | g
        expr = expr.when(is_type & kw, F.lit(len(exact)))
    return expr


def base_values(lines: DataFrame, periods: DataFrame) -> DataFrame:
    """One row per (statement, company): used_period, base_item (or null), base_value (1.0 if none)."""
    rows = lines.dropDuplicates(["company", "statement", "item", "period"])
    cand = rows.join(periods.select("statement", "company", "used_period"), ["statement", "company"]).filter(
        F.col("period") == F.col("used_period")
    )
    cand = cand.withColumn("prio", _priority(F.col("statement"), F.col("item"))).filter(F.col("prio").isNotNull())
    best = cand.groupBy("statement", "company").agg(
        F.min(F.struct("prio", "item_pos", "item", "value")).alias("b")
    )
    out = periods.select("statement", "company", "used_period").join(best, ["statement", "company"], "left")
    return out.select(
        "statement", "company", "used_period",
        F.col("b.item").alias("base_item"),
        F.when(F.col("b").isNull(), F.lit(1.0)).otherwise(F.col("b.value")).alias("base_value"),
    )


def common_size(value: Column, base: Column) -> Column:
    return F.when(base == 0, value).otherwise(F.bround(value / F.abs(base) * 100, 2))


def common_size_table(lines: DataFrame) -> DataFrame:
    rows = lines.dropDuplicates(["company", "statement", "item", "period"])
    bases = base_values(rows, comparison_periods(rows))
    out = rows.join(bases.select("statement", "company", "base_value"), ["statement", "company"], "left")
    return out.select(
        "company", "statement", "item", "item_pos", "period", "value",
        common_size(F.col("value"), F.col("base_value")).alias("common_size"),
    )


def comparative_report(lines: DataFrame) -> DataFrame:
    """Companies side by side at their used period, for every item any company reports.

    The result is the outer-aligned statement table itself (companies x items per statement),
    kept long: one row per statement, company and item.
    """
    rows = lines.dropDuplicates(["company", "statement", "item", "period"])
    periods = comparison_periods(rows)
    bases = base_values(rows, periods)
    items = rows.select("statement", "item").distinct()
    grid = periods.select("statement", "company", "used_period").join(items, "statement")
    at_used = rows.select("statement", "company", "item", F.col("period").alias("used_period"), "value")
    out = grid.join(at_used, ["statement", "company", "item", "used_period"], "left").join(
        bases.select("statement", "company", "base_value"), ["statement", "company"], "left"
    )
    label = F.concat(F.col("company"), F.lit(" ("), F.date_format("used_period", "yyyy-MM-dd"), F.lit(")"))
    return out.select(
        "statement", "company", "item", F.col("used_period").alias("period"), label.alias("label"), "value",
        common_size(F.col("value"), F.col("base_value")).alias("common_size"),
    )


def pivot_report(report: DataFrame, statement: str, companies: list[str], measure: str = "value") -> DataFrame:
    """Wide form for chosen companies: one row per item, one column per ``label``."""
    chosen = report.filter((F.col("statement") == statement) & F.col("company").isin(companies))
    labels = [r.label for r in chosen.select("label").distinct().orderBy("label").collect()]
    return chosen.groupBy("item").pivot("label", labels).agg(F.first(measure))
