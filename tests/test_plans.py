"""Physical-plan checks: no Cartesian products, no nested-loop joins in the relational jobs,
and no row-at-a-time Python UDFs anywhere in the plans checked."""

import pytest

from quarry.plans import accounts, purchases, sql_workload, statements, text_jobs, uploads

RELATIONAL = [
    purchases.purchase_group_stats, purchases.purchase_state_report, purchases.top_buyers_modes,
    purchases.channel_shares, purchases.buyer_first_purchase, purchases.purchase_condition_filter,
    sql_workload.sql_avg_by_dimension, sql_workload.sql_three_way_join, sql_workload.sql_not_exists,
    sql_workload.sql_unused_items, sql_workload.sql_count_ranked, accounts.user_order_metrics,
    accounts.orders_accounts_outer_join, accounts.check_order_accounts, statements.common_size_statements,
    uploads.ingest_csv_uploads, text_jobs.top_review_words,
]


def _plan(df) -> str:
    import contextlib
    import io

    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain()
    return buf.getvalue()


@pytest.mark.parametrize("job", RELATIONAL, ids=[j.__name__ for j in RELATIONAL])
def test_no_cartesian_or_row_udf(spark, base, job):
    plan = _plan(job(spark, base))
    assert "CartesianProduct" not in plan
    assert "BroadcastNestedLoopJoin" not in plan
    assert "BatchEvalPython" not in plan


def test_filters_reach_the_scan(spark, base):
    plan = _plan(purchases.purchase_condition_filter(spark, base))
    assert "PushedFilters: [IsNotNull(state)" in plan
    plan = _plan(purchases.purchase_state_report(spark, base))
    assert "GreaterThan(purchase,100000)" in plan
