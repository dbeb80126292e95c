"""The sales stream: any split into batches, a restart, late rows and distant copies give the same totals."""

import datetime as dt

from quarry.streaming import sales
from quarry.tables import load
from tests.compare import assert_same, canon, spark_rows


def test_batches_and_restart_do_not_matter(spark, tmp_path):
    day = lambda d: dt.datetime(2024, 1, d, 12)
    # made-up purchases: null and NaN amounts, refunds, a late one
    rows = [(k, None, None, None if k % 7 == 0 else k - 5, float("nan") if k % 3 == 0 else k / 4, "web" if k % 2 else "store", day(k % 4 + 1), day(5)) for k in range(40)]
    rows += [(100, "b", None, None, float("nan"), "phone", day(1), day(28))]
    table = lambda some: spark.createDataFrame(some, sales.PURCHASE_SCHEMA)
    results = []
    for name, batches in {"one": [rows], "many": [rows[:3], rows[2:20], rows[30:], rows[1:31]]}.items():
        source, out, progress = (str(tmp_path / f"{name}-{part}") for part in ("source", "out", "progress"))
        for batch in batches:  # the stream stops after each and starts again
            table(batch).coalesce(1).write.mode("append").parquet(source)
            sales.start(spark, source, out, progress).awaitTermination()
        results.append(canon(spark_rows(sales.read_totals(spark, out))))
    assert results[0] == results[1] == canon(spark_rows(sales.daily_sales(table(rows))))
    phone = sales.daily_sales(table(rows)).filter("channel = 'phone'").first()
    assert (phone.n_purchases, phone.total, phone.revenue) == (1, None, None)
    assert sales.read_totals(spark, str(tmp_path / "nothing")).isEmpty()


def test_totals_equal_sql(spark, base):
    assert_same(sales.daily_sales(load(spark, base, "purchases")), sales.DAILY_SALES_SQL, base)
