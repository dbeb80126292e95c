from quarry.plans import sql_workload as q
from quarry.sources.sql import run_statements


def test_statement_batch_reports_shapes_and_errors(spark, base):
    rows = q.sql_statement_batch(spark, base).orderBy("statement_no").collect()
    assert len(rows) == len(q.BATCH_STATEMENTS)
    assert rows[0].error is None and rows[0].n_columns == 2 and rows[0].n_rows > 0
    assert rows[-1].error is not None and rows[-1].n_rows is None
    for r in rows[:-1]:
        result = spark.read.parquet(r.result_path)
        assert ",".join(result.columns) == r["columns"] and result.exceptAll(spark.sql(r.statement)).isEmpty()


def test_odd_results_are_stored(spark):
    rows = run_statements(spark, {"t": spark.range(3)}, ["create temp view v as select id as a from t where id > 0", "select a, a + 1 as A, null as b from v"]).collect()
    assert [r.error for r in rows] == [None, None] and rows[0].result_path is None
    assert sorted(map(tuple, spark.read.parquet(rows[1].result_path).collect())) == [(1, 2, None), (2, 3, None)]
