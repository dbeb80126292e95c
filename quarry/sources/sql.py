"""Run SQL statements over DataFrames registered as named views."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.session import scratch_path


def register(spark: SparkSession, tables: Mapping[str, DataFrame]) -> None:
    for name, df in tables.items():
        df.createOrReplaceTempView(name)


def run_statements(spark: SparkSession, tables: Mapping[str, DataFrame], statements: Sequence[str]) -> DataFrame:
    """One row per statement: its text, row and column counts, column names and ``result_path``, or the error.

    Each result with columns is a Parquet table at its ``result_path``, in a new folder under the checkpoint root. There a
    column whose name repeats, in any case, ends in its position. Statements share one session, so views they create are visible to later statements.
    """
    root = scratch_path(spark, "sql-results")
    register(spark, tables)
    rows = []
    for i, stmt in enumerate(statements, start=1):
        try:
            res = spark.sql(stmt)
            names, path = [c.lower() for c in res.columns], f"{root}/{i}" if res.columns else None
            n_rows = 0
            if path:
                stored = res.toDF(*[c if names.count(c.lower()) == 1 else f"{c}_{at}" for at, c in enumerate(res.columns, start=1)])
                stored.select(*[F.col(f"`{c}`").cast("string") if kind == "void" else F.col(f"`{c}`") for c, kind in stored.dtypes]).write.parquet(path)
                n_rows = spark.read.parquet(path).count()
            rows.append((i, stmt, n_rows, len(res.columns), ",".join(res.columns), path, None))
        except Exception as exc:  # an analysis or runtime error is reported, not raised
            msg = str(exc).strip().splitlines()[0] if str(exc).strip() else type(exc).__name__
            rows.append((i, stmt, None, None, None, None, msg))
    return spark.createDataFrame(
        rows, "statement_no int, statement string, n_rows bigint, n_columns int, columns string, result_path string, error string"
    )
