"""Null handling of scalar helpers, and moments that don't depend on how rows are batched."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.functions.scalar import safe_divide, strict_cast
from quarry.operators.portfolio import moments


def test_null_over_zero_is_null(spark):
    df = spark.sql("select * from values (1D, 0D), (null, 0D), (1D, null), (3D, 2D) as t(x, y)")
    assert [r[0] for r in df.select(safe_divide("x", "y")).collect()] == [0.0, None, None, 1.5]


def test_whole_numbers_cast_to_int(spark):
    df = spark.sql("select * from values ('2.0'), ('3'), (null) as t(x)")
    assert [r[0] for r in df.select(strict_cast("x", "int")).collect()] == [2, 3, None]
    assert df.limit(1).select(strict_cast(F.col("x").cast("double"), "int")).first()[0] == 2
    with pytest.raises(Exception, match="cannot cast"):
        spark.sql("select '2.5' x").select(strict_cast("x", "int")).collect()


@pytest.mark.parametrize("batch", [7, 10_000])
def test_covariance_is_independent_of_batches(spark, batch):
    returns = np.random.default_rng(0).normal(size=(60, 5))
    rows = [(f"d{d:02}", f"a{a}", float(returns[d, a])) for d in range(60) for a in range(5)]
    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch)
    try:
        found = moments(spark.createDataFrame(rows, "trade_date string, asset string, ret double"), annualise=1).collect()
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", before)
    expected = np.cov(returns.T)
    assert len(found) == 25
    assert all(abs(r.covariance - expected[int(r.asset_i[1]), int(r.asset_j[1])]) < 1e-9 for r in found)
