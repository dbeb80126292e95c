"""The keyed export merge resumes after its last committed batch is idempotent, and takes rows
that arrive late in a batch merged before."""

from pyspark.sql import functions as F

from quarry.plans import purchases
from quarry.streaming.merge import merge_batches, read_target


def test_merge_resumes_and_repeats_without_change(spark, base, tmp_path):
    target = str(tmp_path / "merged")
    src = purchases.purchases(spark, base)
    quarter = F.concat(F.year("ingested_at").cast("string"), F.lit("-Q"), F.quarter("ingested_at").cast("string"))
    first_half = src.filter(F.col("ingested_at") < F.lit("2024-08-15").cast("timestamp_ntz"))
    report1 = merge_batches(spark, first_half, "purchase_id", quarter, target).collect()
    report2 = merge_batches(spark, src, "purchase_id", quarter, target).collect()
    report3 = merge_batches(spark, src, "purchase_id", quarter, target).collect()
    assert len(report2) > len(report1) and report3 == report2
    final = read_target(spark, target)
    assert final.count() == src.select("purchase_id").distinct().count()
    assert final.select("purchase_id").distinct().count() == final.count()
    assert final.subtract(src.select(*final.columns)).count() == 0
