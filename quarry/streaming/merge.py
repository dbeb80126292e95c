"""Idempotent, resumable merge of an at-least-once export into a table keyed by id.

The export is cut into batches by ingestion time and merged in order. Each batch is
deduplicated on the key and anti-joined against all keys already in the target; only new keys
are appended. Their rows are written to a folder of their own, and only then is a small commit
record written; readers see committed folders only. A rerun adds the rows that came since, also
to batches merged before, and changes nothing if there are none.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.tables import exists

_REPORT = "batch string, part int, rows bigint, inserted bigint, skipped bigint"


def _commits(spark: SparkSession, target: str) -> DataFrame:
    path = f"{target}/_commits"
    if not exists(spark, path):
        return spark.createDataFrame([], _REPORT)
    return spark.read.schema(_REPORT).option("recursiveFileLookup", True).json(path)


def merge_batches(spark: SparkSession, source: DataFrame, key: str, batch_of, target: str) -> DataFrame:
    """Merge ``source`` into ``target`` batch by batch; returns the report of all merges.

    ``batch_of`` is a Column naming each row's batch; batches sort by that name. The report has
    one row per batch and part (0, then one for each later merge that found new keys in it): rows
    seen, keys inserted and copies skipped.
    """
    tagged = source.withColumn("_batch", batch_of.cast("string"))
    batches = [r[0] for r in tagged.select("_batch").distinct().orderBy("_batch").collect()]  # one row per batch
    parts = {r["batch"]: r["n"] for r in _commits(spark, target).groupBy("batch").agg((F.max("part") + 1).alias("n")).collect()}
    for b in batches:
        rows = tagged.filter(F.col("_batch").eqNullSafe(F.lit(b))).drop("_batch")
        part = parts.get(b, 0)
        fresh = rows.dropDuplicates([key])
        if exists(spark, f"{target}/_commits"):
            fresh = fresh.join(read_target(spark, target).select(key), key, "left_anti")
        fresh = fresh.persist()
        inserted = fresh.count()
        if inserted or not part:
            seen = rows.count()
            fresh.write.mode("overwrite").parquet(f"{target}/data/_part={b}~{part}")
            record = spark.createDataFrame([(b, part, seen, inserted, seen - inserted)], _REPORT)
            record.coalesce(1).write.mode("overwrite").json(f"{target}/_commits/{b}~{part}")
        fresh.unpersist()
    return _commits(spark, target).orderBy("batch", "part")


def read_target(spark: SparkSession, target: str) -> DataFrame:
    """The merged table. Rows of an attempt that was never committed don't show."""
    committed = [f"{r['batch']}~{r['part']}" for r in _commits(spark, target).select("batch", "part").collect()]
    return spark.read.parquet(f"{target}/data").filter(F.col("_part").isin(committed)).drop("_part")
