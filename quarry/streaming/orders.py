"""Streaming validation of nested web orders that may be sent more than once.

Repeated copies are dropped with streaming deduplication on ``order_id``. The state keeps
every order id seen, so a copy arriving batches later never yields a second row; the
RocksDB state store holds that state on disk. Valid and failed orders go to separate tables,
one folder per micro-batch with overwrite, so a replayed batch cannot duplicate rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import quality as qc

ORDER_SCHEMA = ("order_id bigint, user_id bigint, items array<struct<name: string, price: double>>, "
                "address string, placed_at timestamp_ntz")
RESULT_COLUMNS = ["order_id", "user_id", "total", "address", "error"]


def start(spark: SparkSession, source_dir: str, out_dir: str, checkpoint_dir: str, files_per_batch: int = 1):
    spark.conf.set("spark.sql.streaming.stateStore.providerClass",
                   "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    orders = spark.readStream.schema(ORDER_SCHEMA).option("maxFilesPerTrigger", files_per_batch).parquet(source_dir)
    validated = qc.validate_orders(orders.dropDuplicates(["order_id"])).select(*RESULT_COLUMNS)

    def write(batch: DataFrame, batch_id: int) -> None:
        b = batch.persist()
        b.filter(F.col("error").isNull()).write.mode("overwrite").parquet(f"{out_dir}/valid/batch_id={batch_id}")
        b.filter(F.col("error").isNotNull()).write.mode("overwrite").parquet(f"{out_dir}/failed/batch_id={batch_id}")
        b.unpersist()

    return (validated.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint_dir)
            .trigger(availableNow=True).start())


def read_results(spark: SparkSession, out_dir: str) -> DataFrame:
    """Valid and failed orders. Both tables are written by every batch, so there is none before the first."""
    valid, failed = (spark.read.parquet(f"{out_dir}/{name}").select(*RESULT_COLUMNS) for name in ("valid", "failed"))
    return valid.unionByName(failed)
