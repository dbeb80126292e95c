"""Daily sales per channel, kept up to date while an at-least-once purchase export arrives.

Copies of a purchase count once, even if they arrive weeks apart, and a purchase booked long ago corrects
its day's total. So the stream has no watermark: its state holds the id of every purchase and the totals of
every day and channel, on disk in the RocksDB state store. Each micro-batch writes the totals that it changed to
a folder of its own, with overwrite, so a batch that is repeated after a restart changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.tables import exists

PURCHASE_SCHEMA = ("purchase_id bigint, buyer string, state string, purchase bigint, revenue double, channel string, "
                   "booked_at timestamp_ntz, ingested_at timestamp_ntz")
TOTALS = "day date, channel string, n_purchases bigint, total double, revenue double"


def daily_sales(purchases: DataFrame) -> DataFrame:
    """Totals per day of booking and channel; missing amounts are skipped, and a sum without any is null."""
    once = purchases.dropDuplicates(["purchase_id"])
    return once.groupBy(F.to_date("booked_at").alias("day"), "channel").agg(
        F.count("*").alias("n_purchases"), F.sum("purchase").cast("double").alias("total"),
        F.sum(F.when(~F.isnan("revenue"), F.col("revenue"))).alias("revenue"))


def start(spark: SparkSession, source_dir: str, out_dir: str, checkpoint_dir: str, files_per_batch: int = 1):
    """Read the purchase files that ``source_dir`` holds and that weren't read before, then stop. Progress is
    kept in ``checkpoint_dir``."""
    spark.conf.set("spark.sql.streaming.stateStore.providerClass",
                   "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    purchases = spark.readStream.schema(PURCHASE_SCHEMA).option("maxFilesPerTrigger", files_per_batch).parquet(source_dir)

    def write(changed: DataFrame, batch_id: int) -> None:
        changed.write.mode("overwrite").parquet(f"{out_dir}/batch_id={batch_id}")

    return (daily_sales(purchases).writeStream.outputMode("update").foreachBatch(write)
            .option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start())


def read_totals(spark: SparkSession, out_dir: str) -> DataFrame:
    """The totals as of the last batch: the newest row of each day and channel."""
    if not exists(spark, out_dir):
        return spark.createDataFrame([], TOTALS)
    written = spark.read.schema(f"{TOTALS}, batch_id bigint").parquet(out_dir)
    newest = written.groupBy("day", "channel").agg(F.max_by(F.struct("n_purchases", "total", "revenue"), "batch_id").alias("t"))
    return newest.select("day", "channel", "t.*")


DAILY_SALES_SQL = """
with once as (select distinct on (purchase_id) * from purchases)
select booked_at::date as day, channel, count(*) as n_purchases, sum(purchase)::double as total,
  sum(revenue) filter (where not isnan(revenue)) as revenue
from once group by all
"""
