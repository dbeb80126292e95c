"""Readers: JSON array files, external databases over JDBC, CSV files with null tokens."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.functions.scalar import NULL_TOKENS


def read_json_records(spark: SparkSession, path: str) -> DataFrame:
    """Files each holding one JSON array of objects. Columns are the union of all keys, a
    missing key is null, and whole numbers read as bigint. Prefer JSON Lines for splittable
    input: a whole-array file is read by one task."""
    return spark.read.option("multiLine", True).option("primitivesAsString", False).json(path)


def read_jdbc(spark: SparkSession, url: str, query: str | None = None, table: str | None = None,
              partition_column: str | None = None, lower: int | None = None, upper: int | None = None,
              partitions: int = 8, properties: dict | None = None) -> DataFrame:
    """A table from an external database: a ``query``, or a ``table`` read in parallel ranges of
    ``partition_column`` between ``lower`` and ``upper``."""
    r = spark.read.format("jdbc").option("url", url)
    for k, v in (properties or {}).items():
        r = r.option(k, v)
    if query is not None:
        return r.option("query", query).load()
    r = r.option("dbtable", table)
    if partition_column:
        r = (r.option("partitionColumn", partition_column).option("lowerBound", lower)
             .option("upperBound", upper).option("numPartitions", partitions))
    return r.load()


def read_csv(spark: SparkSession, path: str, strict: bool = True) -> DataFrame:
    """CSV with a header, every column as text. A ragged row fails the read when ``strict``.
    The null tokens are applied afterwards, because the reader accepts only one null token."""
    from pyspark.sql import functions as F

    df = (spark.read.option("header", True).option("escape", '"')
          .option("mode", "FAILFAST" if strict else "PERMISSIVE").option("inferSchema", False).csv(path))
    return df.select(*[F.when(F.col(c).isin(NULL_TOKENS), None).otherwise(F.col(c)).alias(c) for c in df.columns])
