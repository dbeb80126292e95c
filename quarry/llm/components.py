"""Connected components of a link table, as Spark joins and aggregations."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from quarry.session import reliable


def connected_components(links: DataFrame) -> DataFrame:
    """Component of every linked vertex: ``id`` and ``component``, its smallest reachable id.

    ``links`` has the bigint columns ``a`` and ``b``; self-links, repeats, both directions and
    nulls are allowed. Alternates the two star operations on the link table (each vertex hands its
    larger, then its smaller neighbours to the smallest one) until nothing changes, which takes a
    number of steps that grows with the logarithm of the longest path. No vertex's neighbours are
    ever gathered, and each step is checkpointed.
    """
    stars = reliable(
        links.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    mark = None
    while True:
        both = stars.union(stars.select("b", "a"))
        low = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        larger = both.join(low, "a").filter("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        low = larger.groupBy("a").agg(F.min("b").alias("low"))
        smaller = larger.join(low, "a").filter("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        stars = reliable(smaller.union(low.select("a", F.col("low").alias("b"))).distinct())
        now = stars.agg(F.count("*"), F.expr("bit_xor(xxhash64(a, b))")).first()
        if now == mark:
            break
        mark = now
    return stars.select(F.col("a").alias("id"), F.col("b").alias("component")).union(
        stars.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct())
