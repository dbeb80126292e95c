"""Exact top-k search by integer inner product: a Voronoi join of queries and vectors.

Both sides are grouped by the nearest of their pivots. A summary of each group (how far its members lie
from the pivot, and the closest few of them) bounds every inner product between two groups. From these
bounds follows a score that each query of a group is sure to reach ``k`` times, and only groups of
vectors that can beat it are sent there. Each task then holds one block of queries, streams the vectors sent to it,
and keeps the best ``k`` of each query.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import groupby

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from quarry.session import reliable

SAMPLE = 20_000  # vectors that pivots are drawn from
PER_GROUP = 2000  # vectors aimed at per group
MAX_GROUPS = 1024
QUERIES = 2048  # queries that a task holds
STREAM = 250_000  # vectors aimed at per task
SCALE = 64.0


def whole(vectors: np.ndarray) -> np.ndarray:
    """Components scaled and rounded down to whole numbers."""
    return np.floor(SCALE * vectors.astype(np.float64))


def inner_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact products of rows of whole numbers. Doubles hold them unless components are huge."""
    if np.abs(a).max(initial=0) * np.abs(b).max(initial=0) * max(a.shape[1], 1) < 2**53:
        return (a @ b.T).astype(np.int64)
    exact = np.array([[int(x) for x in row] for row in a], object) @ np.array([[int(x) for x in row] for row in b], object).T
    return np.clip(exact, -(2**63) + 1, 2**63 - 1).astype(np.int64)


def nearest_pivot(vectors: np.ndarray, pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index of each vector's nearest pivot and the distance to it."""
    own = (vectors @ pivots.T - (pivots**2).sum(1) / 2).argmax(1)
    return own, np.sqrt(((vectors - pivots[own]) ** 2).sum(1))


def needed_groups(query_pivots: np.ndarray, query_reach: np.ndarray, pivots: np.ndarray, reach: np.ndarray, closest: list[list[float]], k: int) -> np.ndarray:
    """Which groups of vectors (columns) each group of queries (rows) has to see.

    A query is its pivot plus a step no longer than ``query_reach``, a vector likewise, so their product
    differs from the pivots' by at most the products of steps and norms.
    """
    middle = query_pivots @ pivots.T
    query_norm, norm = np.linalg.norm(query_pivots, axis=1)[:, None], np.linalg.norm(pivots, axis=1)[None]
    spread = lambda steps: query_reach[:, None] * norm + (query_norm + query_reach[:, None]) * steps
    at_most = middle + spread(reach[None])
    sure = np.full(len(query_pivots), -np.inf)
    turns = max(map(len, closest), default=0)
    steps = np.array([row + [np.inf] * (turns - len(row)) for row in closest])
    for group in range(len(query_pivots)):  # the k-th largest score that the summaries promise
        promised = (middle[group][:, None] - query_reach[group] * norm[0][:, None] - (query_norm[group] + query_reach[group]) * steps).ravel()
        if len(promised) >= k:
            sure[group] = np.partition(promised, -k)[-k]
    return at_most * (1 + 1e-9) + 1e-6 >= sure[:, None]


class Best:
    """The ``k`` best vectors of each query among those seen so far, ties to the smaller id."""

    def __init__(self, ids: np.ndarray, queries: np.ndarray, k: int):
        self.ids, self.queries, self.k = ids, queries, k
        self.rows = self.found = self.scores = np.zeros(0, np.int64)
        self.floor = np.full(len(ids), np.iinfo(np.int64).min)  # score that a newcomer must reach

    def see(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        scores = inner_products(self.queries, vectors)
        if len(ids) > self.k and self.floor.min() == np.iinfo(np.int64).min:  # one more, since a query may meet itself
            self.floor = np.maximum(self.floor, np.partition(scores, -self.k - 1, axis=1)[:, -self.k - 1])
        rows, columns = np.nonzero((scores >= self.floor[:, None]) & (self.ids[:, None] != ids[None]))
        rows, found = np.concatenate([self.rows, rows]), np.concatenate([self.found, ids[columns]])
        scores = np.concatenate([self.scores, scores[rows[len(self.rows):], columns]])
        order = np.lexsort((found, -scores, rows))
        order = order[np.arange(len(order)) - np.searchsorted(rows[order], rows[order]) < self.k]
        self.rows, self.found, self.scores = rows[order], found[order], scores[order]
        full = np.flatnonzero(np.bincount(self.rows, minlength=len(self.ids)) == self.k)
        self.floor[full] = self.scores[np.searchsorted(self.rows, full, "right") - 1]

    def batch(self) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(self.ids[self.rows]), pa.array(self.found), pa.array(self.scores)], ["query_id", "vec_id", "score"])


def _arrays(column: pa.Array, size: int) -> np.ndarray:
    return whole(column.flatten().to_numpy().reshape(len(column), size))


def _parts(batches: Iterable[pa.RecordBatch], size: int) -> Iterator[tuple[tuple, bool, np.ndarray, np.ndarray]]:
    """Runs of queries or vectors that belong to the same task key."""
    for batch in batches:
        keys = np.stack([batch[name].to_numpy() for name in ("to", "block", "stream", "side")], axis=1)
        edges = [0, *(np.flatnonzero((keys[1:] != keys[:-1]).any(1)) + 1), len(keys)]
        for start, end in zip(edges, edges[1:]):
            for at in range(start, end, 2048):
                part = batch.slice(at, min(2048, end - at))
                yield tuple(keys[at, :3]), bool(keys[at, 3]), part["vec_id"].to_numpy(), _arrays(part["vector"], size)


def _solver(size: int, k: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, parts in groupby(_parts(batches, size), key=lambda part: part[0]):
            queries, best = [], None
            for _, is_vector, ids, vectors in parts:  # queries come first
                if not is_vector:
                    queries.append((ids, vectors))
                elif queries:
                    best = best or Best(*(np.concatenate(side) for side in zip(*queries)), k)
                    best.see(ids, vectors)
            if best:
                yield best.batch()
    return run


def _placer(pivots: np.ndarray):
    """Adds the nearest pivot and the distance to it."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 2048):
                part = batch.slice(at, 2048)
                group, reach = nearest_pivot(_arrays(part["vector"], pivots.shape[1]), pivots)
                yield pa.RecordBatch.from_arrays([part["vec_id"], part["vector"], pa.array(group), pa.array(reach)], ["vec_id", "vector", "group", "reach"])
    return run


def exact_neighbours(vectors: DataFrame, query_rule: str, k: int = 20, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The ``k`` vectors with the largest inner product with each query, other than itself.

    Products are those of the components times 64, rounded down. ``query_rule`` is a SQL condition on ``vec_id`` that
    says which rows are queries. Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``, ties
    going to the smaller id; fewer than ``k`` rows if there are fewer other vectors.

    Rows without an id, and vectors that are null, empty, hold a null or non-finite component or have
    another length than most, take no part. Of rows that repeat an id, the smallest vector counts.
    """
    spark = vectors.sparkSession
    usable = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    table = vectors.select(F.col(id_col).cast("bigint").alias("vec_id"), F.col(vector_col).alias("vector")).filter(F.col("vec_id").isNotNull() & usable)
    table = table.groupBy("vec_id").agg(F.min("vector").alias("vector")).withColumn("size", F.size("vector"))
    sizes = table.filter("size > 0").groupBy("size").agg(F.count("*").alias("n"), F.count_if(F.expr(query_rule)).alias("queries")).orderBy(F.desc("n"), "size").first()
    if sizes is None or not sizes.queries:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    size = sizes["size"]
    table = table.filter(F.col("size") == size).drop("size")

    groups = max(1, min(MAX_GROUPS, sizes.n // PER_GROUP))
    drawn = table.orderBy(F.xxhash64("vec_id"), "vec_id").limit(groups).select("vector").collect()
    pivots = whole(np.array([row.vector for row in drawn]))
    query_pivots = pivots[:max(1, min(MAX_GROUPS, sizes.queries // QUERIES))]
    element = dict(table.dtypes)["vector"]
    placed = f"vec_id bigint, vector {element}, group bigint, reach double"
    indexed = reliable(table.mapInArrow(_placer(pivots), placed))
    queries = reliable(indexed.filter(query_rule).select("vec_id", "vector").mapInArrow(_placer(query_pivots), placed))

    counts, reach, closest = np.zeros(len(pivots), np.int64), np.zeros(len(pivots)), [[] for _ in pivots]
    turn = F.row_number().over(Window.partitionBy("group").orderBy("reach"))
    for group, distance in indexed.withColumn("turn", turn).filter(F.col("turn") <= k + 1).select("group", "reach").collect():
        closest[group].append(distance)
    for group, n, far in indexed.groupBy("group").agg(F.count("*"), F.max("reach")).collect():
        counts[group], reach[group] = n, far
    asked, query_reach = np.zeros(len(query_pivots), np.int64), np.zeros(len(query_pivots))
    for group, n, far in queries.groupBy("group").agg(F.count("*"), F.max("reach")).collect():
        asked[group], query_reach[group] = n, far

    needed = needed_groups(query_pivots, query_reach, pivots, reach, closest, k + 1) & (counts > 0) & (asked > 0)[:, None]
    split = pd.DataFrame({"to": np.arange(len(asked)), "blocks": -(-asked // QUERIES), "streams": -(-(needed @ counts) // STREAM)})
    to, group = np.nonzero(needed)
    sent = F.broadcast(spark.createDataFrame(pd.DataFrame({"group": group}).join(split.iloc[to].reset_index(drop=True))))
    split = F.broadcast(spark.createDataFrame(split.rename(columns={"to": "group"})))
    part = lambda n: F.pmod(F.xxhash64("vec_id"), F.col(n))
    each = lambda n: F.explode(F.sequence(F.lit(0).cast("bigint"), F.col(n) - 1))
    here = indexed.join(sent, "group").select("to", each("blocks").alias("block"), part("streams").alias("stream"), F.lit(1).cast("bigint").alias("side"), "vec_id", "vector")
    asking = queries.join(split, "group").select(F.col("group").alias("to"), part("blocks").alias("block"), each("streams").alias("stream"), F.lit(0).cast("bigint").alias("side"), "vec_id", "vector")
    keys = ["to", "block", "stream"]
    found = asking.union(here).repartition(*keys).sortWithinPartitions(*keys, "side").mapInArrow(_solver(size, k), "query_id bigint, vec_id bigint, score bigint")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
