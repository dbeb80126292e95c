"""Approximate nearest neighbours by an adaptive dimension scan of inverted lists.

Vectors are rotated at random, so that any few of their dimensions tell about the whole. Within each
probed list the dimensions are read a block of columns at a time; after each block a hypothesis test
abandons the candidates that almost surely can't reach a query's best ones. Survivors are scored
exactly on the original vectors. A query looks into its few best lists first; what it finds there is the
bar for all others, which are skipped if no member can reach it.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window, functions as F

from quarry.session import reliable

SAMPLE = 20_000  # vectors that the lists' centres are fitted on
MAX_LISTS = 4096  # there are half as many lists as the root of the number of vectors, up to this
FIRST = 4  # lists a query looks into to set its bar
FOUND = 0.96  # share of the true neighbours that the probed lists must hold, in the sample
BLOCK = 2048  # vectors of a list, or queries, that a task compares at once
COLUMNS = 16
SLACK = 3.0  # deviations that a partial distance may lie above a candidate's true one


def rotation(size: int) -> np.ndarray:
    """A random orthogonal matrix, the same in every run."""
    q, r = np.linalg.qr(np.random.default_rng(size).normal(size=(size, size)))
    return q * np.sign(np.diag(r))


def _centres(vectors: np.ndarray, n: int) -> np.ndarray:
    """k-means centres of a sample."""
    centres = vectors[np.random.default_rng(0).permutation(len(vectors))[:n]]
    for _ in range(10):
        own = (vectors @ centres.T - (centres**2).sum(1) / 2).argmax(1)
        sizes = np.bincount(own, minlength=len(centres))
        sums = np.zeros_like(centres)
        np.add.at(sums, own, vectors)
        centres = np.where(sizes[:, None] > 0, sums / np.maximum(sizes, 1)[:, None], centres)
    return centres


def _probes(sample: np.ndarray, centres: np.ndarray, k: int) -> int:
    """Lists a query must look into to meet the share FOUND of its neighbours within the sample. Among
    all vectors the neighbours are closer, and so more often in the first lists."""
    queries = sample[:: max(1, len(sample) // 300)]
    near = np.argpartition(-(queries @ sample.T), min(k, len(sample) - 1), axis=1)[:, :k]
    own = (sample @ centres.T - (centres**2).sum(1) / 2).argmax(1)
    turn = np.argsort(np.argsort(-(queries @ centres.T), axis=1, kind="stable"), axis=1)
    return int(np.quantile(np.take_along_axis(turn, own[near], axis=1), FOUND)) + 1


def scan(queries: np.ndarray, vectors: np.ndarray, bars: np.ndarray, turn: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of query and vector rows that may be among a query's ``k`` largest inner products and reach its bar."""
    if len(vectors) <= 2 * k:
        return tuple(a.ravel() for a in np.indices((len(queries), len(vectors))))
    q, x = queries @ turn, vectors @ turn
    # each query must also beat the k-th best of an even sample of the candidates
    seen = np.linspace(0, len(x) - 1, min(len(x), 16 * k)).astype(int)
    reach = np.maximum(bars, np.partition(q @ x[seen].T, -k, axis=1)[:, -k])
    far = np.maximum((q**2).sum(1)[:, None] + (x**2).sum(1)[None] - 2 * reach[:, None], 0)  # squared distance allowed
    size, part, rows, columns = q.shape[1], np.zeros_like(far), None, None
    for at in range(0, size, COLUMNS):
        upto = min(at + COLUMNS, size)
        a, b = q[:, at:upto], x[:, at:upto]
        if rows is None:
            part += (a**2).sum(1)[:, None] + (b**2).sum(1)[None] - 2 * a @ b.T
        else:
            part += ((a[rows] - b[columns]) ** 2).sum(1)
        # the share of a squared distance that falls on some rotated dimensions follows a beta distribution
        deviation = math.sqrt(2 * (size - upto) / (upto * (size + 2)))
        alive = part * (size / upto) <= far * (1 + SLACK * deviation + 1e-9) + 1e-9
        if rows is not None:
            rows, columns, part, far = rows[alive], columns[alive], part[alive], far[alive]
        elif upto == size or alive.mean() < 0.1:  # few are left: go on pair by pair
            rows, columns = np.nonzero(alive)
            part, far = part[rows, columns], far[rows, columns]
    return rows, columns


def _search(queries: DataFrame, vectors: DataFrame, size: int, k: int) -> DataFrame:
    """What reaches a query's ``bar`` among the ``k`` best of each pair of a query block and a vector block of the same list."""
    turn = rotation(size)

    def compare(key: tuple, qs: pd.DataFrame, xs: pd.DataFrame) -> pd.DataFrame:
        if qs.empty or xs.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        q, x = np.stack(qs["vector"]), np.stack(xs["vector"])
        bars = qs["bar"].to_numpy()
        rows, columns = scan(q, x, bars, turn, k + 1)
        found = pd.DataFrame({"query_id": qs["query_id"].to_numpy()[rows], "vec_id": xs["vec_id"].to_numpy()[columns],
                              "score": (q[rows] * x[columns]).sum(axis=1)})
        found = found[(found["query_id"] != found["vec_id"]) & (found["score"] >= bars[rows])].sort_values(["query_id", "score", "vec_id"], ascending=[True, False, True])
        return found.groupby("query_id").head(k)

    blocks = lambda table: table.groupBy("list").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("n"))
    q_blocks, x_blocks = blocks(queries).toDF("list", "nq"), blocks(vectors).toDF("list", "nx")
    both = q_blocks.join(x_blocks, "list")
    each = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    qs = queries.join(both, "list").withColumn("bq", F.pmod(F.xxhash64("query_id"), "nq")).withColumn("bx", each("nx"))
    xs = vectors.join(both, "list").withColumn("bx", F.pmod(F.xxhash64("vec_id"), "nx")).withColumn("bq", each("nq"))
    keys = [F.col("list"), F.col("bq").cast("int").alias("bq"), F.col("bx").cast("int").alias("bx")]
    return qs.select(*keys, "query_id", "vector", "bar").groupBy("list", "bq", "bx").cogroup(
        xs.select(*keys, "vec_id", "vector").groupBy("list", "bq", "bx")).applyInPandas(compare, "query_id long, vec_id long, score double")


def _best(found: DataFrame, k: int) -> DataFrame:
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_neighbours(vectors: DataFrame, query_rule: str, k: int = 20, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The ``k`` vectors with the largest inner product with each query, other than itself.

    ``query_rule`` is a SQL condition on ``vec_id`` that says which rows are queries. Returns
    ``query_id``, ``rank`` from 1, ``vec_id`` and ``score`` (the inner product in double precision),
    ties going to the smaller id. Every vector is in the index; a query looks into as
    many lists as a sample needs for 96% of its neighbours, and into all if that finds fewer than ``k``.

    Rows without an id, and vectors that are null, zero, hold a null or non-finite component or
    have another length than most, take no part. Of rows that repeat an id, the smallest vector counts.
    """
    usable = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("vector", lambda x: x != 0)
    table = vectors.select(F.col(id_col).cast("bigint").alias("vec_id"), F.col(vector_col).cast("array<double>").alias("vector"))
    table = table.filter(F.col("vec_id").isNotNull()).filter(usable).groupBy("vec_id").agg(F.min("vector").alias("vector"))
    sizes = table.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").limit(1).collect()
    empty = "query_id long, rank int, vec_id long, score double"
    if not sizes:
        return vectors.sparkSession.createDataFrame([], empty)
    size, total = sizes[0]
    table = table.filter(F.size("vector") == size)
    lists = max(1, min(MAX_LISTS, math.isqrt(total) // 2))
    chance = F.pmod(F.xxhash64("vec_id", F.lit(1)), F.lit(1_000_000)) < min(1.0, SAMPLE / total) * 1_000_000
    sample = [r[0] for r in table.filter(chance).select("vector").collect()] if lists > 1 else []
    centres = _centres(np.array(sample), lists) if sample else np.zeros((1, size))
    probes = _probes(np.array(sample), centres, k) if sample else 1

    def own_list(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                x = np.stack(batch["vector"])
                own = (x @ centres.T - (centres**2).sum(1) / 2).argmax(1)
                yield batch.assign(list=own.astype(np.int32), far=np.linalg.norm(x - centres[own], axis=1))

    indexed = reliable(table.mapInPandas(own_list, "vec_id long, vector array<double>, list int, far double"))
    radii = np.zeros(len(centres))
    for own, far in indexed.groupBy("list").agg(F.max("far")).collect():  # a row per list
        radii[own] = far
    indexed = indexed.drop("far")

    def looking(some: DataFrame, first: int, last: int) -> DataFrame:
        """A row for each list that a query looks into: its ``first`` to ``last`` best, if a member can reach its bar."""
        def choose(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                if len(batch):
                    q = np.stack(batch["vector"])
                    near = q @ centres.T
                    most = near + np.linalg.norm(q, axis=1)[:, None] * radii * (1 + 1e-9) + 1e-9
                    order = np.argsort(-near, axis=1, kind="stable")[:, first:last].astype(np.int32)
                    open_ones = np.take_along_axis(most, order, axis=1) >= batch["bar"].to_numpy()[:, None]
                    yield batch.assign(lists=[o[m] for o, m in zip(order, open_ones)])

        chosen = some.select("vec_id", "vector", "bar").mapInPandas(choose, "vec_id long, vector array<double>, bar double, lists array<int>")
        return chosen.select(F.col("vec_id").alias("query_id"), "vector", "bar", F.explode("lists").alias("list"))

    no_bar = F.lit(float("-inf"))
    queries = table.filter(query_rule).withColumn("bar", no_bar)
    found = _best(_search(looking(queries, 0, FIRST), indexed, size, k), k)
    if len(centres) <= FIRST:
        return found
    found = reliable(found).drop("rank")
    bars = found.groupBy("query_id").agg(F.when(F.count("*") >= k, F.min("score")).otherwise(no_bar).alias("bar"))
    barred = queries.drop("bar").join(bars.withColumnRenamed("query_id", "vec_id"), "vec_id", "left").fillna(float("-inf"), "bar")
    found = reliable(_best(found.union(_search(looking(barred, FIRST, probes), indexed, size, k)), k))
    full = found.groupBy("query_id").count().filter(F.col("count") >= min(k, total - 1)).select(F.col("query_id").alias("vec_id"))
    short = reliable(queries.join(full, "vec_id", "left_anti"))
    if short.isEmpty():
        return found
    rest = _best(_search(looking(short, 0, len(centres)), indexed, size, k), k)
    return found.join(full.toDF("query_id"), "query_id", "left_semi").select(rest.columns).union(rest)
