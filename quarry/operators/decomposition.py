"""Truncated singular value decomposition of a sparse matrix kept as a table.

Each pass over the rows multiplies a whole block of directions at once, so a few passes do what
one direction at a time needs hundreds for. The driver holds blocks of columns by vocabulary size only.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window, functions as F

from quarry.session import reliable

ROWS = 64  # matrix rows made dense at a time, over the terms they use
SLICE = 1000  # terms whose sums travel in one row
BLOCKS = 8  # blocks of directions kept before the best are condensed
MAX_PASSES = 100


def _gram_product(rows: DataFrame, size: int, block: np.ndarray) -> np.ndarray:
    """``A' (A block)`` in one pass; partial sums are added up slice by slice before they reach the driver."""
    width = block.shape[1]

    def multiply(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((size, width))
        for batch in batches:
            for at in range(0, len(batch), ROWS):
                part = batch.iloc[at:at + ROWS]
                terms, place = np.unique(np.concatenate(part["terms"].tolist()), return_inverse=True)
                dense = np.zeros((len(part), len(terms)))
                dense[np.repeat(np.arange(len(part)), part["terms"].map(len)), place] = np.concatenate(part["weights"].tolist())
                total[terms] += dense.T @ (dense @ block[terms])
        for at in range(0, size, SLICE):
            yield pd.DataFrame({"start": [at], "sums": [total[at:at + SLICE].tobytes()]})

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for start, sums in zip(batch["start"], batch["sums"]):
                totals[start] = totals.get(start, 0) + np.frombuffer(sums)
        for start, total in totals.items():
            yield pd.DataFrame({"start": [start], "sums": [total.tobytes()]})

    schema = "start long, sums binary"
    slices = rows.select("terms", "weights").mapInPandas(multiply, schema).repartition("start").mapInPandas(add, schema).collect()
    return np.concatenate([np.frombuffer(s.sums).reshape(-1, width) for s in sorted(slices, key=lambda s: s.start)])


def _orthonormal(block: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """Orthonormal columns for what ``block`` adds to ``basis``; fewer, or none, if it adds little."""
    block = block / np.maximum(np.linalg.norm(block, axis=0), 1e-300)
    for _ in range(2):
        block = block - basis @ (basis.T @ block)
        left, values, _ = np.linalg.svd(block, full_matrices=False)
        block = left[:, values > 1e-8]
    return block


def _directions(rows: DataFrame, size: int, k: int, tolerance: float) -> np.ndarray:
    """The ``k`` leading right singular vectors, by a restarted block Krylov iteration."""
    width = min(2 * k, size)
    block = np.linalg.qr(np.random.default_rng(0).normal(size=(size, width)))[0]
    basis, images = np.zeros((size, 0)), np.zeros((size, 0))
    for _ in range(MAX_PASSES):
        basis, images = np.hstack([basis, block]), np.hstack([images, _gram_product(rows, size, block)])
        small = basis.T @ images
        values, turns = np.linalg.eigh((small + small.T) / 2)
        values, turns = values[::-1][:width], turns[:, ::-1][:, :width]
        best, moved = basis @ turns, images @ turns
        errors = moved - best * values
        open_ones = np.linalg.norm(errors, axis=0) > tolerance * max(values[0], 1e-300)
        if not open_ones[:k].any():
            return best[:, :k]
        if basis.shape[1] + width > BLOCKS * width:
            basis, images = best, moved
        block = _orthonormal(errors[:, open_ones], basis)
        if not block.shape[1]:
            return best[:, :k]
    raise RuntimeError(f"the singular vectors still move after {MAX_PASSES} passes")


def truncated_svd(weights: DataFrame, key: str, k: int = 50, tolerance: float = 1e-10) -> DataFrame:
    """Project the sparse matrix ``(key, term, weight)`` onto its top ``k`` right singular vectors.

    Returns ``key`` and ``components``, without centring; a matrix without entries gives no rows. ``k`` is clamped to
    ``max(2, min(rows, terms) - 1)``, and to the number of terms. Each singular vector is signed so that its
    largest-magnitude entry is positive. Its error stays below ``tolerance`` times the largest squared singular
    value. The vocabulary must fit on the driver: ``32 * k`` numbers a term are held there.
    """
    # One row per vocabulary term: bounded by the vocabulary size.
    vocab = reliable(weights.select("term").distinct().withColumn("j", F.row_number().over(Window.orderBy("term")) - 1))
    size = vocab.count()
    entries = weights.join(F.broadcast(vocab), "term").groupBy(key).agg(F.collect_list(F.struct("j", "weight")).alias("e"))
    rows = reliable(entries.select(key, F.col("e.j").alias("terms"), F.col("e.weight").cast("array<double>").alias("weights")))
    k = min(k, max(2, min(rows.count(), size) - 1), size)
    schema = f"{key} {dict(rows.dtypes)[key]}, components array<double>"
    if not k:
        return weights.sparkSession.createDataFrame([], schema)
    vectors = _directions(rows, size, k, tolerance)
    signs = np.sign(vectors[np.abs(vectors).argmax(axis=0), np.arange(k)])
    vectors = vectors * np.where(signs == 0, 1.0, signs)

    def project(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [np.asarray(w) @ vectors[t] for t, w in zip(batch["terms"], batch["weights"])]
            yield pd.DataFrame({key: batch[key], "components": found})

    return rows.mapInPandas(project, schema)
