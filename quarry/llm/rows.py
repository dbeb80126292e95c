"""Removing judged rows from a table of documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from quarry.session import reliable

BROADCAST_ROWS = 200_000  # keys, 8 bytes each


def row_key(id_col: str = "doc_id", text_col: str = "text") -> Column:
    """Key of a document row by its id and text, which also tells rows without an id apart."""
    return F.xxhash64(id_col, text_col)


def without_rows(docs: DataFrame, keys: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Rows of ``docs`` whose :func:`row_key` is not in the only column of ``keys``. The texts stay where
    they are if the keys are few enough to be sent to them."""
    keys = reliable(keys.toDF("_gone").distinct())
    few = keys.limit(BROADCAST_ROWS + 1).count() <= BROADCAST_ROWS
    return docs.join(F.broadcast(keys) if few else keys, row_key(id_col, text_col) == F.col("_gone"), "left_anti")
