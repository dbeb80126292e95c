"""Feature engineering as DataFrame operators: imputation and scaling, indicators, TF-IDF,
vector assembly, text embedding and seeded splits.

Fitted parameters (medians, means, category lists, the vocabulary) are model-sized. They are
computed by Spark aggregates and applied as literals or broadcast tables.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.operators.ordering import exact_quantiles

MAX_CATEGORIES = 10000


def medians(df: DataFrame, columns: Sequence[str]) -> dict[str, float | None]:
    """Exact median of each column's non-null values (mean of the two middle values when even)."""
    long = df.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("c"), F.col(c).cast("double").alias("v")) for c in columns])).alias("x")
    ).select("x.*")
    got = {r["c"]: r["med"] for r in exact_quantiles(long, ["c"], "v", [0.5], ["med"]).collect()}
    return {c: got.get(c) for c in columns}


def impute_and_scale(df: DataFrame, columns: Sequence[str], names: Sequence[str] | None = None,
                     keep: Sequence[str] = ()) -> DataFrame:
    """Median-impute, then z-score with the population deviation (a zero deviation gives 0)."""
    names = list(names or [f"{c}_z" for c in columns])
    med = medians(df, columns)
    filled = {c: F.coalesce(F.col(c).cast("double"), F.lit(med[c]).cast("double")) for c in columns}
    stats = df.agg(*[F.avg(filled[c]).alias(f"m_{c}") for c in columns],
                   *[F.stddev_pop(filled[c]).alias(f"s_{c}") for c in columns]).first()
    out = []
    for c, n in zip(columns, names):
        m, s = stats[f"m_{c}"], stats[f"s_{c}"]
        z = F.lit(0.0) if not s else (filled[c] - F.lit(m)) / F.lit(s)
        out.append(z.alias(n))
    return df.select(*keep, *out)


def categories(df: DataFrame, column: str) -> list[str]:
    """Distinct non-null values in code-point order; raises above ``MAX_CATEGORIES``."""
    vals = df.select(column).filter(F.col(column).isNotNull()).distinct().limit(MAX_CATEGORIES + 1).collect()
    if len(vals) > MAX_CATEGORIES:
        raise ValueError(f"{column} has more than {MAX_CATEGORIES} categories")
    return sorted(r[0] for r in vals)


def one_hot(column: str, cats: Sequence[str]) -> Column:
    """Array of 0.0/1.0, one slot per category; null or unseen gives all zeros."""
    c = F.col(column)
    return F.array(*[F.when(c == F.lit(v), F.lit(1.0)).otherwise(F.lit(0.0)) for v in cats])


def dummies_long(df: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """Long-form ``{column}_{value}`` indicators: one row per key and dummy name."""
    entries = []
    for col in columns:
        for v in categories(df, col):
            entries.append(F.struct(F.lit(f"{col}_{v}").alias("dummy"),
                                    F.when(F.col(col) == F.lit(v), F.lit(1)).otherwise(F.lit(0)).alias("value")))
    return df.select(key, F.explode(F.array(*entries)).alias("d")).select(key, "d.dummy", "d.value")


TOKEN_PATTERN = r"[\p{L}\p{N}_]{2,}"


def tokens(text: Column) -> Column:
    """Lower-cased word tokens: maximal runs of two or more word characters."""
    return F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(TOKEN_PATTERN), 0)


def ngram_terms(toks: Column, ngram_max: int = 2) -> Column:
    """Tokens followed by their adjacent-token n-grams joined with one space.

    ``toks`` should be a column reference (materialise the token array first), because a
    lambda that refers to a computed expression recomputes it for every element.
    """
    out = toks
    for n in range(2, ngram_max + 1):
        shifted = [F.slice(toks, j + 1, F.greatest(F.size(toks) - j, F.lit(0))) for j in range(n)]
        grams = shifted[0]
        for j in range(1, n):
            grams = F.zip_with(grams, shifted[j], lambda a, b: F.concat(a, F.lit(" "), b))
        out = F.concat(out, F.filter(grams, lambda g: g.isNotNull()))
    return out


def tfidf(df: DataFrame, key: str, text: str, max_features: int = 20000, ngram_max: int = 2) -> DataFrame:
    """TF-IDF weights per (key, term), rows L2-normalised.

    The vocabulary is the ``max_features`` terms with the highest total count (ties by term).
    idf is ``ln((1 + N) / (1 + df)) + 1``, where N counts every row, empty ones included.
    """
    n_docs = df.select(F.count(F.lit(1))).scalar()
    toks = df.select(key, tokens(F.col(text)).alias("_toks"))
    tf = toks.select(key, F.explode(ngram_terms(F.col("_toks"), ngram_max)).alias("term")).groupBy(key, "term").agg(
        F.count(F.lit(1)).alias("tf")
    )
    stats = tf.groupBy("term").agg(F.sum("tf").alias("total"), F.count(F.lit(1)).alias("df"))
    vocab = stats.orderBy(F.col("total").desc(), F.col("term").asc()).limit(max_features)
    vocab = vocab.select("term", (F.log((F.lit(1.0) + n_docs) / (F.lit(1.0) + F.col("df"))) + 1).alias("idf"))
    # The vocabulary holds at most max_features rows, so it is broadcast.
    w = tf.join(F.broadcast(vocab), "term").withColumn("raw", F.col("tf") * F.col("idf"))
    norm = F.sqrt(F.sum(F.col("raw") * F.col("raw")).over(Window.partitionBy(key)))
    return w.select(key, "term", (F.col("raw") / norm).alias("weight")).filter(F.col("weight") > 0)


def hash_split(df: DataFrame, key: str, fraction: float = 0.8, seed: int = 42,
               train: str = "train", test: str = "test") -> Column:
    """'train' when the first 8 hex digits of ``md5(key || ':' || seed)`` / 2^32 < fraction.

    The draw depends only on the key and the seed, not on row order or partitioning.
    """
    h = F.conv(F.substring(F.md5(F.concat(F.col(key).cast("string"), F.lit(f":{seed}"))), 1, 8), 16, 10).cast("double")
    return F.when(h / F.lit(2.0**32) < F.lit(fraction), F.lit(train)).otherwise(F.lit(test))


def hashed_ngram_encoder(dim: int = 64, ngram: int = 3) -> Callable[[pd.Series], np.ndarray]:
    """A deterministic stand-in sentence encoder: hashed character n-grams, L2-normalised.

    Any callable taking a pandas Series of texts and returning an ``(n, dim)`` array can be
    passed instead, such as a pretrained model loaded once per worker.
    """
    import zlib

    def encode(texts: pd.Series) -> np.ndarray:
        out = np.zeros((len(texts), dim), dtype=np.float32)
        for i, t in enumerate(texts.fillna("")):
            s = f" {t.lower()} "
            for j in range(max(len(s) - ngram + 1, 0)):
                h = zlib.crc32(s[j:j + ngram].encode("utf-8"))
                out[i, h % dim] += 1.0 if (h >> 16) & 1 else -1.0
        norms = np.linalg.norm(out, axis=1, keepdims=True)
        norms[norms == 0] = 1.0
        return out / norms

    return encode


def embed_text(df: DataFrame, key: str, text: str, encoder_factory: Callable[[], Callable] | None = None,
               batch_size: int = 256) -> DataFrame:
    """Encode a text column to unit-length float vectors in Arrow batches.

    ``encoder_factory`` is called once per Python worker and returns ``encode(texts) -> array``.
    The default is :func:`hashed_ngram_encoder`.
    """
    from pyspark.ml.functions import predict_batch_udf

    factory = encoder_factory or hashed_ngram_encoder

    def make_predict():
        encode = factory()

        def predict(texts: np.ndarray) -> np.ndarray:
            vecs = encode(pd.Series(texts))
            norms = np.linalg.norm(vecs, axis=1, keepdims=True)
            norms[norms == 0] = 1.0
            return (vecs / norms).astype(np.float32)

        return predict

    udf = predict_batch_udf(make_predict, return_type=T.ArrayType(T.FloatType()), batch_size=batch_size)
    return df.select(key, udf(F.coalesce(F.col(text), F.lit(""))).alias("embedding"))
