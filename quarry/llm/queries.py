"""The operators applied to whole tables of a folder, one job each.

Each job is a function ``(spark, base_dir) -> DataFrame`` over ``base_dir/NAME.parquet``. Tokenizer
files come from the folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from quarry.llm import byte_pairs, decontamination, exact_search, language_model, languages, near_duplicates as near, nearest, personal_data as personal
from quarry.tables import load

TOKEN_LIMIT = 512


def byte_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def near_duplicate_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Group of near-duplicates of every document, and whether it is the one to keep."""
    return near.near_duplicates(load(spark, base_dir, "documents"))


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Predicted language of every document; a quarter of the ids is held out from fitting."""
    docs = load(spark, base_dir, "documents")
    fold = languages.id_fold("doc_id", 4)
    model = languages.fit_languages(docs.filter(F.coalesce(fold, F.lit(0)) != 2))
    held_out = docs.select("text", F.struct("doc_id", F.coalesce(fold == 2, F.lit(False)).alias("held_out")).alias("of"))
    return languages.identify_languages(held_out, model, "of").select("doc_id.doc_id", "doc_id.held_out", "lang_pred", "score", "ambiguous")


def document_token_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it is too long for a short context."""
    counts = byte_pairs.token_counts(load(spark, base_dir, "documents"), byte_tokenizer())
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def benchmark_contamination(spark: SparkSession, base_dir: str) -> DataFrame:
    """What every document shares with the benchmark items."""
    found = decontamination.contamination(load(spark, base_dir, "documents"), load(spark, base_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"), "spans")


def document_encodings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    return byte_pairs.encoding_digests(load(spark, base_dir, "documents"), byte_tokenizer())


def document_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Language-model score of every document; a tenth of the ids is held out from training."""
    return language_model.score_texts(load(spark, base_dir, "documents"), languages.id_fold("doc_id", 10) == 0)


def document_personal_data(spark: SparkSession, base_dir: str) -> DataFrame:
    """Personal data in every document: counts by kind, and where it is."""
    docs = load(spark, base_dir, "documents")
    found = personal.personal_data(docs, personal.fit_tagger(docs))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    counts = [F.size(F.filter("patterns", lambda s: s["kind"] == F.lit(kind))).cast("bigint").alias(f"n_{kind}") for kind in personal.KINDS]
    return found.select("doc_id", *counts, F.sha2(listed("patterns"), 256).alias("base_sha256"), listed("spans").alias("spans"))


def embedding_neighbours(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth embedding."""
    return nearest.nearest_neighbours(load(spark, base_dir, "embeddings"), "vec_id % 20 = 0")


def exact_embedding_neighbours(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 vectors with the largest whole-number inner product with every twentieth embedding."""
    return exact_search.exact_neighbours(load(spark, base_dir, "embeddings"), "vec_id % 20 = 0")
