"""Text jobs: product-review pages (pagination, extraction, sentiment, word statistics) and
document pages (page ranges, sentence phrases, fill-in-the-blank cards)."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import text as tx
from quarry.sources.writers import write_tables
from quarry.session import checkpoint_root, scratch_path
from quarry.tables import load

REVIEW_ORDER = ["url", "position"]


def _pages(spark, base):
    return load(spark, base, "review_pages")


def expand_page_urls(spark: SparkSession, base: str, n: int = 5) -> DataFrame:
    seeds = _pages(spark, base).filter(F.col("page") == 1).select("url")
    return tx.expand_page_urls(seeds, "url", n)


EXPAND_PAGE_URLS_SQL = r"""
with s as (select distinct url as seed_url, case when contains(url, '://') then url else 'https://' || url end as u
           from review_pages where page = 1),
p as (select seed_url, u, unnest(range(1, 6)) as page from s),
b as (select *, case
    when regexp_matches(u, 'page=[0-9]+') then regexp_replace(u, 'page=[0-9]+', 'page=' || page)
    when regexp_matches(u, 'start=[0-9]+') then regexp_replace(u, 'start=[0-9]+', 'start=' || (10 * page))
    when regexp_matches(u, '/page/[0-9]+/') then regexp_replace(u, '/page/[0-9]+/', '/page/' || page || '/')
    when regexp_matches(u, '-or[0-9]+-') then regexp_replace(u, '-or[0-9]+-', '-or' || (10 * (page - 1)) || '-')
  end as page_url from p)
select seed_url, page::int as page, coalesce(page_url, u) as page_url from b where page_url is not null or page = 1
"""


def extract_reviews(spark: SparkSession, base: str) -> DataFrame:
    return tx.extract_reviews(_pages(spark, base))


def _reviews(spark, base) -> DataFrame:
    checkpoint_root(spark)
    return extract_reviews(spark, base).checkpoint()


def score_sentiment(spark: SparkSession, base: str, scorer: Callable[[Column], tuple[Column, Column, Column]] = tx.lexicon_scores) -> DataFrame:
    """Score each review 1-5 from its last 512 characters; empty text scores 3 with an error.

    ``scorer`` turns the review column into the columns score, class probabilities and error. A
    trained model can stand behind it as a pandas UDF. The default is a small lexicon.
    """
    r = _reviews(spark, base)
    score, probs, error = scorer(F.col("review"))
    return r.select("url", "page", "position", "review", score.alias("score"), probs.alias("probabilities"),
                    tx.sentiment_label(score).alias("sentiment"), error.alias("error"))


def sentiment_distribution(spark: SparkSession, base: str) -> DataFrame:
    r = _reviews(spark, base).withColumn("score", tx.stand_in_score(F.col("review")))
    return tx.score_distribution(r)


def class_probabilities(spark: SparkSession, base: str) -> DataFrame:
    """Each review's probability per sentiment class, as a whole percentage, in class order."""
    s = score_sentiment(spark, base)
    return s.select("url", "position", F.posexplode("probabilities").alias("k", "p")).select(
        "url", "position", (F.col("k") + 1).cast("int").alias("score"), tx.sentiment_label(F.col("k") + 1).alias("sentiment"),
        F.round(F.col("p") * 100).cast("int").alias("percent"),
    )


def top_review_words(spark: SparkSession, base: str, k: int = 20) -> DataFrame:
    return tx.top_words(_reviews(spark, base), "review", REVIEW_ORDER, k)


def top_words_by_score(spark: SparkSession, base: str, k: int = 30) -> DataFrame:
    r = _reviews(spark, base).withColumn("sentiment_score", tx.stand_in_score(F.col("review")))
    return tx.top_words(r, "review", REVIEW_ORDER, k, by=["sentiment_score"]).select(
        "sentiment_score", "rank", "word", "frequency"
    )


def review_sentiment_report(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Extract, score and label reviews; report score shares and top words overall and per score.

    Returns the shares. The reviews and the words are tables in ``out_dir``, by default a new folder under the checkpoint root.
    """
    checkpoint_root(spark)
    scored = score_sentiment(spark, base).checkpoint()
    dist = tx.score_distribution(scored)
    write_tables(
        {
            "reviews": scored.drop("probabilities"),
            "distribution": dist,
            "top_words": tx.top_words(scored, "review", REVIEW_ORDER, 20),
            "top_words_by_score": tx.top_words(scored, "review", REVIEW_ORDER, 30, by=["score"]),
        },
        out_dir or scratch_path(spark, "review-sentiment"),
    )
    return dist


def _texts(spark, base):
    return load(spark, base, "page_texts")


def assemble_page_range(spark: SparkSession, base: str, first: int = 2, last: int = 4) -> DataFrame:
    return tx.page_range(_texts(spark, base), first, last)


ASSEMBLE_PAGE_RANGE_SQL = """
with p as (select distinct doc_id, page, text from page_texts where page between 2 and 4)
select doc_id, count(*)::int as n_pages, string_agg(coalesce(text, ''), '' order by page) as text from p group by doc_id
"""


def _documents(spark, base) -> DataFrame:
    """Whole documents: every page once, in page order, joined without a separator."""
    p = _texts(spark, base).dropDuplicates(["doc_id", "page"])
    return tx.page_range(p, 1, 2**31 - 1)


def sentence_phrases(spark: SparkSession, base: str, chunker: Callable[[Column], Column] = tx.default_phrases) -> DataFrame:
    """Every sentence with its phrases, as ``chunker`` finds them in the sentence column."""
    s = tx.sentences(_documents(spark, base))
    return s.select("doc_id", "sentence_no", "sentence", chunker(F.col("sentence")).alias("phrases"))


def cloze_card_deck(spark: SparkSession, base: str, change_rate: float = 0.10, seed: int = 42) -> DataFrame:
    return tx.cloze_cards(sentence_phrases(spark, base), change_rate, seed)


def document_summaries(spark: SparkSession, base: str) -> DataFrame:
    """The three most informative sentences of every document."""
    return tx.summaries(tx.page_sentences(load(spark, base, "page_texts")))


DOCUMENT_SUMMARIES_SQL = r"""
with d as (select doc_id, string_agg(text, ' ' order by page) as text from page_texts where text is not null group by doc_id),
p as (select doc_id, unnest(string_split(text, '.')) as s, generate_subscripts(string_split(text, '.'), 1) as i from d),
f as (select doc_id, trim(regexp_replace(s, '\s+', ' ', 'g')) as sentence, min(i) as i from p group by all having sentence <> ''),
k as (select doc_id, sentence, row_number() over (partition by doc_id order by i)::int as sentence_no from f),
w as (select distinct doc_id, sentence_no, lower(unnest(regexp_extract_all(sentence, '\p{L}+'))) as word from k),
r as (select word, ln((select count(distinct doc_id) from k) / count(distinct doc_id)) as rarity from w group by word),
s as (select doc_id, sentence_no, sentence, coalesce(sum(rarity), 0) as score
      from k left join w using (doc_id, sentence_no) left join r using (word) group by all)
select doc_id, row_number() over (partition by doc_id order by round(score, 9) desc, sentence_no)::int as rank, sentence_no, sentence, score
from s qualify rank <= 3
"""
