"""Text operators on Spark: pagination URLs, review extraction, word statistics, a lexicon
sentiment scorer, page assembly, sentence phrases and fill-in-the-blank cards.

Tokenising, counting and ranking use built-in string, regex and array functions. Only the
HTML parsing runs as a Python helper, a few pages at a time.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.operators import html_reviews
from quarry.operators.ordering import ranked
from quarry.session import reliable

# Stop words removed from review word counts.
STOP_WORDS = [
    "the", "and", "is", "in", "it", "to", "that", "was", "for", "net", "on", "with", "as", "this", "at", "from",
    "an", "by", "are", "be", "or", "has", "had", "have", "not", "but", "what", "all", "were", "when", "we", "they",
    "you", "she", "his", "her", "their", "our", "who", "which", "will", "more", "no", "if", "out", "so", "up", "very",
]

# Pronouns never used as card answers.
PRONOUNS = ["this", "he", "him", "i", "you", "his", "her", "she", "they", "them", "who", "how", "it"]

SENTIMENT_LABELS = {1: "Very Negative", 2: "Negative", 3: "Neutral", 4: "Positive", 5: "Very Positive"}

WORD_RUN = r"[\p{L}\p{N}_]+"


# ------------------------------------------------------------------ pagination

PAGINATION = [
    (r"^(.*?)page=[0-9]+(.*)$", "page=", lambda i: i),
    (r"^(.*?)start=[0-9]+(.*)$", "start=", lambda i: i * 10),
    (r"^(.*?)/page/[0-9]+/(.*)$", "/page/", lambda i: i),
    (r"^(.*?)-or[0-9]+-(.*)$", "-or", lambda i: (i - 1) * 10),
]


def expand_page_urls(seeds: DataFrame, url: str, n: int) -> DataFrame:
    """Page URLs 1..n of each seed by the first pagination pattern it contains.

    A seed without ``://`` gets ``https://``. A seed matching no pattern yields only page 1.
    """
    u = F.when(F.col(url).contains("://"), F.col(url)).otherwise(F.concat(F.lit("https://"), F.col(url)))
    s = seeds.select(F.col(url).alias("seed_url"), u.alias("u")).distinct()
    s = s.withColumn("page", F.explode(F.sequence(F.lit(1), F.lit(n))))
    i = F.col("page")
    expr = None
    for pattern, token, num in PAGINATION:
        hit = F.col("u").rlike(pattern)
        suffix = {"/page/": "/", "-or": "-"}.get(token, "")
        built = F.concat(F.regexp_extract("u", pattern, 1), F.lit(token), num(i).cast("string"), F.lit(suffix),
                         F.regexp_extract("u", pattern, 2))
        expr = F.when(hit, built) if expr is None else expr.when(hit, built)
    matched = F.lit(False)
    for pattern, _, _ in PAGINATION:
        matched = matched | F.col("u").rlike(pattern)
    out = s.withColumn("page_url", expr.otherwise(F.col("u"))).filter(matched | (F.col("page") == 1))
    return out.select("seed_url", F.col("page").cast("int").alias("page"), "page_url")


# ------------------------------------------------------------------ reviews

@F.udf(T.ArrayType(T.StringType()), useArrow=False)  # an Arrow batch would hold thousands of whole pages
def _extract_udf(html: str) -> list[str]:
    return html_reviews.extract(html)


def extract_reviews(pages: DataFrame) -> DataFrame:
    """``(url, page, position, review)`` from stored HTML by the selector cascade."""
    got = pages.filter(F.col("html").isNotNull()).select("url", "page", _extract_udf(F.col("html")).alias("r"))
    return got.select("url", "page", F.posexplode("r").alias("pos", "review")).select(
        "url", "page", (F.col("pos") + 1).cast("int").alias("position"), "review"
    )


def stand_in_score(review: Column) -> Column:
    """A deterministic 1-5 score from the text length, for testing the reports without a model."""
    return (F.lit(1) + F.pmod(F.char_length(review), F.lit(5))).cast("int")


def sentiment_label(score: Column) -> Column:
    m = F.create_map(*[x for k, v in SENTIMENT_LABELS.items() for x in (F.lit(k), F.lit(v))])
    return F.try_element_at(m, score)


def score_distribution(scored: DataFrame, score: str = "score") -> DataFrame:
    total = scored.select(F.count(F.lit(1))).scalar()
    return (
        scored.groupBy(F.col(score).alias("score")).agg(F.count(F.lit(1)).alias("n_reviews"))
        .select("score", sentiment_label(F.col("score")).alias("sentiment"), "n_reviews",
                (F.lit(100.0) * F.col("n_reviews") / total).alias("share_pct"))
        .orderBy("score")
    )


# Small built-in lexicon for the default scorer; a trained model can replace it.
POSITIVE = ["good", "great", "excellent", "love", "loved", "amazing", "perfect", "nice", "happy", "best", "recommend",
            "fantastic", "wonderful", "friendly", "helpful", "fast", "easy", "beautiful", "awesome", "pleased"]
NEGATIVE = ["bad", "poor", "terrible", "awful", "hate", "hated", "worst", "broken", "slow", "rude", "disappointed",
            "disappointing", "horrible", "refund", "late", "never", "problem", "waste", "cheap", "dirty"]


def lexicon_scores(text: Column, tail: int = 512) -> tuple[Column, Column, Column]:
    """Default sentiment scorer on the last ``tail`` characters: (score 1-5, probabilities, error).

    Empty text scores 3 with an error noted. The class probabilities are a softmax over the
    distance between each class and the lexicon balance.
    """
    t = F.lower(F.substring(F.coalesce(text, F.lit("")), -tail, tail))
    words = F.regexp_extract_all(t, F.lit(r"[a-z]+"), 0)
    pos = F.size(F.filter(words, lambda w: F.array_contains(F.array(*[F.lit(x) for x in POSITIVE]), w)))
    neg = F.size(F.filter(words, lambda w: F.array_contains(F.array(*[F.lit(x) for x in NEGATIVE]), w)))
    balance = F.when(pos + neg > 0, (pos - neg) / (pos + neg)).otherwise(F.lit(0.0))
    centre = F.lit(3.0) + F.lit(2.0) * balance
    logits = [F.exp(-F.pow(centre - F.lit(float(k)), 2)) for k in range(1, 6)]
    total = logits[0] + logits[1] + logits[2] + logits[3] + logits[4]
    probs = F.array(*[lg / total for lg in logits])
    empty = F.length(F.trim(t)) == 0
    score = F.when(empty, F.lit(3)).otherwise(F.round(centre).cast("int"))
    error = F.when(empty, F.lit("empty review"))
    return score, probs, error


# ------------------------------------------------------------------ words

def ascii_words(text: Column, min_len: int = 3, stop: Sequence[str] = STOP_WORDS) -> Column:
    """Lower-cased words of ASCII letters only: a word-character run that contains a digit,
    an underscore or a non-ASCII letter is not a word. Short words and stop words are dropped."""
    runs = F.regexp_extract_all(text, F.lit(WORD_RUN), 0)
    words = F.transform(F.filter(runs, lambda w: w.rlike("^[A-Za-z]+$")), lambda w: F.lower(w))
    stops = F.array(*[F.lit(s) for s in stop])
    return F.filter(words, lambda w: (F.length(w) >= min_len) & ~F.array_contains(stops, w))


def top_words(docs: DataFrame, text: str, order: Sequence[str], k: int, by: Sequence[str] = ()) -> DataFrame:
    """The ``k`` most frequent words (per group ``by``), ties by first appearance in ``order``."""
    exploded = docs.select(*by, *order, F.posexplode(ascii_words(F.col(text))).alias("wpos", "word"))
    counts = exploded.groupBy(*by, "word").agg(
        F.count(F.lit(1)).alias("frequency"), F.min(F.struct(*order, "wpos")).alias("first")
    )
    order_by = [F.col("frequency").desc(), F.col("first").asc()]
    if not by:
        # A top-k: each partition keeps its best k before the final sort.
        top = counts.orderBy(*order_by).limit(k)
        return top.withColumn("rank", F.row_number().over(Window.orderBy(*order_by)).cast("int")).select(
            "rank", "word", "frequency"
        )
    w = Window.partitionBy(*by).orderBy(*order_by)
    return counts.withColumn("rank", F.row_number().over(w).cast("int")).filter(F.col("rank") <= k).select(
        *by, "rank", "word", "frequency"
    )


# ------------------------------------------------------------------ documents and cards

def page_range(pages: DataFrame, first: int, last: int) -> DataFrame:
    """Text of pages ``first..last`` (inclusive, 1-based) per document, in page order, each once."""
    sel = pages.filter(F.col("page").between(first, last)).dropDuplicates(["doc_id", "page"])
    grouped = sel.groupBy("doc_id").agg(F.array_sort(F.collect_list(F.struct("page", F.coalesce("text", F.lit("")).alias("t")))).alias("p"))
    return grouped.select("doc_id", F.size("p").cast("int").alias("n_pages"),
                          F.array_join(F.transform("p", lambda x: x["t"]), "").alias("text"))


# Function words that separate phrases in the default chunker.
FUNCTION_WORDS = [
    "a", "an", "the", "and", "or", "but", "nor", "so", "yet", "of", "in", "on", "at", "to", "for", "from", "by", "with",
    "about", "as", "into", "over", "under", "between", "through", "after", "before", "during", "without", "within",
    "is", "are", "was", "were", "be", "been", "being", "has", "have", "had", "do", "does", "did", "will", "would",
    "can", "could", "should", "may", "might", "must", "that", "which", "what", "when", "where", "while", "than",
    "then", "there", "these", "those", "its", "their", "our", "your", "my", "not", "no", "also", "very", "more", "most",
]


def default_phrases(sentence: Column) -> Column:
    """Phrases of a sentence: maximal runs of words that are not function words, minus pronouns.

    This is a simple stand-in for a noun-phrase chunker; any ``Column -> array<string>``
    function can be supplied instead.
    """
    stops = "|".join(FUNCTION_WORDS)
    parts = F.split(F.regexp_replace(sentence, r"[,;:()\"]", " , "), rf"(?i)\s+(?:(?:{stops})\s+)+|\s*,\s*")
    trimmed = F.transform(parts, lambda p: F.trim(F.regexp_replace(p, r"\s+", " ")))
    pron = F.array(*[F.lit(p) for p in PRONOUNS])
    return F.filter(trimmed, lambda p: (F.length(p) > 0) & ~F.array_contains(pron, F.lower(p)) & p.rlike(r"[A-Za-z]"))


def sentences(docs: DataFrame, text: str = "text", split_on: str = ".") -> DataFrame:
    """``(doc_id, sentence_no, sentence)`` by splitting on a literal separator."""
    import re

    parts = F.split(F.coalesce(F.col(text), F.lit("")), re.escape(split_on))
    return docs.select("doc_id", F.posexplode(parts).alias("pos", "sentence")).select(
        "doc_id", (F.col("pos") + 1).cast("int").alias("sentence_no"), "sentence"
    )


def cloze_cards(phrased: DataFrame, change_rate: float = 0.10, seed: int = 42) -> DataFrame:
    """Question/answer cards: mask chosen phrases of each sentence with ``___``.

    With ``m`` phrases and ``k = floor(m * (1 - change_rate))``, a seeded coin per sentence
    keeps the last ``m - k`` phrases, or the first ``m - k`` (none when ``k = 0``). The first
    occurrence of each is replaced. A card is kept if the question has at least three spaces
    and the answer has at least two characters and does not start with a digit. A repeated
    question keeps the answer of its last sentence.
    """
    m = F.size("phrases")
    k = F.floor(m * F.lit(1 - change_rate)).cast("int")
    coin = F.pmod(F.xxhash64(F.lit(seed), F.col("doc_id"), F.col("sentence_no")), F.lit(2))
    chosen = F.when(coin == 1, F.slice("phrases", k + 1, m)).otherwise(
        F.when(k == 0, F.array().cast("array<string>")).otherwise(F.slice("phrases", 1, m - k))
    )
    step = phrased.withColumn("chosen", chosen)
    masked = F.aggregate(
        "chosen", F.col("sentence"),
        lambda acc, p: F.when(F.position(p, acc) > 0,
                              F.overlay(acc, F.lit("___"), F.position(p, acc), F.length(p))).otherwise(acc),
    )
    q = F.trim(F.regexp_replace(masked, "\n", ""))
    a = F.trim(F.array_join(F.transform("chosen", lambda p: F.trim(p)), ",   "))
    cards = step.select("doc_id", "sentence_no", q.alias("question"), a.alias("answer")).filter(
        (F.size(F.split("question", " ")) - 1 >= 3) & (F.length("answer") >= 2) & ~F.col("answer").rlike("^[0-9]")
    )
    last = cards.groupBy("question").agg(F.max(F.struct("doc_id", "sentence_no", "answer")).alias("l"))
    return last.select("question", F.col("l.answer").alias("answer"), F.col("l.doc_id").alias("doc_id"),
                       F.col("l.sentence_no").alias("sentence_no"))


def page_sentences(pages: DataFrame) -> DataFrame:
    """Distinct sentences of documents given page by page: ``doc_id``, ``sentence_no`` and ``sentence``.

    A sentence ends with '.', wherever pages break. White space runs count as one blank; empty sentences and
    repeats are left out before numbering, and pages without text are skipped. No document is gathered in one task: each
    page learns how many sentences end before it, and pieces of a sentence meet by its number.
    """
    parts = pages.filter("text is not null").select("doc_id", "page", F.split("text", "[.]").alias("parts"), F.expr("page div 1000").alias("piece"))
    ends = F.sum(F.size("parts") - 1)
    earlier = (Window.unboundedPreceding, -1)
    sections = parts.groupBy("doc_id", "piece").agg(ends.alias("ends"))
    sections = sections.withColumn("before", F.coalesce(F.sum("ends").over(Window.partitionBy("doc_id").orderBy("piece").rowsBetween(*earlier)), F.lit(0)))
    inside = F.coalesce(ends.over(Window.partitionBy("doc_id", "piece").orderBy("page").rowsBetween(*earlier)), F.lit(0))
    placed = parts.withColumn("inside", inside).join(sections.drop("ends"), ["doc_id", "piece"])
    placed = placed.select("doc_id", "page", F.col("before") + F.col("inside"), F.posexplode("parts")).toDF("doc_id", "page", "before", "pos", "part")
    whole = placed.groupBy("doc_id", (F.col("before") + F.col("pos")).alias("at")).agg(
        F.array_sort(F.collect_list(F.struct("page", "part"))).alias("parts"))
    text = F.trim(F.regexp_replace(F.array_join(F.transform("parts", lambda p: p["part"]), " "), r"\s+", " "))
    kept = whole.select("doc_id", "at", text.alias("sentence")).filter("sentence <> ''").groupBy("doc_id", "sentence").agg(F.min("at").alias("at"))
    rows = ranked(kept, ["doc_id", "at"], "row")
    first = rows.groupBy("doc_id").agg(F.min("row").alias("first"))
    return rows.join(first, "doc_id").select("doc_id", F.expr("cast(row - first + 1 as int)").alias("sentence_no"), "sentence")


def summaries(found: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` sentences of each document whose distinct words are rarest among documents, best first.

    ``found`` is the result of :func:`page_sentences`. A word in ``d`` of ``n`` documents adds ``ln(n / d)``.
    """
    found = reliable(found)
    words = F.array_distinct(F.transform(F.regexp_extract_all("sentence", F.lit(r"\p{L}+"), F.lit(0)), F.lower))
    words = found.select("doc_id", "sentence_no", F.explode(words).alias("word"))
    n = found.select(F.countDistinct("doc_id")).first()[0]
    rarity = words.select("doc_id", "word").distinct().groupBy("word").agg(F.log(F.lit(float(n)) / F.count("*")).alias("rarity"))
    scores = words.join(rarity, "word").groupBy("doc_id", "sentence_no").agg(F.sum("rarity").alias("score"))
    scored = found.join(scores, ["doc_id", "sentence_no"], "left").fillna(0.0, ["score"])
    best = Window.partitionBy("doc_id").orderBy(F.round("score", 9).desc(), "sentence_no")
    return scored.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k).select("doc_id", "rank", "sentence_no", "sentence", "score")
