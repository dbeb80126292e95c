"""Benchmark decontamination: find and remove training texts that quote benchmark items.

Uses Spark functions only. The windows of all benchmark items form a set of hashes that travels
with the scan of the documents; the few places whose hash is in it are then compared word by word.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, functions as F

from quarry.llm.rows import row_key, without_rows

WINDOW_WORDS = 10
MAX_SET = 200_000  # windows sent along with the scan; a larger benchmark is joined by shuffles
_BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def _words(text: Column) -> Column:
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), _BETWEEN_WORDS), "")


def _window(words: Column, start: Column, size: Column | int) -> Column:
    """A window as text. Only A-Z are lowered here, which is slow and so done for few windows."""
    return F.translate(F.array_join(F.slice(words, start, size), " "), ascii_uppercase, ascii_lowercase)


def _window_hash(capitals: Column, start: Column, size: int) -> Column:
    """Hash of a window's first, middle and last word: equal for equal windows, and cheap enough for
    every place of every text. Words are in capitals of every alphabet here, which no neighbour changes; a small
    sigma depends on what follows it."""
    return F.xxhash64(*(F.get(capitals, start + at) for at in (-1, size // 2 - 1, size - 2)))


def benchmark_windows(benchmark: DataFrame, id_col: str = "item_id", text_col: str = "text") -> DataFrame:
    """Distinct windows of all items: ``window`` (its words, joined by blanks), ``size``, ``hash``
    and ``item_id``."""
    items = benchmark.select(
        F.col(id_col).alias("item_id"), _words(F.col(text_col)).alias("words"), _words(F.upper(text_col)).alias("capitals"),
    ).filter(F.size("words") > 0).withColumn("size", F.least(F.size("words"), F.lit(WINDOW_WORDS)))
    starts = F.sequence(F.lit(1), F.size("words") - F.col("size") + 1)
    return items.select("*", F.explode(starts).alias("start")).select(
        _window(F.col("words"), F.col("start"), F.col("size")).alias("window"), "size",
        F.coalesce(*(F.when(F.col("size") == n, _window_hash(F.col("capitals"), F.col("start"), n)) for n in range(1, WINDOW_WORDS + 1))).alias("hash"),
        "item_id").distinct()


def _occurrences(capitals: Column, size: int, hashes: list[int] | None) -> Column:
    """Places in a text of the windows of ``size`` words whose hash is listed; of all without a list."""
    none = F.array().cast("array<int>")
    starts = F.when(F.size(capitals) >= size, F.sequence(F.lit(1), F.size(capitals) - size + 1)).otherwise(none)
    if hashes is not None:
        starts = F.filter(starts, lambda i: _window_hash(capitals, i, size).isin(hashes))
    return F.transform(starts, lambda i: F.struct(i.alias("start"), F.lit(size).alias("size")))


def contamination(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Report what every document shares with the benchmark.

    Returns one row per row of ``docs``: ``doc_id``, ``n_words``, ``n_hit`` (words inside any
    occurrence of a benchmark window), ``item_ids`` (the items with such windows, as sorted
    strings) and ``spans`` (start and end of each occurrence, in words from 0, end exclusive).

    Words are runs of ASCII letters, digits and non-ASCII characters, A-Z counting as a-z. A window
    is 10 consecutive words of an item, or all words of a shorter one. Null and wordless texts have
    no words and no hits; a null or wordless item has no window. An item without an id marks words
    but is not listed.
    """
    windows = benchmark_windows(benchmark)
    known = windows.select("size", "hash").distinct().limit(MAX_SET + 1).collect()
    small = len(known) <= MAX_SET
    sizes = sorted(r["size"] for r in windows.select("size").distinct().collect())
    per_size = [(size, [r["hash"] for r in known if r["size"] == size] if small else None) for size in sizes or [WINDOW_WORDS]]
    # the words are bound as a lambda's argument, which evaluates them once per text
    scan = F.transform(F.array(_words(F.upper(text_col))), lambda capitals: F.struct(
        F.size(capitals).alias("n_words"), F.concat(*(_occurrences(capitals, *each) for each in per_size)).alias("found")))[0]
    texts = docs.select(F.col(id_col).alias("doc_id"), F.monotonically_increasing_id().alias("row"), F.col(text_col).alias("text"), scan.alias("scan"))
    words = F.when(F.size("scan.found") > 0, F.array(_words(F.col("text")))).otherwise(F.array().cast("array<array<string>>"))
    places = F.flatten(F.transform(words, lambda w: F.transform("scan.found", lambda at: F.struct(
        at["start"].alias("start"), at["size"].alias("size"), _window(w, at["start"], at["size"]).alias("window")))))
    scanned = texts.select("doc_id", "row", "scan.n_words", F.explode_outer(places).alias("at")).select(
        "doc_id", "row", "n_words", "at", "at.window")
    windows = windows.select("window", F.col("item_id").cast("string"), F.lit(True).alias("hit"))
    few = windows.limit(MAX_SET + 1).count() <= MAX_SET  # items may share windows
    hits = scanned.join(F.broadcast(windows) if few else windows, "window", "left")

    span = F.when(F.col("hit"), F.struct((F.col("at.start") - 1).alias("start"), (F.col("at.start") - 1 + F.col("at.size")).alias("end")))
    covered = F.aggregate(
        "spans", F.struct(F.lit(0).alias("n"), F.lit(0).alias("upto")),
        lambda a, s: F.struct((a["n"] + F.greatest(s["end"] - F.greatest(s["start"], a["upto"]), F.lit(0))).alias("n"),
                              F.greatest(s["end"], a["upto"]).alias("upto")),
        lambda a: a["n"].cast("bigint"))
    return hits.groupBy("row", "doc_id", "n_words").agg(
        F.sort_array(F.collect_set(span)).alias("spans"),
        F.sort_array(F.collect_set(F.when(F.col("hit"), F.col("item_id")))).alias("item_ids"),
    ).select("doc_id", F.col("n_words").cast("bigint").alias("n_words"), covered.alias("n_hit"), "item_ids", "spans")


def without_contaminated(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Rows of ``docs`` that quote no benchmark window, with all their columns."""
    keyed = docs.select(row_key(id_col, text_col).alias("key"), F.col(text_col).alias("text"))
    bad = contamination(keyed, benchmark, "key", "text").filter("n_hit > 0").select("doc_id")
    return without_rows(docs, bad, id_col, text_col)
