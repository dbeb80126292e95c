"""Language identification with error-correcting output codes.

Every language has a codeword. One binary classifier per bit, over hashed byte trigrams, says
whether a text looks like the languages with a 1 there; the text's language is the one whose
codeword agrees best, each bit weighing as much as its classifier is sure.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, functions as F

from quarry.llm.hashing import text_slices
from quarry.llm.rows import row_key, without_rows

SAMPLE_PER_LANGUAGE = 600  # labelled texts that the classifiers are fitted on, at random
BUCKETS = 1 << 15
MAX_BITS = 31
SHARPNESS = 6.0  # of the loss: how fast a disagreeing bit counts
AMBIGUOUS = 0.8  # a text whose best language scores less is flagged
_FOLD = np.full(256, 0x20, np.uint32)
_FOLD[ord("a"):ord("z") + 1] = np.arange(ord("a"), ord("z") + 1)
_FOLD[ord("A"):ord("Z") + 1] = np.arange(ord("a"), ord("z") + 1)
_FOLD[0x80:] = np.arange(0x80, 0x100)


def _trigrams(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of the byte trigrams that start in each text, and the texts' offsets into them. Each
    text stands between blanks, so even one letter makes a trigram."""
    sizes = np.diff(offsets)
    padded = np.full(len(data) + 2 * len(sizes), 0x20, np.uint32)
    starts = offsets[:-1] + 2 * np.arange(len(sizes))
    inside = np.ones(len(padded), bool)
    inside[starts], inside[starts + sizes + 1] = False, False
    padded[inside] = _FOLD[data]
    code = padded[:-2] << 16 | padded[1:-1] << 8 | padded[2:]
    buckets = (code * np.uint32(2654435761)) >> np.uint32(32 - 15)
    return buckets, np.append(starts, len(buckets) + 2)


def codewords(n: int) -> np.ndarray:
    """A code of +1 and -1 with a row per language. Few languages get every way to split them in
    two; many get random splits, the same in every run."""
    if n <= 5:
        splits = np.arange(1, 2 ** (n - 1)) if n > 1 else np.array([0])
        return np.array([[1 if k and s >> (k - 1) & 1 else -1 for s in splits] for k in range(n)])
    best, rng = None, np.random.default_rng(n)
    for _ in range(200):
        code = rng.choice([-1, 1], (n, MAX_BITS))
        apart = min((code[i] != code[j]).sum() for i in range(n) for j in range(i))
        if best is None or apart > best[0]:
            best = apart, code
    return best[1]


def _count_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Trigram counts per language, one row for each of a task's languages."""
    counts: dict[str, np.ndarray] = {}
    for batch in batches:
        for row, end, data, offsets in text_slices(batch.column(1)):
            buckets, first = _trigrams(data, offsets)
            for lang, a, b in zip(batch.column(0)[row:end].to_pylist(), first.tolist(), first[1:].tolist()):
                own = np.bincount(buckets[a:max(b - 2, a)], minlength=BUCKETS)
                counts[lang] = counts[lang] + own if lang in counts else own
    yield pa.RecordBatch.from_arrays([pa.array(list(counts), pa.string()), pa.array([c.tobytes() for c in counts.values()], pa.binary())], ["lang", "counts"])


class LanguageCodes:
    """Fitted classifiers: the languages, their codewords and a weight per trigram bucket and bit."""

    def __init__(self, counts: dict[str, np.ndarray]):
        self.languages = sorted(counts)
        self.code = codewords(len(self.languages)) if counts else np.zeros((0, 1))
        shares = np.array([counts[x] / max(counts[x].sum(), 1) for x in self.languages]).reshape(-1, BUCKETS) + 1 / (20 * BUCKETS)
        self.weights = np.zeros((BUCKETS, self.code.shape[1]), np.float32)
        for bit in range(self.code.shape[1]):
            ones, zeros = shares[self.code[:, bit] > 0], shares[self.code[:, bit] < 0]
            if len(ones) and len(zeros):
                self.weights[:, bit] = np.log(ones.mean(0)) - np.log(zeros.mean(0))

    def predict(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number and score of the best language of each text."""
        buckets, first = _trigrams(data, offsets)
        sums = np.add.reduceat(self.weights[buckets], np.minimum(first[:-1], len(buckets) - 1), axis=0)
        margins = np.tanh(sums / np.sqrt(np.maximum(np.diff(first), 1))[:, None])
        loss = np.exp(-margins[:, None, :] * self.code[None]).mean(axis=2)
        likely = np.exp(-SHARPNESS * (loss - loss.min(axis=1, keepdims=True)))
        return loss.argmin(axis=1), likely.max(axis=1) / likely.sum(axis=1)


def fit_languages(docs: DataFrame, lang_col: str = "lang", text_col: str = "text", id_col: str = "doc_id") -> LanguageCodes:
    """Fit the classifiers on a random sample of about 600 labelled texts per language."""
    labelled = docs.filter(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull())
    sizes = {r[0]: r[1] for r in labelled.groupBy(lang_col).count().collect()}
    chance = F.pmod(F.xxhash64(id_col), F.lit(1_000_000))
    chosen = F.lit(False)
    for lang, size in sizes.items():
        chosen = chosen | ((F.col(lang_col) == lang) & (chance < min(1.0, SAMPLE_PER_LANGUAGE / size) * 1_000_000))
    counts: dict[str, np.ndarray] = {}
    sample = labelled.filter(chosen).select(F.col(lang_col).cast("string").alias("lang"), F.col(text_col).alias("text"))
    for row in sample.mapInArrow(_count_trigrams, "lang string, counts binary").toLocalIterator():
        counts[row["lang"]] = counts.get(row["lang"], 0) + np.frombuffer(row["counts"], np.int64)
    return LanguageCodes(counts)


def identify_languages(docs: DataFrame, model: LanguageCodes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Predict the language of every whole text.

    Returns one row per row of ``docs``: ``doc_id``, ``lang_pred`` (``und`` for a text that is null or has no
    letter, or if no language was learned), ``score`` (0 to 1, 0 for ``und``) and ``ambiguous``
    (whether other languages come close).
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array([*model.languages, "und"], object)
        for batch in batches:
            lettered = pc.fill_null(pc.match_substring_regex(batch.column(1), r"\pL"), False).to_numpy(zero_copy_only=False)
            for row, end, data, offsets in text_slices(batch.column(1), 1 << 19):
                known = lettered[row:end] & bool(model.languages)
                best, score = np.full(end - row, len(names) - 1), np.zeros(end - row)
                if known.any():
                    guess, sure = model.predict(data, offsets)
                    best, score = np.where(known, guess, best), np.where(known, sure, score)
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(row, end - row), pa.array(names[best], pa.string()), pa.array(score), pa.array(score < AMBIGUOUS),
                ], ["doc_id", "lang_pred", "score", "ambiguous"])

    return docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")).mapInArrow(
        run, f"doc_id {docs.schema[id_col].dataType.simpleString()}, lang_pred string, score double, ambiguous boolean")


def with_language(docs: DataFrame, model: LanguageCodes, least_score: float = 0.5, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Rows of ``docs`` whose text has a language: those without letters go, and those in which no
    language prevails."""
    keyed = docs.select(row_key(id_col, text_col).alias("key"), F.col(text_col).alias("text"))
    rejected = identify_languages(keyed, model, "key", "text").filter(F.col("score") < least_score).select("doc_id")
    return without_rows(docs, rejected, id_col, text_col)


def id_fold(id_col: str, folds: int) -> Column:
    """Fold of a row by its id, the same in every run: crc32 of the id as text, modulo ``folds``."""
    return F.crc32(F.col(id_col).cast("string")) % folds
