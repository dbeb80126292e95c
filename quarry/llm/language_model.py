"""Scoring texts with a bigram language model learned from the same corpus.

Neither the model nor the corpus ever has to fit in one place. Documents are dealt into blocks. Each
block sends the n-grams it has to shards that add up the counts of all blocks, and gets back those
counts that others changed. From them it builds the part of the model's trie that its own texts can
reach, and scores them.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from quarry.llm.hashing import mix, text_slices, word_hashes
from quarry.llm.ngram_trie import BigramTrie
from quarry.session import reliable

BLOCK_BYTES = 16 << 20  # text scored by one task at a time
PRIOR = 40.0  # how many times a word must occur for what follows it to count as much as words in general
END = np.uint64(0xE7D)  # follows the last word of every text, and comes before the first
_HIGH = {1: "<u2", 2: "u1"}  # what is sent of the upper half of a key, by order
_A, _B = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)


class _Block:
    """Words and pairs of words in the texts of a block, numbered, with how often they occur in training."""

    def __init__(self, texts: pa.ChunkedArray, training: np.ndarray):
        tokens, sizes = [], []
        for chunk in texts.chunks:
            for _, _, data, offsets in text_slices(chunk):
                words, first = word_hashes(data, offsets)
                tokens.append(np.insert(words, first[1:], END))
                sizes.append(np.diff(first) + 1)
        self.sizes = np.concatenate(sizes) if sizes else np.zeros(0, np.int64)
        tokens = np.concatenate(tokens) if tokens else np.zeros(0, np.uint64)
        self.words, self.at = np.unique(tokens, return_inverse=True)
        learned = np.repeat(training, self.sizes)
        self.counts = np.bincount(self.at[learned], minlength=len(self.words))
        end = int(np.searchsorted(self.words, END))
        before = np.concatenate([[end], self.at[:-1]])[:len(self.at)]
        codes, self.pair_at = np.unique(before * max(len(self.words), 1) + self.at, return_inverse=True)
        self.before, self.word = np.divmod(codes, max(len(self.words), 1))
        self.pair_counts = np.bincount(self.pair_at[learned], minlength=len(codes))
        self.pairs = mix(self.words[self.before] * _A + self.words[self.word] * _B)


def _homes(keys: np.ndarray, shards: int) -> list[np.ndarray]:
    """Places of the n-grams that each shard adds up, always in the same order."""
    home = (mix(keys) % np.uint64(shards)).astype(np.uint16 if shards < 1 << 16 else np.int64)
    by_home = np.argsort(home, kind="stable")
    return np.split(by_home, np.searchsorted(home[by_home], np.arange(1, shards)))


def _table(rows: list[tuple], **types: pa.DataType) -> pa.Table:
    return pa.table([pa.array(c, t) for c, t in zip(zip(*rows) if rows else [()] * len(types), types.values())], names=list(types))


def _send(shards: int):
    """What each block has: keys and counts by the shard that adds them up. Six bytes tell the words of
    one shard apart, however large the corpus, as the number of shards grows with it. Pairs get five:
    one in a million then shares another's count."""
    def run(table: pa.Table) -> pa.Table:
        block = _Block(table["text"], table["training"].to_numpy())
        rows = []
        for order, keys, counts in ((1, block.words, block.counts), (2, block.pairs, block.pair_counts)):
            for shard, own in enumerate(_homes(keys, shards)):
                if len(own):
                    sent = keys[own]
                    rows.append((order, shard, table["block"][0].as_py(), sent.astype("<u4").tobytes(),
                                 (sent >> np.uint64(32)).astype(_HIGH[order]).tobytes(), counts[own].astype("<u4").tobytes()))
        return _table(rows, order=pa.int32(), shard=pa.int32(), block=pa.int64(), low=pa.binary(), high=pa.binary(), counts=pa.binary())
    return run


def _add_up(table: pa.Table) -> pa.Table:
    """Total counts of a shard's n-grams, returned to each block where its own fall short of them: one
    bit per n-gram that it sent, and for those marked the total in a byte, or 255 and the total apart. Block -1 gets the number of tokens,
    of distinct ones, and of those seen once and twice."""
    numbers = lambda column, kind: [np.frombuffer(part, kind) for part in table[column].to_pylist()]
    counts = numbers("counts", "<u4")
    order, shard = table["order"][0].as_py(), table["shard"][0].as_py()
    keys = np.concatenate(numbers("low", "<u4")).astype(np.uint64) | np.concatenate(numbers("high", _HIGH[order])).astype(np.uint64) << np.uint64(32)
    _, at = np.unique(keys, return_inverse=True)
    totals = np.bincount(at, np.concatenate(counts)).astype(np.int64)
    rows, start = [], 0
    for block, count in zip(table["block"].to_pylist(), counts):
        total = totals[at[start:start + len(count)]]
        start += len(count)
        more = total > count
        if more.any():
            total = total[more]
            rows.append((order, shard, block, np.packbits(more).tobytes(), np.minimum(total, 255).astype(np.uint8).tobytes(), total[total >= 255].tobytes()))
    if order == 1:
        rows.append((order, shard, -1, b"", b"", np.array([totals.sum(), *(np.count_nonzero(c) for c in (totals, totals == 1, totals == 2))]).tobytes()))
    return _table(rows, order=pa.int32(), shard=pa.int32(), block=pa.int64(), more=pa.binary(), totals=pa.binary(), large=pa.binary())


def _update(keys: np.ndarray, counts: np.ndarray, replies: pa.Table, order: int, shards: int) -> np.ndarray:
    """Total counts of a block's n-grams: those returned to it, and its own where nothing was."""
    counts, homes = counts.copy(), _homes(keys, shards)
    for o, shard, more, totals, large in zip(*(replies[c].to_pylist() for c in ("order", "shard", "more", "totals", "large"))):
        if o == order:
            total = np.frombuffer(totals, np.uint8).astype(np.int64)
            total[total == 255] = np.frombuffer(large, np.int64)
            own = homes[shard]
            counts[own[np.unpackbits(np.frombuffer(more, np.uint8), count=len(own)).astype(bool)]] = total
    return counts


def _score(shards: int, n: int, distinct: int, once: int, twice: int):
    def run(table: pa.Table, replies: pa.Table) -> pa.Table:
        block = _Block(table["text"], table["training"].to_numpy())
        counts = _update(block.words, block.counts, replies, 1, shards)
        pairs = _update(block.pairs, block.pair_counts, replies, 2, shards)
        # words: an absolute discount, whose mass goes to all unseen words together
        discount = once / (once + 2 * twice) if once and twice else 0.5
        unseen = discount * distinct / n if n else 1.0
        word = np.where(counts > 0, (counts - discount) / max(n, 1), unseen)
        # words after a word: its own counts and PRIOR occurrences of words in general
        backoff = PRIOR / (counts + PRIOR)
        seen = np.flatnonzero(pairs)
        u, w = block.before[seen], block.word[seen]
        trie = BigramTrie(np.log10(word), np.log10(backoff), u, w, np.log10((pairs[seen] + PRIOR * word[w]) / (counts[u] + PRIOR)))
        scores = trie.score(block.before, block.word)[block.pair_at]
        base = np.log10((counts + 0.1) / (n + 0.1 * (distinct + 1)))[block.at]
        starts = np.cumsum(block.sizes) - block.sizes
        each = lambda values: np.add.reduceat(values, starts)
        return pa.table({
            "doc_id": table["doc_id"], "held_out": pa.array(~table["training"].to_numpy()), "n_tokens": block.sizes,
            "n_known": each((counts > 0)[block.at].astype(np.int64)), "train_tokens": np.full(len(starts), n),
            "base_score": each(base), "score": each(scores)})
    return run


def score_texts(docs: DataFrame, held_out: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score every text with a model learned from the rows that are not ``held_out``.

    Returns one row per row of ``docs``: ``doc_id``, ``held_out``, ``n_tokens`` (words and one end),
    ``n_known`` (tokens that occur in training), ``train_tokens`` (all tokens of training),
    ``base_score`` (log10 probability by word counts with 0.1 added) and ``score`` (log10 probability
    by the model). Words lie between ASCII white space, A-Z count as a-z, and all words that don't
    occur in training are one. A null text counts as empty: its only token is the end. Where
    ``held_out`` is null the row is used for training. Without training rows every score is 0.
    """
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"), (~F.coalesce(held_out, F.lit(False))).alias("training"))
    size = texts.agg(F.sum(F.octet_length("text") + 8)).first()[0] or 0
    blocks = max(1, math.ceil(size / BLOCK_BYTES))
    shards = blocks
    dealt = texts.withColumn("block", F.pmod(F.xxhash64("doc_id", "text"), F.lit(blocks)).cast("bigint"))
    sent = dealt.groupBy("block").applyInArrow(_send(shards), "order int, shard int, block bigint, low binary, high binary, counts binary")
    replies = reliable(sent.groupBy("order", "shard").applyInArrow(_add_up, "order int, shard int, block bigint, more binary, totals binary, large binary"))
    totals = np.zeros(4, np.int64)
    for row in replies.filter("block = -1").select("large").toLocalIterator():
        totals += np.frombuffer(row[0], np.int64)
    kind = docs.schema[id_col].dataType.simpleString()
    return dealt.groupBy("block").cogroup(replies.filter("block >= 0").groupBy("block")).applyInArrow(
        _score(shards, *totals.tolist()), f"doc_id {kind}, held_out boolean, n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, score double")
