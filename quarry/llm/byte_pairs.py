"""Byte-pair encoding, decoding and token counts with a published byte-level vocabulary.

Text is cut where no token can reach across: first between pre-tokens, then inside them between
bytes that are adjacent in no token of the vocabulary. Such fragments encode independently, so each
distinct pre-token is merged once per process and looked up afterwards.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from collections import Counter
from collections.abc import Callable, Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, functions as F

MAX_PIECES = 150_000  # pre-tokens remembered per process; all are forgotten beyond that
GROUP_CHARS = 1 << 18  # characters of text whose new pre-tokens are merged together
_SPACES = r"\t\n\x0b\x0c\r \x85\xa0  -     　"
_PIECES = r"'s|'t|'re|'ve|'m|'ll|'d| ?[{l}]+| ?[{n}]+| ?[^{s}{l}{n}]+|[{s}]+(?![^{s}])|[{s}]+"
_ANY = regex.compile(_PIECES.format(l=r"\p{L}", n=r"\p{N}", s=_SPACES))
#: The same pattern for texts of Latin characters only, where the classes can be spelled out and run faster.
_LATIN = re.compile(_PIECES.format(l="A-Za-z\xaa\xb5\xba\xc0-\xd6\xd8-\xf6\xf8-ɏ", n="0-9\xb2\xb3\xb9\xbc-\xbe", s="\\t\\n\\x0b\\x0c\\r \\x85\\xa0"))
_NOT_LATIN = re.compile("[^\x00-ɏ]")


def _byte_letters() -> list[str]:
    """The character that stands for each byte in a byte-level vocabulary: printable Latin-1
    characters stand for themselves, the others for the characters from 256 on, in order."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    spare = iter(range(256, 512))
    return [chr(b) if b in plain else chr(next(spare)) for b in range(256)]


class BytePairs:
    """Encoder and decoder for one tokenizer file of the ``tokenizers`` library."""

    def __init__(self, definition: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        parts = json.loads(definition)
        added = {t["content"]: t["id"] for t in parts["added_tokens"]}
        letters = _byte_letters()
        byte_of = {c: b for b, c in enumerate(letters)}
        self._letters = {b: c for b, c in enumerate(letters)}
        tokens = {i: bytes(byte_of[c] for c in t) for t, i in parts["model"]["vocab"].items() if t not in added}
        self.token_bytes = [tokens.get(i, b"") for i in range(max([*tokens, *added.values()]) + 1)]
        self._cut = np.ones((256, 256), bool)
        for token in tokens.values():
            self._cut[list(token[:-1]), list(token[1:])] = False
        for text, i in added.items():
            self.token_bytes[i] = text.encode()
        self._special = re.compile("(" + "|".join(map(re.escape, sorted(added, key=len, reverse=True))) + ")") if added else None
        self._added = {text: i.to_bytes(4, "little") for text, i in added.items()}
        self._merge = Tokenizer.from_str(json.dumps(parts | {"added_tokens": [], "pre_tokenizer": None, "post_processor": None, "truncation": None, "padding": None}))
        self._known: dict[str, bytes] = dict(self._added)

    def pieces(self, text: str) -> list[str]:
        """Pre-tokens of a text, and its special strings."""
        find = (_ANY if _NOT_LATIN.search(text) else _LATIN).findall
        if self._special is None or not self._special.search(text):
            return find(text)
        return [p for k, part in enumerate(self._special.split(text)) for p in ([part] if k % 2 else find(part))]

    def _fragments(self, pieces: list[str]) -> tuple[list[str], np.ndarray]:
        """Cut pre-tokens between bytes that no token holds together."""
        encoded = [p.encode() for p in pieces]
        data = b"".join(encoded)
        raw = np.frombuffer(data, np.uint8)
        cuts = np.zeros(len(raw) + 1, bool)
        cuts[1:-1] = self._cut[raw[:-1], raw[1:]]
        starts = np.cumsum([0, *map(len, encoded)])
        cuts[starts] = True
        places = np.flatnonzero(cuts)
        letters = data.decode("latin-1").translate(self._letters)
        bounds = places.tolist()
        return [letters[a:b] for a, b in zip(bounds, bounds[1:])], np.searchsorted(places, starts)

    def learn(self, pieces: set[str]) -> dict[str, bytes]:
        """Ids of the given pre-tokens and all known ones, as little-endian 32-bit integers."""
        if len(self._known) > MAX_PIECES:
            self._known = dict(self._added)
        new = [p for p in pieces if p not in self._known]
        if new:
            fragments, first = self._fragments(new)
            distinct = list(dict.fromkeys(fragments))
            ids = {f: array("I", e.ids).tobytes() for f, e in zip(distinct, self._merge.encode_batch_fast(distinct))}
            for piece, a, b in zip(new, first.tolist(), first[1:].tolist()):
                self._known[piece] = ids[fragments[a]] if b == a + 1 else b"".join(ids[f] for f in fragments[a:b])
        elif not pieces <= self._known.keys():
            return self.learn(pieces)
        return self._known

    def decode(self, ids: bytes) -> str:
        return b"".join(map(self.token_bytes.__getitem__, np.frombuffer(ids, "<u4").tolist())).decode("utf-8", "replace")


_loaded: dict[str, BytePairs] = {}


def _pairs(definition: str) -> BytePairs:
    """The encoder of this process, made once."""
    if definition not in _loaded:
        _loaded.clear()
        _loaded[definition] = BytePairs(definition)
    return _loaded[definition]


def _groups(texts: pa.Array) -> Iterator[list[str]]:
    group, size = [], 0
    for text in pc.fill_null(texts, ""):
        text = text.as_py()
        group.append(text)
        size += len(text)
        if size >= GROUP_CHARS:
            yield group
            group, size = [], 0
    if group:
        yield group


def _per_text(definition: str, describe: Callable, names: list[str]) -> Callable:
    """An Arrow function that adds what ``describe(encoder, text, pieces, known)`` returns per text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = _pairs(definition)
        for batch in batches:
            row = 0
            for texts in _groups(batch.column(1)):
                pieces = [pairs.pieces(t) for t in texts]
                known = pairs.learn(set().union(*pieces))
                found = [describe(pairs, t, p, known) for t, p in zip(texts, pieces)]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(row, len(texts)), *map(pa.array, zip(*found))], names)
                row += len(texts)
    return run


def _read(path: str) -> str:
    with open(path, encoding="utf-8") as file:
        return file.read()


def _count(pairs: BytePairs, text: str, pieces: list[str], known: dict[str, bytes]) -> tuple[int, int]:
    return len(text.encode()), sum(len(known[piece]) // 4 * n for piece, n in Counter(pieces).items())


def token_counts(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Bytes and tokens of every text: ``doc_id``, ``n_bytes``, ``n_tokens``; one row per row of ``docs``.

    ``tokenizer`` is the path of a byte-level tokenizer file, read on the driver. Each distinct
    pre-token is counted once and multiplied by its frequency in the text. Null texts count as
    empty, and special strings inside texts are one token each.
    """
    return docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")).mapInArrow(
        _per_text(_read(tokenizer), _count, ["doc_id", "n_bytes", "n_tokens"]),
        f"doc_id {docs.schema[id_col].dataType.simpleString()}, n_bytes bigint, n_tokens bigint")


def _encode(pairs: BytePairs, text: str, pieces: list[str], known: dict[str, bytes]) -> tuple[bytes]:
    return (b"".join(map(known.__getitem__, pieces)),)


def encode(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Token ids of every text: ``doc_id`` and ``ids`` (little-endian 32-bit integers, packed); one
    row per row of ``docs``. Null texts count as empty and have no tokens."""
    return docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")).mapInArrow(
        _per_text(_read(tokenizer), _encode, ["doc_id", "ids"]), f"doc_id {docs.schema[id_col].dataType.simpleString()}, ids binary")


def _digest(pairs: BytePairs, text: str, pieces: list[str], known: dict[str, bytes]) -> tuple[int, str, str]:
    ids = b"".join(map(known.__getitem__, pieces))
    return len(ids) // 4, sha256(ids).hexdigest(), sha256(pairs.decode(ids).encode()).hexdigest()


def encoding_digests(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode every text and decode it again, keeping only what identifies the results: ``doc_id``,
    ``n_tokens``, ``ids_sha256`` (of the packed ids) and ``decoded_sha256`` (of the decoded text)."""
    return docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")).mapInArrow(
        _per_text(_read(tokenizer), _digest, ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"]),
        f"doc_id {docs.schema[id_col].dataType.simpleString()}, n_tokens bigint, ids_sha256 string, decoded_sha256 string")


def decode(encoded: DataFrame, tokenizer: str) -> DataFrame:
    """Texts of packed token ids: the rows of :func:`encode` with the columns ``doc_id``, ``ids`` and ``text``."""
    definition = _read(tokenizer)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = _pairs(definition)
        for batch in batches:
            for row in range(0, batch.num_rows, 256):
                part = batch.slice(row, 256)
                texts = [pairs.decode(ids) for ids in part.column("ids").to_pylist()]
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), part.column("ids"), pa.array(texts, pa.string())], ["doc_id", "ids", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(run, f"doc_id {encoded.schema['doc_id'].dataType.simpleString()}, ids binary, text string")
