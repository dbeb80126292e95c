"""Personal data in texts: patterns, and a trained tagger for forms the patterns miss.

The patterns label a sample of texts; the tagger learns from these spans and from the same numbers
written without their international prefix. It then reads all places that could hold personal data,
in overlapping windows that together decide on every character.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from quarry.llm.span_tagger import SpanTagger, character_classes

KINDS = ("email", "ip", "card", "phone")
SAMPLE = 1500  # texts with spans that the tagger is trained on, at most
WINDOW, STEP = 64, 32
BATCH = 512  # windows tagged together
_LOCAL = re.compile(r"[A-Za-z0-9._%+-]")
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_CLUE = re.compile("[0-9@]")
_PREFIX = re.compile(r"\+[0-9]{1,3}[ .-]*")
Span = tuple[int, int, int]  # start, kind, end


def _digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def _luhn(number: str) -> bool:
    return sum(sum(divmod(2 * int(d), 10)) if k % 2 else int(d) for k, d in enumerate(reversed(number))) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and _LOCAL.match(text, start - 1):
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            yield start, domain.end()
            done = domain.end()
        at = text.find("@", max(at + 1, done))


def _plausible(kind: int, found: str) -> bool:
    number = _digits(found)
    match KINDS[kind]:
        case "email":
            return "@" in found
        case "ip":
            return all(len(p) <= 3 and int(p or 0) <= 255 for p in (part.lstrip("0") for part in found.split(".")))
        case "card":
            return 14 <= len(number) <= 19 and _luhn(number)
        case _:
            return 10 <= len(number) <= 15


def _plausible_tagged(kind: int, found: str) -> bool:
    """Whether a span of the tagger can be what it is tagged as; its limits are not the patterns'."""
    match KINDS[kind]:
        case "ip":
            return bool(_IP.fullmatch(found)) and _plausible(kind, found)
        case "phone":  # written at home, without the one to three digits of the country
            return 7 <= len(_digits(found)) <= 15
        case _:
            return _plausible(kind, found)


def pattern_spans(text: str) -> list[Span]:
    """Spans that the patterns find, by start and kind."""
    spans = [(start, 0, end) for start, end in _emails(text)]
    if _CLUE.search(text):
        for kind, pattern in ((1, _IP), (2, _CARD), (3, _PHONE)):
            spans += [(m.start(), kind, m.end()) for m in pattern.finditer(text) if _plausible(kind, m[0])]
    return sorted(spans)


def _tags(text: str, spans: list[Span]) -> np.ndarray:
    tags = np.zeros(len(text), np.int64)
    for start, kind, end in spans:
        tags[start:end] = kind + 1
    return tags


def _windows(text: str) -> list[int]:
    """Starts of the overlapping windows that hold a digit or an @; no personal data lies elsewhere."""
    starts: dict[int, None] = {}
    for clue in _CLUE.finditer(text):
        last = clue.start() // STEP * STEP
        starts |= {max(last - STEP, 0): None, last: None}
    return list(starts)


def _cut(classes: np.ndarray, starts: list[int], fill: int = 1) -> np.ndarray:
    padded = np.concatenate([classes, np.full(WINDOW, fill)])
    return padded[np.array(starts)[:, None] + np.arange(WINDOW)]


def fit_tagger(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> SpanTagger | None:
    """Train the tagger on at most about 1,500 texts in which the patterns find something; none, no tagger.

    Rows are drawn by id and text, so copies of one text are drawn as seldom as others."""
    texts = docs.select(F.xxhash64(id_col, text_col).alias("key"), F.col(text_col).alias("text")).filter(F.rlike("text", F.lit(r"@|[0-9]{2}")))
    total = texts.count()
    sample = texts.filter(F.pmod("key", F.lit(1_000_000)) < min(1.0, SAMPLE / max(total, 1)) * 1_000_000).select("text")
    x, y = [], []

    def examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text in batch.column(0).to_pylist():
                spans = pattern_spans(text)
                forms = [(text, spans)]
                for start, kind, end in spans:
                    if KINDS[kind] == "phone":  # the same number as people write it at home
                        short = _PREFIX.sub("", text[start:end], count=1)
                        around = text[max(start - 40, 0):start], text[end:end + 40]
                        forms.append((around[0] + short + around[1], [(len(around[0]), kind, len(around[0]) + len(short))]))
                for form, known in forms:
                    if starts := _windows(form)[:40]:
                        yield pa.RecordBatch.from_arrays([
                            pa.array([_cut(character_classes(form), starts).astype(np.uint8).tobytes()]),
                            pa.array([_cut(_tags(form, known), starts, 0).astype(np.uint8).tobytes()])], ["x", "y"])

    for row in sample.mapInArrow(examples, "x binary, y binary").orderBy("x", "y").collect():
        x.append(np.frombuffer(row["x"], np.uint8).reshape(-1, WINDOW))
        y.append(np.frombuffer(row["y"], np.uint8).reshape(-1, WINDOW))
    if not x or not any(part.any() for part in y):
        return None
    tagger = SpanTagger(len(KINDS) + 1)
    tagger.fit(np.concatenate(x).astype(np.int64), np.concatenate(y).astype(np.int64))
    return tagger


def _tagged(tagger: SpanTagger, texts: list[str], known: list[list[Span]]) -> list[list[Span]]:
    """Spans that the tagger adds to the known ones of each text."""
    places = [(k, start) for k, text in enumerate(texts) for start in _windows(text)]
    classes = {k: character_classes(texts[k]) for k, _ in places}
    votes = {k: np.zeros((len(c) + WINDOW, len(KINDS) + 1)) for k, c in classes.items()}
    # each window's say on a character grows with the context it has around it
    weight = np.minimum(np.arange(1, WINDOW + 1), np.arange(WINDOW, 0, -1))
    for at in range(0, len(places), BATCH):
        part = places[at:at + BATCH]
        tags = tagger.decode(tagger.scores(np.concatenate([_cut(classes[k], [start]) for k, start in part])))
        for (k, start), row in zip(part, tags):
            votes[k][np.arange(start, start + WINDOW), row] += weight
    added: list[list[Span]] = [[] for _ in texts]
    for k, vote in votes.items():
        best = np.append(vote[:len(texts[k])].argmax(1), 0)
        taken = _tags(texts[k], known[k])
        edges = np.flatnonzero(np.diff(np.concatenate([[0], best])))
        for start, end in zip(edges.tolist(), edges[1:].tolist()):
            if best[start] and not taken[start:end].any():
                found = texts[k][start:end]
                start, end = start + len(found) - len(found.lstrip()), end - len(found) + len(found.rstrip())
                whole = not (texts[k][start - 1:start].isalnum() or texts[k][end:end + 1].isalnum())
                if start < end and whole and _plausible_tagged(int(best[start]) - 1, texts[k][start:end]):
                    added[k].append((start, int(best[start]) - 1, end))
    return added


def personal_data(docs: DataFrame, tagger: SpanTagger | None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Find e-mail addresses, IP addresses, card numbers and phone numbers in whole texts.

    Returns one row per row of ``docs``: ``doc_id``, ``patterns`` (spans that the patterns find) and
    ``spans`` (these and the tagger's), as structs of ``start``, ``kind`` and ``end`` in characters,
    by start and then kind in the order of KINDS. Null and empty texts have none.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("start", pa.int32()), ("kind", pa.string()), ("end", pa.int32())]))
        named = lambda all_spans: pa.array([[{"start": s, "kind": KINDS[k], "end": e} for s, k, e in spans] for spans in all_spans], kind)
        for batch in batches:
            for row in range(0, batch.num_rows, 500):
                part = batch.slice(row, 500)
                texts = [text or "" for text in part.column(1).to_pylist()]
                known = [pattern_spans(text) for text in texts]
                added = _tagged(tagger, texts, known) if tagger else [[] for _ in texts]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), named(known), named([sorted(a + b) for a, b in zip(known, added)])], ["doc_id", "patterns", "spans"])

    spans = "array<struct<start:int,kind:string,end:int>>"
    return docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")).mapInArrow(
        run, f"doc_id {docs.schema[id_col].dataType.simpleString()}, patterns {spans}, spans {spans}")
