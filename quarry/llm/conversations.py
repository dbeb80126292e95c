"""Chat formatting: render conversations to training text with a loss mask, and read them back."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from hashlib import sha256
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from quarry.llm.templates import Chunks, compile_template, unescape

START, END = "<|im_start|>", "<|im_end|>\n"
CHAT = (
    "{% for turn in turns %}" + START + "{{ turn.role | line | escape }}\n"
    "{% if turn.role == 'assistant' %}{% generation %}{{ turn.text | escape }}{% endgeneration %}"
    "{% else %}{{ turn.text | escape }}{% endif %}" + END + "{% endfor %}"
)


def read_back(chunks: Chunks) -> Iterator[tuple[str, str, list[str], int]]:
    """Turns of text that the template CHAT made: role, text, the texts under the loss mask, and the
    turn's length in the output. Holds one turn at a time."""
    buffer, learned = "", []
    for text, mask in chunks:
        if mask:
            learned.append((len(buffer), len(buffer) + len(text)))
        buffer += text
        while (end := buffer.find(END)) >= 0:
            role, _, said = buffer[len(START):end].partition("\n")
            yield _line_value(unescape(role)), unescape(said), [unescape(buffer[a:b]) for a, b in learned], end + len(END)
            buffer, learned = buffer[end + len(END):], []


def _line_value(text: str) -> str:
    """Undo the filter ``line``."""
    parts = text.split("\\\\")
    return "\\".join(part.replace("\\n", "\n") for part in parts)


def _conversations(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[int | None, Iterator[dict[str, str]]]]:
    """Conversations of rows sorted by conversation and turn, each read as it is consumed."""
    rows = (row for batch in batches for part in range(0, batch.num_rows, 1000) for row in zip(*(
        c.to_pylist() for c in batch.slice(part, 1000).columns)))
    for conversation, turns in groupby(rows, key=lambda row: row[0]):
        yield conversation, ({"role": role or "", "text": text or ""} for _, role, text in turns)


def _in_order(conversations: DataFrame) -> DataFrame:
    return conversations.select("conv_id", "turn", "role", "text").repartition("conv_id").sortWithinPartitions(
        "conv_id", "turn", "role", "text").select("conv_id", "role", "text")


def format_conversations(conversations: DataFrame, template: str = CHAT) -> DataFrame:
    """Render every conversation: ``conv_id``, ``text`` and ``learned`` (start and end of each part under
    the loss mask, in characters).

    ``conversations`` has a row per turn with ``conv_id``, ``turn``, ``role`` and ``text``. Turns come in the order
    of ``turn``, ties in that of role and text, nulls first; repeated rows are repeated turns. Null
    roles and texts count as empty. Rows without a conversation id form one conversation.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        render = compile_template(template)
        for conversation, turns in _conversations(batches):
            parts, spans, size = [], [], 0
            for text, learned in render(turns=turns):
                if learned:
                    spans.append({"start": size, "end": size + len(text)})
                parts.append(text)
                size += len(text)
            yield pa.RecordBatch.from_pylist([{"conv_id": conversation, "text": "".join(parts), "learned": spans}], schema=pa.schema([
                ("conv_id", pa.int64()), ("text", pa.string()), ("learned", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))]))

    return _in_order(conversations).mapInArrow(run, "conv_id bigint, text string, learned array<struct<start:bigint,end:bigint>>")


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Format every conversation, read the turns and the loss mask back from the output, and return
    what identifies them: ``conv_id``, ``n_turns``, ``turns_sha256``, ``loss_chars``, ``loss_sha256`` and
    ``formatted_chars``. A conversation of any length is streamed, a turn at a time. Input as for
    :func:`format_conversations`."""
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        render = compile_template(CHAT)
        found = []
        for conversation, turns in _conversations(batches):
            n = loss = size = 0
            said, learned = sha256(), sha256()
            for role, text, masked, length in read_back(render(turns=turns)):
                n, size = n + 1, size + length
                said.update(f"{role}\n{text}\n".encode())
                for part in masked:
                    loss += len(part)
                    learned.update(part.encode())
            found.append((conversation, n, said.hexdigest(), loss, learned.hexdigest(), size))
            if len(found) == 5000:
                yield _batch(found, names)
                found = []
        if found:
            yield _batch(found, names)

    return _in_order(conversations.withColumn("conv_id", F.col("conv_id").cast("bigint"))).mapInArrow(
        run, "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint")


def _batch(rows: list[tuple], names: list[str]) -> pa.RecordBatch:
    types = [pa.string() if "sha256" in name else pa.int64() for name in names]
    return pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*rows), types)], names)
