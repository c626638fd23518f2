"""Format conversations as training text with a template, and read them back.

Turns are brought together by conversation, in order, and rendered as they stream by, so neither a
task nor the template ever holds a whole conversation.  A long one gives several parts, cut between turns.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rillet.llm.chat_template import END, REPEATED, START, compile_template, unescape, unescape_line

#: Marks every turn, and lets a model learn what the assistant says.
TURNS = (
    "{% for turn in messages %}<|im_start|>{{ turn.role | line }}\n"
    "{% if turn.role == 'assistant' %}{% generation %}{{ turn.text | escape }}{% endgeneration %}"
    "{% else %}{{ turn.text | escape }}{% endif %}<|im_end|>\n{% endfor %}"
)
TURN = re.compile(r"<\|im_start\|>(.*)\n((?s:.*?))<\|im_end\|>\n")
PART_CHARS = 2**20
BATCH_CHARS = 2**22


def _parts(events: Iterator, part_chars: int) -> Iterator[tuple[str, list[dict]]]:
    """(text, generated spans) of each part of one conversation."""
    pieces, size, spans, start = [], 0, [], None
    for event in events:
        if event is START:
            start = size
        elif event is END:
            spans.append({"start": start, "end": size})
            start = None
        elif event is not REPEATED:
            pieces.append(event)
            size += len(event)
        elif size >= part_chars and start is None:
            yield "".join(pieces), spans
            pieces, size, spans = [], 0, []
    yield "".join(pieces), spans


def format_conversations(
    turns: DataFrame, template: str = TURNS, conv_id: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text",
    part_chars: int = PART_CHARS,
) -> DataFrame:
    """The formatted conversations, in parts of about ``part_chars``: conv_id, ``part`` (from 0), ``text`` and ``generated``, the spans (in
    characters of the part, end exclusive) that stand between the template's generation marks.

    The template gets ``messages``, each with ``role`` and ``text``, and loops over them once.  Turns
    follow ``turn``; those without a number come last, and equal numbers are ordered by role and text.
    A null role or text is empty; repeated rows are turns of their own; turns without a conversation id form one
    conversation.  Very long texts stay whole, and an empty table gives no rows.  Other columns are ignored.

    The parts of a conversation stand together and in order.  That holds as long as rows are only mapped,
    so sort by conv_id and part after anything that moves them.
    """
    compile_template(template)  # reports mistakes before the job starts
    source = turns.select(
        F.col(conv_id).alias("conv_id"), F.col(turn).alias("turn"),
        *[F.coalesce(F.col(c), F.lit("")).alias(name) for c, name in ((role, "role"), (text, "text"))],
    )
    ordered = source.repartition("conv_id").sortWithinPartitions("conv_id", F.asc_nulls_last("turn"), "role", "text")
    kind = source.schema["conv_id"].dataType.simpleString()

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            for key, who, what in zip(batch.column("conv_id").to_pylist(), batch.column("role"), batch.column("text")):
                yield key, {"role": who.as_py(), "text": what.as_py()}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = next(batches, None)
        if first is None:
            return
        schema = pa.schema([
            ("conv_id", first.schema.field("conv_id").type), ("part", pa.int64()), ("text", pa.string()),
            ("generated", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
        ])
        render, found, size = compile_template(template), [], 0
        for key, messages in groupby(rows(chain([first], batches)), itemgetter(0)):
            for part, (formatted, spans) in enumerate(_parts(render({"messages": (m for _, m in messages)}), part_chars)):
                found.append({"conv_id": key, "part": part, "text": formatted, "generated": spans})
                size += len(formatted)
                if size >= BATCH_CHARS:
                    yield pa.RecordBatch.from_pylist(found, schema)
                    found, size = [], 0
        if found:
            yield pa.RecordBatch.from_pylist(found, schema)

    return ordered.mapInArrow(
        run, f"conv_id {kind}, part long, text string, generated array<struct<start: long, end: long>>"
    )


def read_part(text: str) -> Iterator[tuple[str, str]]:
    """(role, text) of every turn in a part that was formatted with ``TURNS``."""
    for turn in TURN.finditer(text):
        yield unescape_line(turn[1]), unescape(turn[2])
