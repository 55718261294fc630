"""Conversations as training text: turns formatted by a chat template, with the spans that a model is to learn.

Rows are brought together by conversation, sorted, and streamed through the
compiled template. The text of a long conversation comes in several parts, so
memory is bounded by the longest turn, whatever a conversation's share of all
rows.

Defined results: turns go by number, null first, then by role and text; repeated
rows are repeated turns; null roles and texts are empty ones; rows without
conversation id are left out; other columns are ignored; an empty table gives no
rows.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from candleflow.llm.chat_template import Controls, Template

PART_CHARS = 1_000_000

# The marks of the template below, and those that other models read as the end of a text or a turn.
CONTROLS = Controls(["<|im_start|>", "<|im_sep|>", "<|im_end|>", "<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]"])
MARKED_TURNS = (
    "{% for m in messages %}<|im_start|>{{ m.role | escape }}<|im_sep|>"
    "{% if m.role == 'assistant' %}{% generation %}{{ m.text | escape }}{% endgeneration %}{% else %}{{ m.text | escape }}{% endif %}"
    "<|im_end|>\n{% endfor %}"
)
_SPANS = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
_TURN = re.compile(r"<\|im_start\|>(.*?)<\|im_sep\|>(.*?)<\|im_end\|>", re.S)


def marked_turns(text: str) -> list[tuple[str, str]]:
    """Role and text of every turn in text that ``MARKED_TURNS`` formatted."""
    return [(CONTROLS.unescape(role), CONTROLS.unescape(said)) for role, said in _TURN.findall(text)]


def formatted(turns: DataFrame, template: Template | None = None) -> DataFrame:
    """conv_id, part (from 0), text and ``generated``, the start and end of spans to learn, for each conversation.

    The parts of a conversation follow each other in one partition and join to
    its whole text. Positions count code points of the part.
    """
    template = template or Template(MARKED_TURNS, CONTROLS)
    role, text = (F.coalesce(turns[c], F.lit("")).alias(c) for c in ("role", "text"))
    rows = turns.select(turns["conv_id"].alias("conv_id"), turns["turn"].alias("turn"), role, text).where("conv_id is not null")
    rows = rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")

    def write(tables: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        messages = (r for t in tables for r in t.select(["conv_id", "role", "text"]).to_pylist())
        some, chars = [], 0
        for conv_id, own in groupby(messages, itemgetter("conv_id")):
            for number, part in enumerate(template.parts(own, PART_CHARS)):
                some.append((conv_id, number, part.text, [{"start": a, "end": b} for a, b in part.generated]))
                chars += len(part.text)
                if chars >= PART_CHARS:
                    yield _batch(some, schema)
                    some, chars = [], 0
        yield _batch(some, schema)

    kind = rows.schema["conv_id"].dataType
    schema = pa.schema([("conv_id", to_arrow_type(kind)), ("part", pa.int64()), ("text", pa.string()), ("generated", _SPANS)])
    return rows.mapInArrow(write, f"conv_id {kind.simpleString()}, part bigint, text string, generated array<struct<start: bigint, end: bigint>>")


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [[]] * len(schema)
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)
