"""Format conversations as training examples, one for each assistant turn.

An example holds all turns up to its reply as context, and only the reply is
trained on. Turns read ``<|start|>role<|message|>text<|end|>``. Control strings
inside roles and texts, those of other common templates included, get a
backslash after their first character; reading takes it out again.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: What follows the first character of a control string: <|...|>, <s>, </s>,
#: <<SYS>>, <</SYS>>, [INST] and [/INST].
_REST = r"\||/?s>|</?SYS>>|/?INST\]"
_PLAIN = re.compile(rf"([<\[])(\\*)(?={_REST})")
_ESCAPED = re.compile(rf"([<\[]\\*)\\(?={_REST})")
_TURN = re.compile(r"<\|start\|>(.*?)<\|message\|>(.*?)<\|end\|>", re.DOTALL)

#: Characters of examples that a task gathers before it hands them on.
BATCH_CHARS = 8_000_000


def escape(text: str) -> str:
    return _PLAIN.sub(r"\1\2\\", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1", text)


def read_turns(text: str) -> list[tuple[str, str]]:
    """Roles and texts of a formatted example."""
    return [(unescape(role), unescape(body)) for role, body in _TURN.findall(text)]


def format_chats(turns: DataFrame) -> DataFrame:
    """Expand conversations into examples.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``. Returns
    ``conv_id``, ``example`` (numbered from 0), ``text`` and the part to train
    on, from ``loss_start`` up to ``loss_end`` (positions of characters). Turns
    after the last reply, or of a conversation without one, come as a last
    example that trains on nothing, so no turn is lost. Null roles and texts
    are empty. Rows with equal turn numbers are ordered by role and text, a
    null number comes first, and repeated rows are turns of their own.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: list[tuple] = []
        size, conv, context, number, open_end = 0, object(), "", 0, False
        for batch in batches:
            for key, role, text in zip(*(batch.column(i).to_pylist() for i in range(3))):
                if key != conv:
                    if open_end:
                        rows.append((conv, number, context, len(context), len(context)))
                    conv, context, number = key, "", 0
                context += f"<|start|>{escape(role)}<|message|>"
                start = len(context)
                context += escape(text)
                end = len(context)
                context += "<|end|>"
                open_end = role != "assistant"
                if not open_end:
                    rows.append((conv, number, context, start, end))
                    number, size = number + 1, size + len(context)
                if size > BATCH_CHARS:
                    yield examples(rows)
                    rows, size = [], 0
        if open_end:
            rows.append((conv, number, context, len(context), len(context)))
        yield examples(rows)

    def examples(rows: list[tuple]) -> pa.RecordBatch:
        kinds = {"conv_id": pa.int64(), "example": pa.int64(), "text": pa.string(), "loss_start": pa.int64(), "loss_end": pa.int64()}
        columns = list(zip(*rows)) or [()] * 5
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds.values())], list(kinds))

    ordered = turns.select(
        F.col("conv_id").cast("bigint").alias("conv_id"), F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"), "turn")
    return (ordered.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
            .select("conv_id", "role", "text")
            .mapInArrow(run, "conv_id bigint, example bigint, text string, loss_start bigint, loss_end bigint"))
