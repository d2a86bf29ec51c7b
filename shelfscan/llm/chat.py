"""Chat transcripts rendered so that they can be read back exactly.

A turn is ``<|im_start|>role``, a line feed, the text, ``<|im_end|>`` and a line
feed. Every rendered turn is parsed again by the template's grammar. When the
parser does not recover the turn, because its text contains control strings, the
text is escaped and rendered anew. Escaping puts a backslash into ``<|``; the
parser takes one away, so texts that already look escaped survive as well.

Turns stream in order through sorted partitions, one at a time: a conversation
may be of any length.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>\n"
LEARNED_ROLE = "assistant"
_OPEN, _ESCAPED = re.compile(r"<(\\*)\|"), re.compile(r"<\\(\\*)\|")


def escape(text: str) -> str:
    return _OPEN.sub(r"<\\\1|", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"<\1|", text)


def parse(rendered: str) -> list[tuple[str, str]]:
    """The (role, text) turns of a rendered transcript; an error if it does not follow the grammar."""
    turns, at = [], 0
    while at < len(rendered):
        line, end = rendered.find("\n", at), rendered.find("<|im_end|>", at)
        if not rendered.startswith(START, at) or not at < line < end or not rendered.startswith(END, end):
            raise ValueError(f"no turn at character {at}")
        role, text = rendered[at + len(START):line], rendered[line + 1:end]
        if "<|" in role or "<|" in text:
            raise ValueError(f"a control string within the turn at character {at}")
        turns.append((unescape(role).replace("\\n", "\n").replace("\\\x00", "\\") if "\\" in role else role, unescape(text)))
        at = end + len(END)
    return turns


def _recovers(rendered: str, role: str, text: str) -> bool:
    try:
        return parse(rendered) == [(role, text)]
    except ValueError:
        return False


def render_turn(role: str, text: str) -> tuple[str, int, int]:
    """The rendered turn, and where its text starts and ends within it."""
    for name, body in ((role, text), (role, escape(text)), (escape(role.replace("\\", "\\\x00").replace("\n", "\\n")), escape(text))):
        out = f"{START}{name}\n{body}{END}"
        if _recovers(out, role, text):
            return out, len(START) + len(name) + 1, len(START) + len(name) + 1 + len(body)
    raise ValueError("a turn that cannot be rendered")


def format_conversations(turns: DataFrame, conv_id: str = "conv_id", turn: str = "turn", role: str = "role",
                         text: str = "text") -> DataFrame:
    """One row per turn: ``conv_id``, ``position``, ``rendered``, ``loss_start`` and ``loss_end``.

    Joined by ``position``, the ``rendered`` texts are the transcript. The loss mask
    covers the characters from ``loss_start`` to ``loss_end`` of an assistant turn and
    is null for others. Turns are in order of ``turn``, null first; ties and repeated
    rows are all kept, ordered by role and text. Null roles and texts count as empty.
    The rows of a conversation come next to each other and in order.
    """
    chosen = turns.select(F.col(conv_id).alias("id"), F.col(turn).alias("turn"), F.coalesce(role, F.lit("")).alias("role"),
                          F.coalesce(text, F.lit("")).alias("text"))

    def render(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, position = (), -1
        for batch in batches:
            rows = []
            for own, role, text in zip(*(batch.column(k).to_pylist() for k in (0, 2, 3))):
                position = position + 1 if last == (own,) else 0
                last = (own,)
                out, start, end = render_turn(role, text)
                rows.append((position, out, *((start, end) if role == LEARNED_ROLE else (None, None))))
            kinds = pa.int64(), pa.string(), pa.int64(), pa.int64()
            columns = [pa.array(c, k) for c, k in zip(zip(*rows), kinds)] if rows else [pa.array([], k) for k in kinds]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], ["id", "position", "rendered", "loss_start", "loss_end"])

    return (chosen.repartition("id").sortWithinPartitions("id", "turn", "role", "text")
            .mapInArrow(render, f"id {chosen.schema['id'].dataType.simpleString()}, position long, rendered string, loss_start long, loss_end long")
            .withColumnRenamed("id", conv_id))
