"""Conversations as training text, with the place of every turn in it."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from functools import cached_property

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Turn = dict[str, str]
START, END = "<|turn|>", "<|end|>"
#: Private-use characters; one that the role lacks stands for a turn's text when its surroundings are measured.
PROBES = tuple(map(chr, range(0xE000, 0xF900)))

SPANS = pa.list_(pa.struct([("role", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("text_start", pa.int64()), ("text_end", pa.int64())]))
FORMATTED = (
    "formatted string, rewritten_at long, "
    "turns array<struct<role: string, start: bigint, end: bigint, text_start: bigint, text_end: bigint>>"
)


def escape(text: str) -> str:
    """``text`` without ``<|``: a backslash goes between, or joins those that are there already."""
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def rendered(turn: Turn) -> str:
    """A marker, the role and a line feed before the text, a marker after it."""
    role = turn["role"].replace("\\", "\\\\").replace("\n", "\\n")
    return f"{START}{escape(role)}\n{escape(turn['text'])}{END}\n"


class StoredTurn(dict):
    """A turn that remembers how the standard template renders it, since every longer beginning asks for it again."""

    @cached_property
    def rendered(self) -> str:
        return rendered(self)


def render(turns: list[Turn]) -> str:
    """The standard template: all turns as ``rendered``, one after the other."""
    return "".join([turn.rendered if isinstance(turn, StoredTurn) else rendered(turn) for turn in turns])


def parse(formatted: str) -> list[Turn]:
    """The turns of a text that ``render`` made."""
    turns = []
    for part in formatted.split(START)[1:]:
        role, _, text = part.removesuffix(END + "\n").partition("\n")
        role = re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(role))
        turns.append({"role": role, "text": unescape(text)})
    return turns


def locate(turns: list[Turn], template: Callable[[list[Turn]], str]) -> tuple[str, int | None, list[dict]]:
    """Render a conversation turn by turn, and find each turn from what its rendering adds.

    The template is a black box. It is given the first turn, the first two, and so on; each output must extend the last
    one, and what it adds is the turn. The text's place within the turn shows when a probe stands in for it. Returns the text, the
    number of the first turn that changed earlier output (None: none did), and the turns' spans up to there.
    """
    before, spans = template([]) if not turns else "", []
    for k, turn in enumerate(turns):
        after = template(turns[: k + 1])
        mark = next(c for c in PROBES if c not in turn["role"])
        probe = template([*turns[:k], turn | {"text": mark}])
        head = probe.find(mark, len(before))
        if not after.startswith(before) or not probe.startswith(before) or head < 0:
            return template(turns), k, spans
        tail = len(probe) - head - 1
        spans.append({"role": turn["role"], "start": len(before), "end": len(after), "text_start": head, "text_end": len(after) - tail})
        before = after
    return before, None, spans


def format_conversations(
    turns: DataFrame,
    template: Callable[[list[Turn]], str] = render,
    id_col: str = "conv_id",
    turn_col: str = "turn",
    role_col: str = "role",
    text_col: str = "text",
) -> DataFrame:
    """Render every conversation with ``template`` and mark where its turns and their texts are.

    Returns, per conversation: its id, ``formatted``, ``rewritten_at`` (the first turn whose rendering changed earlier
    turns: such a template can't be masked turn by turn; else null) and ``turns`` (spans in code points, ends exclusive).
    Turns are ordered by number, then role and text; nulls come first, and repeated rows are turns of their own. Null
    roles and texts are empty; rows with a null id form one conversation. Other columns are not used. A conversation
    becomes one text, so one task handles it as a whole.
    """

    def formatted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [locate([StoredTurn(role=t["role"], text=t["text"]) for t in turns], template) for turns in batch.column(1).to_pylist()]
            texts, rewritten, spans = (list(c) for c in zip(*found)) if found else ([], [], [])
            made = [pa.array(texts, pa.string()), pa.array(rewritten, pa.int64()), pa.array(spans, SPANS)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *made], ["id", "formatted", "rewritten_at", "turns"])

    empty = F.lit("")
    turn = F.struct(
        F.col(turn_col).cast("long").alias("turn"), F.coalesce(F.col(role_col), empty).alias("role"), F.coalesce(F.col(text_col), empty).alias("text")
    )
    rows = turns.select(F.col(id_col).cast("long").alias("id"), turn.alias("part"))
    rows = rows.groupBy("id").agg(F.sort_array(F.collect_list("part")).alias("turns"))
    return rows.mapInArrow(formatted, f"id long, {FORMATTED}").withColumnRenamed("id", id_col)


def trained_text(formatted: str, spans: list[dict], role: str = "assistant") -> str:
    """All text under the loss mask: what ``role`` says, in order, unescaped."""
    return "".join(unescape(formatted[s["text_start"] : s["text_end"]]) for s in spans if s["role"] == role)
