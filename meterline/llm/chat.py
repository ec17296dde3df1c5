"""Conversations as training texts, with the span of every turn and a loss mask for any template.

A template is a function from a list of (role, text) turns to one string, and nothing else is known
about it. Rendering one turn more at a time and comparing consecutive outputs shows where each turn
stands. If an output doesn't continue the one before, the template rewrites history, and no mask
over single turns would be right.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Turn = tuple[str, str]
Template = Callable[[list[Turn]], str]

#: Turns before a new one that are rendered with it. Longer conversations are also rendered whole
#: once, and turn by turn if the result differs.
CONTEXT = 32

_TURN = re.compile(r"<turn ([^\\>]*(?:\\.[^\\>]*)*)>\n([^\\<]*(?:\\.[^\\<]*)*)\n</turn>\n", re.DOTALL)


def escape(text: str) -> str:
    """``text`` without any ``<`` that could begin a control string; ``unescape`` restores it."""
    return text.replace("\\", "\\\\").replace("<", "\\<")


def unescape(text: str) -> str:
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], text, flags=re.DOTALL)


def turn_template(turns: list[Turn]) -> str:
    """Each turn between ``<turn role>`` and ``</turn>`` lines."""
    role_mark = lambda role: escape(role).replace(">", "\\>").replace("\n", "\\n")
    return "".join(f"<turn {role_mark(role)}>\n{escape(text)}\n</turn>\n" for role, text in turns)


def read_turns(formatted: str) -> list[Turn]:
    """The turns in an output of ``turn_template``."""
    return [(unescape(role), unescape(text)) for role, text in _TURN.findall(formatted)]


def locate_turns(turns: list[Turn], template: Template, context: int = CONTEXT) -> tuple[str, list[tuple[int, int, int, int]] | None]:
    """The formatted conversation, and for each turn where it and its text begin and end.

    The second value is None if the template rewrites earlier turns.
    """
    spans, end = [], 0
    for k, (role, _) in enumerate(turns):
        before = turns[max(0, k - context) : k]
        old, new = template(before), template([*before, turns[k]])
        if not new.startswith(old):
            return template(turns), None
        # Two outputs that differ in one letter only show what stands around the text.
        a, b = (template([*before, (role, letter)]) for letter in "ab")
        head = len(commonprefix([a, b]))
        tail = len(a) - head - 1
        spans.append((end, end + len(new) - len(old), end + head - len(old), end + len(new) - len(old) - tail))
        end = spans[-1][1]
    whole = template(turns)
    if len(turns) > context and (len(whole) != end or any(whole[s[0] : s[1]] != _last(turns, k, template, context) for k, s in enumerate(spans))):
        return locate_turns(turns, template, len(turns))
    return whole, spans


def _last(turns: list[Turn], k: int, template: Template, context: int) -> str:
    before = turns[max(0, k - context) : k]
    return template([*before, turns[k]])[len(template(before)) :]


def format_conversations(turns: DataFrame, template: Template = turn_template, learned: tuple[str, ...] = ("assistant",)) -> DataFrame:
    """``conv_id, formatted, spans, rewrites_history`` for each conversation of ``turns``.

    ``turns`` has ``conv_id, turn, role, text``. Turns are taken by ``turn``, null first, then by
    role and text; repeated rows are turns of their own, and a null role or text is empty.
    ``spans`` has for each turn ``role, first, last, text_first, text_last, learned`` in characters
    of ``formatted``, ends exclusive; the texts of ``learned`` roles are what the loss is taken on.
    It is null where the template rewrites history. A conversation is one training text and fits
    into a task. Other columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, spans = [], []
            for rows in batch["turns"].to_pylist():
                said = [(x["role"] or "", x["text"] or "") for x in rows]
                text, places = locate_turns(said, template)
                texts.append(text)
                spans.append(places and [dict(zip(("role", "first", "last", "text_first", "text_last", "learned"), (role, *place, role in learned), strict=True)) for (role, _), place in zip(said, places, strict=True)])
            yield pa.RecordBatch.from_arrays([batch["conv_id"], pa.array(texts, pa.string()), pa.array(spans, _SPANS), pa.array([x is None for x in spans])], ["conv_id", "formatted", "spans", "rewrites_history"])

    grouped = turns.groupBy(F.col("conv_id").cast("long")).agg(F.array_sort(F.collect_list(F.struct("turn", "role", "text"))).alias("turns"))
    schema = "conv_id long, formatted string, spans array<struct<role:string,first:long,last:long,text_first:long,text_last:long,learned:boolean>>, rewrites_history boolean"
    return grouped.toDF("conv_id", "turns").mapInArrow(run, schema)


_SPANS = pa.list_(pa.struct([("role", pa.string()), ("first", pa.int64()), ("last", pa.int64()), ("text_first", pa.int64()), ("text_last", pa.int64()), ("learned", pa.bool_())]))
