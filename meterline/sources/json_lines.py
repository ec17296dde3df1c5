"""JSON Lines read without a declared schema: each day's types come from that day's own records.

A first pass notes which kinds of value stand at each place of a day's records, however deeply nested.
The notes of all tasks are merged by day, and only places with values of several kinds are kept: there
every value becomes text, so that the day has one type for each key. A second pass applies this to the
records. No day looks at another, so a late change of the source's format leaves earlier days as they were.
"""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meterline.operators.joins import bounded_broadcast

#: A place in a record: the keys that lead to it. All elements of an array share the place ``ELEMENT``.
Place = tuple[str | int, ...]
ELEMENT = 0


class Number(str):
    """A JSON number as written."""


#: One bit for each kind of value, so that a bitwise or merges what tasks have seen.
KIND_BITS = {Number: 1, bool: 2, str: 4, dict: 8, list: 16}


def _no_json(constant: str) -> None:
    raise ValueError(f"{constant} is no JSON")


def load_object(line: str) -> dict | None:
    """The JSON object that a line holds, numbers as written; None if it holds anything else.

    Of a repeated key the last value counts. Objects nested too deeply for the parser give None.
    """
    try:
        value = json.loads(line, parse_int=Number, parse_float=Number, parse_constant=_no_json)
    except (ValueError, RecursionError):
        return None
    return value if isinstance(value, dict) else None


def note_kinds(value: object, place: Place, seen: dict[Place, int]) -> None:
    """Add the kinds of the values inside an object or array to those ``seen`` at their places."""
    inner = value.items() if isinstance(value, dict) else ((ELEMENT, v) for v in value)
    for key, part in inner:
        if part is not None:
            at = (*place, key)
            seen[at] |= KIND_BITS[type(part)]
            if isinstance(part, dict | list):
                note_kinds(part, at, seen)


def render(value: object, place: Place = (), as_text: frozenset[Place] = frozenset()) -> str:
    """Compact JSON of a value, with the values at the places ``as_text`` turned into text."""
    if value is None:
        return "null"
    if place in as_text:
        value = value if isinstance(value, str) else render(value)
        return json.dumps(str(value), ensure_ascii=False)
    if isinstance(value, dict):
        parts = (f"{json.dumps(k, ensure_ascii=False)}:{render(v, (*place, k), as_text)}" for k, v in value.items())
        return "{" + ",".join(parts) + "}"
    if isinstance(value, list):
        return "[" + ",".join(render(v, (*place, ELEMENT), as_text) for v in value) + "]"
    if isinstance(value, bool):
        return "true" if value else "false"
    return str(value) if isinstance(value, Number) else json.dumps(value, ensure_ascii=False)


def _day_kinds(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    seen: dict[object, dict[Place, int]] = defaultdict(lambda: defaultdict(int))
    for batch in batches:
        for day, line in zip(batch["dt"], batch["line"], strict=True):
            note_kinds(load_object(line) or {}, (), seen[day])
    rows = [(day, json.dumps(place), kinds) for day, places in seen.items() for place, kinds in places.items()]
    yield pd.DataFrame(rows, columns=["dt", "place", "kinds"])


def mixed_places(lines: DataFrame) -> DataFrame:
    """Per day with any: the places, as JSON arrays, whose values are of more than one kind."""
    kinds = lines.select("dt", "line").mapInPandas(_day_kinds, "dt date, place string, kinds int")
    merged = kinds.groupBy("dt", "place").agg(F.bit_or("kinds").alias("kinds")).where(F.bit_count("kinds") > 1)
    return merged.groupBy("dt").agg(F.collect_list("place").alias("as_text"))


@F.pandas_udf(T.StringType())
def _typed(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
    places: dict[tuple[str, ...], frozenset[Place]] = {(): frozenset()}

    def one(line: str, as_text) -> str | None:
        record = load_object(line)
        if record is None:
            return None
        named = () if as_text is None else tuple(as_text)
        if named not in places:
            places[named] = frozenset(tuple(json.loads(place)) for place in named)
        text = render(record, (), places[named])
        # Half a surrogate pair can't be encoded; the ASCII form of JSON writes it as an escape.
        return text if text.isascii() or _encodes(text) else _ascii(text)

    for lines, as_text in batches:
        yield pd.Series([one(*row) for row in zip(lines, as_text, strict=True)], dtype=object)


def _encodes(text: str) -> bool:
    try:
        text.encode()
    except UnicodeEncodeError:
        return False
    return True


def _ascii(text: str) -> str:
    return "".join(c if not "\ud800" <= c <= "\udfff" else f"\\u{ord(c):04x}" for c in text)


def scan_json_lines(lines: DataFrame) -> DataFrame:
    """Each line that isn't blank as one record with its day's types (dt, record, malformed_line).

    ``record`` is the JSON object with all its keys. A place whose values are all numbers, all booleans,
    all texts, all objects or all arrays over the day keeps them; at any other place each value is text: a
    text unchanged, a number as written, anything else as compact JSON. Nulls have no kind. A line that
    isn't exactly one JSON object has no record, and ``malformed_line`` holds it unchanged.
    """
    lines = lines.select("dt", "line").where(F.col("line").rlike(r"\S"))
    days = bounded_broadcast(mixed_places(lines).withColumnRenamed("dt", "day").checkpoint())
    typed = lines.join(days, F.col("dt").eqNullSafe(F.col("day")), "left").select("dt", "line", _typed("line", "as_text").alias("record"))
    return typed.select("dt", "record", F.when(F.col("record").isNull(), F.col("line")).alias("malformed_line"))
