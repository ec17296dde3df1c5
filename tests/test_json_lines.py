"""Reading JSON Lines without a schema, and telling a JSON object from a line that only starts with one."""

import collections
import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from meterline.functions.records import json_text, parse_record, with_fields
from meterline.sources.json_lines import scan_json_lines

#: Deliberately corrupted lines, made up for the test: each is more, less or other than one JSON object.
NOT_OBJECTS = [
    '{"a":1} junk', '{"a":1}{"a":2}', '{"a":1},{"a":2}', '{"a":1}]', '{"a":1}}', '{"a":1},', '[{"a":1}]', "[1]", "5", "null",
    '"x"', "", " ", '{"a":1,}', "{'a':1}", "{a:1}", '{"a":01}', '{"a":"\t"}', '{"a":1', '{"a":1}] [{"a":2}', '{"a":1}//c', None,
]
OBJECTS = ['{"a":1}', ' {"a" : 1}\t', "{}", '{"b":"}{]["}', '{"A":{"x":[1,{}]}}']


def test_only_one_object_is_a_record(spark):
    lines = spark.createDataFrame([(x, x in OBJECTS) for x in OBJECTS + NOT_OBJECTS], "line string, good boolean")
    seen = with_fields(lines, ["a"]).select("good", parse_record("line").isNotNull().alias("map"), F.col("__fields").isNotNull().alias("struct"))
    assert {tuple(row) for row in seen.collect()} == {(True, True, True), (False, False, False)}


@pytest.mark.parametrize("rest", ["", ',"b":1'])
def test_last_value_of_a_repeated_key_counts(spark, rest):
    lines = ['{"a":"x","a":"y"%s}' % rest, '{"a":"y","A":"x"%s}' % rest, '{"A":"x","A":"y"%s}' % rest]
    rows = with_fields(spark.createDataFrame([(x,) for x in lines], "line string"), ["a", "b"])
    assert [r.a for r in rows.select(json_text(F.col("__fields.a")).alias("a")).collect()] == ["y"] * 3


def _compact(value):
    return json.dumps(value, ensure_ascii=False, separators=(",", ":"))


def _plain_scan(lines):
    """One day's lines by the rules, on values that ``json`` parses; numbers in them are written its way."""
    records = []
    for line in lines:
        try:
            value = json.loads(line)
        except ValueError:
            value = None
        records.append(value if isinstance(value, dict) else None)
    kinds = collections.defaultdict(set)

    def walk(value, place):
        if value is not None:
            kinds[place].add({int: "number", float: "number"}.get(type(value), type(value)))
        for key, part in value.items() if isinstance(value, dict) else [(0, v) for v in value] if isinstance(value, list) else []:
            walk(part, (*place, key))

    def typed(value, place):
        if value is not None and len(kinds[place]) > 1:
            return value if isinstance(value, str) else _compact(value)
        if isinstance(value, dict):
            return {k: typed(v, (*place, k)) for k, v in value.items()}
        return [typed(v, (*place, 0)) for v in value] if isinstance(value, list) else value

    for record in records:
        walk(record, ())
    return collections.Counter((None, line) if record is None else (_compact(typed(record, ())), None) for record, line in zip(records, lines))


def test_types_come_from_the_days_own_records(spark):
    # Made-up records whose keys change type within a day and between days.
    first = ['{"id":1,"p":{"x":[1,"a",null,{"k":true}],"y":1},"n":null}', '{"id":"1","p":{"x":[],"y":2.5},"é":"ü"}', '{"id":true,"p":{"y":null}}', '{"id":1} {', '{"id":1}']
    second = ['{"id":1,"p":{"x":[1],"y":1}}', '{"id":2,"p":7,"ID":"a"}', '{"id":3,"id":4}', "oops"]
    days = {dt.date(2026, 1, 1): first, dt.date(2026, 1, 2): second, dt.date(2026, 1, 3): ['{"id":[1]}']}
    lines = spark.createDataFrame([(day, line, "x") for day, part in days.items() for line in [*part, " ", ""]], "dt date, line string, day string")
    rows = scan_json_lines(lines).collect()
    for day, part in days.items():
        assert collections.Counter((r.record, r.malformed_line) for r in rows if r.dt == day) == _plain_scan(part)


def test_numbers_in_text_stay_as_written(spark):
    day = dt.date(2026, 1, 1)
    lines = ['{"v":12.50}', '{"v":"a"}', '{"v":{"w":1e3}}', '{"s":"\\ud800"}', '{"v":NaN}']
    rows = scan_json_lines(spark.createDataFrame([(day, x) for x in lines], "dt date, line string")).collect()
    assert [r.record for r in rows] == ['{"v":"12.50"}', '{"v":"a"}', '{"v":"{\\"w\\":1e3}"}', '{"s":"\\ud800"}', None]


def test_landed_days_equal_a_plain_scan(spark, sf001):
    from meterline.plans.raw_jobs import jsonl_scan_job

    landed, found = collections.defaultdict(list), collections.defaultdict(list)
    for row in spark.read.parquet(f"{sf001}/raw_lines.parquet").select("dt", "line").collect():
        landed[row.dt].append(row.line)
    for row in jsonl_scan_job(spark, sf001).collect():
        found[row.dt].append((row.record and _compact(json.loads(row.record)), row.malformed_line))
    assert {day: collections.Counter(rows) for day, rows in found.items()} == {day: _plain_scan(lines) for day, lines in landed.items()}
