"""Curation of raw JSON lines: parsers on hand-made edge rows, and whole tables against a
plain-Python re-implementation."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from meterline.functions.parsing import EVENT_TIME_PATTERN
from meterline.operators import curate as C
from meterline.plans import raw_jobs
from tests.helpers import CONTRACT, as_text, curate_line, field, parse_line, norm

# Made-up raw lines for the test: a dirty day with mixed id kinds, offsets, padding and junk.
DIRTY_DAY = [
    '{"event_id":1,"user_id":10,"event_time":"2026-01-31T10:00:00Z","product":"video",'
    '"region":"west","facility":"f1","metric_name":"minutes","metric_value":12.5,"device":"tv"}',
    '{"event_id":"e2","user_id":11,"event_time":"2026-01-31T23:30:00-05:00","product":"vidéo",'
    '"region":"east","facility":null,"metric_name":"minutes","metric_value":" 7 "}',
    '{"event_id":"e2","user_id":11,"event_time":"2026-01-31","product":"audio","region":"east",'
    '"metric_name":"revenue","metric_value":"1e3"}',
    '{"event_id":"e4","user_id":null,"event_time":"01/31/2026","product":"audio","region":"west",'
    '"facility":"f2","metric_name":"revenue","metric_value":"abc"}',
    "{oops",
]


def _raw(spark, lines):
    return spark.createDataFrame([(i + 1, l) for i, l in enumerate(lines)], "line_id long, line string")


def test_dirty_day_curates_with_nulls(spark):
    got = C.curate(_raw(spark, DIRTY_DAY), "2026-01-31", keep=["line_id"]).orderBy("line_id").collect()
    assert [r.event_id for r in got] == ["1", "e2", "e2", "e4", None]
    assert [r.user_id for r in got] == ["10", "11", "11", None, None]
    assert got[0].event_time == dt.datetime(2026, 1, 31, 10, 0)
    assert got[1].event_time == dt.datetime(2026, 2, 1, 4, 30)
    assert got[2].event_time == dt.datetime(2026, 1, 31, 0, 0)
    assert got[3].event_time is None
    assert [r.metric_value for r in got] == [12.5, 7.0, 1000.0, None, None]
    assert got[1].product == "vidéo" and got[1].facility is None
    assert all(r.run_date == "2026-01-31" for r in got)


def test_fail_mode_raises_on_bad_value(spark):
    with pytest.raises(Exception, match="invalid"):
        C.curate(_raw(spark, DIRTY_DAY), "2026-01-31", on_error="fail").collect()


def test_fail_mode_passes_clean_rows(spark):
    assert C.curate(_raw(spark, DIRTY_DAY[:3]), "d", on_error="fail").count() == 3


@pytest.mark.parametrize("value, expected", [
    ("1769853600", dt.datetime(2026, 1, 31, 10, 0)),
    ('"2026-01-31T10:00:00.123456789Z"', dt.datetime(2026, 1, 31, 10, 0, 0, 123456)),
    ('"1769853600"', None),
    ('"2026-02-30"', None),
    ('""', None),
    ('"2026-01-31 10:00:00"', dt.datetime(2026, 1, 31, 10, 0)),
    ('"2026-01-31T10:00:00+05:30"', dt.datetime(2026, 1, 31, 4, 30)),
    ('"2026-1-3"', None),
    ("true", None),
])
def test_event_time_values(spark, value, expected):
    line = '{"event_time": %s}' % value
    got = C.parse_event_time(_raw(spark, [line])).first().event_time
    assert got == expected


@pytest.mark.parametrize("value, expected", [
    ('"NaN"', "nan"), ('"inf"', math.inf), ('"-Infinity"', -math.inf), ('"1d"', None),
    ('""', None), ('"1,5"', None), ('"true"', None), ('" 7 "', 7.0), ('"12.5e0"', 12.5),
    ("3", 3.0), ("null", None), ('"n/a"', None),
])
def test_metric_values(spark, value, expected):
    line = '{"Metric_Value": %s}' % value
    got = C.cast_metric_value(_raw(spark, [line])).first().metric_value
    assert norm(got) == expected


def test_empty_run_date_is_typed_null(spark):
    df = C.stamp_run_date(_raw(spark, ["{}"]), "")
    assert dict(df.dtypes)["run_date"] == "string"
    assert df.first().run_date is None


def test_project_contract_requires_some_contract_key(spark):
    with pytest.raises(RuntimeError):
        C.project_contract(_raw(spark, ['{"x": 1}', "[1]"]))


def test_project_contract_keeps_json_text(spark):
    line = '{"EVENT_ID": 5, "props": {"a": 1}, "region": {"k": [1, 2]}, "facility": true}'
    r = C.project_contract(_raw(spark, [line])).first()
    assert (r.event_id, r.region, r.facility, r.product) == ("5", '{"k":[1,2]}', "true", None)


def _expected_rows(rows):
    out = []
    for line_id, dt_, line in rows:
        c = curate_line(line, str(dt_))
        out.append((line_id, *[norm(c[n]) for n in CONTRACT], c["run_date"]))
    return sorted(out, key=lambda r: r[0])


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_backfill_matches_expected_rows(spark, request, which):
    tables = request.getfixturevalue(which)
    raw = spark.read.parquet(f"{tables}/raw_lines.parquet")
    got = C.curate_by_landing_day(raw, keep=["line_id"]).select("line_id", *CONTRACT, "run_date")
    got_rows = sorted((tuple(norm(x) for x in r) for r in got.collect()), key=lambda r: r[0])
    expected = _expected_rows(raw.select("line_id", "dt", "line").collect())
    assert len(got_rows) == len(expected)
    mismatches = [(a, b) for a, b in zip(got_rows, expected) if a != b]
    assert not mismatches, mismatches[:3]


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_project_contract_matches_expected_rows(spark, request, which):
    tables = request.getfixturevalue(which)
    raw = spark.read.parquet(f"{tables}/raw_lines.parquet")
    got = {r.line_id: tuple(r)[1:] for r in C.project_contract(raw, keep=["line_id"]).collect()}
    for r in raw.select("line_id", "line").collect():
        obj = parse_line(r.line)
        exp = tuple(as_text(field(obj, n)[1]) for n in CONTRACT)
        assert got[r.line_id] == exp, (r.line, got[r.line_id], exp)


def test_quarantine_partitions_input(spark, sf001):
    raw = spark.read.parquet(f"{sf001}/raw_lines.parquet")
    good, bad, tagged = C.split_quarantine(raw, F.col("dt").cast("string"), keep=["line_id"])
    assert good.count() + bad.count() == raw.count()
    reasons = dict(bad.groupBy("reason").count().collect())
    assert set(reasons) <= set(C.QUARANTINE_REASONS)
    # Expected: the first failing rule per line.
    expected = {}
    for r in raw.select("line_id", "line").collect():
        obj = parse_line(r.line)
        c = curate_line(r.line, "x")
        if obj is None:
            expected[r.line_id] = "malformed"
        elif field(obj, "event_id")[1] is None:
            expected[r.line_id] = "missing_event_id"
        elif c["event_time"] is None:
            expected[r.line_id] = "bad_event_time"
        elif field(obj, "metric_value")[1] is not None and c["metric_value"] is None:
            expected[r.line_id] = "bad_metric_value"
        elif field(obj, "metric_name")[1] in (None, ""):
            expected[r.line_id] = "missing_metric_name"
    got = {r.line_id: r.reason for r in bad.collect()}
    assert got == expected


def test_dedup_keeps_latest_line(spark, sf001):
    out = raw_jobs.dedup_raw_events_job(spark, sf001)
    raw = spark.read.parquet(f"{sf001}/raw_lines.parquet").collect()
    latest = {}
    for r in raw:
        eid = as_text(field(parse_line(r.line), "event_id")[1])
        if eid is not None and (eid not in latest or r.line_id > latest[eid]):
            latest[eid] = r.line_id
    got = {r.event_id: r.line_id for r in out.collect()}
    assert got == latest


def test_curate_day_writes_eight_files_and_only_that_day(spark, sf001, tmp_path):
    raw = spark.read.parquet(f"{sf001}/raw_lines.parquet")
    root = str(tmp_path / "curated")
    out = raw_jobs.curate_day(spark, raw, root, "2026-01-15")
    assert out.count() == raw.where("dt = DATE'2026-01-15'").count()
    import os
    days = os.listdir(root)
    assert [d for d in days if d.startswith("dt=")] == ["dt=2026-01-15"]
    files = [f for f in os.listdir(f"{root}/dt=2026-01-15") if f.endswith(".parquet")]
    assert len(files) == 8


def test_curate_day_rejects_empty_day(spark, sf001, tmp_path):
    raw = spark.read.parquet(f"{sf001}/raw_lines.parquet")
    with pytest.raises(RuntimeError, match="no rows"):
        raw_jobs.curate_day(spark, raw, str(tmp_path / "c"), "2025-06-01")


def test_backfill_rerun_adds_nothing_and_keeps_other_days(spark, sf001, tmp_path):
    raw = spark.read.parquet(f"{sf001}/raw_lines.parquet")
    root = str(tmp_path / "curated")
    raw_jobs.backfill(raw, root, "2026-01-01", "2026-01-30")
    first = spark.read.parquet(root).count()
    raw_jobs.backfill(raw, root, "2026-01-10", "2026-01-12")
    assert spark.read.parquet(root).count() == first == raw.count()


def test_curation_does_not_depend_on_session_zone(spark):
    lines = DIRTY_DAY + ['{"event_time":"2026-03-29 01:30:00"}', '{"event_time":1769853600.25}']
    before = [r.event_time for r in C.parse_event_time(_raw(spark, lines), keep=["line_id"])
              .orderBy("line_id").collect()]
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        after = [r.event_time for r in C.parse_event_time(_raw(spark, lines), keep=["line_id"])
                 .orderBy("line_id").collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert before == after
    assert before[5] == dt.datetime(2026, 3, 29, 1, 30)


def test_sums_keep_very_large_and_very_small_values(spark):
    from pyspark.sql import functions as F

    from meterline.functions.aggregates import exact_sum

    total = lambda values: spark.createDataFrame([(v,) for v in values], "v double").select(exact_sum(F.col("v"))).first()[0]
    assert total([1e33, 5.0]) == 1e33
    assert total([1e-7] * 10) == pytest.approx(1e-6)
    assert total([0.1] * 10) == 1.0
    assert total([None]) is None


def test_epoch_seconds_beyond_2262_and_with_fine_fractions(spark):
    from pyspark.sql import functions as F

    from meterline.functions.parsing import event_time_from_json

    rows = spark.createDataFrame([("10000000000",), ("1769853600.1234567",)], "v string")
    found = rows.select(F.unix_micros(event_time_from_json(F.parse_json("v"))).alias("t")).collect()
    assert [r.t for r in found] == [10_000_000_000_000_000, 1769853600_123456]


def test_quarantine_reasons_parse_no_value_again(spark):
    raw = spark.createDataFrame([("2026-01-01", '{"event_id":1,"event_time":"2026-01-01","metric_name":"m"}')], "dt string, line string")
    _, _, tagged = C.split_quarantine(raw, F.col("dt"))
    tagged.unpersist()
    plan = tagged.select("*")._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count(EVENT_TIME_PATTERN) == 1
    assert tagged.first()["reason"] is None
