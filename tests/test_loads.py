"""Loads of staged files by column name, on small staged files written by the test."""

import datetime as dt
import json

import pyarrow as pa
import pyarrow.orc as po
import pyarrow.parquet as pq
import pytest
from pyarrow import csv

from meterline.operators import load as L
from meterline.plans import load_jobs as J

TARGET = ["event_id", "user_id", "event_time", "product", "region", "facility", "metric_name",
          "metric_value", "run_date"]

# Made-up staged rows for the test.
ROW = {"event_id": "e1", "user_id": "u1", "event_time": "2026-01-02T10:00:00Z", "product": "p",
       "region": "r", "facility": "f", "metric_name": "plays", "metric_value": 3.5,
       "run_date": "2026-01-02"}


def _table(rows, rename=None, drop=(), extra=None):
    cols = {}
    for k in TARGET:
        if k in drop:
            continue
        cols[(rename or {}).get(k, k)] = [r[k] for r in rows]
    if extra:
        cols.update(extra)
    return pa.table(cols)


def _stage(tmp_path):
    base = tmp_path / "deliveries" / "stage" / "media_usage"
    d1, d2 = base / "dt=2026-01-01", base / "dt=2026-01-02"
    d1.mkdir(parents=True)
    d2.mkdir(parents=True)
    rows = [dict(ROW, event_id=f"e{i}") for i in range(3)]
    upper = {k: k.upper() for k in TARGET}
    pq.write_table(_table(rows, rename=upper, extra={"_ingest_host": ["h"] * 3}),
                   d1 / "part-00001-a.c000.snappy.parquet")
    pq.write_table(_table(rows[:2], drop=("facility",)), d1 / "part-00002-b.c000.snappy.parquet")
    bad = [dict(ROW, event_id="x1", metric_value="3.5"), dict(ROW, event_id="x2", metric_value="abc")]
    pq.write_table(_table(bad), d2 / "part-00003-c.c000.snappy.parquet")
    po.write_table(_table(rows[:1]), d2 / "part-00004-d.c000.orc")
    (d2 / "part-00005-e.c000.json").write_text(json.dumps(dict(ROW, event_id="j1")) + "\n")
    (d2 / "part-00006-f.c000.csv").write_text(",".join(TARGET) + "\n" + ",".join(
        "" if k == "facility" else str(ROW[k]) for k in TARGET) + "\n")
    return str(tmp_path / "deliveries")


def test_match_columns():
    m = L.match_columns(["EVENT_ID", "x", "Product"], TARGET)
    assert m["matched"] == {"event_id": "EVENT_ID", "product": "Product"}
    assert m["missing"] == [t for t in TARGET if t not in ("event_id", "product")]
    assert m["extra"] == ["x"] and m["error"] is None
    assert L.match_columns(["a", "A"], TARGET)["error"]


def test_parquet_loads_by_day_all_or_nothing(spark, tmp_path):
    stage = _stage(tmp_path)
    table = str(tmp_path / "warehouse")
    result = J.bulk_load(spark, stage, table, "parquet")
    report = {r.load: (r.files, r.records, r.loaded, r.rows_loaded) for r in result.loads.collect()}
    assert report == {"2026-01-01|parquet": (2, 5, True, 5), "2026-01-02|parquet": (1, 2, False, 0)}
    rows = J.read_loaded(spark, table).collect()
    assert len(rows) == 5
    assert {r.facility for r in rows} == {"f", None}
    assert all(r.event_time == dt.datetime(2026, 1, 2, 10, 0) and r.metric_value == 3.5 for r in rows)


def test_every_format_gives_the_same_values(spark, tmp_path):
    stage = _stage(tmp_path)
    table = str(tmp_path / "warehouse")
    result = J.load_all_formats(spark, stage, table)
    loaded = {r.load: r.loaded for r in result.loads.collect()}
    assert loaded["2026-01-02|orc"] and loaded["2026-01-02|json"] and loaded["2026-01-02|csv"]
    rows = {r.file_path.rsplit(".", 1)[-1]: r for r in J.read_loaded(spark, table).collect()
            if r.file_path.startswith("stage/media_usage/dt=2026-01-02")}
    for fmt in ("orc", "json", "csv"):
        r = rows[fmt]
        assert (r.user_id, r.event_time, r.metric_value, r.run_date) == (
            "u1", dt.datetime(2026, 1, 2, 10, 0), 3.5, "2026-01-02")
    assert rows["csv"].facility is None


def test_pattern_must_match_whole_path(spark, tmp_path):
    stage = _stage(tmp_path)
    files = L.list_staged_files(spark, stage, None, r"stage/media_usage/dt=2026-01-01/.*\.parquet")
    assert [f.relative.rsplit("/", 1)[-1] for f in files] == [
        "part-00001-a.c000.snappy.parquet", "part-00002-b.c000.snappy.parquet"]
    assert L.list_staged_files(spark, stage, None, r"dt=2026-01-01") == []
    assert len(L.list_staged_files(spark, stage, None, "")) == 6


def test_failed_load_leaves_table_unchanged(spark, tmp_path):
    stage = _stage(tmp_path)
    table = str(tmp_path / "warehouse")
    J.load_matching(spark, stage, table, r".*dt=2026-01-01/.*\.parquet")
    before = sorted(str(tuple(r)) for r in J.read_loaded(spark, table).collect())
    result = J.load_matching(spark, stage, table, r".*dt=2026-01-02/.*\.parquet")
    assert [r.loaded for r in result.loads.collect()] == [False]
    assert sorted(str(tuple(r)) for r in J.read_loaded(spark, table).collect()) == before


def test_columns_that_differ_only_by_case_fail_their_load_alone(spark, tmp_path):
    pq.write_table(pa.table({"event_id": ["a", "b"], "EVENT_ID": ["c", "d"]}), tmp_path / "part-0.c000.parquet")
    pq.write_table(pa.table({"event_id": ["e"]}), tmp_path / "part-1.c000.parquet")
    first, second = L.list_staged_files(spark, str(tmp_path))
    result = L.run_loads(spark, {"twice": [first], "once": [second]}, str(tmp_path / "table"))
    loads = {r.load: (r.records, r.loaded, r.rows_loaded) for r in result.loads.collect()}
    assert loads == {"twice": (2, False, 0), "once": (1, True, 1)}


def test_files_with_equal_columns_share_one_schema_and_one_scan(spark, tmp_path, monkeypatch):
    rows = [dict(ROW, event_id=f"e{i}") for i in range(2)]
    upper = {k: k.upper() for k in TARGET}
    for i in range(120):
        table = _table(rows, rename=upper if i % 3 else None, drop=("facility",) if i % 2 else ())
        pq.write_table(table, tmp_path / f"part-{i:03}.c000.parquet")
        po.write_table(table, tmp_path / f"part-{i:03}.c000.orc")
        (tmp_path / f"part-{i:03}.c000.csv").write_text(",".join(table.column_names) + "\n" + ",".join("1" for _ in table.column_names) + "\n")
        (tmp_path / f"part-{i:03}.c000.json").write_text(json.dumps(dict.fromkeys(table.column_names)) + "\n")
    asked, plain = [], L.file_schema
    monkeypatch.setattr(L, "file_schema", lambda spark, f: asked.append(f) or plain(spark, f))
    files = L.list_staged_files(spark, str(tmp_path))
    typed = [f for f in files if f.fmt != "json"]
    schemas = L.file_schemas(spark, typed)
    assert len(asked) == 12 and [s.names for s in schemas] == [L.file_columns(spark, f) for f in typed[:24]] + [s.names for s in schemas[24:]]
    monkeypatch.undo()
    result = L.run_loads(spark, {"all": files}, str(tmp_path / "table"))
    assert [(r.files, r.loaded) for r in result.loads.collect()] == [(480, False)]
    report = {r.file_path: (r.matched, r.missing) for r in J.match_report(spark, str(tmp_path)).where("file_path LIKE 'part-%'").collect()}
    assert report == {f.relative: (8, ["facility"]) if int(f.relative[5:8]) % 2 else (9, []) for f in files}


def test_ends_that_do_not_tell_the_columns(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(L, "END_BYTES", 16)
    assert L.column_signature("parquet", b"PAR1", b"no footer at all") is None and L.column_signature("json", b"{oops\n", b"") is None
    assert L.column_signature("csv", b"a" * 16, b"") is None and L.column_signature("csv", b'"a\nb",c\n1,2', b"") == '["a\\nb", "c"]'
    assert L.column_signature("json", b"[1]\n", b"") == L.column_signature("csv", b"", b"") == "[]"
    # Whatever the tasks can't tell, Spark's reader is asked file by file.
    pq.write_table(_table([ROW]), tmp_path / "part-0.c000.parquet")
    monkeypatch.setattr(L, "OPENED_BYTES", 0)
    assert L.file_schemas(spark, L.list_staged_files(spark, str(tmp_path)))[0].names == TARGET


def test_arrangements_of_columns_need_no_scan_of_their_own(spark, tmp_path, monkeypatch):
    rows = [dict(ROW, event_id=f"e{i}") for i in range(2)]
    for i in range(24):
        order = TARGET[i % 9:] + TARGET[:i % 9]
        table = _table(rows, drop=("facility", "region")[: i % 3]).select([c for c in order if c not in ("facility", "region")[: i % 3]])
        table = table.rename_columns([c.upper() if i % 2 else c for c in table.column_names])
        pq.write_table(table, tmp_path / f"part-{i:02}.c000.parquet")
        po.write_table(table, tmp_path / f"part-{i:02}.c000.orc")
        csv.write_csv(table, tmp_path / f"part-{i:02}.c000.csv")
    # One file has its values as text.
    pq.write_table(_table([dict(ROW, event_id="t", metric_value="3.5")]), tmp_path / "part-99.c000.parquet")
    asked, plain = [], L.file_schema
    monkeypatch.setattr(L, "file_schema", lambda spark, f: asked.append(f) or plain(spark, f))
    files = L.list_staged_files(spark, str(tmp_path))
    staged, errors = L.read_staged(spark, files)
    scans = [line for line in staged._jdf.queryExecution().optimizedPlan().toString().splitlines() if "Relation [" in line]
    assert len(asked) <= 4 and len(scans) == 3 + 2 + 1 and not errors
    got = {(r.file_path.rsplit("/", 1)[-1], r.event_id): r for r in staged.collect()}
    assert len(got) == 2 * 72 + 1 and not any(r._bad for r in got.values())
    for (name, _), r in got.items():
        gone = ("facility", "region")[: int(name[5:7]) % 3]
        assert (r.user_id, r.event_time, r.metric_value) == ("u1", dt.datetime(2026, 1, 2, 10, 0), 3.5)
        assert (r.facility, r.region) == tuple(None if c in gone else ROW[c] for c in ("facility", "region"))


def test_headers_of_csv_files_are_told_as_spark_reads_them(spark, tmp_path):
    headers = ["event_id,product,event_id", "\ufeffevent_id,product", "\nevent_id,,Product"]
    for i, header in enumerate(headers):
        (tmp_path / f"part-{i}.c000.csv").write_text(header + "\na,b,c\n", encoding="utf-8")
    files = L.list_staged_files(spark, str(tmp_path))
    told = L.told_columns(spark, files)
    assert [[name for name, _ in told[f.path]] for f in files] == [s.names for s in L.file_schemas(spark, files)]
