"""Raw-zone checks and audits against plain-Python computations over the same lines."""

import collections
import datetime as dt
import hashlib

import pytest
from meterline.plans import raw_jobs as R
from tests.helpers import CONTRACT, as_text, curate_line, field, parse_line

SPAN = [dt.date(2026, 1, 1) + dt.timedelta(days=i) for i in range(30)]


def _lines(spark, tables):
    return spark.read.parquet(f"{tables}/raw_lines.parquet").select(
        "line_id", "dt", "line").collect()


@pytest.fixture(params=["sf001", "odd"])
def tables(request):
    return request.getfixturevalue(request.param)


def test_min_rows_and_required_columns(spark, tables):
    lines = _lines(spark, tables)
    counts = collections.Counter(r.dt for r in lines)
    minimum = int(0.5 * len(lines) / 30)
    got = {r.dt: (r.name, r.passed, r.detail) for r in R.qc_min_rows_job(spark, tables).collect()}
    assert set(got) == set(SPAN)
    for d in SPAN:
        n = counts.get(d, 0)
        assert got[d] == ("min_rows", n >= minimum, f"row_count={n}, minimum={minimum}")
    keys = collections.defaultdict(set)
    for r in lines:
        obj = parse_line(r.line)
        if obj is not None:
            keys[r.dt].update(k.lower() for k in obj)
    req = {r.dt: (r.passed, r.detail) for r in R.qc_required_columns_job(spark, tables).collect()}
    for d in counts:
        missing = [c for c in CONTRACT if c not in keys[d]]
        assert req[d] == (not missing, "ok" if not missing else "missing=" + ",".join(missing))
    gate = {r.dt: (r.passed, r.message) for r in R.qc_gate_job(spark, tables).collect()}
    for d in SPAN:
        failed = []
        if got[d][1] is False:
            failed.append(f"min_rows ({got[d][2]})")
        if d in req and not req[d][0]:
            failed.append(f"required_columns ({req[d][1]})")
        assert gate[d] == (not failed, ("QC failed: " + " | ".join(failed)) if failed else None)


def test_volume_and_guard(spark, tables):
    counts = collections.Counter(r.dt for r in _lines(spark, tables))
    got = {r.dt: (r.rows, r.baseline, r.passed) for r in R.qc_volume_job(spark, tables).collect()}
    for i, d in enumerate(SPAN):
        prev = [counts.get(p, 0) for p in SPAN[max(0, i - 7):i]]
        base = sum(prev) / len(prev) if prev else None
        n = counts.get(d, 0)
        ok = base is None or abs(n - base) <= 0.5 * base
        assert got[d][0] == n and got[d][2] == ok
        assert (got[d][1] is None) == (base is None)
        if base is not None:
            assert abs(got[d][1] - base) < 1e-9
    guard = {r.dt: (r.rows, r.passed) for r in R.guard_non_empty_job(spark, tables).collect()}
    assert guard == {d: (counts.get(d, 0), counts.get(d, 0) > 0) for d in SPAN}


def test_duplicates(spark, tables):
    lines = _lines(spark, tables)
    by_day = collections.defaultdict(list)
    days_of = collections.defaultdict(set)
    texts = collections.defaultdict(set)
    for r in lines:
        by_day[r.dt].append(r.line)
        eid = as_text(field(parse_line(r.line), "event_id")[1])
        if eid is not None:
            days_of[eid].add(r.dt)
            texts[(r.dt, eid)].add(hashlib.sha256(r.line.encode()).digest())
    got = {r.dt: tuple(r)[1:] for r in R.qc_duplicates_job(spark, tables).collect()}
    for d, ls in by_day.items():
        ids = {e for (day, e) in texts if day == d}
        exp = (len(ls), len(ls) - len(set(ls)), sum(1 for e in ids if len(texts[(d, e)]) >= 2),
               sum(1 for e in ids if len(days_of[e]) > 1))
        assert got[d] == exp, d


def test_late_arrivals(spark, tables):
    counts = collections.defaultdict(lambda: [0, set()])
    for r in _lines(spark, tables):
        c = curate_line(r.line, "")
        if c["event_time"] is None:
            continue
        lag = (r.dt - c["event_time"].date()).days
        if lag:
            counts[(r.dt, lag)][0] += 1
            if c["user_id"] is not None:
                counts[(r.dt, lag)][1].add(c["user_id"])
    got = {(r.dt, r.lag_days): (r.events, r.users) for r in R.late_arrivals_job(spark, tables).collect()}
    assert got == {k: (v[0], len(v[1])) for k, v in counts.items()}


def test_heavy_users_bounds(spark, tables):
    per = collections.defaultdict(collections.Counter)
    for r in _lines(spark, tables):
        u = curate_line(r.line, "")["user_id"]
        if u is not None:
            per[r.dt][u] += 1
    got = {(r.dt, r.user_id): r.est_count for r in R.heavy_users_job(spark, tables).collect()}
    for d, c in per.items():
        n = sum(c.values())
        for u, k in c.items():
            if k >= 0.01 * n:
                assert (d, u) in got and k <= got[(d, u)] <= k + 0.001 * n
            if k < 0.009 * n:
                assert (d, u) not in got


def test_schema_drift(spark, tables):
    lines = _lines(spark, tables)
    stats = collections.defaultdict(lambda: collections.defaultdict(collections.Counter))
    objects = collections.Counter()

    def kind(v):
        if v is None:
            return None
        if isinstance(v, bool):
            return "boolean"
        if isinstance(v, (int, float)):
            return "number"
        return {str: "string", dict: "object", list: "array"}[type(v)]

    for r in lines:
        obj = parse_line(r.line)
        if obj is None:
            continue
        objects[r.dt] += 1
        for k, v in obj.items():
            stats[r.dt][k]["__n"] += 1
            if kind(v):
                stats[r.dt][k][kind(v)] += 1

    def present(d):
        out = {}
        for k, c in stats[d].items():
            if c["__n"] >= 0.05 * objects[d]:
                kinds = sorted(((-n, kd) for kd, n in c.items() if kd != "__n"))
                out[k] = kinds[0][1] if kinds else "null"
        return out

    base = present(dt.date(2026, 1, 1))
    expected = {}
    for d in objects:
        if d <= dt.date(2026, 1, 1):
            continue
        day = present(d)
        for f in set(base) | set(day):
            if f not in base:
                expected[(d, f)] = ("added", None, day[f])
            elif f not in day:
                expected[(d, f)] = ("removed", base[f], None)
            elif base[f] != day[f]:
                expected[(d, f)] = ("changed", base[f], day[f])
    got = {(r.dt, r.field): (r.change, r.baseline_kind, r.day_kind)
           for r in R.qc_schema_drift_job(spark, tables).collect()}
    assert got == expected


def test_gate_for_a_day_without_lines(spark):
    # Made-up landed lines for the test: one day with lines, the next day with none.
    line = ('{"event_id":1,"user_id":2,"event_time":"2026-01-01","product":"p","region":"r",'
            '"facility":"f","metric_name":"plays","metric_value":1}')
    raw = spark.createDataFrame([(1, dt.date(2026, 1, 1), line)] * 4, "line_id long, dt date, line string")
    gate = {r.dt: (r.passed, r.message) for r in
            R.Q.gate(R.daily_results(raw, "2026-01-01", "2026-01-02", with_extra=False), ["dt"]).collect()}
    assert gate[dt.date(2026, 1, 1)] == (True, None)
    assert gate[dt.date(2026, 1, 2)] == (False, "QC failed: min_rows (row_count=0, minimum=1)")


def test_daily_suite_has_four_checks_per_day(spark, tables):
    rows = R.daily_qc_suite_job(spark, tables).collect()
    assert len(rows) == 4 * 30
    names = collections.defaultdict(list)
    for r in rows:
        names[r.dt].append(r.name)
    assert all(sorted(v) == sorted(["min_rows", "required_columns", "volume", "null_event_time"])
               for v in names.values())


def test_run_status_messages(spark, tables):
    for r in R.run_status_job(spark, tables).collect():
        if r.succeeded:
            assert r.message == f"✅ Media usage ETL succeeded for {r.run_date}"
        else:
            assert r.message.startswith(f"❌ Media usage ETL failed for {r.run_date}")


def test_notifications_only_with_a_sender(spark, sf001, tmp_path):
    status = R.run_status_job(spark, sf001)
    assert R.notify_runs(status, None) is False
    out = tmp_path / "sent.txt"

    def send(message, path=str(out)):
        with open(path, "a", encoding="utf-8") as f:
            f.write(message + "\n")

    assert R.notify_runs(status, send) is True
    sent = out.read_text(encoding="utf-8").splitlines()
    assert sorted(sent) == sorted(r.message for r in status.collect())
