"""Extract selection, flattening and the daily ingest, against a plain-Python walk of pages."""

import collections
import datetime as dt
import json

import pytest

from pyspark.sql import functions as F

from meterline.plans import ingest as I
from meterline.sources import pages as P
from tests.helpers import curate_line, norm


def _continues(body):
    return isinstance(body, dict) and bool(body.get("has_more"))


def walk_pages(rows):
    """Kept pages per (account, day): walk each attempt from page 1 to its stop page."""
    attempts = collections.defaultdict(dict)
    for r in rows:
        attempts[(r.account_id, r.request_date, r.attempt)][r.page] = r
    complete = {}
    for key, pages in attempts.items():
        stop = None
        for p in sorted(pages):
            try:
                body = json.loads(pages[p].body) if pages[p].body else None
            except ValueError:
                body = None
            if not _continues(body):
                stop = p
                break
        ok = stop is not None and all(p in pages for p in range(1, stop + 1))
        if ok:
            for p in range(1, stop + 1):
                body = json.loads(pages[p].body) if pages[p].body else None
                if pages[p].status_code != 200 or not isinstance(body, dict) or (
                        "items" in body and body["items"] is None):
                    ok = False
        complete[key] = (ok, stop, pages)
    kept = {}
    for (a, d, att), (ok, stop, pages) in complete.items():
        if ok and ((a, d) not in kept or att > kept[(a, d)][0]):
            kept[(a, d)] = (att, [pages[p] for p in range(1, stop + 1)])
    return attempts, complete, kept


def _items(page):
    body = json.loads(page.body)
    return body.get("items") or []


@pytest.fixture(params=["sf001", "odd"])
def tables(request):
    return request.getfixturevalue(request.param)


def test_extract_and_flatten(spark, tables):
    pages = spark.read.parquet(f"{tables}/api_pages.parquet")
    _, _, kept = walk_pages(pages.collect())
    got = sorted(r.fetch_id for r in P.extract_day_pages(pages).collect())
    assert got == sorted(p.fetch_id for _, ps in kept.values() for p in ps)
    recs = {(r.account_id, r.request_date, r.page, r.item_no): r.record
            for r in P.flatten_pages(P.extract_day_pages(pages)).collect()}
    expected = {}
    for (a, d), (_, ps) in kept.items():
        for p in ps:
            for i, item in enumerate(_items(p), start=1):
                expected[(a, d, p.page, i)] = item
    assert set(recs) == set(expected)
    for k, v in expected.items():
        assert (json.loads(recs[k]) if recs[k] is not None else None) == v


def test_page_integrity(spark, tables):
    pages = spark.read.parquet(f"{tables}/api_pages.parquet")
    attempts, complete, kept = walk_pages(pages.collect())
    got = {(r.account_id, r.request_date): tuple(r)[2:] for r in P.day_status(pages).collect()}
    days = {(a, d) for (a, d, _) in attempts}
    assert set(got) == days
    for a, d in days:
        atts = [k for k in attempts if k[:2] == (a, d)]
        failed = sum(1 for k in atts if not complete[k][0])
        ignored = sum(sum(1 for p in complete[k][2] if p > complete[k][1]) for k in atts
                      if complete[k][0])
        if (a, d) not in kept:
            exp = (len(atts), failed, "failed", 0, 0, 0, ignored)
        else:
            items = [json.dumps(i, sort_keys=True) for p in kept[(a, d)][1] for i in _items(p)]
            status = "empty" if not items else "ok"
            exp = (len(atts), failed, status, len(kept[(a, d)][1]), len(items),
                   len(items) - len(set(items)), ignored)
        assert got[(a, d)] == exp, (a, d)


def test_daily_ingest_and_rerun(spark, tables):
    pages = spark.read.parquet(f"{tables}/api_pages.parquet")
    _, _, kept = walk_pages(pages.collect())
    expected = collections.Counter()
    for (a, d), (_, ps) in kept.items():
        for p in ps:
            for item in _items(p):
                line = json.dumps(item)
                c = curate_line(line, d)
                expected[(a, dt.date.fromisoformat(d), *[norm(c[k]) for k in c])] += 1
    once = I.ingest_rerun_job(spark, tables)
    got = collections.Counter(tuple(norm(x) for x in r) for r in once.collect())
    assert got == expected


# Made-up page responses for the test, covering the source's paging stop rule.
def _pages_df(spark, sequences):
    rows = []
    fid = 0
    for (account, day, attempt), bodies in sequences.items():
        for page, (status, body) in enumerate(bodies, start=1):
            fid += 1
            rows.append((fid, account, day, page, 500, attempt, status,
                         dt.datetime(2026, 1, 2), body))
    return spark.createDataFrame(rows, "fetch_id long, account_id long, request_date string, "
                                       "page int, page_size int, attempt int, status_code int, "
                                       "fetched_at timestamp, body string")


def test_stop_rule_cases(spark):
    seq = {
        (1, "2026-01-01", 1): [(200, '{"items":[{"a":1},{"b":2}],"has_more":true}'),
                               (200, '{"items":[{"b":2}],"has_more":false}')],
        (2, "2026-01-01", 1): [(200, '{"has_more":true}'), (200, '{"items":[{"a":1}]}'),
                               (200, '{"items":[{"z":9}],"has_more":false}')],
        (3, "2026-01-01", 1): [(200, '{"items":[],"has_more":false}')],
        (4, "2026-01-01", 1): [(200, '{"items":null}')],
        (5, "2026-01-01", 1): [(200, '{"items":[{"a":1}],"has_more":1}'), (503, "unavailable")],
        (5, "2026-01-01", 2): [(200, '{"items":[{"a":7}],"has_more":0}')],
    }
    pages = _pages_df(spark, seq)
    recs = collections.defaultdict(list)
    for r in P.flatten_pages(P.extract_day_pages(pages)).orderBy("page", "item_no").collect():
        recs[r.account_id].append(json.loads(r.record))
    assert recs[1] == [{"a": 1}, {"b": 2}, {"b": 2}]
    assert recs[2] == [{"a": 1}]
    assert 3 not in recs and 4 not in recs
    assert recs[5] == [{"a": 7}]
    status = {r.account_id: r.status for r in P.day_status(pages).collect()}
    assert status == {1: "ok", 2: "ok", 3: "empty", 4: "failed", 5: "ok"}


def test_only_empty_values_end_an_extract(spark):
    values = ["true", "1", '"true"', '"false"', "0.5", "[0]", "false", "0", "null", '""', "[]", "{}"]
    rows = spark.createDataFrame([(v,) for v in values], "v string").select(P._continues(F.parse_json("v")).alias("more")).collect()
    assert [r.more for r in rows] == [True] * 6 + [False] * 6


def test_reruns_replace_or_leave_a_day(spark, tmp_path):
    # Made-up responses of one account: a day is loaded, fails on a rerun, and then turns out empty.
    zones = I.IngestZones.under(str(tmp_path))
    item = '{"items": [{"event_id": "e1"}]}'
    day = lambda attempt, *pages: _pages_df(spark, {(7, "2026-01-01", attempt): pages})

    def run(pages, mode):
        runs = [(r.succeeded, r.message, r.rows) for r in I.run_ingest(spark, pages, zones, mode).collect()]
        return runs, [r.event_id for r in I.read_warehouse(spark, zones).collect()], I.read_raw_zone(spark, zones.raw).count()

    failed = (False, "no complete extract attempt", 0)
    assert run(day(1, (503, None)), "append") == ([failed], [], 0)
    assert run(day(2, (200, item)), "append") == ([(True, "loaded", 1)], ["e1"], 1)
    assert run(day(3, (503, None)), "append") == ([failed], ["e1"], 1)
    assert run(day(4, (200, '{"items": []}')), "replace") == ([(False, "curated output has no rows", 0)], [], 0)
