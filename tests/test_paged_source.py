"""The paged API data source, driven by a made-up transport that serves pages from memory."""

import json
import sys

from pyspark import cloudpickle

from meterline.sources import pages as P
from meterline.sources.paged_api import PagedUsageSource, continues

# Made-up API responses for the test: (account, date, page) -> (status, body).
PAGES = {
    (101, "2026-01-05", 1): (200, json.dumps({"items": [{"event_id": 1}, {"event_id": 2}],
                                             "has_more": True})),
    (101, "2026-01-05", 2): (200, json.dumps({"items": [{"event_id": 3}], "has_more": False})),
    (101, "2026-01-06", 1): (200, json.dumps({"items": [], "has_more": False})),
    (102, "2026-01-05", 1): (200, json.dumps({"items": [{"event_id": 9}], "has_more": 1})),
    (102, "2026-01-05", 2): (503, "service unavailable"),
    (102, "2026-01-06", 1): (200, json.dumps({"items": [{"event_id": 7}]})),
}


def fake_transport(url, headers, params, timeout):
    assert url.endswith("/media-usage") and headers["Authorization"] == "Bearer t0ken"
    account = int(url.split("/")[-2])
    return PAGES.get((account, params["date"], params["page"]), (404, "not found"))


def endless_transport(url, headers, params, timeout):
    return 200, json.dumps({"items": [{"n": params["page"]}], "has_more": True})


# The transports below run on executors; ship this module's code with them.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _read(spark, base, accounts, transport, **extra):
    spark.dataSource.register(PagedUsageSource.with_transport(transport))
    reader = (spark.read.format("paged_usage").option("token", "t0ken").option("accounts", accounts)
              .option("start", "2026-01-05").option("end", "2026-01-06"))
    for k, v in extra.items():
        reader = reader.option(k, v)
    return reader.option("base_url", base).load()


def test_stop_rule():
    assert continues('{"has_more": true}') and continues('{"has_more": 1}')
    assert not continues('{"has_more": 0}') and not continues('{"items": []}')
    assert not continues("oops") and not continues(None)


def test_reads_pages_per_account_day(spark):
    rows = []
    for account in (101, 102):
        df = _read(spark, f"http://source.invalid/{account}", str(account),
                   fake_transport)
        rows += df.collect()
    got = sorted((r.account_id, r.request_date, r.page, r.status_code) for r in rows)
    assert got == [(101, "2026-01-05", 1, 200), (101, "2026-01-05", 2, 200),
                   (101, "2026-01-06", 1, 200), (102, "2026-01-05", 1, 200),
                   (102, "2026-01-05", 2, 503), (102, "2026-01-06", 1, 200)]
    assert len({r.fetch_id for r in rows}) == len(rows)
    pages = spark.createDataFrame(rows)
    records = P.flatten_pages(P.extract_day_pages(pages)).collect()
    got_items = sorted((r.account_id, r.request_date, json.loads(r.record)["event_id"]) for r in records)
    assert got_items == [(101, "2026-01-05", 1), (101, "2026-01-05", 2), (101, "2026-01-05", 3),
                         (102, "2026-01-06", 7)]


def test_endless_paging_raises(spark):
    import pytest

    df = _read(spark, "http://source.invalid/1", "1", endless_transport, max_pages="5")
    with pytest.raises(Exception, match="more than 5 pages"):
        df.collect()


def _reply(reply_id, attempt, page, body, status=200, size=500, account=1, day="2026-01-05"):
    return (reply_id, account, day, page, size, attempt, status, body)


#: Made-up recorded replies: a later reply to the same request, failures of every kind, pages nobody asks for.
REPLIES = [
    _reply(1, 1, 1, '{"items":[1],"has_more":"false"}'), _reply(2, 1, 2, '{"items":null}'), _reply(3, 1, 3, '{"items":[]}'),
    _reply(4, 2, 1, '{"items":[2],"has_more":[0]}'), _reply(5, 2, 1, '{"items":[3],"has_more":true}'), _reply(6, 2, 2, '{"has_more":""}'),
    _reply(7, 2, 3, '{"items":[9]}'), _reply(8, 3, 1, '{"items":[9]}'),
    _reply(10, 1, 1, '{"items":[1]', account=2), _reply(11, 2, 1, '{"items":[]}', 503, account=2), _reply(12, 3, 1, "[]", account=2), _reply(13, 4, 1, "{}", account=2),
    _reply(20, 1, 1, "{}", size=100, account=3), _reply(21, 2, 1, '{"has_more":1}', account=3), _reply(22, 3, 1, None, account=3),
    _reply(30, 3, 1, '{"items":[{}],"has_more":0}', account=4), _reply(31, 1, 1, "{}", account=4, day="2026-01-06"),
]
REPLY_SCHEMA = "reply_id long, account_id long, request_date string, page int, page_size int, attempt int, status_code int, body string"


def test_recorded_replies_answer_repeated_attempts(spark, tmp_path):
    from meterline.sources.paged_api import land_extracts, replay_requests

    replies = spark.createDataFrame(REPLIES, REPLY_SCHEMA).repartition(4)
    pages, failed = land_extracts(spark, replay_requests(replies), replies, str(tmp_path / "run"))
    assert sorted(map(tuple, pages.collect())) == [
        (1, "2026-01-05", 2, 1, REPLIES[4][-1]), (1, "2026-01-05", 2, 2, REPLIES[5][-1]),
        (4, "2026-01-05", 3, 1, '{"items":[{}],"has_more":0}'), (4, "2026-01-06", 1, 1, "{}")]
    assert sorted(map(tuple, failed.collect())) == [(2, "2026-01-05"), (3, "2026-01-05")]
    none = replies.limit(0)
    pages, failed = land_extracts(spark, replay_requests(none), none, str(tmp_path / "none"))
    assert pages.count() == failed.count() == 0


def test_source_repeats_failed_attempts(spark):
    base = "http://source.invalid/102"
    rows = _read(spark, base, "102", fake_transport, attempts="3").collect()
    assert sorted((r.request_date, r.attempt, r.page, r.step) for r in rows) == [
        ("2026-01-05", a, p, step) for a in (1, 2, 3) for p, step in ((1, "more"), (2, "failed"))] + [("2026-01-06", 1, 1, "last")]


def _plain_extract(replies, account, day):
    """The pages of the first successful attempt, requested one after the other from a dictionary."""
    answers = {}
    for r in sorted(replies, key=lambda r: r.reply_id):
        answers[r.account_id, r.request_date, r.attempt, r.page, r.page_size] = r
    for attempt in (1, 2, 3):
        pages = []
        while True:
            r = answers.get((account, day, attempt, len(pages) + 1, 500))
            try:
                body = json.loads(r.body) if r and r.status_code < 400 else None
            except (TypeError, ValueError):
                body = None
            if not isinstance(body, dict) or not isinstance(body.get("items", []), list):
                break
            pages.append((account, day, attempt, len(pages) + 1, r.body))
            if not body.get("has_more"):
                return pages
    return []


def test_every_recorded_day_equals_a_plain_extract(spark, sf001):
    from meterline.plans.ingest import paged_source_job

    replies = spark.read.parquet(f"{sf001}/api_replies.parquet").collect()
    runs = {(r.account_id, r.request_date) for r in replies}
    expected = sorted(page for run in runs for page in _plain_extract(replies, *run))
    assert expected and sorted(map(tuple, paged_source_job(spark, sf001).collect())) == expected
