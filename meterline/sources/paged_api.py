"""A Spark data source that pulls usage pages from the source API, one account-day per task.

    spark.dataSource.register(PagedUsageSource)
    pages = (spark.read.format("paged_usage")
             .option("base_url", "https://api.example.invalid")
             .option("token", token)
             .option("accounts", "101,102")
             .option("start", "2026-01-01").option("end", "2026-01-30")
             .load())

Each (account, day) is one input partition, so days are fetched in parallel on executors,
one page at a time (a day is never held in memory). A task requests ``date``, ``page``
(from 1) and ``page_size`` from ``<base_url>/media-usage`` with a bearer token and follows the
source's stop rule: it stops after the first page whose ``has_more`` is absent, null, false, 0 or empty.
After a failure the whole attempt is repeated from page 1, up to ``attempts`` times (default 1).
Every response is returned as a row shaped like the ``api_pages`` table, failed ones included, with
the ``step`` that it led to: ``more`` (the next page), ``last`` or ``failed``. ``land_extracts`` writes the
responses once, keeps the pages of successful attempts and reports the account-days without one.
A day that keeps saying ``has_more`` beyond ``max_pages`` raises.

``replay_requests`` runs the same requests against recorded replies instead of the live source.

The transport is pluggable: a function ``(url, headers, params, timeout) -> (status_code,
body_text)`` given with ``PagedUsageSource.with_transport(fetch)`` or as a dotted path in the
``transport`` option; the default uses HTTP GET.
"""

from __future__ import annotations

import datetime as _dt
import importlib
import hashlib
import itertools
import json
import sys
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

# Executors may not have this package on their path: ship this module's code by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

PAGE_SCHEMA = (
    "fetch_id bigint, account_id bigint, request_date string, page int, page_size int, "
    "attempt int, status_code int, fetched_at timestamp, body string, step string"
)
RUN_KEYS = ["account_id", "request_date"]

#: ``(url, headers, params, timeout) -> (status code, body)``; both are None if no answer came in time.
Transport = Callable[[str, dict, dict, float], tuple[int | None, str | None]]


def http_transport(url: str, headers: dict, params: dict, timeout: float) -> tuple[int | None, str | None]:
    """GET ``url`` with query ``params``; returns (status, body text), error responses included.

    A request without an answer within ``timeout`` seconds, or without a connection, gives neither.
    """
    full = f"{url}?{urllib.parse.urlencode(params)}"
    req = urllib.request.Request(full, headers=headers, method="GET")
    try:
        with urllib.request.urlopen(req, timeout=timeout) as resp:
            return resp.status, resp.read().decode("utf-8")
    except urllib.error.HTTPError as err:
        return err.code, err.read().decode("utf-8", errors="replace")
    except (urllib.error.URLError, TimeoutError, ConnectionError):
        return None, None


def continues(body: str | None) -> bool:
    """Whether the source has a next page: absent, null, false, 0 and empty values end the extract."""
    try:
        payload = json.loads(body) if body else None
    except ValueError:
        return False
    return isinstance(payload, dict) and bool(payload.get("has_more"))


def next_step(status: int | None, body: str | None) -> str:
    """What a response leads to: ``more`` pages, the end after this ``last`` one, or a ``failed`` attempt.

    Failed are a status of 400 or more, no answer, a body that isn't one JSON object, and ``items``
    that aren't an array. A page without ``items`` is an empty one.
    """
    try:
        page = json.loads(body) if status is not None and status < 400 and body else None
    except (ValueError, RecursionError):
        page = None
    if not isinstance(page, dict) or not isinstance(page.get("items", []), list):
        return "failed"
    return "more" if page.get("has_more") else "last"


def request_pages(fetch: Transport, url: str, token: str, day: str, page_size: int, timeout: float,
                  attempts: range, max_pages: int) -> Iterator[tuple[int, int, int | None, str | None, str]]:
    """Request a day page by page, from page 1 again after a failure: (attempt, page, status, body, step)."""
    for attempt in attempts:
        for page in itertools.count(1):
            if page > max_pages:
                raise RuntimeError(f"{url} day {day}: more than {max_pages} pages")
            params = {"date": day, "page": page, "page_size": page_size}
            status, body = fetch(url, {"Authorization": f"Bearer {token}"}, params, timeout)
            step = next_step(status, body)
            yield attempt, page, status, body, step
            if step == "last":
                return
            if step == "failed":
                break


def _resolve(path: str | None):
    if not path:
        return http_transport
    module, _, name = path.rpartition(".")
    return getattr(importlib.import_module(module), name)


class PagedUsageReader(DataSourceReader):
    def __init__(self, options: dict[str, str], transport=None):
        self.base_url = options.get("base_url", "").rstrip("/")
        self.token = options.get("token", "")
        self.accounts = [int(a) for a in options.get("accounts", "").split(",") if a.strip()]
        self.start = _dt.date.fromisoformat(options["start"])
        self.end = _dt.date.fromisoformat(options.get("end", options["start"]))
        self.page_size = int(options.get("page_size", "500"))
        self.timeout = float(options.get("timeout", "60"))
        self.max_pages = int(options.get("max_pages", "100000"))
        first = int(options.get("attempt", "1"))
        self.attempts = range(first, first + int(options.get("attempts", "1")))
        self.transport = transport or options.get("transport")

    def partitions(self):
        days = []
        d = self.start
        while d <= self.end:
            days.append(d.isoformat())
            d += _dt.timedelta(days=1)
        return [InputPartition((a, day)) for a in self.accounts for day in days]

    def read(self, partition):
        account, day = partition.value
        fetch = self.transport if callable(self.transport) else _resolve(self.transport)
        url = f"{self.base_url}/media-usage"
        pages = request_pages(fetch, url, self.token, day, self.page_size, self.timeout, self.attempts, self.max_pages)
        for attempt, page, status, body, step in pages:
            fetched = _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)
            # The same request has the same id in every run.
            digest = hashlib.sha256(f"{account} {attempt} {day} {page}".encode()).digest()
            fetch_id = int.from_bytes(digest[:8]) >> 1
            yield (fetch_id, account, day, page, self.page_size, attempt, status, fetched, body, step)


class PagedUsageSource(DataSource):
    """Usage pages of the source API, one input partition per (account, day)."""

    transport = None

    @classmethod
    def with_transport(cls, fetch) -> type["PagedUsageSource"]:
        """This source with ``fetch`` as its transport (shipped to executors with the reader)."""
        return type(cls.__name__, (cls,), {"transport": staticmethod(fetch)})

    @classmethod
    def name(cls) -> str:
        return "paged_usage"

    def schema(self) -> str:
        return PAGE_SCHEMA

    def reader(self, schema) -> PagedUsageReader:
        return PagedUsageReader(self.options, type(self).transport)


class RecordedReplies:
    """A transport that answers one account-day's requests from its replies, read forward once.

    The replies come sorted by attempt, page and page size, as requests do, so one is held at a time.
    """

    def __init__(self, replies: Iterator):
        self.replies, self.attempt = replies, 0
        self.reply = next(replies, None)

    def fetch(self, url: str, headers: dict, params: dict, timeout: float) -> tuple[int | None, str | None]:
        self.attempt += params["page"] == 1
        wanted = (self.attempt, params["page"], params["page_size"])
        while self.reply is not None and (found := (self.reply.attempt, self.reply.page, self.reply.page_size)) < wanted:
            self.reply = next(self.replies, None)
        return (self.reply.status_code, self.reply.body) if self.reply is not None and found == wanted else (None, None)


def replay_requests(replies: DataFrame, page_size: int = 500, attempts: int = 3, token: str = "",
                    max_pages: int = 100_000) -> DataFrame:
    """Request every account-day of ``replies`` anew, each request answered by its recorded reply.

    Returns the responses (account_id, request_date, attempt, page, body, step). Of several replies to
    one request, the one with the highest ``reply_id`` answers; a request without a reply has no answer.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = (row for batch in batches for row in batch.itertuples(index=False))
        responses = (
            (account, day, attempt, page, body, step)
            for (account, day), group in itertools.groupby(rows, lambda r: (r.account_id, r.request_date))
            for attempt, page, _, body, step in request_pages(
                RecordedReplies(group).fetch, "/media-usage", token, day, page_size, 60.0, range(1, attempts + 1), max_pages)
        )
        # Bodies are large: a few of them make a batch.
        while part := list(itertools.islice(responses, 32)):
            yield pd.DataFrame(part, columns=[*RUN_KEYS, "attempt", "page", "body", "step"])

    # Only replies that a request can ask for move to their account-day.
    asked = replies.where((F.col("page_size") == page_size) & F.col("attempt").between(1, attempts))
    order = [*RUN_KEYS, "attempt", "page", "page_size", F.desc("reply_id")]
    together = asked.select(*RUN_KEYS, "attempt", "page", "page_size", "reply_id", "status_code", "body") \
        .repartition(*RUN_KEYS).sortWithinPartitions(*order)
    return together.mapInPandas(run, "account_id bigint, request_date string, attempt int, page int, body string, step string")


def land_extracts(spark: SparkSession, responses: DataFrame, runs: DataFrame, root: str) -> tuple[DataFrame, DataFrame]:
    """Write the responses below ``root``; return successful attempts' pages and the runs without one.

    ``runs`` lists the requested account-days. Responses are written before anything is chosen from
    them, so the source is asked once. The failed runs are written too, as the table ``failed_runs``.
    """
    responses.write.parquet(f"{root}/responses")
    landed = spark.read.parquet(f"{root}/responses")
    succeeded = landed.where(F.col("step") == "last").select(*RUN_KEYS, "attempt")
    runs.select(*RUN_KEYS).distinct().join(succeeded, RUN_KEYS, "left_anti").write.parquet(f"{root}/failed_runs")
    pages = landed.join(succeeded, [*RUN_KEYS, "attempt"], "left_semi")
    return pages.select(*RUN_KEYS, "attempt", "page", "body"), spark.read.parquet(f"{root}/failed_runs")
