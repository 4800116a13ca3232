"""Paging a REST API from executors, with retries, into a fetch log.

``fetch_pages`` calls a transport for every planned request and writes one
row per page attempt, in the same shape as a recorded ``api_pages`` table,
so every fetch-log operator applies to live and recorded answers alike.

The work runs in two stored steps because Spark may recompute a stage, which
would call the API again with possibly different answers:

1. first pages (offset 1) of all requests are fetched and stored;
2. the stored first pages fix each request's record count; the remaining
   offsets (1001, 2001, ...) are fetched and stored.

A transport is a picklable function ``transport(endpoint, params, attempt)``
returning ``(status_code, body_text)``; it raises on a timeout or a failed
connection.  The transport holds any credentials; they never enter a column.
"""

from __future__ import annotations

import datetime as _dt
import json
import threading
import time
from collections.abc import Callable, Iterator
from concurrent.futures import FIRST_COMPLETED, Future, wait
from heapq import heappop, heappush
from itertools import count

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from obsflow.operators import fetchlog
from obsflow.sources import tables

ATTEMPT_SCHEMA = ("request_id bigint, page_offset int, attempt int, started_at timestamp, ended_at timestamp, "
                  "status_code int, error string, body string")

Transport = Callable[[str, dict, int], tuple]


def _is_object(body: str | None) -> bool:
    if body is None:
        return False
    try:
        return isinstance(json.loads(body), dict)
    except ValueError:
        return False


def page_caller(transport: Transport, page_size: int, tries: int, delay: float, backoff: float,
                timeout: float = 10.0, at_once: int = 4):
    """A ``mapInPandas`` function: request rows in, page-attempt rows out.

    Each page is tried up to ``tries`` times, waiting ``delay``, then
    ``delay * backoff``, ... between attempts.  Pages stand in a queue by the
    time of their next try, so others are called while one waits; ``at_once``
    calls run at a time.  A call without an answer after ``timeout`` seconds is
    given up.  Every attempt is logged with its times, status and error and leaves
    the task at once, so a task never holds more than the pages being called.
    """
    def attempt(page: dict, number: int) -> tuple:
        status, body, error = None, None, None
        try:
            status, body = transport(page["endpoint"], page["params"], number)
            if status != 200:
                error, body = f"HTTP {status}", None
            elif not _is_object(body):
                error = "unreadable body"
        except Exception as exc:
            error = f"{type(exc).__name__}: {exc}"
        return status, error, body

    def called(pages: Iterator[dict]) -> Iterator[tuple]:
        order = count()
        queue: list[tuple] = []  # time of the next try, order, page, number of the try
        running: dict = {}  # call: when it began by the clock and the calendar, page, number of the try
        more = True
        while more or queue or running:
            while more and len(queue) + len(running) < at_once * tries:
                page = next(pages, None)
                more = page is not None
                if more:
                    heappush(queue, (time.monotonic(), next(order), page, 1))
            while queue and len(running) < at_once and queue[0][0] <= time.monotonic():
                _, _, page, number = heappop(queue)
                call: Future = Future()
                # A thread of its own, as one that never answers must not hold up the others or the worker's end.
                threading.Thread(target=lambda c=call, p=page, n=number: c.set_result(attempt(p, n)), daemon=True).start()
                running[call] = time.monotonic(), _now(), page, number
            now = time.monotonic()
            ends = [began + timeout for began, *_ in running.values()] + [at for at, *_ in queue[:1] if len(running) < at_once]
            wait(running, max(min(ends, default=now) - now, 0), FIRST_COMPLETED) if running else time.sleep(max(min(ends, default=now) - now, 0))
            for call, (began, started, page, number) in list(running.items()):
                if not call.done() and time.monotonic() - began < timeout:
                    continue
                del running[call]
                status, error, body = call.result() if call.done() else (None, f"no answer within {timeout:g} s", None)
                yield page["request_id"], page["page_offset"], number, started, _now(), status, error, body
                if error is not None and number < tries:
                    heappush(queue, (time.monotonic() + delay * backoff ** (number - 1), next(order), page, number + 1))

    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[dict]:
        for batch in batches:
            for row in batch.to_dict("records"):
                params = dict(json.loads(row.pop("params") or "{}"))
                page = {k: row.pop(k) for k in ("request_id", "endpoint", "page_offset")}
                yield page | {"params": params | row | {"limit": page_size, "offset": int(page["page_offset"])}}

    def call(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for row in called(rows(batches)):
            yield pd.DataFrame([row], columns=["request_id", "page_offset", "attempt", "started_at", "ended_at",
                                               "status_code", "error", "body"]).astype(
                {"status_code": "Int32", "page_offset": "int32", "attempt": "int32"})
    return call


def _now() -> _dt.datetime:
    return _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)


def fetch_pages(
    spark: SparkSession,
    requests: DataFrame,
    transport: Transport,
    work: str,
    page_size: int = 1000,
    tries: int = 3,
    delay: float = 2.0,
    backoff: float = 2.0,
    timeout: float = 10.0,
    concurrency: int | None = None,
) -> DataFrame:
    """Fetch every page of every request; returns the stored fetch log.

    ``requests`` has ``request_id``, ``endpoint`` and ``params`` (JSON
    object text); its other columns reach the transport among the parameters.
    ``concurrency`` caps the number of tasks calling the API
    at once (the API's quota); by default Spark's parallelism decides.
    """
    call = page_caller(transport, page_size, tries, delay, backoff, timeout)
    req = requests

    def run(pages_to_fetch: DataFrame, path: str) -> DataFrame:
        pages_to_fetch = pages_to_fetch.repartition(concurrency or spark.sparkContext.defaultParallelism)
        tables.replace_table(pages_to_fetch.mapInPandas(call, ATTEMPT_SCHEMA), path)
        return spark.read.schema(ATTEMPT_SCHEMA).parquet(path)

    first = run(req.withColumn("page_offset", F.lit(1)), f"{work}/pages_first")
    counts = fetchlog.record_counts(fetchlog.used_pages(fetchlog.attempts(first)))
    later = (
        counts.select("request_id", F.explode(fetchlog.needed_offsets(F.col("record_count"), page_size)).alias("page_offset"))
        .where(F.col("page_offset") > 1)
        .join(req, "request_id")
    )
    rest = run(later, f"{work}/pages_rest")
    return first.unionByName(rest)
