"""Fetch-log rules: paging, retries, outcomes, landed records and round trips."""

from __future__ import annotations

import datetime as _dt
import json
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from obsflow.operators import decode, fetchlog
from obsflow.plans import fetching, landing
from obsflow.sources import tables
from support import data_dir

PAGES = ("request_id bigint, page_offset int, attempt int, started_at timestamp, ended_at timestamp, "
         "status_code int, error string, body string")
REQUESTS = "request_id bigint, run_id bigint, location_id string, endpoint string, params string, planned_at timestamp"
T = _dt.datetime(2023, 3, 10, 6, 0)


def _page(req, offset, attempt, count=None, results=None, status=200, error=None, body=None):
    if body is None and status == 200 and error is None:
        body = json.dumps({"metadata": {"resultset": {"offset": offset, "count": count, "limit": 1000}},
                           "results": results or []})
    return (req, offset, attempt, T, T + _dt.timedelta(seconds=1), status, error, body)


def test_offsets_follow_the_first_page_count(spark):
    pages = spark.createDataFrame(
        [_page(1, 1, 1, 0), _page(2, 1, 1, 1000), _page(3, 1, 1, 1001), _page(4, 1, 1, 2500)], PAGES)
    got = {r["request_id"]: list(r["offsets"]) for r in fetchlog.paged_fetch_plan(pages).collect()}
    assert got == {1: [1], 2: [1], 3: [1, 1001], 4: [1, 1001, 2001]}


def test_retries_empty_bodies_and_outcomes(spark):
    # Made-up fetch log: request 1 succeeds on attempt 3, request 2 fails three
    # times, request 3 answers {}, request 4 lacks its second page, request 5
    # was never sent.
    rec = [{"station": "S1", "datatype": "TMAX", "date": "2023-03-09T00:00:00", "value": 1.5}]
    pages = spark.createDataFrame([
        _page(1, 1, 1, status=503, error="503 Service Unavailable"),
        _page(1, 1, 2, status=None, error="timeout"),
        _page(1, 1, 3, 1, rec),
        _page(2, 1, 1, status=429, error="429"), _page(2, 1, 2, status=429, error="429"),
        _page(2, 1, 3, status=429, error="429"),
        _page(3, 1, 1, body="{}"),
        _page(4, 1, 1, 1500, rec * 1000),
        _page(4, 1001, 1, status=200, error="parse error", body='{"metadata": '),
    ], PAGES)
    reqs = spark.createDataFrame([(i, 1, "FIPS:08", "data", "{}", T) for i in range(1, 6)], REQUESTS)
    out = {r["request_id"]: r for r in fetchlog.request_outcomes(reqs, pages).collect()}
    assert [out[i]["outcome"] for i in range(1, 6)] == ["succeeded", "failed", "succeeded", "failed", "not_sent"]
    assert (out[1]["attempts"], out[1]["records"], out[1]["pages_needed"]) == (3, 1, 1)
    assert (out[3]["records"], out[3]["pages_needed"], out[3]["pages_ok"]) == (0, 1, 1)
    assert (out[4]["pages_needed"], out[4]["pages_ok"], out[4]["records"]) == (2, 1, 0)
    records = fetchlog.fetched_records(reqs, pages).collect()
    assert [(r["request_id"], r["position"]) for r in records] == [(1, 1)]
    summary = fetchlog.fetch_summary(fetchlog.request_outcomes(reqs, pages), ["run_id"]).first()
    assert (summary["requests"], summary["failed_requests"], summary["attempts"]) == (5, 3, 9)


def _brute_force_records(root: str) -> list[tuple]:
    """Records of succeeded requests, computed row by row in plain Python."""
    reqs = {r["request_id"]: r for r in pq.read_table(os.path.join(root, "fetch_requests.parquet")).to_pylist()}
    pages = pq.read_table(os.path.join(root, "api_pages.parquet")).to_pylist()
    used = {}
    for p in sorted(pages, key=lambda p: p["attempt"]):
        if p["status_code"] != 200 or p["error"] is not None or p["body"] is None:
            continue
        try:
            body = json.loads(p["body"])
        except json.JSONDecodeError:
            continue
        if isinstance(body, dict):
            used.setdefault((p["request_id"], p["page_offset"]), body)
    out = []
    for rid, req in reqs.items():
        first = used.get((rid, 1))
        if first is None:
            continue
        count = ((first.get("metadata") or {}).get("resultset") or {}).get("count") or 0
        offsets = list(range(1, max(count, 1) + 1, 1000))
        if not all((rid, o) in used for o in offsets):
            continue
        for o in offsets:
            for i, rec in enumerate(used[(rid, o)].get("results") or []):
                out.append((rid, o, i + 1, req["endpoint"], rec))
    return sorted(out, key=lambda r: r[:3])


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_landed_records_equal_brute_force(spark, scale):
    root = data_dir(scale)
    got = fetching.land_fetched_pages(spark, root).collect()
    endpoint_of = {"datatype": "datatypes", "station": "stations", "measurement": "data"}
    mine = sorted(
        ((r["request_id"], r["page_offset"], r["position"], endpoint_of[r["record_type"]],
          json.loads(bytes(r["payload"]).decode())) for r in got),
        key=lambda r: r[:3],
    )
    # Parsed values compare numerically, so 22 equals 22.0 as in JSON.
    assert mine == _brute_force_records(root)
    for r in got[:50]:
        text = bytes(r["payload"]).decode()
        assert list(json.loads(text).keys()) == sorted(json.loads(text).keys())


def test_fetched_measurements_are_typed_data_records(spark):
    root = data_dir("sf0.001")
    fm = fetching.fetched_measurements(spark, root)
    brute = [b for b in _brute_force_records(root) if b[3] == "data"]
    assert fm.count() == len(brute)
    assert fm.where("measurement_date IS NULL AND station_id IS NOT NULL").count() == 0


def test_ingest_run_lands_one_message_per_record(spark):
    root = data_dir("sf0.001")
    counters = fetching.ingest_run(spark, root)
    total = counters.agg(F.sum("records")).first()[0]
    assert total == len(_brute_force_records(root))


def test_message_roundtrip_decodes_to_the_stored_row(spark):
    root = data_dir("odd")
    encoded = landing.message_roundtrip(spark, root)
    msgs = encoded.withColumn("subscription_name", F.lit("roundtrip"))
    back = decode.decode_stations(msgs).select("message_id", "id", "name", "elevation", "latitude", "longitude")
    stored = tables.read_table(spark, root, tables.STORED_STATIONS).select(
        "message_id", "id", "name", "elevation", "latitude", "longitude")
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(map(tuple, stored.collect()), key=repr)
    sample = json.loads(bytes(encoded.first()["data"]).decode())
    assert list(sample) == ["elevation", "id", "latitude", "longitude", "name"]


def test_ingest_refresh_loop_goes_on_while_gaps_close(spark):
    from obsflow.plans import cycle
    rounds = cycle.ingest_refresh_loop(spark, data_dir("sf0.01")).orderBy("round").collect()
    assert rounds and rounds[0]["closed"] > 0
    for r, following in zip(rounds, rounds[1:]):
        assert r["closed"] > 0 and r["gaps_after"] == following["gaps_before"] > 0
    for r in rounds:
        assert r["gaps_after"] >= r["gaps_before"] - r["closed"]
    assert rounds[-1]["gaps_after"] == 0 or rounds[-1]["closed"] == 0


def test_pages_beyond_the_count_are_not_read(spark):
    # Made-up log: the first page says 1 record, yet a page at 1001 exists too.
    rec = [{"station": "S1", "datatype": "TMAX", "date": "2023-03-09T00:00:00", "value": 1.0}]
    pages = spark.createDataFrame([_page(1, 1, 1, 1, rec), _page(1, 1001, 1, 1, rec * 3)], PAGES)
    reqs = spark.createDataFrame([(1, 1, "FIPS:08", "data", "{}", T)], REQUESTS)
    assert fetchlog.fetched_records(reqs, pages).count() == 1


def test_plan_lists_type_catalogs_then_station_catalogs_then_backfills(spark):
    from obsflow.plans import backfill
    endpoints = [r["endpoint"] for r in backfill.plan_ingest_requests(spark, data_dir("sf0.01")).collect()]
    rank = {"datatypes": 0, "stations": 1, "data": 2}
    assert endpoints and [rank[e] for e in endpoints] == sorted(rank[e] for e in endpoints)
    assert "data" in endpoints
