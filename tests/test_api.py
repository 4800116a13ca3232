"""Live paging through a stub transport: offsets, retries, failures, empty answers."""

from __future__ import annotations

import json
import time

import pytest
from pyspark.sql import functions as F

from obsflow.operators import fetchlog
from obsflow.sources.api import fetch_pages

REQUESTS = "request_id bigint, run_id bigint, location_id string, endpoint string, params string, planned_at timestamp"


@pytest.mark.parametrize("page_size", [1000, 500])
def test_fetch_pages_with_stub(spark, work, page_size):
    # Defined here so that it is shipped to the Python workers by value.
    def stub_transport(endpoint, params, attempt):
        """Made-up API: stations S<n> have n records; S7 fails twice, S8 always, S9 answers {}."""
        station = params["stationid"]
        n = int(station[1:])
        if station == "S7" and attempt < 3:
            raise TimeoutError("read timed out")
        if station == "S8":
            return 503, "Service Unavailable"
        if station == "S9":
            return 200, "{}"
        offset, limit = params["offset"], params["limit"]
        results = [{"station": station, "datatype": "TMAX", "date": "2023-03-09T00:00:00", "value": i}
                   for i in range(offset - 1, min(offset - 1 + limit, n))]
        return 200, json.dumps({"metadata": {"resultset": {"offset": offset, "count": n, "limit": limit}},
                                "results": results})

    counts = {"S0": 0, "S5": 5, "S7": 7, "S8": 8, "S9": 0, "S2500": 2500}
    rows = [(i, 1, "FIPS:08", "data", json.dumps({"stationid": s}), None) for i, s in enumerate(counts)]
    reqs = spark.createDataFrame(rows, REQUESTS)
    log = fetch_pages(spark, reqs, stub_transport, work, page_size=page_size, delay=0.0)
    out = {r["request_id"]: r for r in fetchlog.request_outcomes(reqs, log, page_size).collect()}
    by_station = {s: out[i] for i, s in enumerate(counts)}
    assert by_station["S2500"]["pages_needed"] == 2500 // page_size + (2500 % page_size > 0) and by_station["S2500"]["records"] == 2500
    assert by_station["S7"]["attempts"] == 3 and by_station["S7"]["outcome"] == "succeeded"
    assert by_station["S8"]["attempts"] == 3 and by_station["S8"]["outcome"] == "failed"
    assert by_station["S9"]["outcome"] == "succeeded" and by_station["S9"]["records"] == 0
    assert by_station["S0"]["records"] == 0 and by_station["S5"]["records"] == 5
    records = fetchlog.fetched_records(reqs, log, page_size=page_size)
    assert records.count() == 2500 + 5 + 7


def test_waits_overlap_and_silent_calls_are_given_up(spark, work):
    def stub(endpoint, params, attempt):
        # Made-up API: every page fails once, and one never answers in time.
        if params["stationid"] == "silent":
            time.sleep(30)
        return (503, None) if attempt == 1 else (200, "{}")

    rows = [(i, 1, "", "data", json.dumps({"stationid": "silent" if i == 0 else "S"}), None) for i in range(12)]
    log = fetch_pages(spark, spark.createDataFrame(rows, REQUESTS), stub, work, tries=2, delay=2.0, timeout=1.0, concurrency=1)
    spans = log.groupBy("request_id").agg(F.count("*").alias("n"), F.min("started_at").alias("a"), F.max("ended_at").alias("b")).collect()
    assert all(r.n == 2 for r in spans)
    assert log.where("request_id = 0 AND error LIKE 'no answer within%' AND status_code IS NULL").count() == 2
    # One after the other they would wait for 24 seconds.
    assert (max(r.b for r in spans) - min(r.a for r in spans)).total_seconds() < 15
