"""A live ingest through a stub API, then a refresh, closes the window's gaps."""

from __future__ import annotations

import datetime as _dt
import json
import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from obsflow.operators import gaps
from obsflow.plans import cycle, models, setup
from obsflow.plans.warehouse import FACT_TABLE, copy_facts, fact_source, merge_facts
from obsflow.operators.keyed import load_time
from obsflow.sources import tables
from obsflow.sources.messages import read_landed


def _root(work: str) -> str:
    """Made-up stored tables: two stations, one reading, one region."""
    root = os.path.join(work, "root")
    os.makedirs(root)
    t = _dt.datetime(2023, 3, 1)
    pq.write_table(pa.table({
        "id": ["S1", "S2"], "name": ["ONE", "TWO"], "elevation": [1.0, 2.0], "latitude": [1.0, 2.0],
        "longitude": [1.0, 2.0], "publish_time": [t, t], "message_id": ["a", "b"], "loaded_at": [t, t]}),
        tables.table_path(root, tables.STORED_STATIONS))
    pq.write_table(pa.table({
        "station_id": ["S1"], "measurement_type_id": ["TMAX"], "measurement_date": [_dt.date(2023, 3, 5)],
        "measurement": [1.0], "publish_time": [t], "message_id": ["c"], "loaded_at": [t]}),
        tables.table_path(root, tables.STORED_MEASUREMENTS))
    pq.write_table(pa.table({
        "request_id": [1], "run_id": [1], "location_id": ["FIPS:08"], "endpoint": ["datatypes"],
        "params": ["{}"], "planned_at": [t]}), tables.table_path(root, tables.FETCH_REQUESTS))
    return root


def test_ingest_then_refresh_closes_gaps(spark, work):
    root = _root(work)

    def stub(endpoint, params, attempt):
        # Made-up API answers for the test.
        if endpoint == "datatypes":
            results = [{"id": "TMAX", "name": "Maximum temperature"}]
        elif endpoint == "stations":
            results = [{"id": "S1", "name": "ONE", "elevation": 1.0, "latitude": 1.0, "longitude": 1.0}]
        else:
            start = _dt.date.fromisoformat(params["startdate"])
            end = _dt.date.fromisoformat(params["enddate"])
            days = [start + _dt.timedelta(d) for d in range((end - start).days + 1)]
            results = [{"station": params["stationid"], "datatype": "TMIN", "date": f"{d}T00:00:00", "value": 0.5}
                       for d in days]
        return 200, json.dumps({"metadata": {"resultset": {"count": len(results)}}, "results": results})

    run = os.path.join(work, "run")
    counters = cycle.ingest(spark, root, stub, run, cycle.backfill.AS_OF, delay=0.0).first()
    assert counters["failed_requests"] == 0 and counters["requests"] == 4
    landed = read_landed(spark, os.path.join(run, "landing"))
    counts = {r[0]: r[1] for r in landed.groupBy("record_type").count().collect()}
    # One covering range per station also fetches the day S1 already has.
    assert counts == {"datatype": 1, "station": 1, "measurement": 16}
    fact_path = os.path.join(work, "fact")
    copy_facts(spark, root, fact_path)
    stations = gaps.known_stations(tables.read_table(spark, root, tables.STORED_STATIONS))
    before = gaps.missing_days(stations, spark.read.parquet(fact_path).select(*FACT_TABLE), cycle.backfill.AS_OF)
    assert before.count() == 15
    merge_facts(spark, fact_path, fact_source(landed, load_time()), os.path.join(work, "merge"))
    after = gaps.missing_days(stations, spark.read.parquet(fact_path).select(*FACT_TABLE), cycle.backfill.AS_OF)
    assert after.count() == 0
    assert models.latest_readings(landed).where(F.col("measurement_type_id") == "TMIN").count() == 16


def _api(root: str, faults: list[tuple]) -> None:
    """Made-up records of the API: a station that no table has yet, and days without readings."""
    def reading(station, day):
        return ("data", station, _dt.date(2023, 3, day),
                {"station": station, "datatype": "TMIN", "date": f"2023-03-{day:02}T00:00:00", "value": 0.5})

    held = [("datatypes", "FIPS:08", None, {"id": "TMAX", "name": "Maximum temperature"})]
    held += [("stations", "FIPS:08", None, {"id": x, "name": x}) for x in ("S1", "S3")]
    held += [reading("S1", d) for d in (1, 3, 5, 6, 7, 8, 9, 10)] + [reading("S2", 4), reading("S3", 4), reading("S3", 8)]
    pq.write_table(pa.table({
        "record_id": list(range(len(held))), "endpoint": [x[0] for x in held], "subject": [x[1] for x in held],
        "record_date": pa.array([x[2] for x in held], pa.date32()), "record": [json.dumps(x[3]) for x in held]}),
        tables.table_path(root, tables.API_RECORDS))
    pq.write_table(pa.table({
        "endpoint": [x[0] for x in faults], "subject": [x[1] for x in faults], "page_offset": pa.array([1] * len(faults), pa.int32()),
        "failing_tries": pa.array([x[2] for x in faults], pa.int32()), "status_code": pa.array([500] * len(faults), pa.int32()),
        "error": ["HTTP 500"] * len(faults)}), tables.table_path(root, tables.API_FAULTS))
    landed = json.dumps(reading("S2", 10)[3]).encode()
    pq.write_table(pa.table({
        "subscription_name": ["main"], "message_id": ["m1"], "publish_time": pa.array([_dt.datetime(2023, 3, 11)], pa.timestamp("us", "UTC")),
        "data": [landed], "attributes": ['{"record_type": "measurement"}']}), tables.table_path(root, tables.WEATHER_MESSAGES))


def test_loop_discovers_stations_and_asks_for_their_gaps(spark, work):
    root = _root(work)
    _api(root, [("stations", "FIPS:08", 1), ("data", "S2", 5)])
    assert [tuple(r) for r in cycle.ingest_refresh_loop(spark, root).orderBy("round").collect()] == [
        (1, 15, 4, 1, 10, 7, 16), (2, 16, 5, 1, 5, 2, 14), (3, 14, 5, 1, 5, 0, 14)]


def test_loop_ends_when_a_catalog_fails(spark, work):
    root = _root(work)
    _api(root, [("stations", "FIPS:08", 3)])
    assert cycle.ingest_refresh_loop(spark, root).count() == 0


def test_ingest_lands_all_pages_and_stops_at_a_failed_catalog(spark, work):
    root = _root(work)

    def stub(endpoint, params, attempt):
        # Made-up API: 25 types and stations; the station catalog fails if this run's tries are used up.
        if endpoint == "stations" and params["limit"] == 7:
            return 500, "down"
        found = [{"id": f"X{i}"} for i in range(25)] if endpoint != "data" else []
        page = found[params["offset"] - 1 : params["offset"] - 1 + params["limit"]]
        return 200, json.dumps({"metadata": {"resultset": {"count": len(found)}}, "results": page})

    run = os.path.join(work, "run")
    assert cycle.ingest(spark, root, stub, run, page_size=10, delay=0.0).first()["records"] == 50
    with pytest.raises(cycle.CatalogFailed):
        cycle.ingest(spark, root, stub, run, page_size=7, delay=0.0)
    landed = read_landed(spark, os.path.join(run, "landing"))
    assert {r[0]: r[1] for r in landed.groupBy("record_type").count().collect()} == {"datatype": 50, "station": 25}
    assert landed.select("message_id").distinct().count() == 75


def test_first_ingest_takes_every_location_as_far_as_it_gets(spark, work):
    root = _root(work)
    _api(root, [("data", "S1", 1)])
    records = tables.read_table(spark, root, tables.API_RECORDS)
    catalogs = records.where("endpoint != 'data'")
    for name in ("NO-TYPES", "NO-STATIONS"):
        records = records.unionByName(catalogs.withColumn("subject", F.lit(name)))
    faults = spark.createDataFrame([("datatypes", "NO-TYPES", 1, 3, 500, "e"), ("stations", "NO-STATIONS", 1, 9, None, "e"), ("data", "S3", 1, 2, 500, "e")],
                                   tables.read_table(spark, root, tables.API_FAULTS).schema)
    plan = setup.FirstIngest(records, faults, os.path.join(work, "new"), cycle.backfill.AS_OF, 7)
    assert sorted(map(tuple, plan.run().collect())) == [
        ("FIPS:08", "loaded", 1, 2, 9, 2, 0, 7),
        ("NO-STATIONS", "aborted", 1, 0, 0, 0, 0, 0),
        ("NO-TYPES", "aborted", 0, 0, 0, 0, 0, 0),
    ]
