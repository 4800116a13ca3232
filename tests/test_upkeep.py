"""Compaction, station keys and estimates keep their promises beyond single results."""

from __future__ import annotations

import datetime
import math

from pyspark.sql import functions as F

from obsflow.plans import models
from obsflow.plans.compaction import compact
from obsflow.plans.estimates import VALUE, nearest_donors
from obsflow.plans.landing import messages
from obsflow.plans.station_keys import STATIONS, keyed_warehouse, load_stations, numbered
from obsflow.sources.messages import ENVELOPE_COLUMNS
from support import data_dir, spark_rows


def test_compaction_loses_nothing_and_ends_after_one_pass(spark, work):
    msgs = messages(spark, data_dir("odd"))
    kept, archived = compact(msgs, f"{work}/first")
    assert spark_rows(kept.select(*ENVELOPE_COLUMNS).union(archived)) == spark_rows(msgs)
    again, rest = compact(kept.select(*ENVELOPE_COLUMNS), f"{work}/second")
    assert rest.count() == 0 and spark_rows(again) == spark_rows(kept)


def test_compacting_an_empty_table_gives_two_empty_ones(spark, work):
    kept, archived = compact(messages(spark, data_dir("odd")).limit(0), f"{work}/none")
    assert kept.count() == archived.count() == 0


def test_rows_are_numbered_in_binary_order_across_tasks(spark, work):
    names = [f"{c}{n}" for c in ("a", "Z", "é", "") for n in range(50)]
    rows = numbered(spark.createDataFrame([(n,) for n in names], "id string"), "id", f"{work}/rows").collect()
    assert {r.id: r.n for r in rows} == {name: n for n, name in enumerate(sorted(names, key=str.encode), 1)}


def test_further_loads_keep_all_station_keys(spark, work):
    msgs = messages(spark, data_dir("odd"))
    half = msgs.where("crc32(message_id) % 50 = 0")
    first = load_stations(spark.createDataFrame([], STATIONS), half, datetime.date(2023, 1, 1), f"{work}/1")
    second = load_stations(first, msgs, datetime.date(2023, 2, 1), f"{work}/2")
    before, after = ({r.id: (r.station_key, r.first_load) for r in t.collect()} for t in (first, second))
    assert before and before.items() <= after.items() and len(after) > len(before)
    assert sorted(k for k, _ in after.values()) == list(range(1, len(after) + 1))


def test_donors_are_the_nearest_near_and_far(spark, work):
    # Made-up stations: a dense group, a loose one, some on both sides of the date line, two at one place.
    places = [(40 + i * 0.01, -105.0) for i in range(8)] + [(50.0 + i, 10.0 + 3 * i) for i in range(7)]
    places += [(-17.0, 179.9), (-17.0, -179.9), (-17.5, 179.9), (89.9, 0.0), (89.9, 180.0), (0.0, 0.0), (0.0, 0.0)]
    stations = [(f"S{i:02}", lat, lon, 100.0 * (i % 4)) for i, (lat, lon) in enumerate(places)]
    day = datetime.date(2023, 3, 5)

    def rows(chosen):
        return [(s, day, "TMIN", lat, lon, up, float(n)) for n, (s, lat, lon, up) in enumerate(chosen)]

    table = spark.createDataFrame(rows(stations), "station_id string, measurement_date date, measurement_type_id string, "
                                  "latitude double, longitude double, elevation double, measurement double")
    found = nearest_donors(table.drop("measurement"), table, f"{work}/donors").groupBy(*VALUE).agg(F.collect_set("donor_id").alias("ids"))

    def km(a, b):
        p, q, d = math.radians(a[1]), math.radians(b[1]), math.radians(a[2] - b[2])
        return round(6371 * math.acos(max(-1.0, min(1.0, math.sin(p) * math.sin(q) + math.cos(p) * math.cos(q) * math.cos(d)))), 2)

    for row in found.collect():
        own = next(s for s in stations if s[0] == row.station_id)
        distances = sorted(km(own, s) for s in stations if s is not own)
        assert sorted(km(own, s) for s in stations if s[0] in row.ids) == distances[:5]
    assert found.count() == len(stations)


def test_the_search_for_donors_stays_close_among_many_stations(spark, work):
    # Made-up stations about 100 m apart; all but the first 20 report.
    rows = [(f"S{i:03}", datetime.date(2023, 3, 5), "TMIN", 40 + i // 20 * 0.001, -105 + i % 20 * 0.001, 0.0, 1.0) for i in range(400)]
    table = spark.createDataFrame(rows, "station_id string, measurement_date date, measurement_type_id string, "
                                  "latitude double, longitude double, elevation double, measurement double")
    missing = table.where("station_id < 'S020'").drop("measurement")
    found = nearest_donors(missing, table.where("station_id >= 'S020'"), f"{work}/donors")
    assert found.count() == 100
    assert spark.read.parquet(f"{work}/donors/bounds").agg(F.max("within")).first()[0] < 2


def test_loads_share_one_decoding_of_the_messages(spark, work, monkeypatch):
    real, calls = models.typed_readings, []
    monkeypatch.setattr(models, "typed_readings", lambda msgs: calls.append(1) or real(msgs))
    stations, _ = keyed_warehouse(messages(spark, data_dir("odd")), work)
    assert stations.select("first_load").distinct().count() > 1 and len(calls) == 1
