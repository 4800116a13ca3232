"""Models, gaps and checks on the hand-written landing table and edge cases."""

from __future__ import annotations

import datetime as _dt

import pytest
from pyspark.sql import functions as F

from fixture_messages import AS_OF, envelope, messages
from obsflow.operators import analysis, decode, gaps, keyed, quality
from obsflow.plans import models, starter, warehouse


def _ids(df, col):
    return sorted(r[0] for r in df.select(col).collect())


def test_dimensions(spark):
    m = messages(spark)
    sd = models.station_dim(m)
    rows = {r["id"]: r for r in sd.collect()}
    assert set(rows) == {"S1", "S2", "S3"}
    assert rows["S1"]["elevation"] == 1600.0
    assert rows["S3"]["elevation"] is None
    mtd = models.measurement_type_dim(m).collect()
    assert sorted((r["id"], r["name"]) for r in mtd) == [
        ("PRCP", "Precipitation"), ("TMAX", "Maximum Temperature"), ("TMIN", "Minimum Temperature")]
    assert len({r["loaded_at"] for r in mtd}) == 1


@pytest.mark.parametrize("grain,facts,temps", [("day", 6, 4), ("series", 5, 3)])
def test_fact_and_mart_counts(spark, grain, facts, temps):
    m = messages(spark)
    fact = models.measurement(m, grain)
    assert fact.count() == facts
    mart = models.temperature(fact, models.station_dim(m), models.measurement_type_dim(m))
    assert mart.count() == temps
    assert "S9" not in _ids(mart, "station_id")


@pytest.mark.parametrize("grain,missing,missing_temp", [("day", 20, 21), ("series", 21, 22)])
def test_missing_days(spark, grain, missing, missing_temp):
    m = messages(spark)
    stations = gaps.known_stations(models.station_dim(m))
    fact = models.measurement(m, grain)
    assert gaps.missing_days(stations, fact, AS_OF).count() == missing
    assert gaps.missing_days(stations, fact, AS_OF, types=["TMIN", "TMAX"]).count() == missing_temp
    ranges = {r["station_id"]: (r["first_day"], r["last_day"]) for r in
              gaps.gap_ranges(gaps.missing_days(stations, fact, AS_OF)).collect()}
    assert all(v == (_dt.date(2023, 3, 3), _dt.date(2023, 3, 10)) for v in ranges.values())


@pytest.mark.parametrize("grain,s1,s2", [("day", 26 / 3, 1.0), ("series", 8.0, 1.0)])
def test_average_by_station(spark, grain, s1, s2):
    m = messages(spark)
    readings = analysis.temperature_readings(models.measurement(m, grain), models.station_dim(m), ["TMIN", "TMAX"])
    got = {r["station_id"]: r["avg_celsius"] for r in analysis.temperature_by_station(readings).collect()}
    assert got["S1"] == pytest.approx(s1)
    assert got["S2"] == pytest.approx(s2)


def test_trend_is_negative_on_fixture(spark):
    m = messages(spark)
    readings = analysis.temperature_readings(models.measurement(m), models.station_dim(m), ["TMIN", "TMAX"])
    t = analysis.trend(analysis.temperature_by_station(readings), "avg_celsius", "station_elevation_meters").first()
    assert t["n"] == 2 and t["slope"] < 0 and t["r2"] == pytest.approx(1.0)


def test_trend_constant_x_gives_nulls(spark):
    pts = spark.createDataFrame([(1.0, 2.0), (1.0, 3.0), (None, 4.0)], "x double, y double")
    t = analysis.trend(pts, "y", "x").first()
    assert t["n"] == 2 and t["slope"] is None and t["intercept"] is None and t["r2"] is None


def test_tie_on_publish_time_goes_to_greater_message_id(spark):
    a = envelope("20", "station", {"id": "S1", "name": "A"}, 100)
    b = envelope("21", "station", {"id": "S1", "name": "B"}, 100)
    sd = models.station_dim(messages(spark, [a, b]))
    assert sd.where("id = 'S1'").first()["name"] == "B"


def test_seed_name_clash_whole_row_vs_keyed(spark):
    clash = envelope("22", "datatype", {"id": "TMAX", "name": "Max temp"}, 100)
    m = messages(spark, [clash])
    whole = models.measurement_type_dim(m)
    assert whole.where("id = 'TMAX'").count() == 2
    report = quality.key_checks(whole, "t", F.col("id")).where("check_name = 'unique'").first()
    assert report["failures"] == 1 and not report["passed"]
    keyed_dim = models.measurement_type_dim(m, keyed=True)
    assert [r["name"] for r in keyed_dim.where("id = 'TMAX'").collect()] == ["Max temp"]


def test_window_edges(spark):
    m = messages(spark, [
        envelope("30", "measurement", {"station": "S3", "datatype": "PRCP", "date": "2023-03-03", "value": 1}, 100),
        envelope("31", "measurement", {"station": "S3", "datatype": "PRCP", "date": "2023-03-02", "value": 1}, 101),
    ])
    stations = gaps.known_stations(models.station_dim(m))
    miss = gaps.missing_days(stations, models.measurement(m), AS_OF).where("station_id = 'S3'")
    days = _ids(miss, "day_")
    assert _dt.date(2023, 3, 3) not in days and len(days) == 7


def test_null_key_upserted_twice(spark):
    target = spark.createDataFrame([], "id string, name string")
    src = spark.createDataFrame([(None, "nameless"), ("S1", "one")], "id string, name string")
    once = keyed.upsert(target, src, ["id"])
    twice = keyed.upsert(once, src, ["id"])
    assert twice.where("id IS NULL").count() == 2
    assert twice.where("id = 'S1'").count() == 1
    assert quality.key_checks(twice, "s", "id").where("check_name = 'not_null'").first()["failures"] == 2


def test_upsert_twice_equals_once(spark):
    target = spark.createDataFrame([("A", 1), ("B", 2), (None, 3)], "id string, v int")
    src = spark.createDataFrame([("B", 20), ("C", 30)], "id string, v int")
    once = keyed.upsert(target, src, ["id"])
    again = keyed.upsert(once, src, ["id"])
    assert sorted(once.collect(), key=repr) == sorted(again.collect(), key=repr)
    assert {r["id"]: r["v"] for r in once.where("id IS NOT NULL").collect()} == {"A": 1, "B": 20, "C": 30}


def test_merge_refuses_a_source_that_repeats_a_key(spark, work):
    target = spark.createDataFrame([("A", 1)], "id string, v int")
    nameless = spark.createDataFrame([(None, 2), (None, 2), ("B", 3)], "id string, v int")
    assert keyed.upsert(target, nameless, ["id"]).count() == 4
    with pytest.raises(Exception, match="repeats a key"):
        keyed.upsert(target, nameless.union(nameless), ["id"]).write.parquet(f"{work}/merged")
    m = messages(spark)
    with pytest.raises(Exception, match="repeats a key"):
        source = warehouse.station_source(m, keyed.load_time())
        warehouse.merge_stations(spark, f"{work}/stations", source.union(source), work)


def test_concatenated_key_collision(spark):
    d = _dt.date(2023, 3, 1)
    fact = spark.createDataFrame([("AB", "C", d), ("A", "BC", d)],
                                 "station_id string, measurement_type_id string, measurement_date date")
    assert fact.select("station_id", "measurement_type_id").distinct().count() == 2
    coll = quality.concatenated_key_collisions(fact).collect()
    assert [(r["concat_key"], r["tuples"]) for r in coll] == [("ABC2023-03-01", 2)]


def test_field_rules(spark):
    # Payloads below are made up to exercise each decoding rule.
    raw = [
        envelope("40", "measurement", {"station": {"x": 1}, "datatype": ["T"], "date": None, "value": "12.5"}, 1),
        envelope("41", "measurement", {"station": "{x}", "datatype": "TMAX", "value": "12,5"}, 2),
        envelope("42", "measurement", None, 3, raw=b'{"station": "S1", "datat'),
        envelope("43", "measurement", None, 4, raw=b'{"station": "S\xff"}'),
        envelope("44", "measurement", None, 5, raw=b'[1, 2]'),
        envelope("45", "measurement", {"station": "S1", "value": 7, "date": "2023-02-30"}, 6),
        envelope("46", "measurement", {"station": "S1", "value": True}, 7),
    ]
    df = decode.decode_measurements(spark.createDataFrame(raw, messages(spark).schema))
    got = {r["message_id"]: r for r in df.collect()}
    assert got["40"]["station"] is None and got["40"]["datatype"] is None and got["40"]["value"] == 12.5
    assert got["41"]["station"] == "{x}" and got["41"]["value"] is None
    for mid in ("42", "43", "44"):
        assert got[mid]["station"] is None and got[mid]["value"] is None
    assert got["45"]["value"] == 7.0 and got["46"]["value"] is None
    typed = {r["message_id"]: r for r in decode.typed_measurements(df).collect()}
    assert typed["45"]["measurement_date"] is None
    reasons = {r["message_id"]: r["reason"] for r in
               quality.payload_quarantine(spark.createDataFrame(raw, messages(spark).schema)).collect()}
    assert reasons == {"42": "not_object", "43": "invalid_utf8", "44": "not_object"}


def test_strict_typing_raises(spark):
    bad = envelope("50", "measurement", {"station": "S1", "datatype": "T", "date": "2023-02-30"}, 1)
    df = decode.decode_measurements(spark.createDataFrame([bad], messages(spark).schema))
    with pytest.raises(Exception):
        decode.typed_measurements(df, strict=True).collect()


def test_gap_ranges_cover_holes(spark):
    gaps_df = spark.createDataFrame(
        [(_dt.date(2023, 3, d), "S1") for d in (10, 12, 14)], "day_ date, station_id string")
    r = gaps.gap_ranges(gaps_df).first()
    assert (r["first_day"], r["last_day"], r["missing_days"]) == (_dt.date(2023, 3, 10), _dt.date(2023, 3, 14), 3)


def test_missing_and_observed_make_the_grid(spark):
    m = messages(spark)
    stations = gaps.known_stations(models.station_dim(m))
    fact = models.measurement(m)
    grid = gaps.expected_grid(stations, AS_OF)
    missing = gaps.missing_days(stations, fact, AS_OF)
    observed = grid.join(gaps.observed_days(fact, AS_OF), ["day_", "station_id"], "left_semi")
    assert missing.count() + observed.count() == grid.count()
    assert missing.join(observed, ["day_", "station_id"]).count() == 0


def test_result_does_not_depend_on_partitioning(spark):
    m = messages(spark)
    a = models.measurement(m).drop("loaded_at").collect()
    b = models.measurement(m.repartition(5).orderBy(F.rand(7))).drop("loaded_at").collect()
    assert sorted(a, key=repr) == sorted(b, key=repr)


def test_starter_example_key_tests(spark, work):
    rows = spark.createDataFrame([(1, 1), (2, None), (3, 2)], "row_no bigint, id bigint")
    first, second = starter.build(rows, work).values()
    assert [r.id for r in second.collect()] == [1]
    described = {r.col_name: r.data_type for r in spark.sql("DESCRIBE EXTENDED second_model").collect()}
    assert described["Type"] == "VIEW" and described["Comment"] == starter.COMMENT
    report = {(r["table_name"], r["check_name"]): r["passed"] for r in quality.check_report(
        [("first", first, "id"), ("second", second, "id")]).collect()}
    assert report == {("first", "unique"): True, ("first", "not_null"): False,
                      ("second", "unique"): True, ("second", "not_null"): True}
