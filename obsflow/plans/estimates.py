"""Estimates for temperatures that stations failed to report.

A missing minimum or maximum is estimated from the nearest stations that
reported it on that day, corrected for the difference in elevation.  Estimates
are stored apart from readings, so they close no gap.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from obsflow.operators import gaps
from obsflow.operators.keyed import latest_per_key
from obsflow.plans import backfill, models
from obsflow.sources import tables

EARTH_KM = 6371.0
CELSIUS_PER_METER = 0.0065
DONORS = 5
# The earth lies in a cube of this edge, in units of its radius.  Every level halves the cells; those of the last are 15 m wide.
CUBE = 2.5
LEVELS = 20

VALUE = ["station_id", "measurement_date", "measurement_type_id"]


def distance_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Great-circle distance between two points in degrees (haversine)."""
    half = F.pow(F.sin(F.radians(lat2 - lat1) / 2), F.lit(2)) + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * F.pow(
        F.sin(F.radians(lon2 - lon1) / 2), F.lit(2))
    return F.lit(2 * EARTH_KM) * F.asin(F.sqrt(F.least(half, F.lit(1.0))))


def _place() -> dict[str, Column]:
    """Where a station stands, in earth radii from the earth's centre."""
    lat, lon = F.radians("latitude"), F.radians("longitude")
    return {"x": F.cos(lat) * F.cos(lon), "y": F.cos(lat) * F.sin(lon), "z": F.sin(lat)}


def _index(place: Column, level: Column) -> Column:
    return F.floor((place + CUBE / 2) * (F.pow(F.lit(2.0), level) / CUBE))


def _cell(level: Column) -> Column:
    """A station's own cell in the cubic grid of ``level``."""
    return F.struct(level.alias("level"), *[_index(p, level).alias(c) for c, p in _place().items()])


def _with_near_cells(df: DataFrame) -> DataFrame:
    """Each row once for every cell of its ``level`` that lies ``within`` so many km along each axis."""
    level, reach = F.col("level"), F.when(F.col("level") > 0, F.col("within") / EARTH_KM).otherwise(F.lit(0.0))
    near = df
    for c, p in _place().items():
        near = near.select("*", F.explode(F.sequence(_index(p - reach, level), _index(p + reach, level))).alias(c))
    return near.withColumn("cell", F.struct("level", *_place())).drop(*_place())


def _with_cells(reported: DataFrame, levels: list[int]) -> DataFrame:
    """Reported values once for each of the grid's ``levels``."""
    level = F.explode(F.array(*[F.lit(n) for n in levels])).alias("_level")
    return reported.select("*", level).withColumn("cell", _cell(F.col("_level"))).drop("_level")


def _pairs(near: DataFrame, given: DataFrame, columns: list[str]) -> DataFrame:
    """Missing and reported values of the same cell, date and type, with their distance; none with itself."""
    same = [F.col(f"m.{c}") == F.col(f"d.{c}") for c in ("cell", "measurement_date", "measurement_type_id")]
    # A value meets many donors, so its rows are dealt to all tasks, however small they are before.
    tasks = int(near.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    near = near.repartition(tasks, "cell", "measurement_date", "measurement_type_id")
    return near.alias("m").join(given.alias("d"), [*same, F.col("m.station_id") != F.col("d.station_id")]).select(
        *[f"m.{c}" for c in columns], F.col("d.station_id").alias("donor_id"),
        distance_km(*[F.col(c) for c in ("m.latitude", "m.longitude", "d.latitude", "d.longitude")]).alias("km"),
        (F.col("d.measurement") - F.lit(CELSIUS_PER_METER) * (F.col("m.elevation") - F.col("d.elevation"))).alias("corrected"))


def nearest_donors(missing: DataFrame, reported: DataFrame, path: str, donors: int = DONORS) -> DataFrame:
    """The ``donors`` nearest reported values of the same date and type for each missing one.

    Both tables hold ``VALUE``, ``latitude``, ``longitude`` and ``elevation``.  Each
    missing value is first compared with the smallest cell around it that holds
    enough donors.  The farthest of the nearest ones there bounds the search, which
    then covers the cells within that distance.  So the pairs per value don't grow
    with the number of stations, however close they stand.  Results are exact.
    """
    spark = missing.sparkSession
    columns = missing.columns
    # Of donors at one place all are equally far, so the least ids are the nearest; one may be the station itself.
    place = Window.partitionBy("measurement_date", "measurement_type_id", "latitude", "longitude").orderBy("station_id")
    tables.replace_table(reported.withColumn("_n", F.row_number().over(place)).where(F.col("_n") <= donors + 1).drop("_n"), f"{path}/reported")
    reported = spark.read.parquet(f"{path}/reported")

    key = ["cell", "measurement_date", "measurement_type_id"]
    every = list(range(LEVELS + 1))
    filled = _with_cells(reported, every).groupBy(*key).agg(F.count(F.lit(1)).alias("n")).where((F.col("n") > donors) | (F.col("cell.level") == 0))
    own = _with_cells(missing, every).join(filled.select(*key), key).groupBy(*columns).agg(F.max("cell.level").alias("level"))
    tables.replace_table(own, f"{path}/levels")
    own = spark.read.parquet(f"{path}/levels")

    def rank() -> Column:
        return F.row_number().over(Window.partitionBy(*VALUE).orderBy("km", "donor_id"))

    def used(df: DataFrame) -> list[int]:
        return sorted(r[0] for r in df.select("level").distinct().collect()) or [0]

    first = _pairs(own.withColumn("cell", _cell(F.col("level"))), _with_cells(reported, used(own)), columns)
    enough = F.count(F.lit(1)) == donors
    bound = first.withColumn("rank", rank()).where(F.col("rank") <= donors).groupBy(*columns).agg(
        F.when(enough, F.max("km") * (1 + 1e-9) + 1e-6).otherwise(F.lit(4 * EARTH_KM)).alias("within"))
    # Cells at least twice as wide as the distance, so that few reach into it.
    level = F.floor(F.log2(F.lit(CUBE * EARTH_KM / 2) / F.col("within"))).cast("int")
    tables.replace_table(bound.withColumn("level", F.greatest(F.lit(0), F.least(F.lit(LEVELS), level))), f"{path}/bounds")
    bound = spark.read.parquet(f"{path}/bounds")

    pairs = _pairs(_with_near_cells(bound), _with_cells(reported, used(bound)), [*columns, "within"]).where("km <= within").drop("within")
    return pairs.withColumn("rank", rank()).where(F.col("rank") <= donors)


def fill_temperature_gaps(spark: SparkSession, root: str, as_of: _dt.date = backfill.AS_OF,
                          lookback_days: int = backfill.LOOKBACK_DAYS) -> DataFrame:
    """Estimates of the window's missing TMIN and TMAX values, one row for each that has a donor."""
    work = tables.new_work_dir(spark, "fill_temperature_gaps")
    place = ["elevation", "latitude", "longitude"]
    stations = latest_per_key(backfill.stored_stations(spark, root).where("id IS NOT NULL"), ["id"]).dropna(subset=place)
    stations = stations.select(F.col("id").alias("station_id"), *place)
    day, first = F.col("measurement_date"), as_of - _dt.timedelta(days=lookback_days)
    window = backfill.stored_measurements(spark, root).where(
        day.between(F.lit(first), F.lit(as_of)) & F.col("measurement_type_id").isin(models.TEMPERATURE_TYPES) & F.col("station_id").isNotNull())
    values = latest_per_key(window, models.FACT_KEYS).where("measurement IS NOT NULL").select(*VALUE, "measurement")
    tables.replace_table(values.join(stations, "station_id"), f"{work}/reported")
    reported = spark.read.parquet(f"{work}/reported")

    expected = stations.select("*", F.explode(gaps.window_days(as_of, lookback_days)).alias("measurement_date")).select(
        "*", F.explode(F.array(*[F.lit(t) for t in models.TEMPERATURE_TYPES])).alias("measurement_type_id"))
    tables.replace_table(expected.join(reported.select(*VALUE), VALUE, "left_anti"), f"{work}/missing")
    donors = nearest_donors(spark.read.parquet(f"{work}/missing"), reported, f"{work}/donors")
    tables.replace_table(donors.groupBy(*VALUE).agg(
        F.count(F.lit(1)).alias("donors"), F.min("km").alias("nearest_km"), F.avg("corrected").alias("estimate")), f"{work}/estimates")
    return spark.read.parquet(f"{work}/estimates")


FILL_TEMPERATURE_GAPS_SQL = f"""WITH stations AS (
  SELECT id, elevation, latitude, longitude FROM stored_stations WHERE id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY publish_time DESC, message_id DESC) = 1
),
located AS (SELECT * FROM stations WHERE elevation IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL),
latest AS (
  SELECT station_id, measurement_type_id, measurement_date, measurement FROM stored_measurements
  QUALIFY row_number() OVER (PARTITION BY station_id, measurement_type_id, measurement_date ORDER BY publish_time DESC, message_id DESC) = 1
),
reported AS (SELECT l.*, s.* FROM latest l JOIN located s ON l.station_id = s.id WHERE measurement IS NOT NULL),
missing AS (
  SELECT s.*, CAST(d AS DATE) AS day_, t AS kind
  FROM located s, unnest(generate_series(DATE '{backfill.AS_OF}' - INTERVAL {backfill.LOOKBACK_DAYS} DAY, DATE '{backfill.AS_OF}', INTERVAL 1 DAY)) a(d),
       unnest(['TMIN', 'TMAX']) b(t)
  WHERE NOT EXISTS (FROM reported r WHERE r.id = s.id AND r.measurement_date = CAST(d AS DATE) AND r.measurement_type_id = t)
),
pairs AS (
  SELECT m.id AS station_id, m.day_, m.kind, r.id AS donor_id, r.measurement - 0.0065 * (m.elevation - r.elevation) AS corrected,
         2 * 6371.0 * asin(sqrt(least(1.0, pow(sin(radians(r.latitude - m.latitude) / 2), 2)
           + cos(radians(m.latitude)) * cos(radians(r.latitude)) * pow(sin(radians(r.longitude - m.longitude) / 2), 2)))) AS km
  FROM missing m JOIN reported r ON r.measurement_date = m.day_ AND r.measurement_type_id = m.kind AND r.id <> m.id
)
SELECT station_id, day_ AS measurement_date, kind AS measurement_type_id, count(*) AS donors, min(km) AS nearest_km, avg(corrected) AS estimate
FROM (FROM pairs QUALIFY row_number() OVER (PARTITION BY station_id, day_, kind ORDER BY km, donor_id) <= {DONORS})
GROUP BY ALL"""
