"""The weather models: dimensions, daily fact and temperature mart.

Each builder takes DataFrames and returns a DataFrame; storing the result
(merge or rebuild) is left to :mod:`obsflow.plans.warehouse`.

* ``station_dim``: newest version of each station id, typed.
* ``measurement_type_dim``: newest name per type id plus the two temperature
  types the catalog omits, as a whole-row union (``keyed=True``: one row
  per id, fetched names win).
* ``measurement``: newest typed reading per station, type and date
  (``grain='day'``) or per station-type series whatever its date
  (``grain='series'``, which keeps one day per series).
* ``temperature``: daily minimum and maximum readings with station details
  and type names, one row per type.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from obsflow.operators.decode import decode_datatypes, decode_measurements, decode_stations, typed_measurements
from obsflow.operators.keyed import latest_per_key, seed_rows, stamp, with_seeds

# The two temperature types the type catalog does not list, with their names.
TEMPERATURE_SEEDS = [("TMAX", "Maximum Temperature"), ("TMIN", "Minimum Temperature")]
# Types kept by the temperature mart.
TEMPERATURE_TYPES = ["TMIN", "TMAX"]

STATION_COLUMNS = ["id", "name", "elevation", "latitude", "longitude"]
FACT_KEYS = ["station_id", "measurement_type_id", "measurement_date"]
SERIES_KEYS = ["station_id", "measurement_type_id"]


def station_versions(messages: DataFrame) -> DataFrame:
    """Decoded station rows with their version (publish_time, message_id)."""
    return decode_stations(messages).select(*STATION_COLUMNS, "publish_time", "message_id")


def latest_stations(messages: DataFrame) -> DataFrame:
    """Newest version per station id (NULL ids form one group), with version."""
    return latest_per_key(station_versions(messages), ["id"])


def station_dim(messages: DataFrame, at: _dt.datetime | None = None) -> DataFrame:
    """Station dimension: newest typed version of each station id."""
    return stamp(latest_stations(messages).select(*STATION_COLUMNS), at)


def latest_datatypes(messages: DataFrame) -> DataFrame:
    """Newest (id, name) per fetched type id; NULL ids form one group."""
    rows = decode_datatypes(messages).select("id", "name", "publish_time", "message_id")
    return latest_per_key(rows, ["id"]).select("id", "name")


def measurement_type_dim(
    messages: DataFrame, at: _dt.datetime | None = None, keyed: bool = False
) -> DataFrame:
    """Measurement-type dimension with the temperature seeds added.

    Whole-row union by default, so a seed id fetched under another name
    appears twice; with ``keyed=True`` one row per id and fetched rows win.
    """
    spark = messages.sparkSession
    seeds = seed_rows(spark, TEMPERATURE_SEEDS, "id string, name string")
    fetched = latest_datatypes(messages)
    merged = with_seeds(fetched, seeds, keys=["id"] if keyed else None)
    return stamp(merged, at)


def typed_readings(messages: DataFrame) -> DataFrame:
    """Reading messages as typed fact rows with their version columns."""
    return typed_measurements(decode_measurements(messages))


def latest_readings(messages: DataFrame, grain: str = "day") -> DataFrame:
    """Newest typed reading per fact key, with publish_time and message_id."""
    keys = {"day": FACT_KEYS, "series": SERIES_KEYS}[grain]
    return latest_per_key(typed_readings(messages), keys)


def measurement(messages: DataFrame, grain: str = "day", at: _dt.datetime | None = None) -> DataFrame:
    """Daily fact: newest reading per station, type and date (or per series)."""
    return stamp(latest_readings(messages, grain).select(*FACT_KEYS, "measurement"), at)


def temperature(
    fact: DataFrame, stations: DataFrame, types: DataFrame, at: _dt.datetime | None = None
) -> DataFrame:
    """Temperature mart: TMIN and TMAX readings joined to both dimensions.

    Inner joins, so readings whose station or type is unknown vanish, and a
    reading whose type matches two dimension rows appears twice.  The type
    filter is written on the dimension; Catalyst infers it for the fact scan.
    """
    m = fact.select(*FACT_KEYS, "measurement").alias("m")
    sd = stations.select(*STATION_COLUMNS).alias("sd")
    mtd = types.select("id", "name").where(F.col("id").isin(TEMPERATURE_TYPES)).alias("mtd")
    joined = (
        m.join(sd, F.col("m.station_id") == F.col("sd.id"))
        .join(mtd, F.col("m.measurement_type_id") == F.col("mtd.id"))
    )
    out = joined.select(
        F.col("sd.id").alias("station_id"),
        F.col("sd.name").alias("station_name"),
        F.col("sd.elevation").alias("station_elevation_meters"),
        F.col("sd.latitude").alias("station_latitude"),
        F.col("sd.longitude").alias("station_longitude"),
        F.col("mtd.id").alias("measurement_type_id"),
        F.col("mtd.name").alias("measurement_type_name"),
        F.col("m.measurement_date").alias("measurement_date"),
        F.col("m.measurement").alias("measurement_celsius"),
    )
    return stamp(out, at)


def build_all(messages: DataFrame, at: _dt.datetime | None = None, grain: str = "day") -> dict[str, DataFrame]:
    """The four models from the landing table alone (lazy, not stored)."""
    sd = station_dim(messages, at)
    mtd = measurement_type_dim(messages, at)
    fact = measurement(messages, grain, at)
    return {"station_dim": sd, "measurement_type_dim": mtd, "measurement": fact,
            "temperature": temperature(fact, sd, mtd, at)}


def seeds_frame(spark: SparkSession) -> DataFrame:
    """The temperature seed rows as a DataFrame."""
    return seed_rows(spark, TEMPERATURE_SEEDS, "id string, name string")

