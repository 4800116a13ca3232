"""Jobs over the landing table: routing, decoding, validation and profiling.

Each job takes ``(spark, root)``, reads the tables below ``root`` and returns
a DataFrame.  The ``*_SQL`` constants restate what a job returns in DuckDB
SQL over the same tables; the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from obsflow.operators import analysis, decode, quality
from obsflow.plans import models
from obsflow.plans.sqlparts import (
    DECODE_DATATYPES_CTE,
    DECODE_MEASUREMENTS_CTE,
    DECODE_STATIONS_CTE,
    MESSAGES_CTE,
    lenient_day,
    text_field,
)
from obsflow.sources import tables
from obsflow.sources.messages import encode_messages


def messages(spark: SparkSession, root: str) -> DataFrame:
    """The landing table below ``root``."""
    return tables.read_table(spark, root, tables.WEATHER_MESSAGES)


# --- routing and decoding -------------------------------------------------

def route_counts(spark: SparkSession, root: str) -> DataFrame:
    """Messages and distinct message ids per record type, NULL included."""
    return quality.route_counts(messages(spark, root))


ROUTE_COUNTS_SQL = f"""WITH {MESSAGES_CTE}
SELECT record_type, count(*) AS messages, count(DISTINCT message_id) AS distinct_message_ids
FROM msg GROUP BY record_type"""


def decode_datatypes(spark: SparkSession, root: str) -> DataFrame:
    """Measurement-type messages with the type's id and name."""
    return decode.decode_datatypes(messages(spark, root))


DECODE_DATATYPES_SQL = f"WITH {DECODE_DATATYPES_CTE} SELECT * FROM datatypes"


def decode_stations(spark: SparkSession, root: str) -> DataFrame:
    """Station messages with id, name, elevation and coordinates."""
    return decode.decode_stations(messages(spark, root))


DECODE_STATIONS_SQL = f"WITH {DECODE_STATIONS_CTE} SELECT * FROM stations"


def decode_measurements(spark: SparkSession, root: str) -> DataFrame:
    """Reading messages with station, type, date text, value and flags."""
    return decode.decode_measurements(messages(spark, root))


DECODE_MEASUREMENTS_SQL = f"WITH {DECODE_MEASUREMENTS_CTE} SELECT * FROM measurements"


def typed_measurements(spark: SparkSession, root: str) -> DataFrame:
    """Decoded readings renamed and typed leniently as fact columns."""
    return models.typed_readings(messages(spark, root))


TYPED_MEASUREMENTS_SQL = f"WITH {DECODE_MEASUREMENTS_CTE} SELECT * FROM typed"


# --- validation -------------------------------------------------------------

def payload_quarantine_rows(spark: SparkSession, root: str) -> DataFrame:
    """Messages whose payload is NULL, not UTF-8 or not one JSON object."""
    return quality.payload_quarantine(messages(spark, root))


def payload_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Set unreadable payloads aside in a side table, then list them.

    The side table (with the raw ``data``) is written below the session's
    checkpoint folder; the returned rows are read back from it.
    """
    out = tables.new_work_dir(spark, "payload_quarantine") + "/quarantine"
    tables.replace_table(quality.payload_quarantine(messages(spark, root), keep_data=True), out)
    return spark.read.parquet(out).select("message_id", "publish_time", "record_type", "reason")


PAYLOAD_QUARANTINE_SQL = f"""WITH {MESSAGES_CTE}
SELECT message_id, publish_time, record_type,
       CASE WHEN data IS NULL THEN 'null' WHEN _txt IS NULL THEN 'invalid_utf8' ELSE 'not_object' END AS reason
FROM payload WHERE _obj IS NULL"""


def cast_failures(spark: SparkSession, root: str) -> DataFrame:
    """Reading fields present but failing a strict cast, with their text."""
    return decode.cast_failures(messages(spark, root))


CAST_FAILURES_SQL = f"""WITH {MESSAGES_CTE},
m AS (
  SELECT message_id, _obj,
         CASE WHEN _obj IS NOT NULL THEN json_type(_obj, '$.value') END AS vtype,
         CASE WHEN _obj IS NOT NULL THEN json_extract_string(_obj, '$.value') END AS vtext,
         {text_field('_obj', 'date')} AS dtext
  FROM payload WHERE record_type = 'measurement'
)
SELECT message_id, 'value' AS field, vtext AS raw FROM m
WHERE vtype = 'VARCHAR' AND NOT regexp_full_match(vtext, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?')
UNION ALL
SELECT message_id, 'date' AS field, dtext AS raw FROM m
WHERE dtext IS NOT NULL AND ({lenient_day('dtext')}) IS NULL"""


def duplicate_deliveries(spark: SparkSession, root: str) -> DataFrame:
    """Message ids delivered more than once, with their copies."""
    return quality.duplicate_deliveries(messages(spark, root))


DUPLICATE_DELIVERIES_SQL = """SELECT message_id, count(*) AS copies FROM weather_messages
GROUP BY message_id HAVING count(*) > 1"""


def payload_key_profile(spark: SparkSession, root: str) -> DataFrame:
    """Rows per record type and top-level payload key."""
    return quality.payload_key_profile(messages(spark, root))


PAYLOAD_KEY_PROFILE_SQL = f"""WITH {MESSAGES_CTE},
k AS (SELECT record_type, unnest(json_keys(_obj)) AS payload_key FROM payload WHERE _obj IS NOT NULL)
SELECT record_type, payload_key, count(*) AS messages FROM k GROUP BY record_type, payload_key"""


def null_keys(spark: SparkSession, root: str) -> DataFrame:
    """Reading messages whose station, type or date is NULL after typing."""
    typed = models.typed_readings(messages(spark, root))
    return typed.where(
        F.col("station_id").isNull() | F.col("measurement_type_id").isNull() | F.col("measurement_date").isNull()
    ).select(
        "message_id",
        F.col("station_id").isNull().alias("station_missing"),
        F.col("measurement_type_id").isNull().alias("type_missing"),
        F.col("measurement_date").isNull().alias("date_missing"),
    )


NULL_KEYS_SQL = f"""WITH {DECODE_MEASUREMENTS_CTE}
SELECT message_id, station_id IS NULL AS station_missing, measurement_type_id IS NULL AS type_missing,
       measurement_date IS NULL AS date_missing
FROM typed WHERE station_id IS NULL OR measurement_type_id IS NULL OR measurement_date IS NULL"""


# --- volume and versions ----------------------------------------------------

def busiest_stations(spark: SparkSession, root: str) -> DataFrame:
    """The ten stations with the most landed reading messages, ranked."""
    m = decode.decode_measurements(messages(spark, root)).where(F.col("station").isNotNull())
    counts = m.groupBy("station").agg(F.count(F.lit(1)).alias("messages"))
    return analysis.top_n(counts, 10, "messages", "station").select(
        F.col("rank").cast("int").alias("rank"), "station", "messages"
    )


BUSIEST_STATIONS_SQL = f"""WITH {DECODE_MEASUREMENTS_CTE},
c AS (SELECT station, count(*) AS messages FROM measurements WHERE station IS NOT NULL GROUP BY station)
SELECT CAST(row_number() OVER (ORDER BY messages DESC, station ASC) AS INTEGER) AS rank, station, messages
FROM c ORDER BY messages DESC, station ASC LIMIT 10"""


def republished_readings(spark: SparkSession, root: str) -> DataFrame:
    """Daily readings landed under several message ids; did the value change?"""
    typed = models.typed_readings(messages(spark, root)).where(
        analysis.not_null("station_id", "measurement_type_id", "measurement_date")
    )
    return (
        typed.groupBy(*models.FACT_KEYS)
        .agg(F.count_distinct("message_id").alias("versions"),
             F.count_distinct("measurement").alias("distinct_values"))
        .where(F.col("versions") > 1)
        .withColumn("value_changed", F.col("distinct_values") > 1)
    )


REPUBLISHED_READINGS_SQL = f"""WITH {DECODE_MEASUREMENTS_CTE}
SELECT station_id, measurement_type_id, measurement_date, count(DISTINCT message_id) AS versions,
       count(DISTINCT measurement) AS distinct_values, count(DISTINCT measurement) > 1 AS value_changed
FROM typed WHERE station_id IS NOT NULL AND measurement_type_id IS NOT NULL AND measurement_date IS NOT NULL
GROUP BY station_id, measurement_type_id, measurement_date HAVING count(DISTINCT message_id) > 1"""


def station_changes(spark: SparkSession, root: str) -> DataFrame:
    """Versions and distinct attribute states of each station id."""
    st = decode.decode_stations(messages(spark, root)).where(F.col("id").isNotNull())
    return st.groupBy("id").agg(
        F.count_distinct("message_id").alias("versions"),
        F.count_distinct(F.struct("name", "elevation", "latitude", "longitude")).alias("states"),
        F.min("publish_time").alias("first_published"),
        F.max("publish_time").alias("last_published"),
    )


STATION_CHANGES_SQL = f"""WITH {DECODE_STATIONS_CTE}
SELECT id, count(DISTINCT message_id) AS versions,
       count(DISTINCT (name, elevation, latitude, longitude)) AS states,
       min(publish_time) AS first_published, max(publish_time) AS last_published
FROM stations WHERE id IS NOT NULL GROUP BY id"""


def message_roundtrip(spark: SparkSession, root: str) -> DataFrame:
    """Stored station rows encoded as landing messages (sorted-key JSON)."""
    stored = tables.read_table(spark, root, tables.STORED_STATIONS)
    return encode_messages(
        stored, "station", F.col("message_id"), F.col("publish_time"),
        fields=models.STATION_COLUMNS,
    ).select("message_id", "publish_time", "attributes", "data")


# --- approximate summaries --------------------------------------------------

def approx_distinct_stations_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct reporting stations per measurement date."""
    typed = models.typed_readings(messages(spark, root)).where(
        analysis.not_null("station_id", "measurement_date")
    )
    return analysis.approx_distinct_by(typed, "measurement_date", "station_id", 0.01, "approx_stations")


def approx_temperature_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate 10th, 50th and 90th percentile of TMAX and TMIN."""
    fact = models.latest_readings(messages(spark, root), "day").where(
        F.col("measurement_type_id").isin("TMAX", "TMIN") & F.col("measurement").isNotNull()
    )
    return analysis.approx_quantiles(
        fact, "measurement_type_id", "measurement", [0.1, 0.5, 0.9], ["p10", "p50", "p90"]
    )


def approx_top_stations(spark: SparkSession, root: str) -> DataFrame:
    """Stations holding at least 1% of landed reading messages, with counts."""
    m = decode.decode_measurements(messages(spark, root))
    return analysis.heavy_hitters(m, "station", 0.01, "approx_messages")

