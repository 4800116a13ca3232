"""DuckDB SQL fragments used by the reference queries that test the jobs.

The jobs run on Spark; these fragments restate the decoding rules in plain
SQL over the same tables (registered as views under their table names) so
that tests can compare the two.  Each job module combines them into one
top-level constant per query.
"""

from __future__ import annotations

DECIMAL_NUMBER = r"[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?"
ISO_DAY = r"[0-9]{4}-[0-9]{2}-[0-9]{2}"


def object_text(text: str) -> str:
    """``text`` when it is one valid JSON object, else NULL."""
    return (f"CASE WHEN json_valid({text}) THEN CASE WHEN json_type({text}) = 'OBJECT' "
            f"THEN {text} END END")


def text_field(obj: str, key: str) -> str:
    """A text field: JSON string or number/boolean text; NULL otherwise."""
    return (f"CASE WHEN {obj} IS NOT NULL THEN CASE WHEN json_type({obj}, '$.{key}') IN "
            f"('VARCHAR', 'BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE', 'BOOLEAN') "
            f"THEN json_extract_string({obj}, '$.{key}') END END")


def number_field(obj: str, key: str) -> str:
    """A numeric field: JSON number, or a whole decimal-number string."""
    s = f"json_extract_string({obj}, '$.{key}')"
    return (f"CASE WHEN {obj} IS NOT NULL THEN CASE "
            f"WHEN json_type({obj}, '$.{key}') IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE') "
            f"THEN CAST({s} AS DOUBLE) "
            f"WHEN json_type({obj}, '$.{key}') = 'VARCHAR' AND regexp_full_match({s}, '{DECIMAL_NUMBER}') "
            f"THEN CAST({s} AS DOUBLE) END END")


def lenient_day(text: str) -> str:
    """First 10 characters as a yyyy-MM-dd date, NULL when invalid."""
    return (f"CASE WHEN regexp_full_match(left({text}, 10), '{ISO_DAY}') "
            f"THEN CAST(try_strptime(left({text}, 10), '%Y-%m-%d') AS DATE) END")


RECORD_TYPE = (
    "CASE WHEN json_valid(attributes) THEN CASE WHEN json_type(attributes) = 'OBJECT' THEN "
    "CASE WHEN json_type(attributes, '$.record_type') = 'VARCHAR' "
    "THEN json_extract_string(attributes, '$.record_type') END END END"
)

# Every landed message with its record type and payload object text (_obj).
MESSAGES_CTE = f"""
msg AS (
  SELECT subscription_name, message_id, publish_time, data, attributes,
         {RECORD_TYPE} AS record_type,
         try(decode(data)) AS _txt
  FROM weather_messages
),
payload AS (
  SELECT *, {object_text('_txt')} AS _obj FROM msg
)"""

DECODE_DATATYPES_CTE = MESSAGES_CTE + f""",
datatypes AS (
  SELECT subscription_name, message_id, publish_time, attributes,
         {text_field('_obj', 'name')} AS name,
         {text_field('_obj', 'id')} AS id
  FROM payload WHERE record_type = 'datatype'
)"""

DECODE_STATIONS_CTE = MESSAGES_CTE + f""",
stations AS (
  SELECT subscription_name, message_id, publish_time, attributes,
         {number_field('_obj', 'elevation')} AS elevation,
         {number_field('_obj', 'latitude')} AS latitude,
         {number_field('_obj', 'longitude')} AS longitude,
         {text_field('_obj', 'name')} AS name,
         {text_field('_obj', 'id')} AS id
  FROM payload WHERE record_type = 'station'
)"""

DECODE_MEASUREMENTS_CTE = MESSAGES_CTE + f""",
measurements AS (
  SELECT subscription_name, message_id, publish_time, attributes,
         {text_field('_obj', 'attributes')} AS measurement_attributes,
         {text_field('_obj', 'datatype')} AS datatype,
         {text_field('_obj', 'date')} AS date,
         {text_field('_obj', 'station')} AS station,
         {number_field('_obj', 'value')} AS value
  FROM payload WHERE record_type = 'measurement'
),
typed AS (
  SELECT message_id, publish_time, station AS station_id, datatype AS measurement_type_id,
         {lenient_day('date')} AS measurement_date, value AS measurement
  FROM measurements
),
measurement_day AS (
  SELECT station_id, measurement_type_id, measurement_date, measurement, publish_time, message_id
  FROM typed
  QUALIFY row_number() OVER (PARTITION BY station_id, measurement_type_id, measurement_date
                             ORDER BY publish_time DESC, message_id DESC) = 1
)"""

# All models over the landing table: measurement_day, station_dim, measurement_type_dim.
MODELS_CTE = DECODE_MEASUREMENTS_CTE + f""",
stations AS (
  SELECT message_id, publish_time,
         {number_field('_obj', 'elevation')} AS elevation,
         {number_field('_obj', 'latitude')} AS latitude,
         {number_field('_obj', 'longitude')} AS longitude,
         {text_field('_obj', 'name')} AS name,
         {text_field('_obj', 'id')} AS id
  FROM payload WHERE record_type = 'station'
),
station_dim AS (
  SELECT id, name, elevation, latitude, longitude, publish_time, message_id FROM stations
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY publish_time DESC, message_id DESC) = 1
),
datatypes AS (
  SELECT {text_field('_obj', 'name')} AS name, {text_field('_obj', 'id')} AS id, publish_time, message_id
  FROM payload WHERE record_type = 'datatype'
),
latest_datatypes AS (
  SELECT id, name FROM datatypes
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY publish_time DESC, message_id DESC) = 1
),
measurement_type_dim AS (
  SELECT id, name FROM latest_datatypes
  UNION
  SELECT * FROM (VALUES ('TMAX', 'Maximum Temperature'), ('TMIN', 'Minimum Temperature')) s(id, name)
),
readings AS (
  SELECT m.station_id, sd.name AS station_name, sd.elevation AS station_elevation_meters,
         sd.latitude AS station_latitude, m.measurement
  FROM measurement_day m JOIN station_dim sd ON m.station_id = sd.id
  WHERE m.measurement_type_id IN ('TMIN', 'TMAX') AND m.measurement IS NOT NULL
),
temperature_by_station AS (
  SELECT station_id, station_name, station_elevation_meters, station_latitude,
         count(*) AS readings, avg(measurement) AS avg_celsius
  FROM readings GROUP BY station_id, station_name, station_elevation_meters, station_latitude
)"""


def window_cte(as_of: str, lookback_days: int) -> str:
    """Known stations, the window dates and observed station-days."""
    return f"""
known AS (SELECT DISTINCT id AS station_id FROM stored_stations WHERE id IS NOT NULL),
spine AS (
  SELECT CAST(d AS DATE) AS day_
  FROM unnest(generate_series(DATE '{as_of}' - INTERVAL {lookback_days} DAY, DATE '{as_of}', INTERVAL 1 DAY)) t(d)
),
grid AS (SELECT s.day_, k.station_id FROM spine s, known k)"""
