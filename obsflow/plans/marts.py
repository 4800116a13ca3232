"""Jobs that build the models and answer the dashboard's questions.

Models are built from the landing table alone.  The daily models are stored
in a fresh folder, by a merge or in full, and returned as stored.  ``*_SQL``
constants restate the results in DuckDB SQL for the tests; models carrying
a load time have none, since the time differs by run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from obsflow.operators import analysis
from obsflow.operators.keyed import load_time
from obsflow.plans import models, warehouse
from obsflow.plans.landing import messages
from obsflow.plans.sqlparts import MODELS_CTE
from obsflow.sources import tables


def station_dim(spark: SparkSession, root: str) -> DataFrame:
    """Station dimension: newest typed version of each station id, merged into the stored table."""
    work = tables.new_work_dir(spark, "station_dim")
    source = warehouse.station_source(messages(spark, root), load_time())
    return warehouse.merge_stations(spark, f"{work}/station_dim", source, work).select(*models.STATION_COLUMNS, "loaded_at")


def _rewritten(df: DataFrame, name: str) -> DataFrame:
    """The rows of table ``name`` after it was written in full from ``df``."""
    path = f"{tables.new_work_dir(df.sparkSession, name)}/{name}"
    tables.replace_table(df, path)
    return df.sparkSession.read.parquet(path)


def measurement_type_dim(spark: SparkSession, root: str) -> DataFrame:
    """Type dimension, stored in full: newest name per id plus the seeds, whole-row distinct."""
    return _rewritten(models.measurement_type_dim(messages(spark, root)), "measurement_type_dim")


def measurement_type_dim_keyed(spark: SparkSession, root: str) -> DataFrame:
    """Type dimension with one row per id; seeds only fill missing ids."""
    return models.measurement_type_dim(messages(spark, root), keyed=True)


def measurement_day(spark: SparkSession, root: str) -> DataFrame:
    """Daily fact: newest reading per station, type and date, merged into the stored table."""
    work = tables.new_work_dir(spark, "measurement_day")
    source = warehouse.fact_source(messages(spark, root), load_time())
    return warehouse.merge_facts(spark, f"{work}/measurement", source, work).select(*models.FACT_KEYS, "measurement", "loaded_at")


def measurement_series(spark: SparkSession, root: str) -> DataFrame:
    """Series fact: newest reading per station and type, whatever its date."""
    return models.measurement(messages(spark, root), "series")


def temperature_rows(spark: SparkSession, root: str) -> DataFrame:
    """Rows of the temperature mart over the models built from the landing table."""
    m = messages(spark, root)
    at = load_time()
    return models.temperature(
        models.measurement(m, "day", at), models.station_dim(m, at), models.measurement_type_dim(m, at), at
    )


def temperature(spark: SparkSession, root: str) -> DataFrame:
    """Temperature mart, stored in full."""
    return _rewritten(temperature_rows(spark, root), "temperature")


def _readings(spark: SparkSession, root: str) -> DataFrame:
    m = messages(spark, root)
    fact = models.latest_readings(m, "day").select(*models.FACT_KEYS, "measurement")
    return analysis.temperature_readings(fact, models.latest_stations(m), models.TEMPERATURE_TYPES)


def temperature_by_station(spark: SparkSession, root: str) -> DataFrame:
    """Mean TMIN/TMAX reading per station with its name and elevation."""
    return analysis.temperature_by_station(_readings(spark, root))


TEMPERATURE_BY_STATION_SQL = f"""WITH {MODELS_CTE}
SELECT station_id, station_name, station_elevation_meters, readings, avg_celsius FROM temperature_by_station"""


def temperature_by_elevation(spark: SparkSession, root: str) -> DataFrame:
    """Mean TMIN/TMAX reading per station elevation value."""
    return analysis.temperature_by_elevation(_readings(spark, root))


TEMPERATURE_BY_ELEVATION_SQL = f"""WITH {MODELS_CTE}
SELECT station_elevation_meters AS elevation_meters, count(DISTINCT station_id) AS stations,
       count(*) AS readings, avg(measurement) AS avg_celsius
FROM readings WHERE station_elevation_meters IS NOT NULL GROUP BY station_elevation_meters"""


def elevation_trend(spark: SparkSession, root: str) -> DataFrame:
    """Least-squares line of station mean temperature against elevation."""
    return analysis.trend(analysis.temperature_by_station(_readings(spark, root)),
                          "avg_celsius", "station_elevation_meters")


def _trend_sql(x: str) -> str:
    return f"""WITH {MODELS_CTE},
p AS (SELECT {x} AS x, avg_celsius AS y FROM temperature_by_station WHERE {x} IS NOT NULL),
m AS (SELECT count(*) AS n, var_pop(x) AS vx, var_pop(y) AS vy, covar_pop(x, y) AS cxy,
             avg(x) AS mx, avg(y) AS my FROM p)
SELECT n,
       CASE WHEN n >= 2 AND vx > 0 THEN cxy / vx END AS slope,
       CASE WHEN n >= 2 AND vx > 0 THEN my - (cxy / vx) * mx END AS intercept,
       CASE WHEN n >= 2 AND vx > 0 AND vy > 0 THEN cxy * cxy / (vx * vy) END AS r2
FROM m"""


ELEVATION_TREND_SQL = _trend_sql("station_elevation_meters")


def latitude_trend(spark: SparkSession, root: str) -> DataFrame:
    """Least-squares line of station mean temperature against latitude."""
    readings = _readings(spark, root)
    per_station = readings.groupBy("station_id", "station_latitude").agg(
        F.avg("measurement").alias("avg_celsius")
    )
    return analysis.trend(per_station, "avg_celsius", "station_latitude")


LATITUDE_TREND_SQL = _trend_sql("station_latitude")


def daily_min_max(spark: SparkSession, root: str) -> DataFrame:
    """Each station-day's TMAX and TMIN side by side with the range."""
    return analysis.daily_min_max(models.latest_readings(messages(spark, root), "day"))


DAILY_MIN_MAX_SQL = f"""WITH {MODELS_CTE},
d AS (
  SELECT station_id, measurement_date,
         max(CASE WHEN measurement_type_id = 'TMAX' THEN measurement END) AS tmax,
         max(CASE WHEN measurement_type_id = 'TMIN' THEN measurement END) AS tmin
  FROM measurement_day
  WHERE station_id IS NOT NULL AND measurement_date IS NOT NULL AND measurement_type_id IN ('TMAX', 'TMIN')
  GROUP BY station_id, measurement_date
)
SELECT station_id, measurement_date, tmax, tmin, tmax - tmin AS daily_range FROM d"""


def type_value_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per type: readings, readings with a value, min, max and mean."""
    return analysis.type_value_summary(models.latest_readings(messages(spark, root), "day"))


TYPE_VALUE_SUMMARY_SQL = f"""WITH {MODELS_CTE}
SELECT measurement_type_id, count(*) AS readings, count(measurement) AS with_value,
       min(measurement) AS min_value, max(measurement) AS max_value, avg(measurement) AS avg_value
FROM measurement_day GROUP BY measurement_type_id"""


def orphan_measurements(spark: SparkSession, root: str) -> DataFrame:
    """Daily readings the mart's inner joins drop: unknown station or type."""
    m = messages(spark, root)
    fact = models.latest_readings(m, "day").where(
        F.col("station_id").isNotNull() & F.col("measurement_type_id").isNotNull()
    )
    station_ids = models.latest_stations(m).where(F.col("id").isNotNull()).select(
        F.col("id").alias("station_id"), F.lit(True).alias("station_known"))
    type_ids = models.measurement_type_dim(m).where(F.col("id").isNotNull()).select(
        F.col("id").alias("measurement_type_id")).distinct().withColumn("type_known", F.lit(True))
    flagged = (
        fact.select(*models.FACT_KEYS)
        .join(station_ids, "station_id", "left")
        .join(type_ids, "measurement_type_id", "left")
        .select(*models.FACT_KEYS,
                F.coalesce("station_known", F.lit(False)).alias("station_known"),
                F.coalesce("type_known", F.lit(False)).alias("type_known"))
    )
    return flagged.where(~F.col("station_known") | ~F.col("type_known"))


ORPHAN_MEASUREMENTS_SQL = f"""WITH {MODELS_CTE}
SELECT station_id, measurement_type_id, measurement_date, station_known, type_known FROM (
  SELECT m.station_id, m.measurement_type_id, m.measurement_date,
         EXISTS (SELECT 1 FROM station_dim s WHERE s.id = m.station_id) AS station_known,
         EXISTS (SELECT 1 FROM measurement_type_dim t WHERE t.id = m.measurement_type_id) AS type_known
  FROM measurement_day m WHERE m.station_id IS NOT NULL AND m.measurement_type_id IS NOT NULL
) WHERE NOT station_known OR NOT type_known"""



# Reference SQL of the models, without the load time (which differs by run).
STATION_DIM_SQL = f"""WITH {MODELS_CTE}
SELECT id, name, elevation, latitude, longitude FROM station_dim"""

MEASUREMENT_TYPE_DIM_SQL = f"WITH {MODELS_CTE} SELECT id, name FROM measurement_type_dim"

MEASUREMENT_TYPE_DIM_KEYED_SQL = f"""WITH {MODELS_CTE}
SELECT id, name FROM latest_datatypes
UNION ALL
SELECT * FROM (VALUES ('TMAX', 'Maximum Temperature'), ('TMIN', 'Minimum Temperature')) s(id, name)
WHERE id NOT IN (SELECT id FROM latest_datatypes WHERE id IS NOT NULL)"""

MEASUREMENT_DAY_SQL = f"""WITH {MODELS_CTE}
SELECT station_id, measurement_type_id, measurement_date, measurement FROM measurement_day"""

MEASUREMENT_SERIES_SQL = f"""WITH {MODELS_CTE}
SELECT station_id, measurement_type_id, measurement_date, measurement FROM typed
QUALIFY row_number() OVER (PARTITION BY station_id, measurement_type_id
                           ORDER BY publish_time DESC, message_id DESC) = 1"""

TEMPERATURE_SQL = f"""WITH {MODELS_CTE}
SELECT sd.id AS station_id, sd.name AS station_name, sd.elevation AS station_elevation_meters,
       sd.latitude AS station_latitude, sd.longitude AS station_longitude,
       mtd.id AS measurement_type_id, mtd.name AS measurement_type_name,
       m.measurement_date, m.measurement AS measurement_celsius
FROM measurement_day m JOIN station_dim sd ON m.station_id = sd.id
JOIN measurement_type_dim mtd ON m.measurement_type_id = mtd.id
WHERE mtd.id IN ('TMIN', 'TMAX')"""


def utc_day(instant) -> F.Column:
    """The UTC calendar day of an instant, whatever the session time zone."""
    return F.to_date(F.to_utc_timestamp(instant, F.current_timezone()))


def reading_latency(spark: SparkSession, root: str, lookback_days: int = 7) -> DataFrame:
    """How late readings are published, per measurement type.

    For every reading message with a station, type and valid date: days
    between its date and the day it was published (UTC).  Per type: readings,
    the least, greatest and mean delay, and how many (and what share) arrived
    within the gap window of ``lookback_days + 1`` dates, i.e. could still be
    found missing and backfilled.  Readings published later than the window
    are never requested again.
    """
    typed = models.typed_readings(messages(spark, root)).where(
        analysis.not_null("station_id", "measurement_type_id", "measurement_date"))
    late = typed.select(
        "measurement_type_id",
        F.datediff(utc_day(F.col("publish_time")), F.col("measurement_date")).alias("days_late"),
    )
    return late.groupBy("measurement_type_id").agg(
        F.count(F.lit(1)).alias("readings"),
        F.min("days_late").cast("bigint").alias("min_days_late"),
        F.max("days_late").cast("bigint").alias("max_days_late"),
        F.avg("days_late").alias("avg_days_late"),
        F.count(F.when(F.col("days_late") <= lookback_days, True)).alias("within_window"),
    ).withColumn("share_within_window", F.col("within_window") / F.col("readings"))


READING_LATENCY_SQL = f"""WITH {MODELS_CTE},
late AS (
  SELECT measurement_type_id,
         date_diff('day', measurement_date, CAST(publish_time AT TIME ZONE 'UTC' AS DATE)) AS days_late
  FROM typed
  WHERE station_id IS NOT NULL AND measurement_type_id IS NOT NULL AND measurement_date IS NOT NULL
)
SELECT measurement_type_id, count(*) AS readings, min(days_late) AS min_days_late, max(days_late) AS max_days_late,
       avg(days_late) AS avg_days_late, count(*) FILTER (WHERE days_late <= 7) AS within_window,
       count(*) FILTER (WHERE days_late <= 7) / count(*) AS share_within_window
FROM late GROUP BY measurement_type_id"""
