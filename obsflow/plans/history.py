"""Jobs that look back on how stations and readings were published.

They read every published version, not only the newest that the models keep.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from obsflow.operators.analysis import not_null
from obsflow.operators.decode import decode_stations
from obsflow.plans import models
from obsflow.plans.landing import messages
from obsflow.plans.sqlparts import DECODE_MEASUREMENTS_CTE, DECODE_STATIONS_CTE, MODELS_CTE
from obsflow.plans.warehouse import utc_wall_time
from obsflow.sources import tables

PLACE = ["elevation", "latitude", "longitude"]


def relocations(msgs: DataFrame) -> DataFrame:
    """Station versions whose place differs from that of the version before.

    A missing value is a value too, so an elevation that goes missing is a
    change; a first version or a new name alone is none.
    """
    versions = decode_stations(msgs).where(F.col("id").isNotNull()).select("id", "message_id", "publish_time", *PLACE)
    order = Window.partitionBy("id").orderBy("publish_time", "message_id")
    place = F.struct(*PLACE)
    compared = versions.dropDuplicates(["message_id"]).withColumn("old", F.lag(place).over(order))
    moved = compared.where(F.col("old").isNotNull() & ~F.col("old").eqNullSafe(place))
    old_and_new = [F.col(c).alias(f"{age}_{name}") for name in PLACE for age, c in (("old", f"old.{name}"), ("new", name))]
    return moved.select("id", "message_id", F.col("publish_time").alias("changed_at"), *old_and_new)


def station_relocations(spark: SparkSession, root: str) -> DataFrame:
    """Moves of stations, with old and new place and when they were published."""
    return relocations(messages(spark, root))


STATION_RELOCATIONS_SQL = f"""WITH {DECODE_STATIONS_CTE},
versions AS (SELECT DISTINCT id, message_id, publish_time, elevation, latitude, longitude FROM stations WHERE id IS NOT NULL),
compared AS (
  SELECT *, row_number() OVER w AS n, lag(elevation) OVER w AS old_elevation, lag(latitude) OVER w AS old_latitude,
         lag(longitude) OVER w AS old_longitude
  FROM versions WINDOW w AS (PARTITION BY id ORDER BY publish_time, message_id)
)
SELECT id, message_id, publish_time AS changed_at, old_elevation, elevation AS new_elevation,
       old_latitude, latitude AS new_latitude, old_longitude, longitude AS new_longitude
FROM compared
WHERE n > 1 AND (elevation IS DISTINCT FROM old_elevation OR latitude IS DISTINCT FROM old_latitude
                 OR longitude IS DISTINCT FROM old_longitude)"""


def late(msgs: DataFrame, lookback_days: int = 7) -> DataFrame:
    """Per station and type, the readings first published when no gap window held their date any more.

    No backfill could have asked for them; ``max_latency_days`` is the smallest
    look-back that would have covered them all.
    """
    readings = models.typed_readings(msgs).where(not_null(*models.FACT_KEYS))
    first = readings.groupBy(*models.FACT_KEYS).agg(F.min("publish_time").alias("first"))
    days = F.date_diff(F.to_date(utc_wall_time(F.col("first"))), F.col("measurement_date"))
    return first.withColumn("days", days).groupBy(*models.SERIES_KEYS).agg(
        F.count(F.lit(1)).alias("readings"), F.count_if(F.col("days") > lookback_days).alias("late_readings"),
        F.max("days").alias("max_latency_days"),
    ).where("late_readings > 0")


def late_readings(spark: SparkSession, root: str) -> DataFrame:
    """Series with readings that came too late for every gap window of seven days."""
    return late(messages(spark, root))


LATE_READINGS_SQL = f"""WITH {DECODE_MEASUREMENTS_CTE},
first AS (
  SELECT station_id, measurement_type_id, date_diff('day', measurement_date, CAST(min(publish_time) AT TIME ZONE 'UTC' AS DATE)) AS days
  FROM typed WHERE station_id IS NOT NULL AND measurement_type_id IS NOT NULL AND measurement_date IS NOT NULL
  GROUP BY station_id, measurement_type_id, measurement_date
)
SELECT station_id, measurement_type_id, count(*) AS readings, count(*) FILTER (WHERE days > 7) AS late_readings,
       CAST(max(days) AS INTEGER) AS max_latency_days
FROM first GROUP BY station_id, measurement_type_id HAVING count(*) FILTER (WHERE days > 7) > 0"""


DETAILS = ["name", *PLACE]


def station_spells(msgs: DataFrame) -> DataFrame:
    """The history of each station: one row per spell in which its details stay the same.

    A version applies from the UTC date of its publication, the newest of a day
    for the whole day; the first one applies to all earlier days too.
    ``valid_from`` is the first day of the spell (NULL: since ever), ``valid_to``
    the first day after it (NULL: still).
    """
    rows = decode_stations(msgs).where("id IS NOT NULL").withColumn("day", F.to_date(utc_wall_time(F.col("publish_time"))))
    details, version = F.struct(*DETAILS), F.struct("publish_time", "message_id")
    days = rows.groupBy("id", "day").agg(F.min_by(details, version).alias("first"), F.max_by(details, version).alias("last"))
    start = F.struct(F.lit(None).cast("date").alias("valid_from"), F.col("first").alias("d"))
    own = F.struct(F.col("day").alias("valid_from"), F.col("last").alias("d"))
    order = Window.partitionBy("id").orderBy("day")
    steps = days.withColumn("n", F.row_number().over(order)).select(
        "id", F.inline(F.when(F.col("n") == 1, F.array(start, own)).otherwise(F.array(own))))
    order = Window.partitionBy("id").orderBy(F.col("valid_from").asc_nulls_first())
    changed = steps.withColumn("before", F.lag("d").over(order)).where("valid_from IS NULL OR NOT before <=> d")
    return changed.select("id", "d.*", "valid_from", F.lead("valid_from").over(order).alias("valid_to"))


def historical_temperature(spark: SparkSession, root: str) -> DataFrame:
    """The temperature mart with the station details that applied on each reading's date.

    The station history is stored.  It has a row only where details changed, so a
    reading meets few spells of its station.
    """
    msgs = messages(spark, root)
    path = f"{tables.new_work_dir(spark, 'historical_temperature')}/station_history"
    tables.replace_table(station_spells(msgs), path)
    spells = spark.read.parquet(path)
    facts = models.latest_readings(msgs).where(F.col("measurement_type_id").isin(models.TEMPERATURE_TYPES) & not_null(*models.FACT_KEYS))
    day = F.col("measurement_date")
    applies = (F.col("valid_from").isNull() | (day >= F.col("valid_from"))) & (F.col("valid_to").isNull() | (day < F.col("valid_to")))
    return facts.join(spells, (F.col("station_id") == F.col("id")) & applies).select(
        "station_id", F.col("name").alias("station_name"), F.col("elevation").alias("station_elevation_meters"),
        F.col("latitude").alias("station_latitude"), F.col("longitude").alias("station_longitude"),
        "measurement_type_id", "measurement_date", F.col("measurement").alias("measurement_celsius"))


HISTORICAL_TEMPERATURE_SQL = f"""WITH {MODELS_CTE},
versions AS (
  SELECT DISTINCT id, message_id, publish_time, name, elevation, latitude, longitude,
         CAST(publish_time AT TIME ZONE 'UTC' AS DATE) AS day
  FROM stations WHERE id IS NOT NULL
),
matched AS (
  SELECT m.station_id, m.measurement_type_id, m.measurement_date, m.measurement, v.*,
         v.day <= m.measurement_date AS published,
         row_number() OVER (PARTITION BY m.message_id ORDER BY v.day <= m.measurement_date DESC,
           CASE WHEN v.day <= m.measurement_date THEN -epoch_us(v.publish_time) ELSE epoch_us(v.publish_time) END,
           CASE WHEN v.day <= m.measurement_date THEN v.message_id END DESC, v.message_id) AS n
  FROM measurement_day m JOIN versions v ON m.station_id = v.id
  WHERE m.measurement_type_id IN ('TMIN', 'TMAX') AND m.measurement_date IS NOT NULL
)
SELECT station_id, name AS station_name, elevation AS station_elevation_meters, latitude AS station_latitude,
       longitude AS station_longitude, measurement_type_id, measurement_date, measurement AS measurement_celsius
FROM matched WHERE n = 1"""
