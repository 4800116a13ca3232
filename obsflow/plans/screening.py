"""Keeping doubtful readings out of the temperature mart.

A reading is set aside if its source marks it as failed, or if a station-day's
minimum lies above its maximum.  Only the newest version of a reading counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from obsflow.operators.analysis import not_null
from obsflow.operators.decode import decode_measurements, typed_measurements
from obsflow.operators.keyed import latest_per_key, load_time
from obsflow.plans import models
from obsflow.plans.landing import messages
from obsflow.plans.sqlparts import DECODE_MEASUREMENTS_CTE, text_field
from obsflow.sources import tables


def screened(msgs: DataFrame) -> DataFrame:
    """The daily fact with ``quality_flag`` and ``inverted`` for every reading.

    ``quality_flag`` is the second part of the source's comma-separated flags,
    NULL if it is blank or absent.  ``inverted`` holds for both the TMIN and the
    TMAX reading of a station-day whose minimum is the greater one.
    """
    typed = typed_measurements(decode_measurements(msgs), keep=("measurement_attributes",))
    facts = latest_per_key(typed.where(not_null(*models.FACT_KEYS)), models.FACT_KEYS)
    flag = F.trim(F.get(F.split("measurement_attributes", ","), F.lit(1)))
    day = Window.partitionBy("station_id", "measurement_date")

    def of_day(kind: str):
        return F.max(F.when(F.col("measurement_type_id") == kind, F.col("measurement"))).over(day)

    inverted = F.col("measurement_type_id").isin(models.TEMPERATURE_TYPES) & F.coalesce(of_day("TMIN") > of_day("TMAX"), F.lit(False))
    return facts.select(*models.FACT_KEYS, "measurement", F.nullif(flag, F.lit("")).alias("quality_flag"), inverted.alias("inverted"))


def screen_readings(spark: SparkSession, root: str) -> DataFrame:
    """Stores doubtful readings in a quarantine table and the mart without them; the quarantine.

    The landing table is decoded once: sound and doubtful readings are written in
    one pass, to a folder each, and both tables are built from those.
    """
    work = tables.new_work_dir(spark, "screen_readings")
    msgs, at = messages(spark, root), load_time()
    doubtful = F.col("quality_flag").isNotNull() | F.col("inverted")
    readings = screened(msgs)
    readings.withColumn("doubtful", doubtful).write.partitionBy("doubtful").parquet(f"{work}/readings")
    stored = spark.read.schema(f"{_ddl(readings)}, doubtful boolean").parquet(f"{work}/readings")
    tables.replace_table(stored.where("doubtful").drop("doubtful"), f"{work}/quarantine")
    mart = models.temperature(stored.where("NOT doubtful"), models.station_dim(msgs, at), models.measurement_type_dim(msgs, at), at)
    tables.replace_table(mart, f"{work}/temperature")
    return spark.read.parquet(f"{work}/quarantine")


def _ddl(df: DataFrame) -> str:
    return ", ".join(f"{name} {kind}" for name, kind in df.dtypes)


SCREEN_READINGS_SQL = f"""WITH {DECODE_MEASUREMENTS_CTE},
flags AS (SELECT DISTINCT message_id, {text_field('_obj', 'attributes')} AS flags FROM payload WHERE record_type = 'measurement'),
facts AS (
  SELECT d.*, nullif(trim(split_part(f.flags, ',', 2), ' '), '') AS quality_flag
  FROM measurement_day d JOIN flags f USING (message_id)
  WHERE station_id IS NOT NULL AND measurement_type_id IS NOT NULL AND measurement_date IS NOT NULL
),
inverted AS (
  SELECT a.station_id, a.measurement_date FROM facts a JOIN facts b USING (station_id, measurement_date)
  WHERE a.measurement_type_id = 'TMIN' AND b.measurement_type_id = 'TMAX' AND a.measurement > b.measurement
),
judged AS (
  SELECT f.*, i.station_id IS NOT NULL AS inverted
  FROM facts f LEFT JOIN inverted i
    ON f.station_id = i.station_id AND f.measurement_date = i.measurement_date AND f.measurement_type_id IN ('TMIN', 'TMAX')
)
SELECT station_id, measurement_type_id, measurement_date, measurement, quality_flag, inverted
FROM judged WHERE quality_flag IS NOT NULL OR inverted"""
