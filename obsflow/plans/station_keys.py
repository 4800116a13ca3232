"""Lasting whole-number keys for stations, extended with each load.

The station table is built up month by month.  A load sees the messages
published in its month, merges the station versions in them and gives the next
numbers to ids without a key; a key is never changed or used again.  Stations
that only readings name get a row without details.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from obsflow.operators.keyed import latest_per_key
from obsflow.plans import models
from obsflow.plans.landing import messages
from obsflow.plans.sqlparts import MODELS_CTE
from obsflow.plans.warehouse import utc_wall_time
from obsflow.sources import tables

STATIONS = ("id string, station_key bigint, first_load date, name string, elevation double, latitude double, "
            "longitude double, publish_time timestamp, message_id string")
VERSION = ["name", "elevation", "latitude", "longitude", "publish_time", "message_id"]


def numbered(rows: DataFrame, order: str, path: str) -> DataFrame:
    """Adds ``n``, the place of each row by the distinct values of ``order``, from 1.

    The rows are written to ``path`` in ranges of ``order``.  Each range is then
    numbered by itself, from the number of rows in the ranges before it, so no
    task sees them all.
    """
    tasks = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows.repartitionByRange(tasks, order).withColumn("_range", F.spark_partition_id()).write.parquet(path)
    stored = rows.sparkSession.read.parquet(path)
    sizes = stored.groupBy("_range").agg(F.count(F.lit(1)).alias("_size"))
    before = F.sum("_size").over(Window.orderBy("_range")) - F.col("_size")  # one row per range
    place = F.row_number().over(Window.partitionBy("_range").orderBy(order))
    return stored.join(sizes.select("_range", before.alias("_before")), "_range").select(*rows.columns, (F.col("_before") + place).alias("n"))


def load_stations(stations: DataFrame, msgs: DataFrame, load: _dt.date, path: str) -> DataFrame:
    """The station table after one more load, written below ``path``.

    ``stations`` is the table before the load and ``msgs`` what it reads.
    """
    named = models.typed_readings(msgs).select(F.col("station_id").alias("id")).distinct()
    return add_stations(stations, models.latest_stations(msgs), named, load, path)


def add_stations(stations: DataFrame, versions: DataFrame, named: DataFrame, load: _dt.date, path: str) -> DataFrame:
    """The station table after a load of the newest ``versions`` and of the ids that readings ``named``."""
    seen = versions.unionByName(named, allowMissingColumns=True)
    both = stations.unionByName(seen.where("id IS NOT NULL"), allowMissingColumns=True)
    newest = F.max_by(F.struct(*VERSION), F.when(F.col("message_id").isNotNull(), F.struct("publish_time", "message_id")))
    merged = both.groupBy("id").agg(F.max("station_key").alias("station_key"), F.max("first_load").alias("first_load"), newest.alias("v"))
    tables.replace_table(merged.select("id", "station_key", "first_load", "v.*"), f"{path}/merged")
    merged = stations.sparkSession.read.schema(STATIONS).parquet(f"{path}/merged")
    last = stations.agg(F.coalesce(F.max("station_key"), F.lit(0))).first()[0]
    new = numbered(merged.where("station_key IS NULL"), "id", f"{path}/new")
    new = new.withColumns({"station_key": F.lit(last) + F.col("n"), "first_load": F.lit(load)}).drop("n")
    tables.replace_table(merged.where("station_key IS NOT NULL").unionByName(new), f"{path}/stations")
    return stations.sparkSession.read.schema(STATIONS).parquet(f"{path}/stations")


def keyed_warehouse(msgs: DataFrame, work: str) -> tuple[DataFrame, DataFrame]:
    """Loads every month of ``msgs`` in turn; gives the station table and the fact with station keys.

    The months come from the calendar of publish times.  All messages are decoded
    once, before the first load: into the newest version of each station in every
    month, and into the fact with the time when each reading was first published,
    which tells the load that meets its station first.  The fact keeps readings
    without a station; their key is NULL.
    """
    spark = msgs.sparkSession

    def month(time: str) -> Column:
        return F.trunc(utc_wall_time(F.col(time)), "month")

    tables.replace_table(latest_per_key(models.station_versions(msgs).withColumn("load", month("publish_time")), ["id", "load"]), f"{work}/versions")
    versions = spark.read.parquet(f"{work}/versions")
    first = F.min("publish_time").alias("first_published")
    tables.replace_table(latest_per_key(models.typed_readings(msgs), models.FACT_KEYS, also=(first,)), f"{work}/readings")
    readings = spark.read.parquet(f"{work}/readings")
    tables.replace_table(readings.groupBy(F.col("station_id").alias("id")).agg(F.min("first_published").alias("first_published")), f"{work}/named")
    named = spark.read.parquet(f"{work}/named")

    stations = spark.createDataFrame([], STATIONS)
    for (load,) in sorted(msgs.select(month("publish_time")).distinct().collect()):
        stations = add_stations(
            stations, versions.where(F.col("load") == F.lit(load)).drop("load"),
            named.where(month("first_published") == F.lit(load)).select("id"), load, f"{work}/{load:%Y-%m}")
    keys = stations.select(F.col("id").alias("station_id"), "station_key")
    tables.replace_table(readings.drop("first_published").join(keys, "station_id", "left").drop("station_id"), f"{work}/measurement")
    return stations, spark.read.parquet(f"{work}/measurement")


def surrogate_station_keys(spark: SparkSession, root: str) -> DataFrame:
    """Every station id with its key, the load that gave it, and its readings."""
    stations, facts = keyed_warehouse(messages(spark, root), tables.new_work_dir(spark, "surrogate_station_keys"))
    readings = facts.groupBy("station_key").agg(F.count(F.lit(1)).alias("readings"))
    return stations.join(readings, "station_key", "left").select(
        "station_key", "id", "first_load", F.col("message_id").isNotNull().alias("in_catalog"),
        F.coalesce("readings", F.lit(0)).alias("readings"))


SURROGATE_STATION_KEYS_SQL = f"""WITH {MODELS_CTE},
seen AS (
  SELECT id, publish_time FROM stations WHERE id IS NOT NULL
  UNION ALL SELECT station_id, publish_time FROM typed WHERE station_id IS NOT NULL
),
first AS (SELECT id, CAST(date_trunc('month', min(publish_time) AT TIME ZONE 'UTC') AS DATE) AS first_load FROM seen GROUP BY id)
SELECT row_number() OVER (ORDER BY first_load, encode(id)) AS station_key, id, first_load,
       id IN (SELECT id FROM station_dim WHERE id IS NOT NULL) AS in_catalog,
       (SELECT count(*) FROM measurement_day m WHERE m.station_id = first.id) AS readings
FROM first"""
