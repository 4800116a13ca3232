"""Streaming jobs over a landing table, run until the available input is done.

Each job takes ``(spark, root)``, streams ``weather_messages`` below
``root`` with ``trigger(availableNow=True)`` into a fresh folder below the
session's checkpoint root, and returns the resulting table read back.  The
same functions with ``once=False`` keep running on a live landing folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from obsflow.operators.decode import decode, payload_problem, route, typed_measurements
from obsflow.operators.keyed import load_time, with_seeds
from obsflow.plans import models
from obsflow.plans.sqlparts import DECODE_MEASUREMENTS_CTE, MESSAGES_CTE
from obsflow.plans.warehouse import (
    FACT_PARTITION,
    FACT_TABLE,
    STATION_TABLE,
    copy_facts,
    copy_stations,
    with_fact_partition,
)
from obsflow.sources import tables
from obsflow.sources.messages import ENVELOPE, MEASUREMENT, STATION, DATATYPE, read_landed
from obsflow.streaming import sinks

TYPED_SCHEMA = ("message_id string, publish_time timestamp, station_id string, measurement_type_id string, "
                "measurement_date date, measurement double")
STATION_STATE = ("id string, name string, elevation double, latitude double, longitude double, "
                 "publish_time timestamp, message_id string, loaded_at timestamp_ntz")
TYPE_STATE = "id string, name string, publish_time timestamp, message_id string, loaded_at timestamp_ntz"
FACT_STATE = ("station_id string, measurement_type_id string, measurement_date date, measurement double, "
              "publish_time timestamp, message_id string, loaded_at timestamp_ntz, measurement_month date")


def land(spark: SparkSession, source: str, work: str, once: bool = True,
         max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream landing messages from ``source`` into ``work/landing``."""
    q = sinks.land_stream(sinks.message_stream(spark, source, max_files_per_trigger), f"{work}/landing",
                          f"{work}/_checkpoints/landing", once)
    q.awaitTermination()
    return read_landed(spark, f"{work}/landing")


def stream_land_messages(spark: SparkSession, root: str) -> DataFrame:
    """Landing table built by a restartable append-only file stream."""
    work = tables.new_work_dir(spark, "stream_land_messages")
    return land(spark, tables.table_path(root, tables.WEATHER_MESSAGES), work)


def dedup(spark: SparkSession, source: str, work: str, once: bool = True,
          max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream ``source`` into ``work/messages`` keeping one row per message id."""
    q = sinks.dedup_stream(sinks.message_stream(spark, source, max_files_per_trigger), f"{work}/messages",
                           f"{work}/_checkpoints/dedup", once)
    q.awaitTermination()
    return spark.read.schema(ENVELOPE).parquet(f"{work}/messages")


def stream_dedup_messages(spark: SparkSession, root: str) -> DataFrame:
    """Messages landed once per message id, copies dropped whenever they arrive."""
    work = tables.new_work_dir(spark, "stream_dedup_messages")
    return dedup(spark, tables.table_path(root, tables.WEATHER_MESSAGES), work)


def route_counts(spark: SparkSession, source: str, work: str, once: bool = True,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Running per-type message counts of the stream at ``source``."""
    for q in sinks.route_count_streams(sinks.message_stream(spark, source, max_files_per_trigger), f"{work}/counts",
                                       f"{work}/_checkpoints/counts", once):
        q.awaitTermination()
    return sinks.read_route_counts(spark, f"{work}/counts")


def stream_route_counts(spark: SparkSession, root: str) -> DataFrame:
    """Messages and distinct message ids per record type, kept by a stream."""
    work = tables.new_work_dir(spark, "stream_route_counts")
    return route_counts(spark, tables.table_path(root, tables.WEATHER_MESSAGES), work)


def decode_quarantine_handler(typed_path: str, quarantine_path: str):
    """foreachBatch handler: typed readings and unreadable payloads per batch.

    Both outputs read the batch's files: payloads kept in memory between them
    would take many times the space of the files.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        typed = typed_measurements(decode(batch, MEASUREMENT, readable_only=True))
        typed.write.mode("overwrite").parquet(sinks.per_batch_folder(typed_path, batch_id))
        m = route(batch, MEASUREMENT).select(
            *ENVELOPE.fieldNames(), F.inline(F.array(F.struct(payload_problem(F.col("data")).alias("reason")))))
        bad = m.where(F.col("reason").isNotNull()).withColumn("record_type", F.lit(MEASUREMENT))
        bad.write.mode("overwrite").parquet(sinks.per_batch_folder(quarantine_path, batch_id))
    return handle


def decode_with_quarantine(spark: SparkSession, source: str, work: str, once: bool = True,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream reading messages into typed rows and a quarantine table."""
    typed, bad = f"{work}/typed", f"{work}/quarantine"
    q = sinks.start_foreach(sinks.message_stream(spark, source, max_files_per_trigger),
                            decode_quarantine_handler(typed, bad), f"{work}/_checkpoints/decode", once)
    q.awaitTermination()
    return sinks.read_batches(spark, typed, TYPED_SCHEMA + ", batch_id string")


def stream_decode_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Typed reading rows decoded by a stream; unreadable payloads set aside."""
    work = tables.new_work_dir(spark, "stream_decode_quarantine")
    return decode_with_quarantine(spark, tables.table_path(root, tables.WEATHER_MESSAGES), work)


def station_upsert_handler(spark: SparkSession, table: str, quarantine: str, staging: str):
    """foreachBatch handler merging newest station versions into ``table``."""
    stage = sinks.batch_staging(spark, staging)

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = models.station_versions(route(batch, STATION)).persist()
        try:
            rows.where(F.col("id").isNull()).write.mode("overwrite").parquet(
                sinks.per_batch_folder(quarantine, batch_id))
            sinks.merge_newest(spark, table, rows.where(F.col("id").isNotNull()), ["id"],
                               stage(batch_id), load_time())
        finally:
            rows.unpersist()
    return handle


def upsert_stations(spark: SparkSession, source: str, stored_root: str, work: str, once: bool = True,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep a station table (started from the stored one) current from a stream."""
    table, checkpoint = f"{work}/station_dim", f"{work}/_checkpoints/stations"
    if not tables.path_exists(spark, checkpoint):
        copy_stations(spark, stored_root, table)
    q = sinks.start_foreach(sinks.message_stream(spark, source, max_files_per_trigger),
                            station_upsert_handler(spark, table, f"{work}/quarantine", f"{checkpoint}/staged"),
                            checkpoint, once)
    q.awaitTermination()
    return spark.read.parquet(table).select(*STATION_TABLE)


def stream_upsert_stations(spark: SparkSession, root: str) -> DataFrame:
    """Stored station dimension kept current from the landing stream."""
    work = tables.new_work_dir(spark, "stream_upsert_stations")
    return upsert_stations(spark, tables.table_path(root, tables.WEATHER_MESSAGES), root, work)


def fact_upsert_handler(spark: SparkSession, table: str, quarantine: str, staging: str):
    """foreachBatch handler merging newest daily readings into ``table``."""
    stage = sinks.batch_staging(spark, staging)

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = models.typed_readings(route(batch, MEASUREMENT)).persist()
        complete = F.col("station_id").isNotNull() & F.col("measurement_type_id").isNotNull() \
            & F.col("measurement_date").isNotNull()
        try:
            rows.where(~complete).write.mode("overwrite").parquet(sinks.per_batch_folder(quarantine, batch_id))
            sinks.merge_newest(spark, table, with_fact_partition(rows.where(complete)), models.FACT_KEYS,
                               stage(batch_id), load_time(), [FACT_PARTITION], FACT_STATE)
        finally:
            rows.unpersist()
    return handle


def upsert_measurements(spark: SparkSession, source: str, stored_root: str, work: str, once: bool = True,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep a daily fact (started from the stored one) current from a stream."""
    table, checkpoint = f"{work}/measurement", f"{work}/_checkpoints/facts"
    if not tables.path_exists(spark, checkpoint):
        copy_facts(spark, stored_root, table)
    q = sinks.start_foreach(sinks.message_stream(spark, source, max_files_per_trigger),
                            fact_upsert_handler(spark, table, f"{work}/quarantine", f"{checkpoint}/staged"),
                            checkpoint, once)
    q.awaitTermination()
    return spark.read.schema(FACT_STATE).parquet(table).select(*FACT_TABLE)


def stream_upsert_measurements(spark: SparkSession, root: str) -> DataFrame:
    """Stored daily fact kept current from the landing stream at day grain."""
    work = tables.new_work_dir(spark, "stream_upsert_measurements")
    return upsert_measurements(spark, tables.table_path(root, tables.WEATHER_MESSAGES), root, work)


def mart_handler(spark: SparkSession, work: str, staging: str):
    """foreachBatch handler: update the three models, then the touched mart months.

    The mart is partitioned by month like the fact.  A batch changes the mart
    in the months of its changed readings, and in every month holding a
    reading of a station or type whose dimension row changed; only those
    months are recomputed from the stored models and replaced.
    """
    st, ty, fa, mart = (f"{work}/{n}" for n in ("station_dim", "types", "measurement", "temperature"))
    staged = sinks.batch_staging(spark, staging)

    def handle(batch: DataFrame, batch_id: int) -> None:
        at = load_time()
        stage = staged(batch_id)
        n_st = sinks.merge_newest(spark, st, models.station_versions(batch), ["id"], f"{stage}/st", at, schema=STATION_STATE)
        types = decode(batch, DATATYPE).select("id", "name", "publish_time", "message_id")
        n_ty = sinks.merge_newest(spark, ty, types, ["id"], f"{stage}/ty", at, schema=TYPE_STATE)
        readings = with_fact_partition(models.typed_readings(batch))
        n_fa = sinks.merge_newest(spark, fa, readings, models.FACT_KEYS, f"{stage}/fa", at, [FACT_PARTITION], FACT_STATE)
        if n_st == 0 and n_ty == 0 and n_fa == 0:
            return
        fact = spark.read.schema(FACT_STATE).parquet(fa)
        months = []
        if n_fa:
            months.append(spark.read.parquet(f"{stage}/fa/changed").select(FACT_PARTITION))
        if n_st:
            ids = spark.read.parquet(f"{stage}/st/changed").select(F.col("id").alias("station_id"))
            months.append(fact.join(ids, "station_id", "left_semi").select(FACT_PARTITION))
        if n_ty:
            ids = spark.read.parquet(f"{stage}/ty/changed").select(F.col("id").alias("measurement_type_id"))
            months.append(fact.join(ids, "measurement_type_id", "left_semi").select(FACT_PARTITION))
        touched = months[0]
        for m in months[1:]:
            touched = touched.unionByName(m)
        touched = touched.distinct()
        tables.replace_table(touched, f"{stage}/touched")
        touched = spark.read.parquet(f"{stage}/touched")
        rows = fact.join(touched, fact[FACT_PARTITION].eqNullSafe(touched[FACT_PARTITION]), "left_semi")
        stations = spark.read.schema(STATION_STATE).parquet(st)
        type_dim = with_seeds(spark.read.schema(TYPE_STATE).parquet(ty).select("id", "name"),
                              models.seeds_frame(spark))
        mart_rows = with_fact_partition(models.temperature(rows.select(*FACT_TABLE), stations, type_dim, at))
        # A touched month always keeps rows: fact keys and station ids persist
        # and the type dimension only grows, so replacing the months present
        # in mart_rows covers every touched month.
        tables.staged_replace(mart_rows, mart, f"{stage}/mart", [FACT_PARTITION], dynamic=True,
                              cluster_by=["station_id", "measurement_type_id", "measurement_date"])
    return handle


MART_STATE = ("station_id string, station_name string, station_elevation_meters double, station_latitude double, "
              "station_longitude double, measurement_type_id string, measurement_type_name string, "
              "measurement_date date, measurement_celsius double, loaded_at timestamp_ntz, measurement_month date")


def temperature_mart(spark: SparkSession, source: str, work: str, once: bool = True,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Temperature mart kept current from a message stream."""
    checkpoint = f"{work}/_checkpoints/mart"
    if not tables.path_exists(spark, checkpoint):
        for name, schema, parts in (("station_dim", STATION_STATE, None), ("types", TYPE_STATE, None),
                                    ("measurement", FACT_STATE, [FACT_PARTITION]),
                                    ("temperature", MART_STATE, [FACT_PARTITION])):
            tables.replace_table(spark.createDataFrame([], schema), f"{work}/{name}", parts)
    q = sinks.start_foreach(sinks.message_stream(spark, source, max_files_per_trigger),
                            mart_handler(spark, work, f"{checkpoint}/staged"), checkpoint, once)
    q.awaitTermination()
    return spark.read.schema(MART_STATE).parquet(f"{work}/temperature").drop(FACT_PARTITION)


def stream_temperature_mart(spark: SparkSession, root: str) -> DataFrame:
    """Temperature mart maintained from the landing stream."""
    work = tables.new_work_dir(spark, "stream_temperature_mart")
    return temperature_mart(spark, tables.table_path(root, tables.WEATHER_MESSAGES), work)


# Reference SQL of the streams' final state (DuckDB, over the input table).
STREAM_DEDUP_MESSAGES_SQL = """SELECT DISTINCT subscription_name, message_id, publish_time, data, attributes
FROM weather_messages"""

STREAM_LAND_MESSAGES_SQL = f"""WITH {MESSAGES_CTE}
SELECT subscription_name, message_id, publish_time, data, attributes, record_type FROM msg"""

STREAM_DECODE_QUARANTINE_SQL = f"""WITH {DECODE_MEASUREMENTS_CTE}
SELECT t.* FROM typed t
WHERE t.message_id IN (SELECT message_id FROM payload WHERE record_type = 'measurement' AND _obj IS NOT NULL)"""
