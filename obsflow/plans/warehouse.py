"""Storing the models: merges, full rebuilds, refresh runs and key tests.

A job that stores tables works in a fresh folder below the session's
checkpoint root.  Merges write a staged copy and then replace the target
(for the daily fact only the touched date partitions).  All tables of one
refresh are stamped with a single load time.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from obsflow.operators import quality
from obsflow.operators.keyed import latest_per_key, load_time, stamp, upsert, without_repeats
from obsflow.plans import models
from obsflow.plans.landing import messages
from obsflow.plans.sqlparts import DECODE_MEASUREMENTS_CTE, MODELS_CTE
from obsflow.sources import tables

STATION_TABLE = ["id", "name", "elevation", "latitude", "longitude", "publish_time", "message_id", "loaded_at"]
FACT_TABLE = ["station_id", "measurement_type_id", "measurement_date", "measurement",
              "publish_time", "message_id", "loaded_at"]
# The stored fact is partitioned by month: recent months change often, while
# decades of history are rewritten only when a reading in them changes.
FACT_PARTITION = "measurement_month"


def with_fact_partition(df: DataFrame) -> DataFrame:
    """Add the month partition column derived from ``measurement_date``."""
    return df.withColumn(FACT_PARTITION, F.trunc("measurement_date", "month"))


def _not_null_keys(keys: list[str]) -> Column:
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return cond


def merge_stations(spark: SparkSession, target: str, source: DataFrame, work: str) -> DataFrame:
    """Merge newest station versions into the station table at ``target``.

    Matches on ``id`` are replaced, new ids inserted, other rows kept; NULL
    ids never match.  The merged table replaces the target via staging.  An
    absent target is created from the source.
    """
    if not tables.path_exists(spark, target):
        tables.replace_table(without_repeats(source.select(*STATION_TABLE), ["id"]), target)
        return spark.read.parquet(target).select(*STATION_TABLE)
    current = spark.read.parquet(target).select(*STATION_TABLE)
    tables.replace_table(source.select(*STATION_TABLE), f"{work}/_source_stations")
    source = spark.read.parquet(f"{work}/_source_stations")
    merged = upsert(current, source, ["id"])
    tables.staged_replace(merged, target, f"{work}/_staging_stations")
    return spark.read.parquet(target).select(*STATION_TABLE)


def read_facts(spark: SparkSession, target: str) -> DataFrame:
    """A stored fact table with its partition column."""
    return spark.read.parquet(target).select(*FACT_TABLE, FACT_PARTITION)


def merge_facts(spark: SparkSession, target: str, source: DataFrame, work: str) -> DataFrame:
    """Merge daily readings into the fact at ``target`` (partitioned by month).

    Only the months present in ``source`` are rewritten: their stored rows
    whose key the source does not replace, plus the source rows.  Rows with a
    NULL key part never match, so they are kept or added.  An absent target is
    created from the source.
    """
    if not tables.path_exists(spark, target):
        first = with_fact_partition(without_repeats(source.select(*FACT_TABLE), models.FACT_KEYS))
        tables.write_spread(first, target, FACT_PARTITION, models.FACT_KEYS)
        # A table without rows has no file that could name its columns.
        return spark.read.schema(first.schema).parquet(target).select(*FACT_TABLE)
    current = read_facts(spark, target)
    # The source is stored once: both the touched months and the merge read it.
    tables.replace_table(with_fact_partition(source.select(*FACT_TABLE)), f"{work}/_source_facts")
    source = spark.read.parquet(f"{work}/_source_facts").select(*FACT_TABLE, FACT_PARTITION)
    in_touched = tables.rows_in_partitions(current, source, [FACT_PARTITION])
    merged = upsert(in_touched, source, models.FACT_KEYS)
    tables.staged_replace(merged, target, f"{work}/_staging_facts", [FACT_PARTITION], dynamic=True,
                          cluster_by=models.FACT_KEYS)
    return spark.read.parquet(target).select(*FACT_TABLE)


def copy_stations(spark: SparkSession, root: str, target: str) -> None:
    """Start a station table at ``target`` from the stored one."""
    tables.replace_table(tables.read_table(spark, root, tables.STORED_STATIONS).select(*STATION_TABLE), target)


def copy_facts(spark: SparkSession, root: str, target: str) -> None:
    """Start a fact table at ``target``, partitioned by month, from the stored one."""
    stored = tables.read_table(spark, root, tables.STORED_MEASUREMENTS).select(*FACT_TABLE)
    tables.replace_table(with_fact_partition(stored), target, [FACT_PARTITION], models.FACT_KEYS)


def station_source(msgs: DataFrame, at: _dt.datetime) -> DataFrame:
    """Newest station versions from messages, stamped for a merge."""
    return stamp(models.latest_stations(msgs), at).select(*STATION_TABLE)


def fact_source(msgs: DataFrame, at: _dt.datetime) -> DataFrame:
    """Newest day-grain readings from messages, stamped for a merge."""
    return stamp(models.latest_readings(msgs, "day"), at).select(*FACT_TABLE)


def null_key_report(df: DataFrame, keys: list[str]) -> DataFrame:
    """Count of rows with a NULL part in ``keys`` (reported with merges)."""
    return df.agg(F.count(F.when(~_not_null_keys(keys), True)).alias("null_key_rows"))


def upsert_stations(spark: SparkSession, root: str) -> DataFrame:
    """Merge the landing table's newest station versions into the stored dimension."""
    work = tables.new_work_dir(spark, "upsert_stations")
    target = f"{work}/station_dim"
    copy_stations(spark, root, target)
    source = station_source(messages(spark, root), load_time())
    merged = merge_stations(spark, target, source, work)
    tables.replace_table(null_key_report(merged, ["id"]), f"{work}/null_keys")
    return merged


def upsert_measurements(spark: SparkSession, root: str) -> DataFrame:
    """Merge the landing table's day-grain readings into the stored fact."""
    work = tables.new_work_dir(spark, "upsert_measurements")
    target = f"{work}/measurement"
    copy_facts(spark, root, target)
    source = fact_source(messages(spark, root), load_time())
    merged = merge_facts(spark, target, source, work)
    tables.replace_table(null_key_report(merged, models.FACT_KEYS), f"{work}/null_keys")
    return merged


def warehouse_checks(stations: DataFrame, types: DataFrame, fact: DataFrame, temperature: DataFrame) -> DataFrame:
    """The eight declared key tests of the four warehouse tables."""
    return quality.check_report([
        ("station_dim", stations, F.col("id")),
        ("measurement_type_dim", types, F.col("id")),
        ("measurement", fact, quality.fact_key(fact)),
        ("temperature", temperature, quality.fact_key(temperature)),
    ])


def refresh(spark: SparkSession, root: str, work: str, at: _dt.datetime | None = None,
            full: bool = False) -> DataFrame:
    """One warehouse refresh from the landing table below ``root``.

    Incremental (default): stations and daily readings are merged into the
    stored tables; ``full=True`` rebuilds them from the landing table alone.
    Either way the type dimension and the temperature mart are rewritten in
    full, the mart only after the three tables it joins are stored, and the
    key-test report is returned.
    """
    at = at or load_time()
    msgs = messages(spark, root)
    st_path, fact_path = f"{work}/station_dim", f"{work}/measurement"
    types_path, temp_path = f"{work}/measurement_type_dim", f"{work}/temperature"
    if full:
        tables.replace_table(station_source(msgs, at), st_path)
        tables.replace_table(with_fact_partition(fact_source(msgs, at)), fact_path, [FACT_PARTITION],
                             models.FACT_KEYS)
    else:
        copy_stations(spark, root, st_path)
        copy_facts(spark, root, fact_path)
        merge_stations(spark, st_path, station_source(msgs, at), work)
        merge_facts(spark, fact_path, fact_source(msgs, at), work)
    tables.replace_table(models.measurement_type_dim(msgs, at), types_path)
    stations = spark.read.parquet(st_path)
    fact = spark.read.parquet(fact_path).select(*FACT_TABLE)
    types = spark.read.parquet(types_path)
    tables.replace_table(models.temperature(fact, stations, types, at), temp_path)
    report = warehouse_checks(stations, types, fact, spark.read.parquet(temp_path))
    tables.replace_table(report, f"{work}/key_tests")
    return spark.read.parquet(f"{work}/key_tests")


def refresh_warehouse(spark: SparkSession, root: str) -> DataFrame:
    """Merge stations and readings, rebuild types and mart, report key tests."""
    return refresh(spark, root, tables.new_work_dir(spark, "refresh_warehouse"))


def rebuild_warehouse(spark: SparkSession, root: str) -> DataFrame:
    """Rebuild all four tables from the landing table alone, report key tests."""
    return refresh(spark, root, tables.new_work_dir(spark, "rebuild_warehouse"), full=True)


def utc_wall_time(instant: Column) -> Column:
    """An instant as a local timestamp in UTC, whatever the session time zone."""
    return F.to_utc_timestamp(instant, F.current_timezone()).cast("timestamp_ntz")


def replay_series_merge(spark: SparkSession, root: str) -> DataFrame:
    """The fact after replaying every ingest run's series-grain merge in order.

    Run k sees the reading messages published at or before its start and
    merges the newest reading of every station-type series on (station,
    type, date).  Instead of one table rewrite per run the result is derived
    in one plan with the same outcome:

    * each message falls in the first run that sees it (its *bucket*): runs
      are numbered by start, each run's interval (previous start, start] is
      exploded into the calendar days it spans, and messages join it on their
      publish day plus the interval bounds, a range join that costs one or two
      candidate rows per message;
    * the newest message of a series and bucket is found map-side; every
      non-empty bucket's winner is newer than all earlier messages of its
      series, so it is the series' merged row from its bucket's run up to the
      run before the series' next non-empty bucket;
    * a key without NULL parts keeps the row of the last run that merged it;
      a row with a NULL key part never matches, so it is added once per run.

    ``loaded_at`` is the start of the run that wrote the row (UTC).
    """
    order = Window.orderBy("started_at")
    runs = tables.read_table(spark, root, tables.INGEST_RUNS).select("started_at").distinct()
    ranked = runs.select("started_at", F.row_number().over(order).alias("k"),
                         F.lag("started_at").over(order).alias("prev"))
    bounds = ranked.agg(F.min("started_at").alias("first"), F.max("started_at").alias("last"),
                        F.max("k").alias("n"))
    first, last, n_runs = (bounds.select(c).scalar() for c in ("first", "last", "n"))
    run_days = ranked.where(F.col("prev").isNotNull()).select(
        "k", "prev", "started_at",
        F.explode(F.sequence(F.to_date("prev"), F.to_date("started_at"))).alias("day"))
    typed = models.typed_readings(messages(spark, root)).select(
        *models.SERIES_KEYS, "measurement_date", "measurement", "publish_time", "message_id")
    early = typed.where(F.col("publish_time") <= first).withColumn("bucket", F.lit(1))
    later = typed.where((F.col("publish_time") > first) & (F.col("publish_time") <= last)).join(
        run_days,
        (F.to_date(typed["publish_time"]) == run_days["day"])
        & (typed["publish_time"] > run_days["prev"]) & (typed["publish_time"] <= run_days["started_at"]),
    ).select(*typed.columns, F.col("k").alias("bucket"))
    winners = latest_per_key(early.unionByName(later), models.SERIES_KEYS + ["bucket"])
    series = Window.partitionBy(*models.SERIES_KEYS).orderBy("bucket")
    spans = winners.withColumn("last_run", F.coalesce(F.lead("bucket").over(series) - 1, n_runs))
    run_at = ranked.select(F.col("k").alias("_k"), utc_wall_time(F.col("started_at")).alias("loaded_at"))
    keyed = spans.where(_not_null_keys(models.FACT_KEYS))
    final_keyed = latest_per_key(
        keyed.select(*models.FACT_KEYS, "last_run", "measurement"), models.FACT_KEYS, ["last_run"]
    ).join(run_at, F.col("last_run") == F.col("_k")).select(*models.FACT_KEYS, "measurement", "loaded_at")
    null_rows = spans.where(~_not_null_keys(models.FACT_KEYS)).select(
        *models.FACT_KEYS, "measurement", F.explode(F.sequence(F.col("bucket"), F.col("last_run"))).alias("run")
    ).join(run_at, F.col("run") == F.col("_k")).select(*models.FACT_KEYS, "measurement", "loaded_at")
    return final_keyed.unionByName(null_rows)


def replay_series_merge_stepwise(spark: SparkSession, root: str, work: str) -> DataFrame:
    """The same replay done literally: one stored merge per run, in run order.

    Slow (one table rewrite per run); used to check :func:`replay_series_merge`.
    """
    runs = sorted(r[0] for r in tables.read_table(spark, root, tables.INGEST_RUNS).select("started_at").collect())
    typed = models.typed_readings(messages(spark, root))
    target = f"{work}/replay_fact"
    empty = spark.createDataFrame([], "station_id string, measurement_type_id string, measurement_date date, "
                                      "measurement double, loaded_at timestamp_ntz")
    tables.replace_table(empty, target)
    for i, t in enumerate(runs):
        visible = typed.where(F.col("publish_time") <= F.lit(t))
        latest = latest_per_key(visible, models.SERIES_KEYS).select(
            *models.FACT_KEYS, "measurement", utc_wall_time(F.lit(t)).alias("loaded_at"))
        current = spark.read.parquet(target)
        tables.staged_replace(upsert(current, latest, models.FACT_KEYS), target, f"{work}/_stage_{i}")
    return spark.read.parquet(target)


REPLAY_SERIES_MERGE_SQL = f"""WITH {DECODE_MEASUREMENTS_CTE},
visible AS (
  SELECT r.started_at AS run_at, t.station_id, t.measurement_type_id, t.measurement_date, t.measurement
  FROM ingest_runs r JOIN typed t ON t.publish_time <= r.started_at
  QUALIFY row_number() OVER (PARTITION BY r.started_at, t.station_id, t.measurement_type_id
                             ORDER BY t.publish_time DESC, t.message_id DESC) = 1
),
keyed AS (
  SELECT * FROM visible
  WHERE station_id IS NOT NULL AND measurement_type_id IS NOT NULL AND measurement_date IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY station_id, measurement_type_id, measurement_date ORDER BY run_at DESC) = 1
),
unkeyed AS (
  SELECT * FROM visible
  WHERE station_id IS NULL OR measurement_type_id IS NULL OR measurement_date IS NULL
)
SELECT station_id, measurement_type_id, measurement_date, measurement,
       CAST(run_at AT TIME ZONE 'UTC' AS TIMESTAMP) AS loaded_at
FROM (SELECT * FROM keyed UNION ALL SELECT * FROM unkeyed)"""


# Reference SQL of the merges, without the load time (which differs by run).
UPSERT_MEASUREMENTS_SQL = f"""WITH {DECODE_MEASUREMENTS_CTE}
SELECT s.station_id, s.measurement_type_id, s.measurement_date, s.measurement, s.publish_time, s.message_id
FROM stored_measurements s
WHERE NOT EXISTS (SELECT 1 FROM measurement_day m
                  WHERE m.station_id = s.station_id AND m.measurement_type_id = s.measurement_type_id
                    AND m.measurement_date = s.measurement_date)
UNION ALL
SELECT station_id, measurement_type_id, measurement_date, measurement, publish_time, message_id
FROM measurement_day"""

UPSERT_STATIONS_SQL = f"""WITH {MODELS_CTE}
SELECT s.id, s.name, s.elevation, s.latitude, s.longitude, s.publish_time, s.message_id
FROM stored_stations s
WHERE NOT EXISTS (SELECT 1 FROM station_dim d WHERE d.id = s.id)
UNION ALL
SELECT id, name, elevation, latitude, longitude, publish_time, message_id FROM station_dim"""


def _key_report_sql(stations: str, fact: str) -> str:
    """Key tests of the four tables built from the given station and fact CTEs."""
    return f"""WITH {MODELS_CTE},
st AS ({stations}),
fa AS ({fact}),
ty AS (SELECT id, name FROM measurement_type_dim),
te AS (
  SELECT sd.id AS station_id, mtd.id AS measurement_type_id, m.measurement_date
  FROM fa m JOIN st sd ON m.station_id = sd.id JOIN ty mtd ON m.measurement_type_id = mtd.id
  WHERE mtd.id IN ('TMIN', 'TMAX')
),
keys AS (
  SELECT 'station_dim' AS t, id AS k FROM st
  UNION ALL SELECT 'measurement_type_dim', id FROM ty
  UNION ALL SELECT 'measurement', station_id || measurement_type_id || strftime(measurement_date, '%Y-%m-%d') FROM fa
  UNION ALL SELECT 'temperature', station_id || measurement_type_id || strftime(measurement_date, '%Y-%m-%d') FROM te
),
counts AS (SELECT t, k, count(*) AS n FROM keys GROUP BY t, k),
summary AS (
  SELECT t, count(*) FILTER (WHERE k IS NOT NULL AND n > 1) AS uniq,
         coalesce(sum(n) FILTER (WHERE k IS NULL), 0) AS nn
  FROM counts GROUP BY t
),
names AS (SELECT * FROM (VALUES ('station_dim'), ('measurement_type_dim'), ('measurement'), ('temperature')) v(t)),
report AS (SELECT names.t, coalesce(uniq, 0) AS uniq, coalesce(nn, 0) AS nn FROM names LEFT JOIN summary USING (t))
SELECT t AS table_name, 'unique' AS check_name, uniq AS failures, uniq = 0 AS passed FROM report
UNION ALL
SELECT t, 'not_null', nn, nn = 0 FROM report"""


REBUILD_WAREHOUSE_SQL = _key_report_sql(
    "SELECT id, name, elevation, latitude, longitude FROM station_dim",
    "SELECT station_id, measurement_type_id, measurement_date, measurement FROM measurement_day",
)

REFRESH_WAREHOUSE_SQL = _key_report_sql(
    """SELECT s.id, s.name, s.elevation, s.latitude, s.longitude FROM stored_stations s
       WHERE NOT EXISTS (SELECT 1 FROM station_dim d WHERE d.id = s.id)
       UNION ALL SELECT id, name, elevation, latitude, longitude FROM station_dim""",
    """SELECT s.station_id, s.measurement_type_id, s.measurement_date, s.measurement FROM stored_measurements s
       WHERE NOT EXISTS (SELECT 1 FROM measurement_day m
                         WHERE m.station_id = s.station_id AND m.measurement_type_id = s.measurement_type_id
                           AND m.measurement_date = s.measurement_date)
       UNION ALL SELECT station_id, measurement_type_id, measurement_date, measurement FROM measurement_day""",
)
