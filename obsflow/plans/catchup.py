"""Fetching what the regular ingest never asks for: revised values and old years.

An ingest run only requests missing days of a short window.  ``reconcile_with_api``
compares the whole fact with what the API holds now; ``backfill_history`` loads
each station's history, year by year.  Both plan their requests as rows and
fetch them in one plan, however many stations there are.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from obsflow.functions.dates import lenient_day
from obsflow.operators import fetchlog, gaps
from obsflow.operators.analysis import not_null
from obsflow.operators.decode import STATION_FIELDS, decode
from obsflow.operators.keyed import latest_per_key, load_time
from obsflow.plans import backfill, models, sqlparts, warehouse
from obsflow.plans.fetching import landing_messages
from obsflow.plans.landing import messages
from obsflow.sources import tables
from obsflow.sources.api_records import TRIES, answer_pages
from obsflow.sources.messages import STATION


def data_requests(ranges: DataFrame) -> DataFrame:
    """One data request for each ``station_id`` and range ``first_day`` to ``last_day``.

    Ids are hashes of both, so the same plan always gives the same requests.
    """
    keep = ("station_id", "first_day", "last_day")
    asked = backfill.data_params(gaps.backfill_requests(ranges, backfill.DATASET, backfill.UNITS, keep=keep))
    return asked.select(
        F.shiftrightunsigned(F.xxhash64(*keep), 1).alias("request_id"), F.lit(0).cast("bigint").alias("run_id"),
        F.lit("data").alias("endpoint"), F.to_json("params").alias("params"), F.current_timestamp().alias("planned_at"), *keep)


def _stored(df: DataFrame, path: str) -> DataFrame:
    """The complete table at ``path``, written from ``df`` unless an earlier try did so."""
    tables.stored_once(df.sparkSession, path, lambda: df)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def reconcile(target: str, records: DataFrame, faults: DataFrame, work: str) -> DataFrame:
    """Compares the fact table at ``target`` with the API and merges what is missing or revised.

    Returns one row per reading that differed before the merge.  Readings that the
    API has withdrawn stay in the fact; stations whose request fails are left as
    they are.
    """
    spark = records.sparkSession
    facts = spark.read.parquet(target).where(not_null(*models.FACT_KEYS)).select(*models.FACT_KEYS, F.col("measurement").alias("stored_value"))
    ranges = facts.groupBy("station_id").agg(F.min("measurement_date").alias("first_day"), F.max("measurement_date").alias("last_day"))
    requests = _stored(data_requests(ranges), f"{work}/requests")
    log = _stored(answer_pages(requests, records, faults), f"{work}/log")
    answered = fetchlog.request_outcomes(requests, log).where("outcome = 'succeeded'").select("station_id")

    place = ["request_id", "page_offset", "position"]
    read = fetchlog.typed_fetched_measurements(fetchlog.fetched_records(requests, log)).drop("station_id")
    read = read.join(requests.select("request_id", "station_id", "first_day", "last_day"), "request_id").where(
        "measurement_type_id IS NOT NULL AND measurement_date BETWEEN first_day AND last_day")
    held = latest_per_key(read.select(*models.FACT_KEYS, *place, F.col("measurement").alias("api_value")), models.FACT_KEYS, place[1:])

    both = facts.join(answered, "station_id", "left_semi").withColumn("in_fact", F.lit(True)).join(held, models.FACT_KEYS, "full")
    status = F.when(F.col("in_fact").isNull(), "missing").when(F.col("request_id").isNull(), "withdrawn").when(
        ~F.col("stored_value").eqNullSafe(F.col("api_value")), "revised")
    found = _stored(both.select(*models.FACT_KEYS, status.alias("status"), "stored_value", "api_value", *place).where("status IS NOT NULL"), f"{work}/differences")

    changes = found.where("status != 'withdrawn'").select(
        *models.FACT_KEYS, F.col("api_value").alias("measurement"), F.current_timestamp().alias("publish_time"),
        F.format_string("%019d-%09d-%06d", *place).alias("message_id"), F.lit(load_time()).cast("timestamp_ntz").alias("loaded_at"))
    warehouse.merge_facts(spark, target, changes, work)
    return found.drop(*place)


def reconcile_with_api(spark: SparkSession, root: str) -> DataFrame:
    """Readings in which the daily fact and the API differ; the fact takes over new and revised ones."""
    work = tables.new_work_dir(spark, "reconcile_with_api")
    warehouse.merge_facts(spark, f"{work}/measurement", warehouse.fact_source(messages(spark, root), load_time()), work)
    return reconcile(f"{work}/measurement", *_api(spark, root), work)


def _api(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    return tables.read_table(spark, root, tables.API_RECORDS), tables.read_table(spark, root, tables.API_FAULTS)


def missing_history(msgs: DataFrame, facts: DataFrame, as_of: _dt.date) -> DataFrame:
    """Days without a reading since a station began, as an array per station and calendar year.

    A station begins on the ``mindate`` of its newest message; those without a
    valid one are left out.
    """
    rows = decode(msgs, STATION, [*STATION_FIELDS, ("mindate", "mindate", "text")]).where("id IS NOT NULL")
    newest = latest_per_key(rows.select("id", "mindate", "publish_time", "message_id"), ["id"])
    spans = newest.select(F.col("id").alias("station_id"), lenient_day(F.col("mindate")).alias("start")).where(F.col("start") <= F.lit(as_of))
    years = spans.select("*", F.explode(F.sequence(F.year("start"), F.lit(as_of.year))).alias("year"))
    first = F.greatest("start", F.make_date("year", F.lit(1), F.lit(1)))
    last = F.least(F.lit(as_of), F.make_date("year", F.lit(12), F.lit(31)))
    return _without(years.select("station_id", "year", F.sequence(first, last).alias("days")), facts)


def _without(missing: DataFrame, readings: DataFrame) -> DataFrame:
    """``missing`` with the dates of ``readings`` taken out of ``days``; at most 366 in a row."""
    seen = readings.where("station_id IS NOT NULL AND measurement_date IS NOT NULL").groupBy(
        "station_id", F.year("measurement_date").alias("year")).agg(F.collect_set("measurement_date").alias("seen"))
    left = F.when(F.col("seen").isNull(), F.col("days")).otherwise(F.array_except("days", "seen"))
    return missing.join(seen, ["station_id", "year"], "left").select("station_id", "year", left.alias("days"))


def load_history(msgs: DataFrame, target: str, records: DataFrame, faults: DataFrame, work: str, as_of: _dt.date, batches: int = 4) -> DataFrame:
    """Fetches the missing days of all stations' histories into the fact table at ``target``.

    Requests go out in ``batches``.  The plan, each batch's fetch log and its
    landed messages are stored one after the other, so a run started again with
    the same ``work`` folder fetches only the batches that are not complete.
    """
    spark = msgs.sparkSession
    missing = _stored(missing_history(msgs, spark.read.parquet(target), as_of), f"{work}/missing")
    gaps_ = missing.where("size(days) > 0")
    requests = _stored(data_requests(gaps_.select("station_id", F.array_min("days").alias("first_day"), F.array_max("days").alias("last_day"))), f"{work}/requests")

    def share(station: str) -> Column:
        return F.pmod(F.xxhash64(station), F.lit(batches))

    for batch in range(batches):
        # A batch holds whole stations, so each record is dealt out in one batch only.
        part = requests.where(share("station_id") == batch)
        held = records.where((F.col("endpoint") == "data") & (share("subject") == batch))
        log = _stored(answer_pages(part, held, faults), f"{work}/log/batch={batch}")
        _stored(landing_messages(part, log), f"{work}/landing/batch={batch}")
    landed = spark.read.parquet(f"{work}/landing").drop("batch")
    log = spark.read.parquet(f"{work}/log").drop("batch")
    readings = _stored(warehouse.fact_source(landed, load_time()), f"{work}/readings")
    warehouse.merge_facts(spark, target, readings.where(not_null(*models.FACT_KEYS)), work)

    outcomes = fetchlog.request_outcomes(requests, log).groupBy("station_id").agg(
        F.count(F.lit(1)).alias("requests"), F.count_if(F.col("outcome") != "succeeded").alias("failed_requests"), F.sum("records").alias("landed"))
    days = F.sum(F.size("days")).cast("bigint")
    before = missing.groupBy("station_id").agg(days.alias("missing_before"))
    after = _without(missing, readings).groupBy("station_id").agg(days.alias("missing_after"))
    counts = [F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("requests", "failed_requests", "landed")]
    return before.join(after, "station_id").join(outcomes, "station_id", "left").select("station_id", *counts, "missing_before", "missing_after")


def backfill_history(spark: SparkSession, root: str, as_of: _dt.date = backfill.AS_OF) -> DataFrame:
    """Loads the whole history of every station; requests, records and missing days of each."""
    work = tables.new_work_dir(spark, "backfill_history")
    warehouse.copy_facts(spark, root, f"{work}/measurement")
    return load_history(messages(spark, root), f"{work}/measurement", *_api(spark, root), work, as_of)


# What the API answers to requests ``asked`` (station_id, part, lo, hi): typed records, and requests that fail.
_ANSWERS_CTE = f"""held AS (
  SELECT a.station_id, a.part, lo, hi, record_id, {sqlparts.text_field('record', 'station')} AS named, {sqlparts.text_field('record', 'datatype')} AS kind,
         {sqlparts.text_field('record', 'date')} AS date, {sqlparts.number_field('record', 'value')} AS api_value
  FROM asked a JOIN api_records r ON r.endpoint = 'data' AND r.subject = a.station_id AND r.record_date BETWEEN lo AND hi
),
sizes AS (SELECT station_id, part, count(*) AS n FROM held GROUP BY ALL),
failed AS (
  SELECT DISTINCT a.station_id, a.part FROM asked a LEFT JOIN sizes s ON s.station_id = a.station_id AND s.part = a.part
  JOIN api_faults f ON f.endpoint = 'data' AND f.subject = a.station_id AND f.failing_tries >= {TRIES} AND f.page_offset <= greatest(coalesce(n, 0), 1)
),
answers AS (SELECT *, {sqlparts.lenient_day('date')} AS day_ FROM held h WHERE NOT EXISTS (FROM failed f WHERE f.station_id = h.station_id AND f.part = h.part))"""

RECONCILE_WITH_API_SQL = f"""WITH {sqlparts.DECODE_MEASUREMENTS_CTE},
facts AS (FROM measurement_day WHERE station_id IS NOT NULL AND measurement_type_id IS NOT NULL AND measurement_date IS NOT NULL),
asked AS (SELECT station_id, 0 AS part, min(measurement_date) AS lo, max(measurement_date) AS hi FROM facts GROUP BY station_id),
{_ANSWERS_CTE},
api AS (
  SELECT station_id, kind, day_, api_value FROM answers WHERE kind IS NOT NULL AND day_ BETWEEN lo AND hi
  QUALIFY row_number() OVER (PARTITION BY station_id, kind, day_ ORDER BY record_id DESC) = 1
),
stored AS (FROM facts WHERE station_id NOT IN (SELECT station_id FROM failed))
SELECT coalesce(s.station_id, a.station_id) AS station_id, coalesce(measurement_type_id, kind) AS measurement_type_id,
       coalesce(measurement_date, day_) AS measurement_date,
       CASE WHEN s.station_id IS NULL THEN 'missing' WHEN a.station_id IS NULL THEN 'withdrawn' ELSE 'revised' END AS status,
       measurement AS stored_value, api_value
FROM stored s FULL JOIN api a ON s.station_id = a.station_id AND measurement_type_id = kind AND measurement_date = day_
WHERE s.station_id IS NULL OR a.station_id IS NULL OR measurement IS DISTINCT FROM api_value"""

BACKFILL_HISTORY_SQL = f"""WITH {sqlparts.MESSAGES_CTE},
newest AS (
  SELECT {sqlparts.text_field('_obj', 'id')} AS station_id, {sqlparts.text_field('_obj', 'mindate')} AS mindate
  FROM payload WHERE record_type = 'station'
  QUALIFY row_number() OVER (PARTITION BY {sqlparts.text_field('_obj', 'id')} ORDER BY publish_time DESC, message_id DESC) = 1
),
spans AS (SELECT station_id, {sqlparts.lenient_day('mindate')} AS start FROM newest WHERE station_id IS NOT NULL),
days AS (
  SELECT station_id, CAST(unnest(generate_series(start, DATE '{backfill.AS_OF}', INTERVAL 1 DAY)) AS DATE) AS day_
  FROM spans WHERE start <= DATE '{backfill.AS_OF}'
),
gone AS (SELECT * FROM days d WHERE NOT EXISTS (FROM stored_measurements m WHERE m.station_id = d.station_id AND m.measurement_date = d.day_)),
asked AS (SELECT station_id, year(day_) AS part, min(day_) AS lo, max(day_) AS hi FROM gone GROUP BY ALL),
{_ANSWERS_CTE}
SELECT station_id, (SELECT count(*) FROM asked a WHERE a.station_id = s.station_id) AS requests,
       (SELECT count(*) FROM failed f WHERE f.station_id = s.station_id) AS failed_requests,
       (SELECT count(*) FROM answers a WHERE a.station_id = s.station_id) AS landed,
       (SELECT count(*) FROM gone g WHERE g.station_id = s.station_id) AS missing_before,
       (SELECT count(*) FROM gone g WHERE g.station_id = s.station_id
        AND NOT EXISTS (FROM answers a WHERE a.named = g.station_id AND a.day_ = g.day_)) AS missing_after
FROM spans s WHERE start <= DATE '{backfill.AS_OF}'"""
