"""Jobs over the API fetch log: paging plans, outcomes, records and ingest runs.

``ingest_run`` and ``land_fetched_pages`` replay the recorded API answers of
planned requests: the fetch log is stored first (so a recomputed stage never
asks the API, or the log, for different answers), records are derived from
the stored log, and one landing message per record is appended to a landing
table.  Message ids are built from run, request, page and position, zero
padded so that they sort in fetch order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from obsflow.functions.json import field, number_value, text_value
from obsflow.operators import fetchlog
from obsflow.plans.sqlparts import lenient_day, number_field, text_field
from obsflow.sources import tables
from obsflow.sources.api import fetch_pages
from obsflow.sources.api_records import answer, with_answers
from obsflow.sources.messages import encode_variant_messages, land_messages

# Subscription name written on messages landed by a replayed ingest run.
REPLAY_SUBSCRIPTION = "ingest-replay"


def requests_of(spark: SparkSession, root: str) -> DataFrame:
    return tables.read_table(spark, root, tables.FETCH_REQUESTS)


def pages_of(spark: SparkSession, root: str) -> DataFrame:
    return tables.read_table(spark, root, tables.API_PAGES)


def paged_fetch_plan(spark: SparkSession, root: str) -> DataFrame:
    """Record count and needed page offsets of each request with a first page."""
    return fetchlog.paged_fetch_plan(pages_of(spark, root))


_ATTEMPTS_SQL = """attempts AS (
  SELECT *, CASE WHEN status_code = 200 AND error IS NULL AND json_valid(body)
                 THEN json_type(body) = 'OBJECT' ELSE false END AS ok
  FROM api_pages
),
used AS (
  SELECT request_id, page_offset, attempt, body,
         coalesce(CASE WHEN json_type(body, '$.results') = 'ARRAY' THEN json_array_length(body, '$.results') END, 0) AS results
  FROM attempts WHERE ok
  QUALIFY row_number() OVER (PARTITION BY request_id, page_offset ORDER BY attempt) = 1
),
counts AS (
  SELECT request_id, coalesce(TRY_CAST(json_extract(body, '$.metadata.resultset.count') AS BIGINT), 0) AS record_count
  FROM used WHERE page_offset = 1
),
needed AS (
  SELECT request_id, CAST(o AS INTEGER) AS page_offset
  FROM counts, unnest(generate_series(1, greatest(record_count, 1), 1000)) t(o)
),
status AS (
  SELECT n.request_id, count(*) AS pages_needed, count(u.attempt) AS pages_ok,
         coalesce(sum(u.results), 0) AS records, count(*) = count(u.attempt) AS succeeded
  FROM needed n LEFT JOIN used u ON u.request_id = n.request_id AND u.page_offset = n.page_offset
  GROUP BY n.request_id
),
per_request AS (
  SELECT request_id, count(*) AS attempts, count(*) FILTER (WHERE ok) AS ok_attempts,
         count(*) FILTER (WHERE NOT ok) AS failed_attempts,
         min(started_at) AS first_start, max(ended_at) AS last_end
  FROM attempts GROUP BY request_id
),
outcomes AS (
  SELECT r.request_id, r.run_id, r.endpoint,
         CASE WHEN coalesce(p.attempts, 0) = 0 THEN 'not_sent'
              WHEN coalesce(s.succeeded, false) THEN 'succeeded' ELSE 'failed' END AS outcome,
         coalesce(s.pages_needed, 0) AS pages_needed, coalesce(s.pages_ok, 0) AS pages_ok,
         coalesce(p.attempts, 0) AS attempts,
         CASE WHEN coalesce(s.succeeded, false) AND coalesce(p.attempts, 0) > 0 THEN s.records ELSE 0 END AS records,
         coalesce(p.ok_attempts, 0) AS ok_attempts, coalesce(p.failed_attempts, 0) AS failed_attempts,
         p.first_start, p.last_end
  FROM fetch_requests r LEFT JOIN per_request p USING (request_id) LEFT JOIN status s USING (request_id)
)"""

PAGED_FETCH_PLAN_SQL = f"""WITH {_ATTEMPTS_SQL}
SELECT c.request_id, c.record_count,
       list(n.page_offset ORDER BY n.page_offset) AS offsets
FROM counts c JOIN needed n USING (request_id) GROUP BY c.request_id, c.record_count"""


def request_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """Outcome of every planned request, with page, attempt and record counts."""
    out = fetchlog.request_outcomes(requests_of(spark, root), pages_of(spark, root))
    return out.select("request_id", "endpoint", "outcome", "pages_needed", "pages_ok", "attempts", "records")


REQUEST_OUTCOMES_SQL = f"""WITH {_ATTEMPTS_SQL}
SELECT request_id, endpoint, outcome, pages_needed, pages_ok, attempts, records FROM outcomes"""


def fetch_summary(spark: SparkSession, root: str) -> DataFrame:
    """Calls, failures, records and seconds per ingest run and endpoint."""
    out = fetchlog.request_outcomes(requests_of(spark, root), pages_of(spark, root))
    return fetchlog.fetch_summary(out, ["run_id", "endpoint"]).select(
        "run_id", "endpoint", "requests", "failed_requests", "attempts", "failed_attempts", "records", "seconds"
    )


FETCH_SUMMARY_SQL = f"""WITH {_ATTEMPTS_SQL}
SELECT run_id, endpoint, count(*) AS requests, count(*) FILTER (WHERE outcome <> 'succeeded') AS failed_requests,
       sum(attempts) AS attempts, sum(failed_attempts) AS failed_attempts, sum(records) AS records,
       coalesce(CAST(floor(epoch_us(max(last_end)) / 1000000.0 - epoch_us(min(first_start)) / 1000000.0) AS BIGINT), 0) AS seconds
FROM outcomes GROUP BY run_id, endpoint"""


def error_breakdown(spark: SparkSession, root: str) -> DataFrame:
    """Page attempts by endpoint, HTTP status and attempt number."""
    return fetchlog.error_breakdown(requests_of(spark, root), pages_of(spark, root))


ERROR_BREAKDOWN_SQL = """SELECT r.endpoint, p.status_code, p.attempt, count(*) AS attempts,
       count(DISTINCT p.request_id) AS requests, count(p.error) AS with_error
FROM api_pages p LEFT JOIN fetch_requests r USING (request_id)
GROUP BY r.endpoint, p.status_code, p.attempt"""


def fetched_measurements(spark: SparkSession, root: str) -> DataFrame:
    """Typed daily readings returned by succeeded data requests."""
    records = fetchlog.fetched_records(requests_of(spark, root), pages_of(spark, root), ["data"])
    return fetchlog.typed_fetched_measurements(records)


FETCHED_MEASUREMENTS_SQL = f"""WITH {_ATTEMPTS_SQL},
pages AS (
  SELECT u.request_id, u.page_offset, u.body
  FROM used u
  JOIN needed n ON n.request_id = u.request_id AND n.page_offset = u.page_offset
  JOIN outcomes o ON o.request_id = u.request_id
  WHERE o.outcome = 'succeeded' AND o.endpoint = 'data'
),
recs AS (
  SELECT request_id, page_offset, i + 1 AS position, json_extract(body, '$.results[' || i || ']') AS rec
  FROM pages, range(CAST(coalesce(json_array_length(body, '$.results'), 0) AS BIGINT)) t(i)
),
fields AS (
  SELECT request_id, page_offset, position,
         {text_field('rec', 'station')} AS station_id,
         {text_field('rec', 'datatype')} AS measurement_type_id,
         {text_field('rec', 'date')} AS date_text,
         {number_field('rec', 'value')} AS measurement
  FROM recs
)
SELECT request_id, page_offset, CAST(position AS INTEGER) AS position, station_id, measurement_type_id,
       {lenient_day('date_text')} AS measurement_date, measurement
FROM fields"""


def store_fetch_log(spark: SparkSession, root: str, work: str) -> tuple[DataFrame, DataFrame]:
    """Copy the planned requests and their page attempts into ``work``.

    Everything downstream reads the stored copies, so the log is fixed before
    records or counters are derived from it.
    """
    tables.replace_table(requests_of(spark, root), f"{work}/fetch_requests")
    tables.replace_table(pages_of(spark, root).repartition("request_id"), f"{work}/api_pages")
    return spark.read.parquet(f"{work}/fetch_requests"), spark.read.parquet(f"{work}/api_pages")


def fetch_pages_live(spark: SparkSession, root: str) -> DataFrame:
    """Pages the API for every planned request and returns the records of those that succeeded.

    The API is the one that ``api_records`` and ``api_faults`` stand for; the
    calls, their waits and retries are real.  The log is stored with its failed
    tries, and a request with a page that fails each time gives no rows.
    """
    work = tables.new_work_dir(spark, "fetch_pages_live")
    requests = requests_of(spark, root)
    known = with_answers(requests, tables.read_table(spark, root, tables.API_RECORDS), tables.read_table(spark, root, tables.API_FAULTS))
    log = fetch_pages(spark, known, answer, work)
    record = F.col("record")
    return fetchlog.fetched_records(requests, log).select(
        "request_id", "page_offset", "position", F.col("attempt").alias("attempts"), F.to_json(record).alias("record"),
        *[text_value(field(record, name)).alias(name) for name in ("id", "station", "datatype", "date")],
        number_value(field(record, "value")).alias("value"),
    )


def landing_messages(requests: DataFrame, pages: DataFrame, page_size: int = fetchlog.PAGE_SIZE,
                     subscription: Column | None = None) -> DataFrame:
    """One landing message per record of the used pages of succeeded requests.

    ``subscription`` may be built from the requests' columns.
    """
    records = fetchlog.fetched_records(requests, pages, page_size=page_size)
    rec = records.join(requests.drop("endpoint"), "request_id")
    message_id = F.format_string(
        "%014d-%012d-%09d-%06d", F.col("run_id"), F.col("request_id"), F.col("page_offset"), F.col("position")
    )
    msgs = encode_variant_messages(
        rec.withColumn("_mid", message_id).withColumn("_rt", fetchlog.record_type_of(F.col("endpoint"))),
        F.col("record"), F.col("_rt"), F.col("_mid"), F.col("planned_at"),
        F.lit(REPLAY_SUBSCRIPTION) if subscription is None else subscription,
    )
    return msgs


def land_fetched_pages(spark: SparkSession, root: str) -> DataFrame:
    """Land every record of the used pages of succeeded requests.

    Steps: store the fetch log, derive records from the stored log, append
    one message per record to a landing table (partitioned by record type),
    and return the landed records with their place in the log.
    """
    work = tables.new_work_dir(spark, "land_fetched_pages")
    requests, pages = store_fetch_log(spark, root, work)
    records = fetchlog.fetched_records(requests, pages)
    rec = records.join(requests.select("request_id", "run_id", "planned_at"), "request_id")
    message_id = F.format_string(
        "%014d-%012d-%09d-%06d", F.col("run_id"), F.col("request_id"), F.col("page_offset"), F.col("position")
    )
    staged = rec.select(
        "request_id", "page_offset", "position",
        fetchlog.record_type_of(F.col("endpoint")).alias("record_type"),
        F.encode(F.to_json(F.col("record")), "UTF-8").alias("payload"),
        message_id.alias("message_id"), F.col("planned_at").alias("publish_time"),
    )
    tables.replace_table(staged, f"{work}/records")
    landed = spark.read.parquet(f"{work}/records")
    land_messages(
        landed.select(
            F.lit(REPLAY_SUBSCRIPTION).alias("subscription_name"), "message_id", "publish_time",
            F.col("payload").alias("data"),
            F.to_json(F.create_map(F.lit("record_type"), F.col("record_type"))).alias("attributes"),
        ),
        f"{work}/landing",
    )
    return landed.select("request_id", "page_offset", "position", "record_type", "payload")


def ingest_run(spark: SparkSession, root: str) -> DataFrame:
    """Replay every ingest run's requests and report the run's counters.

    The recorded answers stand in for the API: the fetch log is stored, the
    records of succeeded requests are landed as messages, and per run the
    planned requests, failed requests, successful pages, attempts, landed
    records and elapsed whole seconds are reported.
    """
    work = tables.new_work_dir(spark, "ingest_run")
    requests, pages = store_fetch_log(spark, root, work)
    land_messages(landing_messages(requests, pages), f"{work}/landing")
    outcomes = fetchlog.request_outcomes(requests, pages)
    per_run = fetchlog.fetch_summary(outcomes, ["run_id"])
    runs = tables.read_table(spark, root, tables.INGEST_RUNS).select("run_id")
    return runs.join(per_run, "run_id", "left").select(
        "run_id",
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
          for c in ["requests", "failed_requests", "pages", "attempts", "records", "seconds"]],
    )


INGEST_RUN_SQL = f"""WITH {_ATTEMPTS_SQL},
per_run AS (
  SELECT run_id, count(*) AS requests, count(*) FILTER (WHERE outcome <> 'succeeded') AS failed_requests,
         sum(ok_attempts) AS pages, sum(attempts) AS attempts, sum(records) AS records,
         CAST(floor(epoch_us(max(last_end)) / 1000000.0 - epoch_us(min(first_start)) / 1000000.0) AS BIGINT) AS seconds
  FROM outcomes GROUP BY run_id
)
SELECT r.run_id, coalesce(p.requests, 0) AS requests, coalesce(p.failed_requests, 0) AS failed_requests,
       coalesce(p.pages, 0) AS pages, coalesce(p.attempts, 0) AS attempts, coalesce(p.records, 0) AS records,
       coalesce(p.seconds, 0) AS seconds
FROM ingest_runs r LEFT JOIN per_run p USING (run_id)"""

