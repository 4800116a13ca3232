"""Analysis of the API fetch log: pages, retries, request outcomes, records.

A fetch log has one row per page attempt (``api_pages``) and one row per
planned request (``fetch_requests``).  The rules applied here:

* an attempt succeeds when status is 200, there is no error and the body is
  one JSON object;
* the lowest successful attempt of each page offset is the page used;
* the used first page (offset 1) fixes the record count
  (``metadata.resultset.count``, 0 when absent), hence the offsets needed:
  1, 1001, 2001, ... up to ``max(count, 1)``;
* a request succeeds when every needed offset has a used page; otherwise it
  failed (or was never sent when it has no attempts) and yields no records.

Every step is keyed by ``request_id``, so joins and aggregations share one
hash partitioning.  Page bodies are parsed once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from obsflow.functions.dates import lenient_day
from obsflow.functions.json import field, number_value, parse_object, text_value

PAGE_SIZE = 1000
# Record type landed for the records of each endpoint.
ENDPOINT_RECORD_TYPES = {"datatypes": "datatype", "stations": "station", "data": "measurement"}


def attempts(pages: DataFrame) -> DataFrame:
    """Page attempts with the body parsed (``_body``) and an ``ok`` flag.

    The two columns leave through a one-row generator so that later filters
    on ``ok`` do not inline (and repeat) the body parse.
    """
    parsed = pages.select("*", parse_object(F.col("body")).alias("_b"))
    ok = F.coalesce((F.col("status_code") == 200) & F.col("error").isNull() & F.col("_b").isNotNull(), F.lit(False))
    return parsed.select(*pages.columns, F.inline(F.array(F.struct(F.col("_b").alias("_body"), ok.alias("ok")))))


def results_of(body: Column) -> Column:
    """The ``results`` array of a page body (NULL when absent)."""
    return F.try_variant_get(body, "$.results", "array<variant>")


def used_pages(parsed: DataFrame) -> DataFrame:
    """Lowest successful attempt per request and offset, with result count."""
    ok = parsed.where(F.col("ok"))
    used = ok.groupBy("request_id", "page_offset").agg(
        F.min_by(F.struct("attempt", "_body"), F.col("attempt")).alias("_u")
    )
    return used.select(
        "request_id", "page_offset",
        F.col("_u.attempt").alias("attempt"),
        F.col("_u._body").alias("_body"),
        F.coalesce(F.array_size(results_of(F.col("_u._body"))), F.lit(0)).cast("bigint").alias("results"),
    )


def record_counts(used: DataFrame) -> DataFrame:
    """Record count fixed by each request's used first page."""
    count = F.try_variant_get(F.col("_body"), "$.metadata.resultset.count", "bigint")
    return used.where(F.col("page_offset") == 1).select(
        "request_id", F.coalesce(count, F.lit(0)).cast("bigint").alias("record_count")
    )


def needed_offsets(count: Column, page_size: int = PAGE_SIZE) -> Column:
    """Page offsets 1, 1 + ``page_size``, ... up to and including ``max(count, 1)``."""
    return F.sequence(F.lit(1), F.greatest(count, F.lit(1)).cast("int"), F.lit(page_size))


def paged_fetch_plan(pages: DataFrame) -> DataFrame:
    """Per request with a successful first page: record count and offsets."""
    counts = record_counts(used_pages(attempts(pages)))
    return counts.select("request_id", "record_count", needed_offsets(F.col("record_count")).alias("offsets"))


def request_status(parsed: DataFrame, page_size: int = PAGE_SIZE) -> tuple[DataFrame, DataFrame]:
    """Per-request page statistics and the used pages of all requests.

    Returns ``(status, used)``; ``status`` has ``request_id``,
    ``pages_needed``, ``pages_ok``, ``records`` (of used needed pages),
    ``succeeded``; ``used`` holds the used pages at needed offsets only, so a
    page beyond the first page's count is never read.
    """
    used = used_pages(parsed)
    counts = record_counts(used)
    needed = counts.select("request_id", F.explode(needed_offsets(F.col("record_count"), page_size)).alias("page_offset"))
    matched = needed.join(used.select("request_id", "page_offset", "results"), ["request_id", "page_offset"], "left")
    status = matched.groupBy("request_id").agg(
        F.count(F.lit(1)).alias("pages_needed"),
        F.count("results").alias("pages_ok"),
        F.coalesce(F.sum("results"), F.lit(0)).alias("records"),
    ).withColumn("succeeded", F.col("pages_needed") == F.col("pages_ok"))
    return status, used.join(needed, ["request_id", "page_offset"], "left_semi")


def request_outcomes(requests: DataFrame, pages: DataFrame, page_size: int = PAGE_SIZE) -> DataFrame:
    """Outcome of every planned request after retries, with its counts."""
    parsed = attempts(pages)
    status, _ = request_status(parsed, page_size)
    per_request = parsed.groupBy("request_id").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count(F.when(F.col("ok"), True)).alias("ok_attempts"),
        F.count(F.when(~F.col("ok"), True)).alias("failed_attempts"),
        F.min("started_at").alias("first_start"),
        F.max("ended_at").alias("last_end"),
    )
    joined = requests.join(per_request, "request_id", "left").join(status, "request_id", "left")
    outcome = (
        F.when(F.coalesce(F.col("attempts"), F.lit(0)) == 0, F.lit("not_sent"))
        .when(F.coalesce(F.col("succeeded"), F.lit(False)), F.lit("succeeded"))
        .otherwise(F.lit("failed"))
    )
    return joined.select(
        *requests.columns,
        outcome.alias("outcome"),
        F.coalesce("pages_needed", F.lit(0)).cast("bigint").alias("pages_needed"),
        F.coalesce("pages_ok", F.lit(0)).cast("bigint").alias("pages_ok"),
        F.coalesce("attempts", F.lit(0)).cast("bigint").alias("attempts"),
        F.when(outcome == "succeeded", F.col("records")).otherwise(F.lit(0)).cast("bigint").alias("records"),
        F.coalesce("ok_attempts", F.lit(0)).cast("bigint").alias("ok_attempts"),
        F.coalesce("failed_attempts", F.lit(0)).cast("bigint").alias("failed_attempts"),
        "first_start",
        "last_end",
    )


def elapsed_seconds(first_start: Column, last_end: Column) -> Column:
    """Whole seconds (rounded down) between two instants, 0 when unknown."""
    micros = F.unix_micros(last_end) - F.unix_micros(first_start)
    return F.coalesce(F.floor(micros / F.lit(1_000_000)), F.lit(0)).cast("bigint")


def fetch_summary(outcomes: DataFrame, keys: list[str]) -> DataFrame:
    """Calls, failures, records and elapsed seconds per group of requests."""
    return outcomes.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("requests"),
        F.count(F.when(F.col("outcome") != "succeeded", True)).alias("failed_requests"),
        F.sum("ok_attempts").alias("pages"),
        F.sum("attempts").alias("attempts"),
        F.sum("failed_attempts").alias("failed_attempts"),
        F.sum("records").alias("records"),
        elapsed_seconds(F.min("first_start"), F.max("last_end")).alias("seconds"),
    )


def error_breakdown(requests: DataFrame, pages: DataFrame) -> DataFrame:
    """Attempts by endpoint, HTTP status and attempt number."""
    ep = requests.select("request_id", "endpoint")
    return (
        pages.join(ep, "request_id", "left")
        .groupBy("endpoint", "status_code", "attempt")
        .agg(
            F.count(F.lit(1)).alias("attempts"),
            F.count_distinct("request_id").alias("requests"),
            F.count("error").alias("with_error"),
        )
    )


def fetched_records(requests: DataFrame, pages: DataFrame, endpoints: list[str] | None = None,
                    page_size: int = PAGE_SIZE) -> DataFrame:
    """One row per record in the used pages of succeeded requests.

    Columns: ``request_id``, ``endpoint``, ``page_offset``, ``attempt`` (the try
    that gave the page), ``position`` (1-based place in the page) and ``record``
    (VARIANT).
    """
    status, used = request_status(attempts(pages), page_size)
    ok_requests = status.where(F.col("succeeded")).select("request_id")
    req = requests.select("request_id", "endpoint")
    if endpoints is not None:
        req = req.where(F.col("endpoint").isin(endpoints))
    pages_used = used.join(ok_requests, "request_id", "left_semi").join(req, "request_id")
    return pages_used.select(
        "request_id", "endpoint", "page_offset", "attempt",
        F.posexplode(results_of(F.col("_body"))).alias("_pos", "record"),
    ).select("request_id", "endpoint", "page_offset", "attempt", (F.col("_pos") + 1).alias("position"), "record")


def typed_fetched_measurements(records: DataFrame) -> DataFrame:
    """Data records typed as fact rows, as they will be landed."""
    r = F.col("record")
    return records.select(
        "request_id", "page_offset", "position",
        text_value(field(r, "station")).alias("station_id"),
        text_value(field(r, "datatype")).alias("measurement_type_id"),
        lenient_day(text_value(field(r, "date"))).alias("measurement_date"),
        number_value(field(r, "value")).alias("measurement"),
    )


def record_type_of(endpoint: Column) -> Column:
    """Landed record type for an endpoint name."""
    expr = None
    for ep, rt in ENDPOINT_RECORD_TYPES.items():
        expr = (F.when(endpoint == ep, F.lit(rt)) if expr is None else expr.when(endpoint == ep, F.lit(rt)))
    return expr
