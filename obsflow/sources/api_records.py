"""The weather API's answers, worked out from a table of the records it holds.

``api_records`` lists what the API knows and ``api_faults`` the pages that fail
at first.  ``answer_pages`` joins planned requests to both and gives the page
attempts that a client would have logged, in the shape of ``api_pages``, so
every fetch-log operator applies to them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from obsflow.operators.fetchlog import PAGE_SIZE

TRIES = 3


def held_pages(requests: DataFrame, records: DataFrame, faults: DataFrame, page_size: int = PAGE_SIZE) -> DataFrame:
    """Every page that answers one of the requests (``request_id``, ``endpoint``, JSON ``params``).

    Catalogs are asked for by ``locationid``, readings by ``stationid`` from
    ``startdate`` to ``enddate``.  Records come in the order of ``record_id``;
    a request without any gets one empty page.  ``failing`` tries of a page fail,
    with ``status_code`` and ``error``, before it gives ``body``.
    """
    params = F.from_json("params", "map<string,string>")
    asked = requests.select("request_id", "endpoint", params.alias("p")).select(
        "request_id", "endpoint",
        F.when(F.col("endpoint") == "data", F.col("p.stationid")).otherwise(F.col("p.locationid")).alias("subject"),
        F.to_date("p.startdate").alias("first_day"), F.to_date("p.enddate").alias("last_day"),
    )
    held = records.select(F.col("endpoint").alias("_endpoint"), F.col("subject").alias("_subject"),
                          "record_id", "record_date", "record")
    in_range = (F.col("endpoint") != "data") | F.col("record_date").between(F.col("first_day"), F.col("last_day"))
    hits = asked.join(
        held, (F.col("endpoint") == F.col("_endpoint")) & (F.col("subject") == F.col("_subject")) & in_range, "left")

    request = Window.partitionBy("request_id")
    place = F.row_number().over(request.orderBy("record_id")) - 1
    pages = hits.select(
        "request_id", "endpoint", "subject", "record_id", "record",
        (F.floor(place / page_size) * page_size + 1).cast("int").alias("page_offset"),
        F.count("record_id").over(request).alias("total"),
    ).groupBy("request_id", "endpoint", "subject", "page_offset", "total").agg(
        F.sort_array(F.collect_list(F.when(F.col("record_id").isNotNull(), F.struct("record_id", "record")))).alias("found")
    )
    body = F.format_string(
        '{"metadata":{"resultset":{"offset":%d,"count":%d,"limit":%d}},"results":[%s]}',
        "page_offset", "total", F.lit(page_size), F.array_join(F.transform("found", lambda x: x["record"]), ","))

    return pages.join(faults, ["endpoint", "subject", "page_offset"], "left").select(
        "request_id", "page_offset", F.coalesce("failing_tries", F.lit(0)).alias("failing"), "status_code", "error", body.alias("body"))


def answer_pages(requests: DataFrame, records: DataFrame, faults: DataFrame,
                 page_size: int = PAGE_SIZE, tries: int = TRIES) -> DataFrame:
    """Every page attempt that a client of these requests would log.

    A page is tried up to ``tries`` times, and none is asked for after one that
    failed each time.  Nothing waits.
    """
    pages = held_pages(requests, records, faults, page_size)
    lost = F.min(F.when(F.col("failing") >= tries, F.col("page_offset"))).over(Window.partitionBy("request_id"))
    pages = pages.withColumn("lost", lost).where("lost IS NULL OR page_offset <= lost")
    attempts = pages.withColumn("attempt", F.explode(F.sequence(F.lit(1), F.least(F.col("failing") + 1, F.lit(tries)))))
    ok = F.col("attempt") > F.col("failing")
    return attempts.select(
        "request_id", "page_offset", "attempt",
        F.current_timestamp().alias("started_at"), F.current_timestamp().alias("ended_at"),
        F.when(ok, F.lit(200)).otherwise(F.col("status_code")).alias("status_code"),
        F.when(~ok, F.coalesce("error", F.lit("failed"))).alias("error"),
        F.when(ok, F.col("body")).alias("body"),
    )


def with_answers(requests: DataFrame, records: DataFrame, faults: DataFrame, page_size: int = PAGE_SIZE) -> DataFrame:
    """The requests with the pages that answer them as ``answers``, for :func:`answer`."""
    pages = held_pages(requests, records, faults, page_size)
    answers = pages.groupBy("request_id").agg(F.collect_list(F.struct("page_offset", "failing", "status_code", "error", "body")).alias("answers"))
    return requests.select("request_id", "endpoint", "params").join(answers, "request_id")


def answer(endpoint: str, params: dict, attempt: int) -> tuple:
    """A transport for requests that carry their ``answers``; the first ``failing`` tries of a page fail."""
    page = next(p for p in params["answers"] if p["page_offset"] == params["offset"])
    if attempt > page["failing"]:
        return 200, page["body"]
    if page["status_code"] is None or page["status_code"] != page["status_code"]:
        raise TimeoutError(page["error"])
    return int(page["status_code"]), None
