"""The ingest-refresh cycle: fetch what is missing, merge it, look again.

Each round plans the type catalogs, the station catalogs and one data request
per station with missing days, all from the current tables.  The answers are
landed as messages, the whole landing table is merged into the stored stations
and readings, and the gaps are counted again.  Stations that a catalog names
for the first time bring gaps of their own, which the next round asks for.

The answers come from the table of records that the API holds, joined to the
planned requests; pages that fail are tried again as a client would.
"""

from __future__ import annotations

import datetime as _dt
from functools import reduce
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from obsflow.operators import fetchlog, gaps
from obsflow.operators.keyed import load_time
from obsflow.plans import backfill
from obsflow.plans.fetching import landing_messages
from obsflow.plans.landing import messages
from obsflow.plans.warehouse import (
    FACT_TABLE,
    copy_facts,
    copy_stations,
    fact_source,
    merge_facts,
    merge_stations,
    station_source,
)
from obsflow.sources import tables
from obsflow.sources.api import Transport, fetch_pages
from obsflow.sources.api_records import answer_pages
from obsflow.sources.messages import ENVELOPE_COLUMNS, land_messages, read_landed

ROUND_COLUMNS = ("round bigint, gaps_before bigint, requests bigint, failed_requests bigint, landed bigint, "
                 "closed bigint, gaps_after bigint")


def ingest_refresh_loop(spark: SparkSession, root: str, as_of: _dt.date = backfill.AS_OF,
                        lookback_days: int = backfill.LOOKBACK_DAYS) -> DataFrame:
    """Alternate ingest and refresh until no gap is left or a round closes none.

    Returns one row per round: gaps before it, requests, those that failed,
    messages landed, gaps closed and gaps after it.  New stations bring new
    gaps, so there can be more after a round than before.  A failed data
    request lands nothing and the others go on; a failed catalog request ends
    the loop without a row for its round.
    """
    work = tables.new_work_dir(spark, "ingest_refresh_loop")
    station_path, fact_path, landing = f"{work}/station_dim", f"{work}/measurement", f"{work}/landing"
    copy_stations(spark, root, station_path)
    copy_facts(spark, root, fact_path)
    regions = backfill.request_regions(spark, root)
    records = tables.read_table(spark, root, tables.API_RECORDS)
    faults = tables.read_table(spark, root, tables.API_FAULTS)

    def missing(name: str) -> DataFrame:
        """The gaps of the current tables, stored, as the tables are replaced later."""
        stations = gaps.known_stations(spark.read.parquet(station_path))
        fact = spark.read.parquet(fact_path).select(*FACT_TABLE)
        tables.replace_table(gaps.missing_days(stations, fact, as_of, lookback_days), f"{work}/{name}")
        return spark.read.parquet(f"{work}/{name}")

    def ingest_round(round_no: int, before: DataFrame) -> list[int] | None:
        """Requests, failures and landed messages of a round, or nothing if a catalog failed."""
        backfills = gaps.backfill_requests(gaps.gap_ranges(before), backfill.DATASET, backfill.UNITS)
        plan = request_rows(backfill.ingest_requests(regions, backfills, as_of), as_of)
        tables.replace_table(plan.withColumn("run_id", F.lit(round_no).cast("bigint")), f"{work}/round_{round_no}/requests")
        planned = spark.read.parquet(f"{work}/round_{round_no}/requests")
        totals = [0, 0, 0]
        for endpoint in ("datatypes", "stations", "data"):
            requests, path = planned.where(F.col("endpoint") == endpoint), f"{work}/round_{round_no}/{endpoint}"
            tables.replace_table(answer_pages(requests, records, faults), path)
            log = spark.read.parquet(path)
            found = fetchlog.fetch_summary(fetchlog.request_outcomes(requests, log), []).first()
            if endpoint != "data" and found["failed_requests"]:
                return None
            land_messages(landing_messages(requests, log), landing)
            totals = [n + (found[k] or 0) for n, k in zip(totals, ("requests", "failed_requests", "records"))]
        return totals

    rounds = []
    before = missing("gaps_0")
    for round_no in count(1):
        totals = ingest_round(round_no, before)
        if totals is None:
            break
        # Landed messages are newer than all before them, so merging only those gives
        # the same tables as merging the whole landing table once more.
        new = read_landed(spark, landing).where(F.col("message_id").startswith(f"{round_no:014d}-")).select(*ENVELOPE_COLUMNS)
        if round_no == 1:
            new = new.unionByName(messages(spark, root).select(*ENVELOPE_COLUMNS))
        at = load_time()
        merge_stations(spark, station_path, station_source(new, at), f"{work}/round_{round_no}")
        merge_facts(spark, fact_path, fact_source(new, at), f"{work}/round_{round_no}")
        after = missing(f"gaps_{round_no}")
        closed = before.join(after, ["day_", "station_id"], "left_anti").count()
        rounds.append((round_no, before.count(), *totals, closed, after.count()))
        if not closed or not rounds[-1][-1]:
            break
        before = after
    return spark.createDataFrame(rounds, ROUND_COLUMNS)


def request_rows(plan: DataFrame, as_of: _dt.date) -> DataFrame:
    """Planned requests with ids and JSON parameters, ready to fetch.

    Ids are a positive 63-bit hash of the request's endpoint, region, station and
    ``as_of``: stable under recomputation, with no global numbering pass.
    """
    return plan.select(
        F.shiftrightunsigned(F.xxhash64("endpoint", "locationid", "stationid", F.lit(as_of.isoformat())), 1).alias("request_id"),
        "endpoint",
        F.to_json("params").alias("params"),
        F.coalesce("locationid", F.lit("")).alias("location_id"),
        F.current_timestamp().alias("planned_at"),
    )


class CatalogFailed(RuntimeError):
    """A catalog request failed after all tries, so the run ended there."""


def ingest(spark: SparkSession, root: str, transport: Transport, work: str, as_of: _dt.date | None = None,
           page_size: int = fetchlog.PAGE_SIZE, **fetch_options) -> DataFrame:
    """One live ingest run: plan, fetch from executors, land, report counters.

    ``as_of`` is today (UTC) by default.  The type catalog comes first, then the
    station catalog, then the readings; a failed catalog request raises
    :class:`CatalogFailed`, and what has landed before stays.  Plan and fetch log
    are stored before records are derived; every record of a succeeded request is
    appended to ``work/landing`` as one message with a sorted-key JSON payload.
    Message ids begin with the run's start, so those of later runs are greater.
    """
    began = _dt.datetime.now(_dt.timezone.utc)
    as_of, run = as_of or began.date(), f"{work}/run-{began:%Y%m%d%H%M%S%f}"
    plan = request_rows(backfill.plan_ingest_requests(spark, root, as_of), as_of)
    tables.replace_table(plan.withColumn("run_id", F.lit(int(f"{began:%Y%m%d%H%M%S}"))), f"{run}/requests")
    planned, logs = spark.read.parquet(f"{run}/requests"), []
    for endpoint in ("datatypes", "stations", "data"):
        requests = planned.where(F.col("endpoint") == endpoint)
        log = fetch_pages(spark, requests, transport, f"{run}/{endpoint}", page_size=page_size, **fetch_options)
        logs.append(log)
        if endpoint != "data":
            failed = fetchlog.request_outcomes(requests, log, page_size).where("outcome != 'succeeded'").count()
            if failed:
                raise CatalogFailed(f"{failed} requests for {endpoint} failed")
        land_messages(landing_messages(requests, log, page_size), f"{work}/landing")
    outcomes = fetchlog.request_outcomes(planned, reduce(DataFrame.unionByName, logs), page_size)
    return fetchlog.fetch_summary(outcomes, ["run_id"]).drop("run_id")
