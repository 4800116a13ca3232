"""Setting up warehouses from nothing, one per location, all locations at once.

A location's first ingest fetches both catalogs, models the stations they name
and then asks for the readings of the gap window.  Where each location stands is
a column: every step runs as one plan over all locations that have come so far,
so a thousand take as many jobs as one.  A location whose catalog fails stays
behind with what has landed; the others go on.

The tables hold all locations, with ``location_id`` as part of every key.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from obsflow.operators import fetchlog, gaps
from obsflow.operators.decode import decode_datatypes, decode_measurements, decode_stations, typed_measurements
from obsflow.operators.keyed import latest_per_key, load_time, stamp
from obsflow.plans import backfill, models
from obsflow.plans.cycle import request_rows
from obsflow.plans.fetching import landing_messages
from obsflow.sources import tables
from obsflow.sources.api_records import answer_pages
from obsflow.sources.messages import land_messages, read_landed


class FirstIngest:
    """The steps of the first ingest, for all locations of an API's records."""

    def __init__(self, records: DataFrame, faults: DataFrame, work: str, as_of: _dt.date, lookback_days: int):
        self.spark, self.records, self.faults = records.sparkSession, records, faults
        self.work, self.as_of, self.lookback_days = work, as_of, lookback_days

    def _stored(self, df: DataFrame, name: str) -> DataFrame:
        tables.replace_table(df, f"{self.work}/{name}")
        return self.spark.read.schema(df.schema).parquet(f"{self.work}/{name}")

    def fetch(self, plan: DataFrame, step: int, name: str) -> DataFrame:
        """Fetches the planned requests and lands their records; gives the requests' outcomes.

        Each location has a subscription of its own, which tells its messages apart.
        """
        requests = self._stored(request_rows(plan, self.as_of).withColumn("run_id", F.lit(step).cast("bigint")), f"requests/{name}")
        log = self._stored(answer_pages(requests, self.records, self.faults), f"log/{name}")
        land_messages(landing_messages(requests, log, subscription=F.col("location_id")), f"{self.work}/landing")
        return self._stored(fetchlog.request_outcomes(requests, log).select("location_id", "endpoint", "outcome", "records"), f"outcomes/{name}")

    def refresh(self, locations: DataFrame, name: str) -> tuple[DataFrame, DataFrame]:
        """Rebuilds the tables of ``locations`` from what has landed; gives stations and readings."""
        at = load_time()
        place = F.col("subscription_name").alias("location_id")
        landed = read_landed(self.spark, f"{self.work}/landing").join(
            locations.withColumnRenamed("location_id", "subscription_name"), "subscription_name", "left_semi")

        def store(df: DataFrame, table: str) -> DataFrame:
            return self._stored(stamp(df, at), f"{name}/{table}")

        versions = ["publish_time", "message_id"]
        stations = decode_stations(landed).select(place, *models.STATION_COLUMNS, *versions)
        stations = store(latest_per_key(stations, ["location_id", "id"]).drop(*versions), "station_dim")
        types = latest_per_key(decode_datatypes(landed).select(place, "id", "name", *versions), ["location_id", "id"]).drop(*versions)
        seeds = locations.select("location_id", F.explode(F.array(
            *[F.struct(F.lit(i).alias("id"), F.lit(n).alias("name")) for i, n in models.TEMPERATURE_SEEDS])).alias("s")).select("location_id", "s.*")
        types = store(types.unionByName(seeds).distinct(), "measurement_type_dim")
        typed = typed_measurements(decode_measurements(landed), keep=("subscription_name",)).withColumnRenamed("subscription_name", "location_id")
        facts = store(latest_per_key(typed, ["location_id", *models.FACT_KEYS]).drop(*versions), "measurement")
        both = facts.drop("loaded_at").join(stations.drop("loaded_at").withColumnRenamed("id", "station_id"), ["location_id", "station_id"])
        kinds = types.where(F.col("id").isin(models.TEMPERATURE_TYPES)).select(
            "location_id", F.col("id").alias("measurement_type_id"), F.col("name").alias("measurement_type_name"))
        store(both.join(kinds, ["location_id", "measurement_type_id"]), "temperature")
        return stations, facts

    def missing(self, stations: DataFrame, facts: DataFrame) -> DataFrame:
        """Days of the gap window without a reading, per location and station."""
        known = stations.where("id IS NOT NULL").select("location_id", F.col("id").alias("station_id")).distinct()
        grid = known.select("*", F.explode(gaps.window_days(self.as_of, self.lookback_days)).alias("day_"))
        return grid.join(facts.select("location_id", "station_id", F.col("measurement_date").alias("day_")), grid.columns, "left_anti")

    def run(self) -> DataFrame:
        """Sets up every location and reports on it, one row each."""
        catalogs = self.records.where("endpoint IN ('datatypes', 'stations')")
        locations = self._stored(catalogs.select(F.col("subject").alias("location_id")).distinct(), "locations")
        ready, outcomes = locations, []
        nothing = self.spark.createDataFrame([], "stationid string, datasetid string, units string, startdate string, enddate string")
        for step, endpoint in enumerate(("datatypes", "stations"), 1):
            plan = backfill.ingest_requests(ready, nothing, self.as_of).where(F.col("endpoint") == endpoint)
            outcomes.append(self.fetch(plan, step, endpoint))
            ready = outcomes[-1].where("outcome = 'succeeded'").select("location_id")

        stations, facts = self.refresh(ready, "first")
        ranges = self.missing(stations, facts).groupBy("location_id", "station_id").agg(F.min("day_").alias("first_day"), F.max("day_").alias("last_day"))
        params = backfill.data_params(gaps.backfill_requests(ranges, backfill.DATASET, backfill.UNITS, keep=("location_id",)))
        plan = params.select(F.lit("data").alias("endpoint"), F.col("location_id").alias("locationid"), "stationid", "params")
        outcomes.append(self.fetch(plan, 3, "data"))
        left = self.missing(*self.refresh(ready, "tables")).groupBy("location_id").agg(F.count("*").alias("missing_after"))

        requests = outcomes[0].unionByName(outcomes[1]).unionByName(outcomes[2])

        def landed(endpoint: str) -> Column:
            return F.coalesce(F.sum(F.when(F.col("endpoint") == endpoint, F.col("records"))), F.lit(0))

        data = F.col("endpoint") == "data"
        counts = requests.groupBy("location_id").agg(
            landed("datatypes").alias("types"), landed("stations").alias("stations"), landed("data").alias("readings"),
            F.count_if(data).alias("data_requests"), F.count_if(data & (F.col("outcome") != "succeeded")).alias("failed_data_requests"))
        done = ready.withColumn("outcome", F.lit("loaded"))
        return counts.join(done, "location_id", "left").join(left, "location_id", "left").select(
            "location_id", F.coalesce("outcome", F.lit("aborted")).alias("outcome"), "types", "stations", "readings",
            "data_requests", "failed_data_requests", F.coalesce("missing_after", F.lit(0)).alias("missing_after"))


def first_ingest(spark: SparkSession, root: str, as_of: _dt.date = backfill.AS_OF,
                 lookback_days: int = backfill.LOOKBACK_DAYS) -> DataFrame:
    """Sets up a warehouse for every location that the API lists in a catalog."""
    records, faults = (tables.read_table(spark, root, name) for name in (tables.API_RECORDS, tables.API_FAULTS))
    return FirstIngest(records, faults, tables.new_work_dir(spark, "first_ingest"), as_of, lookback_days).run()
