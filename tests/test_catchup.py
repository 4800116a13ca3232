"""Reconciling with the API settles after one run; history loads resume where they stopped."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from obsflow.operators.keyed import load_time
from obsflow.plans import backfill, catchup, warehouse
from obsflow.plans.landing import messages
from obsflow.sources import tables
from support import data_dir, spark_rows


def _api(spark, root):
    return [tables.read_table(spark, root, name) for name in (tables.API_RECORDS, tables.API_FAULTS)]


def test_a_second_reconciliation_finds_only_withdrawn_readings(spark, work):
    root = data_dir("odd")
    warehouse.merge_facts(spark, f"{work}/fact", warehouse.fact_source(messages(spark, root), load_time()), f"{work}/load")
    runs = [catchup.reconcile(f"{work}/fact", *_api(spark, root), f"{work}/{n}") for n in (1, 2)]
    first, second = (spark_rows(run) for run in runs)
    assert {row[3] for row in first} == {"missing", "revised", "withdrawn"}
    assert second == [row for row in first if row[3] == "withdrawn"]


def test_a_restarted_history_load_fetches_only_unfinished_batches(spark, work):
    root = data_dir("odd")
    args = (messages(spark, root), f"{work}/fact", *_api(spark, root), f"{work}/run", backfill.AS_OF, 2)
    warehouse.copy_facts(spark, root, f"{work}/fact")
    whole = spark_rows(catchup.load_history(*args))
    finished, stopped = (f"{work}/run/log/batch={n}" for n in (0, 1))
    before = sorted(os.listdir(finished))
    os.remove(f"{stopped}/_SUCCESS")  # as if the run had ended while it wrote this batch
    assert spark_rows(catchup.load_history(*args)) == whole
    assert sorted(os.listdir(finished)) == before and os.path.exists(f"{stopped}/_SUCCESS")


def test_each_station_is_asked_for_in_one_batch(spark, work):
    root = data_dir("odd")
    warehouse.copy_facts(spark, root, f"{work}/fact")
    catchup.load_history(messages(spark, root), f"{work}/fact", *_api(spark, root), f"{work}/run", backfill.AS_OF, 2)
    asked = spark.read.parquet(f"{work}/run/log").join(spark.read.parquet(f"{work}/run/requests"), "request_id")
    batches = asked.groupBy("station_id").agg(F.count_distinct("batch").alias("n"))
    assert batches.where("n > 1").count() == 0 and asked.select("batch").distinct().count() == 2
