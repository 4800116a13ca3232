"""Each job equals its DuckDB reference query on the clean and the dirty tables."""

from __future__ import annotations

import datetime

import pytest
from pyspark.sql import functions as F

from obsflow.plans import backfill, catchup, compaction, estimates, fetching, history, landing, marts, screening, starter, station_keys, strict, warehouse
from obsflow.plans.landing import messages
from support import assert_same, data_dir

CASES = [
    (landing.route_counts, landing.ROUTE_COUNTS_SQL),
    (landing.decode_datatypes, landing.DECODE_DATATYPES_SQL),
    (landing.decode_stations, landing.DECODE_STATIONS_SQL),
    (landing.decode_measurements, landing.DECODE_MEASUREMENTS_SQL),
    (landing.typed_measurements, landing.TYPED_MEASUREMENTS_SQL),
    (landing.payload_quarantine, landing.PAYLOAD_QUARANTINE_SQL),
    (landing.cast_failures, landing.CAST_FAILURES_SQL),
    (landing.duplicate_deliveries, landing.DUPLICATE_DELIVERIES_SQL),
    (landing.payload_key_profile, landing.PAYLOAD_KEY_PROFILE_SQL),
    (landing.null_keys, landing.NULL_KEYS_SQL),
    (landing.busiest_stations, landing.BUSIEST_STATIONS_SQL),
    (landing.republished_readings, landing.REPUBLISHED_READINGS_SQL),
    (landing.station_changes, landing.STATION_CHANGES_SQL),
    (history.station_relocations, history.STATION_RELOCATIONS_SQL),
    (history.late_readings, history.LATE_READINGS_SQL),
    (catchup.reconcile_with_api, catchup.RECONCILE_WITH_API_SQL),
    (catchup.backfill_history, catchup.BACKFILL_HISTORY_SQL),
    (compaction.compact_landing, compaction.COMPACT_LANDING_SQL),
    (station_keys.surrogate_station_keys, station_keys.SURROGATE_STATION_KEYS_SQL),
    (history.historical_temperature, history.HISTORICAL_TEMPERATURE_SQL),
    (screening.screen_readings, screening.SCREEN_READINGS_SQL),
    (estimates.fill_temperature_gaps, estimates.FILL_TEMPERATURE_GAPS_SQL),
    (strict.strict_refresh, strict.STRICT_REFRESH_SQL),
    (starter.starter_example, starter.STARTER_EXAMPLE_SQL),
    (marts.temperature_by_station, marts.TEMPERATURE_BY_STATION_SQL),
    (marts.temperature_by_elevation, marts.TEMPERATURE_BY_ELEVATION_SQL),
    (marts.elevation_trend, marts.ELEVATION_TREND_SQL),
    (marts.latitude_trend, marts.LATITUDE_TREND_SQL),
    (marts.daily_min_max, marts.DAILY_MIN_MAX_SQL),
    (marts.type_value_summary, marts.TYPE_VALUE_SUMMARY_SQL),
    (marts.orphan_measurements, marts.ORPHAN_MEASUREMENTS_SQL),
    (marts.reading_latency, marts.READING_LATENCY_SQL),
    (backfill.expected_grid, backfill.EXPECTED_GRID_SQL),
    (backfill.missing_days, backfill.MISSING_DAYS_SQL),
    (backfill.missing_days_view, backfill.MISSING_DAYS_SQL),
    (backfill.missing_temperature_days, backfill.MISSING_TEMPERATURE_DAYS_SQL),
    (backfill.gap_ranges, backfill.GAP_RANGES_SQL),
    (backfill.backfill_requests, backfill.BACKFILL_REQUESTS_SQL),
    (backfill.catalog_requests, backfill.CATALOG_REQUESTS_SQL),
    (backfill.gap_history, backfill.GAP_HISTORY_SQL),
    (backfill.silent_stations, backfill.SILENT_STATIONS_SQL),
    (backfill.station_coverage, backfill.STATION_COVERAGE_SQL),
    (backfill.concatenated_key_collisions, backfill.CONCATENATED_KEY_COLLISIONS_SQL),
    (backfill.key_test_report, backfill.KEY_TEST_REPORT_SQL),
    (backfill.plan_ingest_requests, backfill.PLAN_INGEST_REQUESTS_SQL),
    (fetching.paged_fetch_plan, fetching.PAGED_FETCH_PLAN_SQL),
    (fetching.request_outcomes, fetching.REQUEST_OUTCOMES_SQL),
    (fetching.fetch_summary, fetching.FETCH_SUMMARY_SQL),
    (fetching.error_breakdown, fetching.ERROR_BREAKDOWN_SQL),
    (fetching.ingest_run, fetching.INGEST_RUN_SQL),
    (fetching.fetched_measurements, fetching.FETCHED_MEASUREMENTS_SQL),
    (warehouse.replay_series_merge, warehouse.REPLAY_SERIES_MERGE_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql(spark, scale, job, sql):
    root = data_dir(scale)
    assert_same(job(spark, root), sql, root)


MODEL_CASES = [
    (marts.station_dim, marts.STATION_DIM_SQL),
    (marts.measurement_type_dim, marts.MEASUREMENT_TYPE_DIM_SQL),
    (marts.measurement_type_dim_keyed, marts.MEASUREMENT_TYPE_DIM_KEYED_SQL),
    (marts.measurement_day, marts.MEASUREMENT_DAY_SQL),
    (marts.measurement_series, marts.MEASUREMENT_SERIES_SQL),
    (marts.temperature, marts.TEMPERATURE_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", MODEL_CASES, ids=[c[0].__name__ for c in MODEL_CASES])
def test_model_matches_reference_sql(spark, scale, job, sql):
    root = data_dir(scale)
    df = job(spark, root)
    assert df.select("loaded_at").distinct().count() <= 1
    assert_same(df, sql, root)


MERGE_CASES = [
    (warehouse.upsert_stations, warehouse.UPSERT_STATIONS_SQL),
    (warehouse.upsert_measurements, warehouse.UPSERT_MEASUREMENTS_SQL),
    (warehouse.refresh_warehouse, warehouse.REFRESH_WAREHOUSE_SQL),
    (warehouse.rebuild_warehouse, warehouse.REBUILD_WAREHOUSE_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", MERGE_CASES, ids=[c[0].__name__ for c in MERGE_CASES])
def test_merge_matches_reference_sql(spark, scale, job, sql):
    root = data_dir(scale)
    assert_same(job(spark, root), sql, root)


def test_first_merge_creates_the_tables_and_the_next_builds_on_them(spark, work):
    msgs = messages(spark, data_dir("odd"))
    at = [datetime.datetime(2024, 1, day) for day in (1, 2)]
    for source, merge, key in (
        (warehouse.station_source, warehouse.merge_stations, F.col("id").isNotNull()),
        (warehouse.fact_source, warehouse.merge_facts, F.expr("station_id || measurement_type_id || measurement_date IS NOT NULL")),
    ):
        target = f"{work}/{merge.__name__}"
        rows = source(msgs, at[0]).where(key)
        first = merge(spark, target, rows, f"{work}/first")
        whole = first.count()
        assert whole == rows.count() > 1
        half = source(msgs, at[1]).where(key).where("crc32(message_id) % 2 = 0")
        changed = half.count()
        merged = merge(spark, target, half, f"{work}/second")
        assert {r.loaded_at: r["count"] for r in merged.groupBy("loaded_at").count().collect()} == {at[0]: whole - changed, at[1]: changed}
        assert merge(spark, f"{target}-empty", rows.limit(0), f"{work}/third").count() == 0
