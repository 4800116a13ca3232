"""Physical plans: no row-at-a-time Python, no cartesian products, pruned scans."""

from __future__ import annotations

import pytest

from obsflow.plans import backfill, fetching, landing, marts, warehouse
from support import data_dir

JOBS = [
    landing.route_counts, landing.decode_measurements, landing.busiest_stations, marts.temperature_rows,
    marts.temperature_by_station, marts.daily_min_max, marts.orphan_measurements, backfill.missing_days,
    backfill.gap_history, backfill.catalog_requests, backfill.station_coverage, fetching.request_outcomes,
    fetching.fetched_measurements, warehouse.replay_series_merge, marts.reading_latency,
]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_no_python_and_no_cartesian(spark, job):
    plan = plan_text(job(spark, data_dir("sf0.001")))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan, bad


def test_scan_reads_only_needed_columns(spark):
    plan = plan_text(landing.route_counts(spark, data_dir("sf0.001")))
    assert "ReadSchema: struct<message_id:string,attributes:string>" in plan


def test_type_filter_reaches_the_fact_side(spark):
    df = marts.temperature_rows(spark, data_dir("sf0.001"))
    optimized = df._jdf.queryExecution().optimizedPlan().toString()
    assert optimized.count("TMIN") >= 2
