"""Series replay equals the literal run-by-run merges; sketches stay in bounds."""

from __future__ import annotations

import math
import os

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from obsflow.plans import landing, warehouse
from obsflow.sources import tables
from support import data_dir


def _rows(df, cols):
    return sorted((tuple(r) for r in df.select(*cols).collect()), key=repr)


def test_replay_equals_stepwise_merges(spark, work):
    src = data_dir("sf0.001")
    root = os.path.join(work, "root")
    os.makedirs(root)
    pq.write_table(pq.read_table(tables.table_path(src, tables.WEATHER_MESSAGES)),
                   tables.table_path(root, tables.WEATHER_MESSAGES))
    runs = pq.read_table(tables.table_path(src, tables.INGEST_RUNS)).sort_by("started_at")
    every_tenth = runs.take(list(range(0, runs.num_rows, 10)))
    pq.write_table(every_tenth, tables.table_path(root, tables.INGEST_RUNS))
    fast = warehouse.replay_series_merge(spark, root)
    slow = warehouse.replay_series_merge_stepwise(spark, root, os.path.join(work, "steps"))
    cols = ["station_id", "measurement_type_id", "measurement_date", "measurement", "loaded_at"]
    assert _rows(fast, cols) == _rows(slow, cols)


def test_approx_distinct_within_five_percent(spark):
    root = data_dir("odd")
    got = {r[0]: r[1] for r in landing.approx_distinct_stations_by_day(spark, root).collect()}
    typed = landing.typed_measurements(spark, root).where("station_id IS NOT NULL AND measurement_date IS NOT NULL")
    exact = {r[0]: r[1] for r in typed.groupBy("measurement_date").agg(F.count_distinct("station_id")).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[d] - exact[d]) <= 0.05 * exact[d] for d in exact)


def test_quantiles_within_rank_error(spark):
    root = data_dir("odd")
    got = {r["measurement_type_id"]: r for r in landing.approx_temperature_quantiles(spark, root).collect()}
    fact = warehouse.models.latest_readings(landing.messages(spark, root), "day")
    for t in ("TMAX", "TMIN"):
        values = sorted(r[0] for r in fact.where(
            (F.col("measurement_type_id") == t) & F.col("measurement").isNotNull()).select("measurement").collect())
        n = len(values)
        assert got[t]["readings"] == n
        for q, name in ((0.1, "p10"), (0.5, "p50"), (0.9, "p90")):
            v = got[t][name]
            target = math.ceil(q * n)
            lo = values.index(v) + 1
            hi = n - values[::-1].index(v)
            assert lo - 0.01 * n <= target <= hi + 0.01 * n


def test_heavy_hitters_bounds(spark):
    root = data_dir("odd")
    got = {r[0]: r[1] for r in landing.approx_top_stations(spark, root).collect()}
    m = landing.decode_measurements(spark, root)
    n = m.count()
    exact = {r[0]: r[1] for r in m.groupBy("station").count().collect() if r[0] is not None}
    for s, c in exact.items():
        if c >= 0.01 * n:
            assert s in got
        if c < 0.009 * n:
            assert s not in got
    assert all(abs(got[s] - exact[s]) <= 0.001 * n for s in got)
