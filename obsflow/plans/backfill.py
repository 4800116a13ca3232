"""Jobs that find missing station-days and plan the requests that fill them.

They read the stored station dimension and daily fact.  The gap window ends
at ``as_of`` and covers ``lookback_days + 1`` dates; the registered jobs use
2023-03-10 and 7 days, the last full week of the stored data.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from obsflow.functions.dates import iso_day
from obsflow.operators import gaps, quality
from obsflow.sources import tables
from obsflow.plans.sqlparts import window_cte

AS_OF = _dt.date(2023, 3, 10)
LOOKBACK_DAYS = 7
# Fixed parts of the catalog requests: the API wants enddate before startdate.
CATALOG_END = "2000-01-01"
DATASET = "GHCND"
UNITS = "metric"


def stored_stations(spark: SparkSession, root: str) -> DataFrame:
    return tables.read_table(spark, root, tables.STORED_STATIONS)


def stored_measurements(spark: SparkSession, root: str) -> DataFrame:
    return tables.read_table(spark, root, tables.STORED_MEASUREMENTS)


def _known(spark: SparkSession, root: str) -> DataFrame:
    return gaps.known_stations(stored_stations(spark, root))


def expected_grid(spark: SparkSession, root: str, as_of=AS_OF, lookback_days: int = LOOKBACK_DAYS) -> DataFrame:
    """Every stored station paired with every date of the gap window."""
    return gaps.expected_grid(_known(spark, root), as_of, lookback_days)


_WINDOW = window_cte(AS_OF.isoformat(), LOOKBACK_DAYS)
EXPECTED_GRID_SQL = f"WITH {_WINDOW} SELECT day_, station_id FROM grid"


def missing_days(spark: SparkSession, root: str, as_of=AS_OF, lookback_days: int = LOOKBACK_DAYS,
                 types: list[str] | None = None) -> DataFrame:
    """Window station-days of stored stations with no stored reading."""
    return gaps.missing_days(_known(spark, root), stored_measurements(spark, root), as_of, lookback_days, types)


MISSING_DAYS_SQL = f"""WITH {_WINDOW}
SELECT g.day_, g.station_id FROM grid g
WHERE NOT EXISTS (SELECT 1 FROM stored_measurements m
                  WHERE m.measurement_date = g.day_ AND m.station_id = g.station_id)"""

# Description of the published gap view.
MISSING_DAYS_COMMENT = (
    "Station-days of the gap window with no stored reading of any type; "
    "they drive the next backfill."
)


def missing_days_view(spark: SparkSession, root: str) -> DataFrame:
    """Publish the missing station-days as the view ``missing_days_v``."""
    stations, readings = (tables.sql_name(tables.table_path(root, t)) for t in (tables.STORED_STATIONS, tables.STORED_MEASUREMENTS))
    days = f"explode(sequence(date_sub(DATE'{AS_OF}', {LOOKBACK_DAYS}), DATE'{AS_OF}'))"
    tables.publish_view(spark, "missing_days_v", f"""
        SELECT g.day_, g.station_id
        FROM (SELECT {days} AS day_, id AS station_id FROM (SELECT DISTINCT id FROM {stations} WHERE id IS NOT NULL)) g
        LEFT ANTI JOIN (SELECT * FROM {readings} WHERE measurement_date BETWEEN date_sub(DATE'{AS_OF}', {LOOKBACK_DAYS}) AND DATE'{AS_OF}') m
        ON m.station_id = g.station_id AND m.measurement_date = g.day_""", MISSING_DAYS_COMMENT)
    return spark.table("missing_days_v")


def missing_temperature_days(spark: SparkSession, root: str) -> DataFrame:
    """Window station-days lacking a TMIN or TMAX reading (either counts)."""
    return missing_days(spark, root, types=["TMIN", "TMAX"])


MISSING_TEMPERATURE_DAYS_SQL = f"""WITH {_WINDOW}
SELECT g.day_, g.station_id FROM grid g
WHERE NOT EXISTS (SELECT 1 FROM stored_measurements m
                  WHERE m.measurement_date = g.day_ AND m.station_id = g.station_id
                    AND m.measurement_type_id IN ('TMIN', 'TMAX'))"""


def gap_ranges(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    """One covering range of missing days per station."""
    return gaps.gap_ranges(missing_days(spark, root, as_of))


GAP_RANGES_SQL = f"""WITH {_WINDOW},
miss AS (SELECT g.day_, g.station_id FROM grid g
         WHERE NOT EXISTS (SELECT 1 FROM stored_measurements m
                           WHERE m.measurement_date = g.day_ AND m.station_id = g.station_id))
SELECT station_id, min(day_) AS first_day, max(day_) AS last_day, count(*) AS missing_days
FROM miss GROUP BY station_id"""


def backfill_requests(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    """One daily-summaries data request per station with missing days."""
    return gaps.backfill_requests(gap_ranges(spark, root, as_of), DATASET, UNITS)


BACKFILL_REQUESTS_SQL = f"""WITH {_WINDOW},
miss AS (SELECT g.day_, g.station_id FROM grid g
         WHERE NOT EXISTS (SELECT 1 FROM stored_measurements m
                           WHERE m.measurement_date = g.day_ AND m.station_id = g.station_id))
SELECT station_id AS stationid, 'GHCND' AS datasetid, 'metric' AS units,
       strftime(min(day_), '%Y-%m-%d') AS startdate, strftime(max(day_), '%Y-%m-%d') AS enddate
FROM miss GROUP BY station_id"""


def request_regions(spark: SparkSession, root: str) -> DataFrame:
    return tables.read_table(spark, root, tables.FETCH_REQUESTS).select("location_id").distinct()


def catalog_rows(as_of_col) -> list:
    """The two catalog requests of a region as an array of structs."""
    return F.array(
        F.struct(F.lit("datatypes").alias("endpoint"), F.lit(None).cast("string").alias("startdate"),
                 F.lit(CATALOG_END).alias("enddate")),
        F.struct(F.lit("stations").alias("endpoint"), iso_day(F.date_sub(as_of_col, 7)).alias("startdate"),
                 F.lit(CATALOG_END).alias("enddate")),
    )


def catalog_requests(spark: SparkSession, root: str) -> DataFrame:
    """Type and station catalog requests of every ingest run and region.

    The regions are the distinct locations of the request log (a handful);
    they reach each run row as one array from a scalar subquery, so no join
    multiplies the two tables.
    """
    runs = tables.read_table(spark, root, tables.INGEST_RUNS)
    regions = request_regions(spark, root).agg(F.sort_array(F.collect_set("location_id"))).scalar()
    per_region = runs.select("run_id", "as_of", F.explode(regions).alias("location_id"))
    return per_region.select(
        "run_id", "location_id", F.explode(catalog_rows(F.col("as_of"))).alias("r")
    ).select("run_id", "location_id", "r.endpoint", "r.startdate", "r.enddate")


CATALOG_REQUESTS_SQL = """WITH regions AS (SELECT DISTINCT location_id FROM fetch_requests)
SELECT r.run_id, g.location_id, 'datatypes' AS endpoint, CAST(NULL AS VARCHAR) AS startdate, '2000-01-01' AS enddate
FROM ingest_runs r, regions g
UNION ALL
SELECT r.run_id, g.location_id, 'stations' AS endpoint,
       strftime(r.as_of - INTERVAL 7 DAY, '%Y-%m-%d') AS startdate, '2000-01-01' AS enddate
FROM ingest_runs r, regions g"""


def plan_ingest_requests(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    """All requests of one ingest run: catalogs per region, then backfills.

    ``step`` orders them: type catalogs (1) before station catalogs (2),
    both before data requests (3).
    """
    return ingest_requests(request_regions(spark, root), backfill_requests(spark, root, as_of), as_of)


def data_params(backfills: DataFrame) -> DataFrame:
    """The planned data requests with their query parameters as ``params``."""
    names = ("datasetid", "stationid", "units", "startdate", "enddate")
    return backfills.withColumn("params", F.create_map(*[x for n in names for x in (F.lit(n), F.col(n))]))


def ingest_requests(regions: DataFrame, backfills: DataFrame, as_of=AS_OF) -> DataFrame:
    """The catalog requests of the regions (``location_id``), then the given backfills."""
    start = (as_of - _dt.timedelta(days=7)).isoformat()
    nulls = F.lit(None).cast("string")
    datatypes = regions.select(
        F.lit(1).alias("step"), F.lit("datatypes").alias("endpoint"), F.col("location_id").alias("locationid"),
        nulls.alias("stationid"),
        F.create_map(F.lit("locationid"), F.col("location_id"), F.lit("enddate"), F.lit(CATALOG_END)).alias("params"),
    )
    stations = regions.select(
        F.lit(2).alias("step"), F.lit("stations").alias("endpoint"), F.col("location_id").alias("locationid"),
        nulls.alias("stationid"),
        F.create_map(F.lit("locationid"), F.col("location_id"), F.lit("enddate"), F.lit(CATALOG_END),
                     F.lit("startdate"), F.lit(start)).alias("params"),
    )
    data = data_params(backfills).select(
        F.lit(3).alias("step"), F.lit("data").alias("endpoint"), nulls.alias("locationid"), "stationid", "params")
    return datatypes.unionByName(stations).unionByName(data).orderBy("step", "locationid", "stationid").drop("step")


def gap_history(spark: SparkSession, root: str) -> DataFrame:
    """Missing station-days every ingest run's window finds in the stored tables."""
    runs = tables.read_table(spark, root, tables.INGEST_RUNS).select("run_id", "as_of", "lookback_days")
    return gaps.gap_history(runs, _known(spark, root), stored_measurements(spark, root))


GAP_HISTORY_SQL = """WITH known AS (SELECT DISTINCT id AS station_id FROM stored_stations WHERE id IS NOT NULL),
run_days AS (
  SELECT run_id, as_of, CAST(d AS DATE) AS day_
  FROM ingest_runs, unnest(generate_series(as_of - to_days(lookback_days), as_of, INTERVAL 1 DAY)) t(d)
),
grid AS (SELECT r.run_id, r.as_of, r.day_, k.station_id FROM run_days r, known k),
miss AS (SELECT * FROM grid g WHERE NOT EXISTS (
  SELECT 1 FROM stored_measurements m WHERE m.measurement_date = g.day_ AND m.station_id = g.station_id))
SELECT r.run_id, r.as_of, count(m.station_id) AS missing_station_days,
       count(DISTINCT m.station_id) AS stations_with_gaps
FROM ingest_runs r LEFT JOIN miss m ON m.run_id = r.run_id GROUP BY r.run_id, r.as_of"""


def silent_stations(spark: SparkSession, root: str) -> DataFrame:
    """Stored stations without a single stored reading."""
    st = stored_stations(spark, root).where(F.col("id").isNotNull())
    readers = stored_measurements(spark, root).select(F.col("station_id").alias("id")).distinct()
    return st.join(readers, "id", "left_anti").groupBy("id").agg(F.min("name").alias("name"))


SILENT_STATIONS_SQL = """SELECT id, min(name) AS name FROM stored_stations s
WHERE id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM stored_measurements m WHERE m.station_id = s.id)
GROUP BY id"""


def station_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Observed days, readings and coverage of each stored station in the window."""
    return gaps.station_coverage(_known(spark, root), stored_measurements(spark, root), AS_OF, LOOKBACK_DAYS)


STATION_COVERAGE_SQL = f"""WITH {_WINDOW}
SELECT k.station_id,
       count(DISTINCT m.measurement_date) AS observed_days,
       count(m.station_id) AS readings,
       count(DISTINCT m.measurement_date) / 8.0 AS coverage
FROM known k LEFT JOIN stored_measurements m
  ON m.station_id = k.station_id
 AND m.measurement_date BETWEEN DATE '{AS_OF.isoformat()}' - INTERVAL {LOOKBACK_DAYS} DAY AND DATE '{AS_OF.isoformat()}'
GROUP BY k.station_id"""


def concatenated_key_collisions(spark: SparkSession, root: str) -> DataFrame:
    """Stored fact keys that collide once concatenated without a separator."""
    return quality.concatenated_key_collisions(stored_measurements(spark, root))


CONCATENATED_KEY_COLLISIONS_SQL = """WITH t AS (
  SELECT DISTINCT station_id, measurement_type_id, measurement_date FROM stored_measurements
  WHERE station_id IS NOT NULL AND measurement_type_id IS NOT NULL AND measurement_date IS NOT NULL)
SELECT station_id || measurement_type_id || strftime(measurement_date, '%Y-%m-%d') AS concat_key,
       count(*) AS tuples
FROM t GROUP BY 1 HAVING count(*) > 1"""


def key_test_report(spark: SparkSession, root: str) -> DataFrame:
    """The declared unique and not-null key tests on the stored tables."""
    sm = stored_measurements(spark, root)
    return quality.check_report([
        ("stored_stations", stored_stations(spark, root), F.col("id")),
        ("stored_measurements", sm, quality.fact_key(sm)),
    ])


def _key_sql(table: str, key: str) -> str:
    return f"""SELECT '{table}' AS table_name, 'unique' AS check_name,
       (SELECT count(*) FROM (SELECT {key} AS k FROM {table} WHERE {key} IS NOT NULL
                              GROUP BY 1 HAVING count(*) > 1)) AS failures
UNION ALL
SELECT '{table}', 'not_null', (SELECT count(*) FROM {table} WHERE {key} IS NULL)"""


_FACT_KEY = "(station_id || measurement_type_id || strftime(measurement_date, '%Y-%m-%d'))"
KEY_TEST_REPORT_SQL = f"""SELECT table_name, check_name, failures, failures = 0 AS passed FROM (
{_key_sql('stored_stations', 'id')}
UNION ALL
{_key_sql('stored_measurements', _FACT_KEY)})"""


PLAN_INGEST_REQUESTS_SQL = f"""WITH {_WINDOW},
miss AS (SELECT g.day_, g.station_id FROM grid g
         WHERE NOT EXISTS (SELECT 1 FROM stored_measurements m
                           WHERE m.measurement_date = g.day_ AND m.station_id = g.station_id)),
ranges AS (SELECT station_id, strftime(min(day_), '%Y-%m-%d') AS startdate,
                  strftime(max(day_), '%Y-%m-%d') AS enddate FROM miss GROUP BY station_id),
regions AS (SELECT DISTINCT location_id FROM fetch_requests)
SELECT 'datatypes' AS endpoint, location_id AS locationid, CAST(NULL AS VARCHAR) AS stationid,
       MAP {{'locationid': location_id, 'enddate': '2000-01-01'}} AS params
FROM regions
UNION ALL
SELECT 'stations', location_id, NULL,
       MAP {{'locationid': location_id, 'enddate': '2000-01-01',
            'startdate': strftime(DATE '{AS_OF.isoformat()}' - INTERVAL 7 DAY, '%Y-%m-%d')}}
FROM regions
UNION ALL
SELECT 'data', NULL, station_id,
       MAP {{'datasetid': 'GHCND', 'stationid': station_id, 'units': 'metric',
            'startdate': startdate, 'enddate': enddate}}
FROM ranges"""
