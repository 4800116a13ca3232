"""Finding station-days without readings and planning requests to fill them.

The gap window is the ``lookback_days + 1`` dates ending at ``as_of``.  The
expected grid pairs every station with every window date; it is generated
per station row with ``explode(sequence(...))``, so no join multiplies
tables.  Observed station-days are reduced to distinct pairs map-side before
the anti-join, which keeps a station with a huge history cheap.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from obsflow.functions.dates import iso_day


def _day(d: _dt.date | str | Column) -> Column:
    if isinstance(d, Column):
        return d
    return F.lit(d if isinstance(d, str) else d.isoformat()).cast("date")


def window_days(as_of: _dt.date | str | Column, lookback_days: int | Column = 7) -> Column:
    """Array of the window dates ``as_of - lookback_days`` .. ``as_of``."""
    end = _day(as_of)
    back = lookback_days if isinstance(lookback_days, Column) else F.lit(lookback_days)
    return F.sequence(F.date_sub(end, back), end, F.expr("INTERVAL 1 DAY"))


def date_spine(spark, as_of, lookback_days: int = 7) -> DataFrame:
    """One row per window date (``lookback_days + 1`` rows), column ``day_``."""
    return spark.range(1).select(F.explode(window_days(as_of, lookback_days)).alias("day_"))


def known_stations(stations: DataFrame, id_col: str = "id") -> DataFrame:
    """Distinct non-NULL station ids, as ``station_id``."""
    return stations.where(F.col(id_col).isNotNull()).select(F.col(id_col).alias("station_id")).distinct()


def expected_grid(stations: DataFrame, as_of, lookback_days: int = 7) -> DataFrame:
    """Every station paired with every window date: ``day_``, ``station_id``."""
    return stations.select(F.explode(window_days(as_of, lookback_days)).alias("day_"), "station_id")


def observed_days(readings: DataFrame, as_of, lookback_days: int = 7,
                  types: list[str] | None = None) -> DataFrame:
    """Distinct (``day_``, ``station_id``) pairs with a reading in the window.

    Any type counts unless ``types`` narrows it.  The date range is written
    as a plain filter so that it reaches the scan (and partition pruning).
    """
    end = _day(as_of)
    r = readings.where(
        (F.col("measurement_date") >= F.date_sub(end, lookback_days)) & (F.col("measurement_date") <= end)
        & F.col("station_id").isNotNull()
    )
    if types is not None:
        r = r.where(F.col("measurement_type_id").isin(types))
    return r.select(F.col("measurement_date").alias("day_"), "station_id").distinct()


def find_gaps(grid: DataFrame, observed: DataFrame) -> DataFrame:
    """Grid rows with no observed station-day (anti-join on both columns)."""
    return grid.join(observed, ["day_", "station_id"], "left_anti")


def missing_days(stations: DataFrame, readings: DataFrame, as_of, lookback_days: int = 7,
                 types: list[str] | None = None) -> DataFrame:
    """Window station-days of known stations that have no reading.

    ``stations`` holds ``station_id``; ``readings`` the fact columns.
    """
    grid = expected_grid(stations, as_of, lookback_days)
    return find_gaps(grid, observed_days(readings, as_of, lookback_days, types))


def gap_ranges(gaps: DataFrame) -> DataFrame:
    """One covering range per station: first and last missing day, and count.

    Missing 10th, 12th and 14th give 10th to 14th; it is not one range per
    run of consecutive days, so a single request fetches them all.
    """
    return gaps.groupBy("station_id").agg(
        F.min("day_").alias("first_day"),
        F.max("day_").alias("last_day"),
        F.count(F.lit(1)).alias("missing_days"),
    )


def backfill_requests(ranges: DataFrame, dataset: str = "GHCND", units: str = "metric", keep: tuple[str, ...] = ()) -> DataFrame:
    """One daily-summaries data request per station range; columns in ``keep`` stay."""
    return ranges.select(
        *keep,
        F.col("station_id").alias("stationid"),
        F.lit(dataset).alias("datasetid"),
        F.lit(units).alias("units"),
        iso_day(F.col("first_day")).alias("startdate"),
        iso_day(F.col("last_day")).alias("enddate"),
    )


def station_coverage(stations: DataFrame, readings: DataFrame, as_of, lookback_days: int = 7) -> DataFrame:
    """Per station: observed window dates, readings in the window, coverage."""
    end = _day(as_of)
    in_window = readings.where(
        (F.col("measurement_date") >= F.date_sub(end, lookback_days)) & (F.col("measurement_date") <= end)
    )
    per_station = in_window.groupBy("station_id").agg(
        F.count_distinct("measurement_date").alias("observed_days"),
        F.count(F.lit(1)).alias("readings"),
    )
    days = lookback_days + 1
    return (
        stations.join(per_station, "station_id", "left")
        .select(
            "station_id",
            F.coalesce("observed_days", F.lit(0)).cast("bigint").alias("observed_days"),
            F.coalesce("readings", F.lit(0)).cast("bigint").alias("readings"),
        )
        .withColumn("coverage", F.col("observed_days") / F.lit(float(days)))
    )


def gap_history(runs: DataFrame, stations: DataFrame, readings: DataFrame) -> DataFrame:
    """Missing station-days and stations with gaps for every run's window.

    Counted without building the grid: a run's window has
    ``stations * days`` expected pairs, minus the observed pairs of known
    stations in it; a station has no gap when it is observed on every
    window date.  Observed pairs are joined to the run windows that contain
    their date (one row per run and window date), so the work grows with the
    observed pairs, not with stations times runs.
    """
    run_days = runs.select(
        "run_id", "as_of",
        (F.col("lookback_days") + 1).alias("window_len"),
        F.explode(window_days(F.col("as_of"), F.col("lookback_days"))).alias("day_"),
    )
    lo_hi = runs.agg(F.min(F.date_sub("as_of", F.col("lookback_days"))).alias("lo"), F.max("as_of").alias("hi"))
    lo, hi = lo_hi.select("lo").scalar(), lo_hi.select("hi").scalar()
    observed = (
        readings.where((F.col("measurement_date") >= lo) & (F.col("measurement_date") <= hi))
        .select(F.col("measurement_date").alias("day_"), "station_id")
        .distinct()
        .join(stations, "station_id", "left_semi")
    )
    per_station_run = (
        observed.join(run_days, "day_")
        .groupBy("run_id", "station_id", "window_len")
        .agg(F.count(F.lit(1)).alias("seen"))
    )
    per_run = per_station_run.groupBy("run_id").agg(
        F.sum("seen").alias("observed_pairs"),
        F.count(F.when(F.col("seen") == F.col("window_len"), True)).alias("covered"),
    )
    n_stations = stations.select(F.count(F.lit(1))).scalar()
    return (
        runs.join(per_run, "run_id", "left")
        .select(
            "run_id",
            "as_of",
            (n_stations * (F.col("lookback_days") + 1) - F.coalesce("observed_pairs", F.lit(0)))
            .cast("bigint").alias("missing_station_days"),
            (n_stations - F.coalesce("covered", F.lit(0))).cast("bigint").alias("stations_with_gaps"),
        )
    )
