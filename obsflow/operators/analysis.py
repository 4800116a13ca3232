"""Aggregations that answer questions about the readings.

All are grouped aggregations that Spark combines map-side before the
shuffle; none collects a group into one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def temperature_readings(fact: DataFrame, stations: DataFrame, types: list[str]) -> DataFrame:
    """Readings of the given types with a value, joined to their station.

    Each reading counts once (no join to the type dimension).
    """
    readings = fact.where(F.col("measurement_type_id").isin(types) & F.col("measurement").isNotNull())
    st = stations.select(
        F.col("id").alias("station_id"),
        F.col("name").alias("station_name"),
        F.col("elevation").alias("station_elevation_meters"),
        F.col("latitude").alias("station_latitude"),
        F.col("longitude").alias("station_longitude"),
    )
    return readings.join(st, "station_id")


def average_by(readings: DataFrame, dims: list[str], value: str, count_name: str = "readings",
               avg_name: str = "avg_value") -> DataFrame:
    """Count and mean of ``value`` per ``dims``."""
    return readings.groupBy(*dims).agg(
        F.count(value).alias(count_name), F.avg(value).alias(avg_name)
    )


def temperature_by_station(readings: DataFrame) -> DataFrame:
    """Mean pooled TMIN/TMAX reading per station, with name and elevation."""
    return readings.groupBy("station_id", "station_name", "station_elevation_meters").agg(
        F.count("measurement").alias("readings"), F.avg("measurement").alias("avg_celsius")
    )


def temperature_by_elevation(readings: DataFrame) -> DataFrame:
    """Mean pooled reading per station elevation value (NULL elevation left out)."""
    return (
        readings.where(F.col("station_elevation_meters").isNotNull())
        .groupBy(F.col("station_elevation_meters").alias("elevation_meters"))
        .agg(
            F.count_distinct("station_id").alias("stations"),
            F.count("measurement").alias("readings"),
            F.avg("measurement").alias("avg_celsius"),
        )
    )


def trend(points: DataFrame, y: str, x: str) -> DataFrame:
    """Least-squares line ``y = intercept + slope * x`` over non-NULL points.

    One row: ``n``, ``slope``, ``intercept`` and ``r2`` (squared correlation).
    Slope and intercept are NULL with fewer than two points or constant x;
    r2 is also NULL when y is constant.  Moments come from Spark's stable
    one-pass variance aggregates, so constant columns give exactly zero.
    """
    p = points.where(F.col(x).isNotNull() & F.col(y).isNotNull())
    m = p.agg(
        F.count(F.lit(1)).alias("n"),
        F.var_pop(x).alias("vx"),
        F.var_pop(y).alias("vy"),
        F.covar_pop(x, y).alias("cxy"),
        F.avg(x).alias("mx"),
        F.avg(y).alias("my"),
    )
    defined = (F.col("n") >= 2) & (F.col("vx") > 0)
    slope = F.when(defined, F.col("cxy") / F.col("vx"))
    return m.select(
        F.col("n").cast("bigint").alias("n"),
        slope.alias("slope"),
        F.when(defined, F.col("my") - slope * F.col("mx")).alias("intercept"),
        F.when(defined & (F.col("vy") > 0), F.col("cxy") * F.col("cxy") / (F.col("vx") * F.col("vy"))).alias("r2"),
    )


def daily_min_max(fact: DataFrame) -> DataFrame:
    """TMAX and TMIN of each station-day side by side, with the daily range."""
    rows = fact.where(
        F.col("station_id").isNotNull()
        & F.col("measurement_date").isNotNull()
        & F.col("measurement_type_id").isin("TMAX", "TMIN")
    )
    out = rows.groupBy("station_id", "measurement_date").agg(
        F.max(F.when(F.col("measurement_type_id") == "TMAX", F.col("measurement"))).alias("tmax"),
        F.max(F.when(F.col("measurement_type_id") == "TMIN", F.col("measurement"))).alias("tmin"),
    )
    return out.withColumn("daily_range", F.col("tmax") - F.col("tmin"))


def type_value_summary(fact: DataFrame) -> DataFrame:
    """Per measurement type: rows, rows with a value, min, max and mean."""
    return fact.groupBy("measurement_type_id").agg(
        F.count(F.lit(1)).alias("readings"),
        F.count("measurement").alias("with_value"),
        F.min("measurement").alias("min_value"),
        F.max("measurement").alias("max_value"),
        F.avg("measurement").alias("avg_value"),
    )


def top_n(counts: DataFrame, n: int, count_col: str, tie_col: str, rank_name: str = "rank") -> DataFrame:
    """The ``n`` rows with the largest ``count_col``, ranked 1..n.

    Ties go to the smaller ``tie_col``.  Spark keeps a top-``n`` per task and
    merges them, so only ``n`` rows per task cross the network.
    """
    order = [F.col(count_col).desc(), F.col(tie_col).asc()]
    top = counts.orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).alias(rank_name), *counts.columns)


def approx_distinct_by(df: DataFrame, group: str, value: str, rsd: float = 0.01,
                       name: str = "approx_distinct") -> DataFrame:
    """HyperLogLog++ estimate of distinct ``value`` per ``group``.

    The sketch is merged map-side; ``rsd`` is the relative standard
    deviation (0.01 keeps estimates within a few percent).
    """
    return df.groupBy(group).agg(F.approx_count_distinct(value, rsd).cast("double").alias(name))


def approx_quantiles(df: DataFrame, group: str, value: str, qs: list[float],
                     names: list[str], accuracy: int = 10000) -> DataFrame:
    """Exact count and approximate quantiles of ``value`` per ``group``.

    ``percentile_approx`` returns values that occur in the data, with rank
    error at most ``1 / accuracy`` of the group size.
    """
    agg = df.groupBy(group).agg(
        F.count(value).alias("readings"),
        F.percentile_approx(value, qs, accuracy).alias("_q"),
    )
    return agg.select(group, "readings", *[F.col("_q")[i].alias(nm) for i, nm in enumerate(names)])


def heavy_hitters(df: DataFrame, item: str, share: float, name: str = "count") -> DataFrame:
    """Items holding at least ``share`` of all rows, with their counts.

    NULL items count in the total but are never reported.  Per-item counts
    are combined map-side, so a hot item costs one partial count per task.
    """
    counts = df.groupBy(item).agg(F.count(F.lit(1)).alias("_n"))
    total = counts.select(F.sum("_n")).scalar()
    return (
        counts.where(F.col(item).isNotNull() & (F.col("_n") >= total * F.lit(share)))
        .select(item, F.col("_n").cast("double").alias(name))
    )


def not_null(*cols: str) -> Column:
    """All of ``cols`` are non-NULL."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return cond
