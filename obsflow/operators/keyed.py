"""Keyed-table operators: newest version per key, merge, seeds, load stamp.

``latest_per_key`` is an aggregation (``max_by``) rather than a ranked
window: Spark combines rows map-side before the shuffle, so a key that holds
a large share of the rows still leaves each task one candidate per key.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# Newest first: greatest publish_time, ties broken by the greater message_id.
VERSION_ORDER = ["publish_time", "message_id"]


def latest_per_key(
    df: DataFrame, keys: list[str], order_by: list[str] | None = None, also: tuple[Column, ...] = ()
) -> DataFrame:
    """One row per distinct ``keys`` tuple: the row greatest in ``order_by``.

    NULL is one value in each key part, so unreadable keys form their own
    groups.  The default order is newest message first (``publish_time``,
    then ``message_id``).  Output columns are those of ``df``, then the named
    aggregates ``also`` over all rows of the key.
    """
    order_by = order_by or VERSION_ORDER
    rest = [c for c in df.columns if c not in keys]
    winner = F.max_by(
        F.struct(*[F.col(c) for c in rest]), F.struct(*[F.col(c) for c in order_by])
    ).alias("_w")
    found = df.groupBy(*keys).agg(winner, *also)
    extra = [c for c in found.columns if c not in (*keys, "_w")]
    return found.select(*keys, *[F.col(f"_w.{c}").alias(c) for c in rest], *extra).select(*df.columns, *extra)


def stamp(df: DataFrame, at: _dt.datetime | Column | None = None, name: str = "loaded_at") -> DataFrame:
    """Add the load time to every row (one value for all rows).

    ``at`` is a naive local datetime; by default the query's
    ``localtimestamp()``, which Spark evaluates once per query.
    """
    if at is None:
        value = F.localtimestamp()
    elif isinstance(at, Column):
        value = at
    else:
        value = F.lit(at).cast("timestamp_ntz")
    return df.withColumn(name, value)


def load_time() -> _dt.datetime:
    """A naive UTC datetime to stamp all tables of one refresh with."""
    return _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)


def seed_rows(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    """A small literal relation (for rows the source never supplies)."""
    return spark.createDataFrame(rows, schema)


def with_seeds(df: DataFrame, seeds: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Add seed rows to ``df``.

    Without ``keys`` it is a whole-row ``union distinct``: a seed whose key
    is present with other values appears next to it.  With ``keys`` a seed is
    added only when no row of ``df`` has its key, so fetched rows win.
    """
    seeds = seeds.select(*df.columns)
    if keys is None:
        return df.unionByName(seeds).distinct()
    missing = seeds.join(df.select(*keys).where(_all_not_null(keys)).distinct(), keys, "left_anti")
    return df.unionByName(missing)


def without_repeats(source: DataFrame, keys: list[str]) -> DataFrame:
    """The rows of a merge source; reading them fails if a key without NULL parts occurs twice."""
    alone = ~_all_not_null(keys) | (F.count(F.lit(1)).over(Window.partitionBy(*keys)) == 1)
    return source.withColumn("_alone", F.assert_true(alone, "the merge source repeats a key")).where("_alone IS NULL").drop("_alone")


def upsert(target: DataFrame, source: DataFrame, keys: list[str]) -> DataFrame:
    """Merge ``source`` into ``target`` on ``keys``.

    Target rows whose key equals a source row's key are replaced; new keys are
    inserted; other target rows are kept unchanged.  A key with a NULL part
    never matches, so such rows are kept (target) or added (source).  A source
    that repeats a key without NULL parts is refused: the merge fails with an
    error before anything is written.
    """
    source = without_repeats(source.select(*target.columns), keys)
    kept = target.join(source.select(*keys).where(_all_not_null(keys)), keys, "left_anti")
    return kept.unionByName(source)


def _all_not_null(keys: list[str]) -> Column:
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return cond


def newer_than(left_time: Column, left_id: Column, right_time: Column, right_id: Column) -> Column:
    """True when version (left_time, left_id) is newer than the right one."""
    return (left_time > right_time) | ((left_time == right_time) & (left_id > right_id))
