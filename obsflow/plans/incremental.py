"""Refreshes that read only new messages and rewrite only what they change.

The warehouse is a group of tables with snapshots (:mod:`obsflow.sources.snapshots`).
A refresh decodes the messages published since the last one.  They are newer than
all that the tables hold, so the newest of each key replaces the stored row, and
the tables equal a rebuild from all messages.  Rows that say the same as the
stored ones change nothing; months without a change are taken over as they are.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from obsflow.operators.keyed import load_time, stamp
from obsflow.plans import models
from obsflow.plans.landing import messages
from obsflow.plans.warehouse import FACT_PARTITION, with_fact_partition
from obsflow.sources import tables
from obsflow.sources.snapshots import Snapshot, SnapshotStore, difference

STATIONS = "id string, name string, elevation double, latitude double, longitude double, loaded_at timestamp_ntz"
TYPES = "id string, name string, loaded_at timestamp_ntz"
FACTS = ("station_id string, measurement_type_id string, measurement_date date, measurement double, "
         "loaded_at timestamp_ntz, measurement_month date")
TEMPERATURES = ("station_id string, station_name string, station_elevation_meters double, station_latitude double, "
                "station_longitude double, measurement_type_id string, measurement_type_name string, "
                "measurement_date date, measurement_celsius double, loaded_at timestamp_ntz, measurement_month date")

REPORT = "refresh_month date, table_name string, total_rows bigint, new_rows bigint, gone_rows bigint"


def _columns(schema: str) -> list[str]:
    return [f.split()[0] for f in schema.split(", ")]


def _same(left: str, right: str, columns: list[str]) -> Column:
    """All columns equal, NULL to NULL."""
    found = F.lit(True)
    for c in columns:
        found = found & F.col(f"{left}.{c}").eqNullSafe(F.col(f"{right}.{c}"))
    return found


def changed_rows(stored: DataFrame, newest: DataFrame, keys: list[str]) -> DataFrame:
    """Rows of ``newest`` that the table lacks or has with other values (then ``replaces`` is true)."""
    there = stored.select(*newest.columns, F.lit(True).alias("_there")).alias("s")
    rest = [c for c in newest.columns if c not in keys]
    joined = newest.alias("n").join(there, _same("n", "s", keys), "left")
    return joined.where(F.col("_there").isNull() | ~_same("n", "s", rest)).select("n.*", F.col("_there").isNotNull().alias("replaces"))


def with_changes(stored: DataFrame, changes: DataFrame, keys: list[str]) -> DataFrame:
    """The table's rows after the changes."""
    kept = stored.alias("s").join(changes.select(*keys).alias("c"), _same("s", "c", keys), "left_anti")
    return kept.unionByName(changes.select(*stored.columns))


class Refresh:
    """One refresh of the four tables; ``run`` stores them and counts what changed."""

    def __init__(self, store: SnapshotStore, work: str, at: _dt.datetime):
        self.store, self.work, self.at = store, work, at
        self.old = store.latest()
        self.new = Snapshot(parts={name: dict(parts) for name, parts in self.old.parts.items()})
        self.counts: dict[str, tuple[int, int]] = {}

    def _stored(self, df: DataFrame, name: str) -> DataFrame:
        tables.replace_table(df, f"{self.work}/{name}")
        return df.sparkSession.read.schema(df.schema).parquet(f"{self.work}/{name}")

    def _merge(self, name: str, schema: str, newest: DataFrame, keys: list[str], partition_by: str | None = None) -> DataFrame:
        """Merges the newest rows into a table and gives the changes."""
        stored = self.store.read(self.old, name, schema)
        newest = self._stored(newest, f"{name}-newest")
        near = tables.rows_in_partitions(stored, newest, [partition_by]) if partition_by else stored
        changes = self._stored(stamp(changed_rows(near, newest, keys), self.at), f"{name}-changes")
        n, replaced = changes.agg(F.count("*"), F.count_if("replaces")).first()
        self.counts[name] = n, replaced
        if n or name not in self.old.parts:
            touched = tables.rows_in_partitions(near, changes, [partition_by]) if partition_by else stored
            self.new.parts.setdefault(name, {}).update(self.store.write(name, with_changes(touched, changes, keys), partition_by, keys))
        return changes

    def _types(self, new: DataFrame) -> DataFrame:
        """Replaces the types that were published again; gives the changed rows."""
        stored = self.store.read(self.old, "measurement_type_dim", TYPES).drop("loaded_at")
        fetched = self._stored(models.latest_datatypes(new), "types-newest")
        rows = with_changes(stored, fetched, ["id"]).unionByName(models.seeds_frame(new.sparkSession)).distinct()
        rows = self._stored(rows, "types")
        self.counts["measurement_type_dim"] = difference(stored, rows, ["id", "name"])
        if any(self.counts["measurement_type_dim"]):
            self.new.parts["measurement_type_dim"] = self.store.write("measurement_type_dim", stamp(rows, self.at))
        return rows.exceptAll(stored).unionByName(stored.exceptAll(rows))

    def _temperatures(self, stations: DataFrame, types: DataFrame, facts: DataFrame) -> None:
        """Builds the mart anew in the months that changed readings, stations or types reach."""
        store = self.store
        fact = store.read(self.new, "measurement", FACTS).where(F.col("measurement_type_id").isin(models.TEMPERATURE_TYPES))
        touched = facts.where(F.col("measurement_type_id").isin(models.TEMPERATURE_TYPES)).select(FACT_PARTITION)
        for changes, key in ((stations, "station_id"), (types, "measurement_type_id")):
            touched = touched.unionByName(fact.join(changes.select(F.col("id").alias(key)), key, "left_semi").select(FACT_PARTITION))
        touched = self._stored(touched.distinct(), "touched")
        rows = models.temperature(
            tables.rows_in_partitions(fact, touched, [FACT_PARTITION]), store.read(self.new, "station_dim", STATIONS),
            store.read(self.new, "measurement_type_dim", TYPES), self.at)
        written = store.write("temperature", with_fact_partition(rows), FACT_PARTITION, models.FACT_KEYS)
        self.new.parts.setdefault("temperature", {}).update(written)
        after = store.read(Snapshot(parts={"temperature": written}), "temperature", TEMPERATURES)
        if not self.old.parts.get("temperature"):
            self.counts["temperature"] = after.count(), 0
            return
        before = tables.rows_in_partitions(store.read(self.old, "temperature", TEMPERATURES), touched, [FACT_PARTITION])
        self.counts["temperature"] = difference(before, after, [c for c in _columns(TEMPERATURES) if c != "loaded_at"])

    def run(self, msgs: DataFrame, until: _dt.datetime) -> list[tuple[str, int, int, int]]:
        """Takes in the messages published since the last refresh, up to and without ``until``.

        Gives name, rows, new and gone rows of each table.
        """
        new = msgs.where(F.col("publish_time") < F.lit(until))
        if self.old.until:
            new = new.where(F.col("publish_time") >= F.lit(self.old.until))
        stations = self._merge("station_dim", STATIONS, models.latest_stations(new).select(*models.STATION_COLUMNS), ["id"])
        types = self._types(new)
        newest = with_fact_partition(models.latest_readings(new).select(*models.FACT_KEYS, "measurement"))
        facts = self._merge("measurement", FACTS, newest, models.FACT_KEYS, FACT_PARTITION)
        self._temperatures(stations, types, facts)
        self.new.until = until
        self.store.commit(self.new)
        schemas = {"station_dim": STATIONS, "measurement_type_dim": TYPES, "measurement": FACTS, "temperature": TEMPERATURES}
        return [(name, self.store.read(self.new, name, schema).count(), *self.counts[name]) for name, schema in schemas.items()]


def refresh_months(msgs: DataFrame, root: str) -> DataFrame:
    """Refreshes the warehouse at ``root`` once for every month in which messages were published.

    Months that an earlier call has taken in are left out.  Returns one row per
    refresh and table: its rows afterwards, those that equal none before, and
    those before that equal none afterwards, load times aside.
    """
    spark = msgs.sparkSession
    store = SnapshotStore(spark, f"{root}/warehouse")
    # Every refresh reads a stretch of publish times, so the session's time zone doesn't matter.
    month = F.trunc(F.timestamp_seconds(F.floor(F.unix_seconds("publish_time") / 86400) * 86400 + 43200), "month")
    found = sorted(r[0] for r in msgs.where("publish_time IS NOT NULL").select(month.alias("m")).distinct().collect())
    report = []
    for first in found:
        following = (first + _dt.timedelta(days=32)).replace(day=1)
        until = _dt.datetime(following.year, following.month, 1, tzinfo=_dt.timezone.utc)
        known = store.latest().until
        if known and known.astimezone(_dt.timezone.utc) >= until:
            continue
        counts = Refresh(store, f"{root}/work-{first:%Y-%m}", load_time()).run(msgs, until)
        report += [(first, *row) for row in counts]
    return spark.createDataFrame(report, REPORT)


def incremental_refresh(spark: SparkSession, root: str) -> DataFrame:
    """What each month's messages changed in a warehouse that begins empty."""
    return refresh_months(messages(spark, root), tables.new_work_dir(spark, "incremental_refresh"))
