"""Snapshots of a group of stored tables.

A snapshot lists, for every table, the folders that hold its rows now, one per
partition.  A writer adds folders and then a new list; it never changes or
removes what an older list names.  So partitions that a refresh doesn't touch are
taken over without being read, readers keep the tables they began with, and a
refresh that stops half-way leaves the last snapshot as it was.

The lists are small Parquet tables.  One writer at a time is assumed.
"""

from __future__ import annotations

import datetime as _dt
import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from obsflow.sources import tables

LIST = "table_name string, partition string, batch string, until timestamp"


@dataclass
class Snapshot:
    """Live folders of each table, and the publish time up to which messages are in them."""

    until: _dt.datetime | None = None
    parts: dict[str, dict[str, str]] = field(default_factory=dict)


class SnapshotStore:
    """Tables below ``root`` that change together, from one snapshot to the next."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root

    def _folders(self, path: str) -> list[str]:
        """Names of the folders in ``path``."""
        p = self.spark._jvm.org.apache.hadoop.fs.Path(path)
        fs = p.getFileSystem(self.spark._jsc.hadoopConfiguration())
        return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory()) if fs.exists(p) else []

    def latest(self) -> Snapshot:
        """The last complete snapshot; an empty one before the first."""
        for name in reversed(self._folders(f"{self.root}/snapshots")):
            path = f"{self.root}/snapshots/{name}"
            if tables.path_exists(self.spark, f"{path}/_SUCCESS"):
                found = Snapshot()
                for row in self.spark.read.schema(LIST).parquet(path).collect():
                    found.until = row.until
                    found.parts.setdefault(row.table_name, {})[row.partition] = row.batch
                return found
        return Snapshot()

    def read(self, snapshot: Snapshot, name: str, schema: str) -> DataFrame:
        """The rows of a table as the snapshot has them; none if it isn't there."""
        folders = [f"{self.root}/{name}/batch={batch}/{partition}" for partition, batch in snapshot.parts.get(name, {}).items()]
        if not folders:
            return self.spark.createDataFrame([], schema)
        reader = self.spark.read.schema(f"{schema}, batch string").option("basePath", f"{self.root}/{name}")
        return reader.parquet(*folders).drop("batch")

    def write(self, name: str, rows: DataFrame, partition_by: str | None = None, cluster_by: list[str] | None = None) -> dict[str, str]:
        """Stores rows beside the table's others; gives their folders for a later :meth:`commit`."""
        batch = uuid.uuid4().hex
        path = f"{self.root}/{name}/batch={batch}"
        if partition_by:
            tables.write_spread(rows, path, partition_by, cluster_by or [partition_by])
        else:
            tables.replace_table(rows, path)
        return dict.fromkeys(self._folders(path) if partition_by else [""], batch)

    def commit(self, snapshot: Snapshot) -> None:
        """Makes ``snapshot`` the latest."""
        number = int((self._folders(f"{self.root}/snapshots") or ["-1"])[-1]) + 1
        rows = [(name, partition, batch, snapshot.until) for name, parts in snapshot.parts.items() for partition, batch in parts.items()]
        self.spark.createDataFrame(rows, LIST).coalesce(1).write.parquet(f"{self.root}/snapshots/{number:08d}")


def difference(before: DataFrame, after: DataFrame, columns: list[str]) -> tuple[int, int]:
    """How many rows are only in ``after`` and only in ``before``; NULL equals NULL."""
    signed = after.select(*columns, F.lit(1).alias("_n")).unionByName(before.select(*columns, F.lit(-1).alias("_n")))
    counts = signed.groupBy(*columns).agg(F.sum("_n").alias("_n"))
    found = counts.agg(F.sum(F.greatest("_n", F.lit(0))), F.sum(F.greatest(-F.col("_n"), F.lit(0)))).first()
    return found[0] or 0, found[1] or 0
