"""Reading the warehouse tables and writing rebuilt or merged ones.

Tables are Parquet folders (or single files) under a root path, one per
name.  Writes follow two rules:

* a table is never overwritten while the same plan still reads it: merged
  rows go to a staging folder first and the target is replaced from there;
* a fact partitioned by date is replaced only in the dates a merge touched
  (dynamic partition overwrite).

This is single-writer and not atomic: a failure between staging and
replacement leaves the staged copy, from which the write can be repeated.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Names of the input tables of the weather warehouse.
WEATHER_MESSAGES = "weather_messages"
FETCH_REQUESTS = "fetch_requests"
API_PAGES = "api_pages"
STORED_STATIONS = "stored_stations"
STORED_MEASUREMENTS = "stored_measurements"
INGEST_RUNS = "ingest_runs"
API_RECORDS = "api_records"
API_FAULTS = "api_faults"


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under ``root`` (``<root>/<name>.parquet``)."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` from ``root``."""
    return spark.read.parquet(table_path(root, name))


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and job state.

    Taken from the SparkContext checkpoint directory or the
    ``spark.checkpoint.dir`` setting, else the warehouse folder, which a
    cluster shares too.  Jobs that store tables or streaming checkpoints put
    them below it, so that every executor can reach them.
    """
    sc = spark.sparkContext
    found = sc.getCheckpointDir() or sc.getConf().get("spark.checkpoint.dir", None)
    return (found or spark.conf.get("spark.sql.warehouse.dir")).rstrip("/")


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder below the checkpoint root for one job run."""
    return f"{checkpoint_root(spark)}/obsflow/{label}-{uuid.uuid4().hex[:12]}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists at ``path`` in any file system Spark can reach."""
    p = spark._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark._jsc.hadoopConfiguration()).exists(p)


def _clustered(df: DataFrame, partition_by: list[str], cluster_by: list[str] | None) -> DataFrame:
    """Range-partition rows on the partition and clustering columns.

    Range boundaries may fall inside one partition value, so a month (or a
    station) holding a large share of the rows is split across tasks, and
    each file holds a sorted slice whose row-group statistics let filters on
    the clustering columns skip data.  The task count is the session's
    shuffle partition count (a fixed count is not coalesced away).
    """
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cols = [*partition_by, *(cluster_by or [])]
    return df.repartitionByRange(n, *cols).sortWithinPartitions(*cols)


def replace_table(df: DataFrame, path: str, partition_by: list[str] | None = None,
                  cluster_by: list[str] | None = None) -> None:
    """Rebuild a table in full from ``df`` (which must not read ``path``)."""
    if partition_by:
        df = _clustered(df, partition_by, cluster_by)
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_spread(df: DataFrame, path: str, partition_by: str, cluster_by: list[str]) -> None:
    """Write a new partitioned table in one pass over ``df``.

    Range boundaries would need a pass of their own.  Instead the rows of each
    partition value go to a sixteenth of the tasks, by a hash of their keys.
    """
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    share = F.pmod(F.xxhash64(*cluster_by), F.lit(max(n // 16, 1)))
    spread = df.repartition(n, partition_by, share).sortWithinPartitions(partition_by, *cluster_by)
    spread.write.partitionBy(partition_by).parquet(path)


def staged_replace(
    df: DataFrame,
    path: str,
    staging: str,
    partition_by: list[str] | None = None,
    dynamic: bool = False,
    cluster_by: list[str] | None = None,
) -> None:
    """Write ``df`` to ``staging``, then replace ``path`` from the staged copy.

    ``df`` may read ``path`` itself (as a merge does).  The staged copy is
    unpartitioned; the final write lays the rows out.  With ``dynamic`` only
    the partitions present in ``df`` are replaced; others stay as they are.
    """
    replace_table(df, staging)
    replace_from(df.sparkSession.read.parquet(staging).select(*df.columns), path, partition_by, dynamic, cluster_by)


def stored_once(spark: SparkSession, path: str, rows: Callable[[], DataFrame]) -> DataFrame:
    """The table at ``path``, built from ``rows`` unless a complete copy is there already."""
    if not path_exists(spark, f"{path}/_SUCCESS"):
        replace_table(rows(), path)
    return spark.read.parquet(path)


def replace_from(staged: DataFrame, path: str, partition_by: list[str] | None = None, dynamic: bool = False,
                 cluster_by: list[str] | None = None) -> None:
    """Replace ``path``, or with ``dynamic`` only the partitions present, by stored rows.

    ``staged`` must not read ``path``; the call can then be repeated after a stop.
    """
    if partition_by:
        staged = _clustered(staged, partition_by, cluster_by)
    writer = staged.write.mode("overwrite")
    if dynamic:
        writer = writer.option("partitionOverwriteMode", "dynamic")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def publish_view(spark: SparkSession, name: str, query: str, comment: str) -> None:
    """Create or replace a view in the catalog, with a description.

    ``query`` reads stored tables only (see :func:`sql_name`), so the view always
    shows their rows as they are now.
    """
    text = comment.replace("\\", "\\\\").replace("'", "\\'")
    spark.sql(f"CREATE OR REPLACE VIEW {name} COMMENT '{text}' AS {query}")


def sql_name(path: str) -> str:
    """How SQL names the Parquet table at ``path``."""
    return "parquet.`" + path.replace("`", "``") + "`"


def rows_in_partitions(table: DataFrame, touched: DataFrame, partition_by: list[str]) -> DataFrame:
    """Rows of a partitioned ``table`` whose partition values occur in ``touched``.

    The distinct partition values of ``touched`` (at most one per partition,
    so bounded by the table's partition count, never by its rows) become a
    static partition filter: the scan lists and reads only those partitions.
    NULL partition values select the NULL partition.
    """
    values = [tuple(r) for r in touched.select(*partition_by).distinct().collect()]
    if len(partition_by) == 1:
        (c,) = partition_by
        present = [v for (v,) in values if v is not None]
        cond = F.col(c).isin(present) if present else F.lit(False)
        if any(v is None for (v,) in values):
            cond = cond | F.col(c).isNull()
        return table.where(cond)
    cond = F.lit(False)
    for value in values:
        match = F.lit(True)
        for c, v in zip(partition_by, value):
            match = match & (F.col(c).isNull() if v is None else F.col(c) == F.lit(v))
        cond = cond | match
    return table.where(cond)
