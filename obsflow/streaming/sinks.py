"""Structured Streaming over the landing table.

Streams are file streams of landing messages.  Progress lives in a
checkpoint folder, so a stopped query resumes where it left off.  Outputs
are made safe against a replayed micro-batch in one of three ways:

* a file sink (exactly-once through its own commit log) for appends;
* ``foreachBatch`` writing into a folder named by the batch id, replaced
  whole on replay, for multi-output batches;
* ``foreachBatch`` merges that store what a batch changes, and the merged
  rows, before they touch the target; a replay puts the same rows in place.

No watermark is used: late and repeated messages are handled by keys and
versions, never dropped for their age.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from obsflow.operators.keyed import VERSION_ORDER, latest_per_key, load_time, newer_than, stamp
from obsflow.sources import tables
from obsflow.sources.messages import ENVELOPE, TYPE_FOLDER, record_type, with_type_folder


def message_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Landing messages below ``path`` as a file stream.

    ``path`` may be a folder of Parquet files or one Parquet file; a single
    file is streamed from its folder with a file-name filter.
    """
    reader = spark.readStream.schema(ENVELOPE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = jvm_path.getFileSystem(spark._jsc.hadoopConfiguration())
    if fs.exists(jvm_path) and fs.getFileStatus(jvm_path).isFile():
        return reader.option("pathGlobFilter", jvm_path.getName()).parquet(str(jvm_path.getParent()))
    return reader.parquet(path)


def _run(writer, checkpoint: str, once: bool) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime="10 seconds")
    return writer.start()


def land_stream(stream: DataFrame, path: str, checkpoint: str, once: bool = True) -> StreamingQuery:
    """Append the message stream to a landing table with a folder per record type.

    The file sink only adds files and records each batch in its commit log,
    so a restart neither loses nor repeats rows.
    """
    landed = with_type_folder(stream)
    writer = landed.writeStream.format("parquet").option("path", path).partitionBy(TYPE_FOLDER).outputMode("append")
    return _run(writer, checkpoint, once)


def dedup_stream(stream: DataFrame, path: str, checkpoint: str, once: bool = True) -> StreamingQuery:
    """Land each message id once, whenever its copies arrive.

    ``dropDuplicates`` keeps every seen id in the state store (no time bound,
    as copies may arrive days later); the file sink makes output exactly-once.
    """
    writer = (
        stream.dropDuplicates(["message_id"]).writeStream.format("parquet")
        .option("path", path).outputMode("append")
    )
    return _run(writer, checkpoint, once)


def overwrite_each_batch(path: str) -> Callable[[DataFrame, int], None]:
    """foreachBatch handler that replaces ``path`` with each batch's rows."""
    def handle(batch: DataFrame, _batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(path)
    return handle


def route_count_streams(stream: DataFrame, out: str, checkpoint: str, once: bool = True) -> list[StreamingQuery]:
    """Running messages and distinct message ids per record type.

    Two aggregations with small state: per-type row counts, and per-type
    counts after ``dropDuplicates`` on the message id.  Both emit their
    complete (one row per type) result, which replaces a small table.
    """
    typed = stream.withColumn("record_type", record_type(F.col("attributes")))
    counts = typed.groupBy("record_type").agg(F.count(F.lit(1)).alias("messages"))
    ids = typed.dropDuplicates(["message_id"]).groupBy("record_type").agg(
        F.count(F.lit(1)).alias("distinct_message_ids"))
    return [
        _run(counts.writeStream.outputMode("complete").foreachBatch(overwrite_each_batch(f"{out}/messages")),
             f"{checkpoint}/messages", once),
        _run(ids.writeStream.outputMode("complete").foreachBatch(overwrite_each_batch(f"{out}/distinct")),
             f"{checkpoint}/distinct", once),
    ]


def read_route_counts(spark: SparkSession, out: str) -> DataFrame:
    """Join the two running-count tables written by :func:`route_count_streams`."""
    m = spark.read.parquet(f"{out}/messages")
    d = spark.read.parquet(f"{out}/distinct")
    return m.join(d, m["record_type"].eqNullSafe(d["record_type"]), "full").select(
        F.coalesce(m["record_type"], d["record_type"]).alias("record_type"),
        F.coalesce(m["messages"], F.lit(0)).cast("bigint").alias("messages"),
        F.coalesce(d["distinct_message_ids"], F.lit(0)).cast("bigint").alias("distinct_message_ids"),
    )


def per_batch_folder(path: str, batch_id: int) -> str:
    """Folder holding one micro-batch's output; a replay replaces it whole."""
    return f"{path}/batch_id={batch_id:012d}"


def read_batches(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """All per-batch outputs under ``path`` (batch folders become a column)."""
    reader = spark.read
    if schema:
        reader = reader.schema(schema)
    return reader.parquet(path).drop("batch_id")


def _null_safe_join(left: DataFrame, right: DataFrame, keys: list[str]) -> Column:
    cond = F.lit(True)
    for k in keys:
        cond = cond & left[k].eqNullSafe(right[k])
    return cond


def merge_newest(
    spark: SparkSession,
    path: str,
    incoming: DataFrame,
    keys: list[str],
    staging: str,
    at: _dt.datetime | None = None,
    partition_by: list[str] | None = None,
    schema: str | None = None,
) -> int:
    """Keep, per key, the newest version among the stored and incoming rows.

    ``incoming`` carries the table's columns except ``loaded_at``.  Only keys
    whose incoming version is strictly newer than the stored one are
    written (stamped with ``at``).  Keys compare NULL-safe.  With
    ``partition_by`` only touched partitions are rewritten.  Returns the number
    of rows written; the written rows stay readable at ``<staging>/changed``.

    ``staging`` belongs to one batch.  A call repeated after a stop at any
    point uses the complete copies it finds there and puts them in place
    again, so it neither needs the half-written target nor finds other changes.
    """
    at = at or load_time()

    def current() -> DataFrame:
        stored = (spark.read.schema(schema) if schema else spark.read).parquet(path)
        return stored.select(*[c for c in stored.columns if c not in (partition_by or [])], *(partition_by or []))

    def newer() -> DataFrame:
        table = current()
        # Stored once: both the touched partitions and the comparison read it.
        tables.replace_table(latest_per_key(incoming, keys, VERSION_ORDER), f"{staging}/newest")
        best = spark.read.schema(incoming.schema).parquet(f"{staging}/newest")
        # Only the partitions the batch touches can hold its keys.
        candidates = tables.rows_in_partitions(table, best, partition_by) if partition_by else table
        stored = candidates.select(*keys, *[F.col(c).alias(f"_old_{c}") for c in VERSION_ORDER])
        joined = best.join(stored, _null_safe_join(best, stored, keys), "left")
        rows = joined.where(
            F.col("_old_publish_time").isNull()
            | newer_than(best["publish_time"], best["message_id"], F.col("_old_publish_time"), F.col("_old_message_id"))
        ).select(*[best[c] for c in best.columns])
        return stamp(rows, at).select(*table.columns)

    changed = tables.stored_once(spark, f"{staging}/changed", newer)
    written = changed.count()
    if written == 0:
        return 0

    def merged() -> DataFrame:
        table = current()
        base = tables.rows_in_partitions(table, changed, partition_by) if partition_by else table
        return base.join(changed.select(*keys), _null_safe_join(base, changed, keys), "left_anti").unionByName(changed)

    tables.replace_from(tables.stored_once(spark, f"{staging}/merged", merged), path, partition_by,
                        dynamic=bool(partition_by), cluster_by=keys)
    return written


def batch_staging(spark: SparkSession, root: str) -> Callable[[int], str]:
    """Names the staging folder of each batch below ``root``.

    Once a batch begins, the one before it is committed and never replayed, so
    the folder that this stream filled for it is removed.  ``root`` belongs with the
    stream's checkpoint: batch numbers start anew without it.
    """
    last: list[str] = []

    def folder(batch_id: int) -> str:
        path = f"{root}/{batch_id:012d}"
        if last and last[0] != path:
            old = spark._jvm.org.apache.hadoop.fs.Path(last[0])
            old.getFileSystem(spark._jsc.hadoopConfiguration()).delete(old, True)
        last[:] = [path]
        return path

    return folder


def start_foreach(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str,
                  once: bool = True) -> StreamingQuery:
    """Start a ``foreachBatch`` query on ``stream`` with its checkpoint."""
    return _run(stream.writeStream.foreachBatch(handler), checkpoint, once)
