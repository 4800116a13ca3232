"""Session settings the jobs are designed for.

``recommended_conf`` returns settings to apply when building a session for
obsflow jobs; nothing in the library sets them behind the caller's back.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def recommended_conf(total_cores: int, checkpoint_dir: str | None = None) -> dict[str, str]:
    """Settings for a cluster with ``total_cores`` executor cores.

    * UTC session time zone: instants and local load times are read in UTC.
    * Adaptive execution with skew-join splitting and partition coalescing;
      dimension joins become broadcasts only below the measured size threshold.
    * Shuffle partitions at twice the core count; partitioned writes use this
      many range-partitioned tasks.
    * RocksDB state store: stream deduplication keeps every message id seen.
    * ``checkpoint_dir``: the shared folder for job tables and stream
      checkpoints.
    """
    conf = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.shuffle.partitions": str(max(2 * total_cores, 8)),
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        "spark.sql.parquet.compression.codec": "zstd",
    }
    if checkpoint_dir:
        conf["spark.checkpoint.dir"] = checkpoint_dir
    return conf


def builder(app_name: str, total_cores: int, checkpoint_dir: str | None = None) -> SparkSession.Builder:
    """A session builder with :func:`recommended_conf` applied."""
    b = SparkSession.builder.appName(app_name)
    for key, value in recommended_conf(total_cores, checkpoint_dir).items():
        b = b.config(key, value)
    return b
