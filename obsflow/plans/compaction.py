"""Shrinking the landing table to the messages that a rebuild still needs.

The landing table only ever grows, with replaced versions and redelivered
copies.  Compaction moves those to an archive and leaves the newest message of
each key that the models keep, so a rebuild gives the same warehouse.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from obsflow.operators.decode import decode_datatypes
from obsflow.operators.keyed import latest_per_key
from obsflow.plans import models
from obsflow.plans.landing import messages
from obsflow.plans.sqlparts import MODELS_CTE
from obsflow.sources import tables
from obsflow.sources.messages import ENVELOPE, ENVELOPE_COLUMNS, record_type

KEPT, ARCHIVED = "landing", "archive"
COMPACTED = T.StructType(ENVELOPE.fields + [T.StructField("place", T.StringType()), T.StructField("record_type", T.StringType())])


def needed_messages(msgs: DataFrame) -> DataFrame:
    """Ids of the messages that the station, type and fact tables take their rows from.

    A NULL in a key is a value of its own, as in those tables, so the newest
    unreadable message of a record type can be among them.
    """
    version = ["publish_time", "message_id"]
    winners = [
        models.latest_stations(msgs),
        latest_per_key(decode_datatypes(msgs).select("id", *version), ["id"]),
        latest_per_key(models.typed_readings(msgs).select(*models.FACT_KEYS, *version), models.FACT_KEYS),
    ]
    return reduce(DataFrame.union, [rows.select("message_id") for rows in winners])


def compact(msgs: DataFrame, path: str) -> tuple[DataFrame, DataFrame]:
    """Writes the messages to ``path``, those needed apart from the rest; gives both.

    Rows with one ``message_id`` are copies, of which one is kept.  Copies are
    counted before the shuffle, so a message delivered very often is no burden.
    Both tables come from a single write that appears as a whole or not at all,
    and ``msgs`` stays as it is: a stop midway loses nothing.  The kept messages
    have a folder per ``record_type``, so decoding one type skips the others.
    """
    rest = [c for c in ENVELOPE_COLUMNS if c != "message_id"]
    distinct = msgs.groupBy("message_id").agg(F.any_value(F.struct(*rest)).alias("m"), F.count(F.lit(1)).alias("copies"))
    judged = distinct.join(needed_messages(msgs).withColumn("needed", F.lit(True)), "message_id", "left")
    rows = judged.select("message_id", "m.*", "needed", F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("copy"))
    kept = F.col("needed").isNotNull() & (F.col("copy") == 1)
    rows.select(
        *ENVELOPE_COLUMNS, F.when(kept, KEPT).otherwise(ARCHIVED).alias("place"), F.when(kept, record_type()).alias("record_type"),
    ).write.partitionBy("place", "record_type").parquet(path)
    stored = msgs.sparkSession.read.schema(COMPACTED).parquet(path)
    return stored.where(F.col("place") == KEPT).drop("place"), stored.where(F.col("place") == ARCHIVED).select(*ENVELOPE_COLUMNS)


def compact_landing(spark: SparkSession, root: str) -> DataFrame:
    """The landing table without the messages that no rebuild needs, which go to an archive."""
    kept, _ = compact(messages(spark, root), f"{tables.new_work_dir(spark, 'compact_landing')}/messages")
    return kept.select(*ENVELOPE_COLUMNS)


COMPACT_LANDING_SQL = f"""WITH {MODELS_CTE},
latest_types AS (
  SELECT message_id FROM datatypes QUALIFY row_number() OVER (PARTITION BY id ORDER BY publish_time DESC, message_id DESC) = 1
)
SELECT DISTINCT subscription_name, message_id, publish_time, data, attributes FROM weather_messages
WHERE message_id IN (SELECT message_id FROM station_dim UNION ALL SELECT message_id FROM latest_types
                     UNION ALL SELECT message_id FROM measurement_day)"""
