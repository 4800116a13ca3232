"""The landing table: one row per message delivered from the topic.

Every record from the weather API is published as one message whose payload
(``data``) is UTF-8 JSON and whose ``attributes`` JSON names the record
type.  Messages of all types share this five-column envelope.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from obsflow.functions.json import sorted_json, string_key

ENVELOPE = T.StructType(
    [
        T.StructField("subscription_name", T.StringType()),
        T.StructField("message_id", T.StringType()),
        T.StructField("publish_time", T.TimestampType()),
        T.StructField("data", T.BinaryType()),
        T.StructField("attributes", T.StringType()),
    ]
)
ENVELOPE_COLUMNS = [f.name for f in ENVELOPE.fields]

# Record types the pipeline decodes, named as the attribute value.
DATATYPE = "datatype"
STATION = "station"
MEASUREMENT = "measurement"


def read_messages(spark: SparkSession, path: str, streaming: bool = False) -> DataFrame:
    """Scan a landing table (Parquet) with the fixed envelope schema.

    With ``streaming=True`` the same path is read as a file stream.  Extra
    columns of the files (such as a stored ``record_type``) are ignored.
    """
    if streaming:
        return spark.readStream.schema(ENVELOPE).parquet(path)
    return spark.read.parquet(path).select(*ENVELOPE_COLUMNS)


def record_type(attributes: Column | str = "attributes") -> Column:
    """Record type named by the ``attributes`` JSON, NULL when unreadable."""
    return string_key(attributes, "record_type")


def attributes_for(record_type_value: Column) -> Column:
    """The ``attributes`` JSON text that tags a message with its type."""
    return F.to_json(F.create_map(F.lit("record_type"), record_type_value))


def encode_messages(
    records: DataFrame,
    record_type_value: str | Column,
    message_id: Column,
    publish_time: Column,
    fields: list[str] | None = None,
    subscription_name: str | Column | None = None,
) -> DataFrame:
    """Turn rows into landing messages with sorted-key JSON payloads.

    ``fields`` (default: all columns) become the keys of the payload object,
    written in sorted order with NULLs kept as JSON null.
    """
    names = sorted(fields if fields is not None else records.columns)
    payload = F.to_json(
        F.struct(*[F.col(n) for n in names]), {"ignoreNullFields": "false"}
    )
    rt = F.lit(record_type_value) if isinstance(record_type_value, str) else record_type_value
    sub = subscription_name if subscription_name is not None else F.lit(None).cast("string")
    if isinstance(sub, str):
        sub = F.lit(sub)
    return records.select(
        sub.alias("subscription_name"),
        message_id.alias("message_id"),
        publish_time.alias("publish_time"),
        F.encode(payload, "UTF-8").alias("data"),
        attributes_for(rt).alias("attributes"),
    )


def encode_variant_messages(
    records: DataFrame,
    record: Column,
    record_type_value: Column,
    message_id: Column,
    publish_time: Column,
    subscription_name: Column,
) -> DataFrame:
    """Messages whose payload is a VARIANT record written as sorted-key JSON."""
    return records.select(
        subscription_name.alias("subscription_name"),
        message_id.alias("message_id"),
        publish_time.alias("publish_time"),
        F.encode(sorted_json(record), "UTF-8").alias("data"),
        attributes_for(record_type_value).alias("attributes"),
    )


def with_record_type(messages: DataFrame) -> DataFrame:
    """Envelope plus a ``record_type`` column read from ``attributes``."""
    return messages.withColumn("record_type", record_type(F.col("attributes")))


# Folders of the landing table are named by record type.  The type is stored in the
# files too, as a folder can't tell an empty type from a missing one.
TYPE_FOLDER = "landed_type"


def with_type_folder(messages: DataFrame) -> DataFrame:
    """Messages as a landing table stores them, partitioned by ``TYPE_FOLDER``."""
    typed = with_record_type(messages.select(*ENVELOPE_COLUMNS))
    return typed.withColumn(TYPE_FOLDER, F.col("record_type"))


def land_messages(messages: DataFrame, path: str) -> None:
    """Append messages, untransformed, to a landing table at ``path``.

    Each file holds one record type, so scans of one type skip the others by
    folder or by the files' statistics.  Files are only added, never rewritten.
    """
    with_type_folder(messages).write.mode("append").partitionBy(TYPE_FOLDER).parquet(path)


LANDED = T.StructType(ENVELOPE.fields + [T.StructField("record_type", T.StringType())])


def read_landed(spark: SparkSession, path: str) -> DataFrame:
    """Read a landing table written by :func:`land_messages`, types kept."""
    return spark.read.schema(LANDED).parquet(path).drop(TYPE_FOLDER)
