"""Routing and decoding landed messages (schema on read).

``route`` keeps one record type; ``decode`` parses each payload once and
projects the requested fields next to the envelope metadata.  Payloads that
are NULL, not UTF-8 or not one JSON object give NULL fields, never errors,
so the views read every landed row.  ``typed_measurements`` then names and
types the reading fields for the fact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from obsflow.functions.dates import lenient_day, strict_day
from obsflow.functions.json import (
    DECIMAL_NUMBER,
    field,
    field_text,
    is_json_string,
    number_of_text,
    number_value,
    parse_object,
    text_of_text,
    text_value,
    utf8_text,
)
from obsflow.sources.messages import DATATYPE, MEASUREMENT, STATION, record_type

META = ["subscription_name", "message_id", "publish_time", "attributes"]

# Payload fields of each record type: (payload key, output name, kind).
DATATYPE_FIELDS = [("name", "name", "text"), ("id", "id", "text")]
STATION_FIELDS = [
    ("elevation", "elevation", "number"),
    ("latitude", "latitude", "number"),
    ("longitude", "longitude", "number"),
    ("name", "name", "text"),
    ("id", "id", "text"),
]
MEASUREMENT_FIELDS = [
    ("attributes", "measurement_attributes", "text"),
    ("datatype", "datatype", "text"),
    ("date", "date", "text"),
    ("station", "station", "text"),
    ("value", "value", "number"),
]
FIELDS = {DATATYPE: DATATYPE_FIELDS, STATION: STATION_FIELDS, MEASUREMENT: MEASUREMENT_FIELDS}


def route(messages: DataFrame, record_type_value: str) -> DataFrame:
    """Messages whose attributes name ``record_type_value`` exactly.

    A landing table that stores ``record_type`` as a partition column is
    filtered on it directly, so the scan skips other types' files.
    """
    if "record_type" in messages.columns:
        return messages.where(F.col("record_type") == record_type_value)
    return messages.where(record_type(F.col("attributes")) == record_type_value)


def with_payload(messages: DataFrame, name: str = "_payload") -> DataFrame:
    """Add the payload parsed once as a VARIANT object (NULL if unreadable)."""
    return messages.withColumn(name, parse_object(utf8_text(F.col("data"))))


def payload_fields(payload: Column, fields: list[tuple[str, str, str]]) -> list[Column]:
    """Projection of decoded fields from a parsed payload."""
    out = []
    for key, name, kind in fields:
        v = field(payload, key)
        out.append((number_value(v) if kind == "number" else text_value(v)).alias(name))
    return out


def decode(messages: DataFrame, record_type_value: str, fields=None, readable_only: bool = False) -> DataFrame:
    """Route to one record type and unpack its payload fields.

    One row per landed row (redelivered copies included): envelope
    metadata without ``data``, then the fields of the record type.  With
    ``readable_only`` rows whose payload is not one JSON object are left out.

    The payload is parsed once and each field's text is looked up once; the
    typed values are derived from that text.  Only text that looks like a nested
    or an infinite value needs a look at the kind of the field.

    The fields leave through ``inline`` of a one-element array.  Catalyst
    pushes a filter through projections by inlining their expressions, so a
    later ``station IS NOT NULL`` would otherwise re-parse the payload below
    the projections; a filter on generated columns stays above the
    generator, after the single parse.
    """
    fields = fields if fields is not None else FIELDS[record_type_value]
    parsed = route(messages, record_type_value).select(
        *META, parse_object(utf8_text(F.col("data"))).alias("_payload"))
    texts = parsed.select("*", *[field_text(F.col("_payload"), key).alias(f"_t{i}") for i, (key, _, _) in enumerate(fields)])
    out = []
    for i, (key, name, kind) in enumerate(fields):
        text, value = F.col(f"_t{i}"), field(F.col("_payload"), key)
        out.append((number_of_text(text, value) if kind == "number" else text_of_text(text, value)).alias(name))
    if readable_only:
        read = texts.select(*META, F.inline(F.array(F.struct(*out, F.col("_payload").isNotNull().alias("_read")))))
        return read.where("_read").drop("_read")
    return texts.select(*META, F.inline(F.array(F.struct(*out))))


def decode_datatypes(messages: DataFrame) -> DataFrame:
    """Measurement-type messages: envelope plus ``name`` and ``id``."""
    return decode(messages, DATATYPE)


def decode_stations(messages: DataFrame) -> DataFrame:
    """Station messages: envelope plus elevation, coordinates, name and id."""
    return decode(messages, STATION)


def decode_measurements(messages: DataFrame) -> DataFrame:
    """Reading messages: envelope plus flags, type, date text, station, value."""
    return decode(messages, MEASUREMENT)


def typed_measurements(decoded: DataFrame, strict: bool = False, keep: tuple[str, ...] = ()) -> DataFrame:
    """Name and type decoded readings as fact columns.

    ``measurement_date`` is the first 10 characters of ``date`` read as
    yyyy-MM-dd.  Leniently (the default) bad text becomes NULL; with
    ``strict=True`` a present but unreadable date raises an error.  Values are
    already doubles or NULL after decoding.  Columns in ``keep`` stay as they are.
    """
    day = strict_day(F.col("date")) if strict else lenient_day(F.col("date"))
    return decoded.select(
        *keep,
        "message_id",
        "publish_time",
        F.col("station").alias("station_id"),
        F.col("datatype").alias("measurement_type_id"),
        day.alias("measurement_date"),
        F.col("value").alias("measurement"),
    )


def payload_problem(data: Column) -> Column:
    """Why a payload cannot be read: 'null', 'invalid_utf8', 'not_object'.

    NULL when the payload is one readable JSON object.
    """
    text = utf8_text(data)
    return (
        F.when(data.isNull(), F.lit("null"))
        .when(text.isNull(), F.lit("invalid_utf8"))
        .when(parse_object(text).isNull(), F.lit("not_object"))
    )


def unreadable_values(messages: DataFrame) -> DataFrame:
    """``record_type`` and ``message_id`` of messages with text where a strict cast needs a value.

    That is a JSON string that isn't a whole decimal number in a numeric field, or
    a reading's date whose first 10 characters aren't a yyyy-MM-dd date.
    """
    kind = F.col("record_type") if "record_type" in messages.columns else record_type(F.col("attributes"))
    parsed = with_payload(messages.select("message_id", "data", kind.alias("record_type")).where(F.col("record_type").isin(list(FIELDS))))
    bad = F.lit(False)
    for name, fields in FIELDS.items():
        for key, _, sort in fields:
            if sort == "number":
                value = field(F.col("_payload"), key)
                text = F.try_variant_get(value, "$", "string")
                bad = bad | ((F.col("record_type") == name) & F.coalesce(is_json_string(value) & ~text.rlike(DECIMAL_NUMBER), F.lit(False)))
    day = text_value(field(F.col("_payload"), "date"))
    bad = bad | ((F.col("record_type") == MEASUREMENT) & day.isNotNull() & lenient_day(day).isNull())
    return parsed.where(bad).select("record_type", "message_id")


def cast_failures(messages: DataFrame) -> DataFrame:
    """Reading fields whose text is present but fails a strict cast.

    ``value`` fails when it is a JSON string that is not a whole decimal
    number; ``date`` fails when its first 10 characters are not a valid
    yyyy-MM-dd date.  One row per message and failing field, with the text.
    """
    routed = with_payload(route(messages, MEASUREMENT))
    value = field(F.col("_payload"), "value")
    value_text = F.try_variant_get(value, "$", "string")
    date_text = text_value(field(F.col("_payload"), "date"))
    bad_value = is_json_string(value) & ~value_text.rlike(DECIMAL_NUMBER)
    bad_date = date_text.isNotNull() & lenient_day(date_text).isNull()
    failures = F.array(
        F.when(bad_value, F.struct(F.lit("value").alias("field"), value_text.alias("raw"))),
        F.when(bad_date, F.struct(F.lit("date").alias("field"), date_text.alias("raw"))),
    )
    return (
        routed.select("message_id", F.explode(F.filter(failures, lambda x: x.isNotNull())).alias("f"))
        .select("message_id", "f.field", "f.raw")
    )
