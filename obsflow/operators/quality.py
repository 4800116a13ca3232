"""Data-quality checks: key tests, duplicate deliveries and payload profiles.

A key test runs as one ``groupBy(key).count()`` per table, which yields both
the unique and the not-null failure counts in one pass.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from obsflow.functions.dates import iso_day
from obsflow.functions.json import parse_object, utf8_text
from obsflow.operators.decode import payload_problem
from obsflow.sources.messages import record_type


def fact_key(df: DataFrame) -> Column:
    """The declared fact key: station, type and yyyy-MM-dd date, concatenated."""
    return F.concat(
        F.col("station_id"), F.col("measurement_type_id"), iso_day(F.col("measurement_date"))
    )


def duplicate_keys(df: DataFrame, key: Column | str) -> DataFrame:
    """Non-NULL key values that occur in more than one row, with counts."""
    k = F.col(key) if isinstance(key, str) else key
    return (
        df.select(k.alias("key")).where(F.col("key").isNotNull())
        .groupBy("key").count().where(F.col("count") > 1)
    )


def null_keys(df: DataFrame, key: Column | str) -> DataFrame:
    """Rows whose key is NULL."""
    k = F.col(key) if isinstance(key, str) else key
    return df.where(k.isNull())


def key_checks(df: DataFrame, table_name: str, key: Column | str) -> DataFrame:
    """The unique and not-null tests of one table, as two report rows."""
    k = F.col(key) if isinstance(key, str) else key
    counts = df.groupBy(k.alias("key")).agg(F.count(F.lit(1)).alias("n"))
    summary = counts.agg(
        F.count(F.when(F.col("key").isNotNull() & (F.col("n") > 1), True)).alias("unique"),
        F.coalesce(F.sum(F.when(F.col("key").isNull(), F.col("n"))), F.lit(0)).alias("not_null"),
    )
    rows = summary.select(
        F.explode(
            F.array(
                F.struct(F.lit("unique").alias("check_name"), F.col("unique").cast("bigint").alias("failures")),
                F.struct(F.lit("not_null").alias("check_name"), F.col("not_null").cast("bigint").alias("failures")),
            )
        ).alias("c")
    )
    return rows.select(
        F.lit(table_name).alias("table_name"),
        "c.check_name",
        "c.failures",
        (F.col("c.failures") == 0).alias("passed"),
    )


def check_report(checks: list[tuple[str, DataFrame, Column | str]]) -> DataFrame:
    """Run the declared key tests: one row per table and check with its verdict."""
    out = None
    for name, df, key in checks:
        part = key_checks(df, name, key)
        out = part if out is None else out.unionByName(part)
    return out


def duplicate_deliveries(messages: DataFrame) -> DataFrame:
    """Message ids delivered more than once, with the number of copies."""
    return (
        messages.groupBy("message_id").agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
    )


def route_counts(messages: DataFrame) -> DataFrame:
    """Messages and distinct message ids per record type (NULL is one group)."""
    rt = F.col("record_type") if "record_type" in messages.columns else record_type(F.col("attributes"))
    return messages.groupBy(rt.alias("record_type")).agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_distinct("message_id").alias("distinct_message_ids"),
    )


def payload_quarantine(messages: DataFrame, keep_data: bool = False) -> DataFrame:
    """Messages whose payload is not one readable JSON object, with the reason."""
    extra = ["data"] if keep_data else []
    checked = messages.select(
        "message_id", "publish_time", *extra,
        F.inline(F.array(F.struct(
            record_type(F.col("attributes")).alias("record_type"),
            payload_problem(F.col("data")).alias("reason"),
        ))),
    )
    return checked.where(F.col("reason").isNotNull()).select(
        "message_id", "publish_time", "record_type", "reason", *extra)


def payload_key_profile(messages: DataFrame) -> DataFrame:
    """Rows per record type and top-level payload key present in them."""
    obj = parse_object(utf8_text(F.col("data")))
    keys = F.map_keys(F.try_variant_get(obj, "$", "map<string,variant>"))
    return (
        messages.select(record_type(F.col("attributes")).alias("record_type"), F.explode(keys).alias("payload_key"))
        .groupBy("record_type", "payload_key")
        .agg(F.count(F.lit(1)).alias("messages"))
    )


def concatenated_key_collisions(fact: DataFrame) -> DataFrame:
    """Concatenated fact keys produced by more than one distinct key tuple."""
    tuples = (
        fact.where(F.col("station_id").isNotNull() & F.col("measurement_type_id").isNotNull()
                   & F.col("measurement_date").isNotNull())
        .select("station_id", "measurement_type_id", "measurement_date").distinct()
    )
    return (
        tuples.groupBy(fact_key(tuples).alias("concat_key"))
        .agg(F.count(F.lit(1)).alias("tuples"))
        .where(F.col("tuples") > 1)
    )
