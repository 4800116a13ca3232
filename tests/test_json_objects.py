"""A payload is read only when it is one complete JSON object."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from obsflow.functions.json import (
    field,
    field_text,
    number_of_text,
    number_value,
    parse_object,
    string_key,
    text_of_text,
    text_value,
)

# Payloads made up for the test, with the text under "a" or None where the payload is refused.
PAYLOADS = [
    ('{"a":"1"}', "1"),
    (' \n{"a":"1", "b":[{"c":2}]}\t', "1"),
    ('{"a":"}] [{"}', "}] [{"),
    ('{"a":"1"}}', None),
    ('{"a":"1"} {"b":2}', None),
    ('{"a":"1"},{"b":2}', None),
    ('{"a":"1"}] [{"b":2}', None),
    ('{"a":"1"} x', None),
    ('[{"a":"1"}]', None),
    ('{"a":"1"', None),
    ("", None),
    (None, None),
]


@pytest.mark.parametrize("codegen", ["CODEGEN_ONLY", "NO_CODEGEN"])
def test_only_one_complete_object_is_read(spark, codegen):
    rows = spark.createDataFrame([(i, text) for i, (text, _) in enumerate(PAYLOADS)], "i int, text string")
    spark.conf.set("spark.sql.codegen.factoryMode", codegen)
    try:
        parsed = rows.repartition(2).select("i", parse_object("text").alias("v"))
        found = {r.i: r for r in parsed.select("i", F.col("v").isNotNull().alias("read"), text_value(field(F.col("v"), "a")).alias("a")).collect()}
    finally:
        spark.conf.unset("spark.sql.codegen.factoryMode")
    assert [found[i].a for i in range(len(PAYLOADS))] == [a for _, a in PAYLOADS]
    assert [found[i].read for i in range(len(PAYLOADS))] == [a is not None for _, a in PAYLOADS]


def test_fields_read_as_text_equal_their_values(spark):
    # Payloads and envelopes made up for the test.
    values = ['"x"', '"{x"', '"[1]"', '{"b":1}', "[1]", "null", "true", "1.50", "-10.3", "7", "1e5", "1e999", '"12.5"', '"12,5"', '"Infinity"', '""']
    rows = spark.createDataFrame([('{"a":%s}' % v,) for v in values] + [("{}",), (None,)], "text string")
    value, text = field(F.col("v"), "a"), field_text(F.col("v"), "a")
    found = rows.select(parse_object("text").alias("v")).select(
        text_value(value).eqNullSafe(text_of_text(text, value)), number_value(value).eqNullSafe(number_of_text(text, value)))
    assert {tuple(r) for r in found.collect()} == {(True, True)}


def test_the_record_type_of_plain_and_other_envelopes(spark):
    envelopes = [('{"type":"station"}', "station"), ('{"type":""}', ""), ('{"type": "station"}', "station"), ('{"type":"st\\u0061tion"}', "station"),
                 ('{"type":"a","x":"b"}', "a"), ('{"type":"a"} x', None), ('{"type":1}', None), ('{"type":"a"}\n', "a"), ("{}", None), (None, None)]
    rows = spark.createDataFrame([(i, text) for i, (text, _) in enumerate(envelopes)], "i int, text string")
    found = dict(map(tuple, rows.select("i", string_key("text", "type")).collect()))
    assert [found[i] for i in range(len(envelopes))] == [t for _, t in envelopes]
