"""Column expressions that read JSON text the way the landing views need it.

A payload is parsed once into a VARIANT (``try_parse_json``) and every field
is read from that value, so five fields cost one parse.  The rules:

* a payload counts only when it is valid UTF-8 and one whole JSON object;
* a text field is the JSON string (escapes resolved), or the JSON text of a
  number or boolean; JSON null, objects, arrays and absent keys give NULL;
* a numeric field is a double from a JSON number, or from a JSON string that
  is a plain decimal number as a whole (``"12.5"`` yes, ``"12,5"`` no).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A JSON string is accepted as a number only when it matches this whole.
DECIMAL_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

# JSON whitespace that may surround a document.
_JSON_SPACE = " \t\r\n"
# Nothing can follow an object whose first closing brace ends the text.
_FLAT_OBJECT = r"\A[ \t\r\n]*\{[^}]*\}[ \t\r\n]*\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utf8_text(data: Column | str) -> Column:
    """Binary payload as a string, or NULL when the bytes are not valid UTF-8."""
    return F.try_validate_utf8(_col(data).cast("string"))


def parse_object(text: Column | str) -> Column:
    """VARIANT of ``text`` when it is one complete JSON object, else NULL.

    ``try_parse_json`` stops after the first value and ignores what follows, so
    the text is parsed as the only element of an array.  A text that closes
    that array itself (``{..}] [{..}``) must also parse as an object's field.
    """
    t = _col(text)
    in_array = F.try_parse_json(F.concat(F.lit("["), t, F.lit("]")))
    as_field = F.try_parse_json(F.concat(F.lit('{"_":'), t, F.lit("}")))

    def only_element(elements: Column) -> Column:
        second = F.try_variant_get(elements, "$[1]", "variant")
        return F.when(second.isNull(), F.try_variant_get(elements, "$[0]", "variant"))

    # The lambda binds the parsed array, so that it is parsed once for both elements.
    parsed = F.get(F.transform(F.array(in_array), only_element), F.lit(0))
    trimmed = F.btrim(t, F.lit(_JSON_SPACE))
    is_object_text = trimmed.startswith("{") & trimmed.endswith("}")
    return F.when(t.rlike(_FLAT_OBJECT), F.try_parse_json(t)).when(
        is_object_text & (~t.contains("]") | as_field.isNotNull()), parsed)


def variant_kind(value: Column) -> Column:
    """Upper-case type name of a VARIANT value (STRING, BIGINT, OBJECT<...>)."""
    return F.schema_of_variant(value)


def field(payload: Column, key: str) -> Column:
    """The VARIANT stored under a top-level ``key`` of an object payload."""
    return F.try_variant_get(payload, _path(key), "variant")


def _path(key: str) -> str:
    escaped = key.replace("\\", "\\\\").replace("'", "\\'")
    return f"$['{escaped}']"


def text_value(value: Column, kind: Column | None = None) -> Column:
    """Text of a scalar VARIANT: string as is, number or boolean as JSON text.

    NULL for JSON null, objects and arrays.  ``kind`` may pass the value's
    precomputed :func:`variant_kind`.
    """
    kind = variant_kind(value) if kind is None else kind
    nested = kind.startswith("OBJECT") | kind.startswith("ARRAY")
    return F.when(~nested, F.try_variant_get(value, "$", "string"))


def number_value(value: Column, kind: Column | None = None) -> Column:
    """Double of a VARIANT holding a JSON number or a decimal-number string."""
    kind = variant_kind(value) if kind is None else kind
    as_text = F.try_variant_get(value, "$", "string")
    numeric_kind = (
        kind.isin("TINYINT", "SMALLINT", "INT", "BIGINT", "FLOAT", "DOUBLE")
        | kind.startswith("DECIMAL")
    )
    return (
        F.when(numeric_kind, F.try_variant_get(value, "$", "double"))
        .when((kind == "STRING") & as_text.rlike(DECIMAL_NUMBER), as_text.try_cast("double"))
    )


def field_text(payload: Column, key: str) -> Column:
    """JSON text under a top-level ``key``; strings as they are, NULL for JSON null."""
    return F.try_variant_get(payload, _path(key), "string")


def text_of_text(text: Column, value: Column) -> Column:
    """What :func:`text_value` gives for ``value``, whose :func:`field_text` is ``text``."""
    return F.when(~(text.startswith("{") | text.startswith("[")), text).otherwise(text_value(value))


def number_of_text(text: Column, value: Column) -> Column:
    """What :func:`number_value` gives for ``value``, whose :func:`field_text` is ``text``."""
    return F.when(text.rlike(DECIMAL_NUMBER), text.try_cast("double")).when(text.endswith("Infinity"), number_value(value))


def is_json_string(value: Column) -> Column:
    """True when the VARIANT is a JSON string."""
    return variant_kind(value) == "STRING"


def string_key(json_text: Column | str, key: str) -> Column:
    """String under ``key`` of a JSON object held as text; NULL otherwise.

    Used for the envelope's ``attributes``: NULL, unreadable text, a missing
    key or a non-string value all give NULL.  An object of this key alone with
    a plain value, as nearly all envelopes have, is read without parsing it.
    """
    text = _col(json_text)
    opening = f'{{"{key}":"'
    plain = text.startswith(opening) & text.rlike(r'\A[^:]*:"[A-Za-z0-9_. -]*"\}\z')
    v = field(parse_object(text), key)
    return F.when(plain, F.substring(text, len(opening) + 1, F.length(text) - len(opening) - 2)).when(
        is_json_string(v), F.try_variant_get(v, "$", "string"))


def sorted_json(value: Column) -> Column:
    """JSON text of a VARIANT; object keys come out in sorted order.

    The variant encoding keeps object fields sorted by key, so ``to_json``
    emits them sorted at every nesting level, with nulls kept.
    """
    return F.to_json(value)
