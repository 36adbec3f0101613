"""Strict JSON parsing on top of Spark's permissive parser."""

from __future__ import annotations

import re
import secrets

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    explode,
    from_json,
    get,
    left,
    lit,
    regexp_replace,
    schema_of_variant,
    size,
    substr,
    transform,
    try_element_at,
    when,
)
from pyspark.sql.types import ArrayType, MapType, StructType

from tickwright.functions import literal_map
from tickwright.schemas import BOOLEAN, STRING, build_schema

_QUOTED = r'"([^"\\]*+(?:\\.[^"\\]*+)*+)"'
# Spark parses these tokens as numbers, in addition to the NaN and Infinity the wire format allows.
_NONSTANDARD_NUMBER = r"INF|\+Infinity"

_STRING_PREFIX = "s"
# JSON type by a value's first character, once strings are prefixed. Anything else is a number.
_JSON_TYPES = {
    _STRING_PREFIX: "string",
    "{": "object",
    "[": "array",
    "t": "boolean",
    "f": "boolean",
    "n": "null",
}


def parse_object(text: Column, schema: StructType | MapType) -> Column:
    """Parse exactly one JSON object using ``schema``, returning null for any other input.

    A type mismatch nulls only the affected field. ``from_json`` ignores content after the object's
    closing brace, so the text is wrapped in an envelope as the first item of a two-item array,
    followed by a sentinel. The array and the sentinel use a random key, so the input cannot close
    the envelope or spoof its end. The sentinel is only reached if the object is complete and has
    no trailing content.

    Returns a single-row generator expression, which should be selected with an alias. Predicates
    are not pushed down through generators, so each value is parsed once, not once per predicate.
    """
    sentinel = f"seal_{secrets.token_hex(8)}"
    item_schema = (
        build_schema(schema, **{sentinel: STRING})
        if isinstance(schema, StructType)
        else schema
    )
    envelope_schema = build_schema(
        **{sentinel: ArrayType(item_schema)}, is_whole=BOOLEAN
    )
    prefix = lit(f'{{"{sentinel}":[')
    suffix = lit(f',{{"{sentinel}":""}}],"is_whole":true}}')

    def wrap_and_parse(body: Column) -> Column:
        contains_inf = body.contains("INF") | body.contains("+Inf")
        is_nonstandard = contains_inf & regexp_replace(body, _QUOTED, "").rlike(
            _NONSTANDARD_NUMBER
        )
        wrapped = when(~is_nonstandard, concat(prefix, body, suffix))
        return from_json(wrapped, envelope_schema, {"allowSingleQuotes": "false"})

    def unwrap(parsed: Column) -> Column:
        items = parsed[sentinel]
        is_valid = (
            parsed["is_whole"]
            & (size(items) == 2)
            & get(items, 1)[sentinel].isNotNull()
        )
        return when(is_valid, items[0])

    return explode(transform(transform(array(text), wrap_and_parse), unwrap))


def parse_prefixed_object(text: Column) -> Column:
    """Parse like ``parse_object``, into a string map with prefixed keys and string values.

    Prefixing every JSON string distinguishes ``"1"`` from ``1`` without unpacking nested values.
    Use ``add_string_prefix``, ``strip_string_prefix`` and ``json_type`` on the entries.
    """
    return parse_object(
        regexp_replace(text, _QUOTED, f'"{_STRING_PREFIX}$1"'), MapType(STRING, STRING)
    )


def add_string_prefix(text: str) -> str:
    """Prefix a key or string value to match the output of ``parse_prefixed_object``."""
    return _STRING_PREFIX + text


def strip_string_prefix(text: Column) -> Column:
    """Remove the prefix that ``parse_prefixed_object`` added to a key or string value."""
    return substr(text, lit(len(_STRING_PREFIX) + 1))


def json_type(value: Column) -> Column:
    """Return a prefixed value's JSON type: string, number, boolean, null, object or array."""
    first_char = left(coalesce(value, lit("null")), lit(1))
    return coalesce(try_element_at(literal_map(_JSON_TYPES), first_char), lit("number"))


def json_text_pattern(*texts: str) -> str:
    """Build a regex matching any of these ASCII texts in a JSON string, Unicode-escaped or not."""
    patterns = (
        "".join(rf"(?:{re.escape(c)}|\\u(?i:{ord(c):04x}))" for c in t) for t in texts
    )
    return f"(?:{'|'.join(patterns)})"


def text_or_null(value: Column) -> Column:
    """Return a variant's string value, or null if it holds any other JSON type."""
    return when(schema_of_variant(value) == "STRING", value.cast("string"))
