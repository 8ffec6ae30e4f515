"""Decode untrusted base64, UTF-8 and JSON payloads. Malformed input returns null and never fails the job."""

from __future__ import annotations

import secrets
import string

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_size,
    concat,
    from_json,
    get,
    is_valid_utf8,
    lit,
    make_valid_utf8,
    octet_length,
    schema_of_variant,
    to_json,
    transform,
    try_validate_utf8,
    unbase64,
    when,
)
from pyspark.sql.types import ArrayType, StructType

from tallyloom.functions.names import ColumnLike, as_column, quote_identifier
from tallyloom.functions.strings import replace_text
from tallyloom.functions.values import holds, evaluate_once

# Java matches an enumerated character class with one table lookup, which is several times faster than using ranges.
_BASE64_PATTERN = rf"\A[{string.ascii_letters}{string.digits}+/]*+={{0,2}}\z"
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
# The field name is random so that a payload cannot spoof the wrapper around it.
_SENTINEL_FIELD = f"seal_{secrets.token_hex(12)}"
_REPLACEMENT_CHARACTER = "\N{REPLACEMENT CHARACTER}"


def decode_base64(text: ColumnLike) -> Column:
    """Decode strict base64 (standard alphabet, padded, no whitespace) to bytes; null if invalid."""
    column = as_column(text)
    is_valid = (octet_length(column) % 4 == 0) & column.rlike(_BASE64_PATTERN)
    return unbase64(when(is_valid, column))


def decode_utf8(raw: ColumnLike) -> Column:
    """Decode bytes as UTF-8; null if any byte sequence is invalid."""
    return try_validate_utf8(as_column(raw).cast("string"))


def repair_utf8(raw: ColumnLike) -> Column:
    """Remove invalid UTF-8 byte sequences from a binary or string column.

    Spark replaces invalid sequences with U+FFFD. Any U+FFFD already in the input is escaped first, so that it is
    preserved when the replacement characters are removed.
    """
    text = as_column(raw).cast("string")
    escaped = replace_text(replace_text(text, "~", "~0"), _REPLACEMENT_CHARACTER, "~1")
    repaired = replace_text(make_valid_utf8(escaped), _REPLACEMENT_CHARACTER, "")
    restored = replace_text(
        replace_text(repaired, "~1", _REPLACEMENT_CHARACTER), "~0", "~"
    )
    return when(is_valid_utf8(text), text).otherwise(restored)


def _wrap_with_sentinel(text: ColumnLike) -> Column:
    """Wrap the text in a two-element JSON array whose second element is a sentinel object.

    Spark's JSON parsers stop after one value and return partial results for malformed input. Finding the sentinel as
    the second element confirms that the parser consumed the entire text as exactly one value.
    """
    return concat(lit("["), as_column(text), lit(f',{{"{_SENTINEL_FIELD}":true}}]'))


def _has_one_object(elements: Column) -> Column:
    return (
        (array_size(elements) == 2)
        & get(elements, 0).isNotNull()
        & get(elements, 1)[_SENTINEL_FIELD]
    )


def is_json_object(text: ColumnLike) -> Column:
    """Check whether the text is exactly one complete JSON object. Unquoted ``NaN`` and ``Infinity`` are rejected."""
    return holds(
        evaluate_once(
            from_json(
                _wrap_with_sentinel(text),
                f"array<struct<{_SENTINEL_FIELD}: boolean>>",
                _STRICT_JSON_OPTIONS,
            ),
            _has_one_object,
        )
    )


def parse_json_object(text: ColumnLike, schema: str) -> Column:
    """Parse a JSON object using ``schema``; null for any other text. Missing or mistyped fields are null.

    A ``string`` field accepts any JSON value. To require a string, declare it as ``variant`` and use
    :func:`json_string`. In an array of structs, a non-object element becomes null without affecting the others.
    Input that matches the schema is parsed once. Other input is reparsed to distinguish syntax errors from type
    mismatches.
    """
    wrapper_schema = f"{_SENTINEL_FIELD} array<struct<{schema}, {_SENTINEL_FIELD} boolean>>, flaw string"
    wrapped = concat(
        lit(f'{{"{_SENTINEL_FIELD}":'), _wrap_with_sentinel(text), lit("}")
    )

    def extract_fields(parsed: Column) -> Column:
        is_valid = parsed["flaw"].isNull() & _has_one_object(parsed[_SENTINEL_FIELD])
        fast_path = when(
            is_valid, parsed[_SENTINEL_FIELD][0].dropFields(_SENTINEL_FIELD)
        )
        return fast_path.when(
            is_json_object(text),
            _parse_permissive(as_column(text), StructType.fromDDL(schema)),
        )

    return evaluate_once(
        from_json(
            wrapped,
            wrapper_schema,
            {**_STRICT_JSON_OPTIONS, "columnNameOfCorruptRecord": "flaw"},
        ),
        extract_fields,
    )


def _parse_permissive(text: Column, schema: StructType) -> Column:
    """Parse a well-formed JSON object that contains type mismatches.

    Arrays of structs are parsed element by element, since one mismatch would otherwise invalidate the whole array.
    """

    def parse_array(name: str, element_type: StructType) -> Column:
        values = from_json(
            text, f"{quote_identifier(name)} array<variant>", _STRICT_JSON_OPTIONS
        )[name]
        json_strings = transform(values, lambda value: to_json(value))
        return transform(
            json_strings, lambda x: when(x.startswith("{"), from_json(x, element_type))
        )

    def reparse_struct_arrays(parsed: Column) -> Column:
        for field in schema:
            if isinstance(field.dataType, ArrayType) and isinstance(
                field.dataType.elementType, StructType
            ):
                parsed = parsed.withField(
                    quote_identifier(field.name),
                    parse_array(field.name, field.dataType.elementType),
                )
        return parsed

    return evaluate_once(
        from_json(text, schema, _STRICT_JSON_OPTIONS), reparse_struct_arrays
    )


def json_string(variant: Column) -> Column:
    """Extract a JSON string from a variant; null for numbers, arrays and all other types."""
    return when(schema_of_variant(variant) == "STRING", variant.cast("string"))
