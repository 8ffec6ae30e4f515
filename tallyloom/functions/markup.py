"""Extract visible text from HTML fragments."""

from __future__ import annotations

import html
import re

import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    coalesce,
    concat,
    conv,
    decode,
    instr,
    left,
    length,
    lit,
    lpad,
    map_from_arrays,
    pandas_udf,
    regexp_replace,
    split,
    substr,
    substring_index,
    transform,
    try_element_at,
    unhex,
    when,
)

from tallyloom.functions.names import ColumnLike, as_column
from tallyloom.functions.values import array_literal

# Matches comments, script and style elements (including their content), and tags. Any other "<" is literal text.
MARKUP_PATTERN = (
    r"(?is)<(?:!--.*?-->|(script|style)(?=[\s/>]).*?</\1\s*>|[a-z/!][^>]*+>)"
)

# For comments, scripts and styles: group 1 captures everything through the last closing delimiter. Group 2 captures
# just the prefix of an unclosed opening delimiter, so substituting it leaves an ordinary tag.
_UNCLOSED_MARKUP_PATTERNS = [
    r"(?s)\A(.*-->)|(<!)-++",
    r"(?is)\A(.*</script\s*+>)|(<s)cript(?=[\s/>])",
    r"(?is)\A(.*</style\s*+>)|(<s)tyle(?=[\s/>])",
]

# Named entities that cover nearly all inputs.
_COMMON_ENTITIES = """
    amp lt gt quot apos nbsp pound euro copy reg trade deg middot bull hellip ndash mdash lsquo rsquo ldquo rdquo
    eacute egrave agrave ccedil auml ouml uuml szlig
""".split()
# Numeric references that map directly to a code point: printable ASCII, most of the BMP from U+00A0 on, and emoji.
_DECIMAL = r"3[2-9]|[4-9]\d|1[016-9]\d|12[0-6]|[2-9]\d\d|[1-9]\d{3}|[1-4]\d{4}|12\d{4}"
_HEXADECIMAL = r"(?i:[2-6a-f][\da-f]|7[\da-e]|[1-9a-f][\da-f]{2}|[1-9a-c][\da-f]{3}|1f[\da][\da-f]{2})"
_COMMON_REFERENCE = f"(?:{'|'.join(_COMMON_ENTITIES)}|#0{{0,3}}(?:{_DECIMAL})|#[xX]0{{0,3}}{_HEXADECIMAL});"
# Eight significant digits already exceed the maximum code point, and decode to U+FFFD like any longer number.
_LONG_NUMERIC_REFERENCE = "(&#)(?=[0-9]{9})0*([0-9]{1,8})[0-9]*"


def strip_markup(text: ColumnLike, separator: str = "") -> Column:
    """Replace each markup match with ``separator``. Use a space to keep list items separated.

    An unclosed comment, script or style is treated as an ordinary tag. Unclosed markup would make the regex repeatedly
    scan to the end of the text, so it is neutralised first, and text after the last ``>`` is not searched.
    """
    column = as_column(text)
    tail = substring_index(column, ">", -1)
    head = normalized = left(column, length(column) - length(tail))
    for pattern in _UNCLOSED_MARKUP_PATTERNS:
        normalized = regexp_replace(normalized, pattern, "$1$2")
    search_text = when(column.rlike("(?i)<(?:!--|script|style)"), normalized).otherwise(
        head
    )
    return concat(regexp_replace(search_text, MARKUP_PATTERN, separator), tail)


def unescape(text: str) -> str:
    """Apply ``html.unescape``, first truncating long numeric references because it fails on thousands of digits."""
    return (
        html.unescape(re.sub(_LONG_NUMERIC_REFERENCE, r"\1\2", text))
        if "&" in text
        else text
    )


def has_rare_references(text: ColumnLike) -> Column:
    """Check whether text, with or without its markup, may contain a reference that the JVM decoder cannot handle."""
    return as_column(text).rlike(
        f"&(?!{_COMMON_REFERENCE})(?:[#<]|[A-Za-z][A-Za-z0-9<])"
    )


def decode_entities(text: ColumnLike) -> Column:
    """Decode named and numeric character references once, so ``&amp;lt;`` becomes ``&lt;``.

    HTML defines over 2,000 named entities and Spark has no built-in decoder. Common named and numeric references are
    decoded in the JVM; only texts containing other references fall back to a pandas UDF.
    """
    return _decode_with_fallback(as_column(text), has_rare_references(text))


def extract_visible_text(text: ColumnLike, separator: str = "") -> Column:
    """Strip markup and decode character references. Nulls are preserved."""
    return _decode_with_fallback(
        strip_markup(text, separator), has_rare_references(text)
    )


def _decode_with_fallback(text: Column, use_udf: Column) -> Column:
    def unescape_batch(texts: pd.Series) -> pd.Series:
        return texts.map(html.unescape, na_action="ignore")

    udf_result = pandas_udf(unescape_batch, "string")(
        when(use_udf, regexp_replace(text, _LONG_NUMERIC_REFERENCE, "$1$2"))
    )
    # Prepend a dummy reference so that every segment starts with one. Its decoded character is removed afterwards.
    segments = split(concat(lit("amp;"), text), f"&(?={_COMMON_REFERENCE})")
    return coalesce(
        udf_result,
        substr(array_join(transform(segments, _decode_leading_entity), ""), lit(2)),
    )


def _decode_leading_entity(piece: Column) -> Column:
    """Decode the common reference at the start of ``piece``, given without its ampersand, such as ``#xE9;``."""
    characters = (html.unescape(f"&{name};") for name in _COMMON_ENTITIES)
    entity_map = map_from_arrays(
        array_literal(_COMMON_ENTITIES, "string"), array_literal(characters, "string")
    )
    name = substring_index(piece, ";", 1)
    hex_code = when(name.rlike("[xX]"), substr(name, lit(3))).otherwise(
        conv(substr(name, lit(2)), 10, 16)
    )
    character = coalesce(
        try_element_at(entity_map, name),
        decode(unhex(lpad(hex_code, 8, "0")), "UTF-32"),
    )
    return concat(character, substr(piece, instr(piece, ";") + 1))
