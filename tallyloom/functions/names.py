"""Helpers for quoting, normalising and validating column names."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import col

ColumnLike = Column | str


def quote_identifier(name: str) -> str:
    """Quote ``name`` as a SQL identifier so that dots, spaces and ``%`` are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def as_column(value: ColumnLike) -> Column:
    """Convert a literal top-level column name to a ``Column``. Pass a ``Column`` to reference a nested field."""
    return col(quote_identifier(value)) if isinstance(value, str) else value


def as_columns(values: Iterable[ColumnLike]) -> list[Column]:
    """Apply :func:`as_column` to each of ``values``."""
    return [as_column(value) for value in values]


def snake_case(name: str) -> str:
    """Convert a name to snake case.

    ``AddressLine1`` becomes ``address_line_1``, ``AccountID`` becomes ``account_id`` and ``rowguid`` is unchanged.
    """

    def is_word_boundary(prev_char: str, char: str) -> bool:
        if char.isupper():
            return prev_char.islower() or prev_char.isdigit()
        return char.isdigit() and prev_char.isalpha()

    pairs = zip(" " + name, name)
    return "".join(
        "_" + char if is_word_boundary(prev_char, char) else char
        for prev_char, char in pairs
    ).lower()


def require_distinct_names(names: Iterable[str]) -> None:
    """Raise ``ValueError`` on duplicate column names, comparing case-insensitively as Spark does."""
    duplicates = sorted(
        name
        for name, count in Counter(name.lower() for name in names).items()
        if count > 1
    )
    if duplicates:
        raise ValueError(f"column names collide: {', '.join(duplicates)}")
