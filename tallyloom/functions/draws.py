"""Deterministic random value generation.

Each value is derived from a hash of the row key, the seed and a salt that identifies its purpose. Unlike ``rand``,
this does not depend on partitioning or row order, so task retries and reruns produce the same values.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from datetime import datetime
from typing import Any

from pyspark.sql import Column
from pyspark.sql.functions import (
    cos,
    floor,
    lit,
    log,
    shiftrightunsigned,
    sqrt,
    timestamp_seconds,
    unix_seconds,
    xxhash64,
)

from tallyloom.functions.dates import timestamp_literal
from tallyloom.functions.names import ColumnLike, as_column

DEFAULT_SEED = 42


def uniform(key: ColumnLike, seed: int, salt: str) -> Column:
    """Sample uniformly from the open interval (0, 1). Different salts give independent samples."""
    hash_value = xxhash64(lit(f"{seed}/{salt}"), as_column(key))
    return (shiftrightunsigned(hash_value, 12) + 0.5) / 2.0**52


def normal(key: ColumnLike, seed: int, salt: str) -> Column:
    """Sample from the standard normal distribution using the Box-Muller transform."""
    radius = sqrt(-2 * log(uniform(key, seed, f"{salt}/radius")))
    return radius * cos(2 * math.pi * uniform(key, seed, f"{salt}/angle"))


def random_sort_keys(key: ColumnLike, seed: int, salt: str) -> list[Column]:
    """Return sort columns that order rows randomly, given a unique key."""
    return [uniform(key, seed, salt), as_column(key)]


def random_integer(
    key: ColumnLike, seed: int, salt: str, low: int, high: int
) -> Column:
    """Return a random integer between ``low`` and ``high``, inclusive."""
    return low + floor(uniform(key, seed, salt) * (high - low + 1))


def choice(key: ColumnLike, seed: int, salt: str, options: Sequence[Any]) -> Column:
    """Select one of ``options`` uniformly at random."""
    return lit(list(options))[
        random_integer(key, seed, salt, 0, len(options) - 1).cast("int")
    ]


def random_timestamp(
    key: ColumnLike, seed: int, salt: str, start: datetime, end: datetime
) -> Column:
    """Return a random timestamp between ``start`` and ``end``, with second precision."""
    offset_seconds = random_integer(
        key, seed, salt, 0, int((end - start).total_seconds())
    )
    return timestamp_seconds(unix_seconds(timestamp_literal(start)) + offset_seconds)
