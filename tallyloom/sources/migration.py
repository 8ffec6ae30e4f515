"""Schema migration for renaming the columns of a stored table."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, count, inline, lit, struct

from tallyloom.functions.names import as_column, require_distinct_names
from tallyloom.operators.columns import rename_columns
from tallyloom.operators.profiling import column_catalog
from tallyloom.sources.tables import StoredTable

log = logging.getLogger(__name__)


class MigrationResult(NamedTuple):
    """The outcome of each requested rename, and the table's columns ``before`` and ``after`` the migration."""

    outcomes: DataFrame
    columns: DataFrame


def migrate_column_names(
    table: StoredTable, renames: Mapping[str, str]
) -> MigrationResult:
    """Apply all renames in one rewrite, or none if any two names would collide. Names are case-sensitive.

    Each rename is reported as ``renamed``, ``unchanged`` or ``absent``, with the migrated column's non-null count.
    """
    require_distinct_names(renames.values())
    before = table.read()
    after = table.replace(rename_columns(before, renames))
    log.info("migrated %s from %s to %s", table.path, before.dtypes, after.dtypes)

    def build_report_entry(old: str, new: str):
        outcome = (
            "absent"
            if old not in before.columns
            else "unchanged" if old == new else "renamed"
        )
        non_null_count = lit(None) if outcome == "absent" else count(as_column(new))
        return struct(
            lit(old).alias("old_name"),
            lit(new).alias("new_name"),
            lit(outcome).alias("outcome"),
            non_null_count.cast("bigint").alias("non_null_rows"),
        )

    entries = after.agg(
        array(*[build_report_entry(old, new) for old, new in renames.items()]).alias(
            "entries"
        )
    )
    return MigrationResult(
        entries.select(inline("entries")),
        column_catalog({"before": before, "after": after}),
    )
