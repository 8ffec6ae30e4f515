"""Table constraints as data quality checks.

Files do not enforce constraints, so the data is validated against a rule set: a mapping from names to rules. Add or
drop a rule by editing the mapping.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct, to_json, when

from tallyloom.functions.names import as_column, as_columns
from tallyloom.functions.statistics import total
from tallyloom.functions.values import all_of
from tallyloom.operators.aggregates import summarize
from tallyloom.operators.joins import lookup

_ROW_COUNT_COLUMN = "_rows"


@dataclass(frozen=True, eq=False)
class Rule:
    """A check that identifies the rows of ``table`` that violate a constraint.

    Cross-row rules are evaluated on ``per_key``, which has one row per distinct key with its row count. Each key is
    then shuffled and looked up only once, regardless of how many duplicates it has.
    """

    table: DataFrame
    is_broken: Column
    keys: Sequence[str] = ()
    per_key: DataFrame | None = None

    def tally(self) -> DataFrame:
        """Return a single row with the ``checked_rows`` and ``violating_rows`` counts."""
        counts_df = (
            self.table.withColumn(_ROW_COUNT_COLUMN, lit(1))
            if self.per_key is None
            else self.per_key
        )
        violation_count = when(self.is_broken, col(_ROW_COUNT_COLUMN))
        return counts_df.agg(
            total(_ROW_COUNT_COLUMN).alias("checked_rows"),
            total(violation_count).alias("violating_rows"),
        )

    def violations(self) -> DataFrame:
        """Return the rows that violate the rule."""
        if self.per_key is None:
            return self.table.filter(self.is_broken)
        violating_keys_df = self.per_key.filter(self.is_broken).select(
            as_columns(self.keys)
        )
        return lookup(
            self.table, violating_keys_df, self.keys, "left_semi", null_safe=True
        )


def _count_keys(table: DataFrame, keys: Sequence[str]) -> DataFrame:
    return summarize(table, keys, {_ROW_COUNT_COLUMN: count("*")})


def _all_not_null(keys: Sequence[str]) -> Column:
    return all_of(key.isNotNull() for key in as_columns(keys))


def not_null(table: DataFrame, column: str) -> Rule:
    """Build a rule that requires ``column`` to be non-null."""
    return Rule(table, as_column(column).isNull())


def max_length(table: DataFrame, column: str, length: int) -> Rule:
    """Build a rule that limits strings in ``column`` to ``length`` code points."""
    return Rule(table, F.length(as_column(column)) > length)


def unique(table: DataFrame, *keys: str) -> Rule:
    """Build a rule that requires unique keys. Keys containing a null pass."""
    return Rule(
        table,
        _all_not_null(keys) & (col(_ROW_COUNT_COLUMN) > 1),
        keys,
        _count_keys(table, keys),
    )


def primary_key(table: DataFrame, *keys: str) -> Rule:
    """Build a rule that requires keys to be unique and contain no nulls."""
    return Rule(
        table,
        ~_all_not_null(keys) | (col(_ROW_COUNT_COLUMN) > 1),
        keys,
        _count_keys(table, keys),
    )


def foreign_key(table: DataFrame, parent: DataFrame, *keys: str) -> Rule:
    """Build a rule that requires each key to exist in ``parent``'s same-named columns. Keys containing a null pass."""
    parent_keys_df = (
        parent.select(as_columns(keys)).distinct().withColumn("_is_known", lit(True))
    )
    per_key_df = lookup(_count_keys(table, keys), parent_keys_df, keys)
    return Rule(
        table, _all_not_null(keys) & col("_is_known").isNull(), keys, per_key_df
    )


def check(rules: Mapping[str, Rule]) -> DataFrame:
    """Return one row per ``rule_name`` with its ``checked_rows``, ``violating_rows`` and ``passed`` status."""
    summary_dfs = [
        rule.tally().select(lit(name).alias("rule_name"), "*")
        for name, rule in rules.items()
    ]
    return reduce(DataFrame.unionByName, summary_dfs).withColumn(
        "passed", col("violating_rows") == 0
    )


def violations(rules: Mapping[str, Rule]) -> DataFrame:
    """Return every violating row with its ``rule_name``. Rules may check different tables, so ``row`` is JSON."""
    violation_dfs = [
        rule.violations().select(
            lit(name).alias("rule_name"), to_json(struct("*")).alias("row")
        )
        for name, rule in rules.items()
    ]
    return reduce(DataFrame.unionByName, violation_dfs)
