"""SQL models published as views."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tallyloom.functions.names import quote_identifier


@dataclass(frozen=True)
class SqlModel:
    """A view name and the SELECT statement that defines it."""

    name: str
    select: str

    def publish(self, spark: SparkSession, *, temporary: bool = True) -> DataFrame:
        """Create or replace the view and return it as a DataFrame. No data is materialized.

        If ``temporary`` is false, the view is persisted in the session catalog and may only reference catalog tables.
        """
        spark.sql(
            f"CREATE OR REPLACE {'TEMPORARY ' if temporary else ''}VIEW {quote_identifier(self.name)} AS {self.select}"
        )
        return spark.table(quote_identifier(self.name))
