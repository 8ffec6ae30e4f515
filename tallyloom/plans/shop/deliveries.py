"""Delivery lead time reporting."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, date_add, datediff

from tallyloom.operators.groups import with_global_aggregates
from tallyloom.sources.files import read_csv
from tallyloom.workspace import materialize

EXPORT_SCHEMA = "order_id bigint, order_date string, delivery_date string"
EXPORT_DATE_FORMAT = "M/d/yy"


def report_lead_times(
    spark: SparkSession, csv_path: str, schema: str = EXPORT_SCHEMA
) -> DataFrame:
    """Return each delivery's lead time in days, with the minimum, maximum and mean across all deliveries.

    The export uses two-digit years. ``schema`` may declare additional columns, which are not read.
    """
    date_formats = dict.fromkeys(["order_date", "delivery_date"], EXPORT_DATE_FORMAT)
    deliveries = read_csv(
        spark,
        csv_path,
        schema,
        columns=["order_id", *date_formats],
        date_layouts=date_formats,
    )
    # The global aggregates need a separate pass, so materialize to avoid parsing the CSV twice.
    lead_times = materialize(deliveries, "deliveries").withColumn(
        "lead_days", datediff("delivery_date", "order_date")
    )
    return with_global_aggregates(
        lead_times.withColumn(
            "twice_as_long_date", date_add("delivery_date", "lead_days")
        ),
        {
            "shortest_days": F.min("lead_days"),
            "longest_days": F.max("lead_days"),
            "mean_days": avg("lead_days"),
        },
    )
