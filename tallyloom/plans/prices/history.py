"""Loading and cleaning of the price history used by the reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyloom.operators.missing import non_finite_as_null
from tallyloom.sources.datasets import SCHEMAS, load
from tallyloom.sources.files import read_csv

PRICE_KEY = ["ticker", "trade_date"]
OHLC_COLUMNS = ["open_price", "high_price", "low_price", "close_price"]
MEASURES = [*OHLC_COLUMNS, "volume", "adj_close"]


def clean_prices(raw_prices: DataFrame) -> DataFrame:
    """Replace non-finite values with null and deduplicate by ticker and trade date."""
    return non_finite_as_null(raw_prices).dropDuplicates(PRICE_KEY)


def load_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and clean the daily price table."""
    return clean_prices(load(spark, data_dir, "daily_prices"))


def read_price_files(
    spark: SparkSession, csv_path: str, multiline: bool = False
) -> DataFrame:
    """Read and clean price CSV files with a header. Set ``multiline`` if quoted fields may contain line breaks."""
    return clean_prices(
        read_csv(spark, csv_path, SCHEMAS["daily_prices"], multiline=multiline)
    )
