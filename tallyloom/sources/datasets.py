"""Schemas and loaders for the input tables of the built-in queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyloom.sources import filesystem

ITEM_STRUCT_TYPE = """struct<
    coupon: string, item_id: string, item_name: string, item_revenue_in_usd: double, price_in_usd: double,
    quantity: bigint
>"""

# Timestamps declared as bigint are epoch microseconds, except msg_timestamp, which is in milliseconds.
SCHEMAS = {
    "web_events": f"""
        user_id string, event_timestamp bigint, event_name string, event_previous_timestamp bigint,
        user_first_touch_timestamp bigint, device string, traffic_source string,
        geo struct<city: string, state: string>,
        ecommerce struct<purchase_revenue_in_usd: double, total_item_quantity: bigint, unique_items: bigint>,
        items array<{ITEM_STRUCT_TYPE}>
    """,
    "event_messages": """
        msg_key string, msg_offset bigint, msg_partition int, msg_timestamp bigint, topic string, msg_value string
    """,
    "shop_users": "user_id string, user_first_touch_timestamp bigint, email string, updated timestamp, feed string",
    "shop_orders": f"""
        order_id bigint, email string, transaction_timestamp bigint, total_item_quantity bigint,
        purchase_revenue_in_usd double, unique_items bigint, items array<{ITEM_STRUCT_TYPE}>, batch_date date
    """,
    "shop_products": "item_id string, product_name string, price double",
    "job_search_pages": """
        request_id bigint, search_id bigint, run_date date, keywords string, results_to_skip int,
        results_to_take int, http_status int, body string
    """,
    "job_details": """
        job_id bigint, employer_id bigint, employer_name string, job_title string, location_name string,
        minimum_salary double, maximum_salary double, yearly_minimum_salary double, yearly_maximum_salary double,
        currency string, salary string, salary_type string, date_posted string, expiration_date string,
        external_url string, job_url string, part_time boolean, full_time boolean, contract_type string,
        job_description string, application_count bigint
    """,
    "skill_terms": "skill string, term string",
    "feed_posts": "post_id bigint, posted_at timestamp, payload string, verdict string",
    "daily_prices": """
        ticker string, trade_date date, open_price double, high_price double, low_price double, close_price double,
        volume bigint, adj_close double
    """,
    "agency_accounts": """
        account_id bigint, contact_name string, contact_title string, email string, company string, address string,
        industry string, plan_tier string, age double, total_purchase double, account_manager int,
        years_active double, num_sites double, onboard_date string, last_login_time string, ltv string,
        avg_session_length double, time_on_app double, time_on_website double, length_of_membership double,
        yearly_amount_spent double, churn int, rowguid string, modified_date timestamp
    """,
    "meal_ratings": "rating_id bigint, diner_id bigint, meal_id bigint, rating double, meal_name string",
    "documents": "doc_id bigint, text string, lang string, source string",
    "customer": "c_custkey bigint, c_name string, c_nationkey int, c_acctbal double, c_mktsegment string",
    "nation": "n_nationkey int, n_name string, n_regionkey int",
    "region": "r_regionkey int, r_name string",
    "orders": """
        o_orderkey bigint, o_custkey bigint, o_orderstatus string, o_totalprice double, o_orderdate timestamp_ntz,
        o_orderpriority string
    """,
    "lineitem": "l_orderkey bigint, l_shipdate timestamp_ntz",
}

# Parquet is split between tasks by row groups, which are usually written at about this size.
ROW_GROUP_BYTES = 128 * 2**20
MAX_BYTES_PER_BATCH = 64 * 2**30


def get_dataset_path(data_dir: str, name: str) -> str:
    """Return the path to a table's Parquet file or directory."""
    return f"{data_dir}/{name}.parquet"


def read_dataset(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read Parquet files from ``path`` using the named input table's schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(path)


def stream_dataset(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Stream a Parquet directory using the named table's schema. A backlog is split into size-limited micro-batches."""
    return (
        spark.readStream.schema(SCHEMAS[name])
        .option("maxBytesPerTrigger", MAX_BYTES_PER_BATCH)
        .parquet(path)
    )


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Load the named input table from ``data_dir``."""
    return read_dataset(spark, get_dataset_path(data_dir, name), name)


def repartition_if_small(df: DataFrame, path: str, key: str) -> DataFrame:
    """Increase the parallelism of a small table read from ``path`` before expensive per-row work such as text parsing.

    A table too small to give every core a row group is repartitioned by ``key``. Larger tables are not shuffled.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    file_count, size_bytes = filesystem.get_disk_usage(df.sparkSession, path)
    return (
        df.repartition(cores, key)
        if file_count < cores and size_bytes < cores * ROW_GROUP_BYTES
        else df
    )


def load_repartitioned(
    spark: SparkSession, data_dir: str, name: str, key: str
) -> DataFrame:
    """Read an input table with :func:`load` and apply :func:`repartition_if_small`."""
    return repartition_if_small(
        load(spark, data_dir, name), get_dataset_path(data_dir, name), key
    )


def load_stream(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Replay the named input table as a file stream."""
    # A file stream requires a directory or a glob. The braces form a glob that matches either a file or a directory.
    return stream_dataset(spark, get_dataset_path(data_dir, "{" + name + "}"), name)
