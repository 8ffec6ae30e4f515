"""Insert, update and delete rows in stored tables. To modify a table in place, pass ``table.read()`` as the input."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tallyloom.functions.dates import timestamp_literal
from tallyloom.functions.values import finite
from tallyloom.operators import changes
from tallyloom.operators.joins import anti_join
from tallyloom.operators.reshape import union_tables
from tallyloom.sources.datasets import load
from tallyloom.sources.tables import StoredTable

QUARTER_START = datetime(2026, 7, 1)


def delete_and_update(
    accounts: DataFrame,
    table: StoredTable,
    delete_where: Column,
    update_where: Column,
    assignments: Mapping[str, Column],
    stamp: datetime,
) -> DataFrame:
    """Apply a delete and then an update, and overwrite ``table``. Return the affected rows tagged with ``change_kind``.

    Updated rows get ``stamp`` as their ``modified_date`` and keep the old value in ``previous_modified``.
    """
    audit_exprs = {
        "modified_date": timestamp_literal(stamp),
        "previous_modified": col("modified_date"),
    }
    delete_result = changes.delete(accounts, delete_where)
    update_result = changes.update(
        delete_result.table, update_where, {**assignments, **audit_exprs}
    )
    table.replace(update_result.table)
    return union_tables(
        {"deleted": delete_result.affected, "updated": update_result.affected},
        "change_kind",
    )


def assign_order_segments(
    orders: DataFrame, customers: DataFrame, table: StoredTable
) -> DataFrame:
    """Write the orders, setting ``segment_name`` and ``was_updated`` where the customer has a positive balance."""
    positive_balance_df = customers.filter(finite("c_acctbal") > 0)
    segments = positive_balance_df.select(
        col("c_custkey").alias("o_custkey"), col("c_mktsegment").alias("segment_name")
    )
    return table.replace(
        changes.update_from(orders, segments, ["o_custkey"], flag="was_updated")
    )


def insert_new_accounts(table: StoredTable, prospects: DataFrame) -> DataFrame:
    """Append an account with the next sequential ID for each new ``company``, and return the inserted rows."""
    accounts = table.read()
    new_companies = anti_join(
        prospects.select("company").dropna().distinct(), accounts, ["company"]
    )
    new_accounts = changes.with_sequential_ids(
        new_companies, accounts, "account_id", ["company"]
    )
    return table.append(changes.conform_to_schema(new_accounts, accounts.schema))


def update_delete_returning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete churned accounts, assign a manager to large unmanaged accounts, and return the affected rows."""
    affected_df = delete_and_update(
        load(spark, data_dir, "agency_accounts"),
        StoredTable.scratch(spark, "accounts"),
        delete_where=col("churn") == 1,
        update_where=(col("account_manager") == 0) & (finite("num_sites") >= 10),
        assignments={"account_manager": lit(1)},
        stamp=QUARTER_START,
    )
    return affected_df.select(
        "account_id",
        "change_kind",
        "account_manager",
        "modified_date",
        "previous_modified",
    )


def insert_with_serial_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert an account for each employer in the job postings that lacks one, and return all accounts."""
    table = StoredTable.scratch(spark, "accounts")
    existing_df = table.create(load(spark, data_dir, "agency_accounts")).withColumn(
        "is_new", lit(False)
    )
    employers = load(spark, data_dir, "job_details").select(
        col("employer_name").alias("company")
    )
    inserted_df = insert_new_accounts(table, employers).withColumn("is_new", lit(True))
    return existing_df.unionByName(inserted_df).select(
        "account_id", "company", "industry", "is_new"
    )
