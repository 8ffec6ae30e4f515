"""Clean and standardise raw account fields."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    date_format,
    dayofmonth,
    dayofyear,
    hour,
    length,
    lit,
    lower,
    month,
    nullif,
    regexp_extract,
    upper,
    when,
    year,
)

from tallyloom.functions import dates
from tallyloom.functions.strings import (
    email_domain,
    replace_text,
    split_into,
    split_piece,
    strip,
    title_case,
)
from tallyloom.functions.values import (
    band,
    map_values,
    replace_values,
    truncate_to_bigint,
)
from tallyloom.operators.aggregates import summarize
from tallyloom.operators.missing import (
    fill_missing,
    has_enough_non_nulls,
    non_finite_as_null,
    present_count,
)
from tallyloom.operators.reshape import melt
from tallyloom.operators.rows import select_rows_by_rules
from tallyloom.operators.user_code import apply_per_row, apply_per_value
from tallyloom.sources.datasets import load

ONBOARD_DATE_FORMATS = ("M/d/yyyy", "M/d/yy", "yyyy-MM-dd", "yyyy-MM-dd HH:mm:ss")
PLAN_LEVELS = {None: 0, "basic": 1, "plus": 2, "premium": 3}
MAX_AGE = 65


def account_recode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recode account columns by casting, binning, mapping, replacing and masking values."""
    age = col("age")
    return non_finite_as_null(load(spark, data_dir, "agency_accounts")).select(
        "account_id",
        truncate_to_bigint("total_purchase").alias("purchase_whole"),
        band("num_sites", [7, 10], ["small", "medium", "large"]).alias("size_class"),
        map_values("account_manager", {1: "Assigned", 0: "None"}, "Unknown").alias(
            "manager_label"
        ),
        nullif("plan_tier", lit("n/a")).alias("plan_tier"),
        map_values("plan_tier", PLAN_LEVELS).alias("plan_level"),
        replace_values("industry", {"Retail": "retail"}).alias("industry"),
        when(age > MAX_AGE, MAX_AGE).otherwise(age).alias("age"),
        when(col("account_manager") == 1, col("total_purchase")).alias(
            "managed_purchase"
        ),
        email_domain("email").alias("email_domain"),
    )


def contact_text_cleanup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim and title-case contact names and job titles, then split them into components."""
    cleaned_df = load(spark, data_dir, "agency_accounts").select(
        "account_id",
        title_case(strip("contact_name")).alias("full_name"),
        title_case(replace_text(strip("contact_title"), "MGMNT", "MANAGEMENT")).alias(
            "job_title"
        ),
    )
    family_name, given_names = split_into("full_name", ",", 2)
    first_word, remaining_words = split_into("job_title", " ", 2)
    return cleaned_df.select(
        "account_id",
        "full_name",
        strip(family_name).alias("last_name"),
        regexp_extract(strip(given_names), "^[^ ,]*", 0).alias("first_name"),
        length("full_name").alias("name_length"),
        "job_title",
        upper(first_word).alias("primary_title"),
        lower(remaining_words).alias("secondary_title"),
    )


def contact_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count contacts by first name, by first word of the job title and by last word of the job title."""
    word_exprs = {
        "first_name": col("first_name"),
        "first_title_word": split_piece("job_title", " ", 0),
        "last_title_word": split_piece("job_title", " ", -1),
    }
    contacts = contact_text_cleanup(spark, data_dir).withColumns(word_exprs)
    long_df = melt(contacts, [], list(word_exprs), "part", "word")
    return summarize(
        long_df, ["part", "word"], {"contacts": count("*")}, drop_null_keys=True
    )


def onboard_date_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse mixed-format onboarding dates and login times, and derive date parts and period boundary flags."""
    accounts = load(spark, data_dir, "agency_accounts")
    parsed_df = accounts.withColumn(
        "onboarded_at", dates.parse_timestamp("onboard_date", *ONBOARD_DATE_FORMATS)
    )
    onboarded_on = col("onboarded_on")
    return parsed_df.withColumn("onboarded_on", dates.utc_date("onboarded_at")).select(
        "account_id",
        "onboarded_at",
        onboarded_on,
        date_format(onboarded_on, "dd-MM-yyyy").alias("date_text"),
        year(onboarded_on).alias("year_no"),
        month(onboarded_on).alias("month_no"),
        dayofmonth(onboarded_on).alias("day_no"),
        hour(dates.to_utc_ntz("onboarded_at")).alias("hour_no"),
        dayofyear(onboarded_on).alias("day_of_year"),
        dates.day_name(onboarded_on).alias("day_name"),
        dates.is_start_of(onboarded_on, "month").alias("is_month_start"),
        dates.is_end_of(onboarded_on, "month").alias("is_month_end"),
        dates.is_start_of(onboarded_on, "quarter").alias("is_quarter_start"),
        dates.parse_clock_time("last_login_time").alias("login_seconds"),
    )


def missing_rows_drop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the accounts retained under each of four policies for dropping rows with missing values."""
    accounts = load(spark, data_dir, "agency_accounts")
    columns = ["contact_name", "industry", "age", "total_purchase"]
    policies = {
        "any": has_enough_non_nulls(accounts, columns, "any"),
        "all": has_enough_non_nulls(accounts, columns, "all"),
        "thresh": has_enough_non_nulls(accounts, columns, at_least=2),
        "subset": has_enough_non_nulls(accounts, ["total_purchase"]),
    }
    counts_df = accounts.withColumn("present_count", present_count(accounts, columns))
    return select_rows_by_rules(counts_df, policies, "policy").select(
        "policy", "account_id", "present_count"
    )


def missing_values_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing names and site counts with constants, and impute the other numeric columns with their mean."""
    fill_values = {"contact_name": "No Name", "num_sites": 0.0}
    mean_cols = ["age", "total_purchase", "account_manager"]
    accounts = non_finite_as_null(
        load(spark, data_dir, "agency_accounts").select(
            "account_id", *fill_values, *mean_cols
        )
    )
    return fill_missing(accounts, fill_values, mean_cols, counter="filled_count")


def user_function_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply three Python UDFs to each account."""

    def get_remark(account: dict) -> str:
        if (account["years_active"] or 0) >= 7:
            return "Established"
        if account["plan_tier"] == "premium":
            return "Premium plan"
        return (
            "Big spender" if (account["total_purchase"] or 0) > 12_000 else "No comment"
        )

    def split_words(text: str) -> list[str]:
        return [word for word in text.split(" ") if word]

    return load(spark, data_dir, "agency_accounts").select(
        "account_id",
        apply_per_value(lambda text: text.count("a"), "int", "company").alias(
            "letter_a_count"
        ),
        apply_per_value(split_words, "array<string>", "company").alias("company_words"),
        apply_per_row(
            get_remark, "string", ["years_active", "plan_tier", "total_purchase"]
        ).alias("remark"),
    )
