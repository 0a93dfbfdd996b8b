"""Drill-down queries that return the rows and totals behind audit findings."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderloom.functions.dates import coerce_timestamp, days_between, has_time_of_day
from orderloom.functions.money import to_dollars, exact_sum
from orderloom.functions.orders import (
    COMPLETED,
    has_currency_code,
    has_status,
    order_defect_conditions,
    raw_order_day,
)
from orderloom.functions.values import flag, is_missing, is_positive, percent
from orderloom.operators import quality
from orderloom.operators.joins import join_children, lookup_join
from orderloom.operators.skew import sort_with_salt
from orderloom.plans.inputs import read_dimension, read_facts, read_order_customer_ids
from orderloom.sources.tables import SourceLike, read_table


def contact_list(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Return the name, email and phone of every customer record."""
    customers = read_table(spark, source, "raw_customers")
    return customers.select(
        "customer_id", F.col("full_name").alias("name"), "email", "phone"
    )


def unreachable_customers(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Return customer records missing both email and phone."""
    return read_table(spark, source, "raw_customers").filter(
        is_missing("email") & is_missing("phone")
    )


def repeated_emails(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Return emails shared by multiple customer records, to detect placeholder addresses."""
    customers = read_table(spark, source, "raw_customers")
    return quality.find_duplicate_keys(customers.filter(F.col("email") != ""), "email")


def customers_without_orders(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Return customer records not referenced by any raw order."""
    customers = read_table(spark, source, "raw_customers")
    return quality.find_orphans(
        customers, read_table(spark, source, "raw_orders"), "customer_id"
    )


def orders_of_repeated_customers(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Return raw orders that would fan out when joined to the raw customers."""
    duplicate_ids = quality.find_duplicate_keys(
        read_table(spark, source, "raw_customers"), "customer_id"
    )
    orders = read_table(spark, source, "raw_orders")
    return quality.replace_nan_with_null(
        lookup_join(orders, duplicate_ids, ["customer_id"], "left_semi")
    )


def completed_orders_without_value(
    spark: SparkSession, source: SourceLike
) -> DataFrame:
    """Return completed orders that the load drops for a missing or non-positive amount."""
    orders = read_table(spark, source, "raw_orders")
    return quality.replace_nan_with_null(
        orders.filter(has_status(COMPLETED) & ~is_positive("total_amount"))
    )


def order_defect_flags(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Return a 0/1 flag per raw order for each defect in the order quality summary."""
    flags = [
        flag(condition).alias(name)
        for name, condition in order_defect_conditions().items()
    ]
    return read_table(spark, source, "raw_orders").select("order_id", *flags)


def orders_by_amount(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Sort raw orders by amount descending, nulls last."""
    orders = quality.replace_nan_with_null(read_table(spark, source, "raw_orders"))
    return sort_with_salt(orders, F.desc_nulls_last("total_amount"))


def orders_per_currency(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Count raw orders per currency value, to detect misspelled codes."""
    orders = read_table(spark, source, "raw_orders")
    return orders.groupBy("currency").agg(F.count("*").alias("order_count"))


def weekday_distribution(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Return the count and percentage of raw orders per weekday (1 for Monday, null if undated)."""
    weekday_counts = (
        read_table(spark, source, "raw_orders")
        .groupBy((F.weekday(raw_order_day()) + 1).alias("weekday"))
        .agg(F.count("*").alias("order_count"))
    )
    # An unpartitioned window is safe here because there are at most eight rows.
    total = F.sum("order_count").over(Window.partitionBy())
    return weekday_counts.withColumn("pct", percent("order_count", total))


def rate_key_defects(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Count all raw orders and those whose currency or date is not a valid join key for daily rates."""
    ordered_at = coerce_timestamp("order_date")
    defect_conditions = {
        "no_currency_code": ~has_currency_code(),
        "unreadable_date": ordered_at.isNull(),
        "time_of_day": has_time_of_day(ordered_at),
    }
    return quality.count_defects(
        read_table(spark, source, "raw_orders"), "total_orders", defect_conditions
    )


def facts_by_value(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Sort fact rows by USD amount descending, then by order id."""
    return sort_with_salt(
        read_facts(spark, source), F.desc_nulls_last("usd_amount"), "order_id"
    )


def totals_by_currency_and_status(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Count non-null order ids and sum USD amounts over all fact rows, per currency and status."""
    return (
        read_facts(spark, source)
        .groupBy("currency", "status")
        .agg(
            F.count("order_id").alias("order_count"),
            to_dollars(exact_sum()).alias("usd_total"),
        )
    )


def lifetime_value_lines(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Return the fact rows behind each customer's lifetime value. Customers with none appear once."""
    customers = read_dimension(spark, source).select("customer_id", "full_name")
    facts = read_facts(spark, source).select("customer_id", "order_id", "usd_amount")
    return join_children(customers, facts, "customer_id")


def account_age_at_order(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Return fact rows of known customers with the account age at order time, in whole days."""
    account_age = days_between("signup_date", "order_date")
    return _read_facts_with_signup(spark, source).withColumn(
        "account_age_days", account_age
    )


def facts_before_current_signup(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Return fact rows that still predate their customer's signup after cleaning."""
    return _read_facts_with_signup(spark, source).filter(
        F.col("order_date") < F.col("signup_date")
    )


def _read_facts_with_signup(spark: SparkSession, source: SourceLike) -> DataFrame:
    facts = read_facts(spark, source).select("order_id", "customer_id", "order_date")
    signups = read_dimension(spark, source).select("customer_id", "signup_date")
    return lookup_join(
        facts,
        signups,
        ["customer_id"],
        "inner",
        sized_by=read_order_customer_ids(spark, source),
    )
