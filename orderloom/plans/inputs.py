"""Readers for the cleaned tables used by reports.

If the source is a warehouse, the stored dimension and fact tables are read directly. Raw tables are
cleaned on the fly, and Spark prunes any work the report does not need.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.functions.dates import date_literal, to_calendar_date
from orderloom.operators.joins import distinct_keys
from orderloom.plans.cleaning import (
    select_fact_columns,
    clean_customers,
    filter_loadable_orders,
    convert_orders_to_usd,
)
from orderloom.sources.schemas import DIM_CUSTOMERS, FCT_ORDERS
from orderloom.sources.tables import SourceLike, find_table, read_table


def read_dimension(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Read the cleaned customers: the latest record per id, with digit-only phones and null emails filled."""
    dimension = find_table(spark, source, DIM_CUSTOMERS)
    return (
        clean_customers(read_table(spark, source, "raw_customers"))
        if dimension is None
        else dimension
    )


def read_facts(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Read the cleaned orders: positive amounts only, converted to USD at the order date's rate."""
    facts = find_table(spark, source, FCT_ORDERS)
    return (
        select_fact_columns(read_converted_orders(spark, source))
        if facts is None
        else facts
    )


def read_converted_orders(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Return the fact rows with their rate lookup metadata, always computed from the raw tables."""
    orders = read_table(spark, source, "raw_orders")
    return convert_orders_to_usd(orders, read_table(spark, source, "exchange_rates"))


def read_customer_ids(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Read the distinct non-null ids from the customer records."""
    dimension = find_table(spark, source, DIM_CUSTOMERS)
    customers = (
        read_table(spark, source, "raw_customers") if dimension is None else dimension
    )
    return distinct_keys(customers, "customer_id")


def read_purchases(
    spark: SparkSession, source: SourceLike, before: str | None = None
) -> DataFrame:
    """Read fact rows with a customer id and a date, optionally before a cutoff day, and add ``order_day``."""
    return _filter_purchases(read_facts(spark, source), before)


def read_order_days(
    spark: SparkSession, source: SourceLike, before: str | None = None
) -> DataFrame:
    """Read the ``customer_id`` and ``order_day`` of each purchase, possibly with duplicates.

    The rate join can only duplicate these pairs, so reports that ignore duplicates can skip it.
    """
    facts = find_table(spark, source, FCT_ORDERS)
    orders = (
        filter_loadable_orders(read_table(spark, source, "raw_orders"))
        if facts is None
        else facts
    )
    return _filter_purchases(orders, before).select("customer_id", "order_day")


def read_order_customer_ids(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Read the customer id of every order, the cheapest input for detecting skewed customer keys."""
    facts = find_table(spark, source, FCT_ORDERS)
    return (read_table(spark, source, "raw_orders") if facts is None else facts).select(
        "customer_id"
    )


def _filter_purchases(orders: DataFrame, before: str | None) -> DataFrame:
    date_filter = (
        F.col("order_day") < date_literal(before)
        if before
        else F.isnotnull("order_day")
    )
    return orders.withColumn("order_day", to_calendar_date("order_date")).filter(
        F.isnotnull("customer_id") & date_filter
    )
