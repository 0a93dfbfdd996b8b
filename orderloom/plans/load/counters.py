"""Dry-run counts of the rows a refresh would read, drop, fill with defaults and write."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.functions.values import is_positive, null_to_zero
from orderloom.operators.joins import combine_aggregates
from orderloom.plans.cleaning import deduplicate_customers, uses_default_rate
from orderloom.plans.inputs import read_dimension, read_facts, read_converted_orders
from orderloom.sources.tables import SourceLike, read_table


def rows_read(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Count the rows in each of the three source tables."""
    return combine_aggregates(
        read_table(spark, source, "raw_customers").agg(
            F.count("*").alias("customers_read")
        ),
        read_table(spark, source, "raw_orders").agg(F.count("*").alias("orders_read")),
        read_table(spark, source, "exchange_rates").agg(
            F.count("*").alias("rates_read")
        ),
    )


def duplicates_removed(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Count the customer rows removed and retained when deduplicating by id."""
    counts_by_id = (
        read_table(spark, source, "raw_customers").groupBy("customer_id").count()
    )
    return counts_by_id.agg(
        null_to_zero(F.sum(F.col("count") - 1)).alias("duplicates_removed"),
        F.count("*").alias("customers_kept"),
    )


def emails_filled(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Count the deduplicated customer records that get the placeholder email."""
    deduplicated = deduplicate_customers(read_table(spark, source, "raw_customers"))
    return deduplicated.agg(F.count_if(F.isnull("email")).alias("emails_filled"))


def orders_rejected(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Count the orders rejected for a missing, zero or negative amount, and those retained."""
    has_valid_amount = is_positive("total_amount")
    return read_table(spark, source, "raw_orders").agg(
        F.count_if(~has_valid_amount).alias("orders_rejected"),
        F.count_if(has_valid_amount).alias("orders_kept"),
    )


def rates_defaulted(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Count the fact rows converted at the default rate, including USD orders."""
    converted_orders = read_converted_orders(spark, source)
    return converted_orders.agg(
        F.count_if(uses_default_rate()).alias("rates_defaulted")
    )


def rows_written(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Count the rows in the dimension and fact tables, whether stored or computed from raw data."""
    return combine_aggregates(
        read_dimension(spark, source).agg(F.count("*").alias("customers_written")),
        read_facts(spark, source).agg(F.count("*").alias("orders_written")),
    )
