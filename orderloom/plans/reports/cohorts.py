"""Customer cohort analysis by signup month."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderloom.functions.dates import calendar_days, month_label, month_number
from orderloom.functions.money import (
    to_dollars,
    to_dollars_or_zero,
    exact_sum,
    sum_totals,
)
from orderloom.functions.values import floor_div, ceil_div
from orderloom.operators.joins import join_on
from orderloom.operators.quantiles import order_statistics
from orderloom.plans.inputs import read_dimension, read_facts, read_order_days
from orderloom.plans.reports.lifetime_value import read_lifetime_value
from orderloom.sources.scratch import materialize
from orderloom.sources.tables import SourceLike

_ACTIVATION_DAYS = (7, 30, 90)


def cohort_value_summary(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Compare cohorts by size, buyers, orders, and total, mean and exact median lifetime value."""
    value_column = "lifetime_value_usd"
    lifetime_values = materialize(
        read_lifetime_value(spark, source).drop("customer_id", "full_name")
    )
    median_ranks = {
        "lower": lambda size: ceil_div(size, 2),
        "upper": lambda size: floor_div(size, 2) + 1,
    }
    medians = order_statistics(
        lifetime_values, ["customer_cohort"], value_column, median_ranks
    )
    cohorts = lifetime_values.groupBy("customer_cohort").agg(
        F.count("*").alias("customers"),
        F.count(value_column).alias("buyers"),
        F.sum("total_orders_placed").alias("total_orders"),
        to_dollars_or_zero(exact_sum(value_column)).alias("total_usd"),
    )
    return join_on(cohorts, medians, ["customer_cohort"], null_safe=True).select(
        *cohorts.columns,
        (F.col("total_usd") / F.col("customers")).alias("usd_per_customer"),
        ((F.col("lower") + F.col("upper")) / 2).alias("median_buyer_usd"),
    )


def cohort_retention(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Compute each cohort's monthly retention and cumulative revenue per customer.

    Orders placed before the signup month are excluded.
    """
    members = _read_cohort_members(spark, source)
    cohort_sizes = members.groupBy("customer_cohort").agg(
        F.count("*").alias("cohort_size")
    )
    month_offset = (F.col("month") - month_number("signup_date")).alias("month_offset")
    activity = (
        read_facts(spark, source)
        .groupBy("customer_id", month_number("order_date").alias("month"))
        .agg(exact_sum().alias("usd"))
        .join(members, "customer_id")
        .groupBy("customer_cohort", month_offset)
        .agg(F.count("*").alias("active_customers"), sum_totals("usd").alias("usd"))
        .filter(F.col("month_offset") >= 0)
    )
    cumulative_usd = sum_totals(
        "usd", Window.partitionBy("customer_cohort").orderBy("month_offset")
    )
    return activity.join(cohort_sizes, "customer_cohort").select(
        "customer_cohort",
        "month_offset",
        "cohort_size",
        "active_customers",
        (F.col("active_customers") / F.col("cohort_size")).alias("retention"),
        to_dollars("usd").alias("usd_total"),
        (to_dollars(cumulative_usd) / F.col("cohort_size")).alias(
            "cumulative_usd_per_customer"
        ),
    )


def cohort_activation(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Report time to first order per cohort, and count customers who ordered before signup or never."""
    first_orders = (
        read_order_days(spark, source)
        .groupBy("customer_id")
        .agg(F.min("order_day").alias("first_order"))
    )
    days_to_first_order = F.col("wait")
    return (
        _read_cohort_members(spark, source)
        .join(first_orders, "customer_id", "left")
        .withColumn("wait", calendar_days("signup_date", "first_order"))
        .groupBy("customer_cohort")
        .agg(
            F.count("*").alias("customers"),
            F.count_if(days_to_first_order.isNull()).alias("never_ordered"),
            F.count_if(days_to_first_order < 0).alias("ordered_before"),
            *[
                F.count_if(days_to_first_order.between(0, days)).alias(f"within_{days}")
                for days in _ACTIVATION_DAYS
            ],
            F.avg(F.when(days_to_first_order >= 0, days_to_first_order)).alias(
                "mean_wait_days"
            ),
        )
    )


def _read_cohort_members(spark: SparkSession, source: SourceLike) -> DataFrame:
    customers = (
        read_dimension(spark, source).select("customer_id", "signup_date").dropna()
    )
    return customers.withColumn("customer_cohort", month_label("signup_date"))
