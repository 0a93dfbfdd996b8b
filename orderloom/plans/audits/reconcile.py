"""Control totals that reconcile the raw orders with the lifetime value report."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.functions.money import (
    to_dollars_or_zero,
    exact_sum,
    multiply_total,
    sum_totals,
    round_to_cents,
)
from orderloom.functions.values import is_positive, null_to_zero
from orderloom.operators.joins import combine_aggregates
from orderloom.plans.cleaning import clean_orders
from orderloom.sources.tables import SourceLike, read_table


def reconcile_orders_to_report(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Reconcile row counts and USD totals between the raw orders and the lifetime value report.

    Fact rows equal raw rows, minus rejected rows, plus the join fan-out from duplicate rates. Each
    is an orphan, a row without an order id, or a reported order. ``inflated_usd`` is the total the
    report would show if it were joined to the raw customers without deduplication.
    """
    orders = read_table(spark, source, "raw_orders")
    customer_totals = (
        clean_orders(orders, read_table(spark, source, "exchange_rates"))
        .groupBy("customer_id")
        .agg(
            F.count("*").alias("facts"),
            F.count("order_id").alias("orders"),
            exact_sum().alias("usd"),
        )
    )
    record_counts = (
        read_table(spark, source, "raw_customers").groupBy("customer_id").count()
    )
    has_customer = F.isnotnull("count")
    fact_count = F.col("facts")
    usd = F.col("usd")

    def sum_if(condition: Column, value: Column) -> Column:
        return null_to_zero(F.sum(F.when(condition, value)))

    fact_totals = customer_totals.join(record_counts, "customer_id", "left").agg(
        null_to_zero(F.sum(fact_count)).alias("fact_rows"),
        sum_if(~has_customer, fact_count).alias("orphan_rows"),
        sum_if(has_customer, fact_count - F.col("orders")).alias("idless_rows"),
        sum_if(has_customer, F.col("orders")).alias("reported_orders"),
        to_dollars_or_zero(sum_totals(usd)).alias("fact_usd"),
        to_dollars_or_zero(sum_totals(F.when(~has_customer, usd))).alias("orphan_usd"),
        to_dollars_or_zero(sum_totals(F.when(has_customer, round_to_cents(usd)))).alias(
            "reported_usd"
        ),
        to_dollars_or_zero(sum_totals(multiply_total(usd, F.col("count")))).alias(
            "inflated_usd"
        ),
    )
    raw_totals = orders.agg(
        F.count("*").alias("raw_rows"),
        F.count_if(~is_positive("total_amount")).alias("rejected_rows"),
    )
    fan_out_count = F.col("fact_rows") - F.col("raw_rows") + F.col("rejected_rows")
    return combine_aggregates(raw_totals, fact_totals).select(
        *raw_totals.columns,
        fan_out_count.alias("multiplied_rows"),
        *fact_totals.columns
    )
