"""Customer lifetime value reports and rankings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.functions import orders
from orderloom.functions.dates import calendar_days, month_label
from orderloom.functions.money import (
    convert_amount,
    to_dollars,
    exact,
    exact_sum,
    sum_totals,
    round_to_cents,
)
from orderloom.functions.values import ceil_div, null_to_zero
from orderloom.operators.ordered import (
    last_before,
    running_money,
    running_total,
    scan_in_order,
)
from orderloom.operators.ranking import top_per_group
from orderloom.plans.cleaning import filter_loadable_orders, with_last_known_rate
from orderloom.plans.inputs import (
    read_dimension,
    read_facts,
    read_order_customer_ids,
    read_purchases,
)
from orderloom.sources.schemas import ORDER_SCHEMA
from orderloom.sources.scratch import materialize
from orderloom.sources.tables import SourceLike, read_table

_STATUS_COLUMNS = {
    "completed_usd": orders.COMPLETED,
    "pending_usd": orders.PENDING,
    "cancelled_usd": orders.CANCELLED,
    "error_usd": orders.SYSTEM_ERROR,
}


def compute_order_totals(facts: DataFrame) -> DataFrame:
    """Aggregate facts per customer into ``orders`` (count of non-null order ids) and ``usd`` (sum of all rows).

    Aggregating before any join limits skew: each customer shuffles at most one row per input partition.
    """
    return facts.groupBy("customer_id").agg(
        F.count("order_id").alias("orders"), exact_sum().alias("usd")
    )


def compute_lifetime_value(customers: DataFrame, totals: DataFrame) -> DataFrame:
    """Build the unsorted lifetime value report from the customer dimension and :func:`compute_order_totals`."""
    return customers.join(totals, "customer_id", "left").select(
        "customer_id",
        "full_name",
        null_to_zero(totals["orders"]).alias("total_orders_placed"),
        to_dollars(round_to_cents(totals["usd"])).alias("lifetime_value_usd"),
        month_label("signup_date").alias("customer_cohort"),
    )


def read_lifetime_value(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Return the unsorted lifetime value report for use in downstream reports."""
    return compute_lifetime_value(
        read_dimension(spark, source), compute_order_totals(read_facts(spark, source))
    )


def customer_lifetime_value(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Report every customer's order count, USD spend and signup month, highest value first.

    Customers without orders have a null value, and orders without a customer are excluded. Pass a
    warehouse as ``source`` to report on its stored ``dim_customers`` and ``fct_orders``.
    """
    return read_lifetime_value(spark, source).orderBy(
        F.desc_nulls_last("lifetime_value_usd"), "customer_id"
    )


def lifetime_value_by_status(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Break down each customer's USD spend by order status; ``business_usd`` excludes system errors."""
    filters: dict[str, Column] = {
        name: orders.has_status(status) for name, status in _STATUS_COLUMNS.items()
    }
    filters["other_usd"] = F.isnull("status") | ~F.col("status").isin(
        *_STATUS_COLUMNS.values()
    )
    filters["business_usd"] = ~filters["error_usd"]
    sums = [
        to_dollars(exact_sum(F.when(cond, F.col("usd_amount")))).alias(name)
        for name, cond in filters.items()
    ]
    totals = read_facts(spark, source).groupBy("customer_id").agg(*sums)
    customers = read_dimension(spark, source).select("customer_id")
    return customers.join(totals, "customer_id", "left").withColumns(
        {name: null_to_zero(name) for name in filters}
    )


def adjusted_lifetime_value(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Compare each customer's reported value with one adjusted for the load's known data quality issues.

    Exact duplicates, cancelled orders and system errors are removed, and foreign-currency orders are
    converted at the last known rate. An order in an unknown or missing currency cannot be
    converted; it is counted in ``unpriced_orders`` instead of being treated as USD.
    """
    raw_orders = read_table(spark, source, "raw_orders").select(*ORDER_SCHEMA)
    eligible = raw_orders.filter(
        ~orders.has_status(orders.CANCELLED) & ~orders.has_status(orders.SYSTEM_ERROR)
    )
    with_rates = with_last_known_rate(
        filter_loadable_orders(eligible.distinct()),
        read_table(spark, source, "exchange_rates"),
    )
    rate = F.when(orders.is_base_currency(), 1.0).otherwise(F.col("last_rate"))
    adjusted = with_rates.groupBy("customer_id").agg(
        exact_sum(convert_amount("total_amount", rate)).alias("usd"),
        F.count_if(rate.isNull()).alias("unpriced"),
    )
    return (
        read_lifetime_value(spark, source)
        .join(adjusted, "customer_id", "left")
        .select(
            "customer_id",
            "full_name",
            F.col("lifetime_value_usd").alias("reported_usd"),
            to_dollars(round_to_cents("usd")).alias("adjusted_usd"),
            null_to_zero("unpriced").alias("unpriced_orders"),
        )
    )


def top_customers_per_cohort(
    spark: SparkSession, source: SourceLike, *, count: int = 10
) -> DataFrame:
    """Return the top customers by lifetime value in each signup cohort, breaking ties by ascending id."""
    buyers = read_lifetime_value(spark, source).filter(
        F.isnotnull("lifetime_value_usd")
    )
    sort_keys = [F.desc("lifetime_value_usd"), "customer_id"]
    top_buyers = top_per_group(
        buyers, ["customer_cohort"], sort_keys, count, "cohort_rank"
    )
    return top_buyers.select(
        "customer_cohort", "cohort_rank", *buyers.drop("customer_cohort").columns
    )


def customer_value_ranking(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Rank all paying customers by value, with their decile and the cumulative share of revenue."""
    value = F.col("lifetime_value_usd")
    payers = materialize(
        read_lifetime_value(spark, source)
        .filter(value > 0)
        .select("customer_id", value)
    )
    running_aggs = {
        "value_rank": running_total(F.lit(1)),
        "usd_so_far": running_money(exact(value)),
    }
    ranked = scan_in_order(
        payers.withColumn("descending", -value),
        [],
        ["descending", "customer_id"],
        running_aggs,
    )
    payer_count = payers.agg(F.count("*")).scalar()
    total_usd = payers.agg(exact_sum(value)).scalar()
    return ranked.select(
        *payers.columns,
        "value_rank",
        ceil_div(F.col("value_rank") * 10, payer_count).cast("int").alias("decile"),
        F.try_divide(to_dollars("usd_so_far"), to_dollars(total_usd)).alias(
            "cumulative_share"
        ),
    )


def running_customer_value(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Compute each customer's running lifetime value after every order, and the days since the previous one.

    Facts with the same customer, date and order id are aggregated into one order.
    """
    order_history = scan_in_order(
        read_purchases(spark, source).filter(F.isnotnull("order_id")),
        ["customer_id"],
        ["order_date", "order_id"],
        {
            "order_no": running_total(F.lit(1)),
            "usd_so_far": running_money(F.col("usd")),
            "previous_date": last_before(F.col("order_date")),
        },
        fold=[sum_totals(exact()).alias("usd")],
        sized_by=read_order_customer_ids(spark, source),
    )
    return order_history.select(
        "customer_id",
        "order_no",
        "order_id",
        "order_date",
        to_dollars("usd").alias("order_usd"),
        to_dollars("usd_so_far").alias("running_usd"),
        calendar_days("previous_date", "order_date").alias("days_since_previous"),
    )
