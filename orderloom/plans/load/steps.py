"""Individual refresh steps, exposed for tracing an unexpected value back to its origin."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.functions.contacts import extract_digits, fill_null_email
from orderloom.functions.dates import coerce_timestamp, to_calendar_date, month_label
from orderloom.functions.money import to_dollars, exact, round_to_cents
from orderloom.operators.quality import replace_nan_with_null
from orderloom.operators.skew import sort_with_salt
from orderloom.plans import cleaning
from orderloom.plans.inputs import read_dimension, read_facts, read_converted_orders
from orderloom.sources.tables import SourceLike, read_table


def source_customers(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Return the raw customers as the refresh reads them."""
    return read_table(spark, source, "raw_customers")


def source_orders(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Return the raw orders as the refresh reads them, with NaN amounts replaced by null."""
    return replace_nan_with_null(read_table(spark, source, "raw_orders"))


def source_rates(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Return the exchange rates as the refresh reads them, with NaN rates replaced by null."""
    return replace_nan_with_null(read_table(spark, source, "exchange_rates"))


def records_by_recency(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Sort all customer records by parsed signup date, descending with nulls last."""
    customers = cleaning.with_signup_timestamp(source_customers(spark, source))
    return sort_with_salt(customers, F.desc_nulls_last("signup_date"), "customer_id")


def kept_customer_records(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Return the deduplicated customer records, before contact normalization."""
    return cleaning.deduplicate_customers(source_customers(spark, source))


def phone_digits(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Return each raw phone number with its extracted digits."""
    digits = extract_digits("phone").alias("digits")
    return source_customers(spark, source).select("customer_id", "phone", digits)


def filled_emails(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Return each raw email with the value stored after filling nulls."""
    stored_email = fill_null_email("email").alias("stored_email")
    return source_customers(spark, source).select("customer_id", "email", stored_email)


def parsed_order_dates(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Return each raw order date with its parsed timestamp."""
    ordered_at = coerce_timestamp("order_date").alias("ordered_at")
    return source_orders(spark, source).select("order_id", "order_date", ordered_at)


def kept_orders(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Return the orders that pass the amount filter, before currency conversion."""
    return cleaning.filter_loadable_orders(read_table(spark, source, "raw_orders"))


def orders_with_rate(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Return each loadable order with its exchange rate, which is null if none matched."""
    converted_orders = read_converted_orders(spark, source).withColumn(
        "rate_to_usd", F.col(cleaning.QUOTED_RATE)
    )
    return cleaning.select_fact_columns(converted_orders).drop("usd_amount")


def converted_amounts(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Return each fact row's original amount, applied rate and USD amount."""
    rate = F.coalesce(cleaning.QUOTED_RATE, F.lit(cleaning.DEFAULT_RATE)).alias(
        "applied_rate"
    )
    return read_converted_orders(spark, source).select(
        "order_id", "total_amount", rate, "usd_amount"
    )


def dollar_ledger(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Return the fact rows as a ledger with booking date and USD amount, dropping the original amount."""
    ledger = read_facts(spark, source).withColumn(
        "booked_on", to_calendar_date("order_date")
    )
    return ledger.withColumnRenamed("usd_amount", "amount").drop(
        "order_date", "total_amount", "currency"
    )


def amounts_in_cents(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Return each fact row's USD amount rounded to cents, half away from zero as in the reports."""
    usd_rounded = to_dollars(round_to_cents(exact())).alias("usd_rounded")
    return read_facts(spark, source).select("order_id", "usd_amount", usd_rounded)


def customer_cohorts(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Return each customer's monthly signup cohort."""
    cohort = month_label("signup_date").alias("customer_cohort")
    return read_dimension(spark, source).select("customer_id", "signup_date", cohort)
