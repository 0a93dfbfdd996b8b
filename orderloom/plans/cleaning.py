"""Transformations that build the customer dimension and the order fact table from raw data."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.functions.contacts import extract_digits, fill_null_email
from orderloom.functions.dates import coerce_timestamp, interval_since_epoch
from orderloom.functions.money import convert_amount
from orderloom.functions.values import is_positive, nan_to_null
from orderloom.operators.asof import asof_join_daily
from orderloom.operators.joins import lookup_join
from orderloom.operators.ranking import first_per_group
from orderloom.sources.schemas import CUSTOMER_SCHEMA

# Orders without an exchange rate are assumed to be in USD already.
DEFAULT_RATE = 1.0

# Rate lookup metadata added by `convert_orders_to_usd`; neither column is stored in the fact table.
QUOTED_RATE = "_quoted_rate"
RATE_ROW_FOUND = "_rate_row_found"


def with_signup_timestamp(customers: DataFrame) -> DataFrame:
    """Parse ``signup_date``, setting unparseable values to null without dropping rows."""
    return customers.withColumn("signup_date", coerce_timestamp("signup_date"))


def get_version_sort_keys(customers: DataFrame) -> list[Column]:
    """Return ascending sort keys that rank a customer's latest record first.

    Records are ordered by most recent signup. Ties are broken by raw name, email and phone (ascending,
    nulls last), then by any extra columns, so the result does not depend on input order.
    """
    sort_columns = [
        -interval_since_epoch("signup_date"),
        *map(F.col, ("full_name", "email", "phone")),
    ]
    sort_keys = [key for column in sort_columns for key in (column.isNull(), column)]
    extra_columns = [
        F.col(f"`{name}`") for name in customers.columns if name not in CUSTOMER_SCHEMA
    ]
    return (
        [*sort_keys, F.to_json(F.struct(*extra_columns))]
        if extra_columns
        else sort_keys
    )


def deduplicate_customers(customers: DataFrame) -> DataFrame:
    """Return the latest record per customer id, without normalizing contacts. Null ids form one group."""
    return first_per_group(
        with_signup_timestamp(customers),
        ["customer_id"],
        get_version_sort_keys(customers),
    )


def normalize_contacts(customers: DataFrame) -> DataFrame:
    """Strip non-digits from phone numbers and fill null emails with the placeholder."""
    return customers.withColumns(
        {"email": fill_null_email("email"), "phone": extract_digits("phone")}
    )


def clean_customers(customers: DataFrame) -> DataFrame:
    """Build the customer dimension with one normalized record per id. Extra columns pass through."""
    return normalize_contacts(deduplicate_customers(customers))


def filter_loadable_orders(orders: DataFrame) -> DataFrame:
    """Keep orders with a positive amount, regardless of status, and parse ``order_date``."""
    valid_orders = orders.filter(is_positive("total_amount"))
    return valid_orders.withColumn("order_date", coerce_timestamp("order_date"))


def parse_rate_quotes(rates: DataFrame) -> DataFrame:
    """Return every rate row as ``currency``, a parsed ``rate_date``, and ``rate`` with NaN replaced by null."""
    return rates.select(
        "currency",
        coerce_timestamp("date").alias("rate_date"),
        nan_to_null("rate_to_usd").alias("rate"),
    )


def get_valid_rate_quotes(rates: DataFrame) -> DataFrame:
    """Return the :func:`parse_rate_quotes` rows that have a currency, a valid date and a positive rate."""
    quotes = parse_rate_quotes(
        rates.filter(is_positive("rate_to_usd") & (F.col("currency") != ""))
    )
    return quotes.filter(F.col("rate_date").isNotNull())


def convert_orders_to_usd(orders: DataFrame, rates: DataFrame) -> DataFrame:
    """Build the fact rows, plus ``QUOTED_RATE`` (null where the default was used) and ``RATE_ROW_FOUND``.

    Rates are matched with a null-safe join on the exact currency string and timestamp. There is no
    fallback to an earlier rate, so an order at 10:30 does not match a rate quoted for midnight.
    Duplicate rate keys produce duplicate order rows; the rate audit reports such keys.
    """
    quotes = parse_rate_quotes(rates).toDF("currency", "order_date", QUOTED_RATE)
    quotes = quotes.withColumn(RATE_ROW_FOUND, F.lit(True))
    joined = lookup_join(
        filter_loadable_orders(orders),
        quotes,
        ["currency", "order_date"],
        null_safe=True,
    )
    rate = F.coalesce(QUOTED_RATE, F.lit(DEFAULT_RATE))
    return joined.withColumn("usd_amount", convert_amount("total_amount", rate))


def with_last_known_rate(orders: DataFrame, rates: DataFrame) -> DataFrame:
    """Add ``rate_date`` and ``last_rate`` from the latest valid rate as of the parsed ``order_date``.

    The load never uses this as-of join; reports use it to show the impact of the default rate. If
    several rates share a currency and timestamp, the highest is used.
    """
    quotes = (
        get_valid_rate_quotes(rates)
        .groupBy("currency", "rate_date")
        .agg(F.max("rate").alias("last_rate"))
    )
    return asof_join_daily(orders, quotes, "currency", "order_date", "rate_date")


def uses_default_rate() -> Column:
    """Return a predicate for :func:`convert_orders_to_usd` rows converted at the default rate."""
    return F.col(QUOTED_RATE).isNull()


def select_fact_columns(converted_orders: DataFrame) -> DataFrame:
    """Drop the rate lookup metadata from :func:`convert_orders_to_usd` output to match the stored schema."""
    return converted_orders.drop(QUOTED_RATE, RATE_ROW_FOUND)


def clean_orders(orders: DataFrame, rates: DataFrame) -> DataFrame:
    """Build the fact table of loadable orders with their ``usd_amount``. Extra order columns pass through."""
    return select_fact_columns(convert_orders_to_usd(orders, rates))
