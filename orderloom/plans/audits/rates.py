"""Data quality audits for exchange rates and their impact on orders."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderloom.functions.dates import calendar_days, to_calendar_date, has_time_of_day
from orderloom.functions.orders import is_base_currency
from orderloom.functions.values import is_missing, is_positive, null_to_zero
from orderloom.operators.joins import mark_matches
from orderloom.plans import cleaning
from orderloom.plans.inputs import read_converted_orders
from orderloom.sources.tables import SourceLike, read_table


def audit_exchange_rates(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Return rate keys that would fan out or misprice orders: duplicates, malformed keys or invalid rates."""
    row_count = F.count("*")
    rate_count = F.count("rate")
    key_stats = (
        cleaning.parse_rate_quotes(read_table(spark, source, "exchange_rates"))
        .groupBy("currency", "rate_date")
        .agg(
            row_count.alias("row_count"),
            (row_count > 1).alias("repeated"),
            (
                (rate_count > 0)
                & ((rate_count < row_count) | (F.min("rate") != F.max("rate")))
            ).alias("conflicting"),
            F.bool_or(~is_positive("rate")).alias("bad_rate"),
        )
        .withColumn(
            "bad_key",
            is_missing("currency")
            | F.isnull("rate_date")
            | has_time_of_day("rate_date"),
        )
    )
    return key_stats.filter("repeated OR bad_rate OR bad_key")


def audit_rate_gaps(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Find date ranges in which a currency has no valid rate and count the affected orders.

    Only a rate quoted at midnight covers its day. Orders are pre-aggregated by currency and day,
    so each currency's window partition has at most two rows per calendar day.
    """
    covered_days = (
        cleaning.get_valid_rate_quotes(read_table(spark, source, "exchange_rates"))
        .filter(~has_time_of_day("rate_date"))
        .select("currency", to_calendar_date("rate_date").alias("day"))
        .distinct()
    )
    daily_order_counts = (
        cleaning.filter_loadable_orders(read_table(spark, source, "raw_orders"))
        .groupBy("currency", to_calendar_date("order_date").alias("day"))
        .agg(F.count("*").alias("orders"))
    )
    # Forward-fill the last day with a rate to form intervals; only an interval's first day has a rate.
    last_covered_day = F.max(F.when(F.isnull("orders"), F.col("day")))
    intervals = (
        covered_days.unionByName(daily_order_counts, allowMissingColumns=True)
        .withColumn(
            "covered",
            last_covered_day.over(Window.partitionBy("currency").orderBy("day")),
        )
        .groupBy("currency", "covered")
        .agg(
            F.sum(F.when(F.col("day") > F.col("covered"), F.col("orders"))).alias(
                "orders"
            )
        )
        .withColumn(
            "next",
            F.lead("covered").over(Window.partitionBy("currency").orderBy("covered")),
        )
    )
    return intervals.select(
        "currency",
        F.date_add("covered", 1).alias("gap_start"),
        F.date_sub("next", 1).alias("gap_end"),
        (calendar_days("covered", "next") - 1).alias("gap_days"),
        null_to_zero("orders").alias("orders_affected"),
    ).filter(F.col("gap_days") > 0)


def audit_rate_jumps(
    spark: SparkSession,
    source: SourceLike,
    *,
    min_ratio: float = 0.9,
    max_ratio: float = 1.1
) -> DataFrame:
    """Find daily rates that differ sharply from the previous quote, e.g. a misplaced decimal point.

    The daily rate is that day's maximum quote. A one-day spike is reported twice: jump and reversal.
    """
    currency_window = Window.partitionBy("currency").orderBy("rate_day")
    return (
        cleaning.get_valid_rate_quotes(read_table(spark, source, "exchange_rates"))
        .groupBy("currency", to_calendar_date("rate_date").alias("rate_day"))
        .agg(F.max("rate").alias("rate"))
        .withColumn("previous_day", F.lag("rate_day").over(currency_window))
        .withColumn("previous_rate", F.lag("rate").over(currency_window))
        .withColumn("ratio", F.col("rate") / F.col("previous_rate"))
        .filter(~F.col("ratio").between(min_ratio, max_ratio))
    )


def audit_defaulted_rates(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Summarize orders that used the default rate by cause and currency, with the amount treated as USD."""
    defaulted_totals = (
        read_converted_orders(spark, source)
        .filter(cleaning.uses_default_rate())
        .groupBy(
            "currency",
            cleaning.RATE_ROW_FOUND,
            has_time_of_day("order_date").alias("has_time"),
        )
        .agg(
            F.count("*").alias("fact_rows"), F.sum("total_amount").alias("amount_total")
        )
    )
    cause = (
        F.when(is_base_currency(), "usd")
        .when(is_missing("currency"), "missing_currency")
        .when(F.col(cleaning.RATE_ROW_FOUND), "null_rate")
        .when(~F.col("is_quoted"), "unknown_currency")
        .when(F.isnull("has_time"), "no_date")
        .when(F.col("has_time"), "time_of_day")
        .otherwise("no_rate_that_day")
    )
    return (
        mark_matches(
            defaulted_totals,
            read_table(spark, source, "exchange_rates"),
            "currency",
            "is_quoted",
        )
        .groupBy(cause.alias("cause"), "currency")
        .agg(
            F.sum("fact_rows").alias("fact_rows"),
            F.sum("amount_total").alias("amount_total"),
        )
    )
