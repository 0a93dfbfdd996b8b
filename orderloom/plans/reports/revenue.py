"""Revenue trends and exchange rate impact reports."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderloom.functions.dates import (
    YEAR_DAYS,
    to_calendar_date,
    month_label,
    month_start,
)
from orderloom.functions.money import convert_amount, to_dollars, exact_sum, sum_totals
from orderloom.functions.orders import SYSTEM_ERROR, has_status, is_base_currency
from orderloom.functions.values import is_missing, null_to_zero
from orderloom.operators.calendar import with_trailing_windows
from orderloom.operators.skew import spread
from orderloom.plans import cleaning
from orderloom.plans.inputs import (
    read_facts,
    read_order_customer_ids,
    read_converted_orders,
)
from orderloom.sources.tables import SourceLike, read_table


def revenue_cube(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Aggregate revenue by month, currency and status, with all subtotals and exact distinct customer counts.

    ``total_level`` is a grouping ID that distinguishes subtotals from null values: it adds 4 when month
    is rolled up, 2 for currency and 1 for status. Customers are stored in bitmaps of 64 consecutive IDs
    per word, so the bitmaps are shuffled once and each task computes all eight grouping sets locally.
    """
    dimensions = {"month": 4, "currency": 2, "status": 1}
    grouping_columns = {
        name: F.when(F.col("total_level").bitwiseAND(bit) == 0, F.col(name))
        for name, bit in dimensions.items()
    }
    aggregations = [
        F.sum("fact_rows").alias("fact_rows"),
        sum_totals("usd").alias("usd"),
    ]
    facts_df = (
        read_facts(spark, source)
        .select(
            "customer_id",
            "usd_amount",
            month_start("order_date").alias("month"),
            "currency",
            "status",
        )
        .withColumns(
            {"word": F.shiftright("customer_id", 6), "origin": F.spark_partition_id()}
        )
    )
    # Salt with the input partition ID (origin) so that a hot customer does not skew the partial aggregation.
    salted_keys = ["word", "origin", *dimensions]
    row_count = read_order_customer_ids(spark, source).count()
    bitmaps_df = (
        spread(facts_df, row_count, *salted_keys)
        .groupBy(*salted_keys)
        .agg(
            F.count("*").alias("fact_rows"),
            exact_sum().alias("usd"),
            F.expr("bit_or(shiftleft(1L, int(customer_id & 63)))").alias("bits"),
        )
    )
    cube_df = (
        spread(bitmaps_df.drop("origin"), row_count, "word")
        .withColumn(
            "total_level",
            F.explode(F.sequence(F.lit(0), F.lit(sum(dimensions.values())))),
        )
        .withColumns(grouping_columns)
        .groupBy("word", "total_level", *dimensions)
        .agg(*aggregations, F.bit_or("bits").alias("bits"))
        .groupBy("total_level", *dimensions)
        .agg(*aggregations, null_to_zero(F.sum(F.bit_count("bits"))).alias("customers"))
    )
    return cube_df.select(
        "total_level",
        month_label("month").alias("order_month"),
        "currency",
        "status",
        "fact_rows",
        "customers",
        to_dollars("usd").alias("usd_total"),
        (to_dollars("usd") / F.col("fact_rows")).alias("usd_mean"),
    )


def daily_revenue_trend(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Report daily revenue, excluding system errors, with trailing, month-to-date and prior-year totals."""
    daily_df = (
        read_facts(spark, source)
        .filter(~has_status(SYSTEM_ERROR))
        .groupBy(to_calendar_date("order_date").alias("order_day"))
        .agg(F.count("*").alias("fact_rows"), exact_sum().alias("usd_total"))
    )
    trailing_df = with_trailing_windows(
        daily_df,
        "order_day",
        YEAR_DAYS,
        lambda window_between: {
            "usd_7d": sum_totals("usd_total", window_between(-6, 0)),
            "usd_28d": sum_totals("usd_total", window_between(-27, 0)),
            "usd_year_before": sum_totals(
                "usd_total", window_between(-YEAR_DAYS, -YEAR_DAYS)
            ),
        },
    )
    month_to_date_window = Window.partitionBy(month_start("order_day")).orderBy(
        "order_day"
    )
    amount_columns = [
        "usd_total",
        "usd_7d",
        "usd_28d",
        "usd_month_to_date",
        "usd_year_before",
    ]
    return (
        trailing_df.withColumn(
            "usd_month_to_date", sum_totals("usd_total", month_to_date_window)
        )
        .filter(F.isnotnull("order_day"))
        .select(
            "order_day",
            "fact_rows",
            *[to_dollars(name).alias(name) for name in amount_columns]
        )
    )


def constant_currency_revenue(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Value monthly foreign-currency orders at that month's prior-year average rate, to isolate real growth.

    A ``rate_effect`` above 1 means that currency appreciation increased USD revenue. Orders converted
    at the default rate are excluded.
    """
    sales_df = (
        read_converted_orders(spark, source)
        .filter(
            (F.col(cleaning.QUOTED_RATE) > 0)
            & F.isnotnull("currency")
            & F.isnotnull("order_date")
        )
        .groupBy(month_start("order_date").alias("month"), "currency")
        .agg(
            F.sum("total_amount").alias("amount_total"),
            to_dollars(exact_sum()).alias("usd_total"),
        )
    )
    base_rates_df = (
        cleaning.parse_rate_quotes(read_table(spark, source, "exchange_rates"))
        .filter(F.col("rate") > 0)
        .groupBy(F.add_months(month_start("rate_date"), 12).alias("month"), "currency")
        .agg(F.avg("rate").alias("base_rate"))
    )
    constant_usd = F.col("amount_total") * F.col("base_rate")
    return sales_df.join(base_rates_df, ["month", "currency"], "left").select(
        month_label("month").alias("order_month"),
        "currency",
        "amount_total",
        "usd_total",
        "base_rate",
        constant_usd.alias("constant_usd"),
        F.try_divide("usd_total", constant_usd).alias("rate_effect"),
    )


def revalue_at_last_known_rate(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Use the last known rate to revalue foreign-currency orders that were converted at the default rate."""
    default_rate_orders_df = (
        read_converted_orders(spark, source)
        .filter(
            cleaning.uses_default_rate() & ~is_missing("currency") & ~is_base_currency()
        )
        .select(
            "order_id",
            "customer_id",
            "order_date",
            "total_amount",
            "currency",
            "usd_amount",
        )
    )
    matched_df = cleaning.with_last_known_rate(
        default_rate_orders_df, read_table(spark, source, "exchange_rates")
    )
    return matched_df.withColumn(
        "revalued_usd", convert_amount("total_amount", "last_rate")
    )
