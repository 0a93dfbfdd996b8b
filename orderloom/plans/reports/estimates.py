"""Approximate dashboard metrics computed from small, mergeable sketches instead of individual orders."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderloom.functions.dates import date_literal, month_start
from orderloom.functions.orders import order_month
from orderloom.functions.sketches import distinct_estimate, distinct_sketch
from orderloom.operators.calendar import with_trailing_windows
from orderloom.operators.skew import merge_group
from orderloom.plans.inputs import read_facts, read_purchases
from orderloom.sources.tables import SourceLike
from orderloom.sources.warehouse import Warehouse

DAILY_BUYERS = "daily_buyers"

_QUANTILES = {"p50_usd": 0.5, "p90_usd": 0.9, "p99_usd": 0.99}
# At this size a KLL sketch has a rank error of about 0.04%.
_QUANTILE_SKETCH_SIZE = 8192


def approx_active_buyers(
    spark: SparkSession, source: SourceLike, target: str | None = None
) -> DataFrame:
    """Estimate distinct buyers per day, over trailing 7- and 30-day windows, and cumulatively.

    One HLL sketch per day is stored in ``daily_buyers``; :func:`estimate_distinct_buyers` can query
    any other date range from that table alone.
    """
    warehouse = Warehouse(spark, target)
    summaries = (
        read_purchases(spark, source)
        .groupBy("order_day")
        .agg(
            F.count("*").alias("fact_rows"),
            distinct_sketch("customer_id").alias("buyers"),
        )
    )
    warehouse.replace(DAILY_BUYERS, summaries)
    warehouse.commit()

    daily = warehouse.read(DAILY_BUYERS).withColumn("year", F.year("order_day"))
    hll_union = F.hll_union_agg("buyers")
    trailing = with_trailing_windows(
        daily,
        "order_day",
        29,
        lambda between: {
            f"buyers_{n}d": hll_union.over(between(1 - n, 0)) for n in (7, 30)
        },
    ).withColumns(
        {name: distinct_estimate(name) for name in ("buyers_7d", "buyers_30d")}
    )

    # The cumulative sketch merges prior years (few enough for an unpartitioned window) with the year to date.
    prior_years = Window.orderBy("year").rowsBetween(Window.unboundedPreceding, -1)
    yearly = (
        daily.groupBy("year")
        .agg(hll_union.alias("buyers"))
        .select("year", hll_union.over(prior_years).alias("earlier"))
    )
    ytd_sketch = hll_union.over(Window.partitionBy("year").orderBy("order_day"))
    # Skip the union for the first year: its prior-years sketch is empty and has a lower default precision.
    cumulative_sketch = F.when(
        distinct_estimate("earlier") > 0, F.hll_union("earlier", "this_year")
    )
    return (
        trailing.withColumn("this_year", ytd_sketch)
        .join(yearly, "year")
        .select(
            "order_day",
            "fact_rows",
            distinct_estimate("buyers").alias("buyers_1d"),
            "buyers_7d",
            "buyers_30d",
            distinct_estimate(F.coalesce(cumulative_sketch, "this_year")).alias(
                "buyers_to_date"
            ),
        )
    )


def estimate_distinct_buyers(
    daily_buyers: DataFrame, first_day: str, last_day: str
) -> DataFrame:
    """Return one row with the estimated distinct ``buyers`` in a date range, from the stored daily sketches."""
    sketches = daily_buyers.filter(
        F.col("order_day").between(date_literal(first_day), date_literal(last_day))
    )
    return sketches.agg(distinct_estimate(F.hll_union_agg("buyers")).alias("buyers"))


def approx_order_value_quantiles(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of order value, per month and overall (``all``)."""
    sketches = (
        read_facts(spark, source)
        .groupBy(month_start("order_date").alias("order_date"), merge_group())
        .agg(
            F.count("*").alias("fact_rows"),
            F.kll_sketch_agg_double("usd_amount", _QUANTILE_SKETCH_SIZE).alias(
                "sketch"
            ),
        )
        .withColumn("order_month", order_month())
        .rollup("order_month")
        .agg(
            F.sum("fact_rows").alias("fact_rows"),
            F.expr(f"kll_merge_agg_double(sketch, {_QUANTILE_SKETCH_SIZE})").alias(
                "sketch"
            ),
        )
    )
    return sketches.select(
        F.coalesce("order_month", F.lit("all")).alias("order_month"),
        "fact_rows",
        *[
            F.kll_sketch_get_quantile_double("sketch", F.lit(q)).alias(name)
            for name, q in _QUANTILES.items()
        ],
    )
