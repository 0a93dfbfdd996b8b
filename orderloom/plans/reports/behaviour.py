"""Purchasing behaviour of known customers: RFM scores, growth and repeat purchases."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderloom.functions.dates import (
    calendar_days,
    date_literal,
    month_label,
    month_start,
)
from orderloom.functions.money import to_dollars, exact_sum
from orderloom.functions.values import ceil_div, flag
from orderloom.operators.asof import asof_join
from orderloom.operators.joins import distinct_keys
from orderloom.operators.quantiles import order_statistics
from orderloom.operators.ranking import first_per_group, top_per_group
from orderloom.plans import cleaning
from orderloom.plans.inputs import (
    read_customer_ids,
    read_facts,
    read_order_days,
    read_purchases,
)
from orderloom.sources.schemas import CUSTOMER_SCHEMA
from orderloom.sources.scratch import materialize
from orderloom.sources.tables import SourceLike, read_table

_TOP_SCORE = 5
_MIN_TIMESTAMP_SQL = "TIMESTAMP_NTZ '0000-01-01 00:00:00'"


def read_rfm(spark: SparkSession, source: SourceLike, as_of: str) -> DataFrame:
    """Return each known buyer's ``recency_days``, ``frequency`` and ``monetary_usd`` before ``as_of``."""
    return (
        read_purchases(spark, source, before=as_of)
        .groupBy("customer_id")
        .agg(
            calendar_days(F.max("order_day"), date_literal(as_of)).alias(
                "recency_days"
            ),
            F.count("*").alias("frequency"),
            to_dollars(exact_sum()).alias("monetary_usd"),
        )
        .join(read_customer_ids(spark, source), "customer_id", "left_semi")
    )


def rfm_scores(
    spark: SparkSession, source: SourceLike, *, as_of: str = "2025-01-01"
) -> DataFrame:
    """Score every buyer from 1 to 5 on recency, frequency and monetary value, by exact quintiles.

    A score is 1 plus the number of quintile boundaries the buyer strictly outperforms, so ties get
    the same score. Only the twelve boundaries are collected, which avoids a global ranking.
    """
    buyers = materialize(read_rfm(spark, source, as_of))
    metrics = {
        "r_score": -F.col("recency_days"),
        "f_score": F.col("frequency"),
        "m_score": F.col("monetary_usd"),
    }
    unpivoted = buyers.select(
        *[metric.cast("double").alias(name) for name, metric in metrics.items()]
    ).unpivot([], None, "score", "merit")
    quintile_ranks = {
        f"fifth_{number}": partial(_quintile_upper_bound, number)
        for number in range(1, _TOP_SCORE)
    }
    bounds = {
        row.score: row[1:]
        for row in order_statistics(
            unpivoted, ["score"], "merit", quintile_ranks
        ).collect()
    }
    scores = {
        name: sum((flag(metric > bound) for bound in bounds.get(name, ())), F.lit(1))
        for name, metric in metrics.items()
    }
    return buyers.withColumns(scores)


def customer_growth_by_month(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Count each month's new, retained and reactivated buyers, and those inactive the next month."""
    customer_window = Window.partitionBy("customer_id").orderBy("month")
    active_months = (
        read_order_days(spark, source)
        .select("customer_id", month_start("order_day").alias("month"))
        .distinct()
        .withColumns(
            {
                "previous": F.lag("month").over(customer_window),
                "next": F.lead("month").over(customer_window),
            }
        )
        .join(read_customer_ids(spark, source), "customer_id")
    )
    previous_month = F.add_months("month", -1)
    next_month = F.add_months("month", 1)
    return active_months.groupBy(month_label("month").alias("order_month")).agg(
        F.count("*").alias("active_customers"),
        F.count_if(F.isnull("previous")).alias("new_customers"),
        F.count_if(F.col("previous") == previous_month).alias("retained_customers"),
        F.count_if(F.col("previous") < previous_month).alias("returned_customers"),
        F.count_if(~next_month.eqNullSafe(F.col("next"))).alias("lapsing_customers"),
    )


def repeat_purchase_curve(
    spark: SparkSession, source: SourceLike, *, last_day: str = "2024-12-31"
) -> DataFrame:
    """Estimate the cumulative share of buyers who order again, by days since their first order.

    Uses the Kaplan-Meier estimator: one-time buyers are right-censored at ``last_day``, the end of
    the observation period.
    """
    end_date = date_literal(last_day)
    order_days = read_order_days(spark, source).filter(F.col("order_day") <= end_date)
    is_repeat_buyer = F.count("*") > 1
    duration = calendar_days(
        F.min("order_day"),
        F.when(is_repeat_buyer, F.max("order_day")).otherwise(end_date),
    )
    duration_counts = (
        top_per_group(order_days.distinct(), ["customer_id"], ["order_day"], 2, "place")
        .groupBy("customer_id")
        .agg(duration.alias("days_after_first"), is_repeat_buyer.alias("repeated"))
        .join(read_customer_ids(spark, source), "customer_id")
        .groupBy("days_after_first")
        .agg(F.count("*").alias("buyers"), F.count_if("repeated").alias("repeaters"))
    )
    # Unpartitioned windows are safe here: there is only one row per duration in days.
    at_risk = F.sum("buyers").over(Window.orderBy(F.desc("days_after_first")))
    survival_prob = F.product(1 - F.col("repeaters") / F.col("at_risk")).over(
        Window.orderBy("days_after_first")
    )
    return (
        duration_counts.select(
            "days_after_first", at_risk.alias("at_risk"), "repeaters"
        )
        .filter(F.col("repeaters") > 0)
        .withColumn("repeat_share", 1 - survival_prob)
    )


def orders_with_customer_version(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Join every fact to the customer record that was current when the order was placed.

    A raw record is effective from its signup date. ``match_kind`` explains unmatched facts: unknown
    customer (``orphan``), null order date (``undated``), or no version effective yet (``no_version``).
    """
    customers = read_table(spark, source, "raw_customers").select(*CUSTOMER_SCHEMA)
    version_key = ["customer_id", "signup_date"]
    dated = cleaning.with_signup_timestamp(customers).dropna(subset=version_key)
    deduped = cleaning.normalize_contacts(
        first_per_group(dated, version_key, cleaning.get_version_sort_keys(dated))
    )
    # Add a sentinel version per customer at the minimum timestamp. Only orphan facts are then
    # unmatched, so identifying them needs no second join.
    min_timestamp = F.expr(_MIN_TIMESTAMP_SQL)
    sentinels = distinct_keys(customers, "customer_id").withColumn(
        "since", min_timestamp
    )
    versions = deduped.withColumn("since", F.col("signup_date")).unionByName(
        sentinels, allowMissingColumns=True
    )

    facts = read_facts(spark, source).select(
        "order_id", "customer_id", "order_date", "usd_amount"
    )
    timestamped_facts = facts.withColumn(
        "placed_at", F.coalesce("order_date", min_timestamp)
    )
    match_kind = (
        F.when(F.isnull("since"), "orphan")
        .when(F.isnull("order_date"), "undated")
        .when(F.isnull("signup_date"), "no_version")
        .otherwise("matched")
    )
    version_columns = [
        F.col("signup_date").alias("version_date"),
        "full_name",
        "email",
        "phone",
    ]
    joined = asof_join(
        timestamped_facts, materialize(versions), "customer_id", "placed_at", "since"
    )
    return joined.select(
        *facts.columns, match_kind.alias("match_kind"), *version_columns
    )


def _quintile_upper_bound(number: int, size: Column) -> Column:
    return ceil_div(size * number, _TOP_SCORE)
