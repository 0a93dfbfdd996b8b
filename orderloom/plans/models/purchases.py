"""Repeat purchase and revenue predictions from each buyer's order history.

The models are trained on a snapshot taken one horizon before the cutoff, whose labels are known by
the cutoff. They then score the snapshot at the cutoff.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.functions.dates import calendar_days, date_literal
from orderloom.functions.money import to_dollars_or_zero, exact_sum, sum_totals
from orderloom.functions.values import clamp_to_finite, null_to_zero
from orderloom.operators.fitting import fit_chance, fit_poisson_regression
from orderloom.plans.inputs import read_facts
from orderloom.sources.scratch import materialize
from orderloom.sources.tables import SourceLike

# Prior for the days between a new buyer's orders; observed gaps outweigh it as history accumulates.
_PRIOR_GAP_DAYS = 90


def predict_repeat_purchase(
    spark: SparkSession,
    source: SourceLike,
    *,
    cutoff: str = "2024-07-01",
    horizon_days: int = 180
) -> DataFrame:
    """Predict each buyer's probability of ordering again within the horizon, to identify churn risk."""
    training, scoring = _build_snapshots(
        read_facts(spark, source), cutoff, horizon_days
    )
    bought_again = F.col("orders_ahead") > 0
    return scoring.select(
        "customer_id",
        "past_orders",
        "recency_days",
        bought_again.alias("bought_again"),
        fit_chance(training, bought_again, _build_features()).alias("probability"),
    )


def predict_customer_value(
    spark: SparkSession,
    source: SourceLike,
    *,
    cutoff: str = "2024-07-01",
    horizon_days: int = 180
) -> DataFrame:
    """Predict each buyer's revenue within the horizon, the forward-looking counterpart of lifetime value.

    The prediction is the expected order count times the buyer's average order value. That average
    covers the last year, smoothed by counting the all-time mean as one additional order.
    """
    training, scoring = _build_snapshots(
        read_facts(spark, source), cutoff, horizon_days
    )
    exposure = _daily_order_rate() * horizon_days
    # Downweight accounts with many orders a day, such as guest checkout, so they do not dominate the fit.
    weight = 1 / F.greatest(_daily_order_rate(), F.lit(1))
    expected_orders = fit_poisson_regression(
        training, F.col("orders_ahead"), _build_features(), exposure, weight
    )
    order_value = (F.col("usd_in_year") + F.col("past_usd") / F.col("past_orders")) / (
        F.col("orders_in_year") + 1
    )
    predicted_usd = clamp_to_finite(
        expected_orders * F.greatest(order_value, F.lit(0.0))
    )
    return scoring.select(
        "customer_id", "past_usd", "actual_usd", predicted_usd.alias("predicted_usd")
    )


def _build_snapshots(
    facts: DataFrame, cutoff: str, horizon_days: int
) -> tuple[DataFrame, DataFrame]:
    """Build each buyer's features and labels as of one horizon before the cutoff, and as of the cutoff."""
    if horizon_days < 1:
        raise ValueError("the horizon must be at least one day")
    days_ago = F.col("days_before_cutoff") - F.col("days_back")
    is_past = days_ago > 0
    in_last_year = days_ago.between(1, 365)
    in_horizon = days_ago.between(1 - horizon_days, 0)

    def sum_orders(in_period: Column) -> Column:
        return null_to_zero(F.sum(F.when(in_period, F.col("orders"))))

    def sum_usd(in_period: Column) -> Column:
        return to_dollars_or_zero(sum_totals(F.when(in_period, F.col("usd"))))

    # Pre-aggregate by day so collect_list holds at most one entry per day, even for high-volume accounts.
    snapshots = materialize(
        facts.filter(F.isnotnull("customer_id"))
        .groupBy(
            "customer_id",
            calendar_days("order_date", date_literal(cutoff)).alias(
                "days_before_cutoff"
            ),
        )
        .agg(F.count("*").alias("orders"), exact_sum().alias("usd"))
        .withColumn("days_back", F.explode(F.lit([horizon_days, 0])))
        .groupBy("customer_id", "days_back")
        .agg(
            sum_orders(is_past).alias("past_orders"),
            F.min(F.when(is_past, days_ago)).alias("recency_days"),
            F.count_if(is_past).alias("order_days"),
            F.sort_array(F.collect_list(F.when(is_past, days_ago))).alias("days"),
            sum_orders(days_ago.between(1, 90)).alias("orders_in_quarter"),
            sum_orders(in_last_year).alias("orders_in_year"),
            sum_orders(in_horizon).alias("orders_ahead"),
            sum_usd(is_past).alias("past_usd"),
            sum_usd(in_last_year).alias("usd_in_year"),
            sum_usd(in_horizon).alias("actual_usd"),
        )
        .filter(F.col("past_orders") > 0)
        .withColumn("median_gap", _median_gap(F.col("days")))
        .drop("days")
    )
    return snapshots.filter(F.col("days_back") > 0), snapshots.filter(
        F.col("days_back") == 0
    )


def _median_gap(days: Column) -> Column:
    """Return the lower median of the gaps between sorted days, counting the prior as one extra gap."""
    gaps = F.transform(
        days,
        lambda day, index: F.coalesce(
            day - F.get(days, index - 1), F.lit(_PRIOR_GAP_DAYS)
        ),
    )
    return F.get(F.sort_array(gaps), F.shiftright(F.size(days) - 1, 1))


def _daily_order_rate() -> Column:
    """Estimate orders per day. The median gap is robust to long histories and placeholder dates like 1970-01-01."""
    return F.col("past_orders") / F.col("order_days") / F.col("median_gap")


def _build_features() -> list[Column]:
    expected_orders_since_last = _daily_order_rate() * (F.col("recency_days") - 1)
    measures = [
        "recency_days",
        "orders_in_quarter",
        "orders_in_year",
        expected_orders_since_last,
    ]
    return [
        F.log(_daily_order_rate()),
        1 / F.col("order_days"),
        *[F.log1p(measure) for measure in measures],
    ]
