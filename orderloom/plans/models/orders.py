"""Order models: currency imputation, cancellation prediction and daily volume forecasting."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderloom.functions.dates import (
    YEAR_DAYS,
    calendar_days,
    date_literal,
    to_calendar_date,
)
from orderloom.functions.orders import (
    CANCELLED,
    COMPLETED,
    PENDING,
    has_currency_code,
    has_status,
    raw_order_day,
)
from orderloom.functions.values import (
    clamp_to_finite,
    flag,
    is_missing,
    is_positive,
    null_to_zero,
)
from orderloom.operators.fitting import fit_chance
from orderloom.operators.joins import lookup_join
from orderloom.plans.inputs import read_facts, read_order_customer_ids
from orderloom.sources.scratch import materialize
from orderloom.sources.tables import SourceLike, read_table

# Smoothing pseudo-counts: the global prior has the weight of this many of a customer's own orders.
_PRIOR_CURRENCY_ORDERS = 0.5
_PRIOR_SETTLED_ORDERS = 10
# Fallback likelihood for an amount magnitude never observed in a currency.
_UNSEEN_MAGNITUDE_PROBABILITY = 1e-6

_BASELINE_DAYS = 28
_CURRENCY_SHARE_DAYS = 91


def infer_missing_currency(
    spark: SparkSession, source: SourceLike, *, cutoff: str = "2024-07-01"
) -> DataFrame:
    """Predict the currency of orders that lack one, and of orders from ``cutoff`` on as a test set.

    Naive Bayes combines how often the customer has used a currency with the likelihood of the amount's
    magnitude in it. Candidates are all of the customer's currencies plus the most common for that magnitude.
    """
    columns = ["order_id", "customer_id", "order_date", "total_amount", "currency"]
    orders = (
        read_table(spark, source, "raw_orders")
        .filter(is_positive("total_amount"))
        .select(*columns)
    )
    is_test = has_currency_code() & (
        raw_order_day() >= date_literal(cutoff)
    ).eqNullSafe(True)
    orders = orders.withColumns(
        {"is_test": is_test, "size": F.floor(2 * F.log("total_amount"))}
    )
    training = orders.filter(has_currency_code() & ~F.col("is_test"))
    usage = materialize(
        training.groupBy("customer_id", "currency", "size").agg(
            F.count("*").alias("uses")
        )
    )
    magnitude_counts = materialize(
        usage.groupBy("currency", "size").agg(F.sum("uses").alias("uses"))
    )

    def score_currency(entry: Column) -> Column:
        likelihood = F.coalesce(
            F.try_element_at("chances", entry["currency"]),
            F.lit(_UNSEEN_MAGNITUDE_PROBABILITY),
        )
        return F.struct(
            (entry["uses"] * likelihood).alias("score"),
            entry["currency"].alias("currency"),
        )

    # Safe to collect: there is at most one row per three-letter currency code.
    totals = dict(magnitude_counts.groupBy("currency").sum("uses").collect())
    most_common_currency = F.lit(max(sorted(totals), key=totals.get, default=None))
    best_currency = F.greatest(
        F.array_max(F.transform("habits", score_currency)), "usual"
    )["currency"]
    to_predict = lookup_join(
        orders.filter(F.col("is_test") | is_missing("currency")),
        _rank_customer_currencies(usage),
        ["customer_id"],
    )
    return lookup_join(
        to_predict,
        _score_currencies_by_magnitude(magnitude_counts, sum(totals.values())),
        ["size"],
    ).select(
        *columns,
        "is_test",
        F.coalesce(best_currency, most_common_currency).alias("predicted_currency")
    )


def predict_order_cancellation(
    spark: SparkSession, source: SourceLike, *, cutoff: str = "2024-07-01"
) -> DataFrame:
    """Predict the probability that each order from ``cutoff`` on is cancelled rather than completed.

    A logistic regression combines the order's value with its customer's historical cancellation rate.
    In training, that rate excludes the order itself (leave-one-out).
    """
    facts = read_facts(spark, source)
    order_customer_ids = read_order_customer_ids(spark, source)
    is_before_cutoff = to_calendar_date("order_date") < date_literal(cutoff)
    settled = facts.filter(
        is_before_cutoff & F.col("status").isin(COMPLETED, CANCELLED)
    )
    customer_stats = materialize(
        settled.groupBy("customer_id").agg(
            F.count("*").alias("settled"),
            F.count_if(has_status(CANCELLED)).alias("cancelled"),
        )
    )
    prior_rate = customer_stats.agg(
        (null_to_zero(F.sum("cancelled")) + 1) / (null_to_zero(F.sum("settled")) + 2)
    ).first()[0]

    def with_features(orders: DataFrame, is_training: Column) -> DataFrame:
        cancelled_count = null_to_zero(
            F.col("cancelled") - flag(is_training & has_status(CANCELLED))
        )
        settled_count = null_to_zero(F.col("settled") - flag(is_training))
        rate = (cancelled_count + _PRIOR_SETTLED_ORDERS * prior_rate) / (
            settled_count + _PRIOR_SETTLED_ORDERS
        )
        order_value = clamp_to_finite(F.greatest("usd_amount", F.lit(0.0)))
        return lookup_join(
            orders, customer_stats, ["customer_id"], sized_by=order_customer_ids
        ).withColumns({"habit": F.log(rate / (1 - rate)), "size": F.log1p(order_value)})

    probability = fit_chance(
        with_features(settled, F.lit(True)),
        has_status(CANCELLED),
        [F.col("habit"), F.col("size")],
    )
    to_predict = facts.filter(
        ~is_before_cutoff & F.col("status").isin(COMPLETED, CANCELLED, PENDING)
    )
    return with_features(to_predict, F.lit(False)).select(
        "order_id",
        "customer_id",
        "order_date",
        "usd_amount",
        "status",
        probability.alias("cancel_probability"),
    )


def forecast_daily_orders(
    spark: SparkSession,
    source: SourceLike,
    *,
    cutoff: str = "2024-07-01",
    horizon_days: int = 56
) -> DataFrame:
    """Forecast daily orders per currency from ``cutoff`` on, alongside a flat baseline and the actuals.

    The overall mean of the last four weeks is adjusted for last year's drift and day-of-week
    seasonality. It is allocated by each currency's share of the last quarter, which is less noisy
    than its daily counts. The lookback window is 392 days: 52 weeks plus the preceding four.
    """
    day_offset = F.col("day")
    order_count = F.col("count")
    daily_counts = materialize(
        read_facts(spark, source)
        .groupBy(
            "currency", calendar_days(date_literal(cutoff), "order_date").alias("day")
        )
        .count()
    ).filter(has_currency_code())
    history = (
        daily_counts.filter(day_offset.between(-YEAR_DAYS - _BASELINE_DAYS, -1))
        .groupBy("day")
        .sum("count")
    )
    factors = _forecast_daily_factors(dict(history.collect()), horizon_days)

    def sum_trailing_orders(days: int) -> Column:
        return null_to_zero(F.sum(F.when(day_offset >= -days, order_count)))

    return (
        daily_counts.filter(day_offset < 0)
        .groupBy("currency")
        .agg(
            sum_trailing_orders(_BASELINE_DAYS).alias("recent"),
            sum_trailing_orders(_CURRENCY_SHARE_DAYS).alias("quarter"),
        )
        .select("*", F.posexplode(F.lit(factors)).alias("day", "factor"))
        .join(daily_counts, ["currency", "day"], "left")
        .select(
            "currency",
            F.date_add(date_literal(cutoff), day_offset).alias("order_day"),
            null_to_zero(order_count).alias("actual_rows"),
            (F.col("recent") / _BASELINE_DAYS).alias("baseline_rows"),
            (F.col("quarter") * F.col("factor")).alias("forecast_rows"),
        )
    )


def _rank_customer_currencies(usage: DataFrame) -> DataFrame:
    """List each customer's currencies with order counts, most used first; at most one per three-letter code."""
    currency_counts = usage.groupBy("customer_id", "currency").agg(
        F.sum("uses").alias("uses")
    )
    ranked_currencies = F.sort_array(
        F.collect_list(F.struct("uses", "currency")), asc=False
    )
    return currency_counts.groupBy("customer_id").agg(ranked_currencies.alias("habits"))


def _score_currencies_by_magnitude(
    magnitude_counts: DataFrame, total_orders: int
) -> DataFrame:
    """Return each magnitude's likelihood per currency (``chances``) and its top currency and score (``usual``)."""
    return (
        magnitude_counts.withColumn(
            "chance", F.col("uses") / F.sum("uses").over(Window.partitionBy("currency"))
        )
        .withColumn("score", _PRIOR_CURRENCY_ORDERS * F.col("uses") / total_orders)
        .groupBy("size")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("currency", "chance"))).alias(
                "chances"
            ),
            F.max(F.struct("score", "currency")).alias("usual"),
        )
    )


def _forecast_daily_factors(
    daily_totals: dict[int, int], horizon_days: int
) -> list[float]:
    """Forecast total orders for each day of the horizon, relative to the last quarter's order count.

    ``daily_totals`` maps negative day offsets from the cutoff to total order counts.
    """

    def mean_orders(days: range) -> float:
        return sum(daily_totals.get(day, 0) for day in days) / len(days)

    quarter_total = mean_orders(range(-_CURRENCY_SHARE_DAYS, 0)) * _CURRENCY_SHARE_DAYS
    if not quarter_total:
        return [0.0] * horizon_days
    level = mean_orders(range(-_BASELINE_DAYS, 0))
    annual_mean = mean_orders(range(-YEAR_DAYS, 0))
    prior_year_level = mean_orders(range(-YEAR_DAYS - _BASELINE_DAYS, -YEAR_DAYS))
    factors = []
    for day_offset in range(horizon_days):
        end = min(day_offset - YEAR_DAYS + _BASELINE_DAYS // 2, 0)
        drift = (
            mean_orders(range(end - _BASELINE_DAYS, end)) - prior_year_level
            if prior_year_level
            else 0.0
        )
        weekday_factor = (
            mean_orders(range(day_offset % 7 - YEAR_DAYS, 0, 7)) / annual_mean
        )
        factors.append(max(level + drift, 0.0) * weekday_factor / quarter_total)
    return factors
