"""Customer churn models for non-contractual settings, where dropout is not directly observed."""

from datetime import date, timedelta
from itertools import product

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderloom.functions.dates import calendar_days, date_literal, month_number
from orderloom.functions.money import to_dollars_or_zero, exact_sum, sum_totals
from orderloom.operators.fitting import maximize
from orderloom.plans.inputs import read_order_days, read_purchases
from orderloom.session import cached
from orderloom.sources.frames import create_literal_df
from orderloom.sources.scratch import materialize
from orderloom.sources.tables import SourceLike

_PARAMETER_COLUMNS = ("model_r", "model_alpha", "model_a", "model_b")
_STARTING_GRID = ((0.3, 1.0, 3.0), (10.0, 40.0, 160.0), (0.5, 2.0), (2.0, 8.0, 32.0))
_LOG_PARAMETER_BOUND = 15.0
_LIKELIHOOD_TOLERANCE = 1e-6

# The log odds that a repeat buyer dropped out right after their last order.
_DROPOUT_LOG_ODDS_SQL = """
    ln(model_a / (model_b + (repeat_days - 1)))
    + (model_r + repeat_days) * log1p((age_days - span_days) / (model_alpha + span_days))
"""
# The part of a buyer's log-likelihood that depends on order timing, not just frequency.
_TIMING_LOG_LIKELIHOOD_SQL = """
    - model_r * log1p(age_days / model_alpha) - repeat_days * ln(model_alpha + age_days)
    + coalesce(greatest(gone, 0) + log1p(exp(-abs(gone))), 0)
"""

_MAX_INACTIVE_MONTHS = 12


def fit_repeat_buying_model(
    spark: SparkSession, source: SourceLike, *, as_of: str = "2025-01-01"
) -> DataFrame:
    """Fit the BG/NBD model to all buyers and return each buyer's probability of still being active.

    The model (Fader, Hardie and Lee, 2005) assumes gamma-distributed order rates and a
    beta-distributed dropout probability after each order. Its four parameters use days as the time unit.
    """
    first_order_day = F.min("order_day")
    buyers = materialize(
        read_order_days(spark, source, before=as_of)
        .distinct()
        .groupBy("customer_id")
        .agg(
            (F.count("*") - 1).alias("repeat_days"),
            calendar_days(first_order_day, F.max("order_day")).alias("span_days"),
            calendar_days(first_order_day, date_literal(as_of)).alias("age_days"),
        )
    )
    fitted_params = {
        name: F.lit(float(value))
        for name, value in zip(_PARAMETER_COLUMNS, _fit_parameters(buyers))
    }
    scored = _with_dropout_log_odds(buyers.withColumns(fitted_params))
    return scored.withColumn(
        "alive_probability", F.expr("coalesce(1 / (1 + exp(gone)), 1)")
    ).drop("gone")


def projected_value_by_recency(
    spark: SparkSession,
    source: SourceLike,
    *,
    as_of: str = "2025-01-01",
    discount: float = 0.99,
) -> DataFrame:
    """Project a buyer's discounted future revenue from the months since their last order.

    Uses a Markov chain whose states are months of inactivity (0 to 12 or more), with empirical
    reorder probabilities. Each active month is valued at the mean revenue per active customer-month.
    """
    if not 0 <= discount < 1:
        raise ValueError("the monthly discount factor must be at least 0 and below 1")
    last_day = date.fromisoformat(as_of) - timedelta(days=1)
    next_month = F.lead("month").over(
        Window.partitionBy("customer_id").orderBy("month")
    )
    # Each active month starts an interval that ends at the next active month or the last observed month.
    interval_stats = (
        read_purchases(spark, source, before=as_of)
        .groupBy("customer_id", month_number("order_day").alias("month"))
        .agg(exact_sum().alias("usd"))
        .withColumn("next", next_month)
        .withColumn(
            "months",
            F.coalesce("next", month_number(date_literal(str(last_day))))
            - F.col("month"),
        )
        .groupBy(F.least("months", F.lit(_MAX_INACTIVE_MONTHS + 1)).alias("states"))
        .agg(
            F.count("*").alias("spells"),
            F.count("next").alias("reorders"),
            F.sum("months").alias("months"),
            to_dollars_or_zero(sum_totals("usd")).alias("usd"),
        )
        .collect()
    )

    num_states = _MAX_INACTIVE_MONTHS + 1
    observed = np.zeros(num_states, np.int64)
    reordered = np.zeros(num_states, np.int64)
    for row in (row for row in interval_stats if row.states):
        observed[: row.states] += row.spells
        observed[-1] += row.months - row.states * row.spells
        reordered[row.states - 1] += row.reorders
    mean_revenue = sum(sorted(row.usd for row in interval_stats)) / max(
        sum(row.spells for row in interval_stats), 1
    )

    reorder_prob = reordered / np.maximum(observed, 1)
    transitions = np.zeros((num_states, num_states))
    transitions[:, 0] = reorder_prob
    transitions[
        np.arange(num_states), np.minimum(np.arange(num_states) + 1, num_states - 1)
    ] = (1 - reorder_prob)
    state_values = np.linalg.solve(
        np.eye(num_states) - discount * transitions,
        discount * reorder_prob * mean_revenue,
    )
    rows = zip(
        range(num_states), observed.tolist(), reordered.tolist(), state_values.tolist()
    )
    return create_literal_df(
        spark,
        rows,
        "months_idle int, observed bigint, reordered bigint, future_usd double",
    )


def _with_dropout_log_odds(buyers: DataFrame) -> DataFrame:
    return buyers.withColumn(
        "gone", F.expr(f"if(repeat_days > 0, {_DROPOUT_LOG_ODDS_SQL}, NULL)")
    )


def _fit_parameters(buyers: DataFrame) -> np.ndarray:
    """Maximize the mean log-likelihood over all buyers, with one Spark aggregation per Newton step."""
    with cached(
        buyers.groupBy("repeat_days", "span_days", "age_days").count()
    ) as histories:
        # Safe to collect: repeat_days is bounded by the number of days in the date range.
        frequencies = histories.groupBy("repeat_days").sum("count").collect()
        if not frequencies:
            return np.ones(len(_PARAMETER_COLUMNS))
        buyer_counts = np.bincount(
            [row[0] for row in frequencies], [row[1] for row in frequencies]
        )
        num_buyers = buyer_counts.sum()
        tail_counts = num_buyers - buyer_counts.cumsum()
        repeats = np.arange(len(buyer_counts))

        def mean_log_likelihood(log_param_sets: np.ndarray) -> np.ndarray:
            param_sets = np.exp(log_param_sets)
            # Expand the likelihood's gamma and beta functions into one factor per repeat purchase.
            factors = [
                (r + repeats) * (b + repeats) / (a + b + repeats)
                for r, _, a, b in param_sets
            ]
            return (
                np.log(factors) @ tail_counts
                + _compute_timing_log_likelihoods(histories, param_sets)
            ) / num_buyers

        initial_log_params = np.log(list(product(*_STARTING_GRID)))
        best_log_params = maximize(
            mean_log_likelihood,
            initial_log_params,
            _LOG_PARAMETER_BOUND,
            _LIKELIHOOD_TOLERANCE,
        )
    # The last digits depend on summation order; round to keep the fit reproducible.
    return np.exp(best_log_params.round(4))


def _compute_timing_log_likelihoods(
    histories: DataFrame, param_sets: np.ndarray
) -> list[float]:
    """Sum the timing term of the log-likelihood over all buyers for each parameter set."""
    candidates_sql = ", ".join(
        f"struct({index}, {r}D, {alpha}D, {a}D, {b}D)"
        for index, (r, alpha, a, b) in enumerate(param_sets.tolist())
    )
    exploded = histories.selectExpr(
        "*",
        f"inline(array({candidates_sql})) AS (point, {', '.join(_PARAMETER_COLUMNS)})",
    )
    totals = (
        _with_dropout_log_odds(exploded)
        .groupBy("point")
        .agg(F.expr(f"sum(count * ({_TIMING_LOG_LIKELIHOOD_SQL}))"))
    )
    return [total for _, total in sorted(totals.collect())]
