"""Tests for the predictive jobs: holdout accuracy, data leakage, and messy or sparse input."""

import math
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from orderloom.functions.orders import has_currency_code, raw_order_day
from orderloom.operators import fitting
from orderloom.operators.fitting import maximize
from orderloom.plans.models.dropout import (
    fit_repeat_buying_model,
    projected_value_by_recency,
)
from orderloom.plans.models.orders import (
    forecast_daily_orders,
    infer_missing_currency,
    predict_order_cancellation,
)
from orderloom.plans.models.purchases import (
    predict_customer_value,
    predict_repeat_purchase,
)
from orderloom.plans.models.segments import segment_customers
from orderloom.sources.tables import read_table
from tests.helpers import (
    assert_tables_equal,
    compute_expected,
    make_source_df,
    make_messy_tables,
    write_source_tables,
)

# For each job: the reference query for the columns computable in SQL, and the valid prediction range.
MODEL_OUTPUT_SPECS = {
    predict_repeat_purchase: ("repeat_purchase_outcomes", (0, 1)),
    predict_customer_value: ("past_and_actual_value", (0, 1e300)),
    predict_order_cancellation: ("orders_to_score", (0, 1)),
    fit_repeat_buying_model: ("buying_histories", (0, 1)),
    segment_customers: ("buyer_measures", (1, 5)),
    infer_missing_currency: ("orders_to_label", ("AAA", "ZZZ")),
    forecast_daily_orders: ("actual_and_baseline_orders", (0, 1e300)),
}


@pytest.fixture(scope="module")
def shops(shop, test_data, tmp_path_factory):
    low_variance_tables = {
        "raw_customers": [
            (customer_id, None, None, None, None) for customer_id in range(3)
        ],
        "raw_orders": [
            (n, n, "2023-01-05", 5.0 + (n == 2), "EUR", "COMPLETED") for n in range(3)
        ],
    }
    datasets = {"messy": make_messy_tables(), "alike": low_variance_tables, "empty": {}}
    sources = {
        name: write_source_tables(tmp_path_factory.mktemp(name), **tables)
        for name, tables in datasets.items()
    }
    return {"sample": shop, "large": str(test_data / "sf0.1"), **sources}


@pytest.fixture(scope="module")
def result(spark, shops):
    """Return a job runner that caches results by job and dataset for reuse across tests."""
    cache = {}

    def run_job(job, name="sample"):
        if (job, name) not in cache:
            cache[job, name] = job(spark, shops[name]).toArrow()
        return cache[job, name]

    return run_job


def compute_roc_auc(labels, scores):
    n_positives = labels.sum()
    return (scores.rank()[labels].sum() - n_positives * (n_positives + 1) / 2) / (
        n_positives * (len(labels) - n_positives)
    )


@pytest.mark.parametrize("name", ["sample", "messy", "alike", "empty"])
@pytest.mark.parametrize("job", MODEL_OUTPUT_SPECS, ids=lambda job: job.__name__)
def test_returns_expected_rows_with_predictions_in_range(result, shops, job, name):
    query_name, (lower_bound, upper_bound) = MODEL_OUTPUT_SPECS[job]
    actual = result(job, name)
    expected = compute_expected(job, shops[name], query_name)
    assert_tables_equal(actual.select(expected.column_names), expected)
    assert all(
        lower_bound <= value <= upper_bound for value in actual.columns[-1].to_pylist()
    )


@pytest.mark.parametrize(
    "job, altered, revealing",
    [
        (predict_repeat_purchase, ("total_amount", -1.0), "bought_again"),
        (predict_customer_value, ("total_amount", 999.0), "actual_usd"),
        (forecast_daily_orders, ("total_amount", -1.0), "actual_rows"),
        (infer_missing_currency, ("currency", "XXX"), "currency"),
        (predict_order_cancellation, ("status", "CANCELLED"), "status"),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_post_cutoff_data_does_not_leak_into_predictions(
    spark, shop, result, job, altered, revealing
):
    column, value = altered
    should_alter = (
        (raw_order_day() >= date(2024, 7, 1))
        & has_currency_code()
        & (F.col("status") == "COMPLETED")
    )
    orders_df = read_table(spark, shop, "raw_orders").withColumn(
        column, F.when(should_alter, value).otherwise(F.col(column))
    )
    source = {
        "raw_orders": orders_df.repartition(3),
        "exchange_rates": read_table(spark, shop, "exchange_rates"),
    }
    assert_tables_equal(
        job(spark, source).drop(revealing), result(job).drop_columns(revealing)
    )


def test_repeat_purchase_model_meets_auc_and_brier_score_thresholds(result):
    pdf = result(predict_repeat_purchase).to_pandas()
    assert compute_roc_auc(pdf.bought_again, pdf.probability) >= 0.85
    assert (
        (pdf.probability - pdf.bought_again) ** 2
    ).mean() <= 0.65 * pdf.bought_again.var(ddof=0)


@pytest.mark.parametrize("name", ["sample", "large"])
def test_predicted_value_tracks_actual_value_in_rank_and_total(result, name):
    pdf = result(predict_customer_value, name).to_pandas()
    assert pdf.predicted_usd.rank().corr(pdf.actual_usd.rank()) >= 0.6
    assert 0.5 <= pdf.predicted_usd.sum() / pdf.actual_usd.sum() <= 2


@pytest.mark.parametrize("name", ["sample", "large"])
def test_cancellation_model_meets_auc_and_calibration_thresholds(result, name):
    pdf = (
        result(predict_order_cancellation, name)
        .to_pandas()
        .query("status != 'PENDING'")
    )
    is_cancelled = pdf.status == "CANCELLED"
    assert compute_roc_auc(is_cancelled, pdf.cancel_probability) >= 0.65
    assert abs(pdf.cancel_probability.mean() - is_cancelled.mean()) <= 0.03


def make_periodic_orders(interval_days, customer_id, max_days_ago, min_days_ago=1):
    order_dates = [
        date(2024, 7, 1) - timedelta(days_ago)
        for days_ago in range(min_days_ago, max_days_ago + 1, interval_days)
    ]
    return [
        (None, customer_id, str(order_date), 100.0, "USD", "COMPLETED")
        for order_date in order_dates
    ]


def test_same_purchase_pattern_predicts_similar_value_regardless_of_history_length(
    spark, shop
):
    periodic_orders = (
        make_periodic_orders(30, -1, 4 * 365)
        + make_periodic_orders(30, -2, 10 * 365)
        + make_periodic_orders(30, -3, 4 * 365)
    )
    periodic_orders.append((None, -3, "1970-01-01", 100.0, "USD", "COMPLETED"))
    orders_df = read_table(spark, shop, "raw_orders").union(
        make_source_df(spark, "raw_orders", periodic_orders)
    )
    source = {
        "raw_orders": orders_df,
        "exchange_rates": read_table(spark, shop, "exchange_rates"),
    }
    predictions = [
        row.predicted_usd
        for row in predict_customer_value(spark, source)
        .where("customer_id < 0")
        .collect()
    ]
    assert (
        len(predictions) == 3
        and max(predictions) < 1.05 * min(predictions)
        and 350 < min(predictions) < 700
    )


def test_fits_model_on_small_dataset(spark, tmp_path):
    orders = [
        order
        for customer_id in range(3)
        for order in make_periodic_orders(20 + customer_id, customer_id, 900)
    ]
    orders += [
        order
        for customer_id in range(3, 6)
        for order in make_periodic_orders(20 + customer_id, customer_id, 1800, 1643)
    ]
    rows = predict_repeat_purchase(
        spark, write_source_tables(tmp_path, raw_orders=orders)
    ).collect()
    assert len(rows) == 6 and all(
        abs(row.probability - (row.recency_days == 1)) < 0.25 for row in rows
    )


def test_raises_when_fit_does_not_converge(spark, shop, monkeypatch):
    monkeypatch.setattr(fitting, "_MAX_ITERATIONS", 2)
    with pytest.raises(RuntimeError, match="did not converge"):
        predict_customer_value(spark, shop)


def test_training_distinguishes_similar_amounts(spark, tmp_path):
    outcomes = [(100.0, "USD", "COMPLETED"), (101.0, "USD", "CANCELLED")]
    orders = [
        (n, n, "2024-01-01" if n > 1 else "2024-08-01", *outcomes[n % 2])
        for n in range(60)
    ]
    rows = sorted(
        predict_order_cancellation(
            spark, write_source_tables(tmp_path, raw_orders=orders)
        ).collect()
    )
    assert rows[0].cancel_probability < 0.2 and rows[1].cancel_probability > 0.8


def test_can_infer_customers_third_most_frequent_currency(spark, tmp_path):
    history = (
        [(1, 20.0, "USD")] * 30
        + [(1, 20.0, "EUR")] * 20
        + [(1, 9000.0, "JPY")] * 10
        + [(2, 9000.0, "KRW")] * 50
    )
    orders = [
        (None, customer_id, "2024-01-01", amount, currency, None)
        for customer_id, amount, currency in [*history, (1, 9000.0, None)]
    ]
    assert (
        infer_missing_currency(spark, write_source_tables(tmp_path, raw_orders=orders))
        .first()
        .predicted_currency
        == "JPY"
    )


def test_currency_inference_meets_holdout_accuracy_threshold(result):
    pdf = result(infer_missing_currency).to_pandas().query("is_test")
    assert (pdf.predicted_currency == pdf.currency).mean() >= 0.7


def test_forecast_outperforms_flat_baseline(result):
    pdf = result(forecast_daily_orders, "large").to_pandas()
    mae = (
        pdf[["forecast_rows", "baseline_rows"]]
        .sub(pdf.actual_rows, axis=0)
        .abs()
        .mean()
    )
    assert mae.forecast_rows <= 0.85 * mae.baseline_rows


def test_segments_are_compact_converged_and_ordered_by_monetary_value(result):
    pdf = result(segment_customers).to_pandas()
    log_features = np.log1p(
        pdf[["recency_days", "frequency", "monetary_usd"]].clip(lower=0)
    )
    scaled_features = (log_features - log_features.mean()) / log_features.std(ddof=0)
    centroids = scaled_features.groupby(pdf.segment).mean()
    sq_distances = (
        (scaled_features.to_numpy()[:, None] - centroids.to_numpy()) ** 2
    ).sum(axis=2)
    assigned_sq_distances = sq_distances[np.arange(len(pdf)), pdf.segment - 1]
    assert (
        list(centroids.index) == [1, 2, 3, 4, 5]
        and centroids.monetary_usd.is_monotonic_increasing
    )
    assert (assigned_sq_distances == sq_distances.min(axis=1)).mean() >= 0.98
    assert assigned_sq_distances.sum() <= 0.3 * (scaled_features**2).to_numpy().sum()


def reference_log_likelihood(pdf, r, alpha, a, b):
    x, t, age = (
        pdf[column].to_numpy(float)
        for column in ("repeat_days", "span_days", "age_days")
    )
    lgamma = np.vectorize(math.lgamma)
    common_term = lgamma(r + x) - lgamma(r) + r * np.log(alpha)
    common_term += lgamma(a + b) + lgamma(b + x) - lgamma(b) - lgamma(a + b + x)
    dropout_term = np.where(
        x > 0,
        np.log(a / (b + np.maximum(x - 1, 0))) - (r + x) * np.log(alpha + t),
        -np.inf,
    )
    return np.mean(
        common_term + np.logaddexp(-(r + x) * np.log(alpha + age), dropout_term)
    )


@pytest.mark.parametrize("name", ["sample", "messy", "alike"])
def test_random_search_does_not_improve_repeat_buying_fit(result, name):
    pdf = result(fit_repeat_buying_model, name).to_pandas()
    [best_params] = (
        pdf[["model_r", "model_alpha", "model_a", "model_b"]]
        .drop_duplicates()
        .to_numpy()
    )
    r, alpha, a, b = best_params
    fitted_loglik = best_loglik = reference_log_likelihood(pdf, *best_params)
    rng = np.random.default_rng(1)
    for _ in range(600):
        trial_params = np.clip(
            best_params * np.exp(rng.normal(0, rng.choice([0.02, 0.2, 2]), 4)),
            1e-8,
            1e8,
        )
        if (trial_loglik := reference_log_likelihood(pdf, *trial_params)) > best_loglik:
            best_params = trial_params
            best_loglik = trial_loglik
    assert best_loglik - fitted_loglik <= 0.001

    x = pdf.repeat_days
    log_odds = np.log(a / (b + (x - 1).clip(lower=0)))
    log_odds += (r + x) * np.log((alpha + pdf.age_days) / (alpha + pdf.span_days))
    assert np.allclose(
        pdf.alive_probability,
        np.where(x > 0, np.exp(-np.logaddexp(0, log_odds)), 1),
        atol=1e-9,
    )


def test_repeat_buying_fit_is_invariant_to_duplicates_and_row_order(
    spark, shop, result
):
    orders_df = read_table(spark, shop, "raw_orders")
    refitted_df = fit_repeat_buying_model(
        spark, {"raw_orders": orders_df.union(orders_df).repartition(3)}
    )
    assert_tables_equal(refitted_df, result(fit_repeat_buying_model))


def test_newton_method_converges_on_rosenbrock_function():
    def negative_rosenbrock(points):
        return -((1 - points[:, 0]) ** 2) - 10 * (points[:, 1] - points[:, 0] ** 2) ** 2

    assert maximize(
        negative_rosenbrock, np.array([[-1.5, 2.0]]), bound=5, tolerance=1e-9
    ) == pytest.approx([1, 1], abs=1e-3)


def test_rejects_non_convergent_discount_factor(spark, shop):
    with pytest.raises(ValueError, match="discount"):
        projected_value_by_recency(spark, shop, discount=1.0)
