"""Fit small models on large tables. Training data stays distributed; only coefficients reach the driver."""

from collections.abc import Callable, Sequence
from itertools import combinations

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from orderloom.operators.skew import spread, estimate_task_count
from orderloom.session import cached
from orderloom.sources.scratch import materialize

_MAX_ITERATIONS = 500
# Floating-point sums vary slightly with partitioning; rounding keeps refits reproducible.
_COEFFICIENT_PLACES = 6

_DIFFERENCE_STEP = 1e-3
_MAX_PASSES = 200


def fit_chance(
    examples: DataFrame, outcome: Column, features: Sequence[Column]
) -> Column:
    """Fit a ridge logistic regression and return an expression for the probability of ``outcome``.

    Falls back to the smoothed base rate if the training data is empty or has a single class.
    Raises ``RuntimeError`` if the fit does not converge.
    """
    df = _prepare_training_data(examples, outcome, features, 1, F.lit(0.0))
    stats = _summary(df)
    if not stats.varies:
        return F.lit((stats.events + 1) / (stats.guessed + 2))
    with cached(_with_feature_vectors(df, stats.examples)) as training_df:
        model = LogisticRegression(regParam=stats.ridge, maxIter=_MAX_ITERATIONS).fit(
            training_df
        )
        _require_convergence(model.summary.totalIterations)
    return 1 / (1 + F.exp(-_linear_predictor(model, features)))


def fit_poisson_regression(
    examples: DataFrame,
    count: Column,
    features: Sequence[Column],
    baseline: Column,
    weight: Column | int = 1,
) -> Column:
    """Fit a ridge Poisson regression offset by the log of a positive ``baseline``; return the expected ``count``.

    Falls back to scaling the baseline by one global factor if the training data is empty or all counts are equal.
    Raises ``RuntimeError`` if the fit does not converge.
    """
    df = _prepare_training_data(examples, count, features, weight, F.log(baseline))
    stats = _summary(df)
    if not stats.varies:
        return baseline * round(
            (stats.events + 1) / (stats.guessed + 1), _COEFFICIENT_PLACES
        )
    with cached(_with_feature_vectors(df, stats.examples)) as training_df:
        model = GeneralizedLinearRegression(
            family="poisson",
            regParam=stats.ridge,
            maxIter=_MAX_ITERATIONS,
            weightCol="weight",
            offsetCol="offset",
        ).fit(training_df)
        _require_convergence(model.summary.numIterations)
    return baseline * F.exp(_linear_predictor(model, features))


def _require_convergence(iterations: int) -> None:
    if iterations >= _MAX_ITERATIONS:
        raise RuntimeError(
            f"the regression did not converge within {_MAX_ITERATIONS} iterations"
        )


def _prepare_training_data(
    examples: DataFrame,
    label: Column,
    features: Sequence[Column],
    weight: Column | int,
    offset: Column,
) -> DataFrame:
    df = examples.select(
        label.cast("double").alias("label"),
        F.lit(weight).cast("double").alias("weight"),
        offset.alias("offset"),
        *[feature.alias(f"feature_{i}") for i, feature in enumerate(features)],
    )
    return materialize(df)


def _with_feature_vectors(df: DataFrame, row_count: int) -> DataFrame:
    """Assemble the ``features`` vector and bound partition size, since every pass reads each partition in full."""
    if estimate_task_count(df.sparkSession, row_count) > 1:
        # Row IDs separate duplicate examples, and are stable across task retries as the input is materialized.
        df = spread(df, row_count, F.monotonically_increasing_id())
    features = df.drop("label", "weight", "offset").columns
    return df.withColumn("features", array_to_vector(F.array(*features))).drop(
        *features
    )


def _summary(training_df: DataFrame) -> Row:
    """Return training set statistics and the ridge penalty.

    The penalty has the weight of one example, so it stabilizes small fits and is negligible in large ones.
    """
    return training_df.selectExpr(
        "count(*) AS examples",
        "min(label) < max(label) AS varies",
        "1 / greatest(count(*), 1) AS ridge",
        "coalesce(sum(weight * label), 0) AS events",
        "coalesce(sum(weight * exp(offset)), 0) AS guessed",
    ).first()


def _linear_predictor(model, features: Sequence[Column]) -> Column:
    """Return the model's linear predictor as a column expression, so scoring needs neither vectors nor a UDF."""
    terms = [
        round(float(c), _COEFFICIENT_PLACES) * x
        for c, x in zip(model.coefficients, features)
    ]
    return sum(terms, F.lit(round(model.intercept, _COEFFICIENT_PLACES)))


def maximize(
    objective: Callable[[np.ndarray], np.ndarray],
    initial_points: np.ndarray,
    bound: float,
    tolerance: float,
) -> np.ndarray:
    """Maximize a smooth function of a few variables, each in ``[-bound, bound]``, using Newton's method.

    ``objective`` evaluates a batch of points in a single pass over the data, so each call includes
    all the points needed for a finite-difference gradient and Hessian.
    """
    point = initial_points[np.argmax(objective(initial_points))]
    value, gradient, hessian = _estimate_derivatives(objective, point)
    trust_radius = 1.0
    for _ in range(_MAX_PASSES):
        # Treat all eigenvalues as negative so the step is an ascent direction even far from the maximum.
        eigenvalues, eigenvectors = np.linalg.eigh(hessian)
        slopes = eigenvectors.T @ gradient
        step = eigenvectors @ np.clip(
            slopes / np.maximum(np.abs(eigenvalues), 1e-12), -trust_radius, trust_radius
        )
        candidate = np.clip(point + step, -bound, bound)
        if gradient @ (candidate - point) < tolerance:
            return point
        estimates = _estimate_derivatives(objective, candidate)
        if estimates[0] > value:
            point, (value, gradient, hessian), trust_radius = (
                candidate,
                estimates,
                min(2 * trust_radius, 2.0),
            )
        else:
            trust_radius = min(trust_radius, np.abs(step).max()) / 4
    raise RuntimeError(f"the fit did not settle within {_MAX_PASSES} passes")


def _estimate_derivatives(
    objective: Callable[[np.ndarray], np.ndarray], point: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Return the value, gradient and Hessian at ``point``, using central differences."""
    n_dims, step = len(point), _DIFFERENCE_STEP
    pairs = list(combinations(range(n_dims), 2))
    basis = np.eye(n_dims)
    offsets = step * np.vstack([basis, *[basis[i] + basis[j] for i, j in pairs]])
    values = objective(np.vstack([point, point + offsets, point - offsets]))
    centre, (forward, backward) = values[0], np.split(values[1:], 2)
    curvatures = (forward + backward - 2 * centre) / step**2
    hessian = np.diag(curvatures[:n_dims])
    for (i, j), curvature in zip(pairs, curvatures[n_dims:]):
        hessian[i, j] = hessian[j, i] = (curvature - curvatures[i] - curvatures[j]) / 2
    return centre, (forward - backward)[:n_dims] / (2 * step), hessian
