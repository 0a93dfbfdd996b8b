"""Tests for how regression fitting partitions training data across tasks."""

import pytest
from pyspark.sql import functions as F

from orderloom.operators.fitting import fit_chance, fit_poisson_regression
from orderloom.operators.skew import ROWS_PER_TASK
from tests.helpers import measured, create_session


@pytest.mark.parametrize(
    "fit",
    [fit_chance, lambda *args: fit_poisson_regression(*args, F.lit(1.0))],
    ids=["chance", "count"],
)
def test_large_partition_of_duplicate_rows_is_split_without_changing_model(spark, fit):
    def fit_and_measure(session):
        training_df = session.range(40_000, numPartitions=1).selectExpr(
            "double(id % 5) AS x", "id % 7 <= id % 5 AS y"
        )
        with measured(session) as metrics:
            model = fit(training_df, F.col("y"), [F.col("x")])
        return [
            value for (value,) in training_df.select(model).head(5)
        ], metrics.most_bytes_read

    (baseline_predictions, baseline_bytes), (split_predictions, split_bytes) = (
        fit_and_measure(spark),
        fit_and_measure(create_session(spark, {ROWS_PER_TASK: "5000"})),
    )
    assert (
        split_bytes < baseline_bytes / 4 and split_predictions == baseline_predictions
    )
