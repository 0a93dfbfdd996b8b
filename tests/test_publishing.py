"""Tests for the column profile of the published tables."""

from orderloom import Warehouse
from orderloom.plans.changes.publishing import publish_tables
from tests.helpers import sort_rows, measured


def test_profile_shuffle_bytes_per_column_do_not_grow_with_table_width(spark, target):
    bytes_per_column = []
    for n_columns in (1, 12):
        warehouse = Warehouse(spark, target)
        warehouse.declare("fct_orders", spark.range(0).schema)
        columns = [f"nullif(id, 0) AS c{n}" for n in range(n_columns)]
        warehouse.replace(
            "dim_customers", spark.range(20_000, numPartitions=1).selectExpr(*columns)
        )
        warehouse.commit()
        with measured(spark) as metrics:
            profile_df = publish_tables(spark, target, namespace="profiled")
        expected_customer_profile = [
            ("dim_customers", f"c{n}", n + 1, 20_000, 1, 19_999)
            for n in range(n_columns)
        ]
        assert sort_rows(profile_df) == sort_rows(
            [("fct_orders", "id", 1, 0, 0, 0), *expected_customer_profile]
        )
        bytes_per_column.append(metrics.bytes_shuffled / n_columns)
    assert bytes_per_column[1] < 1.02 * bytes_per_column[0]
