"""Tests for how the revenue cube distributes rows across tasks."""

from orderloom.operators.skew import ROWS_PER_TASK
from orderloom.plans.reports.revenue import revenue_cube
from tests.helpers import (
    assert_tables_equal,
    compute_expected,
    measured,
    create_session,
    make_valid_tables,
    write_source_tables,
)


def test_rows_per_task_are_bounded_with_sparse_customer_ids_and_hot_key(
    spark, tmp_path
):
    session = create_session(spark, {ROWS_PER_TASK: "500"})
    orders = make_valid_tables(10_000, 5000)["raw_orders"]
    skewed_orders = [
        (order_id, 1000 * customer_id if order_id % 3 else -7, *rest)
        for order_id, customer_id, *rest in orders
    ]
    source = write_source_tables(tmp_path, files_per_table=16, raw_orders=skewed_orders)
    session.conf.set("spark.sql.files.minPartitionNum", "16")
    with measured(session) as metrics:
        cube = revenue_cube(session, source).toArrow()
    assert metrics.most_rows_dealt < 2000
    assert_tables_equal(cube, compute_expected(revenue_cube, source))
