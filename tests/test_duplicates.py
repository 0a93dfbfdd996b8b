"""Tests for how the duplicate-order audits partition rows across tasks."""

import pytest

from orderloom.operators.skew import ROWS_PER_TASK
from orderloom.plans.audits.orders import (
    audit_double_charges,
    audit_duplicate_order_ids,
)
from tests.helpers import (
    assert_tables_equal,
    compute_expected,
    measured,
    create_session,
    make_valid_tables,
    write_source_tables,
)


@pytest.mark.parametrize(
    "audit",
    [audit_double_charges, audit_duplicate_order_ids],
    ids=lambda audit: audit.__name__,
)
def test_rows_per_task_stay_bounded_on_large_input(spark, tmp_path, audit):
    session = create_session(spark, {ROWS_PER_TASK: "500"})
    orders = make_valid_tables(10_000, 4000)["raw_orders"]
    source = write_source_tables(tmp_path, raw_orders=orders + orders[:100])
    with measured(session) as metrics:
        duplicates = audit(session, source).toArrow()
    assert metrics.most_rows_dealt < 1000 and duplicates.num_rows
    assert_tables_equal(duplicates, compute_expected(audit, source))
