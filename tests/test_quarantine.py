"""Tests for the shuffle volume of the order quarantine job."""

from orderloom.operators.joins import MAX_BROADCAST_BYTES
from orderloom.plans.audits.quarantine import quarantine_orders
from tests.helpers import (
    assert_tables_equal,
    compute_expected,
    measured,
    create_session,
    make_valid_tables,
    write_source_tables,
)


def test_shuffles_only_ids_when_few_records_are_invalid(spark, tmp_path):
    session = create_session(
        spark,
        {MAX_BROADCAST_BYTES: "5000", "spark.sql.autoBroadcastJoinThreshold": "-1"},
    )
    tables = make_valid_tables(40_000, 4000)
    invalid_orders = [
        (1, 1, "2024-11-01"),
        (-1, -1, None),
        (-2, None, "2024-11-01"),
        (None, 2, "2022-12-31"),
    ]
    tables["raw_orders"] += [
        (*order, 10.0, "EUR", "PENDING") for order in invalid_orders
    ]
    source = write_source_tables(tmp_path, **tables)
    with measured(session) as metrics:
        quarantined_df = quarantine_orders(session, source)
    assert metrics.rows_shuffled < 50_000
    assert_tables_equal(quarantined_df, compute_expected(quarantine_orders, source))
