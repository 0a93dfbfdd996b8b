"""Tests for fact table shuffle volume when releasing orders from quarantine."""

from orderloom import Warehouse
from orderloom.operators.joins import MAX_BROADCAST_BYTES
from orderloom.plans.changes.release import release_quarantined_orders
from tests.helpers import (
    sort_rows,
    measured,
    create_session,
    make_valid_tables,
    write_source_tables,
)


def test_releasing_few_orders_from_large_quarantine_does_not_reshuffle_facts(
    spark, tmp_path, target
):
    session = create_session(
        spark,
        {MAX_BROADCAST_BYTES: "3000", "spark.sql.autoBroadcastJoinThreshold": "-1"},
    )
    tables = make_valid_tables(40_000, 10)
    tables["raw_orders"] = [
        (
            order_id,
            customer_id,
            order_date if order_id % 200 else "05.11.2024",
            -1.0 - order_id if order_id % 4 == 1 else amount,
            *rest,
        )
        for order_id, customer_id, order_date, amount, *rest in tables["raw_orders"]
    ]
    with measured(session) as metrics:
        released_df = release_quarantined_orders(
            session, write_source_tables(tmp_path / "shop", **tables), target
        )
    # Both validation passes shuffle all ids to count them, and accepted orders are repartitioned by month.
    assert metrics.rows_shuffled < 2 * 40_000 + 30_000 + 2000
    assert sort_rows(released_df.select("order_id")) == sort_rows(
        [(order_id,) for order_id in range(0, 40_000, 200)]
    )
    assert Warehouse(session, target).read("fct_orders").count() == 30_000
