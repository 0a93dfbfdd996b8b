"""Job sequences on one warehouse with late-arriving changes and exchange rates. All customer data is synthetic."""

import logging
from datetime import datetime

import pytest

from orderloom import Warehouse
from orderloom.plans.changes.corrections import backfill_fact_months, restate_fct_orders
from orderloom.plans.changes.erasure import erase_deleted_customers
from orderloom.plans.changes.incremental import apply_arrivals, run_incremental_loads
from orderloom.plans.changes.merges import (
    merge_fct_orders,
    refresh_lifetime_value,
    upsert_dim_customers,
)
from orderloom.plans.changes.release import release_quarantined_orders
from orderloom.plans.load.refresh import (
    etl_full_refresh,
    load_fct_orders,
    load_run_history,
)
from orderloom.plans.reports.lifetime_value import customer_lifetime_value
from orderloom.sources.schemas import MissingColumnsError
from tests.helpers import (
    assert_tables_equal,
    compute_expected,
    make_source_df,
    sort_rows,
    measured,
    make_messy_tables,
    collect_tuples,
    write_source_tables,
)

CUSTOMERS = [
    (1, "Ida Moss", None, None, "2023-01-01"),
    (2, "Ben Oak", None, None, "2023-01-01"),
]


def make_change(update_id, operation, change_day, row, received=None):
    return (
        update_id,
        operation,
        datetime(2025, 1, change_day),
        datetime(2025, 1, received or change_day),
        *row,
    )


def make_order(
    order_id,
    customer_id=1,
    order_date="2024-11-05",
    amount=10.0,
    currency="EUR",
    status="PENDING",
):
    return order_id, customer_id, order_date, amount, currency, status


def read_stored_rows(spark, target, table, *columns):
    return sort_rows(Warehouse(spark, target).read(table).select(*columns or "*"))


@pytest.mark.parametrize(
    "job, feed",
    [(upsert_dim_customers, "customer_updates"), (merge_fct_orders, "order_updates")],
)
def test_merging_out_of_order_batches_matches_single_merge(
    spark, tmp_path, target, job, feed
):
    tables = make_messy_tables(seed=7)
    for batch_index in range(3):
        merged_df = job(
            spark,
            write_source_tables(
                tmp_path / str(batch_index),
                **tables | {feed: tables[feed][batch_index::3]},
            ),
            target,
        )
    assert_tables_equal(
        merged_df,
        compute_expected(job, write_source_tables(tmp_path / "whole", **tables)),
    )


@pytest.mark.parametrize(
    "loaded, now",
    [([1.5], [1.5, 1.5]), ([1.5, 1.5], [1.5])],
    ids=["repeated", "no_longer"],
)
def test_restatement_derives_join_fan_out_from_load_time_rates(
    spark, tmp_path, target, loaded, now
):
    def write_source(name, eur_rates, gbp_rate, **extra_tables):
        rate_rows = [("EUR", rate, "2024-11-05") for rate in eur_rates] + [
            ("GBP", gbp_rate, "2024-11-05")
        ]
        orders = [make_order(1), make_order(1), make_order(2, currency="GBP")]
        return write_source_tables(
            tmp_path / name, raw_orders=orders, exchange_rates=rate_rows, **extra_tables
        )

    load_fct_orders(spark, write_source("then", loaded, 1.0), target)
    correction = (1, datetime(2025, 1, 1), "EUR", 2.0, "2024-11-05")
    restate_fct_orders(
        spark, write_source("now", now, 3.0, rate_corrections=[correction]), target
    )
    assert read_stored_rows(spark, target, "fct_orders", "order_id", "usd_amount") == [
        (1, 20.0),
        (1, 20.0),
        (2, 30.0),
    ]


def test_backfill_preserves_prior_refresh_merge_and_erasure(spark, tmp_path, target):
    source = write_source_tables(
        tmp_path / "shop",
        raw_customers=CUSTOMERS,
        raw_orders=[
            make_order(1),
            make_order(2, 2),
            make_order(3, 2),
            make_order(4, 1, "2024-01-05"),
            make_order(5, 2, None),
        ],
        order_updates=[
            make_change(1, "UPDATE", 2, make_order(2, 2, amount=30.0)),
            make_change(2, "DELETE", 2, make_order(3)),
        ],
        customer_updates=[make_change(1, "DELETE", 5, CUSTOMERS[0])],
        rate_corrections=[(1, datetime(2025, 1, 1), "EUR", 2.0, "2024-11-05")],
    )

    def list_other_partition_files():
        return [
            file
            for file in Warehouse(spark, target).files_holding("fct_orders")
            if "=2024-11/" not in file
        ]

    etl_full_refresh(spark, source, target)
    refresh_lifetime_value(spark, write_source_tables(tmp_path / "quiet"), target)
    merge_fct_orders(spark, source, target)
    erase_deleted_customers(spark, source, target)
    assert read_stored_rows(
        spark, target, "customer_lifetime_value", "full_name", "lifetime_value_usd"
    ) == [("Ben Oak", 40.0)]

    files_before = list_other_partition_files()
    backfill_fact_months(spark, source, target)
    assert len(files_before) == 2 and list_other_partition_files() == files_before
    facts = read_stored_rows(
        spark, target, "fct_orders", "order_id", "customer_id", "usd_amount"
    )
    assert facts == [(1, None, 20.0), (2, 2, 60.0), (4, None, 10.0), (5, 2, 10.0)]

    late_source = write_source_tables(
        tmp_path / "late",
        customer_updates=[make_change(2, "UPDATE", 2, CUSTOMERS[0])],
        order_updates=[make_change(3, "UPDATE", 2, make_order(1, status="COMPLETED"))],
    )
    assert collect_tuples(
        upsert_dim_customers(spark, late_source, target).select("customer_id")
    ) == [(2,)]
    merged_df = merge_fct_orders(spark, late_source, target).filter("order_id = 1")
    assert collect_tuples(merged_df.select("customer_id", "status")) == [
        (None, "COMPLETED")
    ]


def test_incremental_loads_count_stale_changes_without_applying_them(
    spark, tmp_path, target
):
    source = write_source_tables(
        tmp_path / "shop",
        raw_customers=CUSTOMERS,
        raw_orders=[make_order(1), make_order(2, 2)],
        exchange_rates=[("EUR", 1.5, "2024-11-05")] * 2,
        customer_updates=[
            make_change(2, "DELETE", 5, CUSTOMERS[1]),
            make_change(1, "UPDATE", 2, CUSTOMERS[1], received=12),
        ],
        order_updates=[
            make_change(2, "UPDATE", 5, make_order(1, amount=20.0)),
            *[make_change(1, "UPDATE", 2, make_order(1), 11)] * 2,
        ],
        rate_corrections=[(1, datetime(2025, 1, 21), "EUR", 2.0, "2024-11-05")],
    )
    expected_totals = [
        (1, 0, 1, 4, 90.0, 2, 60.0),
        (2, 2, 1, 4, 90.0, 2, 60.0),
        (3, 0, 1, 2, 60.0, 1, 40.0),
    ]
    assert sort_rows(run_incremental_loads(spark, source, target)) == expected_totals
    assert sort_rows(apply_arrivals(spark, source, target, run_no=2)) == expected_totals
    assert read_stored_rows(spark, target, "customer_lifetime_value") == [
        (1, "Ida Moss", 1, 40.0, "2023-01")
    ]


def test_incremental_loads_match_full_merges_and_restatement(spark, tmp_path):
    source = write_source_tables(tmp_path / "shop", **make_messy_tables(seed=8))
    run_incremental_loads(
        spark, source, tmp_path / "runs", period_starts=["2025-03-09"]
    )
    for job in (upsert_dim_customers, merge_fct_orders, restate_fct_orders):
        job(spark, source, tmp_path / "whole")
    incremental_warehouse, full_warehouse = (
        Warehouse(spark, tmp_path / name) for name in ("runs", "whole")
    )
    for table in ("dim_customers", "fct_orders"):
        assert_tables_equal(
            incremental_warehouse.read(table), full_warehouse.read(table)
        )
    assert_tables_equal(
        incremental_warehouse.read("customer_lifetime_value"),
        customer_lifetime_value(spark, full_warehouse.location),
    )


def test_run_with_rate_corrections_and_order_changes_writes_facts_once(
    spark, tmp_path, target
):
    source = write_source_tables(
        tmp_path / "shop",
        raw_orders=[
            make_order(n, currency="EUR" if n < 3 else "USD") for n in range(2000)
        ],
        order_updates=[
            make_change(1, "UPDATE", 2, make_order(1, amount=30.0)),
            make_change(2, "DELETE", 2, make_order(2)),
        ],
        rate_corrections=[(1, datetime(2025, 1, 2), "EUR", 2.0, "2024-11-05")],
    )
    load_fct_orders(spark, source, target)
    with measured(spark) as metrics:
        apply_arrivals(spark, source, target)
    assert metrics.rows_written < 2100
    facts = read_stored_rows(spark, target, "fct_orders", "order_id", "usd_amount")
    assert sorted(facts) == [(0, 20.0), (1, 60.0), *((n, 10.0) for n in range(3, 2000))]


def test_quarantine_release_moves_orders_to_facts_exactly_once(spark, tmp_path, target):
    source = write_source_tables(
        tmp_path / "shop",
        raw_customers=CUSTOMERS[:1],
        raw_orders=[
            make_order(1),
            make_order(2, 2),
            make_order(3, 1, "05.11.2024"),
            make_order(4, 2, "05.11.2024", currency=""),
        ],
        customer_updates=[make_change(1, "INSERT", 2, CUSTOMERS[1])],
    )
    for _ in range(2):
        released_df = release_quarantined_orders(spark, source, target)
        assert sort_rows(released_df.select("order_id", "old_reasons")) == [
            (2, "orphan"),
            (3, "bad_date"),
        ]
        facts = read_stored_rows(spark, target, "fct_orders", "order_id", "order_date")
        assert facts == [(order_id, datetime(2024, 11, 5)) for order_id in (1, 2, 3)]
        assert read_stored_rows(spark, target, "quarantined_orders") == [
            (*make_order(4, 2, "05.11.2024", currency=""), "no_currency")
        ]


def test_load_is_logged_and_recorded_in_run_history_on_success_and_failure(
    spark, target, caplog
):
    orders_df = make_source_df(
        spark, "raw_orders", [make_order(1), make_order(2, amount=-1.0)]
    )
    source = {
        "raw_orders": orders_df,
        "exchange_rates": make_source_df(spark, "exchange_rates", []),
    }
    caplog.set_level(logging.INFO, "orderloom")
    load_fct_orders(spark, source, target)
    with pytest.raises(MissingColumnsError):
        load_fct_orders(
            spark, source | {"raw_orders": orders_df.drop("status")}, target
        )
    assert (
        f"Loaded 1 rows into fct_orders in {target}" in caplog.text
        and f"into {target} failed" in caplog.text
    )
    assert collect_tuples(load_run_history(spark, target)) == [
        (1, "fct_orders", "succeeded", 2, 1, 1, 1, 1, None),
        (
            2,
            "fct_orders",
            "failed",
            None,
            None,
            None,
            None,
            1,
            "raw_orders lacks the column(s) status",
        ),
    ]
