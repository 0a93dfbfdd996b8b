"""End-to-end tests from CSV input to the report, on synthetic data small enough to verify by hand."""

import logging

import pytest

from orderloom import Source, Warehouse
from orderloom.plans.audits import orders
from orderloom.plans.audits.suite import audit_suite
from orderloom.plans.load.refresh import etl_full_refresh
from orderloom.plans.reports.lifetime_value import customer_lifetime_value
from tests.helpers import sort_rows, collect_tuples

CUSTOMERS_CSV = """\
customer_id,full_name,email,phone,signup_date
1,Customer 1,c1.old@example.com,555-010-0001,2023-01-10
1,Customer 1,c1@example.com,+1 (555) 010-1001,2023-06-01
2,Customer 2,,555-010-0002,2023-02-10
2,Customer 2,c2@example.com,555.010.1002,2023-09-05
3,Customer 3,c3@example.com,5550100003,2023-03-07
4,Customer 4,c4@example.com,,2023-04-02
5,Customer 5,c5@example.com,555 010 0005,2023-04-21
6,Customer 6,c6@example.com,(555) 010-0006,2023-05-10
7,Customer 7,c7@example.com,555-010-0007,2023-06-18
8,Customer 8,,555-010-0008,2023-07-09
9,Customer 9,c9@example.com,555-010-SHOP,2023-08-14
10,Customer 10,c10@example.com,,2023-09-23
"""
ORDERS_CSV = """\
order_id,customer_id,order_date,total_amount,currency,status
101,1,2023-05-01,186.00,USD,COMPLETED
102,2,2023-05-01,150.00,EUR,COMPLETED
103,3,2023-05-02,-50.00,USD,SYSTEM_ERROR
104,1,2023-05-03,500.00,GBP,COMPLETED
105,4,2023-05-03,10000.00,JPY,COMPLETED
106,99,2023-05-04,40.00,USD,COMPLETED
107,5,2023-05-05,119.99,,COMPLETED
108,6,2023-05-06,400.00,EUR,COMPLETED
109,7,2023-05-07,25.99,USD,CANCELLED
110,8,2023-05-08,89.00,GBP,COMPLETED
111,1,2023-05-09,880.00,USD,COMPLETED
112,2,2023-05-10,110.00,USD,PENDING
113,4,2023-05-11,-100.00,USD,SYSTEM_ERROR
114,9,2023-05-12,0.00,USD,COMPLETED
115,3,2023-05-13,25000.00,JPY,COMPLETED
116,4,2023-05-14,317.50,,COMPLETED
117,5,,100.00,USD,COMPLETED
118,99,2023-05-16,60.00,EUR,PENDING
119,6,2023-05-17,125.00,USD,COMPLETED
120,7,2023-05-18,30.00,USD,COMPLETED
"""
RATES_CSV = """\
currency,rate_to_usd,date
EUR,1.10,2023-05-01
EUR,1.11,2023-05-02
EUR,1.12,2023-05-03
EUR,1.09,2023-05-04
EUR,1.08,2023-05-05
GBP,1.25,2023-05-01
GBP,1.26,2023-05-02
GBP,1.24,2023-05-03
GBP,1.27,2023-05-04
GBP,1.23,2023-05-05
JPY,0.0070,2023-05-01
JPY,0.0071,2023-05-02
JPY,0.0072,2023-05-03
JPY,0.0073,2023-05-04
JPY,0.0074,2023-05-05
"""


@pytest.fixture
def source(tmp_path):
    for table, csv_text in {
        "raw_customers": CUSTOMERS_CSV,
        "raw_orders": ORDERS_CSV,
        "exchange_rates": RATES_CSV,
    }.items():
        (tmp_path / f"{table}.csv").write_text(csv_text)
    return Source(str(tmp_path), "csv")


def test_full_refresh_logs_metrics_and_is_idempotent(spark, source, target, caplog):
    with caplog.at_level(logging.INFO, "orderloom"):
        run_metrics = [
            collect_tuples(etl_full_refresh(spark, source, target)) for _ in range(2)
        ]
    assert run_metrics == [[(12, 20, 15, 2, 1, 3, 17, 14, 10, 17)]] * 2
    assert all(
        message in caplog.text
        for message in ("started", "rates_defaulted: 14", "succeeded")
    )
    warehouse = Warehouse(spark, target)
    assert [warehouse.read(table).count() for table in warehouse.tables()] == [
        10,
        17,
        15,
    ]


def test_report_requires_only_warehouse_tables(spark, source, target):
    etl_full_refresh(spark, source, target)
    assert collect_tuples(customer_lifetime_value(spark, target)) == [
        (3, "Customer 3", 1, 25000.0, "2023-03"),
        (1, "Customer 1", 3, 1686.0, "2023-06"),
        (6, "Customer 6", 2, 525.0, "2023-05"),
        (4, "Customer 4", 2, 389.5, "2023-04"),
        (2, "Customer 2", 2, 275.0, "2023-09"),
        (5, "Customer 5", 2, 219.99, "2023-04"),
        (8, "Customer 8", 1, 89.0, "2023-07"),
        (7, "Customer 7", 2, 55.99, "2023-06"),
        (9, "Customer 9", 0, None, "2023-08"),
        (10, "Customer 10", 0, None, "2023-09"),
    ]


def test_audits_persist_findings_and_overwrite_previous_run(spark, source, target):
    for _ in range(2):
        row_counts = dict(collect_tuples(audit_suite(spark, source, target)))
    warehouse = Warehouse(spark, target)
    assert {
        table: warehouse.read(table).count() for table in warehouse.tables()
    } == row_counts
    assert row_counts["audit_orders_before_signup"] == 10
    assert sort_rows(warehouse.read("audit_duplicate_customer_ids")) == [(1, 2), (2, 2)]
    assert sort_rows(warehouse.read("audit_orphan_orders").select("order_id")) == [
        (106,),
        (118,),
    ]
    assert collect_tuples(warehouse.read("audit_customer_completeness")) == [
        (12, 2, 2, 0, 0)
    ]
    assert collect_tuples(warehouse.read("audit_order_quality")) == [
        (20, 1, 2, 0, 3, 2)
    ]


def test_audit_findings_are_sorted_by_severity(spark, source):
    assert [
        row[0] for row in collect_tuples(orders.audit_invalid_amounts(spark, source))
    ] == [113, 103, 114]
    assert collect_tuples(orders.audit_status_distribution(spark, source))[0] == (
        "COMPLETED",
        15,
        75.0,
    )
    assert (101, 1, "2023-05-01", "2023-06-01", 31) in collect_tuples(
        orders.audit_orders_before_signup(spark, source)
    )
