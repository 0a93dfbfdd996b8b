"""Tests comparing jobs run with non-default parameters against reference SQL with the same values substituted."""

import pytest

from orderloom.expected import load_expected_sql
from orderloom.plans.audits import orders, rates
from orderloom.plans.changes.corrections import backfill_fact_months
from orderloom.plans.identity.resolution import resolve_customer_identities
from orderloom.plans.models.dropout import projected_value_by_recency
from orderloom.plans.reports import behaviour
from orderloom.plans.reports.lifetime_value import top_customers_per_cohort
from orderloom.streaming import bursts, order_feed, orphans, overdue
from tests.helpers import (
    assert_tables_equal,
    sort_rows,
    make_messy_tables,
    run_sql,
    write_source_tables,
)

CASES = [
    (orders.audit_amount_outliers, {"factor": 2}, {"20 *": "2 *"}),
    (
        orders.daily_order_quality,
        {"baseline_days": 2, "factor": 1, "min_defects": 9},
        {"- 28": "- 2", "> 3 *": "> 1 *", ">= 5": ">= 9"},
    ),
    (
        rates.audit_rate_jumps,
        {"min_ratio": 0.01, "max_ratio": 1},
        {"0.9": "0.01", "1.1": "1"},
    ),
    (
        backfill_fact_months,
        {"first_month": "2023-05", "last_month": "2024-03"},
        {"'2024-10'": "'2023-05'", "'2024-12'": "'2024-03'"},
    ),
    (top_customers_per_cohort, {"count": 2}, {"<= 10": "<= 2"}),
    (behaviour.rfm_scores, {"as_of": "2024-05-01"}, {"2025-01-01": "2024-05-01"}),
    (
        behaviour.repeat_purchase_curve,
        {"last_day": "2023-05-02"},
        {"2024-12-31": "2023-05-02"},
    ),
    (resolve_customer_identities, {"max_holders": 1}, {"<= 20": "<= 1"}),
    (
        projected_value_by_recency,
        {"as_of": "2024-11-10", "discount": 0.5},
        {"2025-01-01": "2024-11-10", "2024-12-01": "2024-11-01", "0.99": "0.5"},
    ),
    (
        order_feed.stream_dedup_order_updates,
        {"late_after_hours": 30},
        {"1 HOUR": "30 HOUR"},
    ),
    (orphans.stream_orphan_orders, {"grace_hours": 72}, {"24 HOUR": "72 HOUR"}),
    (
        overdue.stream_overdue_pending_orders,
        {"deadline_hours": 2},
        {"48 HOUR": "2 HOUR"},
    ),
    (bursts.stream_order_bursts, {"gap_minutes": 75}, {"30 MINUTE": "75 MINUTE"}),
]


@pytest.fixture(scope="module")
def messy(tmp_path_factory):
    return write_source_tables(
        tmp_path_factory.mktemp("messy"), **make_messy_tables(seed=6)
    )


@pytest.mark.parametrize(
    "job, parameters, constants", CASES, ids=[job.__name__ for job, *_ in CASES]
)
def test_job_with_custom_parameters_matches_reference_sql(
    spark, messy, job, parameters, constants
):
    query = default_query = load_expected_sql(job)
    for old, new in constants.items():
        assert old in query
        query = query.replace(old, new)
    expected = run_sql(messy, query)
    assert sort_rows(expected) != sort_rows(run_sql(messy, default_query))
    assert_tables_equal(job(spark, messy, **parameters), expected)
