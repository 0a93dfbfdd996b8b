"""Check the accuracy of approximate jobs against exact results."""

import math
from collections import Counter

import numpy as np
import pytest

from orderloom import Warehouse
from orderloom.plans.audits.orders import sample_orders_for_review
from orderloom.plans.audits.profile import approx_heavy_customers, profile_raw_columns
from orderloom.plans.reports.estimates import (
    approx_active_buyers,
    approx_order_value_quantiles,
    estimate_distinct_buyers,
)
from orderloom.sources.tables import read_table
from tests.helpers import (
    assert_tables_equal,
    make_messy_tables,
    query,
    collect_tuples,
    write_source_tables,
)


@pytest.fixture(scope="module", params=["sample", "messy", "empty"])
def source(request, tmp_path_factory):
    if request.param == "sample":
        return request.getfixturevalue("shop")
    tables = make_messy_tables() if request.param == "messy" else {}
    return write_source_tables(
        tmp_path_factory.mktemp("shop"), files_per_table=2, **tables
    )


def approx_count(count):
    return pytest.approx(count, rel=0.05, abs=2)


def test_active_buyer_estimates_are_within_tolerance_for_every_window(
    spark, source, target
):
    daily_buyers = query(
        source,
        "SELECT order_day, list(customer_id) FROM facts WHERE customer_id IS NOT NULL GROUP BY 1",
    )
    buyers_by_day = {day: ids for day, ids in collect_tuples(daily_buyers) if day}
    last_seen, expected = {}, []
    for day in sorted(buyers_by_day):
        last_seen.update(dict.fromkeys(buyers_by_day[day], day.toordinal()))
        days_inactive = day.toordinal() - np.fromiter(last_seen.values(), int)
        expected.append(
            (
                day,
                len(buyers_by_day[day]),
                *[
                    approx_count((days_inactive < window_days).sum())
                    for window_days in (1, 7, 30, math.inf)
                ],
            )
        )
    assert (
        sorted(collect_tuples(approx_active_buyers(spark, source, target))) == expected
    )

    buyers_in_2024 = {
        buyer for day, ids in buyers_by_day.items() if day.year == 2024 for buyer in ids
    }
    sketches_df = Warehouse(spark, target).read("daily_buyers")
    assert estimate_distinct_buyers(
        sketches_df, "2024-01-01", "2024-12-31"
    ).first().buyers == approx_count(len(buyers_in_2024))


def test_buyer_estimates_are_unaffected_by_duplicates_or_row_order(spark, shop):
    tables = {
        name: read_table(spark, shop, name) for name in ("raw_orders", "exchange_rates")
    }
    tables_with_duplicates = {
        **tables,
        "raw_orders": tables["raw_orders"].union(tables["raw_orders"]).repartition(5),
    }
    expected_df, actual_df = (
        approx_active_buyers(spark, source).drop("fact_rows")
        for source in (tables, tables_with_duplicates)
    )
    assert_tables_equal(actual_df, expected_df)


def test_quantiles_are_observed_values_within_rank_error(spark, source):
    monthly_sql = "SELECT coalesce(strftime(order_date, '%Y-%m'), 'undated'), list(usd_amount) FROM facts GROUP BY 1"
    amounts_by_month = dict(
        collect_tuples(
            query(
                source,
                f"{monthly_sql} UNION ALL SELECT 'all', list(usd_amount) FROM facts GROUP BY 1",
            )
        )
    )
    rows = collect_tuples(approx_order_value_quantiles(spark, source))
    assert sorted(row[:2] for row in rows) == sorted(
        (month, len(values)) for month, values in amounts_by_month.items()
    )
    for month, row_count, *estimates in rows:
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            ranks = np.flatnonzero(np.sort(amounts_by_month[month]) == estimate) + 1
            assert np.abs(ranks - quantile * row_count).min() <= 0.002 * row_count + 1


def test_heavy_hitters_include_frequent_customers_and_exclude_infrequent_ones(
    spark, source
):
    order_customer_ids = query(
        source, "SELECT customer_id FROM raw_orders WHERE customer_id IS NOT NULL"
    )["customer_id"]
    counts = Counter(order_customer_ids.to_pylist())
    total = len(order_customer_ids)
    known_ids = set(
        query(source, "SELECT customer_id FROM raw_customers")[
            "customer_id"
        ].to_pylist()
    )
    rows = collect_tuples(approx_heavy_customers(spark, source))
    assert {row[0] for row in rows} >= {
        customer_id for customer_id, count in counts.items() if count >= 0.002 * total
    }
    for customer_id, estimate, total_rows, is_known in rows:
        assert (
            counts[customer_id] >= 0.001 * total
            and abs(estimate - counts[customer_id]) <= 0.001 * total
        )
        assert (total_rows, is_known) == (total, customer_id in known_ids)


def test_column_profile_matches_python_reference(spark, source):
    expected = []
    for table in ("exchange_rates", "raw_customers", "raw_orders"):
        for column, values in sorted(
            query(source, f"SELECT * FROM {table}").to_pydict().items()
        ):
            non_missing = [
                value for value in values if value is not None and value == value
            ]
            max_length = max(
                (len(value) for value in non_missing if isinstance(value, str)),
                default=None,
            )
            missing_count = len(values) - len(non_missing)
            expected.append(
                (
                    table,
                    column,
                    len(values),
                    missing_count,
                    non_missing.count(""),
                    max_length,
                    approx_count(len(set(non_missing))),
                )
            )
    assert sorted(collect_tuples(profile_raw_columns(spark, source))) == expected


def test_review_sample_is_stratified_by_status(spark, source):
    orders = collect_tuples(query(source, "SELECT * FROM orders_as_read"))
    sampled_orders = collect_tuples(sample_orders_for_review(spark, source))
    assert not Counter(row[:6] for row in sampled_orders) - Counter(orders)
    for status, stratum_size in Counter(row[5] for row in orders).items():
        sample = [row for row in sampled_orders if row[5] == status]
        assert len(sample) == min(stratum_size, 200) and {
            row[6:] for row in sample
        } == {(stratum_size, stratum_size / len(sample))}
        for column_index in (0, 3):
            population_values = np.sort(
                np.array(
                    [row[column_index] for row in orders if row[5] == status], float
                )
            )
            sample_values = np.sort(
                np.array([row[column_index] for row in sample], float)
            )
            cdfs = [
                np.searchsorted(values, population_values, "right") / len(values)
                for values in (population_values, sample_values)
            ]
            assert np.abs(cdfs[0] - cdfs[1]).max() <= 0.2
