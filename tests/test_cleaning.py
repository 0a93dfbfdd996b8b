"""Unit tests for the cleaning rules. All names and contact details are synthetic."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from orderloom.plans.cleaning import clean_customers, clean_orders
from tests.helpers import (
    NAN,
    assert_tables_equal,
    make_source_df,
    sort_rows,
    make_messy_tables,
    collect_tuples,
)

DAY = "2024-02-05"
RATES = [("EUR", 1.10, DAY), ("JPY", 0.007, DAY), ("GBP", 1.25, DAY)]


def make_customer(
    customer_id=1,
    name="Ida Moss",
    email="ida@shop.example",
    phone="5550101",
    signup=DAY,
):
    return customer_id, name, email, phone, signup


def make_order(order_id=1, amount=10.0, currency="EUR", date=DAY, status="COMPLETED"):
    return order_id, 1, date, amount, currency, status


def run_clean_customers(spark, *rows):
    return clean_customers(make_source_df(spark, "raw_customers", rows)).orderBy(
        "customer_id"
    )


def run_clean_orders(spark, orders, rates=RATES):
    return clean_orders(
        make_source_df(spark, "raw_orders", orders),
        make_source_df(spark, "exchange_rates", rates),
    ).orderBy("order_id")


def values(df, column):
    return [value for (value,) in collect_tuples(df.select(column))]


def test_deduplication_keeps_entire_latest_record_per_customer(spark):
    old = make_customer(signup="2022-01-01")
    new = make_customer(name=None, email="new@shop.example", phone=None)
    assert collect_tuples(run_clean_customers(spark, new, old, make_customer(2))) == [
        (1, None, "new@shop.example", None, datetime(2024, 2, 5)),
        (2, "Ida Moss", "ida@shop.example", "5550101", datetime(2024, 2, 5)),
    ]


def test_invalid_signup_date_ranks_last_without_dropping_customer(spark):
    cleaned_df = run_clean_customers(
        spark,
        make_customer(signup="soon"),
        make_customer(signup="1970-01-01"),
        make_customer(2, signup=None),
    )
    assert values(cleaned_df, "signup_date") == [datetime(1970, 1, 1), None]


def test_ties_break_on_raw_values_by_code_point_with_nulls_last(spark):
    rows = run_clean_customers(
        spark,
        *[make_customer(1, name=name) for name in (None, "\U0001f600", "\uff21")],
        *[make_customer(2, email=email) for email in (None, "zoe@shop.example")],
        *[make_customer(3, phone=phone) for phone in ("111", "(999)")],
    ).collect()
    assert (rows[0].full_name, rows[1].email, rows[2].phone) == (
        "\uff21",
        "zoe@shop.example",
        "999",
    )


def test_null_customer_ids_deduplicate_to_one_record(spark):
    assert values(
        run_clean_customers(
            spark, make_customer(None, name="B"), make_customer(None, name="A")
        ),
        "full_name",
    ) == ["A"]


def test_phone_normalization_keeps_only_unicode_digits(spark):
    cases = {
        "+1 (555) 010-4477": "15550104477",
        "555.010.9001": "5550109001",
        "5550102233": "5550102233",
        "1-555-010-SHOP": "1555010",
        "a1\u0662\uff13\u00b2": "1\u0662\uff13",
        "n/a": "",
        "": "",
        None: None,
    }
    cleaned_df = run_clean_customers(
        spark,
        *[
            make_customer(customer_id, phone=phone)
            for customer_id, phone in enumerate(cases)
        ],
    )
    assert values(cleaned_df, "phone") == list(cases.values())


def test_only_null_emails_get_the_placeholder(spark):
    emails = [None, None, "", " ", " Ida@Shop.example"]
    cleaned_df = run_clean_customers(
        spark,
        *[
            make_customer(customer_id, email=email)
            for customer_id, email in enumerate(emails)
        ],
    )
    assert values(cleaned_df, "email") == [
        "unknown@domain.com",
        "unknown@domain.com",
        *emails[2:],
    ]


def test_cleaning_is_idempotent_and_unaffected_by_partitioning_or_duplicates(spark):
    raw_df = make_source_df(
        spark, "raw_customers", make_messy_tables()["raw_customers"]
    )
    cleaned_df = clean_customers(raw_df)
    assert_tables_equal(
        clean_customers(raw_df.union(raw_df).repartition(5)), cleaned_df
    )
    assert_tables_equal(clean_customers(cleaned_df), cleaned_df)


def test_extra_customer_columns_pass_through_and_break_remaining_ties(spark):
    raw_df = make_source_df(spark, "raw_customers", [make_customer()])
    tagged_dfs = [
        raw_df.withColumn("tags", F.create_map(F.lit("tier"), F.lit(tier)))
        for tier in ("b", "a")
    ]
    assert clean_customers(tagged_dfs[0].union(tagged_dfs[1])).first().tags == {
        "tier": "a"
    }


def test_keeps_only_positive_amounts_regardless_of_status(spark):
    amounts = [150.0, -50.0, 0.0, -0.0, None, NAN, 0.01]
    orders = [
        make_order(order_id, amount, status="SYSTEM_ERROR")
        for order_id, amount in enumerate(amounts)
    ]
    assert values(run_clean_orders(spark, orders), "order_id") == [0, 6]


def test_returns_empty_df_with_output_columns_when_no_orders_are_valid(spark):
    cleaned_df = run_clean_orders(
        spark, [make_order(amount=-10.0), make_order(amount=0.0)], rates=[]
    )
    assert cleaned_df.isEmpty()
    assert cleaned_df.columns == [
        "order_id",
        "customer_id",
        "order_date",
        "total_amount",
        "currency",
        "status",
        "usd_amount",
    ]


def test_conversion_joins_rates_on_exact_currency_and_timestamp(any_session):
    cases = [
        (200.0, "EUR", DAY, 220.0),
        (10000.0, "JPY", DAY, 70.0),
        (100.0, "GBP", f"{DAY}T00:00:00", 125.0),
        (150.0, "USD", DAY, 150.0),
        (120.0, None, DAY, 120.0),
        (100.0, "eur", DAY, 100.0),
        (100.0, "EUR", "2024-02-06", 100.0),
        (100.0, "EUR", f"{DAY} 10:30:00", 100.0),
        (100.0, "EUR", "05.02.2024", 100.0),
    ]
    orders = [make_order(order_id, *case[:3]) for order_id, case in enumerate(cases)]
    assert values(run_clean_orders(any_session, orders), "usd_amount") == [
        case[3] for case in cases
    ]


def test_null_and_nan_rates_default_while_zero_and_negative_rates_are_used(spark):
    rates = {"AAA": None, "BBB": NAN, "CCC": 0.0, "DDD": -2.0}
    orders = [
        make_order(order_id, currency=currency)
        for order_id, currency in enumerate(rates)
    ]
    cleaned_df = run_clean_orders(
        spark, orders, [(currency, rate, DAY) for currency, rate in rates.items()]
    )
    assert values(cleaned_df, "usd_amount") == [10.0, 10.0, 0.0, -20.0]


def test_rate_join_is_null_safe_and_fans_out_on_duplicate_keys(any_session):
    rates = [
        (None, 2.0, DAY),
        ("EUR", 3.0, "junk"),
        ("JPY", 4.0, DAY),
        ("JPY", 5.0, DAY),
    ]
    cleaned_df = run_clean_orders(
        any_session,
        [
            make_order(1, currency=None),
            make_order(2, date=None),
            make_order(3, currency="JPY"),
        ],
        rates,
    )
    assert sort_rows(cleaned_df.select("order_id", "usd_amount")) == [
        (1, 20.0),
        (2, 30.0),
        (3, 40.0),
        (3, 50.0),
    ]


def test_usd_amount_is_rounded_as_scaled_double(spark):
    cleaned_df = run_clean_orders(
        spark, [make_order(1, 0.35), make_order(2, 0.43)], [("EUR", 1.085, DAY)]
    )
    assert values(cleaned_df, "usd_amount") == [0.3797, 0.4666]


def test_extra_order_columns_pass_through_but_extra_rate_columns_do_not(spark):
    orders_df = make_source_df(spark, "raw_orders", [make_order()]).withColumn(
        "channel", F.lit("app")
    )
    rates_df = make_source_df(spark, "exchange_rates", RATES).withColumn(
        "provider", F.lit("bank")
    )
    assert clean_orders(orders_df, rates_df).columns == [
        *orders_df.columns,
        "usd_amount",
    ]


@pytest.mark.parametrize("amount", [1e300, float("inf")])
def test_extreme_amounts_do_not_fail_the_load(spark, amount):
    assert run_clean_orders(spark, [make_order(amount=amount)]).count() == 1
