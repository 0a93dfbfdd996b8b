"""Check column expressions against plain Python. All contact details and malformed strings are synthetic."""

import random
import re
from datetime import date, datetime
from decimal import ROUND_HALF_UP, Decimal
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from orderloom.functions import contacts, dates, money, values
from orderloom.plans.reports.lifetime_value import customer_lifetime_value
from orderloom.plans.reports.revenue import revenue_cube
from orderloom.plans.reports.scripts import sql_over_named_tables
from tests.helpers import make_df_from_columns, collect_tuples, write_source_tables


def evaluate(spark, expression, **columns):
    return [
        value
        for (value,) in collect_tuples(
            make_df_from_columns(spark, **columns).select(expression)
        )
    ]


def parse_iso_timestamp(text):
    if not re.fullmatch(
        r"\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):\d\d:\d\d)?", text, re.ASCII
    ):
        return None
    try:
        return datetime.fromisoformat(text)
    except ValueError:
        return None


def test_coerce_timestamp_parses_only_valid_iso_dates(any_session):
    rng = random.Random(1)
    texts = [
        "2024-02-29",
        "2023-02-29",
        "0000-01-01",
        "0001-01-01",
        "1582-10-10",
        "9999-12-31 23:59:59",
        "2023",
    ]
    texts += [
        "2023-05-01 23:59:60",
        "2023-05-01T10:30:00Z",
        "2023-05-01 10:30",
        "2024-03-10 02:30:00",
        "epoch",
        "",
    ]
    for _ in range(3000):
        text = rng.choice(["2023-05-01", "2020-12-31 23:10:09"])
        position = rng.randrange(len(text) + 1)
        texts.append(
            text[:position]
            + rng.choice([*"0139-: T\n.+\u0663", ""])
            + text[position + rng.randrange(2) :]
        )
    assert evaluate(any_session, dates.coerce_timestamp("text"), text=texts) == [
        parse_iso_timestamp(text) for text in texts
    ]


def test_custom_date_format_requires_exact_match_and_valid_date(spark):
    texts = ["29.02.2024", "29.02.2023", "1.05.2023", "01x05x2023", "01.05.2023 ", None]
    assert (
        evaluate(spark, dates.parse_date_with_format("text", "DD.MM.YYYY"), text=texts)
        == [date(2024, 2, 29)] + [None] * 5
    )
    with pytest.raises(ValueError, match="layout"):
        dates.parse_date_with_format("text", "DD.MM.YY")


def test_calendar_arithmetic_ignores_daylight_saving(as_if_huge):
    start = [
        datetime(2024, 3, 10, 2, 30),
        datetime(2023, 5, 1, 23),
        datetime(2023, 5, 3, 1),
        datetime(1, 1, 1),
    ]
    end = [
        datetime(2024, 3, 11, 2, 45),
        datetime(2023, 5, 2, 1),
        datetime(2023, 5, 1, 23),
        datetime(9999, 1, 1),
    ]
    assert evaluate(
        as_if_huge, dates.days_between("start", "end"), start=start, end=end
    ) == [1, 0, -1, 3651694]
    assert evaluate(
        as_if_huge, dates.calendar_days("start", "end"), start=start, end=end
    ) == [1, 1, -2, 3651694]
    assert evaluate(as_if_huge, dates.hour_start("start"), start=start) == [
        ts.replace(minute=0) for ts in start
    ]
    assert evaluate(as_if_huge, dates.month_label("start"), start=start) == [
        "2024-03",
        "2023-05",
        "2023-05",
        "0001-01",
    ]


def test_conversion_rounds_like_numpy(spark):
    rng = np.random.default_rng(1)
    amounts = rng.integers(1, 10**6, 20_000) / 100
    rates = rng.integers(1, 3000, 20_000) / 1000
    assert (
        evaluate(spark, money.convert_amount("a", "r"), a=amounts, r=rates)
        == (amounts * rates).round(4).tolist()
    )


def test_sums_are_exact_and_half_cents_round_away_from_zero(spark):
    total = money.to_dollars(money.round_to_cents(money.exact_sum("usd")))
    assert evaluate(spark, total, usd=[1e15, 0.001, 1.004, -1e15]) == [1.01]
    assert evaluate(spark, total, usd=[-1.005]) == [-1.01]


def test_sums_include_amounts_of_any_magnitude(any_session):
    total = money.to_dollars(money.exact_sum("usd"))
    cases = {
        (1e35, 5.0): 1e35,
        (9e33, 9e33): 1.8e34,
        (1e35, 5.25, -1e35): 5.25,
        (np.inf, 5.0): np.inf,
    }
    assert {
        amounts: evaluate(any_session, total, usd=amounts)[0] for amounts in cases
    } == cases


def test_percentages_round_half_up(spark):
    numerators = list(range(2001))
    expected = [
        float((Decimal(numerator) / 20).quantize(Decimal("0.1"), ROUND_HALF_UP))
        for numerator in numerators
    ]
    assert (
        evaluate(spark, values.percent("part", F.lit(2000)), part=numerators)
        == expected
    )


def test_email_validation_matches_python_reference_for_short_strings(spark):
    def get_expected_issue(email):
        local_part, _, domain = email.partition("@")
        well_formed = (
            local_part
            and email.count("@") == 1
            and "." in domain[1:-1]
            and " " not in email
        )
        return "blank" if not email.strip(" ") else None if well_formed else "malformed"

    emails = [
        "".join(chars)
        for length in range(7)
        for chars in product("a@. ", repeat=length)
    ]
    assert evaluate(spark, contacts.email_issue("email"), email=emails) == [
        get_expected_issue(email) for email in emails
    ]


def test_name_normalization_ignores_case_accents_token_order_and_whitespace(spark):
    names = ["Zo\u00eb Ash", " ASH,\tZoe\u0308 ", "...", None]
    assert evaluate(spark, contacts.normalize_name("name"), name=names) == [
        "ash zoe",
        "ash zoe",
        None,
        None,
    ]


@pytest.mark.parametrize(
    "job, total",
    [
        (customer_lifetime_value, "lifetime_value_usd"),
        (revenue_cube, "usd_total"),
        (sql_over_named_tables, "usd_total"),
    ],
)
def test_report_totals_include_extreme_amounts(spark, tmp_path, job, total):
    orders = [
        (order_id, 1, "2024-01-01", amount, "USD", None)
        for order_id, amount in enumerate([1e35, 5.0])
    ]
    source = write_source_tables(
        tmp_path, raw_customers=[(1, None, None, None, None)], raw_orders=orders
    )
    assert job(spark, source).first()[total] == pytest.approx(1e35)
