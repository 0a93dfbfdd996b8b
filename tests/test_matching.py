"""Tests for probabilistic matching on synthetic customers with known duplicates."""

import random
from datetime import date, timedelta
from itertools import combinations
from string import ascii_lowercase

import pytest

from orderloom.plans.identity.matching import (
    learn_match_weights,
    match_customers_probabilistically,
)
from orderloom.sources.tables import read_table
from tests.helpers import make_source_df, make_messy_tables, write_source_tables

PEOPLE = 3000
SECOND_ACCOUNTS = 300
SECOND_ID = 100_000


@pytest.fixture(scope="module")
def population(tmp_path_factory):
    """Write customers with shared names, shared office phones and a placeholder email.

    The first SECOND_ACCOUNTS customers also have a duplicate account.
    """
    rng = random.Random(1)

    def random_word(length):
        return "".join(rng.choices(ascii_lowercase, k=length))

    def random_signup_date():
        return str(date(2022, 1, 1) + timedelta(rng.randrange(700)))

    def random_phone():
        return f"555{rng.randrange(10**8):08d}"

    first_names = [random_word(5) for _ in range(80)]
    last_names = [random_word(7) for _ in range(80)]
    rows = []
    for customer_id in range(PEOPLE):
        first = rng.choice(first_names)
        last = rng.choice(last_names)
        email = f"{random_word(9)}@mail.example"
        phone = random_phone()
        if customer_id >= 2000:
            email = "none@shop.example"
            phone = f"555-000-{customer_id // 5:04d}" if customer_id < 2200 else phone
        rows.append(
            (customer_id, f"{first} {last}", email, phone, random_signup_date())
        )
        if customer_id < SECOND_ACCOUNTS:
            name = rng.choice([f"{last}, {first}".upper()] * 9 + [None])
            email = rng.choice([email.upper(), email[1:]] * 4 + [None])
            rows.append(
                (
                    SECOND_ID + customer_id,
                    name,
                    email,
                    rng.choice([phone] * 3 + [random_phone()]),
                    random_signup_date(),
                )
            )
    return write_source_tables(
        tmp_path_factory.mktemp("population"), raw_customers=rows
    )


def test_matching_has_high_precision_and_recall(spark, population):
    pairs = match_customers_probabilistically(spark, population).collect()
    predicted_pairs = {
        (pair.customer_a, pair.customer_b)
        for pair in pairs
        if pair.match_probability >= 0.5
    }
    true_positives = predicted_pairs & {
        (customer_id, SECOND_ID + customer_id) for customer_id in range(SECOND_ACCOUNTS)
    }
    assert (
        len(true_positives) >= 0.95 * len(predicted_pairs)
        and len(true_positives) >= 0.9 * SECOND_ACCOUNTS
    )
    probabilities = [pair.match_probability for pair in pairs]
    assert probabilities == sorted(probabilities, reverse=True)


def test_agreement_weight_is_highest_for_email_and_lowest_for_signup_date(
    spark, population
):
    weights = {
        row.field: row.agree_weight
        for row in learn_match_weights(spark, population).collect()
    }
    assert weights["email"] > weights["phone"] > weights["name"] > 3 > weights["signup"]


def test_messy_records_produce_valid_pairs(any_session, tmp_path):
    source = write_source_tables(tmp_path, **make_messy_tables())
    pairs = match_customers_probabilistically(
        any_session, source, min_probability=1e-9
    ).collect()
    assert pairs and len({pair[:2] for pair in pairs}) == len(pairs)
    assert all(
        pair.customer_a < pair.customer_b and 0 <= pair.match_probability <= 1
        for pair in pairs
    )


def test_matches_small_duplicate_group_but_not_large_placeholder_group(spark, tmp_path):
    duplicates = [
        (i, "Ida Moss", "ida@x.example", "5550100100", "2023-01-01") for i in range(4)
    ]
    guest_accounts = [
        (100 + i, "Guest", "guest@shop.example", "5550000000", "2024-01-01")
        for i in range(500)
    ]
    unique_customers = [
        (1000 + i, f"Person {i}", None, None, None) for i in range(1000)
    ]
    source = write_source_tables(
        tmp_path, raw_customers=duplicates + guest_accounts + unique_customers
    )
    pairs_df = match_customers_probabilistically(spark, source)
    assert sorted(pair[:2] for pair in pairs_df.collect()) == list(
        combinations(range(4), 2)
    )
    with pytest.raises(ValueError, match="above 0"):
        match_customers_probabilistically(spark, source, min_probability=0)


def test_widely_shared_email_still_matches_with_lower_weight(spark, population):
    shared_email_rows = [
        (
            200_000 + 100 * size + n,
            "Ola Fen" * size if n < 2 else None,
            f"desk{'x' * size}@y.example",
            None,
            None,
        )
        for size in (2, 25)
        for n in range(size)
    ]
    customers_df = read_table(spark, population, "raw_customers").union(
        make_source_df(spark, "raw_customers", shared_email_rows)
    )
    matches_df = match_customers_probabilistically(
        spark, {"raw_customers": customers_df}
    )
    pairs = matches_df.filter("customer_a > 200000").collect()
    assert [(pair.customer_a, pair.email_agrees) for pair in pairs] == [
        (200_200, True),
        (202_500, True),
    ]
    assert pairs[0].match_weight > pairs[1].match_weight


def test_empty_input_produces_no_pairs(spark, tmp_path):
    assert match_customers_probabilistically(
        spark, write_source_tables(tmp_path)
    ).isEmpty()
