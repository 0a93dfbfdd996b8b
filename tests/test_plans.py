"""Tests for physical plan properties that affect scalability, and for the sort order of results."""

import re

import pytest
from pyspark.sql import functions as F

from orderloom.operators.joins import MAX_BROADCAST_BYTES, lookup_join
from orderloom.operators.ordered import running_total, scan_in_order
from orderloom.operators.skew import sort_with_salt
from orderloom.plans.audits import customers, drilldowns, orders, quarantine, suite
from orderloom.plans.inputs import read_dimension, read_facts
from orderloom.plans.load import steps
from orderloom.plans.reports.lifetime_value import (
    customer_lifetime_value,
    running_customer_value,
)
from orderloom.sources.tables import read_table
from tests.helpers import measured


@pytest.fixture
def plan(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def test_facts_use_predicate_pushdown_and_no_shuffle(spark, shop, plan):
    plan_text = plan(read_facts(spark, shop))
    assert "BroadcastHashJoin" in plan_text and not re.search(r"\bExchange", plan_text)
    assert "GreaterThan(total_amount,0.0)" in plan_text


def test_rates_above_size_limit_are_not_broadcast(as_if_huge, shop, plan):
    assert "Broadcast" not in plan(read_facts(as_if_huge, shop))


def test_customers_are_partially_deduplicated_before_single_shuffle(spark, shop, plan):
    plan_text = plan(read_dimension(spark, shop))
    assert (
        len(re.findall(r"\) Exchange", plan_text)) == 1
        and "row_number(), 1, Partial" in plan_text
    )


def test_lifetime_value_uses_partial_aggregation_and_column_pruning(spark, shop, plan):
    plan_text = plan(customer_lifetime_value(spark, shop))
    assert (
        "partial_sum" in plan_text
        and "status" not in plan_text
        and "Python" not in plan_text
    )


def test_running_customer_value_shuffles_once_without_skew(spark, shop, plan):
    plan_text = plan(running_customer_value(spark, shop))
    assert len(re.findall(r"\) Exchange", plan_text)) == 1 and "status" not in plan_text


@pytest.mark.parametrize(
    "audit, pushed",
    [
        (orders.audit_invalid_amounts, "LessThanOrEqual(total_amount,0.0)"),
        (orders.audit_missing_currency, "Or(IsNull(currency),EqualTo(currency,))"),
        (customers.audit_missing_email, "Or(IsNull(email),EqualTo(email,))"),
    ],
)
def test_audit_filters_are_pushed_down(spark, shop, plan, audit, pushed):
    assert pushed in plan(audit(spark, shop))


@pytest.mark.parametrize(
    "operator",
    [
        lambda df: lookup_join(
            df,
            df.select("key").distinct().withColumn("found", F.lit(1)),
            ["key"],
            "inner",
        ),
        lambda df: scan_in_order(
            df, ["key"], ["id"], {"total": running_total(F.col("id"))}
        ),
        lambda df: sort_with_salt(df, "key"),
    ],
    ids=["join", "running_total", "sort"],
)
def test_hot_key_is_split_across_partitions(as_if_huge, operator):
    df = as_if_huge.range(64_000, numPartitions=32).withColumn(
        "key", F.col("id") % 2 * F.col("id")
    )
    as_if_huge.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    as_if_huge.conf.set("spark.sql.shuffle.partitions", "32")
    try:
        partition_ids = (
            operator(df).withColumn("task", F.spark_partition_id()).toArrow()["task"]
        )
    finally:
        as_if_huge.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
        as_if_huge.conf.set("spark.sql.shuffle.partitions", "8")
    assert partition_ids.to_pandas().value_counts(normalize=True).max() < 0.15


@pytest.mark.parametrize(
    "job, keys",
    [
        (customer_lifetime_value, {"lifetime_value_usd": False, "customer_id": True}),
        (customers.audit_duplicate_customer_ids, {"occurrence_count": False}),
        (customers.audit_duplicate_customer_rows, {"customer_id": True}),
        (orders.audit_invalid_amounts, {"total_amount": True}),
        (orders.audit_orders_before_signup, {"days_before_signup": False}),
        (orders.audit_status_distribution, {"order_count": False}),
        (drilldowns.orders_by_amount, {"total_amount": False}),
        (drilldowns.facts_by_value, {"usd_amount": False, "order_id": True}),
        (steps.records_by_recency, {"signup_date": False}),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_results_are_sorted_with_null_as_lowest_value(spark, shop, job, keys):
    ranks = job(spark, shop).toArrow().to_pandas()[list(keys)].rank(na_option="top")
    assert ranks.equals(
        ranks.sort_values(list(keys), ascending=list(keys.values()), ignore_index=True)
    )


@pytest.mark.parametrize(
    "job, scans, shuffles",
    [
        (orders.sample_orders_for_review, 2.5, 0.5),
        (orders.audit_duplicate_order_ids, 2.1, 1.1),
        (orders.audit_double_charges, 2.1, 1.1),
        (suite.audit_suite, 4.8, 1.8),
        (quarantine.quarantine_orders, 3.4, 3.2),
        (drilldowns.lifetime_value_lines, 2.2, 1.3),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_scan_and_shuffle_volumes_are_bounded_when_only_rates_are_broadcast(
    spark, test_data, job, scans, shuffles
):
    session = spark.newSession()
    source = str(test_data / "sf0.1")
    session.conf.set(MAX_BROADCAST_BYTES, "120000")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    with measured(session) as metrics:
        job(session, source).write.format("noop").mode("append").save()
    n_orders = read_table(session, source, "raw_orders").count()
    assert (
        metrics.rows_read / n_orders < scans
        and metrics.rows_shuffled / n_orders < shuffles
    )
