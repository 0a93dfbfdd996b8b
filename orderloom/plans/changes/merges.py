"""Merge the change feeds into the stored dimension, facts and lifetime value report."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.functions.money import to_dollars
from orderloom.operators.diff import diff_tables
from orderloom.operators.joins import distinct_keys, join_on, lookup_join
from orderloom.operators.merge import KeyedRows
from orderloom.plans.changes.applied import stage_new_changes
from orderloom.plans.changes.erasure import nullify_erased_customer_ids
from orderloom.plans.changes.feeds import (
    build_customers_from_changes,
    build_facts_from_changes,
    get_latest_changes,
)
from orderloom.plans.changes.rates import prepare_revaluation, read_merged_rates
from orderloom.plans.changes.report import LIFETIME_VALUE, stage_report
from orderloom.plans.inputs import read_facts
from orderloom.plans.load.refresh import open_initialized_warehouse
from orderloom.session import run_in_parallel
from orderloom.sources.schemas import DIM_CUSTOMERS, FACT_RATES, FCT_ORDERS
from orderloom.sources.scratch import materialize
from orderloom.sources.tables import SourceLike, read_table
from orderloom.sources.warehouse import Warehouse


def upsert_dim_customers(
    spark: SparkSession, source: SourceLike, target: str | None = None
) -> DataFrame:
    """Merge the customer change feed into the stored dimension and return the dimension.

    A customer's latest change either deletes the row or overwrites every column, even with nulls. The feed
    may arrive in batches and out of order: changes older than one already merged are ignored.
    """
    warehouse = open_initialized_warehouse(spark, source, target, DIM_CUSTOMERS)
    merge_customers(warehouse, read_table(spark, source, "customer_updates"))
    warehouse.commit()
    return warehouse.read(DIM_CUSTOMERS)


def merge_fct_orders(
    spark: SparkSession, source: SourceLike, target: str | None = None
) -> DataFrame:
    """Merge the order change feed into the stored facts and return the facts.

    An order's latest change deletes all facts with its id and, unless it is a delete, inserts the rows
    that a full load would produce for it. The feed may arrive in batches and out of order: changes older
    than one already merged are ignored.
    """
    warehouse = open_initialized_warehouse(spark, source, target, FCT_ORDERS)
    _merge_orders_and_rates(warehouse, source)
    warehouse.commit()
    return warehouse.read(FCT_ORDERS)


def refresh_lifetime_value(
    spark: SparkSession, source: SourceLike, target: str | None = None
) -> DataFrame:
    """Merge both feeds and refresh the stored lifetime value report for the affected customers.

    These are the customers in the feed, plus the previous and new customers of each changed order. If
    another job has changed the tables since the report was stored, every customer is recomputed.
    Returns the report with each row's previous value, marked ``new``, ``changed`` or ``same``.
    """
    warehouse = open_initialized_warehouse(
        spark, source, target, DIM_CUSTOMERS, FCT_ORDERS
    )
    if LIFETIME_VALUE not in warehouse:
        stage_report(warehouse)
        warehouse.commit()
    previous_report = warehouse.read(LIFETIME_VALUE)
    dim_customer_ids, fact_customer_ids = run_in_parallel(
        spark,
        lambda: merge_customers(
            warehouse, read_table(spark, source, "customer_updates")
        ),
        lambda: _merge_orders_and_rates(warehouse, source),
    )
    stage_report(warehouse, dim_customer_ids.union(fact_customer_ids))
    warehouse.commit()
    return _compare_reports(previous_report, warehouse.read(LIFETIME_VALUE))


def diff_facts(old_facts: DataFrame, new_facts: DataFrame) -> DataFrame:
    """Return the orders that were added, removed or changed between two snapshots of the fact table."""
    change_kind = F.when(F.col("old_rows") == 0, "added").when(
        F.col("new_rows") == 0, "removed"
    )
    return diff_tables(old_facts, new_facts, "order_id", "usd_amount").select(
        "order_id",
        change_kind.otherwise("changed").alias("change_kind"),
        "old_rows",
        "new_rows",
        F.when(change_kind.isNull(), F.array_join("changed_columns", ",")).alias(
            "changed_columns"
        ),
        to_dollars("old_total").alias("old_usd"),
        to_dollars("new_total").alias("new_usd"),
    )


def diff_fact_loads(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Compare the facts before and after merging the order feed, without storing either snapshot.

    Orders absent from the feed are identical in both snapshots, so they are filtered out during the scan.
    """
    feed = read_table(spark, source, "order_updates")
    old_facts = lookup_join(
        read_facts(spark, source),
        distinct_keys(feed, "order_id"),
        ["order_id"],
        "left_semi",
    )
    new_facts = build_facts_from_changes(
        get_latest_changes(feed, ["order_id"]),
        read_table(spark, source, "exchange_rates"),
    )
    return diff_facts(
        *run_in_parallel(
            spark, lambda: materialize(old_facts), lambda: materialize(new_facts)
        )
    )


def merge_customers(warehouse: Warehouse, feed: DataFrame) -> DataFrame:
    """Stage the merge of customer changes and return the affected customer ids."""
    changes = stage_new_changes(warehouse, DIM_CUSTOMERS, feed)
    KeyedRows(warehouse, DIM_CUSTOMERS, changes.select("customer_id")).replace_with(
        build_customers_from_changes(changes)
    )
    return changes.select("customer_id")


def merge_orders(warehouse: Warehouse, feed: DataFrame, rates: DataFrame) -> DataFrame:
    """Stage the revaluation at ``rates`` and the merge of order changes in a single rewrite of the facts.

    Returns the customer ids of the revalued facts, plus the previous and new customer ids of the changed orders.
    """

    def prepare_order_changes() -> tuple[DataFrame, KeyedRows]:
        changes = nullify_erased_customer_ids(
            warehouse, stage_new_changes(warehouse, FCT_ORDERS, feed), "changed_at"
        )
        return changes, KeyedRows(warehouse, FCT_ORDERS, changes.select("order_id"))

    (revaluation, revalued_customer_ids), (changes, matched_facts) = run_in_parallel(
        warehouse.spark,
        lambda: prepare_revaluation(warehouse, rates),
        prepare_order_changes,
    )
    matched_facts.replace_with(
        build_facts_from_changes(changes, warehouse.read(FACT_RATES)), after=revaluation
    )
    return revalued_customer_ids.union(
        matched_facts.read().select("customer_id")
    ).union(changes.select("customer_id"))


def _merge_orders_and_rates(warehouse: Warehouse, source: SourceLike) -> DataFrame:
    feed = read_table(warehouse.spark, source, "order_updates")
    return merge_orders(warehouse, feed, read_merged_rates(warehouse, source))


def _compare_reports(previous: DataFrame, current: DataFrame) -> DataFrame:
    previous_rows = previous.select(
        "customer_id", F.struct(*previous.columns).alias("earlier")
    )
    row_state = (
        F.when(F.isnull("earlier"), "new")
        .when(F.col("earlier") == F.struct(*current.columns), "same")
        .otherwise("changed")
    )
    return join_on(current, previous_rows, ["customer_id"], null_safe=True).select(
        *current.columns,
        F.col("earlier.lifetime_value_usd").alias("previous_value_usd"),
        row_state.alias("row_state"),
    )
