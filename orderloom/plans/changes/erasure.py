"""Erase deleted customers from the warehouse tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.functions.money import to_dollars_or_zero, exact_sum
from orderloom.functions.values import null_to_zero
from orderloom.operators.joins import lookup_join
from orderloom.operators.merge import KeyedRows, upsert
from orderloom.plans.changes.applied import with_change_flags, record_applied_changes
from orderloom.plans.changes.feeds import is_delete, get_latest_changes
from orderloom.plans.changes.history import CUSTOMER_HISTORY
from orderloom.plans.changes.report import LIFETIME_VALUE, stage_report
from orderloom.plans.load.refresh import open_initialized_warehouse
from orderloom.session import run_in_parallel
from orderloom.sources.schemas import DIM_CUSTOMERS, FCT_ORDERS
from orderloom.sources.scratch import materialize
from orderloom.sources.tables import SourceLike, read_table
from orderloom.sources.warehouse import Warehouse

ERASURE_RECEIPTS = "erasure_receipts"


def erase_deleted_customers(
    spark: SparkSession, source: SourceLike, target: str | None = None
) -> DataFrame:
    """Erase customers whose latest change is a delete and return a receipt for each.

    Their facts are kept with a null customer id, so revenue totals are unchanged. One receipt per delete is
    stored in ``erasure_receipts`` and preserved across reruns. The customers are also removed from the stored
    lifetime value report and customer history, and older changes cannot restore them. Their data remains in
    superseded files until those are purged; see ``list_unused_files``.
    """
    warehouse = open_initialized_warehouse(
        spark, source, target, DIM_CUSTOMERS, FCT_ORDERS
    )
    latest = get_latest_changes(
        read_table(spark, source, "customer_updates"), ["customer_id"]
    )
    deletions = materialize(
        with_change_flags(warehouse, DIM_CUSTOMERS, latest.filter(is_delete())).filter(
            "NOT _is_stale"
        )
    )
    record_applied_changes(warehouse, DIM_CUSTOMERS, deletions.filter("_is_new"))
    erasures = deletions.select("customer_id", F.col("changed_at").alias("erased_at"))
    customers = KeyedRows(warehouse, DIM_CUSTOMERS, erasures.select("customer_id"))
    facts = KeyedRows(warehouse, FCT_ORDERS, erasures.select("customer_id"))

    receipts = _build_erasure_receipts(erasures, customers.read(), facts.read())
    warehouse.declare(ERASURE_RECEIPTS, receipts.schema)
    new_receipts = receipts.join(
        warehouse.read(ERASURE_RECEIPTS), erasures.columns, "left_anti"
    )
    run_in_parallel(
        spark,
        customers.delete,
        lambda: facts.replace_with(
            facts.read().withColumn("customer_id", F.lit(None).cast("long"))
        ),
        lambda: upsert(warehouse, ERASURE_RECEIPTS, new_receipts, "customer_id"),
    )
    if CUSTOMER_HISTORY in warehouse:
        KeyedRows(warehouse, CUSTOMER_HISTORY, erasures.select("customer_id")).delete()
    if LIFETIME_VALUE in warehouse:
        stage_report(warehouse, erasures)
    warehouse.commit()
    return warehouse.read(ERASURE_RECEIPTS)


def nullify_erased_customer_ids(
    warehouse: Warehouse, orders: DataFrame, event_time_col: str | None = None
) -> DataFrame:
    """Set ``customer_id`` to null on orders whose customer has been erased from the warehouse.

    If ``event_time_col`` is given, rows with an event time after the erasure keep their customer id.
    """
    if ERASURE_RECEIPTS not in warehouse:
        return orders
    erasures = warehouse.read(ERASURE_RECEIPTS).selectExpr(
        "customer_id", "erased_at AS _erased_at"
    )
    predates_erasure = (
        F.col(event_time_col) <= F.col("_erased_at") if event_time_col else None
    )
    joined = lookup_join(orders, erasures, ["customer_id"], condition=predates_erasure)
    return joined.withColumn(
        "customer_id", F.when(F.isnull("_erased_at"), F.col("customer_id"))
    ).drop("_erased_at")


def _build_erasure_receipts(
    erasures: DataFrame, customers: DataFrame, facts: DataFrame
) -> DataFrame:
    dimension_counts = customers.groupBy("customer_id").agg(
        F.count("*").alias("records")
    )
    fact_totals = facts.groupBy("customer_id").agg(
        F.count("*").alias("facts"), exact_sum().alias("usd")
    )
    return (
        erasures.join(dimension_counts, "customer_id", "left")
        .join(fact_totals, "customer_id", "left")
        .select(
            *erasures.columns,
            null_to_zero("records").alias("dimension_rows"),
            null_to_zero("facts").alias("fact_rows"),
            to_dollars_or_zero("usd").alias("usd_detached"),
        )
    )
