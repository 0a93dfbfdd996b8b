"""Reprocess quarantined orders against late-arriving customer records."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.functions.dates import (
    OTHER_DATE_FORMATS,
    coerce_timestamp,
    parse_date_with_format,
)
from orderloom.operators.merge import KeyedRows
from orderloom.plans.audits.quarantine import (
    ACCEPTED_ORDERS,
    QUARANTINED_ORDERS,
    quarantine_orders,
    with_rejection_reasons,
)
from orderloom.plans.changes.applied import split_by_applied_changes
from orderloom.plans.changes.erasure import nullify_erased_customer_ids
from orderloom.plans.changes.feeds import is_delete
from orderloom.plans.changes.rates import stage_effective_rates
from orderloom.plans.cleaning import clean_orders
from orderloom.plans.load.refresh import open_initialized_warehouse
from orderloom.sources.schemas import FCT_ORDERS
from orderloom.sources.scratch import materialize
from orderloom.sources.tables import SourceLike, read_table
from orderloom.sources.warehouse import Warehouse

RELEASED_ORDERS = "released_orders"


def release_quarantined_orders(
    spark: SparkSession,
    source: SourceLike,
    target: str | None = None,
    *,
    layouts: Sequence[str] = OTHER_DATE_FORMATS
) -> DataFrame:
    """Move quarantined orders that now pass validation into the fact table and return all facts released so far.

    Every non-delete change in the customer feed counts as a customer record, and order dates matching a format in
    ``layouts`` are parsed as midnight on that day. Orders that still fail stay in quarantine with updated reasons.
    Released orders are upserted by order id to avoid duplicates. If the order feed has since changed an order,
    the feed's version is kept instead. If the fact table does not exist, the accepted orders are loaded first.
    """
    warehouse = Warehouse(spark, target)
    if QUARANTINED_ORDERS not in warehouse:
        quarantine_orders(spark, source, warehouse.location)
    accepted_source = {
        "raw_orders": Warehouse(spark, warehouse.location).read(ACCEPTED_ORDERS),
        "exchange_rates": read_table(spark, source, "exchange_rates"),
    }
    warehouse = open_initialized_warehouse(
        spark, accepted_source, warehouse.location, FCT_ORDERS
    )

    revalidated = materialize(
        _revalidate_orders(warehouse.read(QUARANTINED_ORDERS), source, layouts)
    )
    invalid_orders = revalidated.filter("reasons != ''").withColumn(
        "order_date", F.col("_written_date")
    )
    warehouse.replace(
        QUARANTINED_ORDERS, invalid_orders.drop("_written_date", "old_reasons")
    )

    # Materialize this small subset so it gets its own size estimate and its ids can be broadcast in the fact join.
    valid_orders = materialize(
        revalidated.filter("reasons = ''").drop("reasons", "_written_date")
    )
    _, orders = split_by_applied_changes(warehouse, FCT_ORDERS, valid_orders)
    released = clean_orders(
        nullify_erased_customer_ids(warehouse, orders),
        stage_effective_rates(warehouse, source),
    )
    facts = released.drop("old_reasons")
    for table, df in {
        FCT_ORDERS: facts,
        RELEASED_ORDERS: released.select(*facts.columns, "old_reasons"),
    }.items():
        warehouse.declare(table, df.schema)
        KeyedRows(warehouse, table, orders.select("order_id")).replace_with(df)
    warehouse.commit()
    return warehouse.read(RELEASED_ORDERS)


def _revalidate_orders(
    quarantined: DataFrame, source: SourceLike, date_formats: Sequence[str]
) -> DataFrame:
    spark = quarantined.sparkSession
    columns = ["customer_id", "signup_date"]
    customer_upserts = read_table(spark, source, "customer_updates").filter(
        ~is_delete()
    )
    customers = (
        read_table(spark, source, "raw_customers")
        .select(columns)
        .union(customer_upserts.select(columns))
    )
    date_candidates = [
        coerce_timestamp("order_date"),
        *(parse_date_with_format("order_date", fmt) for fmt in date_formats),
    ]
    parsed_date = F.coalesce(
        *(candidate.cast("string") for candidate in date_candidates)
    )
    orders = quarantined.withColumnRenamed("reasons", "old_reasons")
    orders = orders.withColumns(
        {"_written_date": F.col("order_date"), "order_date": parsed_date}
    )
    return with_rejection_reasons(
        orders, customers, among=read_table(spark, source, "raw_orders")
    )
