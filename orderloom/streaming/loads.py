"""Streaming versions of the warehouse load and the lifetime value report."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.operators.merge import upsert
from orderloom.operators.ranking import first_per_group
from orderloom.plans import cleaning
from orderloom.plans.changes.rates import stage_effective_rates
from orderloom.plans.inputs import read_dimension
from orderloom.plans.load.refresh import LOADED_IN_BATCH, stage_rates
from orderloom.plans.reports.lifetime_value import (
    compute_lifetime_value,
    compute_order_totals,
)
from orderloom.session import cached
from orderloom.sources.schemas import DIM_CUSTOMERS, FCT_ORDERS
from orderloom.sources.tables import SourceLike, read_table, stream_table
from orderloom.sources.warehouse import Warehouse
from orderloom.streaming.runner import run_stream

CUSTOMER_TOTALS = "customer_totals"


def stream_load_fct_orders(
    spark: SparkSession,
    source: SourceLike,
    target: str | None = None,
    *,
    interval: str | None = None,
) -> DataFrame:
    """Clean and convert raw orders as they arrive, and append them to ``fct_orders`` exactly once.

    The stream starts by reading every source file, so it rejects a fact table populated by a batch
    load to avoid duplicating those orders.
    """

    def check_not_batch_loaded(warehouse: Warehouse) -> None:
        if LOADED_IN_BATCH in warehouse.progress:
            raise RuntimeError(
                f"a batch load has filled {FCT_ORDERS} in {warehouse.location}; use another target"
            )

    def append_facts(batch_df: DataFrame, warehouse: Warehouse) -> None:
        check_not_batch_loaded(warehouse)
        if FCT_ORDERS in warehouse:
            rates = stage_effective_rates(warehouse, source)
        else:
            stage_rates(
                warehouse,
                rates := read_table(warehouse.spark, source, "exchange_rates"),
            )
        warehouse.append(FCT_ORDERS, cleaning.clean_orders(batch_df, rates))

    if target:
        check_not_batch_loaded(Warehouse(spark, target))
    orders = stream_table(spark, source, "raw_orders")
    return run_stream(FCT_ORDERS, orders, append_facts, target, interval).read(
        FCT_ORDERS
    )


def stream_dim_customers(
    spark: SparkSession,
    source: SourceLike,
    target: str | None = None,
    *,
    interval: str | None = None,
) -> DataFrame:
    """Deduplicate raw customer records, which may arrive out of order, and upsert them into ``dim_customers``.

    The streaming state holds each customer's top-ranked record with its raw contact fields, so later
    records are ranked against it exactly as in the batch load.
    """

    def upsert_customers(batch_df: DataFrame, warehouse: Warehouse) -> None:
        with cached(batch_df):
            upsert(warehouse, DIM_CUSTOMERS, batch_df, "customer_id")

    records = cleaning.with_signup_timestamp(
        stream_table(spark, source, "raw_customers")
    )
    top_record = F.min_by(
        F.struct("*"), F.struct(*cleaning.get_version_sort_keys(records))
    )
    customers = cleaning.normalize_contacts(
        records.groupBy("customer_id").agg(top_record.alias("row")).select("row.*")
    )
    return run_stream(
        DIM_CUSTOMERS, customers, upsert_customers, target, interval, "update"
    ).read(DIM_CUSTOMERS)


def stream_lifetime_value(
    spark: SparkSession,
    source: SourceLike,
    target: str | None = None,
    *,
    interval: str | None = None,
) -> DataFrame:
    """Maintain running totals per customer and return the lifetime value report.

    Each micro-batch appends the exact totals it updated to ``customer_totals``. A customer's current row
    is the one with the highest ``batch``. Totals are rounded to cents only in the report.
    """

    def get_latest_totals(totals: DataFrame) -> DataFrame:
        return first_per_group(totals, ["customer_id"], [F.desc("batch")])

    def append_totals(batch_df: DataFrame, warehouse: Warehouse) -> None:
        versioned_totals = batch_df.withColumn("batch", F.lit(warehouse.version)).hint(
            "rebalance"
        )
        warehouse.append(CUSTOMER_TOTALS, versioned_totals, condense=get_latest_totals)

    orders = stream_table(spark, source, "raw_orders").filter(
        F.isnotnull("customer_id")
    )
    totals = compute_order_totals(
        cleaning.clean_orders(orders, read_table(spark, source, "exchange_rates"))
    )
    warehouse = run_stream(
        CUSTOMER_TOTALS, totals, append_totals, target, interval, "update"
    )
    return compute_lifetime_value(
        read_dimension(spark, source),
        get_latest_totals(warehouse.read(CUSTOMER_TOTALS)),
    )
