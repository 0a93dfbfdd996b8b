"""The full refresh: rebuild the customer dimension and the order fact table from the raw tables."""

import logging
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from orderloom.functions.values import is_positive
from orderloom.plans import cleaning
from orderloom.session import run_in_parallel
from orderloom.sources.frames import create_literal_df
from orderloom.sources.parts import partition_by_month
from orderloom.sources.schemas import (
    APPLIED_CHANGES,
    DIM_CUSTOMERS,
    FACT_RATES,
    FCT_ORDERS,
    ORDER_FILE_MANIFEST,
    RATE_SCHEMA,
)
from orderloom.sources.tables import SourceLike, describe, read_table
from orderloom.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

LOAD_RUNS = "load_runs"
LOADED_IN_BATCH = f"{FCT_ORDERS}.loaded_in_batch"
_RUN_SCHEMA = (
    "run_no int, table_name string, outcome string, rows_read bigint, rows_dropped bigint, "
    "values_defaulted bigint, rows_written bigint, rows_stored bigint, error_text string"
)


class Counters(NamedTuple):
    """Row counts for one table load: read, dropped, assigned a default email or rate, and written."""

    read: int
    dropped: int
    defaulted: int
    written: int


def load_dim_customers(
    spark: SparkSession, source: SourceLike, target: str | None = None
) -> DataFrame:
    """Clean the raw customers, overwrite ``dim_customers`` and return the table.

    The run is logged and recorded in ``load_runs``, even if it fails.
    """
    return _load_and_record_run(Warehouse(spark, target), source, DIM_CUSTOMERS)


def load_fct_orders(
    spark: SparkSession, source: SourceLike, target: str | None = None
) -> DataFrame:
    """Clean the raw orders, convert them to USD, overwrite ``fct_orders`` and return the table.

    The run is logged and recorded in ``load_runs``, even if it fails.
    """
    return _load_and_record_run(Warehouse(spark, target), source, FCT_ORDERS)


def load_run_history(spark: SparkSession, warehouse: str) -> DataFrame:
    """List the single-table load runs with their row counts or failure reasons."""
    return Warehouse(spark, warehouse).read(LOAD_RUNS).orderBy("run_no")


def open_initialized_warehouse(
    spark: SparkSession, source: SourceLike, target: str | None, *tables: str
) -> Warehouse:
    """Open a warehouse for an incremental job, running an initial load for any missing ``tables``."""
    warehouse = Warehouse(spark, target)

    def stage_table(table: str) -> None:
        if table == DIM_CUSTOMERS:
            stage_dimension(
                warehouse,
                cleaning.clean_customers(read_table(spark, source, "raw_customers")),
            )
        else:
            rates = read_table(spark, source, "exchange_rates")
            stage_facts(
                warehouse,
                cleaning.clean_orders(read_table(spark, source, "raw_orders"), rates),
                rates,
            )

    if missing_tables := [table for table in tables if table not in warehouse]:
        run_in_parallel(
            spark, *[partial(stage_table, table) for table in missing_tables]
        )
        warehouse.commit()
    return warehouse


def etl_full_refresh(
    spark: SparkSession, source: SourceLike, target: str | None = None
) -> DataFrame:
    """Atomically replace ``dim_customers`` and ``fct_orders``, and return the run's counters.

    Both tables are published in one commit, so a failed or interrupted run changes nothing.
    Exceptions are logged and re-raised.
    """
    try:
        warehouse = Warehouse(spark, target)
        log.info(
            "Full refresh of %s from %s started", warehouse.location, describe(source)
        )
        tables = {
            name: read_table(spark, source, name)
            for name in ("raw_customers", "raw_orders", "exchange_rates")
        }
        load_tasks = [
            partial(loader, warehouse, tables)
            for loader in (_load_dimension, _load_facts)
        ]
        customer_counts, order_counts, rate_count = run_in_parallel(
            spark, *load_tasks, tables["exchange_rates"].count
        )
        warehouse.commit()
    except Exception:
        log.exception("Full refresh failed; the stored tables are as they were")
        raise
    counters = {
        "customers_read": customer_counts.read,
        "orders_read": order_counts.read,
        "rates_read": rate_count,
        "duplicates_removed": customer_counts.dropped,
        "emails_filled": customer_counts.defaulted,
        "orders_rejected": order_counts.dropped,
        "orders_kept": order_counts.read - order_counts.dropped,
        "rates_defaulted": order_counts.defaulted,
        "customers_written": customer_counts.written,
        "orders_written": order_counts.written,
    }
    for name, value in counters.items():
        log.info("%s: %d", name, value)
    log.info("Full refresh succeeded")
    return create_literal_df(
        spark, [counters.values()], ", ".join(f"{name} bigint" for name in counters)
    )


def stage_dimension(warehouse: Warehouse, customers: DataFrame) -> None:
    """Stage a rebuilt customer dimension and reset its record of applied changes."""
    warehouse.replace(DIM_CUSTOMERS, customers)
    warehouse.forget(APPLIED_CHANGES[DIM_CUSTOMERS])


def stage_facts(warehouse: Warehouse, facts: DataFrame, rates: DataFrame) -> None:
    """Stage a rebuilt fact table and its rates, resetting applied changes, corrections and the order file manifest."""
    run_in_parallel(
        warehouse.spark,
        lambda: warehouse.replace(FCT_ORDERS, facts),
        lambda: stage_rates(warehouse, rates),
    )
    warehouse.forget(APPLIED_CHANGES[FCT_ORDERS])
    warehouse.forget(ORDER_FILE_MANIFEST)
    warehouse.progress[LOADED_IN_BATCH] = warehouse.version + 1


def stage_rates(warehouse: Warehouse, rates: DataFrame) -> None:
    """Stage the exchange rates used by the fact table, with no corrections applied."""
    uncorrected = rates.selectExpr(
        *RATE_SCHEMA,
        "NULL::BIGINT AS correction_id",
        "NULL::TIMESTAMP_NTZ AS published_at",
    )
    warehouse.replace(FACT_RATES, uncorrected)


def _load_and_record_run(
    warehouse: Warehouse, source: SourceLike, table: str
) -> DataFrame:
    loader = _load_dimension if table == DIM_CUSTOMERS else _load_facts
    try:
        counters = loader(warehouse, source)
        _commit_run(warehouse, table, "succeeded", *counters, counters.written, None)
    except Exception as error:
        log.exception(
            "Loading %s into %s failed; the stored table is as it was",
            table,
            warehouse.location,
        )
        # Reopen the warehouse so the staged changes are not committed.
        reopened = Warehouse(warehouse.spark, warehouse.location)
        rows_stored = reopened.read(table).count() if table in reopened else 0
        _commit_run(
            reopened,
            table,
            "failed",
            *[None] * len(Counters._fields),
            rows_stored,
            str(error).split("\n")[0],
        )
        raise
    log.info(
        "Loaded %d rows into %s in %s", counters.written, table, warehouse.location
    )
    return warehouse.read(table)


def _commit_run(warehouse: Warehouse, *record) -> None:
    warehouse.progress[LOAD_RUNS] = run_no = warehouse.progress.get(LOAD_RUNS, 0) + 1
    warehouse.append(
        LOAD_RUNS, create_literal_df(warehouse.spark, [(run_no, *record)], _RUN_SCHEMA)
    )
    warehouse.commit()


def _load_dimension(warehouse: Warehouse, source: SourceLike) -> Counters:
    customers = read_table(warehouse.spark, source, "raw_customers")
    observation = Observation()
    # Observe output metrics in the write tasks, where retries do not cause double counting.
    deduplicated = cleaning.deduplicate_customers(customers).observe(
        observation,
        F.count("*").alias("rows"),
        F.count_if(F.isnull("email")).alias("filled"),
    )
    rows_read, _ = run_in_parallel(
        warehouse.spark,
        customers.count,
        lambda: stage_dimension(warehouse, cleaning.normalize_contacts(deduplicated)),
    )
    return Counters(
        rows_read,
        rows_read - observation.get["rows"],
        observation.get["filled"],
        observation.get["rows"],
    )


def _load_facts(warehouse: Warehouse, source: SourceLike) -> Counters:
    spark = warehouse.spark
    observation = Observation()
    orders = read_table(spark, source, "raw_orders")
    rates = read_table(spark, source, "exchange_rates")
    converted_orders = partition_by_month(
        cleaning.convert_orders_to_usd(orders, rates)
    ).observe(
        observation,
        F.count("*").alias("rows"),
        F.count_if(cleaning.uses_default_rate()).alias("defaulted"),
    )
    counts_df = orders.agg(F.count("*"), F.count_if(~is_positive("total_amount")))
    input_counts, _ = run_in_parallel(
        spark,
        counts_df.first,
        lambda: stage_facts(
            warehouse, cleaning.select_fact_columns(converted_orders), rates
        ),
    )
    return Counters(
        *input_counts, observation.get["defaulted"], observation.get["rows"]
    )
