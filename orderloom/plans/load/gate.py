"""A full refresh gated by data quality checks (write-audit-publish)."""

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from orderloom.functions.orders import is_base_currency
from orderloom.operators.quality import find_orphans, find_duplicate_keys
from orderloom.plans.cleaning import (
    select_fact_columns,
    clean_customers,
    convert_orders_to_usd,
    uses_default_rate,
)
from orderloom.plans.load.refresh import stage_dimension, stage_facts
from orderloom.session import run_in_parallel
from orderloom.sources.frames import create_literal_df
from orderloom.sources.parts import partition_by_month
from orderloom.sources.schemas import DIM_CUSTOMERS, FCT_ORDERS
from orderloom.sources.tables import SourceLike, read_table
from orderloom.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

REFRESH_CHECKS = "refresh_checks"
_CHECK_SCHEMA = (
    "check_name string, checked_rows bigint, failed_rows bigint, limit_pct int, "
    "passed boolean, published boolean"
)


def quality_gated_refresh(
    spark: SparkSession,
    source: SourceLike,
    target: str | None = None,
    *,
    limit_pct: int = 5,
    defaulted_rate_limit_pct: int = 10,
) -> DataFrame:
    """Stage a full refresh, and publish both tables only if five quality checks pass.

    The checks count null signup dates, null order dates, orders with duplicate ids, orphaned orders,
    and foreign currency orders converted at the default rate. A check passes if its percentage of
    failed rows does not exceed its limit. Results are written to ``refresh_checks`` either way.
    """
    staging_warehouse = Warehouse(spark, target)
    results = []
    for name, (checked_rows, failed_rows) in _stage_and_check(
        staging_warehouse, source
    ).items():
        limit = defaulted_rate_limit_pct if name == "rate_defaulted" else limit_pct
        results.append(
            (
                name,
                checked_rows,
                failed_rows,
                limit,
                100 * failed_rows <= limit * checked_rows,
            )
        )
    failures = [name for name, *_, passed in results if not passed]
    if failures:
        log.warning("Refresh withheld; failed checks: %s", ", ".join(failures))

    # Reopen the warehouse on failure so the staged tables are not committed.
    warehouse = (
        Warehouse(spark, staging_warehouse.location) if failures else staging_warehouse
    )
    rows = [(*result, not failures) for result in results]
    warehouse.replace(REFRESH_CHECKS, create_literal_df(spark, rows, _CHECK_SCHEMA))
    warehouse.commit()
    return warehouse.read(REFRESH_CHECKS)


def _stage_and_check(
    warehouse: Warehouse, source: SourceLike
) -> dict[str, tuple[int, int]]:
    """Stage both tables without committing, and return the checked and failed row counts for each check."""
    spark = warehouse.spark
    dimension_observation = Observation()
    fact_observation = Observation()
    customers = clean_customers(read_table(spark, source, "raw_customers")).observe(
        dimension_observation,
        F.count("*").alias("rows"),
        F.count_if(F.isnull("signup_date")).alias("undated"),
    )
    rates = read_table(spark, source, "exchange_rates")
    converted_orders = partition_by_month(
        convert_orders_to_usd(read_table(spark, source, "raw_orders"), rates)
    ).observe(
        fact_observation,
        F.count("*").alias("rows"),
        F.count_if(F.isnull("order_date")).alias("undated"),
        F.count_if(uses_default_rate() & ~is_base_currency()).alias("defaulted"),
    )
    run_in_parallel(
        spark,
        lambda: stage_dimension(warehouse, customers),
        lambda: stage_facts(warehouse, select_fact_columns(converted_orders), rates),
    )

    staged_facts = warehouse.read(FCT_ORDERS)
    duplicate_keys = find_duplicate_keys(
        staged_facts.filter(F.col("order_id").isNotNull()), "order_id"
    )
    orders_per_customer = staged_facts.groupBy("customer_id").count()
    orphans = find_orphans(
        orders_per_customer, warehouse.read(DIM_CUSTOMERS), "customer_id"
    )
    duplicate_total, orphan_total = run_in_parallel(
        spark,
        duplicate_keys.agg(F.sum("occurrence_count")).first,
        orphans.agg(F.sum("count")).first,
    )
    dimension_metrics = dimension_observation.get
    fact_metrics = fact_observation.get
    return {
        "customer_undated": (dimension_metrics["rows"], dimension_metrics["undated"]),
        "order_undated": (fact_metrics["rows"], fact_metrics["undated"]),
        "order_id_repeated": (fact_metrics["rows"], duplicate_total[0] or 0),
        "order_orphaned": (fact_metrics["rows"], orphan_total[0] or 0),
        "rate_defaulted": (fact_metrics["rows"], fact_metrics["defaulted"]),
    }
