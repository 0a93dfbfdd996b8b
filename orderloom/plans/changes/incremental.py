"""Load the warehouse incrementally, applying each period's changes and rate corrections in a single commit."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.functions.dates import date_literal
from orderloom.functions.money import to_dollars_or_zero, exact_sum
from orderloom.functions.values import flag, null_to_zero
from orderloom.operators.joins import combine_aggregates
from orderloom.plans.changes.applied import with_change_flags
from orderloom.plans.changes.corrections import apply_corrections
from orderloom.plans.changes.merges import merge_customers, merge_orders
from orderloom.plans.changes.rates import read_merged_rates
from orderloom.plans.changes.report import LIFETIME_VALUE, stage_report
from orderloom.plans.load.refresh import open_initialized_warehouse
from orderloom.session import run_in_parallel
from orderloom.sources.schemas import DIM_CUSTOMERS, FACT_RATES, FCT_ORDERS
from orderloom.sources.scratch import materialize
from orderloom.sources.tables import SourceLike, read_table
from orderloom.sources.warehouse import Warehouse

RUN_TOTALS = "incremental_runs"
_FEED_BY_TABLE = {DIM_CUSTOMERS: "customer_updates", FCT_ORDERS: "order_updates"}
_ARRIVAL_TIME_COLUMNS = {
    "customer_updates": "received_at",
    "order_updates": "received_at",
    "rate_corrections": "published_at",
}


def apply_arrivals(
    spark: SparkSession,
    source: SourceLike,
    target: str | None = None,
    *,
    run_no: int = 1,
) -> DataFrame:
    """Apply one period's changes and corrections to the warehouse and return the control totals for all runs.

    The source's two feeds and its corrections only need to contain that period's records. The dimension, facts,
    rates and lifetime value report are updated atomically. Records older than those already applied are
    ignored, and such feed changes are counted as ``stale_changes``. Runs are therefore idempotent; a rerun
    keeps the control totals from the original run.
    """
    warehouse = open_initialized_warehouse(
        spark, source, target, DIM_CUSTOMERS, FCT_ORDERS
    )
    feeds = {
        table: read_table(spark, source, feed) for table, feed in _FEED_BY_TABLE.items()
    }
    stale_updates = [
        with_change_flags(warehouse, table, feed)
        .filter("_is_stale")
        .select("update_id")
        .distinct()
        for table, feed in feeds.items()
    ]

    def update_facts() -> DataFrame:
        corrections = read_table(spark, source, "rate_corrections")
        rates = materialize(
            apply_corrections(read_merged_rates(warehouse, source), corrections)
        )
        fact_customer_ids = merge_orders(warehouse, feeds[FCT_ORDERS], rates)
        warehouse.replace(FACT_RATES, rates)
        return fact_customer_ids

    dim_customer_ids, fact_customer_ids = run_in_parallel(
        spark, lambda: merge_customers(warehouse, feeds[DIM_CUSTOMERS]), update_facts
    )
    stage_report(warehouse, dim_customer_ids.union(fact_customer_ids))
    if (
        RUN_TOTALS not in warehouse
        or warehouse.read(RUN_TOTALS).filter(F.col("run_no") == run_no).isEmpty()
    ):
        warehouse.append(
            RUN_TOTALS,
            _compute_control_totals(warehouse, run_no, DataFrame.union(*stale_updates)),
        )
    warehouse.commit()
    return warehouse.read(RUN_TOTALS)


def run_incremental_loads(
    spark: SparkSession,
    source: SourceLike,
    target: str | None = None,
    *,
    period_starts: Sequence[str] = ("2025-01-11", "2025-01-21"),
) -> DataFrame:
    """Process a backlog with one run of ``apply_arrivals`` per period and return the control totals.

    The first period ends before the earliest date in ``period_starts``, and the last is open-ended.
    """
    starts = [
        date_literal(day).cast("timestamp_ntz")
        for day in sorted(period_starts, key=date.fromisoformat)
    ]
    location = open_initialized_warehouse(
        spark, source, target, DIM_CUSTOMERS, FCT_ORDERS
    ).location
    tables = {
        name: read_table(spark, source, name)
        for name in (*_ARRIVAL_TIME_COLUMNS, "exchange_rates")
    }
    for run_no in range(1, len(starts) + 2):
        batch = {
            name: tables[name].filter(
                sum((flag(F.col(arrival_col) >= start) for start in starts), F.lit(1))
                == run_no
            )
            for name, arrival_col in _ARRIVAL_TIME_COLUMNS.items()
        }
        apply_arrivals(spark, tables | batch, location, run_no=run_no)
    return Warehouse(spark, location).read(RUN_TOTALS)


def _compute_control_totals(
    warehouse: Warehouse, run_no: int, stale_updates: DataFrame
) -> DataFrame:
    return combine_aggregates(
        stale_updates.agg(
            F.lit(run_no).alias("run_no"), F.count("*").alias("stale_changes")
        ),
        warehouse.read(DIM_CUSTOMERS).agg(F.count("*").alias("dimension_rows")),
        warehouse.read(FCT_ORDERS).agg(
            F.count("*").alias("fact_rows"),
            to_dollars_or_zero(exact_sum()).alias("fact_usd"),
        ),
        warehouse.read(LIFETIME_VALUE).agg(
            null_to_zero(F.sum("total_orders_placed")).alias("reported_orders"),
            to_dollars_or_zero(exact_sum("lifetime_value_usd")).alias("reported_usd"),
        ),
    )
