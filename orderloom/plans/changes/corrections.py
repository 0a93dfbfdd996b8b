"""Apply late or revised exchange rates and restate the facts that depend on them."""

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.functions.dates import coerce_timestamp, month_start
from orderloom.functions.money import to_dollars, exact_sum
from orderloom.functions.orders import order_month
from orderloom.functions.values import is_positive
from orderloom.operators.joins import lookup_join
from orderloom.operators.ranking import first_per_group
from orderloom.plans.changes.applied import split_by_applied_changes
from orderloom.plans.changes.erasure import nullify_erased_customer_ids
from orderloom.plans.changes.rates import RATE_KEY, reconstruct_orders, revalue_facts
from orderloom.plans.cleaning import (
    clean_orders,
    filter_loadable_orders,
    parse_rate_quotes,
)
from orderloom.plans.load.refresh import open_initialized_warehouse
from orderloom.sources.parts import file_month_partition
from orderloom.sources.schemas import (
    FACT_RATES,
    FCT_ORDERS,
    ORDER_FILE_MANIFEST,
    RATE_SCHEMA,
)
from orderloom.sources.scratch import materialize
from orderloom.sources.tables import SourceLike, read_table
from orderloom.sources.warehouse import Warehouse

_MONTH_PATTERN = re.compile(r"\d{4}-(0[1-9]|1[0-2])")


def apply_corrections(rates: DataFrame, corrections: DataFrame) -> DataFrame:
    """Replace the rates for each corrected key with its most recently published valid correction.

    Corrected rows carry their ``correction_id`` and ``published_at``. Corrections already in ``rates``
    are ranked together with the new ones, so the operation is idempotent and order-independent.
    """
    columns = [*RATE_SCHEMA, "correction_id", "published_at"]
    combined = rates.unionByName(corrections, allowMissingColumns=True).select(*columns)
    combined = combined.withColumn("order_date", coerce_timestamp("date"))
    is_correction = F.isnotnull("correction_id")
    is_valid = (
        is_positive("rate_to_usd")
        & (F.col("currency") != "")
        & F.isnotnull("order_date")
    )
    newest_first = [F.desc("published_at"), F.desc("correction_id")]
    latest_corrections = first_per_group(
        combined.filter(is_correction & is_valid), RATE_KEY, newest_first
    )
    uncorrected = lookup_join(
        combined.filter(~is_correction),
        latest_corrections.select(RATE_KEY),
        RATE_KEY,
        "left_anti",
    )
    return uncorrected.unionByName(latest_corrections).select(*columns)


def restate_fct_orders(
    spark: SparkSession, source: SourceLike, target: str | None = None
) -> DataFrame:
    """Revalue the stored facts at the corrected source rates and return the impact of each corrected rate.

    Revaluation starts from the stored rows, so merged changes and erasures are preserved. The result matches a
    load at the new rates, even if source rates have been revised or duplicated since the last load.
    The new rates are stored as ``fct_orders_rates``.
    """
    warehouse = open_initialized_warehouse(spark, source, target, FCT_ORDERS)
    old_facts = warehouse.read(FCT_ORDERS)
    rates = materialize(_read_corrected_rates(warehouse, source))
    revalue_facts(warehouse, rates)
    # Persist corrections even if no rate changed, so they take precedence over older, late-arriving corrections.
    warehouse.replace(FACT_RATES, rates)
    warehouse.commit()
    return _summarize_correction_impact(old_facts, warehouse.read(FCT_ORDERS), rates)


def backfill_fact_months(
    spark: SparkSession,
    source: SourceLike,
    target: str | None = None,
    *,
    first_month: str = "2024-10",
    last_month: str = "2024-12",
) -> DataFrame:
    """Backfill a range of months from the raw orders at corrected rates and return monthly totals.

    The facts are partitioned by month, and partitions outside the range are not rewritten.
    Orders modified by the change feed keep their merged state, and erased customers stay erased.
    Order files must be appended again to restore their orders in the rebuilt months.
    """
    if (
        not (
            _MONTH_PATTERN.fullmatch(first_month)
            and _MONTH_PATTERN.fullmatch(last_month)
        )
        or first_month > last_month
    ):
        raise ValueError(
            f"expected a range of YYYY-MM months, got {first_month!r} to {last_month!r}"
        )
    warehouse = open_initialized_warehouse(spark, source, target, FCT_ORDERS)

    def in_range(date_col: str) -> Column:
        # Parseable dates sort lexicographically, and a string comparison allows predicate pushdown.
        return (
            F.col(date_col).between(f"{first_month}-01", f"{last_month}-32")
            & coerce_timestamp(date_col).isNotNull()
        )

    old_rates = warehouse.read(FACT_RATES)
    new_rates = _read_corrected_rates(warehouse, source)
    warehouse.replace(
        FACT_RATES,
        old_rates.filter(~in_range("date")).unionByName(
            new_rates.filter(in_range("date"))
        ),
    )

    partition_filter = file_month_partition().between(first_month, last_month)
    files_to_rewrite = warehouse.files_holding(
        FCT_ORDERS, lambda facts: facts.filter(partition_filter)
    )
    raw_orders = filter_loadable_orders(
        read_table(spark, source, "raw_orders").filter(in_range("order_date"))
    )
    merged_facts, _ = split_by_applied_changes(
        warehouse, FCT_ORDERS, warehouse.read(FCT_ORDERS, files_to_rewrite)
    )
    _, unchanged_orders = split_by_applied_changes(warehouse, FCT_ORDERS, raw_orders)
    orders = nullify_erased_customer_ids(warehouse, unchanged_orders)
    orders = orders.unionByName(
        reconstruct_orders(merged_facts, old_rates), allowMissingColumns=True
    )
    warehouse.rewrite(
        FCT_ORDERS,
        files_to_rewrite,
        clean_orders(orders, warehouse.read(FACT_RATES)),
        fold=False,
    )
    warehouse.forget(ORDER_FILE_MANIFEST)
    warehouse.commit()

    month = order_month()
    return (
        warehouse.read(FCT_ORDERS)
        .groupBy(month_start("order_date").alias("order_date"))
        .agg(
            F.count("*").alias("fact_rows"),
            F.count_distinct("customer_id").alias("customers"),
            to_dollars(exact_sum()).alias("usd_total"),
        )
        .select(
            month.alias("order_month"),
            month.between(first_month, last_month).alias("rebuilt"),
            "*",
        )
        .drop("order_date")
    )


def _read_corrected_rates(warehouse: Warehouse, source: SourceLike) -> DataFrame:
    """Read the source rates and apply both the source's corrections and those already stored."""
    rates, corrections = (
        read_table(warehouse.spark, source, name)
        for name in ("exchange_rates", "rate_corrections")
    )
    applied = warehouse.read(FACT_RATES).filter(F.isnotnull("correction_id"))
    return apply_corrections(
        applied.unionByName(rates.select(*RATE_SCHEMA), allowMissingColumns=True),
        corrections,
    )


def _summarize_correction_impact(
    old_facts: DataFrame, new_facts: DataFrame, rates: DataFrame
) -> DataFrame:
    keys = ["currency", "rate_date"]

    def aggregate_by_rate(facts: DataFrame, suffix: str) -> DataFrame:
        return (
            facts.groupBy(RATE_KEY)
            .agg(F.count("*"), to_dollars(exact_sum()))
            .toDF(*keys, f"rows_{suffix}", f"usd_{suffix}")
        )

    corrected = parse_rate_quotes(rates.filter(F.isnotnull("correction_id"))).toDF(
        *keys, "new_rate"
    )
    joined = corrected.join(aggregate_by_rate(old_facts, "before"), keys).join(
        aggregate_by_rate(new_facts, "after"), keys
    )
    return joined.select(
        *corrected.columns, "rows_before", "rows_after", "usd_before", "usd_after"
    )
