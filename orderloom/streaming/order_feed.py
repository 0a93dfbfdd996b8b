"""Streaming views of the order change feed: a deduplicated log, hourly quality metrics, and revenue by status."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.functions.dates import to_calendar_date, duration, hour_start
from orderloom.functions.money import to_dollars, exact_sum, multiply_total
from orderloom.functions.orders import order_defect_conditions
from orderloom.functions.values import flag
from orderloom.operators.merge import filter_by_keys
from orderloom.operators.quality import replace_nan_with_null
from orderloom.plans.changes.feeds import (
    build_facts_from_changes,
    is_delete,
    get_latest_changes,
)
from orderloom.session import cached
from orderloom.sources.tables import SourceLike, read_table, stream_table
from orderloom.sources.warehouse import Warehouse
from orderloom.streaming.runner import run_stream
from orderloom.streaming.state import (
    deduplicate_changes,
    read_state_table,
    accumulate_totals,
)

ORDER_CHANGE_LOG = "order_change_log"
HOURLY_ORDER_QUALITY = "hourly_order_quality"
REVENUE_BY_STATUS = "revenue_by_status"
_COUNTED_CHANGES = "hourly_order_quality_counted"
_ORDER_CONTRIBUTIONS = "revenue_by_status_orders"


def stream_dedup_order_updates(
    spark: SparkSession,
    source: SourceLike,
    target: str | None = None,
    *,
    late_after_hours: int = 1,
    interval: str | None = None,
) -> DataFrame:
    """Append deduplicated order changes to ``order_change_log``, flagging late arrivals."""

    def append_new_changes(batch_df: DataFrame, warehouse: Warehouse) -> None:
        change_log = read_state_table(warehouse, ORDER_CHANGE_LOG, batch_df)
        with cached(batch_df):
            warehouse.append(
                ORDER_CHANGE_LOG, deduplicate_changes(batch_df, change_log)
            )

    is_late = F.col("received_at") - F.col("changed_at") > duration(
        hours=late_after_hours
    )
    feed = replace_nan_with_null(
        stream_table(spark, source, "order_updates")
    ).withColumn("is_late", is_late)
    return run_stream(
        ORDER_CHANGE_LOG, feed, append_new_changes, target, interval
    ).read(ORDER_CHANGE_LOG)


def stream_hourly_order_quality(
    spark: SparkSession,
    source: SourceLike,
    target: str | None = None,
    *,
    interval: str | None = None,
) -> DataFrame:
    """Maintain order quality metrics per hour of ``changed_at`` in ``hourly_order_quality``.

    Changes are deduplicated and grouped by event time. Deletes carry no order data and are excluded.
    """

    def count_new_changes(batch_df: DataFrame, warehouse: Warehouse) -> None:
        counted_ids = read_state_table(
            warehouse, _COUNTED_CHANGES, batch_df.select("update_id")
        )
        with cached(batch_df), cached(
            deduplicate_changes(batch_df, counted_ids)
        ) as new_changes:
            totals = accumulate_totals(
                warehouse,
                HOURLY_ORDER_QUALITY,
                new_changes.drop("update_id"),
                ["hour_start"],
            )
            warehouse.replace(HOURLY_ORDER_QUALITY, totals)
            warehouse.append(
                _COUNTED_CHANGES, new_changes.select("update_id"), "update_id"
            )

    flagged_changes = (
        stream_table(spark, source, "order_updates")
        .filter(~is_delete())
        .select(
            "update_id",
            hour_start("changed_at").alias("hour_start"),
            F.lit(1).alias("total_changes"),
            *[
                flag(condition).alias(f"{name}_count")
                for name, condition in order_defect_conditions().items()
            ],
        )
    )
    warehouse = run_stream(
        HOURLY_ORDER_QUALITY, flagged_changes, count_new_changes, target, interval
    )
    return warehouse.read(HOURLY_ORDER_QUALITY)


def stream_revenue_by_status(
    spark: SparkSession,
    source: SourceLike,
    target: str | None = None,
    *,
    interval: str | None = None,
) -> DataFrame:
    """Maintain revenue per order day and status in ``revenue_by_status``.

    Each order's contribution is appended to a state table with its latest change. When a newer change
    updates, settles or deletes the order, the old contribution is retracted and the new one added.
    """
    rates = read_table(spark, source, "exchange_rates")

    def get_latest_per_order(changes: DataFrame) -> DataFrame:
        return get_latest_changes(changes, ["order_id"])

    def process_batch(batch_df: DataFrame, warehouse: Warehouse) -> None:
        with cached(get_latest_per_order(batch_df)) as changes:
            incoming = _compute_order_contributions(changes, rates)
            stored = filter_by_keys(
                read_state_table(warehouse, _ORDER_CONTRIBUTIONS, incoming),
                changes.select("order_id"),
            )
            with cached(get_latest_per_order(stored)) as old, cached(
                get_latest_per_order(incoming.unionByName(old))
            ) as new:
                _update_revenue_totals(warehouse, old, new)
                warehouse.append(
                    _ORDER_CONTRIBUTIONS, new, "order_id", condense=get_latest_per_order
                )

    feed = stream_table(spark, source, "order_updates")
    warehouse = run_stream(REVENUE_BY_STATUS, feed, process_batch, target, interval)
    return warehouse.read(REVENUE_BY_STATUS).withColumn(
        "usd_total", to_dollars("usd_total")
    )


def _update_revenue_totals(
    warehouse: Warehouse, old_contributions: DataFrame, new_contributions: DataFrame
) -> None:
    group_keys = ["order_day", "status"]
    retractions = old_contributions.withColumns(
        {"fact_rows": -F.col("fact_rows"), "usd_total": multiply_total("usd_total", -1)}
    )
    deltas = new_contributions.unionByName(retractions).select(
        *group_keys, "fact_rows", "usd_total"
    )
    totals = accumulate_totals(warehouse, REVENUE_BY_STATUS, deltas, group_keys)
    warehouse.replace(REVENUE_BY_STATUS, totals.filter(F.col("fact_rows") > 0))


def _compute_order_contributions(changes: DataFrame, rates: DataFrame) -> DataFrame:
    """Return one row per change with the order's resulting revenue contribution, or nulls if it has none."""
    contributions = (
        build_facts_from_changes(changes, rates)
        .groupBy(
            "order_id", to_calendar_date("order_date").alias("order_day"), "status"
        )
        .agg(F.count("*").alias("fact_rows"), exact_sum().alias("usd_total"))
    )
    return changes.select("order_id", "changed_at", "update_id").join(
        contributions, "order_id", "left"
    )
