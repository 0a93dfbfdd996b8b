"""Streaming alert on new orders that remain pending past their deadline."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.functions.dates import duration
from orderloom.functions.orders import PENDING, has_status
from orderloom.operators.joins import distinct_keys, lookup_join
from orderloom.operators.merge import KeyedRows, filter_by_keys
from orderloom.operators.ranking import first_per_group
from orderloom.plans.changes.feeds import is_delete, is_insert
from orderloom.session import cached
from orderloom.sources.tables import SourceLike, stream_table
from orderloom.sources.warehouse import Warehouse
from orderloom.streaming.runner import run_stream
from orderloom.streaming.state import (
    advance_max_event_time,
    compact_for_write,
    read_state_table,
)

OVERDUE_ORDERS = "overdue_orders"
_MILESTONES = "overdue_orders_milestones"
_WAITING_ORDERS = "overdue_orders_waiting"


def stream_overdue_pending_orders(
    spark: SparkSession,
    source: SourceLike,
    target: str | None = None,
    *,
    deadline_hours: int = 48,
    interval: str | None = None,
) -> DataFrame:
    """Maintain ``overdue_orders``: orders placed as pending and not settled by their deadline.

    An order is settled by the first subsequent change that deletes it or sets another status. Orders
    settled after the deadline remain in the table with their ``settled_at``. Changes with a null order
    ID are ignored and do not advance the feed's maximum event time.
    """
    deadline = F.col("placed_at") + duration(hours=deadline_hours)

    def process_batch(batch_df: DataFrame, warehouse: Warehouse) -> None:
        with cached(batch_df):
            max_event_time = advance_max_event_time(
                warehouse, f"{OVERDUE_ORDERS}.clock", batch_df
            )
            _detect_overdue_orders(
                warehouse,
                batch_df.filter("places OR settles"),
                F.coalesce("settled_at", max_event_time) > deadline,
            )

    changes = (
        stream_table(spark, source, "order_updates")
        .filter(F.isnotnull("order_id"))
        .select(
            "order_id",
            "customer_id",
            "changed_at",
            "update_id",
            is_insert().alias("places"),
            has_status(PENDING).alias("is_pending"),
            (is_delete() | (F.isnotnull("status") & ~has_status(PENDING))).alias(
                "settles"
            ),
        )
    )
    return run_stream(OVERDUE_ORDERS, changes, process_batch, target, interval).read(
        OVERDUE_ORDERS
    )


def _detect_overdue_orders(
    warehouse: Warehouse, events: DataFrame, is_overdue: Column
) -> None:
    """Re-evaluate orders with new insert or settlement events, and buffered orders awaiting their deadline.

    A late change can alter which insert came first, so each affected order is recomputed from all its events.
    """
    warehouse.append(_MILESTONES, events, "order_id")
    affected_ids = distinct_keys(events, "order_id")
    recomputed = _get_initially_pending_orders(
        filter_by_keys(warehouse.read(_MILESTONES), affected_ids)
    )
    buffered = read_state_table(warehouse, _WAITING_ORDERS, recomputed).join(
        affected_ids, "order_id", "left_anti"
    )

    warehouse.declare(OVERDUE_ORDERS, recomputed.schema)
    with cached(recomputed.unionByName(buffered)) as candidates:
        warehouse.replace(
            _WAITING_ORDERS,
            compact_for_write(candidates.filter(F.isnull("settled_at") & ~is_overdue)),
        )
        overdue = candidates.filter(is_overdue)
        changed_ids = affected_ids.union(overdue.select("order_id")).distinct()
        KeyedRows(warehouse, OVERDUE_ORDERS, changed_ids).replace_with(overdue)


def _get_initially_pending_orders(events: DataFrame) -> DataFrame:
    """Return orders whose first insert is pending, with their placement and earliest settlement times."""
    placements = (
        first_per_group(
            events.filter("places"), ["order_id"], ["changed_at", "update_id"]
        )
        .filter("is_pending")
        .selectExpr(
            "order_id",
            "customer_id",
            "changed_at AS placed_at",
            "update_id AS placed_by",
        )
    )
    is_after_placement = F.expr(
        "changed_at > placed_at OR (changed_at = placed_at AND update_id > placed_by)"
    )
    settlement_events = lookup_join(
        events.filter("settles"),
        placements.drop("customer_id"),
        ["order_id"],
        "left_semi",
        condition=is_after_placement,
    )
    settlements = settlement_events.groupBy("order_id").agg(
        F.min("changed_at").alias("settled_at")
    )
    return placements.join(settlements, "order_id", "left").drop("placed_by")
