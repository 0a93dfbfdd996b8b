"""Streaming alert on new orders with no matching customer record."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.functions.dates import duration
from orderloom.operators.joins import distinct_keys, lookup_join
from orderloom.operators.merge import KeyedRows
from orderloom.operators.quality import find_orphans
from orderloom.plans.changes.feeds import is_delete, is_insert
from orderloom.session import cached
from orderloom.sources.tables import SourceLike, read_table, stream_table
from orderloom.sources.warehouse import Warehouse
from orderloom.streaming.runner import run_stream
from orderloom.streaming.state import (
    advance_max_event_time,
    compact_for_write,
    read_state_table,
)

ORPHAN_ORDERS = "orphan_orders"
_ANNOUNCED_CUSTOMERS = "orphan_orders_customers"
_WAITING_ORDERS = "orphan_orders_waiting"


def stream_orphan_orders(
    spark: SparkSession,
    source: SourceLike,
    target: str | None = None,
    *,
    grace_hours: int = 24,
    interval: str | None = None,
) -> DataFrame:
    """Maintain ``orphan_orders``: new orders with no matching customer within the grace period.

    An order is matched if its customer exists in ``raw_customers``, or appears in the customer feed
    at most ``grace_hours`` after the order. An unmatched order is buffered until event time in both
    feeds passes that deadline. A late-arriving customer change can still retract the alert.
    """
    raw_customer_ids = read_table(spark, source, "raw_customers").select("customer_id")
    deadline = F.col("changed_at") + duration(hours=grace_hours)

    def process_batch(batch_df: DataFrame, warehouse: Warehouse) -> None:
        with cached(batch_df):
            _detect_orphan_orders(
                warehouse,
                batch_df.filter("is_order"),
                batch_df.filter("NOT is_order"),
                raw_customer_ids,
                deadline,
            )

    common_cols = ["update_id", "change_type", "changed_at", "customer_id"]
    orders = stream_table(spark, source, "order_updates").select(
        *common_cols, "order_id", F.lit(True).alias("is_order")
    )
    customers = stream_table(spark, source, "customer_updates").select(
        *common_cols, F.lit(False).alias("is_order")
    )
    feeds = orders.unionByName(customers, allowMissingColumns=True)
    return run_stream(ORPHAN_ORDERS, feeds, process_batch, target, interval).read(
        ORPHAN_ORDERS
    )


def _detect_orphan_orders(
    warehouse: Warehouse,
    order_feed: DataFrame,
    customer_feed: DataFrame,
    raw_customer_ids: DataFrame,
    deadline: Column,
) -> None:
    max_order_time = advance_max_event_time(
        warehouse, f"{ORPHAN_ORDERS}.order_clock", order_feed
    )
    max_customer_time = advance_max_event_time(
        warehouse, f"{ORPHAN_ORDERS}.customer_clock", customer_feed
    )
    is_past_deadline = (
        (deadline < max_order_time) & (deadline < max_customer_time)
    ).eqNullSafe(True)

    batch_customers = _get_first_announcements(
        customer_feed.filter(~is_delete()).withColumnRenamed(
            "changed_at", "announced_at"
        )
    )
    warehouse.append(_ANNOUNCED_CUSTOMERS, batch_customers)
    new_orders = order_feed.filter(is_insert()).select(
        "update_id", "order_id", "customer_id", "changed_at"
    )
    candidates = new_orders.unionByName(
        read_state_table(warehouse, _WAITING_ORDERS, new_orders)
    )

    # Filter the customer tables to the candidates' join keys on read to avoid shuffling them in full.
    lookup_keys = distinct_keys(candidates, "customer_id")
    raw_matches = lookup_join(
        raw_customer_ids, lookup_keys, ["customer_id"], "left_semi"
    )
    feed_matches = lookup_join(
        warehouse.read(_ANNOUNCED_CUSTOMERS), lookup_keys, ["customer_id"], "left_semi"
    )
    is_on_time = F.col("announced_at") <= deadline
    unmatched_in_raw = find_orphans(candidates, raw_matches, "customer_id").distinct()
    unmatched = lookup_join(
        unmatched_in_raw,
        _get_first_announcements(feed_matches),
        ["customer_id"],
        "left_anti",
        condition=is_on_time,
    )

    stored_orphans = read_state_table(warehouse, ORPHAN_ORDERS, new_orders)
    retractions = lookup_join(
        stored_orphans,
        batch_customers,
        ["customer_id"],
        "left_semi",
        condition=is_on_time,
    )
    with cached(unmatched):
        warehouse.replace(
            _WAITING_ORDERS, compact_for_write(unmatched.filter(~is_past_deadline))
        )
        new_orphans = unmatched.filter(is_past_deadline)
        changed_ids = distinct_keys(new_orphans.unionByName(retractions), "update_id")
        KeyedRows(warehouse, ORPHAN_ORDERS, changed_ids).replace_with(new_orphans)


def _get_first_announcements(customer_events: DataFrame) -> DataFrame:
    return customer_events.groupBy("customer_id").agg(
        F.min("announced_at").alias("announced_at")
    )
