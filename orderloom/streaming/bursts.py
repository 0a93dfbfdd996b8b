"""Streaming alert on orders placed in quick succession, a sign of duplicate submissions or abuse."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from orderloom.functions.values import null_to_zero
from orderloom.operators.joins import distinct_keys, lookup_join
from orderloom.operators.merge import KeyedRows, filter_by_keys
from orderloom.operators.sessions import with_session_start
from orderloom.plans.changes.feeds import is_insert
from orderloom.session import cached
from orderloom.sources.tables import SourceLike, stream_table
from orderloom.sources.warehouse import Warehouse
from orderloom.streaming.runner import run_stream
from orderloom.streaming.state import read_state_table

ORDER_BURSTS = "order_bursts"
# State tables: single-order bursts, all orders by ID, and order IDs that appear in multiple bursts.
_SINGLE_ORDER_BURSTS = "order_bursts_lone"
_PLACED_ORDERS = "order_bursts_orders"
_MULTI_BURST_ORDERS = "order_bursts_scattered"
_BURST_SCHEMA = "customer_id bigint, burst_start timestamp_ntz, burst_end timestamp_ntz, order_count bigint"
_ORDER_KEY = ["order_id", "customer_id"]


def stream_order_bursts(
    spark: SparkSession,
    source: SourceLike,
    target: str | None = None,
    *,
    gap_minutes: int = 30,
    interval: str | None = None,
) -> DataFrame:
    """Detect bursts: two or more orders from one customer, each less than ``gap_minutes`` after the previous one.

    Results are written to ``order_bursts``. A late-arriving order can merge two bursts.
    Each micro-batch reads its customers' aggregated bursts rather than the underlying orders, so its
    cost does not grow with burst length.
    """

    def process_batch(batch_df: DataFrame, warehouse: Warehouse) -> None:
        with cached(batch_df.distinct()) as new_orders:
            _extend_bursts(warehouse, new_orders, gap_minutes)

    feed = stream_table(spark, source, "order_updates")
    inserts = (
        feed.filter(is_insert())
        .select("customer_id", "order_id", "changed_at")
        .dropna()
    )
    return run_stream(ORDER_BURSTS, inserts, process_batch, target, interval).read(
        ORDER_BURSTS
    )


def _extend_bursts(
    warehouse: Warehouse, new_orders: DataFrame, gap_minutes: int
) -> None:
    """Merge new orders into their customers' stored bursts."""
    customer_ids = distinct_keys(new_orders, "customer_id")
    for table in (ORDER_BURSTS, _SINGLE_ORDER_BURSTS):
        warehouse.declare(table, StructType.fromDDL(_BURST_SCHEMA))
    multi_order, single_order = (
        KeyedRows(warehouse, table, customer_ids)
        for table in (ORDER_BURSTS, _SINGLE_ORDER_BURSTS)
    )

    # Summing counts would double-count an order ID only if it reappears in this batch or spans multiple bursts.
    multi_burst_orders = filter_by_keys(
        read_state_table(warehouse, _MULTI_BURST_ORDERS, new_orders), customer_ids
    )
    repeated_orders = filter_by_keys(
        read_state_table(warehouse, _PLACED_ORDERS, new_orders),
        new_orders.select(_ORDER_KEY).distinct(),
    )
    stored_bursts = (
        multi_order.read()
        .union(single_order.read())
        .toDF("customer_id", "first", "last", "order_count")
    )

    def sessionize(
        intervals: DataFrame, orders: DataFrame, start_col: str
    ) -> DataFrame:
        orders = orders.selectExpr(
            *_ORDER_KEY, "changed_at AS first", "changed_at AS last"
        )
        combined = intervals.unionByName(orders, allowMissingColumns=True)
        return with_session_start(
            combined, "customer_id", "first", gap_minutes, start_col, until="last"
        )

    with (
        cached(
            sessionize(
                stored_bursts, repeated_orders.union(multi_burst_orders), "old_start"
            )
        ) as stored_intervals,
        cached(sessionize(stored_intervals, new_orders, "burst_start")) as intervals,
        cached(_aggregate_bursts(intervals)) as bursts,
    ):
        multi_order.replace_with(bursts.filter("order_count > 1"))
        single_order.replace_with(bursts.filter("order_count = 1"))
        warehouse.append(
            _MULTI_BURST_ORDERS,
            _find_multi_burst_orders(intervals).subtract(multi_burst_orders),
            "customer_id",
        )
    warehouse.append(_PLACED_ORDERS, new_orders, "order_id")


def _aggregate_bursts(intervals: DataFrame) -> DataFrame:
    """Aggregate intervals into bursts, subtracting already counted order IDs so each counts once per burst."""
    already_counted = F.count_distinct("old_start", "order_id")
    order_count = (
        null_to_zero(F.sum("order_count"))
        - already_counted
        + F.count_distinct("order_id")
    )
    aggregates = F.max("last").alias("burst_end"), order_count.alias("order_count")
    return intervals.groupBy("customer_id", "burst_start").agg(*aggregates)


def _find_multi_burst_orders(intervals: DataFrame) -> DataFrame:
    """Return the earliest event time per burst for order IDs that span multiple bursts of one customer."""
    orders = intervals.filter(F.isnotnull("order_id"))
    per_burst = orders.groupBy(*_ORDER_KEY, "burst_start").agg(
        F.min("first").alias("changed_at")
    )
    multi_burst_keys = (
        per_burst.groupBy(_ORDER_KEY).count().filter("count > 1").drop("count")
    )
    return lookup_join(per_burst, multi_burst_keys, _ORDER_KEY, "left_semi").select(
        "customer_id", "order_id", "changed_at"
    )
