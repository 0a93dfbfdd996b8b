"""Test streaming jobs across micro-batches and restarts with late, duplicate and out-of-order records."""

import time
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timedelta

import pytest
from pyspark.errors import StreamingQueryException

from orderloom import Warehouse
from orderloom.jobs import SOURCE_JOBS
from orderloom.plans.load.refresh import load_fct_orders
from orderloom.streaming import loads, order_feed
from orderloom.streaming.bursts import stream_order_bursts
from orderloom.streaming.orphans import stream_orphan_orders
from orderloom.streaming.overdue import stream_overdue_pending_orders
from tests.helpers import (
    append_source_file,
    measured,
    collect_tuples,
    write_source_tables,
)

STREAMS = SOURCE_JOBS["Streams"]
STREAMED_TABLES = {
    loads.stream_load_fct_orders: ["raw_orders"],
    loads.stream_lifetime_value: ["raw_orders"],
    loads.stream_dim_customers: ["raw_customers"],
    stream_orphan_orders: ["order_updates", "customer_updates"],
}
START = datetime(2025, 1, 1)


def timestamp_at(hours):
    return START + timedelta(hours=hours)


def make_order_change(
    update_id, hours, order_id, change_type="INSERT", status="PENDING", customer_id=1
):
    return (
        update_id,
        change_type,
        timestamp_at(hours),
        timestamp_at(hours),
        order_id,
        customer_id,
        "2025-01-01",
        10.0,
        "USD",
        status,
    )


def make_customer_change(update_id, hours, customer_id):
    return (
        update_id,
        "INSERT",
        timestamp_at(hours),
        timestamp_at(hours),
        customer_id,
        None,
        None,
        None,
        None,
    )


def test_empty_source_directory_produces_empty_table(spark, tmp_path, target):
    (tmp_path / "order_updates").mkdir()
    change_log_df = order_feed.stream_dedup_order_updates(spark, str(tmp_path), target)
    assert change_log_df.isEmpty() and change_log_df.columns[-1] == "is_late"


def test_stream_with_trigger_interval_keeps_running(spark, tmp_path, target):
    source = write_source_tables(tmp_path / "shop")
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            order_feed.stream_dedup_order_updates,
            spark,
            source,
            target,
            interval="1 second",
        )
        while not spark.streams.active and not future.done():
            time.sleep(0.1)
        [query] = spark.streams.active
        try:
            for update_id in (1, 1, 2):
                append_source_file(
                    source, "order_updates", [make_order_change(update_id, 0, 7)]
                )
                query.processAllAvailable()
        finally:
            query.stop()
    assert future.result().count() == 2


def test_rejects_checkpoint_older_than_tables(spark, tmp_path, target):
    warehouse = Warehouse(spark, target)
    warehouse.progress["order_change_log.batch"] = 5
    warehouse.commit()
    with pytest.raises(StreamingQueryException, match="older than its tables"):
        order_feed.stream_dedup_order_updates(
            spark, write_source_tables(tmp_path / "shop"), target
        )


def test_late_order_merges_two_bursts(spark, tmp_path, target):
    hours = [0, 0.25, 1, 1.25, 9]
    source = write_source_tables(
        tmp_path / "shop",
        order_updates=[make_order_change(n, hour, n) for n, hour in enumerate(hours)],
    )
    assert stream_order_bursts(spark, source, target).count() == 2
    append_source_file(source, "order_updates", [make_order_change(10, 0.6, 10)])
    assert collect_tuples(stream_order_bursts(spark, source, target)) == [
        (1, timestamp_at(0), timestamp_at(1.25), 5)
    ]
    append_source_file(
        source,
        "order_updates",
        [make_order_change(11, 9.25, 11), make_order_change(12, 9.75, 12)],
    )
    bursts = sorted(collect_tuples(stream_order_bursts(spark, source, target)))
    assert bursts == [
        (1, timestamp_at(0), timestamp_at(1.25), 5),
        (1, timestamp_at(9), timestamp_at(9.25), 2),
    ]
    assert (
        sorted(collect_tuples(Warehouse(spark, target).read("order_bursts"))) == bursts
    )


def test_merged_bursts_count_shared_order_id_once(spark, tmp_path, target):
    source = write_source_tables(
        tmp_path / "shop",
        order_updates=[make_order_change(1, 0, 7), make_order_change(2, 0.75, 7)],
    )
    assert stream_order_bursts(spark, source, target).isEmpty()
    append_source_file(source, "order_updates", [make_order_change(3, 0.4, 8)])
    assert collect_tuples(stream_order_bursts(spark, source, target)) == [
        (1, timestamp_at(0), timestamp_at(0.75), 2)
    ]


def test_rows_read_per_batch_stay_bounded_as_burst_grows(spark, tmp_path, target):
    source = write_source_tables(tmp_path / "shop")
    rows_read = []
    for first_id in range(0, 20_000, 5000):
        append_source_file(
            source,
            "order_updates",
            [make_order_change(n, n / 60, n) for n in range(first_id, first_id + 5000)],
        )
        with measured(spark) as metrics:
            [burst] = stream_order_bursts(spark, source, target).collect()
        rows_read.append(metrics.rows_read)
    assert burst.order_count == 20_000 and max(rows_read) < 1.1 * rows_read[0]


def test_order_stream_rejects_batch_loaded_fact_table(spark, tmp_path, target):
    source = write_source_tables(
        tmp_path / "shop", raw_orders=[(1, 1, "2024-01-01", 5.0, "USD", None)]
    )
    load_fct_orders(spark, source, target)
    with pytest.raises(RuntimeError, match="batch load"):
        loads.stream_load_fct_orders(spark, source, target)
    assert Warehouse(spark, target).read("fct_orders").count() == 1


def test_orphan_is_emitted_after_both_feeds_advance_and_retracted_by_late_customer(
    spark, tmp_path, target
):
    source = write_source_tables(
        tmp_path / "shop",
        order_updates=[
            make_order_change(1, 0, 7),
            make_order_change(2, 30, 8, "DELETE"),
        ],
    )
    steps = [
        (make_customer_change(1, 24, 2), []),
        (make_customer_change(2, 25, 1), [(1, 7, 1, timestamp_at(0))]),
        (make_customer_change(3, 24, 1), []),
    ]
    for change, expected_orphans in steps:
        append_source_file(source, "customer_updates", [change])
        assert (
            collect_tuples(stream_orphan_orders(spark, source, target))
            == expected_orphans
        )


def test_pending_order_becomes_overdue_as_time_advances_and_is_cleared_by_late_arriving_settlement(
    spark, tmp_path, target
):
    source = write_source_tables(
        tmp_path / "shop", order_updates=[make_order_change(1, 0, 7)]
    )
    steps = [
        (make_order_change(2, 48, 8, "UPDATE"), []),
        (make_order_change(3, 49, 8, "UPDATE"), [(7, 1, timestamp_at(0), None)]),
        (
            make_order_change(4, 50, 7, "DELETE", None),
            [(7, 1, timestamp_at(0), timestamp_at(50))],
        ),
        (make_order_change(5, 48, 7, "UPDATE", "COMPLETED"), []),
    ]
    for change, expected_overdue in steps:
        append_source_file(source, "order_updates", [change])
        assert (
            collect_tuples(stream_overdue_pending_orders(spark, source, target))
            == expected_overdue
        )


def test_revenue_by_status_reflects_status_updates_and_deletes(spark, tmp_path, target):
    source = write_source_tables(tmp_path / "shop")
    steps = [
        (make_order_change(1, 0, 7), [(START.date(), "PENDING", 1, 10.0)]),
        (
            make_order_change(2, 1, 7, "UPDATE", "COMPLETED"),
            [(START.date(), "COMPLETED", 1, 10.0)],
        ),
        (make_order_change(4, 3, 7, "DELETE"), []),
        (make_order_change(3, 2, 7, "UPDATE"), []),
    ]
    for change, expected_totals in steps:
        append_source_file(source, "order_updates", [change])
        assert (
            collect_tuples(order_feed.stream_revenue_by_status(spark, source, target))
            == expected_totals
        )
