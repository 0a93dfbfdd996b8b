"""Running totals and lag/lead values over groups of any size.

A window function sorts each group in a single task. To avoid that, hot groups are range-partitioned
into consecutive blocks. Windows run within each block, and the results are combined with values
carried over from preceding and following blocks, using a summary with one row per block.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from orderloom.functions.money import add_totals, sum_totals
from orderloom.functions.values import null_to_zero
from orderloom.operators.joins import join_on
from orderloom.operators.skew import (
    KeySketch,
    find_hot_keys,
    spread,
    estimate_task_count,
)
from orderloom.session import get_shuffle_partitions
from orderloom.sources.scratch import materialize

_BLOCK = "_block"


@dataclass(frozen=True)
class Scan:
    """A window computation for one column that can be evaluated block by block.

    ``within`` is the window expression inside a block. ``summary`` aggregates a block, given the
    sort key. ``across`` derives each block's carry-over value from the summaries, and
    ``combine`` merges that value with the block-local result.
    """

    within: Callable[[WindowSpec], Column]
    summary: Callable[[Column], Column]
    across: Callable[[Column, WindowSpec], Column]
    combine: Callable[[Column, Column], Column]


def running_total(value: Column) -> Scan:
    """Build a scan for the cumulative sum of ``value``, including the current row. Nulls count as 0."""
    value = null_to_zero(value)
    return Scan(
        within=lambda window: F.sum(value).over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        ),
        summary=lambda _: F.sum(value),
        across=lambda total, window: F.sum(total).over(_preceding_rows_window(window)),
        combine=lambda local_total, carry: local_total + null_to_zero(carry),
    )


def running_money(total: Column) -> Scan:
    """Build a :func:`running_total` scan for monetary totals."""
    return Scan(
        within=lambda window: sum_totals(
            total, window.rowsBetween(Window.unboundedPreceding, 0)
        ),
        summary=lambda _: sum_totals(total),
        across=lambda totals, window: sum_totals(
            totals, _preceding_rows_window(window)
        ),
        combine=add_totals,
    )


def last_before(value: Column) -> Scan:
    """Build a scan for the last non-null ``value`` before the current row."""
    return Scan(
        within=lambda window: F.last(value, ignorenulls=True).over(
            _preceding_rows_window(window)
        ),
        summary=lambda sort_key: F.max_by(value, F.when(value.isNotNull(), sort_key)),
        across=lambda last, window: F.last(last, ignorenulls=True).over(
            _preceding_rows_window(window)
        ),
        combine=F.coalesce,
    )


def lead_value(value: Column) -> Scan:
    """Build a scan for the next row's ``value``, or null on a group's last row. ``value`` must be non-null."""
    return Scan(
        within=lambda window: F.lead(value).over(window),
        summary=lambda sort_key: F.min_by(value, sort_key),
        across=lambda first, window: F.lead(first).over(window),
        combine=F.coalesce,
    )


def scan_in_order(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    scans: dict[str, Scan],
    *,
    fold: Sequence[Column] = (),
    sized_by: DataFrame | None = None,
) -> DataFrame:
    """Add one column per scan, computed over each group in ascending ``order``, nulls first.

    Without ``keys`` the whole table is one group. ``order`` must be unique within a group, unless
    ``fold`` provides aggregates that first collapse tied rows into one. Non-skewed groups are
    then aggregated and scanned in a single shuffle.

    Hot keys and the task count are estimated from ``df``, or from ``sized_by`` if given: a cheaper
    table with a similar row count and key distribution. Neither estimate affects the result.
    """

    def aggregate_ties(subset: DataFrame) -> DataFrame:
        return subset.groupBy(*keys, *order).agg(*fold) if fold else subset

    sized_by = df if sized_by is None else sized_by
    if not keys:
        return _scan_in_blocks(aggregate_ties(df), sized_by.count(), keys, order, scans)
    sketch = KeySketch(sized_by, keys)
    hot_keys = find_hot_keys(sketch, keys)
    non_skewed = df if hot_keys is None else df.filter(~hot_keys.test())
    scanned = _scan_single_window(
        aggregate_ties(spread(non_skewed, sketch.row_count(), *keys)),
        keys,
        order,
        scans,
    )
    if hot_keys is None:
        return scanned
    return scanned.unionByName(
        _scan_in_blocks(
            aggregate_ties(df.filter(hot_keys.test())),
            hot_keys.approx_rows,
            keys,
            order,
            scans,
        )
    )


def _scan_single_window(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], scans: dict[str, Scan]
) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumns({name: scan.within(window) for name, scan in scans.items()})


def _scan_in_blocks(
    df: DataFrame,
    row_count: int,
    keys: Sequence[str],
    order: Sequence[str],
    scans: dict[str, Scan],
) -> DataFrame:
    n_tasks = max(
        estimate_task_count(df.sparkSession, row_count),
        get_shuffle_partitions(df.sparkSession),
    )
    # Range boundaries come from a random sample, so materialize the blocks to keep them stable.
    partitioned = df.repartitionByRange(n_tasks, *keys, *order)
    blocks = materialize(partitioned.withColumn(_BLOCK, F.spark_partition_id()))
    block_keys = [*keys, _BLOCK]

    carry_cols = {name: f"_carried_{name}" for name in scans}
    sort_key = F.struct(*order)
    window = Window.partitionBy(*keys).orderBy(_BLOCK)
    carries = (
        blocks.groupBy(*block_keys)
        .agg(*[scan.summary(sort_key).alias(name) for name, scan in scans.items()])
        .select(
            *block_keys,
            *[
                scan.across(F.col(name), window).alias(carry_cols[name])
                for name, scan in scans.items()
            ],
        )
    )
    scanned = _scan_single_window(
        spread(blocks, row_count, *block_keys), block_keys, order, scans
    )
    # Safe to broadcast: at most one row per range plus one per hot key, so size is bounded by the task count.
    joined = join_on(scanned, F.broadcast(carries), block_keys, null_safe=True)
    combined = {
        name: scan.combine(F.col(name), F.col(carry_cols[name]))
        for name, scan in scans.items()
    }
    return joined.withColumns(combined).drop(_BLOCK, *carry_cols.values())


def _preceding_rows_window(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)
