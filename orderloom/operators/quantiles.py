"""Exact medians and other order statistics, without collecting a group's values in one task."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.operators.joins import lookup_join
from orderloom.operators.ordered import running_total, scan_in_order
from orderloom.sources.scratch import materialize


def order_statistics(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    rank_fns: Mapping[str, Callable[[Column], Column]],
) -> DataFrame:
    """Return one row per group with the value of ``value_col`` at each named rank, ignoring nulls.

    Each function in ``rank_fns`` maps the group size to a 1-based rank in ascending order.
    """
    histogram = materialize(
        df.filter(F.col(value_col).isNotNull())
        .groupBy(*keys, value_col)
        .agg(F.count("*").alias("_rows"))
    )
    group_sizes = histogram.groupBy(*keys).agg(F.sum("_rows").alias("_size"))
    cumulative_counts = scan_in_order(
        histogram, keys, [value_col], {"_reached": running_total(F.col("_rows"))}
    )
    aggregates = [
        F.min(
            F.when(F.col("_reached") >= rank_fn(F.col("_size")), F.col(value_col))
        ).alias(name)
        for name, rank_fn in rank_fns.items()
    ]
    joined = lookup_join(
        cumulative_counts,
        group_sizes,
        keys,
        "inner",
        null_safe=True,
        sized_by=histogram,
    )
    return materialize(joined.groupBy(*keys).agg(*aggregates))
