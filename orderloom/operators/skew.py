"""Repartitioning and hot key detection for skewed data."""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from orderloom.session import get_shuffle_partitions

HOT_KEY_MIN_ROWS = "spark.orderloom.hotKeyMinRows"
_DEFAULT_HOT_KEY_MIN_ROWS = 100_000
ROWS_PER_TASK = "spark.orderloom.rowsPerTask"
_DEFAULT_ROWS_PER_TASK = 500_000
_MIN_HOT_KEY_FRACTION = 1e-4
_ALWAYS_SKETCHED_FRACTION = 1e-3
_MERGE_GROUPS = 256
_REPEATS_PER_ROW = 10_000


@dataclass(frozen=True)
class HotKeys:
    """A table's hot key hashes, the task count needed for the hottest key, and their approximate total row count."""

    columns: Sequence[str]
    hashes: Sequence[int]
    tasks: int
    approx_rows: int

    def test(self) -> Column:
        """Return a predicate that matches rows with a hot key. It never evaluates to null."""
        return F.xxhash64(*self.columns).isin(list(self.hashes))


def estimate_task_count(spark: SparkSession, row_count: int) -> int:
    """Estimate the tasks needed to sort, group or cache ``row_count`` rows with low memory use per task."""
    return math.ceil(
        row_count / int(spark.conf.get(ROWS_PER_TASK, str(_DEFAULT_ROWS_PER_TASK)))
    )


def spread(df: DataFrame, row_count: int, *keys: Column | str) -> DataFrame:
    """Repartition by ``keys``, scaling the number of partitions with the approximate ``row_count``.

    Adaptive query execution never adds partitions, and coalesces them by compressed size. Narrow rows take
    many times that size in a hash table or a sort.
    """
    n_tasks = estimate_task_count(df.sparkSession, row_count)
    if n_tasks <= 1:
        return df.repartition(*keys)
    return df.repartition(max(n_tasks, get_shuffle_partitions(df.sparkSession)), *keys)


def merge_group() -> Column:
    """Return a grouping key for merging sketches in two stages.

    A global aggregate sends every input partition's sketch to one task. Grouping by this key first
    distributes that work and bounds the number of sketches in the final merge.
    """
    return (F.spark_partition_id() % _MERGE_GROUPS).alias("_merge_group")


def find_frequent_values(
    df: DataFrame, value: Column, min_fraction: float
) -> DataFrame:
    """Return values found in at least ``min_fraction`` of rows, as ``value``, ``approx_rows``, ``total_rows``.

    Builds frequent-items sketches in one pass without shuffling rows. Counts are never underestimated,
    and are overestimated by less than ``min_fraction / 2`` of the total. As a result, no frequent
    value is missed, and no value below half the threshold is returned.
    """
    return _sketch_summary(df, value, min_fraction).select(
        F.inline("frequent").alias("value", "approx_rows"), "total_rows"
    )


def _sketch_summary(df: DataFrame, value: Column, min_fraction: float) -> DataFrame:
    """Return one row with ``total_rows`` and the ``frequent`` (item, count) pairs, or no rows for empty input."""
    max_tracked = math.ceil(8 / min_fraction)
    top_k = math.ceil(2 / min_fraction)
    sketches = (
        df.select(value.alias("value"), merge_group())
        .groupBy("_merge_group")
        .agg(
            F.expr(f"approx_top_k_accumulate(value, {max_tracked})").alias("sketch"),
            F.count("*").alias("rows"),
        )
    )
    # Group by a constant so that empty input yields no rows rather than an empty sketch.
    merged = sketches.groupBy(F.lit(True)).agg(
        F.expr(f"approx_top_k_combine(sketch, {max_tracked})").alias("sketch"),
        F.sum("rows").alias("total_rows"),
    )
    estimates = F.expr(f"approx_top_k_estimate(sketch, {top_k})")
    frequent = F.filter(
        estimates,
        lambda estimate: estimate["count"] / F.col("total_rows") >= min_fraction,
    )
    return merged.select(frequent.alias("frequent"), "total_rows")


class KeySketch:
    """Hot key statistics for a table's ``key_sets``, computed in at most one pass and reusable across joins."""

    def __init__(self, df: DataFrame, *key_sets: Sequence[str]):
        self._rows, self._key_sets = df, key_sets

    def hot_keys(self, keys: Sequence[str]) -> HotKeys | None:
        """Return hot keys as in :func:`find_hot_keys`. A value that is hot in one key set counts as hot in all."""
        row_count, hot_items = self._summary
        if not hot_items:
            return None
        counts = [key["count"] for key in hot_items]
        n_tasks = math.ceil(
            2
            * max(counts)
            / row_count
            * get_shuffle_partitions(self._rows.sparkSession)
        )
        return HotKeys(keys, [key["item"] for key in hot_items], n_tasks, sum(counts))

    def row_count(self) -> int:
        """Return the table's row count, computed in the same pass as the sketch."""
        return self._summary[0]

    @cached_property
    def _summary(self) -> tuple[int, list[Row]]:
        spark = self._rows.sparkSession
        min_rows = int(spark.conf.get(HOT_KEY_MIN_ROWS, str(_DEFAULT_HOT_KEY_MIN_ROWS)))
        min_fraction = max(
            1 / get_shuffle_partitions(spark), _MIN_HOT_KEY_FRACTION
        ) / len(self._key_sets)
        hashes = self._rows.select(
            F.explode(F.array(*[F.xxhash64(*keys) for keys in self._key_sets])).alias(
                "hash"
            )
        )
        summary = _sketch_summary(
            hashes, F.col("hash"), min(min_fraction, _ALWAYS_SKETCHED_FRACTION)
        ).collect()
        frequent, total = summary[0] if summary else ([], 0)

        def is_hot(count: int) -> bool:
            return count >= min_rows and (
                count / total >= min_fraction or estimate_task_count(spark, count) > 1
            )

        return total // len(self._key_sets), [
            key for key in frequent if is_hot(key["count"])
        ]


def find_hot_keys(source: DataFrame | KeySketch, keys: Sequence[str]) -> HotKeys | None:
    """Return the keys with more rows than an average shuffle partition, or ``None`` if there are none.

    A key with at least 0.1% of the rows is also hot if it exceeds the per-task row limit. Regardless of
    the data, the number of hot keys is at most twice the task count or 2,000, whichever is larger.
    """
    return (
        source if isinstance(source, KeySketch) else KeySketch(source, keys)
    ).hot_keys(keys)


def aggregate_versions(
    df: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Deduplicate rows, then aggregate by key. Aggregates can read each row's occurrence count from ``count``.

    This normally takes one shuffle to deduplicate and another to group. Only hot keys need
    both; the rest are shuffled once, by key.
    """

    def aggregate_distinct(subset: DataFrame) -> DataFrame:
        return (
            subset.groupBy(*hashed.columns)
            .count()
            .groupBy("_hash", *keys)
            .agg(*aggregates)
            .drop("_hash")
        )

    # Partition by key hash, because Spark would shuffle again after partitioning on double columns.
    hashed = df.withColumn("_hash", F.xxhash64(*keys))
    sketch = KeySketch(df, keys)
    hot_keys = find_hot_keys(sketch, keys)
    non_skewed = aggregate_distinct(
        spread(
            hashed if hot_keys is None else hashed.filter(~hot_keys.test()),
            sketch.row_count(),
            "_hash",
        )
    )
    return (
        non_skewed
        if hot_keys is None
        else non_skewed.union(aggregate_distinct(hashed.filter(hot_keys.test())))
    )


def sort_with_salt(df: DataFrame, *order: Column | str) -> DataFrame:
    """Sort globally, salting by partition ID so rows that tie on ``order`` can be split across tasks."""
    salted = df.withColumn("_origin", F.spark_partition_id())
    return salted.orderBy(*order, "_origin").drop("_origin")


def sort_small_result(df: DataFrame, *order: Column | str) -> DataFrame:
    """Apply :func:`sort_with_salt` to a small result selected from a large table.

    A sort reads its input twice, first to sample it. Shuffling the result beforehand avoids a
    second scan of the large table.
    """
    return sort_with_salt(df.hint("rebalance"), *order)


def repeat_rows(df: DataFrame, n_copies: Column) -> DataFrame:
    """Repeat each row ``n_copies`` times (must be at least 1). Large counts are distributed across tasks."""
    chunk_start = F.explode(F.sequence(F.lit(1), n_copies, F.lit(_REPEATS_PER_ROW)))
    chunks = df.withColumn("_first", chunk_start).repartition(*df.columns, "_first")
    copy_indices = F.sequence(
        "_first", F.least(F.col("_first") + _REPEATS_PER_ROW - 1, n_copies)
    )
    return chunks.withColumn("_first", F.explode(copy_indices)).drop("_first")
