"""Joins of a large, possibly skewed table with a lookup table of any size."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.operators.skew import HotKeys, KeySketch, find_hot_keys

MAX_BROADCAST_BYTES = "spark.orderloom.maxBroadcastBytes"
_DEFAULT_MAX_BROADCAST_BYTES = 32 * 1024 * 1024


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether Spark's size estimate, derived from the input files, is within the broadcast limit."""
    max_bytes = df.sparkSession.conf.get(
        MAX_BROADCAST_BYTES, str(_DEFAULT_MAX_BROADCAST_BYTES)
    )
    estimated_bytes = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return int(str(estimated_bytes)) <= int(max_bytes)


def join_on(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    *,
    null_safe: bool = False,
    condition: Column | None = None,
) -> DataFrame:
    """Run an inner or left (outer, semi, anti) equi-join, with left columns first and no duplicate key columns.

    With ``null_safe``, null keys match each other. ``condition`` is an additional join predicate.
    """
    aliases = {key: f"_right_{key}" for key in keys}
    equality_op = "<=>" if null_safe else "="
    key_match = F.expr(
        " AND ".join(
            f"`{key}` {equality_op} `{alias}`" for key, alias in aliases.items()
        )
    )
    joined = left.join(
        right.withColumnsRenamed(aliases),
        key_match if condition is None else key_match & condition,
        how,
    )
    return joined.drop(*aliases.values())


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    *,
    null_safe: bool = False,
    condition: Column | None = None,
    sized_by: DataFrame | KeySketch | None = None,
) -> DataFrame:
    """Run :func:`join_on` where ``df`` may be heavily skewed towards one key, including null.

    A lookup within the size limit is broadcast, which avoids shuffling ``df``. Larger lookups
    fall back to :func:`salted_join`.
    """
    options = {"null_safe": null_safe, "condition": condition}
    if fits_broadcast(lookup):
        return join_on(df, F.broadcast(lookup), keys, how, **options)
    return salted_join(df, lookup, keys, how, sized_by=sized_by, **options)


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    *,
    null_safe: bool = False,
    condition: Column | None = None,
    sized_by: DataFrame | KeySketch | None = None,
) -> DataFrame:
    """Run :func:`join_on` as a shuffle join, salting hot keys to distribute their rows across tasks.

    Lookup rows are replicated only for hot keys. Adaptive query execution (AQE) is not enough here:
    it skips skew handling when one side comes directly from an aggregation on the join key.

    Hot keys are detected in ``df``, or in ``sized_by`` if given: either a cheaper table with a similar
    key distribution or a sketch shared by several joins. The choice of hot keys never affects
    the result.
    """
    options = {"null_safe": null_safe, "condition": condition}
    hot_keys = (
        None
        if df.isStreaming
        else find_hot_keys(df if sized_by is None else sized_by, keys)
    )
    if hot_keys is None:
        return join_on(df, lookup, keys, how, **options)
    return join_on(
        *_with_salt(df, lookup, hot_keys), [*keys, "_salt"], how, **options
    ).drop("_salt")


def join_children(parents: DataFrame, children: DataFrame, key: str) -> DataFrame:
    """Left outer join ``parents`` to ``children``, handling skew on the child side."""
    children = children.filter(F.isnotnull(key))
    hot_keys = find_hot_keys(children, [key])
    if hot_keys is None:
        return join_on(parents, children, [key])
    salted, replicated = _with_salt(
        children.withColumn("_is_child", F.lit(True)), parents, hot_keys
    )
    # A parent with a hot key always has children, so drop its unmatched replicas.
    return (
        join_on(replicated, salted, [key, "_salt"])
        .filter(F.col("_is_child") | ~hot_keys.test())
        .drop("_salt", "_is_child")
    )


def _with_salt(
    df: DataFrame, lookup: DataFrame, hot_keys: HotKeys
) -> tuple[DataFrame, DataFrame]:
    """Add ``_salt`` to both tables, replicating each lookup row for every salt value of its key."""
    # Salt by partition ID: unlike a row hash it separates exact duplicates, and unlike a random
    # number it is stable across task retries.
    salt = F.when(hot_keys.test(), F.spark_partition_id() % hot_keys.tasks).otherwise(0)
    all_salts = F.sequence(
        F.lit(0), F.when(hot_keys.test(), hot_keys.tasks - 1).otherwise(0)
    )
    # Keys must have the same type on both sides to have the same hash.
    lookup = lookup.withColumns(
        {key: F.col(key).cast(df.schema[key].dataType) for key in hot_keys.columns}
    )
    return df.withColumn("_salt", salt), lookup.withColumn(
        "_salt", F.explode(all_salts)
    )


def distinct_keys(df: DataFrame, key: str) -> DataFrame:
    """Return the distinct non-null values of ``key``."""
    return df.select(key).filter(F.col(key).isNotNull()).distinct()


def mark_matches(df: DataFrame, other: DataFrame, key: str, flag_col: str) -> DataFrame:
    """Add a boolean ``flag_col`` indicating whether the row's ``key`` is non-null and exists in ``other``."""
    other_keys = distinct_keys(other, key).withColumn(flag_col, F.lit(True))
    return lookup_join(df, other_keys, [key]).withColumn(
        flag_col, F.col(flag_col).isNotNull()
    )


def combine_aggregates(*summaries: DataFrame) -> DataFrame:
    """Combine one-row aggregates with different column names into one row."""
    unioned = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), summaries)
    return unioned.agg(*[F.max(name).alias(name) for name in unioned.columns])
