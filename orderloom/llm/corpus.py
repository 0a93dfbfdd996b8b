"""Shared helpers for keying, filtering and sampling document tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from orderloom.operators.joins import lookup_join
from orderloom.operators.skew import sort_with_salt
from orderloom.sources.scratch import materialize


def assign_doc_keys(docs: DataFrame) -> DataFrame:
    """Assign each row a unique long ``key``, returned with ``doc_id``, ``text`` and the original ``row`` struct.

    Keys follow id order, nulls last. Unique, non-null integer ids are used directly; otherwise surrogate keys
    are generated and materialized so they stay stable across task retries. Nesting the input in ``row``
    prevents name collisions with an operator's own columns.
    """
    nested_df = docs.select("doc_id", "text", F.struct("*").alias("row"))
    invalid_ids_df = (
        docs.groupBy("doc_id").count().filter("doc_id IS NULL OR count > 1")
    )
    if (
        isinstance(docs.schema["doc_id"].dataType, IntegralType)
        and invalid_ids_df.isEmpty()
    ):
        return nested_df.withColumn("key", F.col("doc_id").cast("long"))
    sorted_df = sort_with_salt(
        nested_df, F.asc_nulls_last("doc_id"), F.xxhash64(F.to_json("row"))
    )
    return materialize(sorted_df.withColumn("key", F.monotonically_increasing_id()))


def drop_by_keys(corpus_df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Anti-join a corpus from :func:`assign_doc_keys` with ``keys_df`` and restore the original columns."""
    return lookup_join(
        corpus_df, materialize(keys_df.select("key")), ["key"], "left_anti"
    ).select("row.*")


def bounded_sample(df: DataFrame, max_rows: int) -> DataFrame:
    """Sample up to ``max_rows`` rows uniformly by hash, independent of row order and partitioning."""
    fraction = min(1.0, 2 * max_rows / max(df.count(), 1))
    normalized_hash = F.shiftrightunsigned(F.xxhash64(*df.columns), 11) / 2.0**53
    return (
        df.filter(normalized_hash < fraction).orderBy(normalized_hash).limit(max_rows)
    )
