"""Reusable data-quality checks for any table."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.functions.values import flag, nan_to_null, percent
from orderloom.operators.joins import distinct_keys, lookup_join


def replace_nan_with_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null in every double column.

    Apply filters first: predicates on a rewritten column cannot be pushed down to the file scan.
    """
    return df.withColumns(
        {name: nan_to_null(name) for name, dtype in df.dtypes if dtype == "double"}
    )


def find_duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    """Return each duplicated ``key`` value, including null, with its ``occurrence_count``."""
    counts = df.groupBy(key).agg(F.count("*").alias("occurrence_count"))
    return counts.filter(F.col("occurrence_count") > 1)


def find_rows_with_duplicate_key(df: DataFrame, key: str) -> DataFrame:
    """Return all rows with a duplicated non-null ``key``."""
    return lookup_join(df, find_duplicate_keys(df, key).select(key), [key], "left_semi")


def find_orphans(children: DataFrame, parents: DataFrame, key: str) -> DataFrame:
    """Return child rows whose ``key`` is null or has no matching parent."""
    return lookup_join(children, distinct_keys(parents, key), [key], "left_anti")


def count_defects(
    df: DataFrame,
    total_col: str,
    defects: Mapping[str, Column],
    per: Sequence[str] = (),
) -> DataFrame:
    """Count rows as ``total_col`` and each defect as ``<name>_count`` in one pass, optionally grouped by ``per``.

    Defect counts are null for an empty table.
    """
    counts = [
        F.sum(flag(condition)).alias(f"{name}_count")
        for name, condition in defects.items()
    ]
    return df.groupBy(*per).agg(F.count("*").alias(total_col), *counts)


def value_distribution(df: DataFrame, value_col: str, count_col: str) -> DataFrame:
    """Return each distinct value with its row count (``count_col``) and percentage (``pct``), most frequent first."""
    return with_percentages(df.groupBy(value_col).agg(F.count("*").alias(count_col)))


def with_percentages(counts: DataFrame) -> DataFrame:
    """Add ``pct``, the percentage of the total, to (value, count) rows and sort by descending count."""
    value_col, count_col = counts.columns
    total = counts.agg(F.sum(count_col)).scalar()
    return counts.withColumn("pct", percent(count_col, total)).orderBy(
        F.desc(count_col), value_col
    )
