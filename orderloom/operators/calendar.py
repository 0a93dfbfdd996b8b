"""Trailing windows over a table with one row per calendar day."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

DayRange = Callable[[int, int], WindowSpec]

# Epoch day substituted for null dates, far from any real date.
_NULL_DAY_SENTINEL = -(10**9)


def with_trailing_windows(
    df: DataFrame,
    date_col: str,
    lookback_days: int,
    build_columns: Callable[[DayRange], dict[str, Column]],
) -> DataFrame:
    """Add window columns that look back at most ``lookback_days`` calendar days from ``date_col``.

    ``build_columns`` receives a function that builds a window from start and end day offsets, such as
    ``(-6, 0)`` for the trailing week. Dates are split into range partitions that are processed in
    parallel, each with a copy of the last ``lookback_days`` days of the previous partition. A row
    with a null date has no preceding days in its window.
    """
    epoch_day = F.coalesce(F.unix_date(date_col), F.lit(_NULL_DAY_SENTINEL))
    partition_days = 4 * lookback_days
    primary_partition = F.floor(epoch_day / partition_days)
    target_partitions = F.sequence(
        primary_partition, F.floor((epoch_day + lookback_days) / partition_days)
    )
    window = Window.partitionBy("_stretch").orderBy(epoch_day)
    return (
        df.withColumn("_stretch", F.explode(target_partitions))
        .withColumns(build_columns(window.rangeBetween))
        .filter(F.col("_stretch") == primary_partition)
        .drop("_stretch")
    )
