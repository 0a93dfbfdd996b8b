"""Top-N selection per group."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderloom.functions import ColumnOrName


def top_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``limit`` rows of each group, with their 1-based rank in ``rank_col``.

    Each input partition is reduced to its own top rows before the shuffle, so large groups do not
    cause skew. Spark does this automatically up to ``windowGroupLimitThreshold``; for larger
    limits it is done explicitly here.
    """

    def take_top_rows(
        candidates: DataFrame, partition_cols: Sequence[str]
    ) -> DataFrame:
        rank = F.row_number().over(Window.partitionBy(*partition_cols).orderBy(*order))
        return candidates.withColumn(rank_col, rank).filter(F.col(rank_col) <= limit)

    if limit > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        with_partition_id = df.withColumn("_origin", F.spark_partition_id())
        df = take_top_rows(with_partition_id, [*keys, "_origin"]).drop("_origin")
    return take_top_rows(df, keys)


def first_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[ColumnOrName]
) -> DataFrame:
    """Return the first row of each group, with all columns. Null keys form a single group."""
    return top_per_group(df, keys, order, 1, "_place").drop("_place")
