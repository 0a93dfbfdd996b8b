"""Metadata for a warehouse table's data directories (parts), and their partitioning and sort order."""

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.functions.orders import order_month
from orderloom.operators.skew import sort_with_salt
from orderloom.sources.schemas import FCT_ORDERS

MONTH_PARTITION_COLUMN = "by_order_month"
# SQL expression for a row's parent directory and file name, which together are unique within a warehouse.
FILE_NAME_SQL = "substring_index(_metadata.file_path, '/', -2)"


@dataclass(frozen=True)
class Part:
    """The files from one write. They store the table's first ``columns`` columns; reads skip ``retired`` files.

    ``level`` is the part's compaction level; a part without a level is never compacted.
    """

    path: str
    pattern: str
    files: int
    columns: int
    level: int | None = None
    retired: list[str] = field(default_factory=list)


def partition_by_month(facts_df: DataFrame) -> DataFrame:
    """Add the month partition column and rebalance on it, to avoid small files while splitting large months."""
    return facts_df.withColumn(MONTH_PARTITION_COLUMN, order_month()).hint(
        "rebalance", MONTH_PARTITION_COLUMN
    )


def file_month_partition() -> Column:
    """Extract the month partition value from a fact's ``_file`` path. Filtering on it prunes whole files."""
    # Spark also evaluates the filter on every row of the remaining files, so a regular expression would be slow.
    return F.substring_index(F.substring_index("_file", "=", -1), "/", 1)


def apply_write_layout(table: str, df: DataFrame, sort_key: str | None) -> DataFrame:
    """Partition and sort a DataFrame for writing.

    With a ``sort_key``, each file covers a narrow key range, so key lookups can skip the other files. Facts are
    always partitioned by month and sorted by order ID, regardless of which job writes them.
    """
    if table != FCT_ORDERS:
        return sort_with_salt(df, sort_key) if sort_key else df
    return (
        df if MONTH_PARTITION_COLUMN in df.columns else partition_by_month(df)
    ).sortWithinPartitions(MONTH_PARTITION_COLUMN, "order_id")
