"""Warehouse maintenance: time travel, version diffs, compaction and unused file detection."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.plans.changes.merges import diff_facts
from orderloom.sources.parts import MONTH_PARTITION_COLUMN
from orderloom.sources.schemas import FCT_ORDERS
from orderloom.sources.warehouse import DATA_FILE_PATTERN, Warehouse


def show_table(
    spark: SparkSession,
    warehouse: str,
    *,
    table: str = FCT_ORDERS,
    version: int | None = None,
) -> DataFrame:
    """Read a warehouse table at the given version, or at the latest version by default."""
    return Warehouse(spark, warehouse, version).read(table)


def diff_fact_versions(
    spark: SparkSession,
    warehouse: str,
    *,
    old_version: int = 1,
    new_version: int | None = None,
) -> DataFrame:
    """List the orders added, removed or changed between two commits, by default the first and the latest."""
    old_facts, new_facts = (
        Warehouse(spark, warehouse, version).read(FCT_ORDERS)
        for version in (old_version, new_version)
    )
    return diff_facts(old_facts, new_facts)


def compact_table(
    spark: SparkSession, warehouse: str, *, table: str = FCT_ORDERS
) -> DataFrame:
    """Rewrite a table to compact the small files left by repeated appends."""
    store = Warehouse(spark, warehouse)
    store.replace(table, store.read(table).hint("rebalance"))
    store.commit()
    return store.read(table)


def list_unused_files(spark: SparkSession, warehouse: str) -> DataFrame:
    """List the data files not referenced by the latest commit, for the storage owner to purge.

    The result includes files staged by running jobs, and a long-running query may still be reading an
    earlier commit. Only purge files that also appeared in an earlier listing.
    """
    store = Warehouse(spark, warehouse)
    parts = [part for table in store.tables() for part in store.parts(table)]
    part_path = F.regexp_replace(
        "file", f"(/{MONTH_PARTITION_COLUMN}=[^/]+)?/[^/]+$", ""
    )
    is_retired = F.substring_index("file", "/", -2).isin(
        [name for part in parts for name in part.retired]
    )
    reader = spark.read.format("binaryFile").options(
        recursiveFileLookup=True, pathGlobFilter="*.parquet"
    )
    data_files = reader.load(store.location).select(
        F.regexp_extract("path", DATA_FILE_PATTERN.pattern, 0).alias("file"),
        F.col("length").alias("bytes"),
    )
    return data_files.filter(F.col("file") != "").filter(
        is_retired | ~part_path.isin([part.path for part in parts])
    )
