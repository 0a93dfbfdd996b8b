"""Publish the stored dimension and facts as views for SQL clients that share the catalog."""

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.functions.values import null_to_zero
from orderloom.plans.changes.merges import merge_fct_orders, upsert_dim_customers
from orderloom.plans.load.refresh import open_initialized_warehouse
from orderloom.sources.catalog import quote_identifier
from orderloom.sources.schemas import DIM_CUSTOMERS, FCT_ORDERS
from orderloom.sources.scratch import materialize
from orderloom.sources.tables import SourceLike
from orderloom.sources.warehouse import Warehouse

_PUBLISHED_TABLES = (DIM_CUSTOMERS, FCT_ORDERS)


def publish_tables(
    spark: SparkSession, warehouse: str, *, namespace: str = "shop"
) -> DataFrame:
    """Publish the dimension and facts as catalog views and return the views' column profiles.

    Every subsequent warehouse commit updates the views to point to the latest data.
    """
    target_warehouse = Warehouse(spark, warehouse)
    target_warehouse.publish(namespace, _PUBLISHED_TABLES)
    target_warehouse.commit()
    return _profile_published_tables(spark, namespace)


def publish_warehouse_tables(
    spark: SparkSession,
    source: SourceLike,
    target: str | None = None,
    *,
    namespace: str = "shop",
) -> DataFrame:
    """Load and publish both tables, merge both feeds, and return the views' column profiles after each stage.

    Without a ``target``, this is a trial run in a temporary namespace that is dropped afterwards.
    """
    namespace = namespace if target else f"{namespace}_trial_{uuid.uuid4().hex}"
    location = open_initialized_warehouse(
        spark, source, target, *_PUBLISHED_TABLES
    ).location
    try:
        profiles = {"loaded": publish_tables(spark, location, namespace=namespace)}
        upsert_dim_customers(spark, source, location)
        merge_fct_orders(spark, source, location)
        profiles["merged"] = _profile_published_tables(spark, namespace)
    finally:
        if not target:
            spark.sql(f"DROP NAMESPACE IF EXISTS {quote_identifier(namespace)} CASCADE")
    return reduce(
        DataFrame.union,
        [df.select(F.lit(stage).alias("stage"), "*") for stage, df in profiles.items()],
    )


def _profile_published_tables(spark: SparkSession, namespace: str) -> DataFrame:
    """Snapshot each published column's position and row, null and distinct counts, read through the catalog.

    Each column is scanned and aggregated separately. Multiple distinct counts in one aggregation would duplicate
    every row, at full width, once per column.
    """

    def profile_column(
        table: str, df: DataFrame, position: int, column_name: str
    ) -> DataFrame:
        value_counts = df.groupBy(
            F.col(quote_identifier(column_name)).alias("value")
        ).count()
        return value_counts.agg(
            F.lit(table).alias("table_name"),
            F.lit(column_name).alias("column_name"),
            F.lit(position).alias("column_no"),
            null_to_zero(F.sum("count")).alias("row_count"),
            null_to_zero(F.sum(F.when(F.isnull("value"), F.col("count")))).alias(
                "null_count"
            ),
            F.count("value").alias("distinct_count"),
        )

    views = {
        table: spark.table(f"{quote_identifier(namespace)}.{table}")
        for table in _PUBLISHED_TABLES
    }
    profiles = [
        profile_column(table, df, *column)
        for table, df in views.items()
        for column in enumerate(df.columns, 1)
    ]
    return materialize(reduce(DataFrame.union, profiles))
