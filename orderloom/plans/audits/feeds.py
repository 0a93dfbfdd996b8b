"""Delivery audit for the change feeds."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.functions.dates import to_calendar_date, duration
from orderloom.sources.tables import SourceLike, read_table

_FEED_KEYS = {"customer_updates": "customer_id", "order_updates": "order_id"}


def audit_change_feeds(
    spark: SparkSession, source: SourceLike, *, late_after_hours: int = 1
) -> DataFrame:
    """Count changes, duplicate deliveries, late arrivals and null keys per feed and day.

    Merges skip changes with a null key. The maximum delay indicates how long a day's metrics can
    still change.
    """

    def read_deliveries(feed: str, key: str) -> DataFrame:
        return read_table(spark, source, feed).select(
            F.lit(feed).alias("feed"),
            "update_id",
            to_calendar_date("changed_at").alias("change_day"),
            (F.col("received_at") - F.col("changed_at")).alias("delay"),
            F.isnull(key).alias("is_idless"),
        )

    deliveries = reduce(
        DataFrame.unionByName,
        [read_deliveries(feed, key) for feed, key in _FEED_KEYS.items()],
    )
    return (
        deliveries.groupBy(*deliveries.columns)
        .count()
        .groupBy("feed", "change_day")
        .agg(
            F.count("*").alias("changes"),
            F.sum(F.col("count") - 1).alias("repeated_deliveries"),
            F.count_if(F.col("delay") > duration(hours=late_after_hours)).alias(
                "late_changes"
            ),
            F.count_if("is_idless").alias("idless_changes"),
            F.max("delay").cast("long").alias("longest_delay_seconds"),
        )
    )
