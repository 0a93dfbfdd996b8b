"""Sessionization that scales to any number of events per key."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderloom.functions.dates import duration, interval_since_epoch
from orderloom.operators.joins import lookup_join


def with_session_start(
    events: DataFrame,
    key: str,
    timestamp_col: str,
    gap_minutes: int,
    start_col: str,
    until: str | None = None,
) -> DataFrame:
    """Add ``start_col`` with the start time of each event's session.

    An event continues a session if it follows the previous one by less than ``gap_minutes``. All events
    in a time bucket of that width therefore share a session, so only one row per bucket has to be sorted.
    ``until`` names an optional end time column, so an existing session can be passed in place of its events.
    """
    if gap_minutes < 1:
        raise ValueError("the gap between sessions must be at least one minute")
    epoch_seconds = F.floor(
        interval_since_epoch(timestamp_col).cast("decimal(20,6)")
    ).cast("long")
    bucketed = events.withColumn(
        "_slot", epoch_seconds - F.pmod(epoch_seconds, F.lit(gap_minutes * 60))
    )
    window = Window.partitionBy(key).orderBy("_slot")
    previous_end = F.max("_last").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    continues_session = F.col("_first") - previous_end < duration(minutes=gap_minutes)
    session_starts = (
        bucketed.groupBy(key, "_slot")
        .agg(
            F.min(timestamp_col).alias("_first"),
            F.max(until or timestamp_col).alias("_last"),
        )
        .withColumn(
            "_opens", F.when(continues_session, None).otherwise(F.col("_first"))
        )
        .select(key, "_slot", F.max("_opens").over(window).alias(start_col))
    )
    return lookup_join(bucketed, session_starts, [key, "_slot"], "inner").drop("_slot")
