"""As-of joins: match each row to the version that was valid at its timestamp.

``versions`` has one row per non-null ``key`` and ``since``. Each row of ``rows`` gets the columns of
its key's latest version with ``since <= at``. Each input row is returned exactly once, with nulls if
no such version exists or if its own key or timestamp is null.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderloom.functions.dates import to_calendar_date
from orderloom.operators.joins import lookup_join
from orderloom.operators.ordered import last_before, scan_in_order
from orderloom.sources.scratch import materialize

# Up to this many versions per key, a range join is faster than sorting the rows.
_SMALL_VERSION_COUNT = 64


def asof_join(
    rows: DataFrame, versions: DataFrame, key: str, at: str, since: str
) -> DataFrame:
    """Perform an as-of join that scales to any number of keys and versions per key."""
    if (
        versions.groupBy(key)
        .count()
        .filter(F.col("count") > _SMALL_VERSION_COUNT)
        .isEmpty()
    ):
        validity_periods = _add_validity_end(versions, key, since)
        return lookup_join(
            rows, validity_periods, [key], condition=_is_valid_at(since, at)
        ).drop("_until")

    # Sort the versions and the rows' distinct timestamps into one timeline, then forward-fill the versions.
    version_starts = versions.select(
        key, F.col(since).alias(at), F.lit(False).alias("_is_row")
    )
    row_times = (
        rows.select(key, at).dropna().distinct().withColumn("_is_row", F.lit(True))
    )
    timeline = materialize(version_starts.unionByName(row_times))
    latest_version_start = last_before(F.when(~F.col("_is_row"), F.col(at)))
    filled = scan_in_order(
        timeline, [key], [at, "_is_row"], {since: latest_version_start}
    )
    matched_versions = lookup_join(
        filled.filter("_is_row").drop("_is_row"), versions, [key, since], "inner"
    )
    return lookup_join(rows, materialize(matched_versions), [key, at])


def asof_join_daily(
    rows: DataFrame, versions: DataFrame, key: str, at: str, since: str
) -> DataFrame:
    """Perform an as-of join optimized for a few keys with roughly daily versions, such as prices.

    Versions are exploded to one row per day covered, so the day becomes part of the join key. Rows
    after a key's last version join on that version's day. ``rows`` is read once and never sorted.
    """
    days = F.sequence(
        to_calendar_date(since), to_calendar_date(F.coalesce("_until", since))
    )
    daily_versions = materialize(
        _add_validity_end(versions, key, since).withColumn("_day", F.explode(days))
    )
    last_days = daily_versions.groupBy(key).agg(F.max("_day").alias("_day"))
    rows_with_day = lookup_join(rows, last_days, [key]).withColumn(
        "_day", F.least("_day", to_calendar_date(at))
    )
    return lookup_join(
        rows_with_day, daily_versions, [key, "_day"], condition=_is_valid_at(since, at)
    ).drop("_day", "_until")


def _add_validity_end(versions: DataFrame, key: str, since: str) -> DataFrame:
    return versions.withColumn(
        "_until", F.lead(since).over(Window.partitionBy(key).orderBy(since))
    )


def _is_valid_at(since: str, at: str) -> Column:
    return (F.col(since) <= F.col(at)) & (
        F.isnull("_until") | (F.col(at) < F.col("_until"))
    )
