"""Build the customer history as a type 2 slowly changing dimension (SCD2)."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.functions.values import flag
from orderloom.operators.ordered import (
    last_before,
    lead_value,
    running_total,
    scan_in_order,
)
from orderloom.plans.changes.feeds import is_delete, get_latest_changes
from orderloom.plans.cleaning import (
    clean_customers,
    normalize_contacts,
    with_signup_timestamp,
)
from orderloom.sources.tables import SourceLike, read_table
from orderloom.sources.warehouse import Warehouse

CUSTOMER_HISTORY = "customer_history"
_TRACKED_COLUMNS = ("full_name", "email", "phone", "signup_date")


def build_customer_versions(dimension: DataFrame, feed: DataFrame) -> DataFrame:
    """Replay the change feed over a dimension and return each version with its validity interval.

    No-op changes are skipped, and a delete only closes the current version.
    ``valid_from`` is null for the initial dimension row; ``valid_to`` is exclusive, and null for the current version.
    """
    exists = F.col("exists")
    state = F.struct(
        exists, *[F.when(exists, F.col(name)).alias(name) for name in _TRACKED_COLUMNS]
    )
    initial_rows = dimension.filter(F.isnotnull("customer_id")).withColumn(
        "exists", F.lit(True)
    )
    changes = normalize_contacts(
        with_signup_timestamp(get_latest_changes(feed, ["customer_id", "changed_at"]))
    )
    events = initial_rows.unionByName(
        changes.withColumn("exists", ~is_delete()), allowMissingColumns=True
    )

    def scan_by_customer(df: DataFrame, **scans) -> DataFrame:
        return scan_in_order(df, ["customer_id"], ["valid_from"], scans, sized_by=feed)

    states = events.select(
        "customer_id", F.col("changed_at").alias("valid_from"), state.alias("state")
    )
    states_with_previous = scan_by_customer(
        states, previous=last_before(F.col("state"))
    )
    intervals = scan_by_customer(
        states_with_previous.filter("NOT state <=> previous").drop("previous"),
        version_no=running_total(flag(F.col("state.exists"))),
        valid_to=lead_value(F.col("valid_from")),
    )
    return intervals.filter("state.exists").select(
        "customer_id",
        "version_no",
        *[f"state.{name}" for name in _TRACKED_COLUMNS],
        "valid_from",
        "valid_to",
    )


def customer_history(
    spark: SparkSession, source: SourceLike, target: str | None = None
) -> DataFrame:
    """Write all customer versions to ``customer_history`` and return that table."""
    dimension = clean_customers(read_table(spark, source, "raw_customers"))
    versions = build_customer_versions(
        dimension, read_table(spark, source, "customer_updates")
    )
    warehouse = Warehouse(spark, target)
    warehouse.replace(CUSTOMER_HISTORY, versions)
    warehouse.commit()
    return warehouse.read(CUSTOMER_HISTORY)
