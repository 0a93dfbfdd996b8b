"""Helpers for change data capture (CDC) feeds, which have at-least-once delivery and no ordering guarantee."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.operators.ranking import first_per_group
from orderloom.plans.cleaning import (
    clean_orders,
    normalize_contacts,
    with_signup_timestamp,
)
from orderloom.sources.schemas import CHANGE_SCHEMA


def is_insert() -> Column:
    """Return a predicate that matches inserts."""
    return F.col("change_type") == "INSERT"


def is_delete() -> Column:
    """Return a predicate that matches deletes. All other change types carry the full row."""
    return F.col("change_type") == "DELETE"


def get_latest_changes(feed: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the latest change for each non-null key, breaking ties by highest ``update_id``."""
    keyed_changes = feed.filter(" AND ".join(f"{key} IS NOT NULL" for key in keys))
    return first_per_group(
        keyed_changes, keys, [F.desc("changed_at"), F.desc("update_id")]
    )


def build_customers_from_changes(changes: DataFrame) -> DataFrame:
    """Build dimension rows from customer changes, excluding deletes."""
    return normalize_contacts(
        with_signup_timestamp(changes.filter(~is_delete()).drop(*CHANGE_SCHEMA))
    )


def build_facts_from_changes(changes: DataFrame, rates: DataFrame) -> DataFrame:
    """Build fact rows from order changes, excluding deletes. Each change yields zero or more rows."""
    return clean_orders(changes.filter(~is_delete()).drop(*CHANGE_SCHEMA), rates)
