"""Track the latest applied change for each key of a warehouse table.

The applied-change log is committed with the table and retains deletes as tombstones, so late or duplicate
changes are detected even after the row has been deleted.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.operators.joins import distinct_keys, lookup_join
from orderloom.operators.merge import filter_by_keys
from orderloom.operators.skew import KeySketch
from orderloom.plans.changes.feeds import get_latest_changes
from orderloom.sources.schemas import APPLIED_CHANGES, TABLE_KEYS
from orderloom.sources.scratch import materialize
from orderloom.sources.warehouse import Warehouse


def with_change_flags(
    warehouse: Warehouse, table: str, changes: DataFrame
) -> DataFrame:
    """Flag each change as newer (``_is_new``) or older (``_is_stale``) than its key's last applied change."""
    if APPLIED_CHANGES[table] not in warehouse:
        return changes.withColumns({"_is_new": F.lit(True), "_is_stale": F.lit(False)})
    key = TABLE_KEYS[table]
    version = F.struct("changed_at", "update_id")
    applied_changes = filter_by_keys(
        warehouse.read(APPLIED_CHANGES[table]), distinct_keys(changes, key)
    )
    latest_applied = applied_changes.groupBy(key).agg(F.max(version).alias("_applied"))
    is_new = F.isnull("_applied") | (version > F.col("_applied"))
    is_stale = version < F.col("_applied")
    flags = {"_is_new": is_new, "_is_stale": is_stale.eqNullSafe(True)}
    return (
        lookup_join(changes, latest_applied, [key]).withColumns(flags).drop("_applied")
    )


def stage_new_changes(warehouse: Warehouse, table: str, feed: DataFrame) -> DataFrame:
    """Return each key's latest change in ``feed`` if newer than all applied ones, and stage it as applied."""
    new_changes = (
        with_change_flags(warehouse, table, feed)
        .filter("_is_new")
        .drop("_is_new", "_is_stale")
    )
    latest_changes = materialize(get_latest_changes(new_changes, [TABLE_KEYS[table]]))
    record_applied_changes(warehouse, table, latest_changes)
    return latest_changes


def record_applied_changes(
    warehouse: Warehouse, table: str, changes: DataFrame
) -> None:
    """Stage an append to the applied-change log. Superseded entries are removed during compaction."""
    key = TABLE_KEYS[table]
    log_entries = changes.select(key, "changed_at", "update_id")
    warehouse.append(
        APPLIED_CHANGES[table],
        log_entries,
        key,
        condense=lambda df: get_latest_changes(df, [key]),
    )


def split_by_applied_changes(
    warehouse: Warehouse, table: str, df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows whose key has an applied change and the remaining rows."""
    if APPLIED_CHANGES[table] not in warehouse:
        return df.limit(0), df
    applied_keys = distinct_keys(
        warehouse.read(APPLIED_CHANGES[table]), TABLE_KEYS[table]
    )
    sketch = KeySketch(df, applied_keys.columns)
    return tuple(
        lookup_join(df, applied_keys, applied_keys.columns, how, sized_by=sketch)
        for how in ("left_semi", "left_anti")
    )
