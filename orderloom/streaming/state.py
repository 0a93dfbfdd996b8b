"""State persisted between micro-batches by the change-feed streams.

Duplicate and late changes can arrive after any delay, so this state can never expire. It is kept in
warehouse tables rather than in Spark's state store: tables cost only file storage, commit together
with the results, and allow duplicate rows to be combined before the shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.functions.money import sum_totals
from orderloom.operators.merge import build_key_range_filter
from orderloom.sources.warehouse import Warehouse


def read_state_table(
    warehouse: Warehouse, table: str, template_df: DataFrame
) -> DataFrame:
    """Read a state table, initializing it as empty with the schema of ``template_df`` if it does not exist."""
    warehouse.declare(table, template_df.schema)
    return warehouse.read(table)


def compact_for_write(df: DataFrame) -> DataFrame:
    """Rebalance partitions so the output file count depends on data size rather than task count."""
    return df.hint("rebalance")


def deduplicate_changes(batch_df: DataFrame, seen_df: DataFrame) -> DataFrame:
    """Deduplicate a batch by ``update_id`` and drop changes already present in ``seen_df``."""
    seen_ids = seen_df.select("update_id").filter(
        build_key_range_filter(batch_df, "update_id")
    )
    return batch_df.dropDuplicates(["update_id"]).join(
        seen_ids, "update_id", "left_anti"
    )


def accumulate_totals(
    warehouse: Warehouse, table: str, deltas: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return a small totals table with ``deltas`` added. All non-key columns must be counts or money totals."""
    combined = read_state_table(warehouse, table, deltas).unionByName(deltas)
    agg_fns = {
        name: sum_totals if dtype.startswith("struct") else F.sum
        for name, dtype in combined.drop(*keys).dtypes
    }
    return combined.groupBy(*keys).agg(
        *[agg_fn(name).alias(name) for name, agg_fn in agg_fns.items()]
    )


def advance_max_event_time(
    warehouse: Warehouse, progress_key: str, changes: DataFrame
) -> Column:
    """Update and return the maximum ``changed_at`` seen in a feed so far, or null if there is none."""
    batch_max = changes.agg(F.max("changed_at").cast("string")).first()[0]
    if batch_max:
        warehouse.progress[progress_key] = max(
            batch_max, warehouse.progress.get(progress_key, batch_max)
        )
    return F.lit(warehouse.progress.get(progress_key)).cast("timestamp_ntz")
