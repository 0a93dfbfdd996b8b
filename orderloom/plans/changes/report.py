"""Keep the stored lifetime value report in sync with the dimension and fact tables."""

from pyspark.sql import DataFrame

from orderloom.operators.joins import distinct_keys, lookup_join
from orderloom.operators.merge import KeyedRows
from orderloom.plans.reports.lifetime_value import (
    compute_lifetime_value,
    compute_order_totals,
)
from orderloom.sources.schemas import DIM_CUSTOMERS, FCT_ORDERS
from orderloom.sources.scratch import materialize
from orderloom.sources.warehouse import Warehouse

LIFETIME_VALUE = "customer_lifetime_value"


def stage_report(warehouse: Warehouse, affected_ids: DataFrame | None = None) -> None:
    """Stage an incremental report refresh from the staged tables. ``affected_ids`` must cover all changed customers.

    Falls back to a full refresh if ``affected_ids`` is None, or if the committed report is missing or stale.
    """
    customers, facts = warehouse.read(DIM_CUSTOMERS), warehouse.read(FCT_ORDERS)
    if affected_ids is None or not _is_report_current(
        Warehouse(warehouse.spark, warehouse.location, warehouse.version)
    ):
        warehouse.replace(
            LIFETIME_VALUE,
            compute_lifetime_value(customers, compute_order_totals(facts)),
        )
        return
    ids = materialize(distinct_keys(affected_ids, "customer_id"))
    customers, facts = (
        lookup_join(df, ids, ["customer_id"], "left_semi") for df in (customers, facts)
    )
    KeyedRows(warehouse, LIFETIME_VALUE, ids).replace_with(
        materialize(compute_lifetime_value(customers, compute_order_totals(facts)))
    )


def _is_report_current(snapshot: Warehouse) -> bool:
    latest_input_version = max(
        snapshot.changed_in(DIM_CUSTOMERS), snapshot.changed_in(FCT_ORDERS)
    )
    return (
        LIFETIME_VALUE in snapshot
        and snapshot.changed_in(LIFETIME_VALUE) >= latest_input_version
    )
