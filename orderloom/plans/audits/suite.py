"""The standard audits of customers and orders as one job."""

from collections.abc import Callable
from functools import partial, reduce
from operator import or_

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from orderloom.functions.orders import order_defect_conditions
from orderloom.functions.values import null_to_zero
from orderloom.operators.joins import lookup_join
from orderloom.operators.quality import (
    count_defects,
    with_percentages,
    replace_nan_with_null,
)
from orderloom.plans.audits import customers, orders
from orderloom.session import run_in_parallel
from orderloom.sources.frames import create_literal_df
from orderloom.sources.schemas import ORDER_SCHEMA
from orderloom.sources.scratch import materialize
from orderloom.sources.tables import SourceLike, read_table
from orderloom.sources.warehouse import Warehouse

STANDARD_AUDITS = (
    customers.audit_duplicate_customer_ids,
    customers.audit_duplicate_customer_rows,
    customers.audit_missing_email,
    customers.audit_missing_phone,
    customers.audit_customer_completeness,
    orders.audit_invalid_amounts,
    orders.audit_orphan_orders,
    orders.audit_orders_before_signup,
    orders.audit_missing_order_date,
    orders.audit_missing_currency,
    orders.audit_order_quality,
    orders.audit_status_distribution,
)
_CUSTOMER_AUDITS = STANDARD_AUDITS[:5]
_DEFECT_DETAIL_AUDITS = (
    orders.audit_invalid_amounts,
    orders.audit_missing_order_date,
    orders.audit_missing_currency,
)

AuditResults = dict[Callable, DataFrame]


def audit_suite(
    spark: SparkSession, source: SourceLike, target: str | None = None
) -> DataFrame:
    """Run the twelve standard audits, store each result under its name, and count their rows.

    The sources are listed once, so all audits see the same files. The results replace those of the
    previous run in one commit.
    """
    tables = {
        name: read_table(spark, source, name)
        for name in ("raw_customers", "raw_orders")
    }
    warehouse = Warehouse(spark, target)

    def stage(audit: Callable, result: DataFrame) -> tuple[str, int]:
        written = Observation()
        warehouse.replace(
            audit.__name__, result.observe(written, F.count("*").alias("rows"))
        )
        return audit.__name__, written.get["rows"]

    def run(
        audits: Callable[[dict[str, DataFrame]], AuditResults],
    ) -> list[tuple[str, int]]:
        return run_in_parallel(
            spark, *[partial(stage, *found) for found in audits(tables).items()]
        )

    counts = run_in_parallel(
        spark,
        *[
            partial(run, group)
            for group in (_of_customers, _order_listings, _order_summaries)
        ]
    )
    warehouse.commit()
    return create_literal_df(
        spark, sorted(sum(counts, [])), "audit_name string, result_rows bigint"
    )


def _of_customers(tables: dict[str, DataFrame]) -> AuditResults:
    return {
        audit: audit(tables["raw_customers"].sparkSession, tables)
        for audit in _CUSTOMER_AUDITS
    }


def _order_listings(tables: dict[str, DataFrame]) -> AuditResults:
    """One scan and one join set aside the few orders that any of five audits can list."""
    spark = tables["raw_orders"].sparkSession
    accounts = (
        tables["raw_customers"]
        .groupBy("customer_id")
        .agg(F.max("signup_date").alias("last_signup"), F.count("*").alias("records"))
    )
    is_orphan = F.isnull("records")
    is_early = F.col("order_date") < F.col("last_signup")
    joined = lookup_join(
        tables["raw_orders"].select(*ORDER_SCHEMA), accounts, ["customer_id"]
    )
    suspects = materialize(
        joined.filter(
            reduce(or_, [is_orphan, is_early, *order_defect_conditions().values()])
        )
    )
    early = tables | {"raw_orders": suspects.filter(is_early)}
    return {
        orders.audit_orders_before_signup: orders.audit_orders_before_signup(
            spark, early
        ),
        orders.audit_orphan_orders: replace_nan_with_null(
            suspects.filter(is_orphan).select(*ORDER_SCHEMA).drop("currency")
        ),
        **{
            audit: audit(spark, {"raw_orders": suspects})
            for audit in _DEFECT_DETAIL_AUDITS
        },
    }


def _order_summaries(tables: dict[str, DataFrame]) -> AuditResults:
    """One aggregate, the defects per status, holds both summaries."""
    per_status = materialize(
        count_defects(
            tables["raw_orders"],
            "total_orders",
            order_defect_conditions(),
            per=["status"],
        )
    )
    totals = per_status.agg(
        *[F.sum(name).alias(name) for name in per_status.columns[1:]]
    )
    return {
        orders.audit_order_quality: totals.withColumn(
            "total_orders", null_to_zero("total_orders")
        ),
        orders.audit_status_distribution: with_percentages(
            per_status.selectExpr("status", "total_orders order_count")
        ),
    }
