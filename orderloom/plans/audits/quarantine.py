"""Validate raw orders and quarantine invalid rows for review."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.functions.dates import coerce_timestamp, to_calendar_date
from orderloom.functions.orders import SYSTEM_ERROR, has_status, raw_order_day
from orderloom.functions.values import is_missing, is_positive
from orderloom.operators.joins import join_on, lookup_join
from orderloom.operators.quality import find_duplicate_keys, replace_nan_with_null
from orderloom.operators.skew import KeySketch
from orderloom.session import run_in_parallel
from orderloom.sources.scratch import materialize
from orderloom.sources.tables import SourceLike, read_table
from orderloom.sources.warehouse import Warehouse

ACCEPTED_ORDERS = "accepted_orders"
QUARANTINED_ORDERS = "quarantined_orders"


def with_rejection_reasons(
    orders: DataFrame, customers: DataFrame, among: DataFrame | None = None
) -> DataFrame:
    """Add a ``reasons`` column of comma-separated failed rules to raw orders, or ``''`` if none fail.

    If ``orders`` is a subset, pass all orders as ``among`` to check id uniqueness against them.

    Order ids and customers that fail a rule are found first, using only the required columns. They are
    usually few enough to broadcast, which avoids shuffling the full order rows.
    """
    duplicate_ids, suspect_customers = run_in_parallel(
        orders.sparkSession,
        lambda: materialize(
            find_duplicate_keys(orders if among is None else among, "order_id")
        ),
        lambda: materialize(_find_suspect_customers(orders, customers)),
    )
    sketch = KeySketch(orders, ["customer_id"], ["order_id"])
    enriched = lookup_join(orders, suspect_customers, ["customer_id"], sized_by=sketch)
    enriched = lookup_join(enriched, duplicate_ids, ["order_id"], sized_by=sketch)
    rejection_rules = {
        "bad_id": F.isnull("order_id") | F.isnotnull("occurrence_count"),
        "bad_amount": ~is_positive("total_amount"),
        "bad_date": F.isnull("_day"),
        "no_currency": is_missing("currency"),
        "system_error": has_status(SYSTEM_ERROR),
        "orphan": F.isnull("customer_id") | F.col("_is_unknown"),
        "before_signup": F.col("_day") < F.col("_first_signup"),
    }
    reasons = F.concat_ws(
        ",", *[F.when(condition, name) for name, condition in rejection_rules.items()]
    )
    validated = enriched.withColumn("_day", raw_order_day()).withColumn(
        "reasons", reasons
    )
    return replace_nan_with_null(
        validated.drop("_first_signup", "_is_unknown", "occurrence_count", "_day")
    )


def quarantine_orders(
    spark: SparkSession, source: SourceLike, target: str | None = None
) -> DataFrame:
    """Split the raw orders into ``accepted_orders`` and ``quarantined_orders``; return the latter.

    Every raw row is written to exactly one table, and both tables are written in a single pass.
    """
    orders = read_table(spark, source, "raw_orders")
    validated = with_rejection_reasons(
        orders, read_table(spark, source, "raw_customers")
    )
    target_table = F.when(F.col("reasons") == "", ACCEPTED_ORDERS).otherwise(
        QUARANTINED_ORDERS
    )
    columns_by_table = {
        ACCEPTED_ORDERS: orders.columns,
        QUARANTINED_ORDERS: validated.columns,
    }
    warehouse = Warehouse(spark, target)
    warehouse.replace_split(
        "screened_orders", validated, target_table, columns_by_table
    )
    warehouse.commit()
    return warehouse.read(QUARANTINED_ORDERS)


def _find_suspect_customers(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Return customer ids in ``orders`` with no customer record or with an order before ``_first_signup``."""
    signups = customers.groupBy("customer_id").agg(
        F.min(to_calendar_date(coerce_timestamp("signup_date"))).alias("_first_signup"),
        F.count("*").alias("_records"),
    )
    first_orders = orders.groupBy("customer_id").agg(
        F.min(raw_order_day()).alias("_first_order")
    )
    return (
        join_on(first_orders, signups, ["customer_id"])
        .filter(F.isnull("_records") | (F.col("_first_order") < F.col("_first_signup")))
        .select(
            "customer_id", "_first_signup", F.isnull("_records").alias("_is_unknown")
        )
    )
