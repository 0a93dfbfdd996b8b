"""Ingest newly landed order export files into the fact table, deduplicating by order id."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.functions.money import to_dollars_or_zero, exact_sum
from orderloom.functions.values import is_positive
from orderloom.operators.joins import lookup_join, mark_matches
from orderloom.plans.changes.rates import stage_effective_rates
from orderloom.plans.cleaning import clean_orders
from orderloom.plans.load.refresh import open_initialized_warehouse
from orderloom.session import run_in_parallel
from orderloom.sources.exports import parse_order_lines, read_lines
from orderloom.sources.schemas import FCT_ORDERS, ORDER_SCHEMA, ORDER_FILE_MANIFEST
from orderloom.sources.scratch import materialize
from orderloom.sources.tables import SourceLike

_OUTCOMES = ("bad_lines", "rejected", "already_loaded", "repeated", "inserted")


def append_new_order_files(
    spark: SparkSession,
    source: SourceLike,
    target: str | None = None,
    *,
    folder: str | None = None
) -> DataFrame:
    """Append the orders from unprocessed export files and return the manifest of all files.

    Each line is counted under the first matching outcome: malformed, rejected for an invalid id or amount,
    already loaded, duplicate of an earlier line, or inserted. The facts and manifest are committed
    atomically, and later runs skip files listed in ``order_file_manifest``. Lines are read from the
    ``order_export_lines`` table, or from the CSV files in ``folder`` if given.
    """
    warehouse = open_initialized_warehouse(spark, source, target, FCT_ORDERS)
    lines = read_lines(
        spark, folder or source, "order_export_lines", from_files=bool(folder)
    )
    if ORDER_FILE_MANIFEST in warehouse:
        processed_files = warehouse.read(ORDER_FILE_MANIFEST).select("file_name")
        lines = lookup_join(lines, processed_files, ["file_name"], "left_anti")

    classified_lines = _with_outcome(
        materialize(parse_order_lines(lines)), warehouse.read(FCT_ORDERS)
    )
    new_orders = classified_lines.filter(F.col("outcome") == "inserted").select(
        "file_name", *ORDER_SCHEMA
    )
    new_facts = clean_orders(new_orders, stage_effective_rates(warehouse, source))
    run_in_parallel(
        spark,
        lambda: warehouse.append(FCT_ORDERS, new_facts.drop("file_name")),
        lambda: warehouse.append(
            ORDER_FILE_MANIFEST, _build_manifest(lines, classified_lines, new_facts)
        ),
    )
    warehouse.commit()
    return warehouse.read(ORDER_FILE_MANIFEST)


def _with_outcome(parsed_lines: DataFrame, facts: DataFrame) -> DataFrame:
    is_loadable = F.isnotnull("order_id") & is_positive("total_amount")
    incoming_ids = (
        parsed_lines.filter(is_loadable)
        .groupBy("order_id")
        .agg(F.min("line_id").alias("first_line"))
    )
    # Filter the facts to the incoming ids during the scan to avoid building a lookup from the whole fact table.
    loaded_ids = lookup_join(
        facts.select("order_id"), incoming_ids, ["order_id"], "left_semi"
    ).distinct()
    orders = materialize(
        mark_matches(incoming_ids, materialize(loaded_ids), "order_id", "is_loaded")
    )
    outcome = (
        F.when(F.isnotnull("bad_line"), "bad_lines")
        .when(~is_loadable, "rejected")
        .when(F.col("is_loaded"), "already_loaded")
        .when(F.col("line_id") > F.col("first_line"), "repeated")
        .otherwise("inserted")
    )
    return lookup_join(parsed_lines, orders, ["order_id"]).withColumn(
        "outcome", outcome
    )


def _build_manifest(
    lines: DataFrame, classified_lines: DataFrame, new_facts: DataFrame
) -> DataFrame:
    """Compute totals per file. The raw lines are included in the union so that header-only files also appear."""
    combined = (
        lines.select("file_name")
        .unionByName(
            classified_lines.select("file_name", "outcome"), allowMissingColumns=True
        )
        .unionByName(
            new_facts.select("file_name", "usd_amount"), allowMissingColumns=True
        )
    )
    return combined.groupBy("file_name").agg(
        *[
            F.count_if(F.col("outcome") == outcome).alias(outcome)
            for outcome in _OUTCOMES
        ],
        F.count("usd_amount").alias("rows_added"),
        to_dollars_or_zero(exact_sum()).alias("usd_added"),
    )
