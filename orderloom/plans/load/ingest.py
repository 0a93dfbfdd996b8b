"""Ingest landed export files into raw tables and quarantine malformed lines."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.sources.exports import (
    parse_customer_lines,
    parse_order_lines,
    read_lines,
)
from orderloom.sources.schemas import CUSTOMER_SCHEMA, ORDER_SCHEMA
from orderloom.sources.tables import SourceLike
from orderloom.sources.warehouse import Warehouse

MALFORMED_ORDER_LINES = "broken_order_lines"
MALFORMED_CUSTOMER_LINES = "broken_customer_lines"


def ingest_order_csv(
    spark: SparkSession,
    source: SourceLike,
    target: str | None = None,
    *,
    from_files: bool = False
) -> DataFrame:
    """Ingest order CSV lines into ``raw_orders``, quarantining malformed lines in ``broken_order_lines``.

    Reads the ``order_export_lines`` table, or the files in the ``source`` directory if ``from_files``
    is set. Returns the union of the valid records and the malformed lines.
    """
    lines = read_lines(spark, source, "order_export_lines", from_files)
    warehouse = Warehouse(spark, target)
    return _store_parsed_lines(
        warehouse,
        parse_order_lines(lines),
        ORDER_SCHEMA,
        "raw_orders",
        MALFORMED_ORDER_LINES,
    )


def ingest_customer_json(
    spark: SparkSession,
    source: SourceLike,
    target: str | None = None,
    *,
    from_files: bool = False
) -> DataFrame:
    """Ingest customer JSON into ``raw_customers``, quarantining malformed lines in ``broken_customer_lines``.

    Reads the ``customer_export_lines`` table, or the files in the ``source`` directory if ``from_files``
    is set. Returns the union of the valid records and the malformed lines.
    """
    lines = read_lines(spark, source, "customer_export_lines", from_files)
    warehouse = Warehouse(spark, target)
    return _store_parsed_lines(
        warehouse,
        parse_customer_lines(lines),
        CUSTOMER_SCHEMA,
        "raw_customers",
        MALFORMED_CUSTOMER_LINES,
    )


def _store_parsed_lines(
    warehouse: Warehouse,
    parsed_lines: DataFrame,
    columns: Iterable[str],
    raw_table: str,
    quarantine_table: str,
) -> DataFrame:
    target_table = F.when(F.isnull("bad_line"), raw_table).otherwise(quarantine_table)
    columns_by_table = {
        raw_table: list(columns),
        quarantine_table: ["file_name", "bad_line"],
    }
    warehouse.replace_split(
        raw_table, parsed_lines.drop("line_id"), target_table, columns_by_table
    )
    warehouse.commit()
    malformed_lines = warehouse.read(quarantine_table).select("bad_line")
    return warehouse.read(raw_table).unionByName(
        malformed_lines, allowMissingColumns=True
    )
