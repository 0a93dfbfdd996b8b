"""Run ad hoc SQL scripts against the raw and cleaned tables."""

import re
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession

from orderloom.functions.sqlite import register_date_functions
from orderloom.plans.inputs import read_dimension, read_facts
from orderloom.sources.schemas import DIM_CUSTOMERS, FCT_ORDERS
from orderloom.sources.tables import Source, SourceLike, read_table
from orderloom.sources.warehouse import Warehouse

RAW_TABLES = ("raw_customers", "raw_orders", "exchange_rates")

RAW_AND_LOADED_BY_STATUS = """
    WITH raw AS (SELECT status, count(*) AS raw_rows FROM raw_orders GROUP BY status),
    loaded AS (
        SELECT status, count(*) AS fact_rows,
            sum(if(huge = 0, usd_amount, 0)::DECIMAL(38, 4)) AS usd, sum(huge) AS huge
        FROM (SELECT *, if(abs(usd_amount) < 1e18, 0, usd_amount) AS huge FROM fct_orders)
        GROUP BY status
    )
    SELECT raw.status, raw_rows, coalesce(fact_rows, 0) AS fact_rows, double(usd) + huge AS usd_total
    FROM raw LEFT JOIN loaded ON raw.status <=> loaded.status;
"""

_COMMENT_PATTERN = r"--[^\n]*|/\*.*?\*/"
_QUOTED_PATTERN = r"""'(?:[^'\\]|\\.)*'|"(?:[^"\\]|\\.)*"|`[^`]*`"""
_STATEMENT_PATTERN = re.compile(
    f"(?:{_COMMENT_PATTERN}|{_QUOTED_PATTERN}|[^;])+", re.DOTALL
)


def register_tables(
    spark: SparkSession, source: SourceLike, warehouse_location: str | None = None
) -> None:
    """Register the three raw tables, ``dim_customers`` and ``fct_orders`` as temporary views.

    The last two are computed on the fly unless they exist in the warehouse at ``warehouse_location``,
    whose other tables are registered too. For compatibility with existing scripts, raw tables are also
    aliased to their source names, and SQLite's ``julianday`` and ``strftime`` are registered.
    """
    tables = {name: read_table(spark, source, name) for name in RAW_TABLES}
    source_aliases = source.names if isinstance(source, Source) else {}
    tables |= {
        alias: tables[name]
        for name, alias in source_aliases.items()
        if name in tables and alias.isidentifier()
    }
    if warehouse_location:
        warehouse = Warehouse(spark, warehouse_location)
        tables = {name: warehouse.read(name) for name in warehouse.tables()} | tables
    tables |= {
        DIM_CUSTOMERS: read_dimension(spark, tables),
        FCT_ORDERS: read_facts(spark, tables),
    }
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    register_date_functions(spark)


def run_script(spark: SparkSession, script: str) -> Iterator[DataFrame]:
    """Run a script's statements in order and yield each result.

    Statements are split on semicolons outside quotes and comments.
    """
    for statement in _STATEMENT_PATTERN.findall(script):
        if re.sub(_COMMENT_PATTERN, "", statement, flags=re.DOTALL).strip():
            yield spark.sql(statement)


def sql_over_named_tables(
    spark: SparkSession, source: SourceLike, *, script: str = RAW_AND_LOADED_BY_STATUS
) -> DataFrame:
    """Register the tables, run ``script`` and return its last result. The default compares raw and loaded orders."""
    register_tables(spark, source)
    results = list(run_script(spark, script))
    if not results:
        raise ValueError("the script holds no statement")
    return results[-1]


def named_table_sizes(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Return the name and row count of each raw and cleaned table available to SQL."""
    count_queries = [
        f"SELECT '{name}' AS table_name, count(*) AS row_count FROM {name}"
        for name in (*RAW_TABLES, DIM_CUSTOMERS, FCT_ORDERS)
    ]
    return sql_over_named_tables(
        spark, source, script=" UNION ALL ".join(count_queries)
    )
