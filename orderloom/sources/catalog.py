"""Catalog views over warehouse tables, so that any SQL client can read them without this package."""

from collections.abc import Sequence

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from orderloom.sources import files
from orderloom.sources.parts import FILE_NAME_SQL, Part


def create_or_replace_view(
    spark: SparkSession,
    namespace: str,
    table: str,
    location: str,
    schema: StructType,
    parts: Sequence[Part],
) -> None:
    """Create or replace the view ``namespace.table`` with the given schema over the active files of ``parts``."""
    location = files.qualify_path(spark, location)

    def build_select_list(stored_column_count: int) -> str:
        values = [
            quote_identifier(name) for name in schema.names[:stored_column_count]
        ] + ["NULL"] * len(schema)
        casts = (
            f"CAST({value} AS {column.dataType.simpleString()})"
            for value, column in zip(values, schema)
        )
        return ", ".join(
            f"{cast} AS {quote_identifier(name)}"
            for cast, name in zip(casts, schema.names)
        )

    def build_part_query(part: Part) -> str:
        where_clause = (
            f" WHERE {FILE_NAME_SQL} NOT IN ({', '.join(map(repr, part.retired))})"
            if part.retired
            else ""
        )
        return f"SELECT {build_select_list(part.columns)} FROM parquet.{quote_identifier(f'{location}/{part.pattern}')}{where_clause}"

    view_query = (
        " UNION ALL ".join(map(build_part_query, parts))
        or f"SELECT {build_select_list(0)} LIMIT 0"
    )
    spark.sql(
        f"CREATE NAMESPACE IF NOT EXISTS {quote_identifier(namespace)} LOCATION :path",
        {"path": f"{location}/_catalog"},
    )
    spark.sql(
        f"CREATE OR REPLACE VIEW {quote_identifier(namespace)}.{quote_identifier(table)} AS {view_query}"
    )


def quote_identifier(name: str) -> str:
    """Quote and escape a name for use as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"
