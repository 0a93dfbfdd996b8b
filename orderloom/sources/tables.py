"""Read source tables in batch or streaming mode, and export results."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from os import PathLike

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from orderloom.sources import files
from orderloom.sources.schemas import SOURCE_TABLES, conform_to_schema, to_ddl
from orderloom.sources.warehouse import Warehouse

CATALOG = "catalog"
JDBC = "jdbc"

# By default, Spark reads a malformed record as nulls, ends a CSV record at a quoted line break,
# trims CSV values on write, and omits null fields from JSON output.
_FORMAT_DEFAULTS = {
    "csv": {
        "header": "true",
        "escape": '"',
        "mode": "FAILFAST",
        "multiLine": "true",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    },
    "json": {"mode": "FAILFAST", "ignoreNullFields": "false"},
}
# In CSV, an unquoted empty field is null and a quoted one is an empty string. Spark distinguishes them
# only if nullValue is set to something else.
_READ_DEFAULTS = {"csv": {"nullValue": "\0null"}}
_JDBC_PARTITION_OPTIONS = (
    "partitionColumn",
    "lowerBound",
    "upperBound",
    "numPartitions",
)
_SMALL_TABLES = ("exchange_rates", "rate_corrections")
_BATCH_LIMIT_OPTIONS = ("maxFilesPerTrigger", "maxBytesPerTrigger")
_DEFAULT_FILES_PER_BATCH = 10_000


@dataclass(frozen=True)
class Source:
    """Location and reader configuration for the source tables.

    ``format`` is a Spark file format, for which ``location`` is a directory that holds each table as
    ``<table>.<format>`` or ``<table>``; or ``catalog``, with a database name; or ``jdbc``, with a
    URL. ``options`` are passed to Spark's reader. ``names`` maps table names to their names in the source.

    Each CSV file is read by one task, since values may contain line breaks; set ``multiLine=false`` to make
    it splittable. JSON needs an extra pass for schema inference. JDBC requires Spark's four partitioning
    options, which apply to all but the rate tables. Use ``<table>.<option>`` to set an option for one table.
    """

    location: str
    format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    names: Mapping[str, str] = field(default_factory=dict, repr=False)


# A plain path is a directory of Parquet tables; a mapping supplies DataFrames by table name.
SourceLike = Source | str | PathLike | Mapping[str, DataFrame]


def read_table(spark: SparkSession, source: SourceLike, table: str) -> DataFrame:
    """Read a source table and cast it to its declared types. Raises an error if a column is missing."""
    df = find_table(spark, source, table)
    if df is None:
        df = _load_table(spark, _resolve_external_source(source, table), table)
    return conform_to_schema(df, table)


def find_table(spark: SparkSession, source: SourceLike, table: str) -> DataFrame | None:
    """Look up a table in a DataFrame mapping or a warehouse, returning ``None`` if it is not found."""
    if isinstance(source, Mapping):
        return source.get(table)
    source = _resolve_external_source(source, table)
    if source.format != "parquet":
        return None
    warehouse = Warehouse(spark, source.location)
    name = source.names.get(table, table)
    return warehouse.read(name) if name in warehouse else None


def stream_table(spark: SparkSession, source: SourceLike, table: str) -> DataFrame:
    """Read a source table as a stream that picks up new files as they arrive."""
    if isinstance(source, Mapping):
        return conform_to_schema(source[table], table)
    source = _resolve_external_source(source, table)
    options = _get_read_options(source, table)
    if source.format == CATALOG:
        df = spark.readStream.options(**options).table(_catalog_name(source, table))
        return conform_to_schema(df, table)
    if not any(limit in options for limit in _BATCH_LIMIT_OPTIONS):
        options["maxFilesPerTrigger"] = str(_DEFAULT_FILES_PER_BATCH)
    path = _resolve_table_path(spark, source, table)
    try:
        schema = _load_table(spark, source, table).schema
    except AnalysisException as error:
        if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
        # No files have arrived yet, so fall back to the declared schema.
        schema = to_ddl(SOURCE_TABLES[table])
    reader = spark.readStream.format(source.format).options(**options).schema(schema)
    # Use a glob pattern so that the path can be either a single file or a directory.
    parent, name = path.rsplit("/", 1)
    return conform_to_schema(reader.load(f"{parent}/{{{name}}}"), table)


def export_table(
    df: DataFrame, location: str, format: str = "parquet", **options: str
) -> None:
    """Export a DataFrame to a new directory, or to a new table if ``format`` is ``catalog``.

    Fails if the destination already exists; existing data is never overwritten.
    """
    writer = df.write.options(**_FORMAT_DEFAULTS.get(format, {}) | options)
    if format == CATALOG:
        writer.saveAsTable(location)
    else:
        writer.format(format).save(location)


def describe(source: SourceLike) -> str:
    """Describe the source for logging. JDBC URLs are omitted because they can contain passwords."""
    if isinstance(source, Mapping):
        return "the given DataFrames"
    if isinstance(source, Source):
        return "a JDBC database" if source.format == JDBC else source.location
    return str(source)


def _resolve_external_source(source: SourceLike, table: str) -> Source:
    if isinstance(source, Mapping):
        raise LookupError(f"no DataFrame was given for {table}")
    return source if isinstance(source, Source) else Source(str(source))


def _load_table(spark: SparkSession, source: Source, table: str) -> DataFrame:
    reader = spark.read.options(**_get_read_options(source, table))
    if source.format == CATALOG:
        return reader.table(_catalog_name(source, table))
    if source.format == JDBC:
        return reader.jdbc(source.location, source.names.get(table, table))
    path = _resolve_table_path(spark, source, table)
    if source.format == "json":
        reader = reader.schema(_build_json_schema(reader.json(path).schema, table))
    return reader.format(source.format).load(path)


def _build_json_schema(inferred_schema: StructType, table: str) -> StructType:
    """Build a schema of the fields in the data: declared fields with their declared types, then others as inferred."""
    declared_schema = StructType.fromDDL(to_ddl(SOURCE_TABLES[table]))
    if not inferred_schema.fields:
        return declared_schema
    present_columns = [
        column for column in declared_schema if column.name in inferred_schema.names
    ]
    return StructType(
        present_columns
        + [
            column
            for column in inferred_schema
            if column.name not in declared_schema.names
        ]
    )


def _get_read_options(source: Source, table: str) -> dict[str, str]:
    shared_options = {
        key: value
        for key, value in source.options.items()
        if key.split(".")[0] not in SOURCE_TABLES
    }
    table_options = {
        key.split(".", 1)[1]: value
        for key, value in source.options.items()
        if key.startswith(f"{table}.")
    }
    if source.format == JDBC and table in _SMALL_TABLES:
        shared_options = {
            key: value
            for key, value in shared_options.items()
            if key not in _JDBC_PARTITION_OPTIONS
        }
    elif source.format == JDBC and not all(
        option in shared_options | table_options for option in _JDBC_PARTITION_OPTIONS
    ):
        raise ValueError(
            f"reading {table} by JDBC in parallel needs the options {', '.join(_JDBC_PARTITION_OPTIONS)}"
        )
    return (
        _FORMAT_DEFAULTS.get(source.format, {})
        | _READ_DEFAULTS.get(source.format, {})
        | shared_options
        | table_options
    )


def _catalog_name(source: Source, table: str) -> str:
    return f"{source.location}.{source.names.get(table, table)}"


def _resolve_table_path(spark: SparkSession, source: Source, table: str) -> str:
    base_path = f"{source.location.rstrip('/')}/{source.names.get(table, table)}"
    path_with_extension = f"{base_path}.{source.format}"
    return (
        path_with_extension if files.exists(spark, path_with_extension) else base_path
    )
