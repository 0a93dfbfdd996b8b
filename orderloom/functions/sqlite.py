"""SQLite-compatible date functions for running SQLite scripts on Spark SQL."""

from pyspark.sql import SparkSession

_JULIAN_DAY_OF_1970 = 2440587.5
# Supported strftime codes, mapped to their start position and length in "YYYY-MM-DD HH:MM:SS".
_FIELDS = {
    "%Y": (1, 4),
    "%m": (6, 2),
    "%d": (9, 2),
    "%H": (12, 2),
    "%M": (15, 2),
    "%S": (18, 2),
}


def register_date_functions(spark: SparkSession) -> None:
    """Register ``julianday(moment)`` and ``strftime(layout, moment)``; unparseable timestamps return null.

    Both are SQL UDFs, which Spark inlines into the query. Only the year, month, day, hour, minute and
    second format codes are supported; any other code fails the query.
    """
    timestamp_sql = "try_cast(moment AS TIMESTAMP_NTZ)"
    strftime_sql = "layout"
    for code, (start, length) in _FIELDS.items():
        strftime_sql = f"replace({strftime_sql}, '{code}', substr(string({timestamp_sql}), {start}, {length}))"
    has_unknown_code = f"layout RLIKE '%(?![{''.join(code[1] for code in _FIELDS)}])'"
    strftime_sql = f"if({has_unknown_code}, raise_error('unsupported strftime code in ' || layout), {strftime_sql})"
    julianday_sql = f"({timestamp_sql} - TIMESTAMP_NTZ '1970-01-01')::DECIMAL(20, 6)::DOUBLE / 86400 + {_JULIAN_DAY_OF_1970}"
    ddl_prefix = "CREATE OR REPLACE TEMPORARY FUNCTION"
    spark.sql(
        f"{ddl_prefix} julianday(moment STRING) RETURNS DOUBLE RETURN {julianday_sql}"
    )
    spark.sql(
        f"{ddl_prefix} strftime(layout STRING, moment STRING) RETURNS STRING RETURN {strftime_sql}"
    )
