"""Line parsers for export files: orders as CSV, customers as JSON Lines.

Spark's built-in readers repair or coerce much of what should be quarantined here, such as stray quotes,
``1e3`` as an amount, ``12.5`` as a phone number or text after a JSON object. These parsers take a
``line_text`` column and add the record's columns and ``bad_line``. A malformed line gets null values
and its raw text in ``bad_line``; it never fails the job.
"""

from collections.abc import Mapping
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.sources.schemas import CUSTOMER_SCHEMA, ORDER_SCHEMA
from orderloom.sources.tables import Source, SourceLike, read_table

# These patterns use possessive quantifiers, so a line of any length matches in linear time.
_CSV_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'
_CSV_NUMBER_PATTERNS = {"bigint": r"-?\d++", "double": r"-?\d++(?:\.\d++)?+"}

_JSON_STRING_OR_INTEGER_PATTERN = (
    r'"((?:[^"\\]++|\\.)*+)"|(?<=[:\s])(-?(?:0|[1-9]\d*+))(?=\s*+[,}])'
)
_NO_LIMIT = str(2**31 - 1)
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "error",
    "maxNestingDepth": _NO_LIMIT,
    "maxNumLen": _NO_LIMIT,
    "maxStringLen": _NO_LIMIT,
}


def read_lines(
    spark: SparkSession, source: SourceLike, table: str, from_files: bool = False
) -> DataFrame:
    """Read export lines as ``line_id``, ``file_name`` and ``line_text``; ``line_id`` sorts in arrival order.

    Reads the source's ``table``, or the files in the ``source`` directory if ``from_files`` is set.
    """
    if not from_files:
        return read_table(spark, source, table)
    lines = spark.read.text(
        source.location if isinstance(source, Source) else str(source)
    )
    ordering_columns = [
        "_metadata.file_modification_time",
        "_metadata.file_name",
        "_metadata.file_block_start",
    ]
    line_id = F.struct(*ordering_columns, F.monotonically_increasing_id())
    return lines.select(
        line_id.alias("line_id"),
        "_metadata.file_name",
        F.col("value").alias("line_text"),
    )


def parse_order_lines(lines: DataFrame) -> DataFrame:
    """Parse CSV order lines. Headers and empty lines are skipped; empty fields become null."""
    text = F.col("line_text")
    line_pattern = ",".join(
        _csv_pattern(data_type) for data_type in ORDER_SCHEMA.values()
    )
    unquoted_fields = F.transform(
        F.regexp_extract_all(
            F.concat(text, F.lit(",")), F.lit(f"({_CSV_FIELD_PATTERN}),")
        ),
        _unquote,
    )
    fields = F.when(text.contains('"'), unquoted_fields).otherwise(F.split(text, ","))
    parsed_df = _with_parsed(
        lines.filter(~text.isin("", ",".join(ORDER_SCHEMA))),
        F.when(text.rlike(rf"\A{line_pattern}\z"), fields),
    )

    parsed = F.col("_parsed")
    values, checks = {}, [parsed.isNotNull()]
    for position, (name, data_type) in enumerate(ORDER_SCHEMA.items()):
        raw_value = F.nullif(F.get(parsed, position), F.lit(""))
        values[name] = raw_value.try_cast(data_type)
        if data_type == "bigint":
            checks.append(raw_value.isNull() | values[name].isNotNull())
    return _validate_records(parsed_df, values, checks)


def parse_customer_lines(lines: DataFrame) -> DataFrame:
    """Parse one JSON customer object per line. Missing keys become null, and unknown keys are ignored.

    ``from_json`` loses each value's original type, so strings and integers are tagged first:
    ``"Ann"`` becomes ``":Ann"`` and ``17`` becomes ``"17:"``. It also ignores text after the first value,
    so the line is wrapped in an array ending in a sentinel that the parser must reach.
    """
    text = F.col("line_text")
    tagged_json = F.regexp_replace(text, _JSON_STRING_OR_INTEGER_PATTERN, '"$2:$1"')
    wrapped_json = F.concat(F.lit('{"items":['), tagged_json, F.lit(',{"last":true}]}'))
    fields_ddl = ", ".join(f"`:{name}` string" for name in CUSTOMER_SCHEMA)
    schema = f"items array<struct<{fields_ddl}, last boolean>>, error string"
    parsed_df = _with_parsed(
        lines.filter(text != ""),
        F.from_json(wrapped_json, schema, _STRICT_JSON_OPTIONS),
    )

    record = F.get("_parsed.items", 0)
    sentinel = F.get("_parsed.items", 1)
    values = {}
    checks = [
        F.col("_parsed.error").isNull(),
        record.isNotNull(),
        sentinel["last"].isNotNull(),
    ]
    for name, data_type in CUSTOMER_SCHEMA.items():
        tagged_value = record[f":{name}"]
        value = F.when(
            tagged_value.rlike(r"\A-?\d++:\z"), F.substring_index(tagged_value, ":", 1)
        )
        if data_type == "string":
            value = F.when(
                tagged_value.startswith(":"), F.substr(tagged_value, F.lit(2))
            ).otherwise(value)
        values[name] = value.try_cast(data_type)
        checks.append(tagged_value.isNull() | values[name].isNotNull())
    return _validate_records(parsed_df, values, checks)


def _csv_pattern(data_type: str) -> str:
    number_pattern = _CSV_NUMBER_PATTERNS.get(data_type)
    return (
        f'(?:"(?:{number_pattern})?+"|(?:{number_pattern})?+)'
        if number_pattern
        else _CSV_FIELD_PATTERN
    )


def _unquote(field: Column) -> Column:
    unquoted = F.replace(
        field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(field.startswith('"'), unquoted).otherwise(field)


def _with_parsed(lines: DataFrame, parsed: Column) -> DataFrame:
    # Use explode so that each line is parsed once; the optimizer would inline a projection into every filter.
    return lines.withColumn("_parsed", F.explode(F.array(parsed)))


def _validate_records(
    parsed_df: DataFrame, values: Mapping[str, Column], checks: list[Column]
) -> DataFrame:
    is_valid = F.col("_good")
    columns = {name: F.when(is_valid, value) for name, value in values.items()}
    columns["bad_line"] = F.when(~is_valid, F.col("line_text"))
    flagged_df = parsed_df.withColumn("_good", reduce(and_, checks))
    return flagged_df.withColumns(columns).drop("line_text", "_parsed", "_good")
