"""Source profiling before a load: column statistics, unparseable dates and skewed customer ids."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.functions.dates import (
    OTHER_DATE_FORMATS,
    coerce_timestamp,
    parse_date_with_format,
)
from orderloom.functions.sketches import distinct_estimate, distinct_sketch
from orderloom.functions.values import null_to_zero
from orderloom.operators.joins import lookup_join, mark_matches
from orderloom.operators.skew import find_frequent_values, merge_group
from orderloom.sources.frames import create_literal_df
from orderloom.sources.schemas import SOURCE_TABLES
from orderloom.sources.scratch import materialize
from orderloom.sources.tables import SourceLike, read_table

_DATE_COLUMNS = {
    "raw_customers": "signup_date",
    "raw_orders": "order_date",
    "exchange_rates": "date",
}


def profile_raw_columns(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Profile every source column: missing values, maximum length and approximate distinct count.

    Each table is read once, and only counters and sketches are shuffled.
    """
    # Start from the schema's column list so that columns of empty tables also get a row.
    table_columns = [
        (table, name) for table in _DATE_COLUMNS for name in SOURCE_TABLES[table]
    ]
    partial_profiles = reduce(
        DataFrame.union,
        [
            _compute_partial_profile(read_table(spark, source, table), table)
            for table in _DATE_COLUMNS
        ],
    )
    return (
        create_literal_df(spark, table_columns, "table_name string, column_name string")
        .unionByName(partial_profiles, allowMissingColumns=True)
        .groupBy("table_name", "column_name")
        .agg(
            null_to_zero(F.sum("rows")).alias("row_count"),
            null_to_zero(F.sum("nulls")).alias("null_count"),
            null_to_zero(F.sum("empties")).alias("empty_count"),
            F.max("longest").cast("long").alias("max_length"),
            distinct_estimate(F.hll_union_agg("sketch")).alias("approx_distinct"),
        )
    )


def recover_unreadable_dates(
    spark: SparkSession,
    source: SourceLike,
    *,
    layouts: Sequence[str] = OTHER_DATE_FORMATS,
) -> DataFrame:
    """Find non-empty date strings that load as null and try parsing them with fallback formats.

    The formats in ``layouts`` are tried in order. Invalid dates never roll over into the next month.
    """
    date_strings = reduce(
        DataFrame.unionByName,
        [
            read_table(spark, source, table).select(
                F.lit(table).alias("table_name"), F.col(date_column).alias("date_text")
            )
            for table, date_column in _DATE_COLUMNS.items()
        ],
    )
    unparseable = (
        date_strings.filter(
            (F.col("date_text") != "") & coerce_timestamp("date_text").isNull()
        )
        .groupBy("table_name", "date_text")
        .agg(F.count("*").alias("row_count"))
    )
    parsed_by_format = {
        fmt: parse_date_with_format("date_text", fmt) for fmt in layouts
    }
    matched_formats = [
        F.when(parsed.isNotNull(), fmt) for fmt, parsed in parsed_by_format.items()
    ]
    return unparseable.withColumns(
        {
            "recovered_date": F.coalesce(
                *parsed_by_format.values(), F.lit(None).cast("date")
            ),
            "matched_format": F.coalesce(*matched_formats, F.lit(None).cast("string")),
        }
    )


def approx_heavy_customers(
    spark: SparkSession, source: SourceLike, *, share: float = 0.002
) -> DataFrame:
    """Find heavy-hitter customer ids in the orders, such as a guest checkout account.

    The result includes every id on at least ``share`` of the orders with a non-null customer id,
    and no id below half that threshold.
    """
    orders = read_table(spark, source, "raw_orders").filter(F.isnotnull("customer_id"))
    frequent_ids = find_frequent_values(orders, F.col("customer_id"), share)
    heavy_hitters = materialize(frequent_ids.withColumnRenamed("value", "customer_id"))
    customers = read_table(spark, source, "raw_customers")
    matched_customers = lookup_join(
        customers, heavy_hitters.select("customer_id"), ["customer_id"], "left_semi"
    )
    return mark_matches(heavy_hitters, matched_customers, "customer_id", "is_known")


def _compute_partial_profile(df: DataFrame, table: str) -> DataFrame:
    """Compute partial counters and sketches for a table, returning a few rows per column."""
    metrics = F.array(
        *[
            _build_column_metrics(name, data_type)
            for name, data_type in SOURCE_TABLES[table].items()
        ]
    )
    partial_aggregates = df.groupBy(merge_group()).agg(
        F.count("*").alias("rows"), metrics.alias("columns")
    )
    return partial_aggregates.select(
        F.lit(table).alias("table_name"), "rows", F.inline("columns")
    )


def _build_column_metrics(name: str, data_type: str) -> Column:
    value_sql = f"nanvl({name}, NULL)" if data_type == "double" else name
    length_sql = f"length({name})" if data_type == "string" else "int(NULL)"
    return F.struct(
        F.lit(name).alias("column_name"),
        F.expr(f"count_if({value_sql} IS NULL) AS nulls"),
        F.expr(f"count_if({length_sql} = 0) AS empties"),
        F.expr(f"max({length_sql}) AS longest"),
        # Hash first because the sketch does not support doubles and skips empty strings.
        distinct_sketch(
            F.expr(f"if({value_sql} IS NULL, NULL, xxhash64({name}))")
        ).alias("sketch"),
    )
