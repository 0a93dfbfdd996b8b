"""Compare two snapshots of a table whose key need not be unique."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.functions.money import exact, sum_totals
from orderloom.operators.joins import lookup_join
from orderloom.sources.scratch import materialize


def diff_tables(
    old_df: DataFrame, new_df: DataFrame, key: str, amount_col: str
) -> DataFrame:
    """Return one row per ``key`` whose rows differ between the tables, counting duplicates.

    The output has the row counts ``old_rows`` and ``new_rows``, the exact totals of ``amount_col`` as
    ``old_total`` and ``new_total``, and ``changed_columns``: the sorted names of the columns with a
    value present on only one side. Comparisons are null-safe, and missing columns are treated as null.
    """
    is_new = F.col("_is_new")
    combined = old_df.withColumn("_is_new", F.lit(False)).unionByName(
        new_df.withColumn("_is_new", F.lit(True)), allowMissingColumns=True
    )
    columns = combined.drop("_is_new").columns
    count_deltas = combined.groupBy(*columns).agg(
        F.sum(F.when(is_new, 1).otherwise(-1)).alias("_gain")
    )
    changed_keys = materialize(
        count_deltas.filter(F.col("_gain") != 0).select(key).distinct()
    )

    column_values = F.array(
        *[
            F.struct(
                F.lit(name).alias("_column"), F.col(name).cast("string").alias("_value")
            )
            for name in columns
        ]
    )
    value_stats = (
        lookup_join(combined, changed_keys, [key], "left_semi", null_safe=True)
        .select(
            key, is_new, exact(amount_col).alias("_amount"), F.inline(column_values)
        )
        .groupBy(key, "_column", "_value")
        .agg(
            F.count_if(~is_new).alias("old_rows"),
            F.count_if(is_new).alias("new_rows"),
            sum_totals(
                F.when(~is_new & (F.col("_column") == key), F.col("_amount"))
            ).alias("old_total"),
            sum_totals(
                F.when(is_new & (F.col("_column") == key), F.col("_amount"))
            ).alias("new_total"),
        )
    )
    # The key column has a single value per key, so its aggregate row holds the totals for all of that key's rows.
    totals = [
        F.max(F.when(F.col("_column") == key, F.col(name))).alias(name)
        for name in ("old_rows", "new_rows")
    ]
    totals += [sum_totals(name).alias(name) for name in ("old_total", "new_total")]
    is_unmatched = F.least("old_rows", "new_rows") == 0
    changed_columns = [
        F.when(F.bool_or(is_unmatched & (F.col("_column") == name)), name)
        for name in sorted(columns)
        if name != key
    ]
    return value_stats.groupBy(key).agg(
        *totals, F.array_compact(F.array(*changed_columns)).alias("changed_columns")
    )
