"""Predicates for missing and invalid values, and small numeric helpers."""

import sys

from pyspark.sql import Column
from pyspark.sql import functions as F

from orderloom.functions import ColumnOrName, to_column


def is_missing(col: ColumnOrName) -> Column:
    """Check for null or an empty string. Whitespace-only strings do not count as missing."""
    col = to_column(col)
    return col.isNull() | (col == "")


def is_positive(col: ColumnOrName) -> Column:
    """Check for a value above zero. False for null and for NaN, which Spark orders above all numbers."""
    col = to_column(col)
    return col.isNotNull() & (col > 0) & ~F.isnan(col)


def nan_to_null(col: ColumnOrName) -> Column:
    """Replace NaN with null."""
    return F.nanvl(col, F.lit(None))


def clamp_to_finite(col: ColumnOrName) -> Column:
    """Replace positive infinity and NaN with the largest finite double. Expects non-null input."""
    return F.least(col, F.lit(sys.float_info.max))


def flag(condition: Column) -> Column:
    """Return 1 if the condition is true, and 0 if it is false or null."""
    return F.when(condition, 1).otherwise(0)


def null_to_zero(col: ColumnOrName) -> Column:
    """Replace null with 0, for example after an outer join or an empty aggregate."""
    return F.coalesce(col, F.lit(0))


def floor_div(numerator: Column, denominator: Column | int) -> Column:
    """Floor-divide non-negative integers without casting to double."""
    return F.call_function("div", numerator, F.lit(denominator))


def ceil_div(numerator: Column, denominator: Column | int) -> Column:
    """Like :func:`floor_div`, but round up."""
    return floor_div(numerator + denominator - 1, denominator)


def percent(count: ColumnOrName, total: Column) -> Column:
    """Return ``count`` as a percentage of ``total`` to one decimal place, with ties rounded away from zero."""
    return floor_div(to_column(count) * 2000 + total, total * 2) / 10
