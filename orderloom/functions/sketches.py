"""Approximate distinct counts using HyperLogLog sketches, which can be stored and merged."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from orderloom.functions import ColumnOrName

# 2**14 registers give a standard error of about 0.8%.
_SKETCH_BITS = 14


def distinct_sketch(col: ColumnOrName) -> Column:
    """Aggregate function: build a sketch of the distinct non-null integers in a column."""
    return F.hll_sketch_agg(col, _SKETCH_BITS)


def distinct_estimate(sketch: ColumnOrName) -> Column:
    """Estimate a sketch's distinct count, independent of insertion order.

    A sketch stores a running estimate that depends on insertion order. Merging the sketch with itself
    discards it, so the estimate is computed from the registers alone.
    """
    return F.hll_sketch_estimate(F.hll_union(sketch, sketch))
