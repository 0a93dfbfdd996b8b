"""Currency conversion and exact aggregation of monetary amounts.

Amounts are stored as doubles with four decimal places but are summed exactly. Floating-point
addition is order-dependent, so a plain sum would vary with the partitioning.

A total is a struct with two fields. ``exact`` is a decimal sum, null if there were no amounts. ``huge``
is a double sum of the amounts that are non-finite or too large for a decimal sum, null if there were none.
"""

from decimal import Decimal

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F

from orderloom.functions import ColumnOrName, to_column

_DECIMAL = "decimal(38,4)"
_SCALE_FACTOR = 10_000.0
_OVERFLOW_THRESHOLD = 1e18


def convert_amount(amount: ColumnOrName, rate: ColumnOrName) -> Column:
    """Multiply an amount by an exchange rate, rounding half to even at four decimal places.

    Rounding is applied to the scaled double. ``bround`` rounds the decimal string instead, which
    gives different results for some near-ties.
    """
    return F.rint(to_column(amount) * to_column(rate) * _SCALE_FACTOR) / _SCALE_FACTOR


def exact(amount: ColumnOrName = "usd_amount") -> Column:
    """Convert a single amount to a total struct."""
    in_range, overflow = _split_overflow(amount)
    return _make_total_struct(in_range.cast(_DECIMAL), overflow)


def exact_sum(amount: ColumnOrName = "usd_amount") -> Column:
    """Aggregate function: sum amounts into a total struct.

    Wide decimals are slow to add row by row, so whole dollars and ten-thousandths are summed separately.
    The dollars stay doubles, since integer addition in doubles is exact up to 2**53.
    """
    in_range, overflow = _split_overflow(amount)
    whole_dollars = F.rint(in_range)
    ten_thousandths = F.sum(
        F.rint((in_range - whole_dollars) * _SCALE_FACTOR).cast("long")
    )
    return _make_total_struct(
        F.sum(whole_dollars).cast(_DECIMAL) + ten_thousandths * Decimal("0.0001"),
        F.sum(overflow),
    )


def sum_totals(total: ColumnOrName, over: WindowSpec | None = None) -> Column:
    """Sum total structs, either as an aggregate or over a window."""
    sums = [F.sum(to_column(total)[field]) for field in ("exact", "huge")]
    return _make_total_struct(
        *(field_sum if over is None else field_sum.over(over) for field_sum in sums)
    )


def add_totals(one: Column, other: Column) -> Column:
    """Add two totals, either of which may be null."""
    return _make_total_struct(
        *(
            F.coalesce(one[field] + other[field], one[field], other[field])
            for field in ("exact", "huge")
        )
    )


def multiply_total(total: ColumnOrName, factor: Column | int) -> Column:
    """Multiply a total by an integer."""
    return _make_total_struct(
        to_column(total).exact * factor, to_column(total).huge * factor
    )


def round_to_cents(total: ColumnOrName) -> Column:
    """Round a total to two decimal places, with ties rounded away from zero."""
    return _make_total_struct(F.round(to_column(total).exact, 2), to_column(total).huge)


def to_dollars(total: ColumnOrName) -> Column:
    """Convert a total to a double for output; null if no amounts were summed."""
    return to_column(total).exact.cast("double") + F.coalesce(
        to_column(total).huge, F.lit(0.0)
    )


def to_dollars_or_zero(total: ColumnOrName) -> Column:
    """Like :func:`to_dollars`, but return 0 for an empty sum."""
    return F.coalesce(to_dollars(total), F.lit(0.0))


def _split_overflow(amount: ColumnOrName) -> tuple[Column, Column]:
    is_overflow = F.abs(amount) >= _OVERFLOW_THRESHOLD
    return F.when(is_overflow, 0.0).otherwise(to_column(amount)), F.when(
        is_overflow, to_column(amount)
    )


def _make_total_struct(decimal_part: Column, overflow: Column) -> Column:
    return F.struct(decimal_part.alias("exact"), overflow.alias("huge"))
