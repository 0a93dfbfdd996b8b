"""Order constants and column expressions shared by the batch and streaming jobs."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from orderloom.functions.dates import coerce_timestamp, to_calendar_date, month_label
from orderloom.functions.values import is_missing, nan_to_null

# Known statuses written by the source system. The column itself is free text.
COMPLETED = "COMPLETED"
PENDING = "PENDING"
CANCELLED = "CANCELLED"
SYSTEM_ERROR = "SYSTEM_ERROR"

BASE_CURRENCY = "USD"
UNDATED = "undated"


def has_status(status: str) -> Column:
    """Check whether the order has exactly this status. A null status returns false."""
    return F.col("status").eqNullSafe(status)


def is_base_currency() -> Column:
    """Check whether the order is in USD and needs no conversion. A null currency returns false."""
    return F.col("currency").eqNullSafe(BASE_CURRENCY)


def has_currency_code() -> Column:
    """Check whether the currency is a three-letter uppercase code."""
    return F.col("currency").isNotNull() & F.col("currency").rlike(r"\A[A-Z]{3}\z")


def raw_order_day() -> Column:
    """Return the date of a raw order, or null if its date string cannot be parsed."""
    return to_calendar_date(coerce_timestamp("order_date"))


def order_month() -> Column:
    """Return a fact row's month partition value: ``YYYY-MM`` or ``undated``."""
    return F.coalesce(month_label("order_date"), F.lit(UNDATED))


def order_defect_conditions() -> dict[str, Column]:
    """Return the defect conditions for the order quality summaries, keyed by name. A row can match several."""
    return {
        "null_order_date": is_missing("order_date"),
        "null_currency": is_missing("currency"),
        "null_amount": nan_to_null("total_amount").isNull(),
        "invalid_amount": F.col("total_amount") <= 0,
        "system_error": has_status(SYSTEM_ERROR),
    }
