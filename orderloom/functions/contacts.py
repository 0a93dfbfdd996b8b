"""Cleaning, normalization and validation of names, emails and phone numbers."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from orderloom.functions import ColumnOrName, to_column
from orderloom.functions.values import is_missing

# Replaces null emails in the customer dimension.
PLACEHOLDER_EMAIL = "unknown@domain.com"

MIN_PHONE_DIGITS = 7
MAX_PHONE_DIGITS = 15

# No whitespace, exactly one @, a non-empty local part, and a dot inside the domain.
_WELL_FORMED_EMAIL = r"\A[^\s@]++@[^\s@][^\s@.]*+\.[^\s@]++\z"


def extract_digits(col: ColumnOrName) -> Column:
    """Strip everything except Unicode decimal digits. Nulls are preserved."""
    return F.regexp_replace(to_column(col).cast("string"), r"\P{Nd}+", "")


def fill_null_email(email: ColumnOrName) -> Column:
    """Replace a null email with the placeholder. Empty and blank strings are left unchanged."""
    return F.coalesce(email, F.lit(PLACEHOLDER_EMAIL))


def normalize_name(name: ColumnOrName) -> Column:
    """Build a match key of sorted lowercase name tokens without accents or punctuation; null if there are none."""
    # Spark has no built-in Unicode normalization, so use the bundled Commons Lang.
    ascii_folded = F.reflect(
        F.lit("org.apache.commons.lang3.StringUtils"),
        F.lit("stripAccents"),
        F.coalesce(name, F.lit("")),
    )
    tokens = F.regexp_extract_all(
        F.lower(ascii_folded), F.lit(r"[\p{L}\p{M}\p{N}]+"), 0
    )
    return F.nullif(F.array_join(F.sort_array(tokens), " "), F.lit(""))


def normalize_email(email: ColumnOrName) -> Column:
    """Trim and lowercase an email for matching; null if it has no @ or is the placeholder."""
    normalized = F.lower(F.trim(email))
    return F.when(
        to_column(email).contains("@") & (normalized != PLACEHOLDER_EMAIL), normalized
    )


def normalize_phone(phone: ColumnOrName) -> Column:
    """Extract a phone number's digits for matching; null if there are too few to identify a customer."""
    digits = extract_digits(phone)
    return F.when(F.length(digits) >= MIN_PHONE_DIGITS, digits)


def email_issue(email: ColumnOrName) -> Column:
    """Return the reason a stored email is invalid, or null if it is valid."""
    email = to_column(email)
    return (
        F.when(email == PLACEHOLDER_EMAIL, "placeholder")
        .when(F.trim(email) == "", "blank")
        .when(~email.rlike(_WELL_FORMED_EMAIL), "malformed")
    )


def phone_issue(digits: ColumnOrName) -> Column:
    """Return the reason a stored, digits-only phone number is invalid, or null if it is valid."""
    digits = to_column(digits)
    return (
        F.when(is_missing(digits), "missing")
        .when(digits.rlike("[^0-9]"), "non_ascii")
        .when(
            ~F.length(digits).between(MIN_PHONE_DIGITS, MAX_PHONE_DIGITS), "bad_length"
        )
    )
