"""Data quality audits for customer records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.functions.contacts import email_issue, phone_issue
from orderloom.functions.values import is_missing
from orderloom.operators.quality import (
    count_defects,
    find_duplicate_keys,
    find_rows_with_duplicate_key,
)
from orderloom.operators.skew import sort_small_result
from orderloom.plans.cleaning import deduplicate_customers
from orderloom.plans.inputs import read_dimension
from orderloom.sources.schemas import CUSTOMER_SCHEMA
from orderloom.sources.scratch import materialize
from orderloom.sources.tables import SourceLike, read_table

# Maps each audit output column prefix to its customer column.
_FIELD_COLUMNS = {
    "name": "full_name",
    "email": "email",
    "phone": "phone",
    "signup": "signup_date",
}
_CONTACT_FIELDS = ("email", "phone")


def audit_duplicate_customer_ids(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Return duplicate customer ids, most frequent first. Null ids are counted as one group."""
    duplicate_ids = find_duplicate_keys(
        _read_raw_customers(spark, source), "customer_id"
    )
    return duplicate_ids.orderBy(F.desc("occurrence_count"), "customer_id")


def audit_duplicate_customer_rows(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Return all rows with a duplicate, non-null customer id so the versions can be compared."""
    return sort_small_result(
        find_rows_with_duplicate_key(_read_raw_customers(spark, source), "customer_id"),
        "customer_id",
    )


def audit_missing_email(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Return customer rows with a null or empty email."""
    return _read_raw_customers(spark, source).filter(is_missing("email"))


def audit_missing_phone(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Return customer rows with a null or empty phone."""
    return _read_raw_customers(spark, source).filter(is_missing("phone"))


def audit_customer_completeness(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Count all customer rows and those missing an email, phone, name or signup date."""
    missing_conditions = {
        "null_email": is_missing("email"),
        "null_phone": is_missing("phone"),
        "null_name": is_missing("full_name"),
        "null_signup_date": is_missing("signup_date"),
    }
    return count_defects(
        _read_raw_customers(spark, source), "total_customers", missing_conditions
    )


def audit_customer_conflicts(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Report conflicting fields in duplicate customer records and contacts lost in deduplication.

    Each ``*_values`` column counts a field's distinct raw values, including null. A contact is
    lost when it is missing from the retained record but present in another version.
    """
    duplicates = materialize(
        find_rows_with_duplicate_key(_read_raw_customers(spark, source), "customer_id")
    )
    field_stats = duplicates.groupBy("customer_id").agg(
        F.count("*").alias("row_count"),
        *[
            (F.count_distinct(field) + F.max(F.isnull(field).cast("int"))).alias(
                f"{prefix}_values"
            )
            for prefix, field in _FIELD_COLUMNS.items()
        ],
        *[
            F.bool_or(~is_missing(contact)).alias(f"{contact}_lost")
            for contact in _CONTACT_FIELDS
        ],
    )
    deduplicated = deduplicate_customers(duplicates).select(
        "customer_id", *_CONTACT_FIELDS
    )
    lost_flags = {
        f"{contact}_lost": F.col(f"{contact}_lost") & is_missing(contact)
        for contact in _CONTACT_FIELDS
    }
    return (
        field_stats.join(deduplicated, "customer_id")
        .withColumns(lost_flags)
        .drop(*_CONTACT_FIELDS)
    )


def audit_contact_formats(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Return cleaned customers whose email or phone is still invalid, with the reason."""
    validated = read_dimension(spark, source).select(
        "customer_id",
        *_CONTACT_FIELDS,
        email_issue("email").alias("email_issue"),
        phone_issue("phone").alias("phone_issue"),
    )
    return validated.filter(F.isnotnull("email_issue") | F.isnotnull("phone_issue"))


def recover_lost_contacts(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Recover each email or phone lost in deduplication from the latest record that has one."""
    duplicates = materialize(
        find_rows_with_duplicate_key(_read_raw_customers(spark, source), "customer_id")
    )

    def recover_contact(contact: str) -> DataFrame:
        missing_contact = deduplicate_customers(duplicates).filter(is_missing(contact))
        latest_with_contact = deduplicate_customers(
            duplicates.filter(~is_missing(contact))
        ).join(missing_contact, "customer_id", "left_semi")
        return latest_with_contact.select(
            "customer_id",
            F.lit(contact).alias("contact"),
            F.col(contact).alias("last_value"),
            F.col("signup_date").alias("recorded_at"),
        )

    return recover_contact("email").unionByName(recover_contact("phone"))


def _read_raw_customers(spark: SparkSession, source: SourceLike) -> DataFrame:
    return read_table(spark, source, "raw_customers").select(*CUSTOMER_SCHEMA)
