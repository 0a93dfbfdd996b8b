"""Link accounts by shared emails and phone numbers, and detect near-duplicate emails."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.functions.contacts import normalize_email, normalize_phone
from orderloom.functions.dates import month_label, interval_since_epoch
from orderloom.functions.money import to_dollars, sum_totals, round_to_cents
from orderloom.functions.values import null_to_zero
from orderloom.operators.components import connected_components
from orderloom.operators.joins import distinct_keys, lookup_join
from orderloom.operators.ranking import top_per_group
from orderloom.operators.typos import find_one_edit_pairs
from orderloom.plans.inputs import read_dimension, read_facts
from orderloom.plans.reports.lifetime_value import compute_order_totals
from orderloom.sources.tables import SourceLike, read_table


def build_contact_edges(customers: DataFrame, max_holders: int) -> DataFrame:
    """Build edges from each id that shares an email or phone to the smallest id with that contact.

    A contact shared by more than ``max_holders`` ids is treated as generic and produces no edges.
    Detecting this takes only ``max_holders + 1`` ids, so no more are collected per contact.
    """
    # Emails contain an @ and phones only digits, so they can share a column without collisions.
    contacts = F.explode(F.array(normalize_email("email"), normalize_phone("phone")))
    customer_contacts = (
        customers.select("customer_id", contacts.alias("contact")).dropna().distinct()
    )
    return (
        top_per_group(
            customer_contacts, ["contact"], ["customer_id"], max_holders + 1, "place"
        )
        .groupBy("contact")
        .agg(F.collect_list("customer_id").alias("holders"))
        .filter(F.size("holders").between(2, max_holders))
        .select(
            F.explode("holders").alias("holder"),
            F.array_min("holders").alias("first_holder"),
        )
    )


def find_email_typo_pairs(customers: DataFrame) -> DataFrame:
    """Return pairs of emails at edit distance 1, with the smallest customer id for each email."""
    emails = (
        customers.select(normalize_email("email").alias("email"), "customer_id")
        .dropna()
        .groupBy("email")
        .agg(F.min("customer_id").alias("customer"))
    )
    return find_one_edit_pairs(emails, "email").select(
        "email_a", "email_b", "customer_a", "customer_b"
    )


def resolve_customer_identities(
    spark: SparkSession, source: SourceLike, *, max_holders: int = 20
) -> DataFrame:
    """Cluster customer ids that share an email or phone, directly or transitively.

    Historical records are included. Each cluster's smallest id becomes its ``identity_id``. Contacts
    shared by more than ``max_holders`` ids, such as an office phone, are ignored.
    """
    customers = read_table(spark, source, "raw_customers")
    components = connected_components(build_contact_edges(customers, max_holders))
    non_root_counts = components.groupBy(F.col("root").alias("identity_id")).count()
    accounts = _with_identity_id(distinct_keys(customers, "customer_id"), components)
    joined = lookup_join(
        accounts,
        non_root_counts,
        ["identity_id"],
        sized_by=components.toDF("customer_id", "identity_id"),
    )
    return joined.select(
        "customer_id", "identity_id", (null_to_zero("count") + 1).alias("identity_size")
    )


def lifetime_value_by_identity(
    spark: SparkSession, source: SourceLike, *, max_holders: int = 20
) -> DataFrame:
    """Report lifetime value per resolved identity, using the name on its most recent account."""
    components = connected_components(
        build_contact_edges(read_table(spark, source, "raw_customers"), max_holders)
    )
    accounts = read_dimension(spark, source).filter(F.isnotnull("customer_id"))
    recency_key = F.struct(
        F.isnull("signup_date"),
        -interval_since_epoch("signup_date"),
        "customer_id",
        "full_name",
    )
    latest_account = F.min(recency_key)
    return (
        _with_identity_id(accounts, components)
        .join(compute_order_totals(read_facts(spark, source)), "customer_id", "left")
        .groupBy("identity_id")
        .agg(
            F.count("*").alias("accounts"),
            latest_account["customer_id"].alias("current_customer_id"),
            latest_account["full_name"].alias("full_name"),
            null_to_zero(F.sum("orders")).alias("total_orders_placed"),
            to_dollars(round_to_cents(sum_totals("usd"))).alias("lifetime_value_usd"),
            month_label(F.min("signup_date")).alias("first_cohort"),
        )
    )


def near_duplicate_emails(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Find all pairs of emails that differ by one inserted, deleted or replaced character."""
    return find_email_typo_pairs(read_table(spark, source, "raw_customers"))


def _with_identity_id(accounts: DataFrame, components: DataFrame) -> DataFrame:
    identity_mapping = components.toDF("customer_id", "identity_id")
    joined = accounts.join(identity_mapping, "customer_id", "left")
    return joined.withColumn("identity_id", F.coalesce("identity_id", "customer_id"))
