"""Data quality audits for raw orders."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.functions.dates import coerce_timestamp, days_between
from orderloom.functions.orders import (
    SYSTEM_ERROR,
    has_status,
    order_defect_conditions,
    raw_order_day,
)
from orderloom.functions.values import ceil_div, is_missing, is_positive, null_to_zero
from orderloom.operators.calendar import with_trailing_windows
from orderloom.operators.joins import lookup_join
from orderloom.operators.quality import (
    count_defects,
    find_orphans,
    value_distribution,
    replace_nan_with_null,
)
from orderloom.operators.quantiles import order_statistics
from orderloom.operators.sampling import sample_per_stratum
from orderloom.operators.skew import (
    aggregate_versions,
    repeat_rows,
    sort_with_salt,
    sort_small_result,
)
from orderloom.sources.schemas import ORDER_SCHEMA
from orderloom.sources.tables import SourceLike, read_table


def audit_invalid_amounts(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Return orders with a zero or negative amount, lowest first."""
    invalid_orders = _read_raw_orders(spark, source).filter(F.col("total_amount") <= 0)
    return sort_small_result(invalid_orders, "total_amount", "order_id")


def audit_orphan_orders(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Return orders whose customer id is null or has no matching customer record."""
    customers = read_table(spark, source, "raw_customers")
    return replace_nan_with_null(
        find_orphans(
            _read_raw_orders(spark, source).drop("currency"), customers, "customer_id"
        )
    )


def audit_orders_before_signup(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Return each order once per customer record whose signup it predates, largest gap first.

    Dates are compared as raw strings, so empty order dates and malformed signup dates can also
    match, with a null gap. Orders are joined only to each customer's distinct signup strings, and
    the matches are then expanded to one row per original record.
    """
    signup_counts = (
        read_table(spark, source, "raw_customers")
        .groupBy("customer_id", "signup_date")
        .count()
    )
    orders = _read_raw_orders(spark, source).select(
        "order_id", "customer_id", "order_date"
    )
    is_before_signup = F.col("order_date") < F.col("signup_date")
    pre_signup_orders = lookup_join(
        orders, signup_counts, ["customer_id"], "inner", condition=is_before_signup
    )
    gap_days = days_between(
        coerce_timestamp("order_date"), coerce_timestamp("signup_date")
    )
    order_signup_pairs = (
        repeat_rows(pre_signup_orders, F.col("count"))
        .drop("count")
        .withColumn("days_before_signup", gap_days)
    )
    return sort_with_salt(
        order_signup_pairs, F.desc_nulls_last("days_before_signup"), "order_id"
    )


def audit_missing_order_date(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Return orders with a null or empty date."""
    return replace_nan_with_null(
        _read_raw_orders(spark, source).filter(is_missing("order_date"))
    )


def audit_missing_currency(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Return orders with a null or empty currency, which the load treats as USD."""
    return replace_nan_with_null(
        _read_raw_orders(spark, source).filter(is_missing("currency"))
    )


def audit_order_quality(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Count all orders and those with a missing value, an invalid amount or a system error."""
    return count_defects(
        _read_raw_orders(spark, source), "total_orders", order_defect_conditions()
    )


def audit_status_distribution(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Return the count and percentage of orders per raw status, to detect unexpected values."""
    return value_distribution(_read_raw_orders(spark, source), "status", "order_count")


def audit_duplicate_order_ids(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Return duplicate order ids, which the load retains and the reports double-count.

    A ``version_count`` of 1 indicates exact duplicates; a higher count indicates conflicting rows.
    """
    orders_with_id = replace_nan_with_null(
        _read_raw_orders(spark, source).filter(F.isnotnull("order_id"))
    )
    return aggregate_versions(
        orders_with_id,
        ["order_id"],
        F.sum("count").alias("occurrence_count"),
        F.count("*").alias("version_count"),
        F.sum(F.when(is_positive("total_amount"), F.col("count")).otherwise(0)).alias(
            "loadable_count"
        ),
    ).filter(F.col("occurrence_count") > 1)


def audit_double_charges(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Find likely double charges: distinct order ids with the same customer, day, currency and amount."""
    charges = (
        _read_raw_orders(spark, source)
        .filter(
            is_positive("total_amount")
            & F.isnotnull("order_id")
            & F.isnotnull("customer_id")
        )
        .select(
            "customer_id",
            raw_order_day().alias("order_day"),
            "currency",
            "total_amount",
            "order_id",
        )
        .filter(F.isnotnull("order_day"))
    )
    return aggregate_versions(
        charges,
        ["customer_id", "order_day", "currency", "total_amount"],
        F.count("*").alias("order_count"),
        F.min("order_id").alias("first_order_id"),
        F.max("order_id").alias("last_order_id"),
    ).filter(F.col("order_count") > 1)


def audit_amount_outliers(
    spark: SparkSession, source: SourceLike, *, factor: float = 20.0
) -> DataFrame:
    """Find outlier amounts relative to each currency's median, such as cents entered as whole units.

    An amount is ``high`` above ``factor`` times the exact lower median, and ``low`` below the
    median divided by ``factor``.
    """
    amount = F.col("total_amount")
    median = F.col("median_amount")
    valid_orders = (
        _read_raw_orders(spark, source)
        .filter(is_positive(amount) & (F.col("currency") != ""))
        .select("order_id", "customer_id", "currency", amount)
    )
    median_rank = {"median_amount": lambda row_count: ceil_div(row_count, 2)}
    medians = order_statistics(valid_orders, ["currency"], "total_amount", median_rank)
    outlier_side = F.when(amount > factor * median, "high").when(
        factor * amount < median, "low"
    )
    classified = lookup_join(valid_orders, medians, ["currency"], "inner").withColumn(
        "side", outlier_side
    )
    return classified.filter(F.isnotnull("side"))


def daily_order_quality(
    spark: SparkSession,
    source: SourceLike,
    *,
    baseline_days: int = 28,
    factor: int = 3,
    min_defects: int = 5,
) -> DataFrame:
    """Count defective orders per day and flag defect rate spikes against a trailing baseline.

    A day is flagged if it has at least ``min_defects`` defects and a defect rate above ``factor``
    times that of the preceding ``baseline_days``. Undated orders form one row with no baseline.
    """
    is_defective = (
        is_missing("currency") | ~is_positive("total_amount") | has_status(SYSTEM_ERROR)
    )
    daily_counts = (
        _read_raw_orders(spark, source)
        .groupBy(raw_order_day().alias("order_day"))
        .agg(
            F.count("*").alias("order_rows"),
            F.count_if(is_defective).alias("defect_rows"),
        )
    )
    with_baseline = with_trailing_windows(
        daily_counts,
        "order_day",
        baseline_days,
        lambda window_between: {
            "baseline_rows": null_to_zero(
                F.sum("order_rows").over(window_between(-baseline_days, -1))
            ),
            "baseline_defects": null_to_zero(
                F.sum("defect_rows").over(window_between(-baseline_days, -1))
            ),
        },
    )
    # Cross-multiply to compare the rates exactly. Use decimals, as row count products can overflow 64 bits.
    scaled_daily_rate = F.col("defect_rows").cast("decimal(18,0)") * F.col(
        "baseline_rows"
    )
    scaled_threshold = F.col("baseline_defects").cast("decimal(18,0)") * (
        F.col("order_rows") * factor
    )
    return with_baseline.withColumn(
        "alert",
        (F.col("defect_rows") >= min_defects) & (scaled_daily_rate > scaled_threshold),
    )


def sample_orders_for_review(
    spark: SparkSession, source: SourceLike, *, size: int = 200, seed: int = 1
) -> DataFrame:
    """Return a reproducible sample stratified by status, for when audit results are too large to review.

    ``weight`` is the number of orders that each sampled row represents.
    """
    sample = sample_per_stratum(
        replace_nan_with_null(_read_raw_orders(spark, source)),
        "status",
        size,
        seed,
        count_as="stratum_rows",
    )
    return sample.withColumn(
        "weight", F.col("stratum_rows") / F.least("stratum_rows", F.lit(size))
    )


def _read_raw_orders(spark: SparkSession, source: SourceLike) -> DataFrame:
    return read_table(spark, source, "raw_orders").select(*ORDER_SCHEMA)
