"""Maintain the exchange rates used to value the stored facts.

Rates are committed with the facts, and every job preserves one invariant: the facts match a load of their orders at
the stored rates. The stored rates therefore always determine the join fan-out (fact rows per order).
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.functions.dates import coerce_timestamp
from orderloom.functions.orders import order_month
from orderloom.operators.joins import lookup_join
from orderloom.operators.merge import KeyedRows, Replacement
from orderloom.operators.skew import repeat_rows
from orderloom.plans.cleaning import clean_orders, parse_rate_quotes
from orderloom.sources.parts import file_month_partition
from orderloom.sources.schemas import FACT_RATES, FCT_ORDERS, RATE_SCHEMA
from orderloom.sources.scratch import materialize
from orderloom.sources.tables import SourceLike, read_table
from orderloom.sources.warehouse import Warehouse

RATE_KEY = ["currency", "order_date"]


def read_merged_rates(warehouse: Warehouse, source: SourceLike) -> DataFrame:
    """Return the stored rates plus the source rates for new keys. Revised rates are ignored until a restatement."""
    stored_rates = warehouse.read(FACT_RATES)
    source_rates = read_table(warehouse.spark, source, "exchange_rates")
    source_rates = source_rates.select(
        *RATE_SCHEMA, coerce_timestamp("date").alias("order_date")
    )
    new_rates = lookup_join(
        source_rates,
        _normalize_rates(stored_rates).select(RATE_KEY),
        RATE_KEY,
        "left_anti",
        null_safe=True,
    )
    return stored_rates.unionByName(
        new_rates.drop("order_date"), allowMissingColumns=True
    )


def stage_effective_rates(warehouse: Warehouse, source: SourceLike) -> DataFrame:
    """Stage and return the rates from :func:`read_merged_rates`, revaluing stored facts that gain a missing rate."""
    revalue_facts(warehouse, read_merged_rates(warehouse, source))
    return warehouse.read(FACT_RATES)


def revalue_facts(warehouse: Warehouse, rates: DataFrame) -> DataFrame:
    """Stage ``rates`` if any rate changed, revalue the affected facts, and return their customer ids."""
    replacements, customer_ids = prepare_revaluation(warehouse, rates)
    for matched_facts, new_facts in replacements:
        matched_facts.replace_with(new_facts)
    return customer_ids


def prepare_revaluation(
    warehouse: Warehouse, rates: DataFrame
) -> tuple[list[Replacement], DataFrame]:
    """Like :func:`revalue_facts`, but return any fact replacement for the caller to stage with its own changes."""
    old_rates = warehouse.read(FACT_RATES)
    deltas = (
        _normalize_rates(old_rates)
        .withColumn("gain", F.lit(-1))
        .union(_normalize_rates(rates).withColumn("gain", F.lit(1)))
    )
    changed_rates = (
        deltas.groupBy(*RATE_KEY, "rate")
        .agg(F.sum("gain").alias("gain"))
        .filter("gain != 0")
    )
    months = [
        month for (month,) in changed_rates.select(order_month()).distinct().collect()
    ]
    if not months:
        return [], warehouse.read(FCT_ORDERS, []).select("customer_id")
    keys = materialize(changed_rates.select(RATE_KEY).distinct())
    matched_facts = KeyedRows(
        warehouse,
        FCT_ORDERS,
        keys,
        null_safe=True,
        only=file_month_partition().isin(months),
    )
    old_facts = materialize(matched_facts.read())
    warehouse.replace(FACT_RATES, rates)
    new_facts = clean_orders(
        reconstruct_orders(old_facts, old_rates), warehouse.read(FACT_RATES)
    )
    return [(matched_facts, new_facts)], old_facts.select("customer_id")


def reconstruct_orders(facts: DataFrame, rates: DataFrame) -> DataFrame:
    """Recover orders by reversing the rate join's fan-out: for a key with N rate rows, N equal facts are one order."""
    fan_outs = (
        _normalize_rates(rates)
        .groupBy(RATE_KEY)
        .agg(F.count("*").alias("_fan_out"))
        .filter("_fan_out > 1")
    )
    joined = lookup_join(facts.drop("usd_amount"), fan_outs, RATE_KEY, null_safe=True)
    duplicate_counts = (
        joined.filter(F.isnotnull("_fan_out"))
        .groupBy(*joined.columns)
        .agg(F.count("*").alias("_rows"))
    )
    orders = repeat_rows(
        duplicate_counts, F.ceil(F.col("_rows") / F.col("_fan_out"))
    ).drop("_rows")
    return joined.filter(F.isnull("_fan_out")).unionByName(orders).drop("_fan_out")


def _normalize_rates(rates: DataFrame) -> DataFrame:
    return parse_rate_quotes(rates).toDF(*RATE_KEY, "rate")
