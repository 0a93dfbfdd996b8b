"""Registry of jobs that can be run by name, grouped as they appear in the CLI help."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from orderloom.plans import housekeeping, inputs
from orderloom.plans.audits import (
    customers,
    drilldowns,
    feeds,
    orders,
    profile,
    quarantine,
    rates,
    reconcile,
    suite,
)
from orderloom.plans.changes import (
    corrections,
    erasure,
    history,
    incremental,
    merges,
    order_files,
    publishing,
    release,
)
from orderloom.plans.identity import matching, resolution
from orderloom.plans.load import counters, gate, ingest, refresh, steps
from orderloom.plans.models import dropout, purchases, segments
from orderloom.plans.models import orders as order_models
from orderloom.plans.reports import (
    behaviour,
    cohorts,
    estimates,
    lifetime_value,
    revenue,
    scripts,
)
from orderloom.streaming import bursts, loads, order_feed, orphans, overdue

Job = Callable[..., DataFrame]

# Each of these is called as job(spark, source).
SOURCE_JOBS: dict[str, tuple[Job, ...]] = {
    "Load": (
        refresh.etl_full_refresh,
        refresh.load_dim_customers,
        refresh.load_fct_orders,
        gate.quality_gated_refresh,
        ingest.ingest_order_csv,
        ingest.ingest_customer_json,
    ),
    "Standard audits": (suite.audit_suite, *suite.STANDARD_AUDITS),
    "Further audits": (
        customers.audit_customer_conflicts,
        customers.recover_lost_contacts,
        customers.audit_contact_formats,
        orders.audit_duplicate_order_ids,
        orders.audit_double_charges,
        orders.audit_amount_outliers,
        orders.daily_order_quality,
        orders.sample_orders_for_review,
        rates.audit_exchange_rates,
        rates.audit_rate_gaps,
        rates.audit_rate_jumps,
        rates.audit_defaulted_rates,
        feeds.audit_change_feeds,
        profile.profile_raw_columns,
        profile.recover_unreadable_dates,
        profile.approx_heavy_customers,
        quarantine.quarantine_orders,
        reconcile.reconcile_orders_to_report,
    ),
    "Changes": (
        order_files.append_new_order_files,
        merges.upsert_dim_customers,
        merges.merge_fct_orders,
        merges.refresh_lifetime_value,
        merges.diff_fact_loads,
        history.customer_history,
        corrections.restate_fct_orders,
        corrections.backfill_fact_months,
        erasure.erase_deleted_customers,
        release.release_quarantined_orders,
        incremental.apply_arrivals,
        incremental.run_incremental_loads,
        publishing.publish_warehouse_tables,
    ),
    "Reports": (
        lifetime_value.customer_lifetime_value,
        lifetime_value.lifetime_value_by_status,
        lifetime_value.adjusted_lifetime_value,
        lifetime_value.top_customers_per_cohort,
        lifetime_value.customer_value_ranking,
        lifetime_value.running_customer_value,
        cohorts.cohort_value_summary,
        cohorts.cohort_retention,
        cohorts.cohort_activation,
        behaviour.rfm_scores,
        behaviour.customer_growth_by_month,
        behaviour.repeat_purchase_curve,
        behaviour.orders_with_customer_version,
        revenue.revenue_cube,
        revenue.daily_revenue_trend,
        revenue.constant_currency_revenue,
        revenue.revalue_at_last_known_rate,
        estimates.approx_active_buyers,
        estimates.approx_order_value_quantiles,
        scripts.sql_over_named_tables,
        scripts.named_table_sizes,
    ),
    "Identity": (
        resolution.resolve_customer_identities,
        resolution.lifetime_value_by_identity,
        resolution.near_duplicate_emails,
        matching.match_customers_probabilistically,
        matching.learn_match_weights,
    ),
    "Models": (
        dropout.projected_value_by_recency,
        dropout.fit_repeat_buying_model,
        purchases.predict_repeat_purchase,
        purchases.predict_customer_value,
        segments.segment_customers,
        order_models.infer_missing_currency,
        order_models.predict_order_cancellation,
        order_models.forecast_daily_orders,
    ),
    "Streams": (
        loads.stream_load_fct_orders,
        loads.stream_dim_customers,
        loads.stream_lifetime_value,
        order_feed.stream_dedup_order_updates,
        order_feed.stream_hourly_order_quality,
        order_feed.stream_revenue_by_status,
        orphans.stream_orphan_orders,
        overdue.stream_overdue_pending_orders,
        bursts.stream_order_bursts,
    ),
    "Counters of a refresh": (
        counters.rows_read,
        counters.duplicates_removed,
        counters.emails_filled,
        counters.orders_rejected,
        counters.rates_defaulted,
        counters.rows_written,
    ),
    "Steps of a refresh": (
        steps.source_customers,
        steps.records_by_recency,
        steps.kept_customer_records,
        steps.phone_digits,
        steps.filled_emails,
        inputs.read_dimension,
        steps.customer_cohorts,
        steps.source_orders,
        steps.parsed_order_dates,
        steps.kept_orders,
        steps.source_rates,
        steps.dollar_ledger,
        steps.orders_with_rate,
        steps.converted_amounts,
        inputs.read_facts,
        steps.amounts_in_cents,
    ),
    "Drill-downs": (
        drilldowns.contact_list,
        drilldowns.unreachable_customers,
        drilldowns.repeated_emails,
        drilldowns.customers_without_orders,
        drilldowns.orders_of_repeated_customers,
        drilldowns.completed_orders_without_value,
        drilldowns.order_defect_flags,
        drilldowns.orders_by_amount,
        drilldowns.orders_per_currency,
        drilldowns.weekday_distribution,
        drilldowns.rate_key_defects,
        drilldowns.facts_by_value,
        drilldowns.totals_by_currency_and_status,
        drilldowns.lifetime_value_lines,
        drilldowns.account_age_at_order,
        drilldowns.facts_before_current_signup,
    ),
}

# Each of these is called as job(spark, warehouse).
WAREHOUSE_JOBS: tuple[Job, ...] = (
    publishing.publish_tables,
    refresh.load_run_history,
    housekeeping.show_table,
    housekeeping.diff_fact_versions,
    housekeeping.compact_table,
    housekeeping.list_unused_files,
)
