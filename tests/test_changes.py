"""Jobs that write tables: interruptions, reruns, and running jobs in sequence."""

import os

import pytest
from pyspark.sql import functions as F

from orderloom import Warehouse
from orderloom.plans.audits.quarantine import quarantine_orders
from orderloom.plans.changes.corrections import backfill_fact_months, restate_fct_orders
from orderloom.plans.changes.erasure import erase_deleted_customers
from orderloom.plans.changes.history import customer_history
from orderloom.plans.changes.merges import (
    diff_fact_loads,
    merge_fct_orders,
    refresh_lifetime_value,
    upsert_dim_customers,
)
from orderloom.plans.changes.order_files import append_new_order_files
from orderloom.plans.housekeeping import diff_fact_versions
from orderloom.plans.load.gate import quality_gated_refresh
from orderloom.plans.load.refresh import etl_full_refresh
from orderloom.sources.schemas import MissingColumnsError
from tests.helpers import (
    assert_tables_equal,
    compute_expected,
    make_source_df,
    sort_rows,
    append_source_file,
    make_messy_tables,
    query,
    collect_tuples,
    write_source_tables,
)

CORRECTED_FACTS_SQL = "SELECT * EXCLUDE (usd) FROM corrected_facts"


@pytest.fixture(scope="module")
def messy(tmp_path_factory):
    return write_source_tables(
        tmp_path_factory.mktemp("messy"), files_per_table=2, **make_messy_tables(seed=2)
    )


def stringify_rows(df):
    """Return sorted rows as strings so that NaN values compare equal."""
    return [repr(row) for row in sort_rows(df)]


def read_stored_tables(spark, target):
    warehouse = Warehouse(spark, target)
    return {
        table_name: stringify_rows(warehouse.read(table_name))
        for table_name in warehouse.tables()
    }


def table(spark, target, name="fct_orders"):
    return Warehouse(spark, target).read(name)


def stop_before_commit(warehouse):
    raise InterruptedError("stopped")


@pytest.mark.parametrize(
    "job",
    [
        etl_full_refresh,
        upsert_dim_customers,
        merge_fct_orders,
        refresh_lifetime_value,
        append_new_order_files,
        restate_fct_orders,
        backfill_fact_months,
        erase_deleted_customers,
        customer_history,
        quarantine_orders,
    ],
    ids=lambda job: job.__name__,
)
def test_job_is_atomic_retryable_and_idempotent(spark, messy, target, monkeypatch, job):
    etl_full_refresh(spark, messy, target)
    before = read_stored_tables(spark, target)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Warehouse, "commit", stop_before_commit)
        job(spark, messy, target)
    assert read_stored_tables(spark, target) == before

    assert_tables_equal(job(spark, messy, target), compute_expected(job, messy))
    after = read_stored_tables(spark, target)
    job(spark, messy, target)
    assert read_stored_tables(spark, target) == after


def test_refresh_logs_and_raises_on_missing_columns(spark, target, caplog):
    with pytest.raises(MissingColumnsError):
        etl_full_refresh(
            spark,
            {"raw_customers": make_source_df(spark, "raw_customers", []).drop("phone")},
            target,
        )
    assert "Full refresh failed" in caplog.text
    assert Warehouse(spark, target).tables() == []


def test_failed_quality_check_preserves_published_tables_and_stores_results(
    spark, messy, target, tmp_path
):
    valid_source = write_source_tables(
        tmp_path / "sound",
        raw_customers=[(1, "Ida Moss", None, None, "2024-01-01")],
        raw_orders=[
            (order_id, 1, "2024-01-02" if order_id else None, 5.0, "USD", None)
            for order_id in range(20)
        ],
    )
    assert all(
        row.published
        for row in quality_gated_refresh(spark, valid_source, target).collect()
    )
    published = read_stored_tables(spark, target)
    assert (len(published["dim_customers"]), len(published["fct_orders"])) == (1, 20)

    checks_df = quality_gated_refresh(spark, messy, target)
    assert not any(row.published for row in checks_df.collect())
    assert read_stored_tables(spark, target) == {
        **published,
        "refresh_checks": stringify_rows(checks_df),
    }


def test_union_of_accepted_and_quarantined_orders_equals_raw_orders(
    spark, shop, target
):
    quarantined_df = quarantine_orders(spark, shop, target).drop("reasons")
    assert_tables_equal(
        table(spark, target, "accepted_orders").union(quarantined_df),
        query(shop, "SELECT * FROM orders_as_read"),
    )


def test_restated_facts_match_load_with_corrected_rates(spark, messy, target):
    impact_df = restate_fct_orders(spark, messy, target)
    assert not impact_df.filter("rows_after < rows_before").isEmpty()
    assert_tables_equal(table(spark, target), query(messy, CORRECTED_FACTS_SQL))


def test_restatement_is_correct_after_backfill_and_full_refresh(spark, messy, target):
    for preceding_job in (backfill_fact_months, etl_full_refresh):
        preceding_job(spark, messy, target)
        restate_fct_orders(spark, messy, target)
        assert_tables_equal(table(spark, target), query(messy, CORRECTED_FACTS_SQL))


def test_merge_and_restatement_are_order_independent(spark, messy, tmp_path):
    for job in (merge_fct_orders, restate_fct_orders):
        job(spark, messy, tmp_path / "a")
    for job in (restate_fct_orders, merge_fct_orders):
        job(spark, messy, tmp_path / "b")
    assert_tables_equal(table(spark, tmp_path / "a"), table(spark, tmp_path / "b"))


def test_backfill_can_empty_a_partition_without_rewriting_others(
    spark, messy, target, tmp_path
):
    backfill_fact_months(spark, messy, target)
    files_before = Warehouse(spark, target).files_holding("fct_orders")
    assert any("order_month=2024-11" in file for file in files_before)
    backfill_fact_months(
        spark,
        write_source_tables(tmp_path / "none"),
        target,
        first_month="2024-11",
        last_month="2024-11",
    )
    assert Warehouse(spark, target).files_holding("fct_orders") == [
        file for file in files_before if "=2024-11" not in file
    ]


@pytest.mark.parametrize(
    "first, last",
    [("2024-1", "2024-12"), ("2024-10", "2024-13"), ("2024-10", "2024-09")],
)
def test_backfill_rejects_invalid_month_range(spark, messy, first, last):
    with pytest.raises(ValueError, match="YYYY-MM"):
        backfill_fact_months(spark, messy, first_month=first, last_month=last)


def test_erasure_removes_customer_ids_and_preserves_totals(spark, messy, target):
    receipts_df = erase_deleted_customers(spark, messy, target)
    assert not receipts_df.filter("dimension_rows > 0 AND fact_rows > 0").isEmpty()
    for table_name in ("dim_customers", "fct_orders"):
        assert (
            table(spark, target, table_name).join(receipts_df, "customer_id").isEmpty()
        )
    expected = query(messy, "SELECT * EXCLUDE (customer_id) FROM fct_orders")
    assert_tables_equal(table(spark, target).drop("customer_id"), expected)


def test_file_redelivered_under_new_name_inserts_no_rows(spark, target, tmp_path):
    lines = ["1,5,2024-01-01,10,USD,PENDING", "2,5,2024-01-01,2.5,USD,PENDING"]
    source = write_source_tables(
        tmp_path / "shop",
        order_export_lines=[(n, "first.csv", line) for n, line in enumerate(lines)],
    )
    append_new_order_files(spark, source, target)
    append_source_file(
        source,
        "order_export_lines",
        [(n + 10, "again.csv", line) for n, line in enumerate(lines)],
    )
    assert sort_rows(append_new_order_files(spark, source, target)) == [
        ("again.csv", 0, 0, 2, 0, 0, 0, 0.0),
        ("first.csv", 0, 0, 0, 0, 2, 2, 12.5),
    ]
    assert collect_tuples(
        table(spark, target).agg(F.count("*"), F.sum("usd_amount"))
    ) == [(2, 12.5)]


@pytest.mark.parametrize(
    "rebuild", [etl_full_refresh, backfill_fact_months], ids=lambda job: job.__name__
)
def test_append_restores_orders_dropped_by_rebuild(spark, target, tmp_path, rebuild):
    lines = [
        (1, "a.csv", "1,5,2024-11-01,10,USD,"),
        (2, "a.csv", "2,5,2025-01-01,10,USD,"),
    ]
    source = write_source_tables(tmp_path / "shop", order_export_lines=lines)
    for job in (append_new_order_files, rebuild, append_new_order_files):
        job(spark, source, target)
    assert sort_rows(table(spark, target).select("order_id")) == [(1,), (2,)]


def test_append_from_folder_deduplicates_by_earliest_file_and_line(
    spark, target, tmp_path
):
    landing_dir = tmp_path / "landed"
    landing_dir.mkdir()
    for mtime, (name, text) in enumerate(
        {"b.csv": "1,5,,10,,\n1,5,,20,,\n", "a.csv": "1,5,,40,,\n"}.items(), 1
    ):
        (landing_dir / name).write_text(text)
        os.utime(landing_dir / name, (mtime, mtime))
    manifest_df = append_new_order_files(
        spark, write_source_tables(tmp_path / "shop"), target, folder=str(landing_dir)
    )
    assert sort_rows(manifest_df) == [
        ("a.csv", 0, 0, 0, 1, 0, 0, 0.0),
        ("b.csv", 0, 0, 0, 1, 1, 1, 10.0),
    ]


def test_lifetime_value_refresh_includes_changes_from_standalone_merge(
    spark, target, tmp_path
):
    tables = make_messy_tables(seed=3)
    source = write_source_tables(tmp_path / "shop", **{**tables, "order_updates": []})
    refresh_lifetime_value(spark, source, target)
    append_source_file(source, "order_updates", tables["order_updates"])
    merge_fct_orders(spark, source, target)
    change_tracking_columns = ["previous_value_usd", "row_state"]
    expected = compute_expected(refresh_lifetime_value, source).drop_columns(
        change_tracking_columns
    )
    assert_tables_equal(
        refresh_lifetime_value(spark, source, target).drop(*change_tracking_columns),
        expected,
    )


def test_diff_between_commits_matches_merge_preview(spark, messy, target):
    merge_fct_orders(spark, messy, target)
    assert_tables_equal(
        diff_fact_versions(spark, target), compute_expected(diff_fact_loads, messy)
    )
