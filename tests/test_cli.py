"""Tests for the CLI and the SQL script runner."""

import pytest

from orderloom import Source
from orderloom.cli import build_parser, main
from orderloom.plans.reports.lifetime_value import customer_lifetime_value
from orderloom.plans.reports.scripts import run_script, sql_over_named_tables
from tests.helpers import assert_tables_equal, compute_expected, collect_tuples

pytestmark = pytest.mark.usefixtures("spark")


def test_report_runs_from_warehouse_after_refresh(
    spark, shop, target, tmp_path, capsys
):
    assert main(["etl_full_refresh", "--source", shop, "--target", target]) == 0
    assert "customers_written" in capsys.readouterr().out
    assert (
        main(
            [
                "customer_lifetime_value",
                "--source",
                target,
                "--output",
                str(tmp_path / "report"),
            ]
        )
        == 0
    )
    assert_tables_equal(
        spark.read.parquet(str(tmp_path / "report")),
        compute_expected(customer_lifetime_value, shop),
    )


def test_failed_job_is_logged_and_returns_nonzero_exit_code(tmp_path, target, caplog):
    assert (
        main(
            [
                "etl_full_refresh",
                "--source",
                str(tmp_path / "nowhere"),
                "--target",
                target,
            ]
        )
        == 1
    )
    assert "Full refresh failed" in caplog.text


def test_job_parameters_become_typed_options():
    parse_args = build_parser().parse_args
    args = parse_args(
        [
            "stream_order_bursts",
            "--source",
            "in",
            "--target",
            "out",
            "--gap-minutes",
            "5",
        ]
    )
    assert (args.gap_minutes, args.interval) == (5, None)
    assert parse_args(
        ["recover_unreadable_dates", "--source", "in", "--layouts", "YYYYMMDD"]
    ).layouts == ["YYYYMMDD"]
    assert (
        parse_args(["show_table", "--warehouse", "out", "--version", "3"]).version == 3
    )
    with pytest.raises(SystemExit):
        parse_args(["etl_full_refresh", "--source", "in"])


def test_script_file_can_query_source_and_warehouse_tables(
    shop, target, tmp_path, capsys
):
    main(["quarantine_orders", "--source", shop, "--target", target, "--show", "0"])
    script = tmp_path / "script.sql"
    script.write_text(
        "CREATE OR REPLACE TEMP VIEW screened AS\n"
        "SELECT 1 FROM accepted_orders UNION ALL SELECT 1 FROM quarantined_orders;\n"
        "SELECT if((SELECT count(*) FROM screened) = (SELECT count(*) FROM raw_orders), 'all there', '') AS verdict;"
    )
    assert main(["sql", str(script), "--source", shop, "--warehouse", target]) == 0
    assert "|all there|" in capsys.readouterr().out


def test_semicolons_in_quotes_and_comments_do_not_split_statements(spark):
    script = "-- it's first; really\nSELECT 'a;b', 'c\\';' AS `x;y`; /* ; */ SELECT 2;;\n-- the end;"
    assert [collect_tuples(result_df) for result_df in run_script(spark, script)] == [
        [("a;b", "c';")],
        [(2,)],
    ]


def test_script_without_statements_is_rejected(spark, shop):
    with pytest.raises(ValueError, match="no statement"):
        sql_over_named_tables(spark, shop, script="-- nothing")


def test_sqlite_script_runs_with_original_table_names_and_date_functions(
    any_session, shop
):
    script = """
        SELECT
            julianday('2000-01-01 12:00:00'),
            cast(julianday('2024-03-11') - julianday('2024-03-09T23:00:00') AS INTEGER),
            julianday('soon'),
            strftime('%d.%m.%Y %H:%M', '2024-03-10 02:30:00'),
            (SELECT max(strftime('%Y', signup_date)) = max(year(signup_date)) FROM dim_customers),
            (SELECT count(*) FROM rate_corrections) = (SELECT count(*) FROM exchange_rates)
    """
    source = Source(shop, names={"exchange_rates": "rate_corrections"})
    result_df = sql_over_named_tables(any_session, source, script=script)
    assert collect_tuples(result_df) == [
        (2451545.0, 1, None, "10.03.2024 02:30", True, True)
    ]


@pytest.mark.parametrize("layout", ["%Y-%W", "%s", "100%"])
def test_unsupported_strftime_code_fails_the_query(spark, shop, layout):
    with pytest.raises(Exception, match="unsupported strftime code"):
        sql_over_named_tables(
            spark, shop, script=f"SELECT strftime('{layout}', '2023-05-01')"
        ).collect()
