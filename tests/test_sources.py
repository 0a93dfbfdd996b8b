"""Tests for reading the supported source formats and exporting results."""

from collections import Counter
from pathlib import Path
from unittest.mock import MagicMock

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from orderloom import Source, Warehouse
from orderloom.plans.load.refresh import etl_full_refresh
from orderloom.sources.schemas import MissingColumnsError
from orderloom.sources.scratch import materialize, create_scratch_folder
from orderloom.sources.tables import describe, export_table, read_table
from tests.helpers import assert_tables_equal, make_source_df, collect_tuples

ORDERS = [
    (1, 2**40, "2024-01-05", 9.5, " EUR ", 'said "no", twice'),
    (None, None, None, None, None, "PENDING"),
]
ORDERS += [
    (2, 3, "", 1.0, " ", "two\nlines"),
    (3, 3, "\\N", 1.0, "null", "a\r\nb\rc"),
    (None,) * 6,
]


@pytest.mark.parametrize("file_format", ["parquet", "orc", "csv", "json"])
def test_exported_table_round_trips_with_declared_types(spark, tmp_path, file_format):
    orders_df = make_source_df(spark, "raw_orders", ORDERS)
    export_table(orders_df, str(tmp_path / "sales"), file_format)
    source = Source(str(tmp_path), file_format, names={"raw_orders": "sales"})
    assert_tables_equal(read_table(spark, source, "raw_orders"), orders_df)


@pytest.mark.parametrize("file_format", ["orc", "csv", "json"])
def test_sample_tables_round_trip_in_each_format(spark, shop, tmp_path, file_format):
    for table in ("raw_customers", "raw_orders", "exchange_rates"):
        original_df = read_table(spark, shop, table)
        export_table(original_df, str(tmp_path / table), file_format)
        reloaded_df = read_table(spark, Source(str(tmp_path), file_format), table)
        assert Counter(map(repr, collect_tuples(reloaded_df))) == Counter(
            map(repr, collect_tuples(original_df))
        )


def test_json_preserves_extra_fields_and_fails_before_commit_on_missing_field(
    spark, tmp_path, target
):
    (tmp_path / "exchange_rates.json").write_text(
        '{"bank": 7, "currency": "EUR", "rate_to_usd": 1, "date": null}'
    )
    (tmp_path / "raw_customers.json").write_text("")
    (tmp_path / "raw_orders.json").write_text(
        '{"order_id":1,"customer_id":1,"order_date":"","currency":""}'
    )
    source = Source(str(tmp_path), "json")
    assert collect_tuples(read_table(spark, source, "exchange_rates")) == [
        ("EUR", 1.0, None, 7)
    ]
    with pytest.raises(MissingColumnsError, match="total_amount"):
        etl_full_refresh(spark, source, target)
    assert Warehouse(spark, target).version == 0


def test_large_jdbc_table_requires_partition_column(spark):
    with pytest.raises(ValueError, match="partitionColumn"):
        read_table(spark, Source("jdbc:example://host/shop", "jdbc"), "raw_orders")


def test_catalog_tables_can_be_exported_and_read(spark):
    orders_df = make_source_df(spark, "raw_orders", ORDERS)
    export_table(orders_df, "default.web_sales", "catalog")
    source = Source("default", "catalog", names={"raw_orders": "web_sales"})
    assert_tables_equal(read_table(spark, source, "raw_orders"), orders_df)


def test_export_does_not_overwrite_existing_path(spark, tmp_path):
    with pytest.raises(AnalysisException, match="already exists"):
        export_table(spark.range(1), str(tmp_path))


def test_reader_options_are_forwarded(spark, tmp_path):
    (tmp_path / "exchange_rates.csv").write_text(
        "date;currency;rate_to_usd\n2024-01-05;EUR;1.1\n"
    )
    for options in (
        {"sep": ";"},
        {"sep": "|", "exchange_rates.sep": ";", "raw_orders.sep": ","},
    ):
        rates_df = read_table(
            spark, Source(str(tmp_path), "csv", options), "exchange_rates"
        )
        assert rates_df.first().asDict() == {
            "date": "2024-01-05",
            "currency": "EUR",
            "rate_to_usd": 1.1,
        }


def test_read_fails_on_malformed_record(spark, tmp_path):
    # Synthetic record, truncated on purpose.
    (tmp_path / "exchange_rates.json").write_text('{"currency": "EUR", "rate_to\n')
    with pytest.raises(Exception, match="MALFORMED_RECORD"):
        read_table(spark, Source(str(tmp_path), "json"), "exchange_rates").collect()


def test_schema_validation_reports_missing_columns_and_allows_extra_columns(spark):
    orders_df = make_source_df(spark, "raw_orders", ORDERS).withColumn(
        "channel", F.lit("app")
    )
    assert (
        "channel" in read_table(spark, {"raw_orders": orders_df}, "raw_orders").columns
    )
    with pytest.raises(MissingColumnsError, match="raw_orders lacks .* currency"):
        read_table(spark, {"raw_orders": orders_df.drop("currency")}, "raw_orders")


def test_source_description_omits_jdbc_credentials():
    # Dummy password used only in this test.
    assert "swordfish" not in describe(
        Source("jdbc:example://host/shop?password=swordfish", "jdbc")
    )


def test_scratch_tables_are_written_to_shared_checkpoint_dir(spark):
    [file_path] = materialize(spark.range(3, numPartitions=1)).inputFiles()
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert str(Path(checkpoint_dir.removeprefix("file:"))) in file_path


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    mock_spark = MagicMock()
    mock_spark.conf.get.return_value = (
        mock_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_folder(mock_spark)
