"""Test warehouse staging, commits and table maintenance."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from orderloom import Warehouse
from orderloom.operators.merge import KeyedRows, build_key_range_filter, upsert
from orderloom.plans import housekeeping
from orderloom.sources.warehouse import ConcurrentCommitError
from tests.helpers import make_df_from_columns, sort_rows, measured


def make_range_df(spark, first_id, last_id, label="old"):
    return spark.range(first_id, last_id + 1, numPartitions=1).withColumn(
        "label", F.lit(label)
    )


@pytest.fixture
def warehouse(spark, target):
    """Return a warehouse with one table written in two commits of one file each."""
    writer = Warehouse(spark, target)
    for first_id in (1, 3):
        writer.append("numbers", make_range_df(spark, first_id, first_id + 1))
        writer.commit()
    return writer


def test_staged_tables_are_invisible_until_committed_together(spark, warehouse):
    warehouse.replace("numbers", spark.range(1).toDF("other"))
    warehouse.replace("second", spark.range(0))
    assert Warehouse(spark, warehouse.location).tables() == ["numbers"]
    assert Warehouse(spark, warehouse.location).read("numbers").count() == 4
    warehouse.commit()
    reader = Warehouse(spark, warehouse.location)
    assert reader.read("numbers").columns == ["other"]
    assert reader.read("second").columns == ["id"] and reader.read("second").isEmpty()


def test_earlier_commits_stay_readable(spark, warehouse):
    assert (
        housekeeping.show_table(
            spark, warehouse.location, table="numbers", version=1
        ).count()
        == 2
    )


def test_second_concurrent_writer_fails_to_commit(spark, warehouse):
    Warehouse(spark, warehouse.location).commit()
    with pytest.raises(ConcurrentCommitError):
        warehouse.commit()


def test_unknown_table_error_includes_table_name(warehouse):
    with pytest.raises(LookupError, match="no table nothing"):
        warehouse.read("nothing")


def test_upsert_rewrites_only_files_with_matching_keys(spark, warehouse):
    [first_file] = Warehouse(spark, warehouse.location, 1).files_holding("numbers")
    upsert(warehouse, "numbers", make_range_df(spark, 4, 5, "new"), "id")
    assert first_file in warehouse.files_holding("numbers")
    assert sort_rows(warehouse.read("numbers")) == [
        (1, "old"),
        (2, "old"),
        (3, "old"),
        (4, "new"),
        (5, "new"),
    ]


def test_added_column_is_null_in_existing_rows(spark, warehouse):
    warehouse.append("numbers", spark.range(9, 10).withColumn("note", F.lit("late")))
    assert sort_rows(warehouse.read("numbers").filter("id > 3")) == [
        (4, "old", None),
        (9, None, "late"),
    ]


def test_compaction_preserves_rows_and_lists_old_files_as_unused(spark, warehouse):
    original_files = warehouse.files_holding("numbers")
    assert housekeeping.list_unused_files(spark, warehouse.location).isEmpty()
    compacted_df = housekeeping.compact_table(
        spark, warehouse.location, table="numbers"
    )
    assert compacted_df.count() == 4 and len(compacted_df.inputFiles()) == 1
    assert (
        sorted(
            row.file
            for row in housekeeping.list_unused_files(
                spark, warehouse.location
            ).collect()
        )
        == original_files
    )
    assert all(Path(warehouse.location, file).exists() for file in original_files)


def test_small_upsert_reads_and_rewrites_few_files(as_if_huge, target):
    writer = Warehouse(as_if_huge, target)
    writer.replace(
        "numbers",
        as_if_huge.range(100_000, numPartitions=100).withColumn("label", F.lit("old")),
    )
    original_files = writer.files_holding("numbers")
    changes_df = make_df_from_columns(
        as_if_huge, id=[5, 99_500, 2**40], label=["new"] * 3
    )
    with measured(as_if_huge) as metrics:
        upsert(writer, "numbers", changes_df, "id")
    assert metrics.rows_read < 15_000
    assert len(set(original_files) - set(writer.files_holding("numbers"))) == 2
    with measured(as_if_huge) as metrics:
        assert sort_rows(writer.read("numbers").groupBy("label").count()) == [
            ("new", 3),
            ("old", 99_998),
        ]
    assert metrics.rows_read == 100_001
    writer.commit()
    assert housekeeping.list_unused_files(as_if_huge, target).count() == 2


def test_file_lookup_for_small_key_set_avoids_shuffling_table(spark, target):
    writer = Warehouse(spark, target)
    writer.replace("numbers", make_range_df(spark, 1, 20_000))
    with measured(spark) as metrics:
        matched_rows = KeyedRows(writer, "numbers", spark.range(1, 20_000, 100))
    assert metrics.rows_shuffled < 1000 and matched_rows.read().count() == 200


def test_commit_size_stays_small_after_repeated_appends(spark, target):
    for version in range(1, 18):
        writer = Warehouse(spark, target)
        writer.append("numbers", make_range_df(spark, version, version))
        writer.commit()
        assert writer.version == version
    assert len(writer.parts("numbers")) == 3
    assert sorted(row.id for row in writer.read("numbers").collect()) == list(
        range(1, 18)
    )


def test_key_range_filter_matches_all_keys_with_few_false_positives(spark):
    ids = [None, -(2**63), 2**63 - 1, *range(0, 4000, 100), 90_000]
    range_filter = build_key_range_filter(make_df_from_columns(spark, id=ids), "id")
    assert make_df_from_columns(spark, id=ids).filter(range_filter).count() == len(ids)
    assert spark.range(100_000).filter(range_filter).count() < 4000


def test_published_view_reflects_each_commit_in_plain_spark_session(spark, warehouse):
    def read_published_view():
        return sort_rows(spark.newSession().sql("SELECT * FROM counting.numbers"))

    warehouse.publish("counting", ["numbers"])
    warehouse.replace(
        "numbers", make_range_df(spark, 1, 1).union(make_range_df(spark, 2, 2))
    )
    warehouse.commit()
    second_writer = Warehouse(spark, warehouse.location)
    upsert(
        second_writer,
        "numbers",
        make_range_df(spark, 2, 2, "new").withColumn("note", F.lit(7)),
        "id",
    )
    assert read_published_view() == [(1, "old"), (2, "old")]
    second_writer.commit()
    assert read_published_view() == [(1, "old", None), (2, "new", 7)]
