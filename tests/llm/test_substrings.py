from collections import Counter

import duckdb
import pytest

from orderloom.expected import load_expected_sql
from orderloom.llm.jobs import repeated_passage_report
from orderloom.llm.substrings import remove_duplicate_substrings
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_multiset,
    collect_by_doc_id,
    make_documents_df,
    make_random_text,
    make_overlapping_texts,
    tokenize,
)


def assert_equals_brute_force(spark, texts, min_words, **options):
    tokenized_texts = [tokenize(text) for text in texts]
    windows = [
        [tuple(words[i : i + min_words]) for i in range(len(words) - min_words + 1)]
        for words in tokenized_texts
    ]
    counts = Counter(window for doc_windows in windows for window in doc_windows)
    rows = collect_by_doc_id(
        remove_duplicate_substrings(
            make_documents_df(spark, texts), min_words, **options
        )
    )
    assert len(rows) == len(texts)
    for doc_id, row in rows.items():
        duplicate_positions = {
            i + offset
            for i, window in enumerate(windows[doc_id])
            if counts[window] > 1
            for offset in range(min_words)
        }
        assert [i for span in row.removed for i in range(*span)] == sorted(
            duplicate_positions
        )
        assert tokenize(row.text) == [
            word
            for i, word in enumerate(tokenized_texts[doc_id])
            if i not in duplicate_positions
        ]
        assert (row.n_words, row.n_removed) == (
            len(tokenized_texts[doc_id]),
            len(duplicate_positions),
        )


@pytest.mark.parametrize(
    "min_words, vocabulary, bucket_records",
    [(35, 500, 10**6), (35, 3, 60), (12, 2, 200), (5, 6, 40), (1, 5000, 100)],
)
def test_substring_deduplication_matches_brute_force(
    spark, min_words, vocabulary, bucket_records
):
    texts = EDGE_CASE_TEXTS + make_overlapping_texts(min_words, 150, vocabulary, 120)
    assert_equals_brute_force(spark, texts, min_words, bucket_records=bucket_records)


@pytest.mark.parametrize("bucket_records", [500, 30_000])
def test_removes_passage_shared_by_most_documents(spark, bucket_records):
    passage = make_random_text(-1.5, 60).split()
    parts_by_doc = [
        (
            make_random_text(n, n % 9),
            *passage[n % 7 : 60 - n % 11],
            make_random_text(n // 2 + 0.5, n % 40),
        )
        for n in range(900)
    ]
    texts = [" ".join(parts) for parts in parts_by_doc]
    assert_equals_brute_force(spark, texts, 35, bucket_records=bucket_records)


def test_handles_window_size_boundaries_and_very_long_texts(spark):
    long_text = make_random_text(1, 200_000)
    texts = [
        make_random_text(2, 34),
        make_random_text(2, 34),
        make_random_text(3, 35),
        f"x {make_random_text(3, 35)} y",
        "a " * 35,
        "b " * 36,
        "c d " * 20_000,
    ]
    assert_equals_brute_force(
        spark,
        [
            *texts,
            f"{long_text} {make_random_text(3, 35)}",
            long_text[: len(long_text) // 2],
        ],
        35,
    )


def test_preserves_whitespace_and_treats_rows_as_separate_documents(spark):
    texts = [" keep\n\na b c\nthis\ttoo ", "a  b c", "x y z", "x y z", None, "A b c"]
    deduplicated_df = remove_duplicate_substrings(
        make_documents_df(spark, texts, ids=[1, 1, 2, 2, 3, None]), min_words=3
    )
    expected = {
        (1, " keep\n\nthis\ttoo "): 1,
        (1, ""): 1,
        (2, ""): 2,
        (3, None): 1,
        (None, "A b c"): 1,
    }
    assert collect_multiset(deduplicated_df, "doc_id", "text") == expected


def test_empty_table_produces_empty_output(spark):
    assert remove_duplicate_substrings(make_documents_df(spark, [])).isEmpty()


def test_repeated_passage_report_matches_reference_sql(spark, shop):
    with duckdb.connect() as connection:
        connection.execute(f"CREATE VIEW documents AS FROM '{shop}/documents.parquet'")
        expected = connection.sql(load_expected_sql(repeated_passage_report)).fetchall()
    assert collect_multiset(repeated_passage_report(spark, shop), "*") == Counter(
        expected
    )
