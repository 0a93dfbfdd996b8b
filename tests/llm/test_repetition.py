from collections import Counter

import duckdb
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from orderloom.expected import load_expected_sql
from orderloom.llm.jobs import repetition_report
from orderloom.llm.repetition import (
    NGRAM_LENGTHS,
    RepetitionRules,
    drop_repetitive,
    evaluate_repetition,
    measure_repetition,
)
from orderloom.llm.words import VERBATIM, TokenizedTexts
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_multiset,
    collect_by_doc_id,
    make_documents_df,
    make_random_text,
    read_rows,
    make_overlapping_texts,
    tokenize,
)


def brute_force_repetition(text):
    words = tokenize(text)
    word_chars = sum(map(len, words))
    lines = [line for line in (text or "").split("\n") if tokenize(line)]
    duplicate_lines = list((Counter(lines) - Counter(set(lines))).elements())
    metrics = {
        "n_words": len(words),
        "word_chars": word_chars,
        "n_symbols": sum(character in "#*$%&|<>" for character in text or ""),
        "n_lines": len(lines),
        "n_dup_lines": len(duplicate_lines),
        "dup_line_share": len("".join(tokenize(" ".join(duplicate_lines))))
        / max(word_chars, 1),
    }
    for n in NGRAM_LENGTHS:
        ngrams = [tuple(words[i : i + n]) for i in range(len(words) - n + 1)]
        counts = Counter(ngrams)
        duplicate_positions = {
            i + offset
            for i, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(n)
        }
        metrics[f"dup_{n}gram_share"] = sum(
            len(words[i]) for i in duplicate_positions
        ) / max(word_chars, 1)
        if n == 2:
            top_bigram_chars = max(
                (
                    count * len("".join(bigram))
                    for bigram, count in counts.items()
                    if count > 1
                ),
                default=0,
            )
            metrics["top_2gram_share"] = min(top_bigram_chars / max(word_chars, 1), 1)
        if n == 3:
            metrics["n_repeat_words"] = len(duplicate_positions)
    return metrics


@settings(deadline=None, database=None)
@given(st.lists(st.none() | st.text("aé#  \n\r", max_size=80), min_size=1, max_size=5))
def test_repetition_metrics_match_brute_force(texts):
    metrics = measure_repetition(TokenizedTexts(pa.array(texts, pa.string()), VERBATIM))
    for row_index, text in enumerate(texts):
        assert {
            name: values[row_index] for name, values in metrics.items()
        } == pytest.approx(brute_force_repetition(text))


def test_measures_edge_case_and_very_long_texts_without_truncation(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        *make_overlapping_texts(1, 60, 12, 90),
        make_random_text(0, 250_000) + " the end" * 4,
    ]
    for doc_id, row in collect_by_doc_id(
        evaluate_repetition(make_documents_df(spark, texts))
    ).items():
        expected = brute_force_repetition(texts[doc_id])
        assert {name: row[name] for name in expected} == pytest.approx(expected)
        assert row.base_failed == (
            row.n_words < 50 or 2 * row.n_repeat_words > row.n_words
        )
        assert not (row.kept and row.base_failed)


def test_reports_violated_rules_by_name(spark):
    repeated_lines = "\n".join(["extraordinarily-long-navigation-label"] * 20)
    texts = [
        make_random_text(1, 50),
        make_random_text(1, 49),
        make_random_text(2, 80).replace(" ", " | "),
        f"{make_random_text(3, 80)}\n{repeated_lines}",
    ]
    rows = collect_by_doc_id(evaluate_repetition(make_documents_df(spark, texts)))
    assert [rows[i].broken_rules for i in range(3)] == [[], ["n_words"], ["n_symbols"]]
    assert not rows[3].base_failed and {"dup_line_share", "dup_10gram_share"} <= set(
        rows[3].broken_rules
    )
    assert collect_by_doc_id(
        evaluate_repetition(
            make_documents_df(spark, texts), RepetitionRules(min_words=10)
        )
    )[1].kept


def test_drop_repetitive_preserves_columns_duplicate_rows_and_null_ids(spark):
    docs = make_documents_df(
        spark, [make_random_text(1, 60)] * 3 + [None], ids=[1, 1, None, 2]
    )
    filtered_df = drop_repetitive(docs)
    assert filtered_df.columns == docs.columns and collect_multiset(
        filtered_df, "doc_id"
    ) == {(1,): 2, (None,): 1}
    assert evaluate_repetition(make_documents_df(spark, [])).isEmpty()


def test_repetition_report_matches_reference_sql_and_quality_labels(spark, shop):
    with duckdb.connect() as connection:
        connection.execute(f"CREATE VIEW documents AS FROM '{shop}/documents.parquet'")
        expected = connection.sql(
            load_expected_sql(repetition_report, "repetition_counts")
        ).fetchall()
    rows = collect_by_doc_id(repetition_report(spark, shop))
    assert sorted(tuple(row)[:7] for row in rows.values()) == sorted(expected)
    labelled_rows = [
        (label["quality"], rows[label["doc_id"]]) for label in read_rows(shop, "labels")
    ]
    assert all(
        row.kept == bool(quality) for quality, row in labelled_rows if row.n_words >= 50
    )
