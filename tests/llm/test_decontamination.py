import re
from collections import defaultdict
from hashlib import sha256

import pytest

from orderloom.llm.decontamination import drop_contaminated, measure_contamination
from orderloom.llm.jobs import contamination_report
from orderloom.llm.postings import build_index, search
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_multiset,
    collect_by_doc_id,
    make_documents_df,
    lower_ascii,
    make_random_text,
    read_rows,
    make_overlapping_texts,
)


def terms(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text))


def make_benchmark_df(spark, items):
    return spark.createDataFrame(list(items), "item_id long, text string")


def brute_force_contamination(texts, items, window, slop):
    """Yield each text's word count, exact-match word count, exact-match item IDs and near-match-only word count."""
    ngrams_by_first_word = defaultdict(list)
    for item_id, words in ((item_id, terms(text)) for item_id, text in items):
        for i in range(max(len(words) - window + 1, 1) if words else 0):
            ngrams_by_first_word[words[i]].append((item_id, words[i + 1 : i + window]))
    offsets = sorted(range(-slop, slop + 1), key=abs)
    for words in map(terms, texts):
        exact_positions = set()
        near_positions = set()
        matched_ids = set()
        for start, word in enumerate(words):
            for item_id, remaining_terms in ngrams_by_first_word[word]:
                positions = [start]
                for expected_pos, term in enumerate(remaining_terms, start + 1):
                    candidates = [
                        expected_pos + offset
                        for offset in offsets
                        if start < expected_pos + offset < len(words)
                        and words[expected_pos + offset] == term
                    ]
                    if not candidates:
                        break
                    positions.append(candidates[0])
                else:
                    near_positions.update(range(start, max(positions) + 1))
                    if positions == list(range(start, start + len(positions))):
                        exact_positions.update(positions)
                        matched_ids.add(item_id)
        yield len(words), len(exact_positions), sorted(matched_ids), len(
            near_positions - exact_positions
        )


@pytest.mark.parametrize(
    "window, slop, vocabulary", [(10, 0, 100), (10, 2, 6), (4, 1, 10)]
)
def test_contamination_matches_brute_force_across_segments_and_blocks(
    spark, window, slop, vocabulary
):
    overlapping_texts = make_overlapping_texts(window + slop, 140, vocabulary, 40)
    texts = EDGE_CASE_TEXTS + overlapping_texts[20:]
    items = list(enumerate(EDGE_CASE_TEXTS + overlapping_texts[:20]))
    index = build_index(make_documents_df(spark, texts), segment_bytes=2000)
    rows = collect_by_doc_id(
        measure_contamination(index, make_benchmark_df(spark, items), window, slop)
    )
    for doc_id, expected in enumerate(
        brute_force_contamination(texts, items, window, slop)
    ):
        row = rows[doc_id]
        assert (row.n_words, row.n_hit, row["items"], row.n_near) == expected
        assert row.contaminated == (row.n_hit > 0)
    single_block_matches, multi_block_matches = (
        collect_multiset(
            search(index, make_benchmark_df(spark, items), window, slop, block_size),
            "*",
        )
        for block_size in (10**6, 1500)
    )
    assert single_block_matches == multi_block_matches


def test_stored_index_finds_near_matches_within_document_boundaries(spark, tmp_path):
    texts = [
        "one two three",
        "four five",
        "so: One, two THREE four-five!",
        "one two and three four five",
    ]
    build_index(
        make_documents_df(spark, texts).coalesce(1).sortWithinPartitions("doc_id"),
        str(tmp_path / "index"),
    )
    index = spark.read.parquet(str(tmp_path / "index"))
    matches_df = search(
        index, make_benchmark_df(spark, [(7, "one two three four five")]), slop=1
    )
    assert collect_multiset(matches_df, "key", "item_id", "start", "end", "exact") == {
        (2, 7, 1, 6, True): 1,
        (3, 7, 0, 6, False): 1,
    }


def test_drop_contaminated_checks_full_text_of_each_row(spark):
    quote = make_random_text(1, 10)
    docs = make_documents_df(
        spark,
        [f"{make_random_text(2, 300_000)} {quote}", "clean", "clean", quote, None],
        ids=[1, 1, 1, None, None],
    )
    clean_df = drop_contaminated(
        docs, make_benchmark_df(spark, [(None, quote), (None, quote), (2, None)])
    )
    assert clean_df.columns == docs.columns
    assert collect_multiset(clean_df, "doc_id", "text") == {
        (1, "clean"): 2,
        (None, None): 1,
    }


def test_instruction_repeated_across_item_rows_matches_once(spark):
    instruction = make_random_text(-1.5, 15)
    docs = make_documents_df(
        spark,
        [
            f"{instruction} end" if n % 3 == 0 else make_random_text(n + 0.5, 20)
            for n in range(90)
        ],
    )
    benchmark_df = make_benchmark_df(
        spark, [(7, f"{instruction} {make_random_text(n, 12)}") for n in range(500)]
    )
    matches_df = search(build_index(docs), benchmark_df)
    assert collect_multiset(matches_df, "key", "item_id", "start", "end") == {
        (n, 7, 0, 15): 1 for n in range(0, 90, 3)
    }
    assert set(collect_by_doc_id(drop_contaminated(docs, benchmark_df))) == {
        n for n in range(90) if n % 3
    }


def test_empty_tables_have_no_hits(spark):
    assert measure_contamination(
        build_index(make_documents_df(spark, [])), make_benchmark_df(spark, [(1, "a")])
    ).isEmpty()
    contamination_df = measure_contamination(
        build_index(make_documents_df(spark, ["a"])), make_benchmark_df(spark, [])
    )
    assert [tuple(row) for row in contamination_df.collect()] == [
        (0, 1, 0, [], False, 0)
    ]


def test_contamination_report_matches_brute_force(spark, test_data):
    data_dir = str(test_data / "sf0.001")
    docs = read_rows(data_dir)
    items = [tuple(item.values()) for item in read_rows(data_dir, "benchmark")]
    rows = collect_by_doc_id(contamination_report(spark, data_dir))
    for doc, (n_words, n_hit, matched_ids, n_near) in zip(
        docs, brute_force_contamination([doc["text"] for doc in docs], items, 10, 1)
    ):
        digest = sha256(",".join(sorted(map(str, matched_ids))).encode()).hexdigest()
        assert tuple(rows[doc["doc_id"]])[1:] == (
            n_words,
            n_hit,
            len(matched_ids),
            digest,
            n_hit > 0,
            n_near,
        )
    assert any(row.contaminated for row in rows.values())
