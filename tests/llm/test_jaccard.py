import random
from collections import Counter, defaultdict
from unittest.mock import patch

import pytest

from orderloom.llm import jaccard
from orderloom.llm.corpus import assign_doc_keys
from orderloom.llm.jaccard import (
    JoinPlan,
    drop_near_duplicates,
    group_near_duplicates,
    compute_signatures,
    find_similar_pairs,
)
from orderloom.llm.jobs import near_duplicate_groups
from orderloom.llm.shingles import SimilarityConfig, build_shingle_sets
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_multiset,
    make_documents_df,
    lower_ascii,
    make_random_text,
    read_rows,
    make_overlapping_texts,
    tokenize,
)

# Low limits so that a small corpus exercises token combinations, heavy hitters and multiple tiles.
SMALL_JOIN_PLAN = JoinPlan(class_limits=(2, 5), bucket_records=100, tile_documents=3)
# Even- and odd-indexed texts form two clusters. Jaccard similarity across clusters is 80/118.
TWO_CLUSTER_TEXTS = [
    f"{make_random_text(1, 84)} {make_random_text(2 + n % 2, 18)} own{n}"
    for n in range(600)
]


def make_shingles(text, n):
    words = tokenize(lower_ascii(text))
    return frozenset(
        tuple(words[i : i + n]) for i in range(max(len(words) - n + 1, 1)) if words
    )


def brute_force_jaccard(texts, similarity=SimilarityConfig()):
    """Return the shingle sets, all similar pairs and the expected (doc_id, n_shingles, component_id) rows."""
    shingle_sets = [make_shingles(text, similarity.shingle_words) for text in texts]
    postings, overlaps = defaultdict(list), Counter()
    for b, shingles in enumerate(shingle_sets):
        for shingle in shingles:
            overlaps.update((a, b) for a in postings[shingle])
            postings[shingle].append(b)
    union_sizes = {
        (a, b): len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
        for (a, b), overlap in overlaps.items()
    }
    edges = [
        pair
        for pair, overlap in overlaps.items()
        if 100 * overlap >= similarity.percent * union_sizes[pair]
    ]
    component_ids = list(range(len(texts)))
    while any(component_ids[a] != component_ids[b] for a, b in edges):
        for a, b in edges:
            component_ids[a] = component_ids[b] = min(
                component_ids[a], component_ids[b]
            )
    return (
        shingle_sets,
        edges,
        Counter((i, len(shingle_sets[i]), component_ids[i]) for i in range(len(texts))),
    )


def collect_components(df):
    return collect_multiset(df, "doc_id", "n_shingles", "component_id")


@pytest.mark.parametrize("percent", [10, 50, 75, 90, 100])
def test_similar_sets_always_share_signature_within_set_difference_bound(percent):
    rng = random.Random(percent)
    similarity = SimilarityConfig(percent)
    n_matched = 0
    for _ in range(3000):
        universe = [
            rng.getrandbits(63) for _ in range(rng.choice([2, 5, 9, 17, 35, 70]))
        ]
        arity = dict(
            zip(
                universe,
                sorted(rng.choices(rng.choice([[1, 2, 3], [2], [3]]), k=len(universe))),
            )
        )
        shared = set(rng.sample(universe, similarity.least_overlap(len(universe))))
        side_by_token = {
            token: rng.random() < rng.choice([0, 0.5]) for token in universe
        }
        pair = [
            [
                token
                for token in universe
                if token in shared or side_by_token[token] == side
            ]
            for side in (True, False)
        ]
        left_signatures, right_signatures = (
            compute_signatures(
                tokens, [arity[t] for t in tokens], len(tokens), similarity, 3
            )
            for tokens in pair
        )
        n_unshared = [len(tokens) - len(shared) for tokens in pair]
        n_matched += any(
            left_signatures[s] <= n_unshared[0] and right_signatures[s] <= n_unshared[1]
            for s in left_signatures.keys() & right_signatures.keys()
        )
    assert n_matched == 3000


def test_signature_count_is_linear_in_set_size():
    rng = random.Random(0)
    assert (
        len(
            compute_signatures(
                [rng.getrandbits(63) for _ in range(20_000)],
                [3] * 20_000,
                20_000,
                SimilarityConfig(),
                3,
            )
        )
        < 60_000
    )


def test_groups_match_brute_force_when_all_shingles_are_frequent(as_if_huge):
    texts = EDGE_CASE_TEXTS + make_overlapping_texts(3, 300, 25, 60)
    similarity = SimilarityConfig(60, 2)
    groups_df = group_near_duplicates(
        make_documents_df(as_if_huge, texts), similarity, SMALL_JOIN_PLAN
    )
    assert collect_components(groups_df) == brute_force_jaccard(texts, similarity)[2]


def test_similar_pairs_and_exact_duplicates_match_brute_force(spark):
    texts = EDGE_CASE_TEXTS + make_overlapping_texts(4, 300, 200, 90)
    shingle_sets, edges, _ = brute_force_jaccard(texts)
    canonical_ids = [shingle_sets.index(shingles) for shingles in shingle_sets]
    pairs_df, duplicates_df = find_similar_pairs(
        make_documents_df(spark, texts), plan=SMALL_JOIN_PLAN
    )
    assert collect_multiset(pairs_df, "doc_id", "other_id") == Counter(
        (a, b) for a, b in edges if canonical_ids[a] == a and canonical_ids[b] == b
    )
    assert collect_multiset(duplicates_df, "doc_id", "copy_of") == Counter(
        (i, canonical_id)
        for i, canonical_id in enumerate(canonical_ids)
        if canonical_id != i and shingle_sets[i]
    )


def test_grouping_handles_threshold_ties_chains_dense_clusters_and_long_texts(spark):
    words = make_random_text(1, 400).split()
    base_words = make_random_text(2, 100).split()
    long_text = make_random_text(3, 60_000)
    threshold_texts = ["a b c d e f g", "A b c d e f g h", "a b c d e f"]
    chain_texts = [" ".join(words[start : start + 100]) for start in range(0, 300, 10)]
    cluster_texts = [
        " ".join(
            f"x{n}" if i in (n % 100, n * 7 % 100) else w
            for i, w in enumerate(base_words)
        )
        for n in range(300)
    ]
    texts = [
        *threshold_texts,
        *chain_texts,
        *cluster_texts,
        long_text,
        f"{long_text} more",
        f"{long_text} {make_random_text(4, 30_000)}",
    ]
    expected = brute_force_jaccard(texts)[2]
    assert {(1, 4, 0), (2, 2, 2), (32, 96, 3)} <= set(expected)
    assert (
        collect_components(
            group_near_duplicates(
                make_documents_df(spark, texts), plan=JoinPlan(tile_documents=64)
            )
        )
        == expected
    )


def test_shingles_shared_by_two_large_clusters_sort_last(spark):
    _, shingle_sets_df = build_shingle_sets(
        assign_doc_keys(make_documents_df(spark, TWO_CLUSTER_TEXTS)),
        SimilarityConfig(),
        bucket_records=500,
    )
    tokens = dict(shingle_sets_df.select("key", "tokens").collect())
    assert tokens[0][18:] == tokens[1][18:] and set(tokens[0][:18]).isdisjoint(
        tokens[1]
    )


def test_large_clusters_just_below_threshold_skip_pairwise_comparison(spark):
    with patch.object(
        jaccard, "_compare_in_tiles", wraps=jaccard._compare_in_tiles
    ) as compare_spy:
        groups_df = group_near_duplicates(
            make_documents_df(spark, TWO_CLUSTER_TEXTS),
            plan=JoinPlan(bucket_records=500),
        )
    assert collect_components(groups_df) == {(n, 99, n % 2): 1 for n in range(600)}
    assert compare_spy.call_args.args[0].isEmpty()


def test_rows_with_duplicate_or_null_ids_are_separate_documents(spark):
    docs = make_documents_df(
        spark,
        ["a b", "a b", "c d", "c d", "e f", None, None],
        ids=[5, 5, 5, None, None, 3, 3],
    )
    assert collect_components(group_near_duplicates(docs)) == {
        (5, 1, 5): 3,
        (None, 1, 5): 1,
        (None, 1, None): 1,
        (3, 0, 3): 2,
    }
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert collect_multiset(deduplicated_df, "doc_id", "text") == {
        (5, "a b"): 1,
        (5, "c d"): 1,
        (None, "e f"): 1,
        (3, None): 2,
    }


def test_empty_table_has_no_groups(spark):
    assert group_near_duplicates(make_documents_df(spark, [])).isEmpty()


def test_near_duplicate_groups_job_matches_brute_force(spark, shop):
    texts = [
        row["text"] for row in sorted(read_rows(shop), key=lambda row: row["doc_id"])
    ]
    assert (
        collect_components(near_duplicate_groups(spark, shop))
        == brute_force_jaccard(texts)[2]
    )
