import random
from collections import Counter, defaultdict
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from orderloom.llm.jobs import TRAINING_MIX, training_mix
from orderloom.llm.mixing import MixConfig, mix_sources, plan_mix
from tests.llm.corpora import collect_multiset, make_documents_df, read_rows, tokenize

RECIPE = MixConfig(
    weights={
        "domain": {"books": 1, "web": 1},
        "lang": {"en": 3},
        "source": {"spam": 0},
    },
    domains={"novels": "books", "poems": "books"},
    total_tokens=8000,
    max_epochs=2,
)


def make_corpus(spark, token_counts):
    """Build one document per (language, source) pair with the given token count."""
    langs, sources = map(list, zip(*token_counts))
    return make_documents_df(
        spark, ["w " * n for n in token_counts.values()], langs=langs, sources=sources
    )


@pytest.mark.parametrize(
    "poems, novels, german, expected",
    [
        (9000, 9000, 9000, [1500, 1500, 1000, 4000]),
        (100, 9000, 9000, [200, 2800, 1000, 4000]),
        (100, 400, 9000, [200, 800, 3000, 4000]),
        (100, 400, 250, [200, 800, 500, 6500]),
    ],
    ids=["plenty", "source_short", "language_short", "domain_short"],
)
def test_unused_budget_is_reallocated_to_nearest_strata_in_hierarchy(
    spark, poems, novels, german, expected
):
    token_counts = {
        ("en", "poems"): poems,
        ("en", "novels"): novels,
        ("de", "novels"): german,
        ("en", "crawl"): 9000,
    }
    plan = plan_mix(
        make_corpus(spark, token_counts | {("fr", "spam"): 9000}), RECIPE
    ).collect()
    assert {(row.lang, row.source): row.budget for row in plan} == dict(
        zip(token_counts, expected)
    ) | {("fr", "spam"): 0}


def test_each_stratum_samples_full_epochs_then_partial_epoch(any_session):
    rng = random.Random(5)
    sources = rng.choices(
        ["crawl", "forum", "novels", "poems", None], [30, 3, 3, 1, 1], k=900
    )
    langs = rng.choices(["en", "de", None], [5, 2, 1], k=900)
    token_counts = [rng.randrange(40) for _ in range(900)]
    docs = make_documents_df(
        any_session, ["w\n" * n for n in token_counts], langs=langs, sources=sources
    )
    config = replace(RECIPE, total_tokens=9001, max_epochs=3, seed=11)
    sort_keys = dict(
        docs.select(
            "doc_id",
            F.expr("transform(sequence(0L, 3L), e -> xxhash64(11, e, doc_id))"),
        ).collect()
    )
    doc_ids_by_stratum = defaultdict(list)
    for doc_id in (doc_id for doc_id in range(900) if token_counts[doc_id]):
        doc_ids_by_stratum[langs[doc_id], sources[doc_id]].append(doc_id)

    plan = plan_mix(docs, config).collect()
    expected = Counter()
    for stratum in plan:
        used_tokens = 0
        for epoch, _, doc_id in sorted(
            (e, sort_keys[i][e], i)
            for e in range(3)
            for i in doc_ids_by_stratum[stratum.lang, stratum.source]
        ):
            if used_tokens + token_counts[doc_id] / 2 > stratum.budget:
                break
            used_tokens += token_counts[doc_id]
            expected[doc_id, epoch, token_counts[doc_id]] += 1
    assert sum(stratum.budget for stratum in plan) == 9001
    assert (
        collect_multiset(
            mix_sources(docs.repartition(5), config), "doc_id", "epoch", "n_tokens"
        )
        == expected
    )


def test_handles_edge_case_rows_and_budget_exceeding_available_tokens(spark):
    docs = make_documents_df(
        spark, ["a b", "a b", "w " * 300_000, None, " "], ids=[1, 1, None, 2, 3]
    )
    mixed_df = mix_sources(docs, MixConfig(total_tokens=10**12, max_epochs=2))
    assert sorted(mixed_df.columns) == sorted([*docs.columns, "n_tokens"])
    assert collect_multiset(mixed_df, "doc_id", "n_tokens", "key") == {
        (1, 2, "extra"): 4,
        (None, 300_000, "extra"): 2,
    }
    assert mix_sources(make_documents_df(spark, []), MixConfig()).isEmpty()


def test_reads_token_counts_from_column(spark):
    assert (
        plan_mix(
            make_documents_df(spark, ["abc", None, "d e"]),
            MixConfig(),
            tokens="n_chars",
        )
        .first()
        .tokens
        == 6
    )


@pytest.mark.parametrize(
    "wrong", [{"weights": {"topic": {}}}, {"default_weight": -1}, {"max_epochs": 0}]
)
def test_rejects_invalid_mix_config(wrong):
    with pytest.raises(ValueError):
        MixConfig(**wrong)


def test_training_mix_matches_domain_weights(spark, shop):
    total_tokens = sum(len(tokenize(doc["text"])) for doc in read_rows(shop))
    proportions = dict(
        training_mix(spark, shop)
        .groupBy("domain")
        .agg(F.sum("n_tokens") / total_tokens)
        .collect()
    )
    assert proportions == pytest.approx(TRAINING_MIX.weights["domain"], abs=0.02)
