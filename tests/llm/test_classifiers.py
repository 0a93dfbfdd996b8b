import random
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from orderloom.llm.corpus import bounded_sample
from orderloom.llm.jobs import quality_scores, toxicity_scores
from orderloom.llm.quality import train_quality_model, quality_features, score_quality
from orderloom.llm.toxicity import Training, train_toxicity_model, score_toxicity
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_multiset,
    collect_by_doc_id,
    make_documents_df,
    make_documents_table,
    make_random_text,
    read_rows,
    write_tables,
)

LABEL_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "quality": pa.int32(), "toxic": pa.int32()}
)
HOLDOUT_FOLDS = {quality_scores: (3, 1), toxicity_scores: (5, 0)}
parametrize_jobs = pytest.mark.parametrize(
    "job", HOLDOUT_FOLDS, ids=lambda job: job.__name__
)


def is_held_out(job, doc_id):
    n_folds, holdout_fold = HOLDOUT_FOLDS[job]
    return crc32(str(doc_id).encode()) % n_folds == holdout_fold


def collect_scores(df):
    return [row.score for _, row in sorted(collect_by_doc_id(df).items())]


def make_labelled_corpus(spark, texts):
    """Build a documents DataFrame with every fourth text labelled 1 and the rest labelled 0."""
    return make_documents_df(spark, texts).withColumn(
        "label", (F.col("doc_id") % 4 == 0).cast("int")
    )


@pytest.mark.parametrize(
    "job, label, least",
    [(quality_scores, "quality", 0.97), (toxicity_scores, "toxic", 0.9)],
)
def test_balanced_accuracy_on_held_out_labels(spark, test_data, job, label, least):
    data_dir = str(test_data / "sf0.1")
    rows = collect_by_doc_id(job(spark, data_dir))
    assert all(row.held_out == is_held_out(job, doc_id) for doc_id, row in rows.items())
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5)
        for row in rows.values()
    )
    labelled_rows = [
        (label_row[label], rows[label_row["doc_id"]])
        for label_row in read_rows(data_dir, "labels")
    ]
    recalls = [
        np.mean(
            [
                row.predicted == y
                for y, row in labelled_rows
                if row.held_out and y == true_class
            ]
        )
        for true_class in (0, 1)
    ]
    assert np.mean(recalls) > least


@parametrize_jobs
def test_held_out_labels_do_not_affect_scores(spark, test_data, tmp_path, job):
    data_dir = str(test_data / "sf0.001")
    labels = [
        label_row
        | {
            label: 1 - label_row[label]
            for label in ("quality", "toxic")
            if is_held_out(job, label_row["doc_id"])
        }
        for label_row in read_rows(data_dir, "labels")
    ]
    tables = {
        "documents": pa.Table.from_pylist(read_rows(data_dir)),
        "labels": pa.Table.from_pylist(labels, LABEL_SCHEMA),
    }
    assert collect_scores(
        job(spark, write_tables(tmp_path, **tables))
    ) == pytest.approx(collect_scores(job(spark, data_dir)))


@parametrize_jobs
@pytest.mark.parametrize("n_docs, n_labels", [(0, 0), (11, 0), (11, 11)])
def test_scores_every_row_for_edge_case_and_empty_tables(
    spark, tmp_path, job, n_docs, n_labels
):
    ids = [*range(8), 8, 8, None]
    docs = make_documents_table(
        [*EDGE_CASE_TEXTS, "twice", "twice", make_random_text(1, 200_000)], ids=ids
    )[:n_docs]
    labels = pa.table(
        [ids, [1, None, 0] * 3 + [0, 1], [0, None, 1] * 3 + [1, 0]], schema=LABEL_SCHEMA
    )[:n_labels]
    rows = job(spark, write_tables(tmp_path, documents=docs, labels=labels)).collect()
    assert len(rows) == n_docs and all(0 <= row.score <= 1 for row in rows)
    assert n_labels or all(row.score == 0.5 for row in rows)


def test_quality_model_learns_from_positive_and_unlabelled_examples(spark):
    def make_features_df(texts):
        return (
            make_documents_df(spark, texts)
            .select("doc_id", quality_features("text").alias("features"))
            .cache()
        )

    good_texts = [make_random_text(seed, 60 + seed % 200) for seed in range(1020)]
    junk_texts = [
        (
            f"{make_random_text(seed, 6)} " * 20
            if seed % 2
            else make_random_text(seed, 90).replace(" ", "!!! ")
        )
        for seed in range(420)
    ]
    model = train_quality_model(
        make_features_df(good_texts[:400]),
        make_features_df(good_texts[400:1000] + junk_texts[:400]),
        max_examples=700,
    )
    assert model.prior == pytest.approx(0.6, abs=0.05)
    predicted = [
        score >= 0.5
        for score in collect_scores(
            score_quality(
                make_documents_df(spark, good_texts[1000:] + junk_texts[400:]), model
            )
        )
    ]
    assert predicted == [True] * 20 + [False] * 20


def test_bounded_sample_is_independent_of_partitioning(spark):
    sample_a, sample_b = (
        collect_multiset(bounded_sample(spark.range(5000).repartition(n), 100), "id")
        for n in (1, 7)
    )
    assert sample_a == sample_b and len(sample_a) == 100


@pytest.mark.parametrize("shard_bytes", [1 << 24, 100_000])
def test_learns_skip_gram_when_no_unigram_is_predictive(spark, shard_bytes):
    def make_text(seed):
        gap_token = random.Random(seed).randrange(10**6)
        phrase = f"you {gap_token} gronk" if seed % 4 == 0 else f"gronk {gap_token} you"
        return (
            f"{make_random_text(seed, 15)} {phrase} {make_random_text(-seed - 1e6, 15)}"
        )

    model = train_toxicity_model(
        make_labelled_corpus(spark, [make_text(n) for n in range(1600)]),
        Training(shard_bytes=shard_bytes),
    )
    scores = collect_scores(
        score_toxicity(
            make_documents_df(spark, [make_text(n) for n in range(2000, 2100)]), model
        )
    )
    assert [score >= 0.5 for score in scores] == [
        doc_id % 4 == 0 for doc_id in range(100)
    ]
    assert len(model.slots) < 200


def test_detects_toxic_word_at_end_of_very_long_text(spark):
    model = train_toxicity_model(
        make_labelled_corpus(
            spark,
            [make_random_text(n, 20) + " gronkish" * (n % 4 == 0) for n in range(400)],
        )
    )
    texts = ["fine " * 500_000 + suffix for suffix in ("", "GRONKISH!")]
    clean_score, toxic_score = collect_scores(
        score_toxicity(make_documents_df(spark, texts), model)
    )
    assert clean_score < 0.5 < toxic_score
